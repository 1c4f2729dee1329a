"""Filter out fingerprints that occur only once in a corpus, which is nearly all of them."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vicinage.llm.arrays import Ragged, split_batches_by_text_size, run_start_mask

# Number of fingerprints a task sorts at a time, on either side of the shuffle.
_KEYS_PER_BATCH = 1 << 19


def find_duplicate_keys(
    texts: DataFrame,
    fingerprints: Callable[[pa.Array], Ragged],
    estimated_key_count: float,
) -> DataFrame:
    """Return a (`key`, `text_no`) row for each occurrence of a duplicated fingerprint.

    `fingerprints` maps a batch of `text` values to 64-bit keys, about `estimated_key_count` across
    the corpus. Keys are shuffled in packed hash buckets of bounded size, so a unique key never
    becomes a Spark row. Hot keys cannot skew a bucket: a task that sees a key several times already
    knows it is a duplicate, so it sends one occurrence to the key's bucket and salts the rest.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(2 * num_partitions, int(estimated_key_count) // _KEYS_PER_BATCH)
    packed = texts.select("text_no", "text").mapInArrow(
        partial(_partition_keys, fingerprints, buckets),
        "bucket long, key binary, owner binary, sure binary",
    )
    return packed.groupBy("bucket").applyInArrow(
        _filter_duplicate_keys, "key long, text_no long"
    )


def _partition_keys(
    fingerprints: Callable[[pa.Array], Ragged],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys, text_ids = [], []
    for batch in split_batches_by_text_size(batches):
        batch_keys = fingerprints(batch["text"])
        keys.append(batch_keys.values)
        text_ids.append(np.repeat(batch["text_no"].to_numpy(), batch_keys.sizes))
        if sum(map(len, keys)) >= _KEYS_PER_BATCH:
            yield _pack_buckets(np.concatenate(keys), np.concatenate(text_ids), buckets)
            keys, text_ids = [], []
    if keys:
        yield _pack_buckets(np.concatenate(keys), np.concatenate(text_ids), buckets)


def _pack_buckets(
    keys: np.ndarray, text_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    is_duplicate, salted_indices = _mark_duplicates(keys)
    bucket = (keys % np.uint64(buckets)).view(np.int64)
    bucket[salted_indices] = (bucket[salted_indices] + salted_indices) % buckets
    sort_keys = np.sort(bucket << 32 | np.arange(len(keys)))
    bucket = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    bounds = np.append(np.flatnonzero(run_start_mask(bucket)), len(keys))
    columns = {"key": keys, "owner": text_ids, "sure": is_duplicate}
    packed = {
        name: Ragged(values[order], bounds).to_bytes()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[bounds[:-1]], **packed})


def _filter_duplicate_keys(bucket: pa.Table) -> pa.Table:
    keys, text_ids = (
        Ragged.of_bytes(bucket[name], "i8").values for name in ("key", "owner")
    )
    is_duplicate = (
        _mark_duplicates(keys)[0] | Ragged.of_bytes(bucket["sure"], "?").values
    )
    return pa.table({"key": keys[is_duplicate], "text_no": text_ids[is_duplicate]})


def _mark_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicated keys and the indices of all but one occurrence of each."""
    order = np.argsort(keys)
    repeat_indices = np.flatnonzero(~run_start_mask(keys[order]))
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate, order[repeat_indices]
