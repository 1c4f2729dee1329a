"""A quality classifier: gradient-boosted trees over document-level text statistics."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from vicinage.llm.arrays import Ragged, split_batches_by_text_size
from vicinage.llm.boosting import BoostedTrees, fit_trees
from vicinage.llm.staging import bounded_sample, select_id_and_text, stage
from vicinage.llm.words import WHITE_SPACE, ngram_hashes, split_words

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITE_SPACE.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'-()",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_MASKS = np.array(
    [
        [code in byte_class for byte_class in _BYTE_CLASSES.values()]
        for code in range(256)
    ]
)
_SHORT_WORD, _LONG_WORD, _SHORT_LINE = 3, 24, 5


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute each text's statistics, keyed by name. All are 0 for a null or empty text."""
    raw_bytes = Ragged.of_bytes(texts)
    words = split_words(texts)
    word_hashes = words.hashes()
    word_lengths = Ragged(words.lengths, words.bounds)
    byte_counts = [
        np.bincount(raw_bytes.row(row), minlength=256) for row in range(len(texts))
    ]
    class_fractions = (
        np.reshape(byte_counts, (-1, 256))
        @ _BYTE_MASKS
        / np.maximum(raw_bytes.sizes, 1)[:, None]
    )

    # Splitting appends one byte to each text, which shifts the offsets of later line breaks.
    newline_offsets = np.flatnonzero(raw_bytes.values == ord("\n"))
    newline_offsets += np.searchsorted(raw_bytes.bounds, newline_offsets, "right") - 1
    line_bounds = np.union1d(
        np.searchsorted(words.starts, newline_offsets), words.bounds
    )
    text_bounds = np.searchsorted(line_bounds, words.bounds)
    line_hashes = Ragged(
        Ragged(word_hashes.values, line_bounds).reduce(dtype=np.uint64), text_bounds
    )
    last_word_indices = line_bounds[1:] - 1
    line_end_bytes = np.frombuffer(words.data, np.uint8)[
        (words.starts + words.lengths - 1)[last_word_indices]
    ]

    def mean_per_text(values: np.ndarray, groups: Ragged) -> np.ndarray:
        return Ragged(values, groups.bounds).reduce() / np.maximum(groups.sizes, 1)

    return {
        **dict(zip(_BYTE_CLASSES, class_fractions.T)),
        "bytes": np.log1p(raw_bytes.sizes),
        "words": np.log1p(word_hashes.sizes),
        "word_length": mean_per_text(words.lengths, word_hashes),
        "longest_word": np.log1p(word_lengths.reduce(np.maximum)),
        "short_words": mean_per_text(words.lengths <= _SHORT_WORD, word_hashes),
        "long_words": mean_per_text(words.lengths >= _LONG_WORD, word_hashes),
        "words_per_line": np.log1p(mean_per_text(np.diff(line_bounds), line_hashes)),
        "short_lines": mean_per_text(np.diff(line_bounds) < _SHORT_LINE, line_hashes),
        "ended_lines": mean_per_text(
            np.isin(line_end_bytes, list(b'.!?"')), line_hashes
        ),
        **_repetition_statistics("words", word_hashes),
        **_repetition_statistics("trigrams", ngram_hashes(word_hashes, 3)),
        **_repetition_statistics("lines", line_hashes),
    }


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 32_768
) -> BoostedTrees:
    """Train a classifier on the 0/1 labels in `labels.quality`, joined to the texts on `doc_id`.

    At most `sample_rows` labelled rows are used; only their features are collected to the driver.
    Rows with a null id or label are ignored, and duplicate rows count once. If there are no labels,
    every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").dropna()
    )
    examples = select_id_and_text(docs).join(
        broadcast(bounded_sample(valid_labels, sample_rows)), "doc_id"
    )
    features = examples.mapInArrow(
        _extract_labelled_features, "doc_id long, label long, statistics binary"
    )
    sample = bounded_sample(stage(features, "examples"), sample_rows).toArrow()
    num_features = _build_feature_matrix(pa.array([""])).shape[1]
    feature_matrix = Ragged.of_bytes(sample["statistics"], "f8").values.reshape(
        -1, num_features
    )
    return fit_trees(feature_matrix, sample["label"].to_numpy())


def quality_score(model: BoostedTrees, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Null is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_text_size([pa.record_batch({"text": texts})])
        scores = [
            model.probability(_build_feature_matrix(batch["text"])) for batch in batches
        ]
        return pa.array(np.concatenate([[], *scores]))

    # Mark as nondeterministic, or Spark may evaluate the UDF twice: in a filter and a projection.
    return score.asNondeterministic()(text)


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float
) -> DataFrame:
    """Keep the rows that score at least `threshold`. All columns are preserved."""
    return docs.filter(quality_score(model) >= threshold)


def _repetition_statistics(name: str, items: Ragged) -> dict[str, np.ndarray]:
    """Return the fractions of items that repeat any earlier item and the most frequent item."""
    sorted_items = items.sorted()
    run_starts = Ragged(np.arange(len(items.values)), items.bounds).keep(
        sorted_items.run_starts()
    )
    repeat_counts = Ragged(
        np.diff(run_starts.values, append=len(items.values)) - 1, run_starts.bounds
    )
    total = np.maximum(items.sizes, 1)
    return {
        f"repeated_{name}": repeat_counts.reduce() / total,
        f"commonest_{name}": repeat_counts.reduce(np.maximum) / total,
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _extract_labelled_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["quality"].cast(pa.int64()),
                "statistics": [
                    row.tobytes() for row in _build_feature_matrix(batch["text"])
                ],
            }
        )
