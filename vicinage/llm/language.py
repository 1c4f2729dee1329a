"""Language identification with averaged subword embeddings (Joulin et al., EACL 2017)."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, xxhash64

from vicinage.llm.arrays import (
    Ragged,
    split_batches_by_text_size,
    factorize,
    concat_ranges,
)
from vicinage.llm.staging import bounded_sample, stage, stage_and_sum
from vicinage.llm.words import LETTERS, split_normalized_words, mix64
from vicinage.operators.selection import uniform_hash

UNDETERMINED = "und"

# Subwords are the byte n-grams of a space-padded word, hashed into 2 ** 16 embedding buckets.
_NGRAM_ORDERS = np.array([2, 3, 4, 5])
_BUCKET_BITS, _DIMENSION = 16, 16
_STEPS, _STEP_EXAMPLES, _RATE = 1500, 16, 0.5
# Calibration uses full texts plus excerpts of these lengths (in subwords) to simulate short texts.
_EXCERPT_LENGTHS = (8, 32, 128, 512)
_EXAMPLE_SCHEMA = "lang string, counts binary, excerpt binary"


@dataclass(frozen=True)
class LanguageModel:
    """A linear softmax classifier over mean subword embeddings, with calibrated scores.

    Logits are scaled by `sharpness * n / (n + doubt)` for a text of `n` subwords, so that short
    texts get less confident scores. Predictions that score below `threshold` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    threshold: float = 0.5

    def chances(self, logits: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        length_factor = subword_counts / np.maximum(subword_counts + self.doubt, 1)
        return _softmax(logits * (self.sharpness * length_factor)[:, None])


def train_language_model(
    docs: DataFrame, sample_rows: int = 8192, precision: float = 0.99, seed: int = 0
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, on a balanced sample of up to `sample_rows` rows.

    80% of the sample is used for training. The rest is held out to calibrate the scores and choose
    the threshold at which accepted predictions reach `precision`. Rows with no language or no
    letters are ignored, and duplicate rows count once.

    Sampled texts are not truncated: all of their subwords are counted.
    """
    labelled = docs.select("lang", "text").filter(isnotnull("lang"))
    language_counts, num_languages = stage_and_sum(
        labelled.groupBy("lang").count(), "languages"
    )
    rows_per_language = sample_rows / max(num_languages, 1)
    sampled_docs = labelled.join(language_counts, "lang").filter(
        uniform_hash(["text"], seed) * col("count") < rows_per_language
    )
    examples = sampled_docs.select(
        "lang", "text", xxhash64("text").alias("seed")
    ).mapInArrow(_make_examples, _EXAMPLE_SCHEMA)
    sample = bounded_sample(stage(examples, "examples"), sample_rows).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    packed_counts = sample["counts"].to_numpy()
    is_holdout = np.arange(len(labels)) % 5 == 4
    params = _fit_sgd(
        packed_counts[~is_holdout], labels[~is_holdout], max(len(languages), 1), seed
    )
    model = LanguageModel(tuple(languages) or (UNDETERMINED,), *params)
    if not is_holdout.any():
        return model
    excerpts = Ragged.of_bytes(sample["excerpt"].filter(is_holdout), "u2")
    return _calibrate(
        model, packed_counts[is_holdout], excerpts, labels[is_holdout], precision
    )


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the full text's most likely `lang`, its `score` and a `rejected` flag.

    The result is 'und' with score 0 if the text is null or has no letters, or if the model had no
    training data. Ties are broken by language name, in ascending order.
    """

    @arrow_udf("lang string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        # The mean and the linear layer commute, so each subword's logits are looked up directly.
        logit_table = np.ascontiguousarray((model.embeddings @ model.weights).T)
        batches = split_batches_by_text_size(
            [pa.record_batch({"text": texts})], 1 << 20
        )
        probs = [
            model.chances(*_mean_logits(logit_table, batch["text"]))
            for batch in batches
        ]
        probs = np.concatenate([np.empty((0, len(logit_table))), *probs])
        predicted = np.array(model.languages, object)[probs.argmax(axis=1)]
        is_identified = _has_letter(texts) & (predicted != UNDETERMINED)
        score = np.where(is_identified, probs.max(axis=1), 0.0)
        lang = pa.array(np.where(is_identified, predicted, UNDETERMINED), pa.string())
        columns = {"lang": lang, "score": score, "rejected": score < model.threshold}
        return pa.record_batch(columns).to_struct_array()

    # Mark as nondeterministic, or Spark may evaluate the UDF once per referenced struct field.
    return identify.asNondeterministic()(text)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)


def _extract_subwords(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the word ids of each text and the subword buckets of each distinct word."""
    words = split_normalized_words(texts, LETTERS)
    word_ids, first_indices = factorize(words.hashes().values)
    data = b" " + words.data
    byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = words.starts[first_indices]
    lengths = words.lengths[first_indices]
    counts = np.maximum(lengths[:, None] + 3 - _NGRAM_ORDERS, 0)
    masks = np.tile((1 << 8 * _NGRAM_ORDERS) - 1, len(first_indices)).view(np.uint64)
    ngrams = byte_windows[
        concat_ranges(np.repeat(starts, len(_NGRAM_ORDERS)), counts.ravel())
    ]
    buckets = mix64(ngrams & np.repeat(masks, counts.ravel())) >> 64 - _BUCKET_BITS
    return Ragged(word_ids, words.bounds), Ragged.of_sizes(
        buckets.view(np.int64), counts.sum(1)
    )


def _mean_logits(
    logit_table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean subword logits and the subword count of each text."""
    words, subwords = _extract_subwords(texts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return Ragged(word_values[words.values], words.bounds).reduce()

    sums = [
        sum_per_text(Ragged(logits[subwords.values], subwords.bounds).reduce())
        for logits in logit_table
    ]
    counts = sum_per_text(subwords.sizes)
    return np.column_stack(sums) / np.maximum(counts, 1)[:, None], counts


def _make_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's subword counts and an excerpt of words sampled from the entire text."""
    for batch in split_batches_by_text_size(batches):
        batch = batch.filter(_has_letter(batch["text"]))
        words, subwords = _extract_subwords(batch["text"])
        counts = []
        excerpts = []
        max_length = max(_EXCERPT_LENGTHS)
        for row, seed in enumerate(batch["seed"].to_numpy().view(np.uint64)):
            counts.append(_pack_counts(subwords.take(words.row(row)).values))
            sampled_words = np.random.default_rng(seed).permutation(words.row(row))[
                :max_length
            ]
            excerpts.append(
                subwords.take(sampled_words).values[:max_length].astype("u2").tobytes()
            )
        yield pa.record_batch(
            {
                "lang": batch["lang"],
                "counts": pa.array(counts, pa.binary()),
                "excerpt": pa.array(excerpts, pa.binary()),
            }
        )


def _pack_counts(subwords: np.ndarray) -> bytes:
    """Serialize delta-encoded bucket ids and their counts, byte-shuffled and compressed."""
    buckets, counts = np.unique(subwords, return_counts=True)
    values = np.concatenate([np.diff(buckets, prepend=0), counts]).astype("<u4")
    return zlib.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a text's bucket ids and their counts."""
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    deltas, counts = np.column_stack(byte_planes).view("<u4").reshape(2, -1)
    return np.cumsum(deltas, dtype=np.int64), counts.astype(np.float32)


def _mean_row(table: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts @ table.take(buckets, axis=0) / counts.sum()


def _fit_sgd(
    examples: np.ndarray, labels: np.ndarray, num_classes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSION), np.float32)
    weights = rng.normal(0, _DIMENSION**-0.5, (_DIMENSION, num_classes))
    for learning_rate in np.linspace(_RATE, 0, _STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_STEP_EXAMPLES)
        minibatch = [_unpack_counts(packed) for packed in examples[batch_indices]]
        hidden = np.array([_mean_row(embeddings, *example) for example in minibatch])
        errors = learning_rate * (
            np.eye(num_classes)[labels[batch_indices]] - _softmax(hidden @ weights)
        )
        for (buckets, counts), update in zip(
            minibatch, (errors @ weights.T).astype(np.float32)
        ):
            embeddings[buckets] += np.outer(counts / counts.sum(), update)
        weights += hidden.T @ errors
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    examples: np.ndarray,
    excerpts: Ragged,
    labels: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Fit the logit scaling and rejection threshold on held-out texts and their excerpts."""
    logit_table = model.embeddings @ model.weights
    short_excerpts = (
        excerpts.row(row)[:size]
        for size in _EXCERPT_LENGTHS
        for row in range(len(labels))
    )
    features = chain(
        map(_unpack_counts, examples),
        ((excerpt, np.ones(len(excerpt))) for excerpt in short_excerpts),
    )
    scored = [
        (_mean_row(logit_table, buckets, counts), counts.sum())
        for buckets, counts in features
    ]
    logits, subword_counts = map(np.array, zip(*scored))
    labels = np.tile(labels, 1 + len(_EXCERPT_LENGTHS))
    # Smooth the targets, as in Platt scaling, to avoid overconfidence on small samples.
    smoothing = 1 / (len(labels) + 2)
    num_classes = logits.shape[1]
    targets = np.eye(num_classes)[labels] * (1 - smoothing) + smoothing / num_classes

    def loss(candidate: LanguageModel) -> float:
        return -np.sum(
            targets * np.log(candidate.chances(logits, subword_counts) + 1e-300)
        )

    param_grid = product(np.geomspace(1 / 16, 16, 17), (0, 4, 16, 32, 64, 128, 256))
    model = min((replace(model, sharpness=s, doubt=d) for s, d in param_grid), key=loss)
    probs = model.chances(logits, subword_counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[order])
    accepted = order[cumulative_correct >= precision * np.arange(1, len(order) + 1)]
    min_score = probs.max(axis=1)[accepted].min(initial=precision)
    return replace(model, threshold=max(model.threshold, float(min_score)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
