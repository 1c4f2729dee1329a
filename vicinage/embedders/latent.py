"""Latent semantic analysis (Deerwester et al., 1990): a model trained on the corpus itself."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from vicinage.embedders.base import Encoder
from vicinage.embedders.hashing import make_token_hasher
from vicinage.functions.matrices import normalize_rows
from vicinage.operators.aggregates import sum_batches
from vicinage.operators.linear import Moments, cross_products, leading_directions
from vicinage.sources.models import load_arrays, save_arrays


@dataclass(frozen=True, eq=False)
class LatentEmbedder:
    """Embedder that projects hashed term frequencies onto the corpus's principal components.

    Texts with at least one token map to unit vectors; all others map to the zero vector.
    """

    projection: np.ndarray
    origin: np.ndarray

    @property
    def name(self) -> str:
        weights_hash = hashlib.sha256(self.projection.tobytes() + self.origin.tobytes())
        return f"latent-{self.dimension}-{weights_hash.hexdigest()[:12]}"

    @property
    def dimension(self) -> int:
        return len(self.origin)

    def open(self) -> Encoder:
        vectorize = _make_term_vectorizer(len(self.projection))

        def encode(texts: Sequence[str]) -> np.ndarray:
            vectors = np.zeros((len(texts), self.dimension))
            for vector, text in zip(vectors, texts):
                bucket_ids, weights = vectorize(text)
                if len(bucket_ids):
                    vector[:] = weights @ self.projection[bucket_ids] - self.origin
                    # A text equal to the corpus mean still needs a nonzero vector to normalize.
                    vector[0] += not vector.any()
            return normalize_rows(vectors)

        return encode


def train_latent(
    texts_df: DataFrame, text_col: str, dimension: int = 64, num_buckets: int = 1024
) -> LatentEmbedder:
    """Train an LSA model in one pass by aggregating bucket co-occurrences over all texts."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        vectorize = _make_term_vectorizer(num_buckets)
        term_matrix = np.zeros((batch.num_rows, num_buckets))
        num_nonempty = 0
        for text in batch[text_col]:
            bucket_ids, weights = vectorize(text.as_py())
            term_matrix[num_nonempty, bucket_ids] = weights
            num_nonempty += len(bucket_ids) > 0
        doc_frequencies = np.append(0, np.count_nonzero(term_matrix, axis=0))
        return np.vstack([cross_products(term_matrix[:num_nonempty]), doc_frequencies])

    non_null_df = texts_df.select(text_col).filter(isnotnull(text_col))
    totals = sum_batches(
        non_null_df, compute_batch_stats, (num_buckets + 2, num_buckets + 1)
    )
    moments = Moments.from_cross_products(totals[:-1])
    idf = np.log((moments.count + 1) / (totals[-1, 1:] + 0.5))
    components, _ = leading_directions(moments.scatter * np.outer(idf, idf), dimension)
    projection = components * idf[:, None]
    return LatentEmbedder(projection, moments.mean @ projection)


def save_latent(spark: SparkSession, model: LatentEmbedder, path: str) -> None:
    save_arrays(spark, path, vars(model))


def load_latent(spark: SparkSession, path: str) -> LatentEmbedder:
    return LatentEmbedder(**load_arrays(spark, path))


def _make_term_vectorizer(
    num_buckets: int,
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps a text to its hash buckets and L2-normalized log counts."""
    hash_text = make_token_hasher()

    def vectorize(text: str) -> tuple[np.ndarray, np.ndarray]:
        bucket_ids, counts = np.unique(
            hash_text(text.casefold()) % num_buckets, return_counts=True
        )
        return bucket_ids, normalize_rows(np.log1p(counts)[None])[0]

    return vectorize
