"""Shared test helpers, data builders and test doubles."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from vicinage.embedders import Encoder, HashingEmbedder
from vicinage.functions.matrices import to_vectors
from vicinage.store import VectorStore


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def rejected(store: VectorStore, subject: str, field: str) -> list[tuple]:
    """Return sorted (field value, rejection reason) pairs for the rejected rows."""
    rejected_rows = store.rejected(subject).collect()
    return sorted((json.loads(row.record)[field], row.reason) for row in rejected_rows)


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]


def make_clustered_vectors(
    count: int, dimension: int, clusters: int = 12, noise: float = 0.2
) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(clusters, dimension))
    return np.float32(
        rng.choice(centroids, count) + rng.normal(0, noise, (count, dimension))
    )


def make_vector_df(
    spark: SparkSession, vectors: np.ndarray, key_column: str = "key"
) -> DataFrame:
    """Create a DataFrame of vectors keyed by row index."""
    table = pa.table({key_column: range(len(vectors)), "vector": to_vectors(vectors)})
    return spark.createDataFrame(table)


@dataclass(frozen=True)
class CountingEmbedder:
    """Hashing embedder that counts encoded texts in an accumulator.

    Text containing 'crash' raises an error; text containing 'garble' produces a NaN vector.
    """

    texts: Accumulator
    name: str = "counting"
    dimension: int = 1024

    def open(self) -> Encoder:
        hashing_encoder = HashingEmbedder(self.dimension).open()

        def encode(texts: Sequence[str]) -> np.ndarray:
            if any("crash" in text for text in texts):
                raise RuntimeError("the model is down")
            self.texts.add(len(texts))
            return np.where(
                [["garble" in text] for text in texts], np.nan, hashing_encoder(texts)
            )

        return encode
