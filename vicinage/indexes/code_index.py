"""An index of 128-byte quantized codes that selects candidates for exact re-ranking."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    col,
    concat,
    lit,
    transform,
)

from vicinage.functions.matrices import piecewise, squared_norms, to_matrix, to_vectors
from vicinage.operators.linear import Projection
from vicinage.operators.matching import SCOPE, SCOPES, VECTOR, Matcher
from vicinage.operators.quantization import MAX_CODE, to_codes
from vicinage.operators.search import QuerySet
from vicinage.operators.selection import adaptive_join
from vicinage.sources.models import load_arrays, save_arrays

# With four bytes each for `step` and `remainder`, a code takes 128 bytes.
_NUM_COORDINATES = 120


@dataclass(frozen=True)
class CodeIndex:
    """An index stored as a `model` and `codes`; the full vectors are not copied into it.

    Each code contains a vector's PCA coordinates quantized to one byte each, the quantization
    scale (`step`), and the norm of the projection residual (`remainder`).
    """

    spark: SparkSession
    folder: str
    key: str
    projection: Projection

    @classmethod
    def build(cls, items_df: DataFrame, key: str, dimension: int, folder: str) -> Self:
        """Encode valid vectors with unique keys and write the index to a new directory."""
        spark = items_df.sparkSession
        projection = Projection.fit(
            items_df, VECTOR, dimension, min(_NUM_COORDINATES, dimension)
        )
        mean = projection.mean
        components = projection.directions

        @arrow_udf("coordinates array<tinyint>, step float, remainder float")
        @piecewise
        def encode(vectors: pa.Array) -> pa.Array:
            centred = to_matrix(vectors) - mean
            coordinates = centred @ components
            max_abs, codes = to_codes(coordinates)
            sq_residuals = np.maximum(
                squared_norms(centred) - squared_norms(coordinates), 0
            )
            fields = (
                to_vectors(codes),
                np.float32(max_abs / MAX_CODE),
                np.float32(sq_residuals**0.5),
            )
            return pa.StructArray.from_arrays(
                fields, ["coordinates", "step", "remainder"]
            )

        codes_df = items_df.select(key, encode(VECTOR).alias("code")).select(
            key, "code.*"
        )
        codes_df.write.parquet(f"{folder}/codes")
        save_arrays(spark, f"{folder}/model", {**vars(projection), "key": key})
        return cls(spark, folder, key, projection)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        model = load_arrays(spark, f"{folder}/model")
        return cls(spark, folder, str(model.pop("key")), Projection(**model))

    def codes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/codes")

    def shortlist(
        self, queries_df: DataFrame, key: str, num_candidates: int
    ) -> DataFrame:
        """Return the keys of each query's top `num_candidates` items, using only their codes."""
        coordinates = transform("coordinates", lambda code: code * col("step"))
        decoded = concat(coordinates, array("remainder")).alias(VECTOR)
        codes_df = self.codes().select(self.key, decoded)
        # Residuals are assumed orthogonal to the query, so pad the query with 0 in that dimension.
        projected = array_append(self.projection.apply(VECTOR), lit(0).cast("float"))
        query_set = QuerySet(queries_df.select(key, projected.alias(VECTOR)), [key])
        return query_set.find(codes_df, Matcher([self.key], k=num_candidates)).select(
            key, self.key
        )

    def search(
        self, queries_df: DataFrame, key: str, items_df: DataFrame, k: int
    ) -> DataFrame:
        """Re-rank each query's shortlist on the full vectors in `items_df` and return the top `k`.

        The shortlist size is 1% of the items, with a minimum of `20 * k`.
        """
        num_candidates = max(self.codes().count() // 100, 20 * k)
        candidates_df = adaptive_join(
            items_df, self.shortlist(queries_df, key, num_candidates), self.key
        )
        query_set = QuerySet(
            queries_df.select(key, VECTOR, array(key).alias(SCOPES)), [key]
        )
        return query_set.find(
            candidates_df.withColumnRenamed(key, SCOPE), Matcher([self.key], k=k)
        )
