"""Diversity re-ranking of search candidates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructType

from vicinage.functions.distances import distances
from vicinage.functions.matrices import round_half_away_from_zero, to_matrix
from vicinage.operators.matching import VECTOR
from vicinage.operators.ranking import RANK


def select_by_mmr(
    candidates_df: DataFrame, query_key: str, item_key: str, k: int
) -> DataFrame:
    """Select `k` items per query by maximal marginal relevance (Carbonell and Goldstein, 1998).

    `candidates_df` holds a bounded number of items per query, with `dst` and `vector`. The nearest
    item is selected first. An item's `gap` is its distance to the nearest selected item, and each
    later selection maximizes `gap` minus `dst`. Ties are broken by the smaller key.
    """
    passthrough_cols = [query_key, item_key, "dst"]

    def rerank(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by(item_key)
        matrix = to_matrix(candidates[VECTOR])
        dst = candidates["dst"].to_numpy()
        pairwise_distances = round_half_away_from_zero(distances(matrix, matrix))
        selected, gaps = [dst.argmin()], [None]
        while len(selected) < min(k, len(dst)):
            gap = pairwise_distances[selected].min(axis=0)
            scores = round_half_away_from_zero(gap - dst)
            scores[selected] = -np.inf
            selected.append(scores.argmax())
            gaps.append(gap[selected[-1]])
        return (
            candidates.select(passthrough_cols)
            .take(selected)
            .append_column(RANK, pa.array(range(1, len(selected) + 1), pa.int32()))
            .append_column("gap", pa.array(gaps, pa.float64()))
        )

    schema = StructType([candidates_df.schema[name] for name in passthrough_cols])
    schema = schema.add(RANK, IntegerType()).add("gap", DoubleType())
    return (
        candidates_df.select(*passthrough_cols, VECTOR)
        .groupBy(query_key)
        .applyInArrow(rerank, schema)
    )
