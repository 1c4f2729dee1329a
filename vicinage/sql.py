"""Spark SQL interface for text embedding and vector search."""

import math
from collections.abc import Iterator
from string import Template

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udtf, coalesce, count, isnotnull, lit

from vicinage.embedders import Embedder
from vicinage.functions.vectors import l2_distance, l2_norm
from vicinage.operators.embedding import make_embedding_udf
from vicinage.operators.matching import MAX_HITS, VECTOR, Matcher
from vicinage.operators.ranking import supports_window_group_limit
from vicinage.plans.searches import (
    DEFAULT_HITS,
    SEARCH_ID,
    limit_or_default,
    filter_valid_searches,
)
from vicinage.runtime import BROADCAST_BYTES, TILE_ROWS
from vicinage.store import Collection, Snapshot

# The scalar subquery embeds the text once instead of once per row.
_SINGLE_SEARCH_SQL = """
SELECT item_key, round(l2_distance(vector, (SELECT embed(:text))), 6) AS dst
FROM {items}
ORDER BY dst NULLS LAST, item_key NULLS LAST
LIMIT :limit
"""

_BATCH_SEARCH_SQL = Template("""
WITH asked AS (
    SELECT struct(search_id, max_hits, $vector AS vector) AS search FROM {searches}
), found AS (
    SELECT * FROM l2_nearest($partitions)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY search_id ORDER BY dst NULLS LAST, item_key NULLS LAST
    ) AS rank
    FROM $candidates
)
SELECT search_id, rank, item_key, dst FROM ranked WHERE rank <= max_hits AND rank <= :most_hits
""")

# Above the window group limit threshold, Spark no longer applies the rank limit before the
# shuffle. In that case, compute a partial top-k for each group of 64 tasks first.
_CANDIDATES_SQL = """(
    SELECT *, row_number() OVER (
        PARTITION BY search_id, heat ORDER BY dst NULLS LAST, item_key NULLS LAST
    ) AS place
    FROM (SELECT *, spark_partition_id() div 64 AS heat FROM found)
) WHERE place <= max_hits
"""

_STORED_ITEMS_SQL = """
SELECT string(IDENTIFIER(:key)) AS item_key, IDENTIFIER(:vector) AS vector FROM IDENTIFIER(:name)
"""
_WITH_ROW_COUNT_SQL = (
    "SELECT *, (SELECT count(*) FROM IDENTIFIER(:name)) AS stored_rows FROM {hits}"
)

# Attach a small set of searches to the first row of each partition to avoid shuffling the items.
_BROADCAST_INPUT_SQL = """
TABLE(
    SELECT CASE WHEN monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)
                THEN (SELECT collect_list(search) FROM asked) END AS searches,
           struct(item_key, vector) AS item
    FROM {items}
)
"""

# For a large set of searches, hash both searches and items into blocks and partition by block pair.
_TILED_INPUT_SQL = """
TABLE(
    SELECT pmod(xxhash64(search.search_id), :search_blocks) AS search_block, item_block,
           false AS is_item, array(search) AS searches, NULL AS item
    FROM asked LATERAL VIEW explode(sequence(0, :item_blocks - 1)) AS item_block
    UNION ALL
    SELECT search_block, pmod(xxhash64(item_key, vector), :item_blocks),
           true, NULL, struct(item_key, vector)
    FROM {items} LATERAL VIEW explode(sequence(0, :search_blocks - 1)) AS search_block
) PARTITION BY (search_block, item_block) ORDER BY is_item
"""


class _NearestInPartition:
    """Arrow UDTF that buffers a partition's searches and matches subsequent items against them."""

    def __init__(self) -> None:
        self._searches: list[pa.Table] = []

    def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if searches := batch["searches"].flatten():
            self._searches.append(pa.Table.from_struct_array(searches))
        if self._searches:
            items = pa.Table.from_struct_array(batch["item"].drop_null())
            for hits in Matcher(["item_key"])(pa.concat_tables(self._searches), items):
                yield hits.select([SEARCH_ID, MAX_HITS, "item_key", "dst"])


def register_functions(spark: SparkSession, embedder: Embedder) -> None:
    """Register `embed(text)`, `l2_distance(a, b)`, `l2_norm(a)` and `l2_nearest(TABLE)`.

    Within each partition, the UDTF reads a `searches` column, an array of (`search_id`,
    `max_hits`, `vector`), and matches it against the `item` column of (`item_key`, `vector`) from
    that point on. It returns candidates (`search_id`, `max_hits`, `item_key`, `dst`) that include
    each search's nearest neighbors.
    """
    spark.udf.register("embed", make_embedding_udf(embedder))
    spark.udf.register("l2_distance", l2_distance)
    spark.udf.register("l2_norm", l2_norm)
    _register_nearest_udtf(spark)


def _register_nearest_udtf(spark: SparkSession) -> None:
    schema = f"{SEARCH_ID} bigint, {MAX_HITS} int, item_key string, dst double"
    spark.udtf.register(
        "l2_nearest", arrow_udtf(_NearestInPartition, returnType=schema)
    )


def search_text(
    collection: Snapshot, embedder: Embedder, text: str, limit: int = DEFAULT_HITS
) -> DataFrame:
    """Find the items nearest to `text` in one query, with `text` and `limit` as bind parameters."""
    spark, items = _prepare_search(collection, embedder)
    hits = spark.sql(
        _SINGLE_SEARCH_SQL, args={"text": text, "limit": max(limit, 0)}, items=items
    )
    return hits.withColumnRenamed("item_key", collection.key)


def search_texts(
    collection: Snapshot, embedder: Embedder, searches: DataFrame
) -> DataFrame:
    """Find the items nearest to each search text in one query, applying per-search limits."""
    _, items = _prepare_search(collection, embedder)
    valid_searches = searches.filter(isnotnull("text")).select(
        SEARCH_ID, "text", limit_or_default()
    )
    return _run_batch_search(collection, items, valid_searches, "embed(text)")


def search_stored(
    collection: Collection, searches: DataFrame, limit: int = DEFAULT_HITS
) -> DataFrame:
    """Search a collection, read by its catalog name, using each valid `embedding` in `searches`.

    Each hit includes `stored_rows`, the row count visible to SQL under that name.
    """
    spark = collection.table.spark
    snapshot = collection.snapshot()
    _register_nearest_udtf(spark)
    params = {
        "name": collection.table.name,
        "key": snapshot.key,
        "vector": snapshot.spec.vectors[0],
    }
    valid_searches = filter_valid_searches(
        searches, [snapshot], lit(limit).alias(MAX_HITS)
    )
    hits = _run_batch_search(
        snapshot, spark.sql(_STORED_ITEMS_SQL, args=params), valid_searches, VECTOR
    )
    return spark.sql(_WITH_ROW_COUNT_SQL, args=params, hits=hits)


def _run_batch_search(
    collection: Snapshot, items: DataFrame, searches: DataFrame, vector_expr: str
) -> DataFrame:
    """Run the batch search query, taking search vectors from the SQL expression `vector_expr`."""
    spark = items.sparkSession
    num_searches, max_limit = searches.agg(
        count("*"), coalesce(F.max(MAX_HITS), lit(0))
    ).first()
    input_sql = _BROADCAST_INPUT_SQL
    params = {"most_hits": max_limit}
    if num_searches * collection.spec.dimension * 4 >= BROADCAST_BYTES.get(spark):
        input_sql = _TILED_INPUT_SQL
        block_size = TILE_ROWS.get(spark)
        params["search_blocks"] = math.ceil(num_searches / block_size) or 1
        params["item_blocks"] = math.ceil(items.count() / block_size) or 1
    candidates_sql = (
        "found" if supports_window_group_limit(spark, max_limit) else _CANDIDATES_SQL
    )
    fragments = {
        "vector": vector_expr,
        "partitions": input_sql,
        "candidates": candidates_sql,
    }
    hits = spark.sql(
        _BATCH_SEARCH_SQL.substitute(fragments),
        args=params,
        searches=searches,
        items=items,
    )
    return hits.withColumnRenamed("item_key", collection.key)


def _prepare_search(
    collection: Snapshot, embedder: Embedder
) -> tuple[SparkSession, DataFrame]:
    collection.spec.require_model(embedder)
    spark = collection.rows.sparkSession
    register_functions(spark, embedder)
    return spark, collection.vectors().select(collection.item_key, VECTOR)
