"""Tests for exact joins of large tables, where tiles read vectors from files to avoid a shuffle."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.building import make_clustered_vectors, to_sorted_tuples, make_vector_df
from vicinage.functions.matrices import to_vectors
from vicinage.operators.blocks import BlockReader, Blocks
from vicinage.operators.matching import Matcher
from vicinage.operators.tiles import tiled_join
from vicinage.runtime import shared_folder


def count_stored_arrays(spark) -> int:
    """Count the array values (vectors and cell lists) in the shared folder's block files."""
    files = map(
        pq.ParquetFile,
        Path(urlsplit(shared_folder(spark)).path).glob("blocks-*/part-*"),
    )
    return sum(
        file.metadata.num_rows * sum(map(pa.types.is_list, file.schema_arrow.types))
        for file in files
    )


@pytest.mark.parametrize("bound", [0.0, 1.0, 1.414214, 100.0])
def test_pruning_preserves_hits_within_distance_bound(bound):
    vectors = make_clustered_vectors(65, 2, noise=3).round()
    queries = pa.table(
        {"q": range(15), "vector": to_vectors(vectors[:15]), "bound": [bound] * 15}
    )
    items = pa.table({"key": range(60), "vector": to_vectors(vectors[5:])})
    bounded_hits, unbounded_hits = (
        [
            hit
            for batch in matcher(queries, items)
            for hit in batch.to_pylist()
            if hit["dst"] <= bound
        ]
        for matcher in (Matcher(["key"], k=3, bound="bound"), Matcher(["key"], k=3))
    )
    assert bounded_hits == unbounded_hits != []


def test_block_write_colocates_rows_by_scope(tiled_spark):
    df = make_vector_df(tiled_spark, make_clustered_vectors(96, 2)).withColumn(
        "scope", col("key") % 12
    )
    blocks = Blocks.write(df.repartitionByRange(8, "key"), ["key"])
    files = {file for (file,) in to_sorted_tuples(blocks.listing, "file")}
    assert sorted(
        key for file in files for key in blocks.read(file)[0].to_pylist()
    ) == [*range(96)]
    assert blocks.listing.count() < 12 + blocks.files


def test_queries_spanning_few_files_emit_single_top_k_list(tiled_spark, monkeypatch):
    monkeypatch.setattr("vicinage.operators.tiles._TILES_PER_CORE", 0)
    df = make_vector_df(tiled_spark, make_clustered_vectors(96, 2)).coalesce(1)
    items = Blocks.write(df.selectExpr("*", "int(key % 4) AS scope"), ["key"])
    queries = Blocks.write(
        items.rows.selectExpr("key q", "vector", "array(scope) scopes"), ["q"]
    )
    matcher = Matcher(["key"], k=3)
    schema = matcher.schema(queries.schema, items.schema)
    hits_df = tiled_join(
        queries,
        ["q"],
        items,
        ["key"],
        matcher,
        schema,
        None,
        lambda batches: matcher.merge(["q"], batches),
    )
    assert hits_df.count() == 96 * 3


def test_block_reader_yields_one_table_per_scope(tmp_path):
    scopes = [None] * 5 + [0] * 1500 + [1] * 3 + [2] * 1000
    items = pa.table({"key": range(len(scopes)), "scope": scopes})
    pq.write_table(items, tmp_path / "items.parquet")
    scope_tables = list(
        BlockReader(str(tmp_path), items.schema).by_scope("items.parquet")
    )
    assert [len(table) for table in scope_tables] == [5, 1500, 3, 1000]
    assert pa.concat_tables(scope_tables) == items


@pytest.mark.parametrize("interval", [4, 20, 1000])
def test_merge_preserves_top_k_hits_across_blocks(monkeypatch, interval):
    monkeypatch.setattr("vicinage.operators.matching._HITS_WORTH_MERGING", interval)
    vectors = make_clustered_vectors(65, 2).round()
    matcher = Matcher(["key"], k=3)
    queries = pa.table({"q": [None, 1, 2, 3, 4], "vector": to_vectors(vectors[:5])})
    items = pa.table({"key": [None, *range(59)], "vector": to_vectors(vectors[5:])})
    block_hits = (
        batch
        for start in range(0, 60, 7)
        for batch in matcher(queries, items[start : start + 7])
    )
    merged, expected = (
        {
            (hit["q"], hit["key"], hit["dst"])
            for batch in batches
            for hit in batch.to_pylist()
        }
        for batches in (matcher.merge(["q"], block_hits), matcher(queries, items))
    )
    assert merged == expected if len(expected) <= 2 * interval else merged >= expected


def test_tiles_are_distributed_evenly_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("vicinage.operators.tiles._LEAST_WORK", 1)
    session = spark.newSession()
    session.conf.set("spark.vicinage.tileRows", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    blocks = Blocks.write(
        make_vector_df(session, make_clustered_vectors(40, 2)).coalesce(1), ["key"]
    )

    def take_first_row(batches):
        yield next(batches)[:1]

    def select_query_keys(queries, items):
        return queries.select(["key"]).to_batches()

    schema = blocks.rows.select("key").schema
    tiles_df = tiled_join(
        blocks,
        ["key"],
        blocks,
        ["key"],
        select_query_keys,
        schema,
        merge=take_first_row,
    )
    assert set(
        to_sorted_tuples(tiles_df.groupBy(spark_partition_id()).count(), "count")
    ) == {(1,)}
