"""Tests for approximate nearest neighbour indexes: scan cost, recall and incremental updates."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tests.brute_force import BruteForceIndex
from tests.building import (
    make_clustered_vectors,
    get_query_plan,
    to_sorted_tuples,
    make_vector_df,
)
from vicinage.indexes import CellIndex, CodeIndex
from vicinage.operators import cells
from vicinage.plans.tuning import compute_recall_curve
from vicinage.store import CollectionSpec, Field, Snapshot

QUERIES, ITEMS = np.split(make_clustered_vectors(4050, 32, clusters=60), [50])


def compute_recall(hits_df, queries=QUERIES, items=ITEMS):
    brute_force = BruteForceIndex(dict(enumerate(items)))
    expected = {
        (i, key)
        for i, query in enumerate(queries)
        for _, key in brute_force.nearest(query, 10)
    }
    actual = to_sorted_tuples(hits_df, "q", "key")
    assert len(actual) == len(expected)
    return len(expected.intersection(actual)) / len(expected)


def same_tag(queries, items):
    return queries["wanted"].to_numpy()[:, None] == items["tag"].to_numpy()


@pytest.mark.parametrize("most_centres", [2048, 20])
def test_reloaded_index_has_high_recall_with_few_probes(
    either_spark, tmp_path, monkeypatch, most_centres
):
    monkeypatch.setattr(cells, "MOST_CENTRES", most_centres)
    CellIndex.build(make_vector_df(either_spark, ITEMS), "key", str(tmp_path))
    index = CellIndex.load(either_spark, str(tmp_path))
    assert (len(index.cells.fine) > 1) == (most_centres == 20)
    assert index.probes < index.cells.count / 4
    assert (
        compute_recall(
            index.search(make_vector_df(either_spark, QUERIES, "q"), "q", 10)
        )
        >= 0.9
    )


def test_search_prunes_shard_partitions_and_pushes_down_cell_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vicinage.indexes.cell_index._ROWS_PER_SHARD", 100)
    index = CellIndex.build(make_vector_df(spark, ITEMS), "key", str(tmp_path))
    hits_df = index.search(make_vector_df(spark, QUERIES[:1], "q"), "q", 10)
    assert "PartitionFilters: [shard" in get_query_plan(
        hits_df
    ) and "[In(scope" in get_query_plan(hits_df)
    assert compute_recall(hits_df, QUERIES[:1]) >= 0.9


def test_add_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    items_df = make_vector_df(spark, ITEMS)
    index = CellIndex.build(items_df.filter(col("key") < 2000), "key", str(tmp_path))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    index.add(items_df)
    index.add(items_df)
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    reloaded = CellIndex.load(spark, str(tmp_path))
    assert index.entries().count() == reloaded.cells.sizes.sum() == len(ITEMS)
    assert (
        compute_recall(index.search(make_vector_df(spark, QUERIES, "q"), "q", 10))
        >= 0.9
    )


def test_deletes_persist_until_reinsert_and_failed_writes_are_not_committed(
    spark, tmp_path, monkeypatch
):
    def load_committed_keys():
        reloaded = CellIndex.load(spark, str(tmp_path))
        keys = [key for key, in to_sorted_tuples(reloaded.entries(), "key")]
        assert reloaded.cells.sizes.sum() == len(keys)
        return keys

    items_df = make_vector_df(spark, ITEMS[:100])
    index = CellIndex.build(items_df, "key", str(tmp_path))
    index.delete(spark.range(60, 200).toDF("key"))
    files = set(tmp_path.rglob("*"))
    index.delete(spark.range(60, 200).toDF("key"))
    assert set(tmp_path.rglob("*")) == files
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("vicinage.indexes.cell_index.save_arrays", lambda *_: 1 / 0)
        index.add(items_df)
    assert load_committed_keys() == list(range(60))
    index.add(items_df.filter(col("key") < 70))
    assert load_committed_keys() == list(range(70))


def test_compaction_removes_join_and_preserves_entries_and_existing_readers(
    spark, tmp_path
):
    items_df = make_vector_df(spark, ITEMS[:100])
    index = CellIndex.build(items_df.filter(col("key") < 50), "key", str(tmp_path))
    index.add(items_df)
    index.delete(spark.range(40, 60).toDF("key"))
    before_df = index.entries()
    index.compact()
    files = set(tmp_path.rglob("*"))
    index.compact()
    assert set(tmp_path.rglob("*")) == files
    after_df = CellIndex.load(spark, str(tmp_path)).entries()
    assert "Join" in get_query_plan(before_df) and "Join" not in get_query_plan(
        after_df
    )
    assert to_sorted_tuples(after_df, *after_df.columns) == to_sorted_tuples(
        before_df, *after_df.columns
    )
    assert after_df.count() == index.cells.sizes.sum() == 80


def test_centroid_fit_includes_rows_outside_initial_sample(spark):
    vectors = make_clustered_vectors(20_000, 4)
    fitted_cells = cells.fit_cells(
        make_vector_df(spark, vectors), ["key"], len(vectors), 1
    )
    assert fitted_cells.coarse[0] == pytest.approx(np.float64(vectors).mean(axis=0))


def test_cell_count_and_shortlist_size_scale_with_collection_size(spark, monkeypatch):
    assert cells.cell_count(4096 * 10**8, density=2) == 10**8
    mock_shortlist = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(CodeIndex, "codes", lambda _: spark.range(5_000_000))
    monkeypatch.setattr(CodeIndex, "shortlist", mock_shortlist)
    with pytest.raises(InterruptedError):
        CodeIndex(spark, "", "key", None).search(None, "q", None, 10)
    assert mock_shortlist.call_args.args[-1] == 50_000


def test_filtered_search_returns_top_k_when_only_distant_entries_match(spark, tmp_path):
    points = np.float32(np.c_[np.arange(3000), np.zeros(3000)])
    tag = when(col("key") >= 2997, 2).when(col("key") >= 2000, 1).otherwise(0)
    index = CellIndex.build(
        make_vector_df(spark, points).withColumn("tag", tag), "key", str(tmp_path)
    )
    queries_df = make_vector_df(spark, points[[0] * 4], "q").withColumn(
        "wanted", col("q")
    )
    expected = {0: range(5), 1: range(2000, 2005), 2: range(2997, 3000)}
    hits_df = index.search_where(queries_df, "q", 5, same_tag)
    assert to_sorted_tuples(hits_df, "q", "key") == [
        (q, key) for q, keys in expected.items() for key in keys
    ]


def test_code_index_has_high_recall_with_128_byte_codes(spark, tmp_path):
    queries, vectors = np.split(make_clustered_vectors(1220, 1024, clusters=10), [20])
    items_df = make_vector_df(spark, vectors)
    CodeIndex.build(items_df, "key", 1024, str(tmp_path))
    index = CodeIndex.load(spark, str(tmp_path))
    assert [dtype for _, dtype in index.codes().dtypes[1:]] == [
        "array<tinyint>",
        "float",
        "float",
    ]
    assert index.codes().agg(F.max(size("coordinates"))).first()[0] == 128 - 2 * 4
    hits_df = index.search(make_vector_df(spark, queries, "q"), "q", items_df, 10)
    assert compute_recall(hits_df, queries, vectors) >= 0.9


def test_search_stays_within_comparison_budget_with_skewed_cells(spark):
    vectors = ITEMS.copy()
    vectors[::3] = QUERIES[0]
    spec = CollectionSpec(
        "points", Field("key", "bigint"), vectors=("vector",), dimension=32
    )
    searches_df = make_vector_df(spark, QUERIES, "search_id").withColumnRenamed(
        "vector", "embedding"
    )
    curve = compute_recall_curve(
        searches_df, Snapshot(spec, make_vector_df(spark, vectors))
    )
    budgets, recalls, max_comparisons = zip(
        *to_sorted_tuples(curve.summary, "budget_pct", "recall", "most_compared")
    )
    assert all(
        count <= len(ITEMS) * budget / 100
        for budget, count in zip(budgets, max_comparisons)
    )
    assert 0.85 <= recalls[2] <= recalls[3] <= recalls[4] == 1
