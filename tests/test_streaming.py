"""Tests for streaming jobs, including a worst-case failure between batch write and checkpoint."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward_tables import card_id
from tests.building import get_query_plan, rejected, to_sorted_tuples
from tests.comparing import assert_same_rows, run_sql
from vicinage.embedders import HashingEmbedder
from vicinage.plans.corpora import ARTICLE_PAGES
from vicinage.queries import streams
from vicinage.queries.expected import expected_sql
from vicinage.queries.tables import SCHEMAS
from vicinage.store import KeyedTable
from vicinage.streaming import inbox
from vicinage.streaming.inbox import catch_up, replay, waves_in_any_order
from vicinage.streaming.indexing import index_best_printings, index_new_rows
from vicinage.streaming.search import answer_requests


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail a job after its second micro-batch is written, then restart it from its checkpoint."""
    processed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise ConnectionError("stopped before the checkpoint")

        return original_foreach_batch(writer, process_then_crash)

    def catch_up_with_restart(*args):
        try:
            catch_up(*args)
        except StreamingQueryException:
            catch_up(*args)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(inbox, "catch_up", catch_up_with_restart)
    yield
    assert processed_batch_ids[:3] == [0, 1, 1]


@pytest.mark.parametrize(
    "name", [name for name in expected_sql() if name.startswith("stream_")]
)
def test_streams_are_idempotent_under_batch_retry_and_duplicate_delivery(
    awkward, crash_after_second_batch, monkeypatch, name
):
    def make_overlapping_batches(df, key):
        return [waves_in_any_order(df, key, 2)[1], df]

    monkeypatch.setattr(streams, "waves_in_any_order", make_overlapping_batches)
    result_df = getattr(streams, name)(awkward.spark, awkward.folder)
    assert_same_rows(result_df.toArrow(), run_sql(expected_sql()[name], awkward.folder))


def test_pages_are_embedded_once_and_invalid_rows_are_quarantined(
    store, embedder, tmp_path
):
    batches = [
        store.spark.createDataFrame(rows, "row_no long, id string, content string")
        for rows in (
            [
                (1, "p1", "first"),
                (2, None, "a"),
                (3, "toolong", "b"),
                (4, "toolong", "c"),
            ],
            [(5, "p1", "revised"), (6, "p2", "new")],
        )
    ]
    replay(
        batches, partial(index_new_rows, store, ARTICLE_PAGES, embedder), str(tmp_path)
    )
    assert embedder.texts.value == store.read("articles").count() == 2
    expected_reasons = [
        (2, "pageid: missing"),
        (3, "pageid: too_long"),
        (4, "pageid: too_long"),
    ]
    assert rejected(store, "articles", "row_no") == expected_reasons


def test_card_is_reembedded_only_for_higher_ranked_printing(store, embedder, tmp_path):
    printings = [
        (i, card_id(i), "Ember", "English", "Instant", "{R}", 1.0, text, "Q0")
        for i, text in enumerate(["Burn.", "Burn twice.", "Burn again."])
    ]
    batches = [
        store.spark.createDataFrame([printing], SCHEMAS["cards"])
        for printing in printings
    ]
    replay(batches, partial(index_best_printings, store, embedder), str(tmp_path))
    assert to_sorted_tuples(store.read("cards_by_name"), "name", "row_no") == [
        ("Ember", 1)
    ]
    assert embedder.texts.value == 4


def test_duplicate_query_text_is_embedded_once_per_batch(
    store, awkward, embedder, tmp_path
):
    requests = [(i, None, "words", "prix", 1 + i % 2) for i in range(20)]
    requests += [(20, None, "Words", "a", 1), (21, None, "words", None, 1)]
    requests += [(22, None, "words", "a", 0)]
    batch_df = store.spark.createDataFrame(requests, SCHEMAS["search_requests"])
    replay(
        [batch_df],
        partial(answer_requests, store, awkward.snapshots, embedder),
        str(tmp_path),
    )
    assert (store.read("request_hits").count(), embedder.texts.value) == (30, 1)
    expected_reasons = [
        (20, "unknown_collection"),
        (21, "no_text"),
        (22, "no_hits_wanted"),
    ]
    assert rejected(store, "requests", "request_id") == expected_reasons


def test_request_hits_join_uses_adaptive_query_execution(
    store, awkward, monkeypatch, tmp_path
):
    """AQE handles skew from a frequent query when the hits are too large to broadcast."""
    plans = []
    monkeypatch.setattr(
        KeyedTable, "append", lambda _, df, **kwargs: plans.append(get_query_plan(df))
    )
    job = partial(answer_requests, store, awkward.snapshots, HashingEmbedder())
    replay(
        waves_in_any_order(awkward["search_requests"], "request_id", 2),
        job,
        str(tmp_path),
    )
    assert ["AdaptiveSparkPlan" in plan for plan in plans] == [True, True]
