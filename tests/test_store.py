"""Tests for collection constraints, commits, creation and deletion."""

import math
from dataclasses import replace

import pytest

from tests.awkward_tables import card_id
from tests.building import to_sorted_tuples
from vicinage.embedders import HashingEmbedder
from vicinage.errors import (
    ConstraintError,
    NotAVectorStoreError,
    ModelMismatchError,
    UnknownCollectionError,
)
from vicinage.runtime import configured_with
from vicinage.store import CARDS, STANDARD_SPECS, WORDS, Field, VectorStore
from vicinage.store.table import COMPACT_AFTER

ONE, TWO = [1.0, 0.0], [0.0, 2.0]
SMALL_WORDS, SMALL_CARDS = (replace(spec, dimension=2) for spec in (WORDS, CARDS))
INITIAL_ROWS = [("chat", "fr", ONE), ("été", "fr", None), (None, "fr", ONE)]


@pytest.fixture
def entries(spark):
    return lambda *rows: spark.createDataFrame(rows, SMALL_WORDS.schema).coalesce(2)


@pytest.fixture
def words(store, entries):
    collection = store.ensure(SMALL_WORDS)
    collection.insert(entries(*INITIAL_ROWS))
    return collection


def test_create_persists_specs_and_preserves_existing_data(store, words):
    store.create()
    store.create()
    assert store.table_names() == ["articles", "cards", "definitions", "words"]
    assert store.collection("cards").spec == CARDS
    assert (words.spec, to_sorted_tuples(words.read())) == (SMALL_WORDS, INITIAL_ROWS)


def test_insert_new_skips_existing_keys_and_deduplicates_non_null_keys(words, entries):
    keyed_rows = [("chat", "a", TWO), ("Chat", "b", TWO), ("Chat", "a", ONE)]
    incoming_df = entries(*keyed_rows, *[(None, "z", TWO)] * 2)
    words.insert_new(incoming_df, order=["language"])
    assert to_sorted_tuples(words.read()) == [
        ("Chat", "a", ONE),
        *INITIAL_ROWS,
        *[(None, "z", TWO)] * 2,
    ]


@pytest.mark.parametrize(
    ("row", "message"),
    [
        (("chat", "en", TWO), "'chat' is stored"),
        (("neuf", "en", TWO), "'neuf' is repeated"),
        (("x" * 30 + " ", "fr", TWO), "word: too_long"),
        (("mot", "fra", TWO), "language: too_long"),
        (("mot", "fr", [1.0]), "embedding: wrong_length"),
        (("mot", "fr", [1.0, math.nan]), "embedding: bad_element"),
    ],
)
def test_constraint_violation_aborts_entire_insert(words, entries, row, message):
    with pytest.raises(ConstraintError, match=message):
        words.insert(entries(("neuf", "fr", ONE), row))
    assert to_sorted_tuples(words.read()) == INITIAL_ROWS


@pytest.mark.parametrize(
    "uuid", [None, card_id(0xA).upper(), card_id(1) + "\n", card_id(2)]
)
def test_cards_require_valid_unique_uuid(store, tmp_path, uuid):
    rows = [(card_id(2), "Tide", ONE, TWO), (uuid, "Ember", ONE, TWO)]
    with pytest.raises(ConstraintError):
        store.ensure(SMALL_CARDS).insert(
            store.spark.createDataFrame(rows, CARDS.schema)
        )
    assert not list(tmp_path.glob("*/cards__commits/commit_no=*"))


def test_last_write_wins_with_snapshot_isolation(words, entries):
    snapshot_df = words.read()
    words.upsert(entries(("chat", "en", TWO), ("neuf", "fr", ONE)))
    words.delete(
        entries(("été", None, None), ("neuf", None, None), INITIAL_ROWS[2]).select(
            "word"
        )
    )
    words.insert(entries(("neuf", "de", TWO)))
    expected = [("chat", "en", TWO), ("neuf", "de", TWO)]
    assert to_sorted_tuples(words.read()) == expected
    assert words.table.retired_commits() == []

    words.compact(keep_retired=True)
    assert to_sorted_tuples(words.read()) == expected
    assert words.table.retired_commits() == [1, 2, 3, 4]
    assert to_sorted_tuples(snapshot_df) == INITIAL_ROWS


def test_spark_sql_returns_only_current_rows(store, words, entries):
    def select_all():
        return to_sorted_tuples(store.spark.sql(f"SELECT * FROM {store.name}.words"))

    assert select_all() == INITIAL_ROWS
    words.upsert(entries(("chat", "en", TWO)))
    words.delete(entries(INITIAL_ROWS[1]).select("word"))
    with pytest.raises(ConstraintError):
        words.upsert(entries(("chat", "de", ONE), ("mot", "too long", ONE)))
    assert select_all() == [("chat", "en", TWO), INITIAL_ROWS[2]]
    words.replace(entries(INITIAL_ROWS[1]))
    assert select_all() == [INITIAL_ROWS[1]]


def test_compaction_deletes_only_commits_from_current_application(
    words, entries, tmp_path, monkeypatch
):
    def list_partitions():
        return sorted(
            path.name[-1] for path in tmp_path.glob("*/words__commits/commit_no=*")
        )

    words.compact()
    assert list_partitions() == ["2"]
    monkeypatch.setattr("pyspark.SparkContext.applicationId", "a later application")
    words.upsert(entries(INITIAL_ROWS[0]))
    words.compact()
    assert (list_partitions(), words.table.retired_commits()) == (["2", "4"], [2])
    assert to_sorted_tuples(words.read()) == INITIAL_ROWS


def test_repeated_upserts_trigger_auto_compaction(spark, words, entries, tmp_path):
    with configured_with(spark, COMPACT_AFTER.key, "2"):
        for i in range(6):
            words.upsert(entries(("chat", str(i), TWO)))
    assert to_sorted_tuples(words.read()) == [("chat", "5", TWO), *INITIAL_ROWS[1:]]
    assert len(list(tmp_path.glob("*/words__commits/commit_no=*"))) == 4


def test_uncommitted_files_are_not_visible_to_readers(words, entries, monkeypatch):
    def fail_commit(*_):
        raise ConnectionError("stopped between writing and publishing")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("vicinage.store.table._extended", fail_commit)
        words.insert(entries(("lost", "fr", ONE)))
    words.insert(entries(("after", "fr", ONE)))
    assert to_sorted_tuples(words.read()) == [("after", "fr", ONE), *INITIAL_ROWS]
    assert words.table.retired_commits() == [2]


def test_collection_is_pinned_to_first_embedding_model(store, entries, embedder):
    collection = store.ensure(SMALL_WORDS)
    collection.insert(entries(INITIAL_ROWS[0]), made_by=HashingEmbedder(2))
    for other_embedder in (replace(embedder, dimension=2), HashingEmbedder(3)):
        with pytest.raises(ModelMismatchError):
            collection.insert(entries(INITIAL_ROWS[1]), made_by=other_embedder)


def test_added_attribute_is_null_for_existing_rows(words):
    for _ in range(2):
        words.add_attributes(Field("row_no", "bigint"))
    assert to_sorted_tuples(words.read(), "word", "row_no") == [
        (row[0], None) for row in INITIAL_ROWS
    ]


def test_reset_collection_deletes_only_its_own_data(store, words, entries, tmp_path):
    other_collection = store.ensure(replace(SMALL_WORDS, name="other"))
    other_collection.insert(entries(*INITIAL_ROWS))
    store.reset_collection("words")
    assert (words.spec, words.read().count()) == (SMALL_WORDS, 0)
    assert not list(tmp_path.glob("*/words__commits/**/*.parquet"))
    assert to_sorted_tuples(other_collection.read()) == INITIAL_ROWS


@pytest.mark.parametrize("name", ["cards", "Words", "notes", "words; DROP TABLE words"])
def test_reset_unknown_collection_raises_without_side_effects(store, name):
    store.ensure(SMALL_WORDS)
    store.ensure_table("notes", "note string", ["note"])
    with pytest.raises(UnknownCollectionError):
        store.reset_collection(name)
    assert store.table_names() == ["notes", "words"]


def test_reset_store_preserves_unrelated_files(store, words, tmp_path):
    (tmp_path / "keep.txt").write_text("not the store's")
    VectorStore(store.spark, store.name).reset()
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["keep.txt"]
    assert len(list(tmp_path.glob("*.db"))) == 1
    assert {row.row_count for row in store.describe().collect()} == {0}


def test_reset_creates_missing_store(store):
    store.reset()
    assert len(store.table_names()) == len(STANDARD_SPECS)


def test_reset_rejects_non_vector_store_database(spark):
    spark.sql("CREATE DATABASE payroll")
    with pytest.raises(NotAVectorStoreError):
        VectorStore(spark, "payroll").reset()
    assert spark.catalog.databaseExists("payroll")
