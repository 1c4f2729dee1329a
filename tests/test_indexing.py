"""Tests for indexing and maintenance: row selection, rejected records and idempotency."""

import os
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tests.awkward_tables import card_id
from tests.brute_force import hashed_embedding
from tests.building import get_query_plan, rejected, to_sorted_tuples
from vicinage import api
from vicinage.plans import maintenance
from vicinage.plans.corpora import ARTICLE_PAGES, ENGLISH_NOUNS
from vicinage.store import ARTICLES, DEFINITIONS, WORDS


@pytest.fixture
def articles(spark):
    def make_articles_df(*pages):
        rows = [(row_no, *page) for row_no, page in enumerate(pages)]
        return spark.createDataFrame(rows, "row_no long, id string, content string")

    return make_articles_df


def test_indexes_first_definition_per_noun_in_source_order(store, embedder, tmp_path):
    (tmp_path / "10.csv").write_text("Bank,n.,Keeper of money\nOxen,n. pl.,Cattle\n")
    (tmp_path / "9.csv").write_text(
        'word,pos,definition\nBank,v. t.,To heap up\nBank,n.,"Edge of a river, or lake"\n'
        f'Bank,n.,A bench\nbank,n.,"A ""row"" of\noars"\nVoid,n.,\n{"x" * 31},n.,Long\n'
    )
    api.index_definitions(str(tmp_path), store, embedder)
    prompts = ["Bank: Edge of a river, or lake", "Void: ", 'bank: A "row" of\noars']
    assert to_sorted_tuples(store.read("definitions")) == [
        (prompt[:4], "en", hashed_embedding(prompt).tolist()) for prompt in prompts
    ]
    assert embedder.texts.value == 3

    assert api.index_definitions(str(tmp_path), store, embedder).added.count() == 0
    assert embedder.texts.value == 3
    assert rejected(store, "definitions", "word") == [("x" * 31, "word: too_long")]


def test_one_printing_per_new_card_name_is_indexed_and_searchable(
    store, embedder, tmp_path
):
    schema = "uuid string, name string, language string, manaCost string, text string"
    printings = [
        (card_id(1), "Ember", "English", "{R}", "Burn."),
        (card_id(3), "Ember", "English", "{R}", "Burn again."),
        (card_id(2), "Ember", "English", None, "Burn twice."),
        (card_id(4), "Ember", "French", "{R}", "Brûle deux fois."),
        (card_id(5), "Blank", "English", None, ""),
        (card_id(6), "Known", "English", "{G}", "New, longer text."),
        (card_id(9), "Taken", "English", "{G}", "Text."),
        (card_id(7), "Twin", "English", "{G}", "Text."),
        (card_id(7), "Other twin", "English", "{G}", "Text."),
        (None, "Unnumbered", "English", "{G}", "Text."),
    ]
    catalogue_path = str(tmp_path / "catalogue")
    store.spark.createDataFrame(printings, schema).write.parquet(catalogue_path)
    existing_df = store.spark.createDataFrame(
        [(card_id(9), "Known", "English", "", "Old.")], schema
    )
    existing_df.write.parquet(f"{catalogue_path}-earlier")

    prompts = {"full_embedding": "{name} costs {mana_cost}"}
    api.index_cards(f"{catalogue_path}-earlier", store, embedder, prompts)
    result = api.index_cards(catalogue_path, store, embedder, prompts)
    assert to_sorted_tuples(result.added, "uuid") == [(card_id(2),)]
    assert embedder.texts.value == 4
    assert dict(rejected(store, "cards", "name")) == {
        "Taken": "uuid: stored",
        "Twin": "uuid: repeated",
        "Other twin": "uuid: repeated",
        "Unnumbered": "uuid: missing",
    }
    base_hit, full_hit = api.search_cards(
        catalogue_path, "ember costs None", 1, store, embedder
    ).collect()
    assert (base_hit.view, full_hit.label) == ("base", "[0.000] Ember: Burn twice.")
    full_hits_df = api.search(
        "cards", "known costs", 1, store, embedder, "full_embedding"
    )
    assert to_sorted_tuples(full_hits_df) == [(1, "Known", 0.0)]


def test_source_without_row_numbers_falls_back_to_file_order(store, articles, tmp_path):
    pages_df = articles(
        ("p1", "first"), ("p1", "second"), (None, "a"), (None, "a"), ("p2", None)
    )
    pages_df.drop("row_no").coalesce(1).write.parquet(str(tmp_path / "articles"))
    result = api.index_articles(str(tmp_path / "articles"), store)
    expected = [("p1", "first"), ("p2", None), (None, "a"), (None, "a")]
    assert to_sorted_tuples(result.added, "pageid", "content") == expected
    assert api.search("articles", "First!", store=store).first()[1:] == ("p1", 0.0)


def test_source_scan_uses_predicate_pushdown_and_column_pruning(awkward):
    assert "EqualTo(pos,n.)" in get_query_plan(
        ENGLISH_NOUNS.candidates(awkward["dictionary_entries"])
    )
    plan = get_query_plan(ARTICLE_PAGES.candidates(awkward["articles"]))
    assert "ReadSchema: struct<row_no:bigint,id:string,content:string>" in plan


def test_refresh_upserts_only_new_and_updated_pages(awkward, embedder):
    collection = awkward.new_store(ARTICLES).collection("articles")
    before = to_sorted_tuples(collection.read())
    changed_df = maintenance.refresh_articles(collection, awkward["articles"], embedder)
    after = to_sorted_tuples(collection.read(), *ARTICLES.columns)
    assert dict(after) == dict(before) | dict(
        to_sorted_tuples(changed_df, "pageid", "embedding")
    )
    assert len(after) == len(dict(after)) and embedder.texts.value <= changed_df.count()

    maintenance.refresh_articles(collection, awkward["articles"], embedder)
    assert to_sorted_tuples(collection.read(), *ARTICLES.columns) == after


def test_prune_orphans_keeps_only_rows_present_in_source(awkward):
    collection = awkward.new_store(DEFINITIONS).collection("definitions")
    source_df = awkward["dictionary_entries"]
    matched_df = collection.read().join(
        source_df.filter(col("pos") == "n."), "word", "left_semi"
    )
    assert maintenance.prune_orphans(collection, ENGLISH_NOUNS, source_df).count() > 1
    assert to_sorted_tuples(collection.read()) == to_sorted_tuples(matched_df)
    assert maintenance.prune_orphans(collection, ENGLISH_NOUNS, source_df).count() == 0


def test_merge_collections_is_idempotent(store, awkward):
    snapshots = awkward.snapshots(WORDS, DEFINITIONS)
    first_result = to_sorted_tuples(
        maintenance.merge_collections(store, "vocabulary", *snapshots)
    )
    assert (
        to_sorted_tuples(maintenance.merge_collections(store, "vocabulary", *snapshots))
        == first_result
    )
