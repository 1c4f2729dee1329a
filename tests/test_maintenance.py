"""Tests that recurring jobs are incremental and embed only new or stale rows."""

from tests.building import to_sorted_tuples
from vicinage import api
from vicinage.plans import maintenance
from vicinage.plans.corpora import ENGLISH_CARDS, first_listings
from vicinage.plans.passages import split_passages
from vicinage.store import ARTICLES, CARDS


def test_second_refresh_is_a_no_op(awkward, embedder):
    collection = awkward.new_store(ARTICLES).collection("articles")
    assert maintenance.refresh_articles(
        collection, awkward["articles"], embedder
    ).count()
    embedded_count = embedder.texts.value
    rows = to_sorted_tuples(collection.read())
    assert maintenance.refresh_articles(
        collection, awkward["articles"], embedder
    ).isEmpty()
    assert (embedder.texts.value, to_sorted_tuples(collection.read())) == (
        embedded_count,
        rows,
    )


def test_prompt_change_reembeds_once_and_preserves_other_columns(awkward, embedder):
    collection = awkward.new_store(CARDS).collection("cards")
    source_df = first_listings(awkward["cards"], "name", "text")
    args = (
        source_df,
        ENGLISH_CARDS.prompts,
        {"base_embedding": "{name}: {text}"},
        embedder,
    )
    assert (
        maintenance.change_prompts(collection, *args).count()
        >= embedder.texts.value
        > 0
    )
    embedded_count = embedder.texts.value
    unchanged_cols = ("uuid", "name", "full_embedding")
    assert maintenance.change_prompts(collection, *args).isEmpty()
    assert embedder.texts.value == embedded_count
    assert to_sorted_tuples(collection.read(), *unchanged_cols) == to_sorted_tuples(
        awkward["card_vectors"], *unchanged_cols
    )


def test_interrupted_database_indexing_resumes_on_restart(
    spark, awkward, store, embedder
):
    database, table = awkward.new_database_table(CARDS)
    args = awkward.path("cards"), database, table, store, embedder
    interrupted = api.index_cards_in_database(*args, commits=2, stop_after=1).progress
    resumed = api.index_cards_in_database(*args).progress
    assert (resumed.done, resumed.left) == (interrupted.left, 0)
    row_count = database.read(spark, CARDS, table).rows.count()
    assert (
        row_count
        == awkward["card_vectors"].count() + interrupted.done + interrupted.left
    )


def test_split_passages_stops_once_end_of_text_is_reached(spark):
    rows = [
        (1, "a", "1 2\t3\r\n4 5"),
        (2, "b", "1 2 3 4 5 6"),
        (3, "c", " "),
        (4, "a", "later"),
    ]
    articles_df = spark.createDataFrame(rows, "row_no long, id string, content string")
    assert to_sorted_tuples(split_passages(articles_df, length=3, overlap=1)) == [
        ("a", 1, "1 2 3"),
        ("a", 2, "3 4 5"),
        ("b", 1, "1 2 3"),
        ("b", 2, "3 4 5"),
        ("b", 3, "5 6"),
    ]
