"""Tests for single-text search through the Python API, SQL and the CLI."""

import os
import re
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

import vicinage
from tests.brute_force import BruteForceIndex, hashed_embedding, read_valid_vectors
from tests.building import get_query_plan
from tests.comparing import assert_same_rows, run_sql
from vicinage import api, sql
from vicinage.errors import UnknownCollectionError
from vicinage.plans.retrieval import search_named_collections
from vicinage.queries.expected import expected_sql
from vicinage.store import ARTICLES, CARDS, DEFINITIONS, WORDS


class CoordinateEmbedder:
    """Stub embedder that parses text such as '2 2' into a 2D vector."""

    name, dimension = "coordinates", 2

    def open(self):
        return lambda texts: np.array([text.split() for text in texts], float)


def test_related_terms_are_ranked_by_distance_to_article_not_query(store):
    store.create(replace(spec, dimension=2) for spec in (ARTICLES, WORDS, DEFINITIONS))
    words = [
        ("beta", "fr", [1.0, 0.0]),
        ("gamma", None, [2.0, 2.0]),
        ("absent", "fr", None),
    ]
    store.ensure(WORDS).insert(store.spark.createDataFrame(words, WORDS.schema))
    assert (
        api.related_terms("2 2", store=store, embedder=CoordinateEmbedder()).count()
        == 0
    )

    pages = [("a1", [0.0, 0.0]), ("a2", [6.0, 8.0])]
    store.ensure(ARTICLES).insert(store.spark.createDataFrame(pages, ARTICLES.schema))
    terms = api.related_terms(
        "2 2", "https://pages.example/{id}=", store, CoordinateEmbedder()
    ).collect()
    assert {term.url for term in terms} == {"https://pages.example/{id}=a1"}
    expected_labels = [
        "[fr] (1.000) beta",
        "[None] (2.828) gamma",
        "[fr] (None) absent",
    ]
    assert [term.label for term in terms] == expected_labels


def test_search_raises_for_unknown_collection(store):
    store.create()
    with pytest.raises(UnknownCollectionError):
        api.search("glossary", "text", store=store)


def test_sql_search_binds_text_and_limit_as_parameters(awkward):
    text = "l'emploi'); -- :limit {items} /*"
    cards = awkward.snapshot(CARDS)
    brute_force = BruteForceIndex(
        read_valid_vectors(awkward.folder, "card_vectors", "base_embedding")
    )
    hits = sql.search_text(cards, api.DEFAULT_EMBEDDER, text, limit=7).collect()
    assert [(hit.dst, hit.uuid) for hit in hits] == brute_force.nearest(
        hashed_embedding(text), 7
    )


def test_sql_search_scans_all_partitions_without_shuffling_collection(store, awkward):
    store.ensure(ARTICLES).append(awkward["article_vectors"].repartition(8))
    snapshot = store.collection("articles").snapshot()
    assert snapshot.rows.rdd.getNumPartitions() > 1
    searches_df = awkward["saved_searches"]
    # A limit above 1000 adds a second candidate ranking stage.
    for queries_df, ranking_stages in (searches_df.filter("max_hits <= 1000"), 1), (
        searches_df,
        2,
    ):
        hits_df = sql.search_texts(snapshot, api.DEFAULT_EMBEDDER, queries_df)
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((\w+)", get_query_plan(hits_df)
        )
        assert shuffle_keys == ["search_id"] * ranking_stages
    assert_same_rows(
        hits_df.toArrow(), run_sql(expected_sql()["sql_text_search"], awkward.folder)
    )


def test_store_persists_across_cli_invocations(tmp_path):
    def run_cli(*args: str) -> str:
        env = {**os.environ, "PYTHONPATH": str(Path(vicinage.__file__).parents[1])}
        command = [sys.executable, "-m", "vicinage", *args]
        return subprocess.check_output(
            command, cwd=tmp_path, env=env, timeout=300
        ).decode()

    (tmp_path / "nouns.csv").write_text(
        "Bank,n.,Edge of a river\nOar,n.,A pole for rowing\n"
    )
    run_cli("index", "definitions", "nouns.csv")
    stdout = run_cli("search", "definitions", "rowing pole", "1")
    assert "Oar" in stdout and "Bank" not in stdout
