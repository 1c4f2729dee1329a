"""Tests for loading saved model responses into the store."""

import json

import numpy as np
from pyspark.sql.functions import col, isnotnull

from tests.building import rejected, to_sorted_tuples
from vicinage.plans import loading
from vicinage.store import CARDS, STANDARD_SPECS, WORDS


def expected_collection_rows(responses_df, num_vectors: int) -> list[tuple]:
    """Return the collection rows expected from the deduplicated responses."""
    return [
        (
            key,
            detail,
            *np.float32(json.loads(body)["embeddings"][:num_vectors]).tolist(),
        )
        for key, detail, body in to_sorted_tuples(
            responses_df.distinct(), "item_key", "detail", "body"
        )
    ]


def test_every_response_is_written_to_exactly_one_output(spark, awkward, tmp_path):
    responses_df = awkward["model_responses"]
    violations_df = loading.validate(responses_df, STANDARD_SPECS, str(tmp_path))
    valid_ids, invalid_ids = (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / name)), "response_id")
        for name in ("passing", "failing")
    )
    assert set(invalid_ids) == set(to_sorted_tuples(violations_df, "response_id"))
    assert sorted(valid_ids + invalid_ids) == sorted(
        set(to_sorted_tuples(responses_df, "response_id"))
    )


def test_load_appends_new_responses_and_reload_skips_existing_keys(awkward):
    store = awkward.new_store(WORDS)
    responses_df = awkward["model_responses"]
    words = store.collection("words")
    start_commit = words.last_commit
    outcomes_df = loading.load_skipping_existing(store, responses_df, ["words"])
    inserted_df = responses_df.join(
        outcomes_df.filter("outcome = 'inserted'"), "response_id", "left_semi"
    )
    appended_rows = to_sorted_tuples(words.read(after=start_commit))
    assert sorted(appended_rows, key=str) == sorted(
        expected_collection_rows(inserted_df, 1), key=str
    )

    non_null_key_rows = to_sorted_tuples(words.read().filter(isnotnull("word")))
    loading.load_skipping_existing(store, responses_df, ["words"])
    assert to_sorted_tuples(words.read().filter(isnotnull("word"))) == non_null_key_rows
    rejected_ids = to_sorted_tuples(
        outcomes_df.filter("outcome = 'rejected'"), "response_id"
    )
    assert [
        entry[:1] for entry in rejected(store, "responses", "response_id")
    ] == rejected_ids


def test_load_rejects_responses_from_a_different_model(store, awkward):
    store.ensure(WORDS).replace(awkward["word_vectors"], model="tesselmark-r1")
    other_model_df = awkward["model_responses"].filter(col("model") == "tesselmark-r2")
    outcomes_df = loading.load_skipping_existing(store, other_model_df, ["words"])
    assert set(to_sorted_tuples(outcomes_df, "outcome")) == {("rejected",)}


def test_strict_load_writes_no_rows_from_rejected_batches(awkward):
    store = awkward.new_store(CARDS)
    responses_df = awkward["model_responses"]
    start_commit = store.collection("cards").last_commit
    batches_df = loading.load_batches_strictly(store, responses_df, "cards")
    accepted_df = responses_df.filter("collection = 'cards'").join(
        batches_df.filter("accepted"), "batch_id"
    )
    assert (
        to_sorted_tuples(store.collection("cards").read(after=start_commit))
        == expected_collection_rows(accepted_df, 2)
        != []
    )
    reasons = {reason for _, reason in rejected(store, "batches", "response_id")}
    assert {
        f"item_key: {reason}"
        for reason in ("stored", "repeated", "missing", "malformed")
    } <= reasons
