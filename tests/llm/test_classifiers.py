"""Tests for language identification and the quality classifier, using synthetic text."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from vicinage.llm.boosting import fit_trees
from vicinage.llm.language import identify_language, train_language_model
from vicinage.llm.quality import (
    drop_low_quality,
    quality_score,
    text_statistics,
    train_quality_model,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["ka", "lo", "sch", "ür"],
    "cc": ["да", "не"],
}


def generate_language_text(lang: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def predict_languages(spark, model, texts):
    docs = documents(spark, list(enumerate(texts)))
    return [
        row[1]
        for row in sorted(docs.select("doc_id", identify_language(model)).collect())
    ]


def test_identifies_common_and_rare_languages_and_rejects_uncertain_predictions(spark):
    counts = {"aa": 900, "bb": 60, "cc": 12}
    rows = [
        (lang, generate_language_text(lang, 40, n))
        for lang, count in counts.items()
        for n in range(count)
    ]
    rows += [(None, "kalomi"), ("aa", None), ("dd", "1234"), rows[0]]
    training_df = with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )
    model = train_language_model(training_df.coalesce(2), sample_rows=300)
    assert model.languages == ("aa", "bb", "cc")

    mostly_bb_text = f"{generate_language_text('aa', 2000, -1)} {generate_language_text('bb', 200_000, -1)}"
    predictions = predict_languages(
        spark,
        model,
        [*(generate_language_text(lang, 15, -1) for lang in counts), mostly_bb_text],
    )
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        (lang, False) for lang in [*counts, "bb"]
    ]
    *no_letter_preds, unseen_lang_pred = predict_languages(
        spark, model, [None, "", "12 ٣ !? 😀", "言語"]
    )
    assert set(no_letter_preds) == {("und", 0.0, True)}
    assert unseen_lang_pred.lang in model.languages and unseen_lang_pred.rejected


def test_language_model_trains_on_every_word_of_long_text(spark):
    rng = random.Random(0)
    rare_words = {
        lang: ["".join(rng.choices(letters, k=8)) for _ in range(20)]
        for lang, letters in {"aa": "bcdefghj", "bb": "npqrsvwx"}.items()
    }
    rows = [
        (lang, "kalomi " * 20_000 + " ".join(words))
        for lang, words in rare_words.items()
    ]
    model = train_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )
    predictions = predict_languages(spark, model, rare_words["aa"] + rare_words["bb"])
    assert [pred.lang for pred in predictions] == ["aa"] * 20 + ["bb"] * 20


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(spark.createDataFrame([], "lang string, text string"))
    assert predict_languages(spark, model, ["kalomi"]) == [("und", 0.0, True)]
    assert predict_languages(spark, model, []) == []


def test_boosted_trees_learn_feature_interaction_and_match_manual_traversal():
    samples = np.random.default_rng(0).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(int)
    model = fit_trees(samples[:2000], labels[:2000])
    assert np.mean((model.probability(samples[2000:]) > 0.5) == labels[2000:]) > 0.96

    margin = model.base
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 1
        while node < len(leaves):
            node = 2 * node + (samples[0, features[node]] > thresholds[node])
        margin += leaves[node - len(leaves)]
    assert np.isclose(model.probability(samples[:1])[0], 1 / (1 + np.exp(-margin)))


def test_text_statistics_are_independent_of_batching():
    texts = ["a b.\n\na b.\nc", None, "", "\n", "Ünï 12 ##\n", "x" * 100]
    batch_stats = text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        single_stats = text_statistics(pa.array([text], pa.string()))
        assert {name: values[0] for name, values in single_stats.items()} == {
            name: values[i] for name, values in batch_stats.items()
        }
    assert (batch_stats["repeated_lines"][0], batch_stats["ended_lines"][0]) == (
        1 / 3,
        2 / 3,
    )
    assert batch_stats["repeated_words"][0] == 2 / 5


def test_drops_low_quality_rows_and_leaves_others_unchanged(spark):
    def make_text(n):
        return (
            generate_text(30 + n % 50, n)
            if n % 3
            else generate_text(30 + n % 50, n).replace(" ", "$$$ ")
        )

    label_rows = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (999, 0),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, quality int")
    )
    mostly_junk_text = generate_text(500, 0) + generate_text(200_000, 1).replace(
        " ", "$$$ "
    )
    rows = [
        *((n, make_text(n)) for n in range(200)),
        (None, make_text(1)),
        (1, make_text(1)),
        (300, mostly_junk_text),
    ]
    docs = documents(spark, rows)
    model = train_quality_model(docs, labels, sample_rows=100)
    expected = [row for row in docs.collect() if row.doc_id is None or row.doc_id % 3]
    assert drop_low_quality(docs, model, 0.3).collect() == expected
    null_row, empty_row = (
        documents(spark, [(1, None), (2, "")]).select(quality_score(model)).collect()
    )
    assert null_row == empty_row and 0 <= empty_row[0] <= 1


def test_quality_score_defaults_to_half_without_labels(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, empty_df.withColumn("quality", lit(1)))
    assert (
        documents(spark, [(1, "text")]).select(quality_score(model)).first()[0] == 0.5
    )
    assert drop_low_quality(empty_df, model, 0.3).collect() == []
