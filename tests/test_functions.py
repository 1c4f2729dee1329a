"""Tests for column expressions over text, vectors and embedding service responses."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, lit

from tests.building import to_sorted_tuples, make_vector_df
from vicinage.functions.responses import parse_answers
from vicinage.functions.text import has_text, render_template, render_prompt, tokens
from vicinage.functions.vectors import (
    vector_fingerprint,
    format_vector,
    is_valid_vector,
    l2_distance,
    l2_norm,
    parse_vector,
    invalid_vector_reason,
)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate `expression` on a `value` column and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"at int, value {data_type}")
    return [
        result
        for _, result in to_sorted_tuples(df.select("at", expression.alias("result")))
    ]


def test_has_text_accepts_whitespace(spark):
    assert evaluate(spark, has_text("value"), [None, "", " ", "a"]) == [
        False,
        False,
        True,
        True,
    ]


def test_tokens_are_lowercase_alphanumeric_sequences(spark):
    actual = evaluate(spark, tokens("value"), ["L'Été_2025, ½!", "?!", None])
    assert actual == [["l", "été", "2025", "½"], [], None]


def test_number_formatting_matches_python(spark):
    numbers = [0.0625, 0.0125, 1.0005, 1e7, 0.0, -2.5, math.inf, -math.inf, math.nan]
    formatted = evaluate(
        spark, render_template("[{value:.3f}]"), [*numbers, None], "double"
    )
    assert formatted == [*(f"[{number:.3f}]" for number in numbers), "[None]"]


def test_templates_neither_escape_nor_interpret_values(spark):
    assert evaluate(spark, render_template('{{"{value}"}}'), ['%s {x} "']) == [
        '{"%s {x} ""}'
    ]


def test_prompt_propagates_null_only_for_bare_placeholder(spark):
    assert evaluate(spark, render_prompt("{value}"), [None]) == [None]
    assert evaluate(spark, render_prompt("{value}."), [None]) == ["None."]


def test_unsupported_format_spec_raises(spark):
    with pytest.raises(ValueError, match="unsupported format"):
        render_template("{value:>10}")


def test_vector_validation_reports_each_failure_reason(spark):
    vectors = [
        [1.0, 2.0],
        None,
        [1.0],
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    reasons = [None, "missing", *["wrong_length"] * 2, *["bad_element"] * 3]
    reason_col = invalid_vector_reason("value", 2, if_null="missing")
    assert evaluate(spark, reason_col, vectors, "array<float>") == reasons
    assert (
        evaluate(spark, is_valid_vector("value", 2), vectors, "array<float>")
        == [True] + [False] * 6
    )


def test_parse_vector_requires_single_well_formed_numeric_array(spark):
    assert evaluate(spark, parse_vector("value"), [" [0.5,\n-1e1] ", "[]"]) == [
        [0.5, -10.0],
        [],
    ]
    malformed = [
        None,
        "",
        "null",
        "1",
        "[1,2",
        "[1,2]]",
        "[1] [2]",
        '[1,"2"]',
        "[NaN]",
        "[[1]]",
    ]
    assert evaluate(spark, parse_vector("value"), malformed) == [None] * len(malformed)


def test_finite_floats_round_trip_through_format_and_parse(spark):
    floats = (
        np.random.default_rng(0)
        .integers(0, 2**32, (20, 500), np.uint32)
        .view(np.float32)
    )
    df = make_vector_df(spark, np.where(np.isfinite(floats), floats, np.float32(-0.0)))
    round_trip_df = df.withColumn("vector", parse_vector(format_vector("vector")))
    assert to_sorted_tuples(round_trip_df) == to_sorted_tuples(df)


def test_fingerprint_is_order_sensitive_and_ignores_sign_of_zero(spark):
    vectors = [[0.0, 1.0], [-0.0, 1.0], [1.0, 0.0]]
    pos_zero, neg_zero, swapped = evaluate(
        spark, vector_fingerprint("value"), vectors, "array<float>"
    )
    assert pos_zero == neg_zero != swapped


def test_l2_distance_and_norm(spark):
    vectors = [[4.0, 5.0], None]
    ones = array(lit(1.0), lit(1.0))
    assert evaluate(spark, l2_distance("value", ones), vectors, "array<float>") == [
        5.0,
        None,
    ]
    assert evaluate(spark, l2_norm("value"), vectors, "array<float>") == [
        math.sqrt(41),
        None,
    ]
    with pytest.raises(PythonException, match="differ in length"):
        evaluate(spark, l2_distance("value", ones), [[1.0]], "array<float>")


def test_response_parsing_is_strict_but_does_not_raise(spark):
    # Synthetic responses, most of them deliberately malformed.
    expected = {
        '{"embeddings": [[1, 2], [3]], "total_duration": 9, "x": 0}': (
            [[1, 2], [3]],
            None,
            9,
        ),
        '{"embeddings": [["a", 2], [3]]}': ([[None, None], [3]], None, None),
        '{"embeddings": [[1e39]]}': ([[math.inf]], None, None),
        '{"error": "busy"}': (None, "busy", None),
        '{"error": 503}': (None, None, None),
        '{"embeddings": [[1]], "error": "cut"': (None, None, None),
        '{"embeddings": [[1]]} and more': (None, None, None),
        '[{"embeddings": [[1]]}]': (None, None, None),
    }
    responses_df = spark.createDataFrame(
        [(body, body) for body in expected], "sent string, body string"
    )
    assert {
        row[0]: row[1:] for row in parse_answers(responses_df).collect()
    } == expected


@pytest.mark.parametrize(
    "tail", [',"x":1', ',"value":[3]', ',"complete":true}]', "],[3"]
)
def test_parse_vector_rejects_trailing_json_fragments(spark, tail):
    assert spark.range(1).select(parse_vector(lit(f"[1,2]{tail}"))).first()[0] is None


@pytest.mark.parametrize(
    ("body", "vectors"),
    [
        ('{"embeddings":[[0.5]]},"x":1', None),
        ('{"embeddings":["[0.5]",[1]]}', [None, [1.0]]),
    ],
)
def test_only_arrays_in_well_formed_responses_parse_as_vectors(spark, body, vectors):
    parsed_df = parse_answers(spark.range(1).withColumn("body", lit(body)))
    assert parsed_df.first().embeddings == vectors
