"""Tests for the hashing, service and trained embedders, and for embedding a DataFrame column."""

import json
import pickle
import urllib.error
import urllib.request
from dataclasses import replace
from io import BytesIO

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, size

from tests.brute_force import hashed_embedding
from tests.building import to_sorted_tuples
from vicinage.embedders import HashingEmbedder, InProcessService, ServiceEmbedder
from vicinage.embedders.service import TOKEN_ENV_VAR
from vicinage.errors import ServiceError
from vicinage.operators.embedding import embed

# Dummy token for these tests; not a real credential.
TOKEN = "made-up-token"
TEXTS = [f"text {number} été" for number in range(7)]
MODEL = HashingEmbedder(8)
SERVICE = ServiceEmbedder("https://embed.example/v1", "small", 8, pause_seconds=0)


class ScriptedTransport:
    """Fake transport that replays scripted responses or errors, then delegates to InProcessService."""

    def __init__(self, *script):
        self.script, self.requests = list(script), []

    def __call__(self, endpoint, headers, body):
        self.requests.append(json.loads(body))
        if not self.script:
            return InProcessService(MODEL)(endpoint, headers, body)
        outcome = self.script.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome


@settings(deadline=None, database=None)
@given(st.text())
def test_hashing_embedder_matches_reference_for_any_text(text):
    assert np.array_equal(
        np.float32(HashingEmbedder().open()([text])[0]), hashed_embedding(text)
    )


def test_embed_deduplicates_model_inputs_and_skips_nulls(spark, embedder):
    texts_df = spark.createDataFrame(
        [("a",), (None,), ("a",), ("",)], "text string"
    ).coalesce(1)
    embedded_df = texts_df.withColumn("vector", embed("text", embedder))
    filtered_df = embedded_df.filter(isnull("vector") | (size("vector") > 0))
    expected_vector = hashed_embedding("a").tolist()
    assert to_sorted_tuples(filtered_df) == [
        ("", [0.0] * 1024),
        ("a", expected_vector),
        ("a", expected_vector),
        (None, None),
    ]
    assert embedder.texts.value == 2


@pytest.mark.parametrize("request_size", [1, 3, 100])
def test_embeddings_are_independent_of_request_size_and_retries(request_size):
    transport = ScriptedTransport(
        TimeoutError(), b'{"error": "busy"}', b'{"embeddings": [[0.5'
    )
    service = replace(SERVICE, request_size=request_size, transport=transport)
    assert np.array_equal(service.open()(TEXTS), np.float32(MODEL.open()(TEXTS)))
    assert transport.requests[0] == {"model": "small", "input": TEXTS[:request_size]}


@pytest.mark.parametrize(
    "vectors",
    [[], [[0] * 8] * 2, [[0] * 7], [[None] * 8], [[1e39] * 8], [[0] * 8, [0]]],
)
def test_invalid_response_is_retried_up_to_max_attempts(vectors):
    transport = ScriptedTransport(*[json.dumps({"embeddings": vectors}).encode()] * 9)
    with pytest.raises(ServiceError, match="after 3 attempts"):
        replace(SERVICE, attempts=3, transport=transport).open()(["one"])
    assert len(transport.requests) == 3


def test_authentication_failure_is_not_retried():
    transport = ScriptedTransport(
        urllib.error.HTTPError(SERVICE.endpoint, 401, "no", {}, None)
    )
    with pytest.raises(ServiceError, match="401"):
        replace(SERVICE, transport=transport).open()(["one"])


def test_token_is_sent_but_not_leaked_in_errors_or_pickles(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.full_url, request.method, request.get_header("Authorization"))
        )
        return BytesIO(json.dumps({"embeddings": [[0] * 8]}).encode())

    monkeypatch.setenv(TOKEN_ENV_VAR, TOKEN)
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    SERVICE.open()(["one"])
    assert sent_requests == [(SERVICE.endpoint, "POST", f"Bearer {TOKEN}")]

    with pytest.raises(ServiceError) as exc_info:
        replace(
            SERVICE, attempts=1, transport=ScriptedTransport(ValueError(TOKEN))
        ).open()(["one"])
    assert (
        TOKEN
        not in f"{exc_info.value} {exc_info.value.__context__} {pickle.dumps(SERVICE)}"
    )
