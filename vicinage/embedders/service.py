"""A client for embedding models served through a JSON API."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched

import numpy as np

from vicinage.embedders.base import DEFAULT_DIMENSION, Embedder, Encoder
from vicinage.errors import ServiceError

TOKEN_ENV_VAR = "VICINAGE_SERVICE_TOKEN"

# Sends (endpoint, headers, request body) and returns the response body.
Transport = Callable[[str, Mapping[str, str], bytes], bytes]

_TIMEOUT_SECONDS = 300
_NON_RETRYABLE_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
)


def post(endpoint: str, headers: Mapping[str, str], body: bytes) -> bytes:
    """Send an HTTP POST and return the response body. Headers are not forwarded on redirects."""
    request = urllib.request.Request(endpoint, data=body, method="POST")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read()


@dataclass(frozen=True)
class ServiceEmbedder:
    """Sends `{"model", "input": [texts]}` and parses `{"embeddings": [vectors]}`.

    Each executor reads the access token from the environment variable named by `token_variable`,
    so it never appears in a query plan, task or message. Failed requests and malformed responses
    are retried with exponential backoff, up to `attempts` tries in total, before the job fails.
    """

    endpoint: str
    name: str
    dimension: int = DEFAULT_DIMENSION
    request_size: int = 64
    attempts: int = 4
    pause_seconds: float = 0.5
    token_variable: str = TOKEN_ENV_VAR
    transport: Transport = post

    def __post_init__(self) -> None:
        if self.request_size < 1 or self.attempts < 1:
            raise ValueError("request_size and attempts must be at least 1")

    def open(self) -> Encoder:
        headers = {"Content-Type": "application/json"}
        if token := os.environ.get(self.token_variable, "").strip():
            headers["Authorization"] = f"Bearer {token}"

        def encode(texts: Sequence[str]) -> np.ndarray:
            results = [
                self._request(batch, headers)
                for batch in batched(texts, self.request_size)
            ]
            return np.concatenate(results) if results else np.zeros((0, self.dimension))

        return encode

    def _request(self, texts: Sequence[str], headers: Mapping[str, str]) -> np.ndarray:
        body = json.dumps({"model": self.name, "input": texts}).encode()
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                return self._vectors(
                    self.transport(self.endpoint, headers, body), len(texts)
                )
            except ServiceError as error:
                failure = str(error)
            except urllib.error.HTTPError as error:
                failure = f"HTTP status {error.code}"
                if error.code in _NON_RETRYABLE_STATUSES:
                    break
            except (OSError, HTTPException, ValueError) as error:
                # Report only the exception type: the transport's message could leak the headers.
                failure = type(error).__name__
        raise ServiceError(
            f"model {self.name!r} failed after {attempt + 1} attempts: {failure}"
        )

    def _vectors(self, response_body: bytes, count: int) -> np.ndarray:
        try:
            with np.errstate(over="ignore"):
                vectors = np.array(json.loads(response_body)["embeddings"], np.float32)
        except (ValueError, TypeError, KeyError):
            raise ServiceError(
                "the answer holds no list of equally long vectors"
            ) from None
        if vectors.shape != (count, self.dimension):
            raise ServiceError(
                f"expected {(count, self.dimension)} numbers, got {vectors.shape}"
            )
        if not np.isfinite(vectors).all():
            raise ServiceError("the answer holds elements that are not finite numbers")
        return vectors


@dataclass
class InProcessService:
    """A transport backed by a local model, for dry runs without a server or a port."""

    model: Embedder

    @cached_property
    def _encode(self) -> Encoder:
        return self.model.open()

    def __call__(self, endpoint: str, headers: Mapping[str, str], body: bytes) -> bytes:
        request = json.loads(body)
        vectors = self._encode(request["input"])
        return json.dumps(
            {"model": request["model"], "embeddings": vectors.tolist()}
        ).encode()
