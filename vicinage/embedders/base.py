"""The embedding model interface used by jobs."""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np

DEFAULT_DIMENSION = 1024

# Maps texts to a matrix with one row per text, in input order.
Encoder = Callable[[Sequence[str]], np.ndarray]


class Embedder(Protocol):
    """A lightweight, picklable model specification that is sent to every task."""

    @property
    def name(self) -> str:
        """The embedding space identifier. Collections record it and reject other models."""

    @property
    def dimension(self) -> int:
        """The number of elements in each embedding vector."""

    def open(self) -> Encoder:
        """Initialize clients or load weights. Called once per task, on the executor."""
