"""Vector collections stored as Parquet tables in a single Spark catalog database."""

from vicinage.store.collection import Collection, Snapshot, common_dimension
from vicinage.store.database import VectorStore
from vicinage.store.specs import (
    ARTICLES,
    CARDS,
    DEFINITIONS,
    STANDARD_SPECS,
    WORDS,
    CollectionSpec,
    Field,
)
from vicinage.store.table import KeyedTable

__all__ = [
    "ARTICLES",
    "CARDS",
    "DEFINITIONS",
    "STANDARD_SPECS",
    "WORDS",
    "Collection",
    "CollectionSpec",
    "Field",
    "KeyedTable",
    "Snapshot",
    "VectorStore",
    "common_dimension",
]
