"""Persisted search indexes that serve queries without scanning every full vector."""

from vicinage.indexes.cell_index import CellIndex
from vicinage.indexes.code_index import CodeIndex

__all__ = ["CellIndex", "CodeIndex"]
