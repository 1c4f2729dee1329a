"""Slow, obvious versions of what the jobs compute, in plain Python and NumPy."""

import hashlib
import io
import unicodedata
import zipfile
from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq

Vectors = Mapping[object, np.ndarray]

_LEXICON_COLUMNS = ("ortho", "lemme", "cgram", "nombre")


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_valid_vectors(data_dir: str, table: str, column: str = "embedding") -> dict:
    """The complete, finite vectors of a table under its non-null first column, in key order."""
    stored = pq.read_table(f"{data_dir}/{table}.parquet")
    pairs = zip(stored[0].to_pylist(), stored[column].to_numpy())
    kept = {
        key: vector.astype(np.float64)
        for key, vector in pairs
        if key is not None and np.shape(vector) == (1024,) and np.isfinite(vector).all()
    }
    return dict(sorted(kept.items()))


def read_first_row_per_key(data_dir: str, table: str, key: str) -> dict[object, dict]:
    latest_first = sorted(read_rows(data_dir, table), key=lambda row: -row["row_no"])
    return {row[key]: row for row in latest_first}


def round_to_six_decimals(value: float) -> float:
    return float(np.sign(value) * np.floor(abs(value) * 1e6 + 0.5) / 1e6)


def euclidean_distance(one: np.ndarray, other: np.ndarray) -> float:
    return round_to_six_decimals(
        np.linalg.norm(np.subtract(one, other, dtype=np.float64))
    )


class BruteForceIndex:
    """Ranks a fixed set of vectors by subtracting each of them from the query."""

    def __init__(self, items: Vectors) -> None:
        self._keys = sorted(items)
        self._matrix = np.array([items[key] for key in self._keys], np.float64)

    def nearest(
        self, query: np.ndarray, k: int | None = None
    ) -> list[tuple[float, object]]:
        """(rounded distance, key) of the nearest `k` items; ties go to the smaller key."""
        if not self._keys:
            return []
        differences = self._matrix - query
        lengths = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        values = np.floor(lengths * 1e6 + 0.5) / 1e6
        return [
            (float(values[at]), self._keys[at])
            for at in values.argsort(stable=True)[:k]
        ]


def hashed_embedding(text: str, dimension: int = 1024) -> np.ndarray:
    vector = np.zeros(dimension)
    runs = groupby(
        text.lower(), lambda character: unicodedata.category(character)[0] in "LN"
    )
    for is_token, characters in runs:
        if is_token:
            number = int(hashlib.md5("".join(characters).encode()).hexdigest()[:8], 16)
            vector[number % dimension] += (-1) ** (number // dimension)
    return (vector / (np.linalg.norm(vector) or 1)).astype(np.float32)


def lexicon_records(data_dir: str, suffixes: tuple[str, ...]) -> list[dict]:
    records = []
    for file in read_rows(data_dir, "source_files"):
        content = file["content"] if file["path"].endswith(suffixes) else None
        if content and file["path"].endswith(".zip"):
            try:
                content = zipfile.ZipFile(io.BytesIO(content)).read("lexicon.tsv")
            except (zipfile.BadZipFile, KeyError):
                continue
        header, *lines = (content or b"").decode().replace("\r\n", "\n").split("\n")
        for number, line in enumerate(filter(None, lines), 1):
            fields = dict(zip(header.split("\t"), line.split("\t")))
            named = {name: fields.get(name) or None for name in _LEXICON_COLUMNS}
            records.append({"file_id": file["file_id"], "record_no": number, **named})
    return records
