"""Helpers for running expected-result SQL and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vicinage.queries.tables import SCHEMAS

# Allow for differences in summation order; rounded values and float32 vectors still match exactly.
_TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_glob = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(file_glob).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _in_order(actual)
    expected = _in_order(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _in_order(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in scalar_fields])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    if pa.types.is_timestamp(actual.type):
        actual = actual.cast(pa.int64())
        expected = expected.cast(pa.int64())
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        assert actual.is_null().equals(expected.is_null()), name
        np.testing.assert_allclose(
            actual, expected, _TOLERANCE, _TOLERANCE, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name
