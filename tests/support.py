"""Helpers for building input tables and comparing Spark results with DuckDB results."""

import math
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkcast.kernels import arma
from linkcast.links import LINK
from linkcast.sources.tables import SCHEMAS
from tests.brute_force import assert_least_squares

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "float": pa.float32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(name, rows):
    """Build an Arrow table from row tuples, using the schema of the named input table."""
    columns = dict(column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


class Tables:
    """A data directory with a DuckDB view on each of its Parquet tables."""

    def __init__(self, data_dir):
        self.dir = str(data_dir)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._database.read_parquet(str(files)).create_view(name)

    @classmethod
    def write(cls, data_dir, **rows):
        """Write every input table as Parquet, leaving unspecified tables empty."""
        Path(data_dir).mkdir(exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, rows.get(name, [])), f"{data_dir}/{name}.parquet"
            )
        return cls(data_dir)

    def query(self, sql):
        return pa.table(self._database.sql(sql))

    def groups(self, sql, keys=LINK, order_by=()):
        return groups(self.query(sql), keys, order_by)


def groups(result, keys=LINK, order_by=()):
    """Group the rows of a DataFrame or Arrow table by ``keys``, sorted by ``order_by``."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows_by_key = defaultdict(list)
    for row in sorted(
        table.to_pylist(), key=lambda row: [row[name] for name in order_by]
    ):
        rows_by_key[tuple(row[name] for name in keys)].append(SimpleNamespace(**row))
    return dict(rows_by_key)


def column_values(rows, column):
    return [getattr(row, column) for row in rows]


def close(expected):
    """Wrap numbers in ``pytest.approx``, recursing into lists and tuples and preserving None."""
    if isinstance(expected, list | tuple):
        return type(expected)(map(close, expected))
    return None if expected is None else pytest.approx(expected, rel=1e-7, abs=1e-7)


def checked_fit(values):
    """Return the library's ARIMA fit, verified as optimal, for results that omit coefficients."""
    (fit,) = arma.fit_series(pa.array([values]), pa.array([len(values)])).to_pylist()
    model = SimpleNamespace(**fit)
    assert_least_squares(values, model)
    return model


def days_after(day, count):
    return [day + timedelta(offset) for offset in range(1, count + 1)]


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def file_mtimes(root):
    """Map every file under ``root`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def assert_same_rows(df, expected):
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema)) == list(
        map(_type_name, expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _approx_equal(
            list(row.values()), list(expected_row.values())
        ), f"{row} != {expected_row}"


def _type_name(field):
    return (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _sorted_rows(table):
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _approx_equal(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right
