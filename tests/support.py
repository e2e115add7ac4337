"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wardline.sources.schemas import (
    RAW_TABLES,
    SAVED_CATEGORIES,
    SAVED_SCALING,
    SAVED_WEIGHTS,
    Table,
)
from wardline.sources.tables import read_table
from wardline.statements import load_statement

SAVED_MODEL_TABLES = (SAVED_SCALING, SAVED_CATEGORIES, SAVED_WEIGHTS)


def write_rows(data_dir: str | Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Append rows as a new Parquet file, atomically so a running stream never sees a partial file."""
    path = Path(data_dir, f"{table.name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.types, row, strict=True)) for row in rows]
    part_file = path / f"part-{len(list(path.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path / "_new"
    )
    (path / "_new").rename(part_file)


def read_rows(data_dir: str, table: Table) -> list[tuple]:
    return as_tuples(
        pq.read_table(Path(data_dir, f"{table.name}.parquet"), columns=[*table.types])
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, load_statement(name))


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(as_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_every_line_is_stored_once(spark, data_dir: str, output_dir: str) -> None:
    status_subquery = f"({load_statement('load_raw_files')})"
    for table in RAW_TABLES:
        columns = ", ".join(table.data_columns)
        loaded_sql = f"SELECT {columns} FROM {status_subquery} WHERE status = 'loaded' AND feed = '{table.name}'"
        loaded_df = read_table(spark, output_dir, table).select(*table.data_columns)
        assert_same_rows(loaded_df, run_sql(data_dir, loaded_sql))
    rejected_sql = "SELECT file_id, line_no, status FROM {} WHERE status <> 'loaded'"
    quarantine = run_sql(output_dir, rejected_sql.format("quarantine"))
    assert_same_rows(
        quarantine, run_sql(data_dir, rejected_sql.format(status_subquery))
    )


@contextmanager
def stopped_at(owner: object, name: str, call_no: int = 1, when=lambda *args: True):
    """Inject and expect a failure right after the `call_no`-th matching call to `owner.name`."""
    original, calls = getattr(owner, name), []

    def call_then_fail(*args):
        result = original(*args)
        if when(*args):
            calls.append(args)
            if len(calls) == call_no:
                raise InterruptedError("stopped by the test")
        return result

    with patch.object(owner, name, call_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        v.timestamp() if isinstance(v, datetime) else v
        for v in row
        if type(v) is not float
    ]
    return repr(non_floats), [value for value in row if type(value) is float]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
