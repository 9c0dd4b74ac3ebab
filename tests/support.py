"""Helpers for comparing results and building small input datasets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripweave import plain_sql
from tripweave.schemas import SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def sql(data_dir: str | Path, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection.sql(query)


def run_reference_sql(
    data_dir: str | Path, name: str, columns: str = "*"
) -> list[tuple]:
    """Run one of the library's reference SQL statements and return its rows."""
    return sql(
        data_dir, f"SELECT {columns} FROM ({plain_sql.build_statement(name)})"
    ).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def assert_matches_sql(
    actual: DataFrame, data_dir: str | Path, name: str, allow_empty: bool = False
) -> None:
    expected = sql(data_dir, plain_sql.build_statement(name))
    assert actual.columns == expected.columns
    rows = expected.fetchall()
    assert rows or allow_empty, f"{name} has no rows to compare"
    assert_same_rows(actual, rows)


def write_table(
    data_dir: Path, name: str, rows: Iterable[tuple], part: str = "part"
) -> None:
    """Write a Parquet part file to an input table, populating `loaded_at` for raw tables."""
    schema = arrow_schema(name)
    loaded_at = (datetime(2026, 2, 1),) if name.startswith("raw_") else ()
    records = [dict(zip(schema.names, (*row, *loaded_at))) for row in rows]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"{part}.parquet")


def write_dataset(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables and return the directory path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir: str | Path, name: str) -> list[tuple]:
    return sql(data_dir, f"FROM {name}").fetchall()


def arrow_schema(name: str) -> pa.Schema:
    arrow_types = {
        "bigint": "int64",
        "int": "int32",
        "date": "date32",
        "timestamp_ntz": "timestamp[us]",
    }
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.schema(
        [
            (column, arrow_types.get(spark_type, spark_type))
            for column, spark_type in columns
        ]
    )


def run_checks_concurrently(
    names: Iterable[str], check: Callable[[str], object]
) -> dict[str, Future]:
    """Run `check` for each name concurrently, since query planning dominates small Spark jobs."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def format_time(seconds: int) -> str:
    return f"{seconds // 3600}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def make_stop_times(trip_id: str, *stop_visits: tuple[str, str]) -> list[tuple]:
    """Build a trip's raw stop time rows from (stop ID, time) pairs, with times such as `8:05`."""
    return [
        (trip_id, f"{time}:00", f"{time}:00", stop_id, n)
        for n, (stop_id, time) in enumerate(stop_visits, 1)
    ]
