"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import json
import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tidelake.sources.schemas import INPUT_SCHEMAS

SPARK_TYPE_NAMES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples, optionally selecting only `columns`."""
    return _sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for doubles."""
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected), strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `actual_df` matches the schema and rows of `sql` run in DuckDB on `data_dir`."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(collect_sorted_rows(actual_df), expected.fetchall())


def canonical_json(text: str | None) -> str | None:
    """Return compact, key-sorted JSON, or `None` for null, malformed JSON or duplicate keys."""

    def to_sorted_dict(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return dict(sorted(pairs))

    try:
        value = json.loads(text or "", object_pairs_hook=to_sorted_dict)
    except ValueError:
        return None
    return (
        None
        if value is None
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once `df` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, using doubles only as tie-breakers."""

    def sort_key(row: tuple) -> list:
        exact_values = [0 if isinstance(value, float) else value for value in row]
        doubles = [value for value in row if isinstance(value, float)]
        return [() if value is None else (value,) for value in exact_values + doubles]

    return sorted(rows, key=sort_key)
