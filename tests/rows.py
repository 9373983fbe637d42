"""Helpers for building input rows, files and extracts. All users and payments are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidelake.sources.schemas import INPUT_SCHEMAS, RawSource


def at(day_and_time: str) -> datetime:
    """Return a timestamp in 2024, e.g. `at("02-29 23:00")`."""
    return datetime.fromisoformat(f"2024-{day_and_time}")


def make_event(event_id: str | None, **columns) -> dict:
    """Build a raw event with valid defaults, overridden by `columns`."""
    return {
        "event_id": event_id,
        "user_id": "u1",
        "event_type": "page_view",
        "received_at": at("02-01 10:00"),
        "_ingested_at": at("02-01 10:05"),
    } | columns


def noise(seed: int, size: int = 1000) -> str:
    """Return `size` bytes of text that compresses poorly, so it shows up in shuffle metrics."""
    return Random(seed).randbytes(size // 2).hex()


def make_payment(txn_id: str | None, amount: str | None = "10", **columns) -> dict:
    """Build a completed raw payment, with defaults overridden by `columns`."""
    return {
        "txn_id": txn_id,
        "user_id": "u1",
        "amount": amount and Decimal(amount),
        "currency": "USD",
        "status": "completed",
        "created_at": at("02-01 10:00"),
        "_ingested_at": at("02-01 10:05"),
    } | columns


def make_user(user_id: str, **columns) -> dict:
    """Build one version of a raw user record."""
    return {
        "user_id": user_id,
        "created_at": at("01-01"),
        "_ingested_at": at("01-02"),
    } | columns


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))


def create_raw_df(spark: SparkSession, source: RawSource, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(source.name, list(rows)), source.schema
    )


def write_extract(folder: Path, part: int = 0, **tables: list[dict]) -> str:
    """Write a Parquet part file per given table. Part 0 also writes empty files for the rest."""
    for name in INPUT_SCHEMAS if part == 0 else tables:
        path = folder / f"{name}.parquet" / f"part-{part}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(name, tables.get(name, [])), path)
    return str(folder)


def read_rows(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parquet_bytes(**columns) -> bytes:
    """Return the bytes of a Parquet file with exactly these columns."""
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue().to_pybytes()


def write_landing_file(root: Path, name: str, content: bytes) -> Path:
    """Write a file to the landing area under `root`."""
    path = root / "landing" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path
