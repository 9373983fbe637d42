"""Load landed rows into the raw table, the quarantine table and the load history.

Writes to the three tables are staged together and published atomically, so they stay consistent.
Each load gets a timestamp later than every stored row, and publishing fails if a concurrent load
commits first. Load timestamps therefore increase in commit order, so a high-water mark never skips
a load.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.functions.times import timestamp_ntz_literal, utc_now
from tidelake.functions.variants import row_to_json
from tidelake.ingest.pipes import LOAD_FAILED, LOADED, PIPES, Pipe
from tidelake.operators.joins import semi_join, anti_join
from tidelake.session import cached, run_in_parallel, create_small_df
from tidelake.sources.landing import LandedFiles, LandingArea
from tidelake.sources.parquet_bytes import decode_files
from tidelake.sources.schemas import (
    LONG,
    INGESTED_AT,
    LANDING_SCHEMAS,
    STRING,
    TIMESTAMP,
    columns,
)
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.tables import LOAD_HISTORY, QUARANTINE

FILES_PER_LOAD = 10_000

HISTORY_SCHEMA = StructType(
    [*LANDING_SCHEMAS["load_log"], *columns(rejected_count=LONG, loader=STRING)]
)
QUARANTINE_SCHEMA = columns(
    pipe_name=STRING,
    file_name=STRING,
    file_row=LONG,
    reason=STRING,
    record=STRING,
    rejected_at=TIMESTAMP,
)


def read_load_history(warehouse: Warehouse) -> Snapshot:
    """Return a snapshot of the load history, which is empty before the first load."""
    return warehouse.snapshot(LOAD_HISTORY).create(HISTORY_SCHEMA)


def load(
    warehouse: Warehouse,
    pipe: Pipe,
    landed: LandedFiles | DataFrame,
    *,
    stream: str | None = None,
    now: datetime | None = None,
) -> list[Snapshot]:
    """Stage a load of `landed` and return draft snapshots, which must be published together.

    `landed` is a set of files in the landing area, a DataFrame of whole files (`file_name`,
    `content`), or a DataFrame of parsed rows (`file_name`, `file_row` and the data columns). If
    `stream` is set, all previously attempted files are skipped. Otherwise the load is a backfill,
    which skips only successfully loaded files.
    """
    raw = warehouse.snapshot(pipe.table).create(pipe.source.stored_schema)
    quarantine = warehouse.snapshot(QUARANTINE).create(QUARANTINE_SCHEMA)
    history = read_load_history(warehouse)
    stamp = _next_load_timestamp(raw, now or utc_now())
    read_pending = (
        _read_pending_files if isinstance(landed, LandedFiles) else _read_pending_rows
    )
    with read_pending(landed, pipe, history, stream, stamp) as pending_df:
        if pending_df is None:
            return [raw, quarantine, history]
        writes = [
            partial(raw.append, _get_valid_rows(pending_df, pipe)),
            partial(quarantine.append, _build_quarantine_rows(pending_df, pipe, stamp)),
            partial(
                history.append,
                _build_history_entries(pending_df, pipe, stamp, stream or "backfill"),
            ),
        ]
        return run_in_parallel(warehouse.spark, writes)


def backfill(
    warehouse: Warehouse,
    pipe: Pipe,
    landed: LandedFiles | DataFrame,
    now: datetime | None = None,
) -> None:
    """Load the files in `landed` that the pipe missed or failed to load, with no file limit."""
    warehouse.publish_with_retry(partial(load, warehouse, pipe, landed, now=now))


def sweep(
    warehouse: Warehouse, pipe: Pipe, landing: LandingArea, now: datetime | None = None
) -> int:
    """Process all unattempted files under the pipe's prefix and return the number attempted."""
    listing_df = landing.listing(pipe.prefix)
    return _load_by_name(warehouse, pipe, landing, listing_df, pipe.name.lower(), now)


def ingest_all_pipes(
    warehouse: Warehouse,
    landing: LandingArea,
    pipes: Sequence[Pipe] = PIPES,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest new files for all `pipes` in parallel and return the stored load history."""
    run_in_parallel(
        warehouse.spark,
        [partial(sweep, warehouse, pipe, landing, now) for pipe in pipes],
    )
    return read_load_history(warehouse).read()


def backfill_by_name(
    warehouse: Warehouse, pipe: Pipe, landing: LandingArea, requested_df: DataFrame
) -> int:
    """Backfill the pipe's files listed in `requested_df` and return the number attempted."""
    return _load_by_name(warehouse, pipe, landing, requested_df, None, None)


def convert_legacy_load_log(load_log_df: DataFrame) -> DataFrame:
    """Convert a legacy loader's log entries to the load history schema."""
    return load_log_df.withColumns(
        {"rejected_count": F.lit(None).cast(LONG), "loader": F.lit("import")}
    ).select(*HISTORY_SCHEMA.names)


def _next_load_timestamp(raw: Snapshot, now: datetime) -> datetime:
    return now if raw.mark is None else max(now, raw.mark + timedelta(microseconds=1))


def _load_by_name(
    warehouse: Warehouse,
    pipe: Pipe,
    landing: LandingArea,
    requested_df: DataFrame,
    stream: str | None,
    now: datetime | None,
) -> int:
    """Load pending files in batches, because Spark's reader takes its paths as a list."""
    file_names_df = requested_df.filter(pipe.owns_file()).select("file_name").distinct()
    processed_df = _find_processed_files(
        read_load_history(warehouse), pipe, file_names_df, _marks_file_processed(stream)
    )
    pending_df = anti_join(file_names_df, processed_df, ["file_name"])
    num_attempted = 0
    for batch in batched(pending_df.toLocalIterator(), FILES_PER_LOAD):
        landed = landing.named_files(row.file_name for row in batch)
        warehouse.publish_with_retry(
            partial(load, warehouse, pipe, landed, stream=stream, now=now)
        )
        num_attempted += len(batch)
    return num_attempted


def _marks_file_processed(stream: str | None) -> Column:
    """Return a predicate for history entries that prevent a file from being read again."""
    return F.lit(True) if stream else F.col("status") == LOADED


def _find_processed_files(
    history: Snapshot, pipe: Pipe, landed: DataFrame, is_processed: Column
) -> DataFrame:
    """Return the file names in `landed` that were already processed and must be skipped."""
    processed_df = (
        history.read()
        .filter((F.col("pipe_name") == pipe.name) & is_processed)
        .select("file_name")
    )
    return semi_join(
        processed_df, landed.select("file_name").distinct(), ["file_name"]
    ).distinct()


@contextmanager
def _read_pending_files(
    landed: LandedFiles,
    pipe: Pipe,
    history: Snapshot,
    stream: str | None,
    stamp: datetime,
) -> Iterator[DataFrame | None]:
    """Yield the rows of pending files, or None if there are none. Processed files are not opened."""
    file_names_df = create_small_df(
        history.spark, zip(landed.names), "file_name string"
    )
    processed_files = _find_processed_files(
        history, pipe, file_names_df, _marks_file_processed(stream)
    ).collect()
    pending_files = landed.landing.named_files(
        set(landed.names) - {name for (name,) in processed_files}
    )
    yield (
        _with_load_metadata(
            pending_files.read(*_get_read_columns_and_defaults(pipe, stamp)),
            pipe,
            stamp,
        )
        if pending_files.names
        else None
    )


@contextmanager
def _read_pending_rows(
    landed: DataFrame,
    pipe: Pipe,
    history: Snapshot,
    stream: str | None,
    stamp: datetime,
) -> Iterator[DataFrame | None]:
    """Yield the pending rows of a DataFrame, or None if there are none.

    Here a stream ignores its own history entries: its checkpoint already prevents duplicate reads,
    and the rows of a single file may span several micro-batches.
    """
    if "content" in landed.columns:
        decoded_df = decode_files(landed, *_get_read_columns_and_defaults(pipe, stamp))
    else:
        decoded_df = landed.withColumn("load_error", F.lit(None).cast(STRING))
    is_processed = F.col("loader") != stream if stream else _marks_file_processed(None)
    with (
        cached(_with_load_metadata(decoded_df, pipe, stamp)) as df,
        cached(_find_processed_files(history, pipe, df, is_processed)) as processed_df,
    ):
        # Skip the anti join in the common case where none of the files has been processed.
        if not history.is_empty and processed_df.count():
            df = anti_join(df, processed_df, ["file_name"])
        yield df if df.count() else None


def _get_read_columns_and_defaults(pipe: Pipe, stamp: datetime) -> tuple[list, dict]:
    """Return the fields to read, including the file's own load timestamp, and their defaults."""
    source = pipe.source
    read_fields = [*source.producer_fields, source.schema[INGESTED_AT]]
    return read_fields, {**source.defaults, INGESTED_AT: stamp}


def _with_load_metadata(df: DataFrame, pipe: Pipe, stamp: datetime) -> DataFrame:
    """Select the producer columns, `file_name`, `file_row`, `load_error` and the load timestamp."""
    use_file_timestamp = pipe.keeps_file_stamps and INGESTED_AT in df.columns
    load_time = (
        F.col(INGESTED_AT) if use_file_timestamp else timestamp_ntz_literal(stamp)
    ).alias(INGESTED_AT)
    producer_columns = [field.name for field in pipe.source.producer_fields]
    return df.select(
        *producer_columns, "file_name", "file_row", "load_error", load_time
    )


def _get_valid_rows(df: DataFrame, pipe: Pipe) -> DataFrame:
    with_lineage_df = df.withColumnsRenamed(
        {"file_name": "_source_file", "file_row": "_row_number"}
    )
    return pipe.source.to_stored(
        with_lineage_df.filter(F.col(pipe.source.key).isNotNull())
    )


def _build_quarantine_rows(df: DataFrame, pipe: Pipe, stamp: datetime) -> DataFrame:
    """Return rows with a null key, serialized as JSON so all pipes share one quarantine table."""
    key = pipe.source.key
    record_json = row_to_json([field.name for field in pipe.source.producer_fields])
    return df.filter(F.col(key).isNull() & F.col("file_row").isNotNull()).select(
        F.lit(pipe.name).alias("pipe_name"),
        "file_name",
        "file_row",
        F.lit(f"null_{key}").alias("reason"),
        record_json.alias("record"),
        timestamp_ntz_literal(stamp).alias("rejected_at"),
    )


def _build_history_entries(
    df: DataFrame, pipe: Pipe, stamp: datetime, loader: str
) -> DataFrame:
    file_counts_df = df.groupBy("file_name", "load_error").agg(
        F.count(pipe.source.key).alias("row_count"),
        F.count("file_row").alias("rows_in_file"),
    )
    return file_counts_df.withColumns(
        {
            "pipe_name": F.lit(pipe.name),
            "status": F.when(F.col("load_error").isNull(), LOADED).otherwise(
                LOAD_FAILED
            ),
            "first_error_message": F.col("load_error"),
            "last_load_time": timestamp_ntz_literal(stamp),
            "rejected_count": F.col("rows_in_file") - F.col("row_count"),
            "loader": F.lit(loader),
        }
    ).select(*HISTORY_SCHEMA.names)
