"""Write Parquet data files and collect per-file metadata."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.functions.times import timestamp_ntz_literal
from tidelake.operators.joins import union_all
from tidelake.session import batched_listing, default_setting
from tidelake.sources.schemas import INGESTED_AT
from tidelake.warehouse.tables import Table

# Each write gets its own `_write=ID` directory under the table, so attempts never collide.
WRITE_ID = "_write"

# Below this row count, a full shuffle is cheaper than working out which rows need shuffling.
BULK_ROWS_SETTING = "spark.tidelake.bulkRows"
DEFAULT_BULK_ROWS = 200_000

# Rows are sorted in the task that reads them, and take ten times their on-disk size in memory.
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_BYTES = 32 * 2**20

_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": SPLIT_BYTES}


@dataclass(frozen=True)
class PartitionedRows:
    """Rows to write. `gathered` is already clustered by date, so only `scattered` is shuffled."""

    gathered: DataFrame
    scattered: tuple[DataFrame, ...]

    @property
    def schema(self) -> StructType:
        return self.gathered.schema


Rows = DataFrame | PartitionedRows


@dataclass(frozen=True)
class DataFile:
    """File metadata, including the table-relative `path`, row dates and latest ingestion time."""

    path: str
    days: tuple[date, ...]
    mark: datetime | None
    rows: int
    size_bytes: int
    files_in_folder: int

    @property
    def folder(self) -> str:
        return dirname(self.path)

    @property
    def partition(self) -> str:
        """The partition directory, such as `event_date=2024-01-01`; empty if unpartitioned."""
        return "".join(self.path.split("/")[1:-1])


def get_relative_path(full_path: str) -> str:
    """Convert a full path reported by Spark to a table-relative `DataFile.path`."""
    return full_path[full_path.rindex(f"{WRITE_ID}=") :]


def collapse_paths(files: Collection[DataFile]) -> list[str]:
    """Return paths covering exactly `files`, using a directory when all its files are included."""
    counts = Counter(file.folder for file in files)
    return sorted(
        {f.folder if counts[f.folder] == f.files_in_folder else f.path for f in files}
    )


def is_bulk(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` is large enough to make avoiding a shuffle worthwhile."""
    return row_count >= int(spark.conf.get(BULK_ROWS_SETTING, str(DEFAULT_BULK_ROWS)))


def prepare_rows_for_write(
    table: Table,
    df: DataFrame,
    *other_dfs: DataFrame,
    taken_from: DataFrame | None = None,
) -> Rows:
    """Prepare `df` and `other_dfs` for writing to `table`. `df` must be cheap to rescan.

    Rows already clustered by date need no shuffle. For rows in ingestion order, only late arrivals
    do. Both layouts are detected from the number of dates per task. Any other layout is fully
    shuffled, to avoid writing a file for every date in every task. If `df` was filtered, pass the
    unfiltered scan as `taken_from` to compute the statistics from that instead.
    """
    if table.partitioning:
        lag_days = F.datediff(INGESTED_AT, table.day())
        is_on_time = lag_days.between(0, 1).eqNullSafe(True)
        stats_source = df if taken_from is None else taken_from
        row_dates = stats_source.select(
            table.day().alias("day"), is_on_time.alias("prompt")
        )
        by_task_day = row_dates.groupBy(F.spark_partition_id().alias("task"), "day")
        stats = by_task_day.agg(
            F.count("*").alias("rows"), F.bool_or("prompt").alias("prompt")
        )
        max_files = 2 * (F.count_distinct("task") + F.count_distinct("day"))
        checks = F.count("*") <= max_files, F.count_if("prompt") <= max_files
        row_count, all_clustered, on_time_clustered = stats.agg(
            F.sum("rows"), *checks
        ).first()
        if on_time_clustered and is_bulk(df.sparkSession, row_count or 0):
            if all_clustered:
                return PartitionedRows(df, other_dfs)
            return PartitionedRows(
                df.filter(is_on_time), (df.filter(~is_on_time), *other_dfs)
            )
    return union_all([df, *other_dfs])


def write_files(rows: Rows, table: Table, location: str) -> frozenset[DataFile]:
    """Write `rows` in the table's layout, then read back two columns to build file metadata."""
    output_dir = f"{location}/{WRITE_ID}={uuid.uuid4().hex}"
    output_df = _apply_table_layout(rows, table)
    with default_setting(output_df.sparkSession, SPLIT_BYTES_SETTING, SPLIT_BYTES):
        writer = output_df.write.options(**_PARQUET_OPTIONS)
        writer.parquet(output_dir, partitionBy=table.partition_column)

    with batched_listing(output_df.sparkSession, paths=1):
        written_df = output_df.sparkSession.read.schema(output_df.schema).parquet(
            output_dir
        )
    file_stats = written_df.groupBy("_metadata.file_path").agg(
        F.sort_array(F.collect_set(table.day())),
        F.max(
            INGESTED_AT
            if INGESTED_AT in output_df.columns
            else timestamp_ntz_literal(None)
        ),
        F.count("*"),
        F.max("_metadata.file_size"),
    )
    metadata = [
        (get_relative_path(path), tuple(dates), *rest)
        for path, dates, *rest in file_stats.collect()
    ]
    file_counts = Counter(dirname(path) for path, *_ in metadata)
    return frozenset(
        DataFile(path, *rest, file_counts[dirname(path)]) for path, *rest in metadata
    )


def _apply_table_layout(rows: Rows, table: Table) -> DataFrame:
    """Partition and sort `rows` for `table`.

    Rebalancing coalesces a small date partition into one file and splits a skewed one across tasks.
    """
    is_partitioned = isinstance(rows, PartitionedRows)
    clustered, unclustered = (
        ([rows.gathered], rows.scattered) if is_partitioned else ([], [rows])
    )
    if table.partitioning:
        column = table.partitioning.column
        value = table.partitioning.value()
        dfs = [df.withColumn(column, value) for df in clustered]
        if unclustered:
            dfs.append(
                union_all(unclustered)
                .withColumn(column, value)
                .hint("rebalance", column)
            )
        return union_all(dfs).sortWithinPartitions(column, *table.sort_by)
    rows = union_all([*clustered, *unclustered])
    if table.sort_by:
        return rows.orderBy(*table.sort_by)
    return rows.hint("rebalance") if table.is_log else rows
