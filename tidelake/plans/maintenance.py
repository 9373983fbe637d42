"""Table maintenance: statistics, column metadata, compaction and orphan file detection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidelake.functions.variants import comparable
from tidelake.operators.joins import anti_join
from tidelake.operators.summaries import union_table_reports, build_summary_rows
from tidelake.session import run_in_parallel, create_small_df
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.tables import LAYERS, Table

DATA_LAYERS = ("raw", "staging", "marts")

STATS_SCHEMA = (
    "table_schema string, table_name string, row_count bigint, size_bytes bigint, "
    "last_altered timestamp_ntz"
)

# A folder this large already reads efficiently and is not worth rewriting for a few late rows.
COMPACTION_THRESHOLD_ROWS = 10_000_000


def get_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return each non-audit table's row count, size and modified time, largest first per layer.

    The statistics were recorded when each file was written, so no data files are scanned.
    """

    def build_stats_row(snapshot: Snapshot) -> tuple:
        size_bytes = sum(file.size_bytes for file in snapshot.files)
        return (
            snapshot.table.layer,
            snapshot.table.name,
            snapshot.count(),
            size_bytes,
            snapshot.altered_at,
        )

    rows = [
        build_stats_row(snapshot)
        for snapshot in warehouse.snapshots()
        if snapshot.table.layer in DATA_LAYERS
    ]
    stats = create_small_df(warehouse.spark, rows, STATS_SCHEMA)
    size_gb = F.round(F.col("size_bytes") / 1e9, 3).alias("size_gb")
    return stats.orderBy("table_schema", F.desc("size_bytes")).select(
        "table_schema", "table_name", "row_count", size_gb, "last_altered"
    )


def describe_columns(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return each column's position, data type, required flag, row count and null count."""

    def describe_snapshot(snapshot: Snapshot) -> DataFrame:
        metrics = {
            field.name: {
                "position": F.lit(position),
                "data_type": F.lit(field.dataType.simpleString()),
                "required": F.lit(not field.nullable),
                "row_count": F.count("*"),
                "null_count": F.count_if(F.col(field.name).isNull()),
            }
            for position, field in enumerate(snapshot.schema, start=1)
        }
        return build_summary_rows(snapshot.read(), "column_name", metrics)

    return union_table_reports(
        {str(snapshot.table): describe_snapshot(snapshot) for snapshot in snapshots}
    )


def compact(
    warehouse: Warehouse, table: Table, threshold_rows: int = COMPACTION_THRESHOLD_ROWS
) -> int:
    """Compact partitions fragmented by small appends and late rows; return the replaced file count.

    Rows and their ingestion timestamps are unchanged, so merges and restatements see no new data
    and loads can run concurrently. The result is published only if row count and checksum match.
    """
    snapshot = warehouse.snapshot(table)
    to_compact = _select_files_to_compact(snapshot, threshold_rows)
    if to_compact.is_empty:
        return 0
    source_df = to_compact.read()
    draft = snapshot.rewrite(to_compact, source_df)
    checksum_tasks = [
        partial(_compute_checksum, df)
        for df in (source_df, draft.without(snapshot).read())
    ]
    old_checksum, new_checksum = run_in_parallel(warehouse.spark, checksum_tasks)
    if old_checksum != new_checksum:
        raise RuntimeError(
            f"compacting {table} would change its rows: {old_checksum} became {new_checksum}"
        )
    warehouse.publish(draft)
    return len(to_compact.files)


def find_orphan_files(warehouse: Warehouse) -> DataFrame:
    """Return the `path` of each unreferenced file: replaced, abandoned or not yet published.

    The library does not delete these files. A file is safe to expire once it has been listed for
    longer than the longest job takes to run.
    """
    spark = warehouse.spark
    layer_paths = [f"{warehouse.root}/{layer}" for layer in LAYERS]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    all_paths = reader.load(list(filter(warehouse.files.exists, layer_paths))).select(
        "path"
    )
    referenced_paths = [
        [f"{snapshot.location}/{file.path}"]
        for snapshot in warehouse.snapshots()
        for file in snapshot.files
    ]
    return anti_join(
        all_paths, create_small_df(spark, referenced_paths, "path string"), ["path"]
    )


def _select_files_to_compact(snapshot: Snapshot, threshold_rows: int) -> Snapshot:
    """Select files with a different partition layout or in small folders that share a partition."""
    partition_column = snapshot.table.partition_column or ""
    rows_per_folder = Counter()
    for file in snapshot.files:
        rows_per_folder[file.folder] += file.rows
    candidates = [
        file for file in snapshot.files if rows_per_folder[file.folder] < threshold_rows
    ]
    folder_counts = Counter(
        {file.folder: file.partition for file in candidates}.values()
    )
    mispartitioned = [
        file
        for file in snapshot.files
        if file.partition.split("=")[0] != partition_column
    ]
    return snapshot.only(
        [
            *mispartitioned,
            *(file for file in candidates if folder_counts[file.partition] > 1),
        ]
    )


def _compute_checksum(rows: DataFrame) -> Row:
    """Return the row count and sum of row hashes. Duplicates affect the result; order does not."""
    row_hash = F.xxhash64(*map(comparable, rows.schema)).cast("decimal(20,0)")
    return rows.agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("checksum")
    ).first()
