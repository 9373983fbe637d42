"""Create a warehouse and import existing data into it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.ingest.loader import (
    HISTORY_SCHEMA,
    QUARANTINE_SCHEMA,
    convert_legacy_load_log,
)
from tidelake.ingest.pipes import PIPES, Pipe
from tidelake.session import run_in_parallel
from tidelake.sources.landing import LandingArea
from tidelake.sources.raw_layer import RawLayer
from tidelake.sources.schemas import RAW_SOURCES, RawSource
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.data_files import prepare_rows_for_write
from tidelake.warehouse.tables import LAYERS, LOAD_HISTORY, QUARANTINE, RAW_TABLES


def set_up(
    warehouse: Warehouse, landing: LandingArea, pipes: Sequence[Pipe] = PIPES
) -> None:
    """Create any missing layer and landing folders, and raw, load history and quarantine tables."""
    for layer in LAYERS:
        warehouse.files.make_folder(f"{warehouse.root}/{layer}")
    for pipe in pipes:
        landing.make_folder(pipe.prefix)
    schemas = {table: source.stored_schema for source, table in RAW_TABLES.items()}
    schemas |= {LOAD_HISTORY: HISTORY_SCHEMA, QUARANTINE: QUARANTINE_SCHEMA}
    drafts = [
        warehouse.snapshot(table).create(schema) for table, schema in schemas.items()
    ]
    warehouse.publish(*drafts)


def import_tables(
    warehouse: Warehouse,
    source_layer: RawLayer,
    sources: Sequence[RawSource] = RAW_SOURCES,
    load_log: DataFrame | None = None,
) -> None:
    """Import another raw layer's rows and optional `load_log`, preserving ingestion timestamps.

    The target tables must be empty. Otherwise a repeated import would duplicate rows, and rows with
    old ingestion timestamps would fall below the high-water marks and never be merged.
    """
    dfs_by_table = {
        RAW_TABLES[source]: _with_required_key(source_layer.raw(source), source)
        for source in sources
    }
    if load_log is not None:
        dfs_by_table[LOAD_HISTORY] = convert_legacy_load_log(load_log)
    targets = [warehouse.snapshot(table) for table in dfs_by_table]
    if non_empty_tables := [
        str(target.table) for target in targets if not target.is_empty
    ]:
        raise ValueError(
            f"cannot import into tables that hold rows: {', '.join(non_empty_tables)}"
        )

    def import_table(target: Snapshot) -> Snapshot:
        return target.append(
            prepare_rows_for_write(target.table, dfs_by_table[target.table])
        )

    import_tasks = [partial(import_table, target) for target in targets]
    warehouse.publish(*run_in_parallel(warehouse.spark, import_tasks))


def _with_required_key(df: DataFrame, source: RawSource) -> DataFrame:
    null_key_error = F.raise_error(
        F.lit(f"{source.name} has a row without {source.key}")
    )
    return source.to_stored(
        df.withColumn(source.key, F.coalesce(source.key, null_key_error))
    )
