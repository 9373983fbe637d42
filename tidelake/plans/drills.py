"""Fault injection drills for data test failures, crashes and concurrent writers.

Each drill records what readers see, so teams can verify the publishing guarantees on their own
data and file system.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from functools import partial
from threading import Barrier

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.files import HadoopFileSystem
from tidelake.ingest.loader import backfill
from tidelake.ingest.pipes import LANDING_TABLES, LOADED, Pipe
from tidelake.models.staging import STAGED_TRANSACTIONS
from tidelake.operators.summaries import union_table_reports
from tidelake.plans.refresh import (
    REVENUE_MODELS,
    STAGING_MODELS,
    full_refresh,
    incremental_refresh,
    write_marts,
)
from tidelake.plans.run import DONE, Run, with_retries
from tidelake.plans.setup import import_tables
from tidelake.quality.reconciliation import control_total
from tidelake.session import run_in_parallel, create_small_df
from tidelake.sources.extract import AS_OF, LAST_RUN, Extract
from tidelake.sources.raw_layer import ingested_after
from tidelake.sources.schemas import TRANSACTIONS
from tidelake.warehouse import Snapshot, Warehouse, tables
from tidelake.warehouse.tables import FCT_DAILY_REVENUE, STG_TRANSACTIONS, Table

GATE_REPORT_SCHEMA = (
    "attempt int, staged_rows bigint, repeated_ids bigint, published boolean, "
    "visible_rows bigint, visible_revenue decimal(38,4)"
)
CRASH_REPORT_SCHEMA = (
    "moment string, staged_rows bigint, staged_amount decimal(38,4), "
    "mart_rows bigint, mart_revenue decimal(38,4)"
)


class InjectedCrash(RuntimeError):
    """Raised by a drill to simulate a crash."""


class CrashingWarehouse(Warehouse):
    """A view of a warehouse that crashes when `table` is written but not yet published."""

    def __init__(self, warehouse: Warehouse, table: Table | None):
        super().__init__(warehouse.spark, warehouse.root)
        self._table = table

    def publish(self, *drafts: Snapshot, batch: tuple[str, int] | None = None) -> None:
        if any(draft.table == self._table for draft in drafts):
            raise InjectedCrash(f"stopped before publishing {self._table}")
        super().publish(*drafts, batch=batch)


class RaceInjectingStorage(HadoopFileSystem):
    """Storage that is treated as an object store with no atomic create-if-absent operation.

    Each writer's first commit waits at the `start` barrier, so all race for the same manifest.
    """

    def __init__(self, warehouse: Warehouse, start: Barrier | None):
        super().__init__(warehouse.spark, warehouse.root)
        self.scheme, self._start = "object store", start

    def create_text(self, path: str, text: str) -> bool:
        start, self._start = self._start, None
        if start:
            start.wait()
        return super().create_text(path, text)


def concurrent_writers(
    spark: SparkSession, folder: str, loads_per_pipe: int = 3
) -> DataFrame:
    """Run both pipes and both scheduled refreshes concurrently, and report the final row counts.

    The four writers share only the storage, and their first commits start from the same state.
    """
    extract = Extract(spark, folder)
    warehouse = Warehouse.scratch(spark)
    import_tables(warehouse, extract)
    high_water_marks = {
        model: warehouse.last_ingested_at(model.source) for model in STAGING_MODELS
    }

    def run_pipe(pipe: Pipe, job_warehouse: Warehouse) -> None:
        landing_df = extract.table(LANDING_TABLES[pipe])
        file_bucket = F.pmod(F.xxhash64("file_name"), F.lit(loads_per_pipe))
        for load_index in range(loads_per_pipe):
            backfill(
                job_warehouse, pipe, landing_df.filter(file_bucket == load_index), AS_OF
            )

    def run_writer(job: Callable[[Warehouse], object]) -> None:
        job_warehouse = Warehouse(spark, warehouse.root)
        job_warehouse.files = RaceInjectingStorage(job_warehouse, start_barrier)
        try:
            with_retries(partial(job, job_warehouse), delay_seconds=0)
        except BaseException:
            start_barrier.abort()
            raise

    full_refresh_job = partial(full_refresh, warnings=False, now=AS_OF)
    incremental_job = partial(incremental_refresh, freshness_limit=None, now=AS_OF)
    jobs = [
        *(partial(run_pipe, pipe) for pipe in LANDING_TABLES),
        incremental_job,
        full_refresh_job,
    ]
    start_barrier = Barrier(len(jobs))
    run_in_parallel(spark, [partial(run_writer, job) for job in jobs])
    full_refresh_job(warehouse)

    def count_rows(df: DataFrame, is_landed: Column) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"), F.count_if(is_landed).alias("landed_rows")
        )

    successful_loads = warehouse.read(tables.LOAD_HISTORY).filter(
        F.col("status") == LOADED
    )
    reports = {
        "dim_users": count_rows(warehouse.read(tables.DIM_USERS), F.lit(False)),
        "quarantine": count_rows(warehouse.read(tables.QUARANTINE), F.lit(True)),
        "load_history": count_rows(successful_loads, F.lit(True)),
    }
    for model, high_water_mark in high_water_marks.items():
        is_landed = ingested_after(high_water_mark or datetime.min)
        reports[model.source.name] = count_rows(warehouse.raw(model.source), is_landed)
        reports[model.table.name] = count_rows(warehouse.read(model.table), is_landed)
    return union_table_reports(reports)


def gated_mart_publish(
    spark: SparkSession, folder: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Try to publish revenue from valid staging, staging with duplicates, then valid staging again."""
    extract = Extract(spark, folder)
    warehouse = Warehouse.scratch(spark)
    staging_inputs = [
        STAGED_TRANSACTIONS.current(extract.until(last_run).raw(TRANSACTIONS)),
        STAGED_TRANSACTIONS.all_versions(extract.raw(TRANSACTIONS)),
        STAGED_TRANSACTIONS.current(extract.raw(TRANSACTIONS)),
    ]
    report_rows = []
    for attempt, df in enumerate(staging_inputs, start=1):
        with Run(warehouse, f"gate drill {attempt}", AS_OF) as run:
            staging_draft = warehouse.snapshot(STG_TRANSACTIONS).overwrite(df)
            run.publish_tested([staging_draft])
            run.publish_tested(write_marts(run, extract, [FCT_DAILY_REVENUE]))
        failures = {finding.test_name: finding.failures for finding in run.findings}
        outcome = (
            staging_draft.count(),
            failures["unique_txn_id"],
            run.outcome == DONE,
        )
        report_rows.append(
            (attempt, *outcome, *_read_published_totals(warehouse, FCT_DAILY_REVENUE))
        )
    return create_small_df(spark, report_rows, GATE_REPORT_SCHEMA)


def resume_stopped_run(
    spark: SparkSession, folder: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Crash a refresh before it publishes staging, then before the mart, and retry to completion."""
    extract = Extract(spark, folder)
    warehouse = Warehouse.scratch(spark)
    crash_points = {
        "first_stop": STG_TRANSACTIONS,
        "second_stop": FCT_DAILY_REVENUE,
        "finished": None,
    }
    report_rows = []

    def run_refresh(raw_layer: Extract, phase: str, crash_at: Table | None) -> None:
        try:
            crashing_warehouse = CrashingWarehouse(warehouse, crash_at)
            full_refresh(
                crashing_warehouse,
                raw_layer,
                select=REVENUE_MODELS,
                warnings=False,
                now=AS_OF,
            )
        finally:
            staging_totals = _read_published_totals(warehouse, STG_TRANSACTIONS)
            report_rows.append(
                (
                    phase,
                    *staging_totals,
                    *_read_published_totals(warehouse, FCT_DAILY_REVENUE),
                )
            )

    run_refresh(extract.until(last_run), "start", None)
    attempts = iter(crash_points.items())
    with_retries(lambda: run_refresh(extract, *next(attempts)), delay_seconds=0)
    return create_small_df(spark, report_rows, CRASH_REPORT_SCHEMA)


def _read_published_totals(warehouse: Warehouse, table: Table) -> tuple[int, Decimal]:
    """Return the row count and control total of the currently published snapshot of `table`."""
    snapshot = warehouse.snapshot(table)
    if not snapshot.exists:
        return 0, Decimal(0)
    return tuple(snapshot.read().agg(F.count("*"), control_total(table)).first())
