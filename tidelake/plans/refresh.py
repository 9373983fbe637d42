"""The scheduled incremental and full refreshes, and their reports.

Each layer follows write-audit-publish: readers see the previous tables until the new ones pass
their tests, and a run interrupted at any point can safely be restarted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.models.changes import MergeCounts, increment_size_aggregates
from tidelake.models.marts import build_daily_revenue, build_user_dimension
from tidelake.models.staging import (
    STAGED_EVENTS,
    STAGED_TRANSACTIONS,
    STAGED_USERS,
    StagingModel,
)
from tidelake.operators.joins import union_all
from tidelake.plans.run import DONE, STALE, Run, StepFailed
from tidelake.quality.checks import FRESHNESS_LIMIT
from tidelake.quality.reconciliation import control_total
from tidelake.session import run_in_parallel, create_small_df
from tidelake.sources.raw_layer import RawLayer
from tidelake.sources.schemas import USERS
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.tables import (
    DIM_USERS,
    FCT_DAILY_REVENUE,
    STG_TRANSACTIONS,
    Table,
)

STAGING_MODELS = (STAGED_EVENTS, STAGED_TRANSACTIONS)
MARTS = (FCT_DAILY_REVENUE, DIM_USERS)
LAYER_TABLES = (*[model.table for model in STAGING_MODELS], *MARTS)

# No mart depends on the staged users model, so it is built only when selected by name.
MODEL_TABLES = (STAGED_USERS.table, *LAYER_TABLES)

ALL_LAYERS = ("staging", "marts")
SELECTABLE = (*ALL_LAYERS, *[table.name for table in MODEL_TABLES])
REVENUE_MODELS = (STG_TRANSACTIONS.name, FCT_DAILY_REVENUE.name)

INCREMENTAL_REPORT_SCHEMA = (
    "model string, outcome string, source_fresh boolean, rows_before bigint, rows_read bigint, "
    "rows_inserted bigint, rows_updated bigint, rows_after bigint, failed_tests int"
)


def incremental_refresh(
    warehouse: Warehouse,
    raw_layer: RawLayer | None = None,
    *,
    now: datetime | None = None,
    freshness_limit: timedelta | None = FRESHNESS_LIMIT,
    drop_invalid: bool = False,
    test_changes_only: bool = True,
) -> Run:
    """Check source freshness if `freshness_limit` is set, then merge new raw rows into staging.

    By default, tests cover all stored rows for the keys written. The full refresh tests the rest.
    """
    raw_layer = raw_layer or warehouse
    with Run(warehouse, "incremental", now, test_changes_only=test_changes_only) as run:
        if freshness_limit is not None:
            _check_freshness(run, raw_layer, freshness_limit)
        run.publish_tested(
            write_staging(run, raw_layer, STAGING_MODELS, drop_invalid=drop_invalid)
        )
    return run


def full_refresh(
    warehouse: Warehouse,
    raw_layer: RawLayer | None = None,
    *,
    select: Collection[str] = ALL_LAYERS,
    rebuild: bool = False,
    drop_invalid: bool = False,
    warnings: bool = True,
    now: datetime | None = None,
) -> Run:
    """Bring staging up to date, then rebuild the marts from it.

    `select` names layers or individual models. `rebuild` reprocesses all raw rows instead of
    merging only new ones. If `warnings` is false, only blocking tests are run.
    """
    selected_tables = resolve_selected_tables(select)
    raw_layer = raw_layer or warehouse
    raw_users = raw_layer.raw(USERS) if warnings else None
    with Run(warehouse, "full refresh", now) as run:
        if models := [
            model
            for model in (*STAGING_MODELS, STAGED_USERS)
            if model.table in selected_tables
        ]:
            staging_drafts = write_staging(
                run, raw_layer, models, rebuild=rebuild, drop_invalid=drop_invalid
            )
            run.publish_tested(staging_drafts, raw_users)
        if marts := [table for table in MARTS if table in selected_tables]:
            run.publish_tested(write_marts(run, raw_layer, marts), raw_users)
    return run


def run_tests(
    warehouse: Warehouse,
    *,
    select: Collection[str] = ALL_LAYERS,
    now: datetime | None = None,
) -> Run:
    """Run blocking and warning-level tests on the published models without building anything."""
    snapshots = [warehouse.snapshot(table) for table in resolve_selected_tables(select)]
    with Run(warehouse, "test", now) as run:
        run.test(snapshots, warehouse.raw(USERS))
    return run


def resolve_selected_tables(select: Collection[str]) -> list[Table]:
    """Resolve the layer and model names in `select` to tables, in build order."""
    if unknown := set(select) - set(SELECTABLE):
        raise ValueError(f"cannot select {sorted(unknown)}; choose from {SELECTABLE}")
    selected_by_layer = [table for table in LAYER_TABLES if table.layer in select]
    return [
        table
        for table in MODEL_TABLES
        if table in selected_by_layer or table.name in select
    ]


def write_staging(
    run: Run,
    raw_layer: RawLayer,
    models: Sequence[StagingModel],
    *,
    rebuild: bool = False,
    drop_invalid: bool = False,
) -> list[Snapshot]:
    """Merge or rebuild the staging tables as a step of `run` and return the unpublished drafts."""

    def write_model(model: StagingModel) -> Snapshot:
        target = run.warehouse.snapshot(model.table)
        build = model.rebuild if rebuild else model.catch_up
        return build(target, raw_layer, run.now, drop_invalid=drop_invalid)

    with run.step("rebuild staging" if rebuild else "merge staging"):
        return run_in_parallel(
            run.warehouse.spark, [partial(write_model, model) for model in models]
        )


def write_marts(
    run: Run, raw_layer: RawLayer, marts: Sequence[Table]
) -> list[Snapshot]:
    """Rebuild `marts` from one published staging snapshot as a step of `run`; return the drafts."""
    version = run.warehouse.version()

    def write_mart(table: Table, staged_df: DataFrame) -> Snapshot:
        if table == DIM_USERS:
            mart_df = build_user_dimension(raw_layer.raw(USERS), staged_df, run.now)
        else:
            mart_df = build_daily_revenue(staged_df, run.now)
        return replace(
            run.warehouse.snapshot(table).overwrite(mart_df), built_from=version
        )

    with run.step("rebuild marts"):
        staged_df = run.warehouse.snapshot(STG_TRANSACTIONS, version).read()
        return run_in_parallel(
            run.warehouse.spark,
            [partial(write_mart, table, staged_df) for table in marts],
        )


def build_incremental_report(run: Run, raw_layer: RawLayer | None = None) -> DataFrame:
    """Report rows read and changed per staging table by an incremental `run` that just ended."""
    warehouse, raw_layer = run.warehouse, raw_layer or run.warehouse

    def build_report_row(model: StagingModel) -> tuple:
        before = warehouse.snapshot(model.table, run.first_version)
        increment = model.valid(raw_layer.raw(model.source, after=before.filled_until))
        increment_counts = (
            increment.agg(*increment_size_aggregates(model.keys)).first()
            if run.outcome == DONE
            else (0, 0)
        )
        counts = MergeCounts(
            before.count(), warehouse.snapshot(model.table).count(), *increment_counts
        )
        return (
            model.table.name,
            run.outcome,
            model.source.name not in run.stale_sources,
            counts.rows_before,
            counts.rows_read,
            counts.inserted,
            counts.updated,
            counts.rows_after,
            run.failed_tests(model.table),
        )

    rows = run_in_parallel(
        warehouse.spark, [partial(build_report_row, model) for model in STAGING_MODELS]
    )
    return create_small_df(warehouse.spark, rows, INCREMENTAL_REPORT_SCHEMA)


def build_published_report(run: Run, select: Collection[str] = ALL_LAYERS) -> DataFrame:
    """Report each selected model's published row count, control total and failed test count."""
    return union_all(
        run.warehouse.read(table).agg(
            F.lit(table.name).alias("model"),
            F.count("*").alias("row_count"),
            control_total(table).alias("amount_total"),
            F.lit(run.failed_tests(table)).cast("int").alias("failed_tests"),
        )
        for table in resolve_selected_tables(select)
    )


def _check_freshness(run: Run, raw_layer: RawLayer, limit: timedelta) -> None:
    with run.step("check freshness"):
        for model in STAGING_MODELS:
            last_ingested_at = raw_layer.last_ingested_at(model.source)
            if last_ingested_at is None or last_ingested_at < run.now - limit:
                run.stale_sources.append(model.source.name)
        if run.stale_sources:
            raise StepFailed(
                STALE, f"nothing new within {limit} in {', '.join(run.stale_sources)}"
            )
