"""Backfill staging in weekly merges, each of which stays committed if a later one fails."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.times import timestamp_ntz_literal, utc_now, week_of
from tidelake.models.changes import MergeCounts, increment_size_aggregates
from tidelake.models.staging import StagingModel
from tidelake.plans.refresh import STAGING_MODELS
from tidelake.plans.run import Run
from tidelake.quality.reconciliation import control_total
from tidelake.session import run_in_parallel, create_small_df
from tidelake.sources.raw_layer import RawLayer
from tidelake.sources.schemas import INGESTED_AT
from tidelake.warehouse import Snapshot, Warehouse

WEEKLY_REPORT_SCHEMA = (
    "week_start date, rows_read bigint, rows_inserted bigint, rows_updated bigint, "
    "rows_after bigint, amount_after decimal(38,4), mark_after timestamp_ntz"
)


@dataclass(frozen=True)
class WeeklyMerge:
    """Merge result for the week starting on `monday` (`None` for rows with no ingestion time)."""

    monday: date | None
    counts: MergeCounts
    before: Snapshot
    draft: Snapshot


def catch_up(
    warehouse: Warehouse,
    models: Sequence[StagingModel] = STAGING_MODELS,
    *,
    drop_invalid: bool = False,
    now: datetime | None = None,
) -> Run:
    """Backfill staging to match a full rebuild, testing and publishing one week at a time."""
    with Run(warehouse, "catch up", now, test_changes_only=True) as run:
        for model in models:
            pending_df = warehouse.raw(
                model.source, after=warehouse.snapshot(model.table).mark
            )
            for merge in draft_weekly_merges(
                warehouse, model, pending_df, run.now, drop_invalid
            ):
                run.publish_tested([merge.draft])
    return run


def draft_weekly_merges(
    warehouse: Warehouse,
    model: StagingModel,
    pending_df: DataFrame,
    now: datetime,
    drop_invalid: bool = False,
) -> Iterator[WeeklyMerge]:
    """Yield a draft merge per week of pending raw rows. Publish each before requesting the next.

    Rows with a null ingestion time are treated as the oldest and merged first.
    """
    candidates = pending_df if drop_invalid else model.valid(pending_df)
    by_week = candidates.groupBy(week_of(INGESTED_AT).alias("monday"))
    for week_start, *counts in (
        by_week.agg(*increment_size_aggregates(model.keys)).orderBy("monday").collect()
    ):
        before = warehouse.snapshot(model.table)
        increment = candidates.filter(_ingested_in_week(week_start))
        draft = model.merge(before, increment, now, drop_invalid=drop_invalid)
        yield WeeklyMerge(
            week_start,
            MergeCounts(before.count(), draft.count(), *counts),
            before,
            draft,
        )


def merge_week_by_week(
    warehouse: Warehouse,
    raw_layer: RawLayer,
    model: StagingModel,
    now: datetime | None = None,
) -> DataFrame:
    """Merge each ingestion week after the stored high-water mark, returning a report row per merge.

    Each row describes the merge's changes and the resulting table. The control total is updated
    incrementally from the files the merge added and removed. Rows with a null ingestion time
    belong to no week and are skipped, so use `catch_up` if the table must be complete.
    """
    initial_snapshot = warehouse.snapshot(model.table)
    merges = []
    pending_df = raw_layer.raw(model.source, after=initial_snapshot.mark).dropna(
        subset=INGESTED_AT
    )
    for merge in draft_weekly_merges(warehouse, model, pending_df, now or utc_now()):
        warehouse.publish(merge.draft)
        merges.append(merge)

    report_rows = []
    total = _compute_total(initial_snapshot)
    deltas = run_in_parallel(
        warehouse.spark, [partial(_compute_total_delta, merge) for merge in merges]
    )
    for merge, delta in zip(merges, deltas, strict=True):
        total, counts = total + delta, merge.counts
        metrics = counts.rows_read, counts.inserted, counts.updated
        report_rows.append(
            (merge.monday, *metrics, counts.rows_after, total, merge.draft.mark)
        )
    return create_small_df(warehouse.spark, report_rows, WEEKLY_REPORT_SCHEMA)


def _ingested_in_week(week_start: date | None) -> Column:
    """Return a predicate for rows ingested in the given week.

    A timestamp range is pushed down to the Parquet scan, unlike a filter on the derived week.
    """
    ingested_at = F.col(INGESTED_AT)
    if week_start is None:
        return ingested_at.isNull()
    start = timestamp_ntz_literal(datetime.combine(week_start, time()))
    return (ingested_at >= start) & (ingested_at < start + timedelta(weeks=1))


def _compute_total_delta(merge: WeeklyMerge) -> Decimal:
    return _compute_total(merge.draft.without(merge.before)) - _compute_total(
        merge.before.without(merge.draft)
    )


def _compute_total(snapshot: Snapshot) -> Decimal:
    total = (
        None
        if snapshot.is_empty
        else snapshot.read().agg(control_total(snapshot.table)).first()[0]
    )
    return total or Decimal(0)
