"""Streaming jobs over raw events: the staging table and windowed distinct counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.times import period_start, utc_now
from tidelake.models.staging import STAGED_EVENT_ORDER, STAGED_EVENTS
from tidelake.operators.joins import anti_join
from tidelake.session import cached
from tidelake.sources.schemas import EVENTS
from tidelake.streaming.job import StreamJob
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.merge import collect_distinct_dates, merge_latest, merge_totals
from tidelake.warehouse.tables import (
    COUNTED_EVENTS,
    EVENT_WINDOWS,
    STG_EVENTS,
    WINDOW_GRAIN,
)

WINDOW_MINUTES = 15


def staged_events_job(now: datetime | None = None) -> StreamJob:
    """Build a job that upserts staged events. An older version never replaces a newer one."""

    def upsert(warehouse: Warehouse, raw: DataFrame) -> list[Snapshot]:
        model = STAGED_EVENTS
        staged = warehouse.snapshot(STG_EVENTS)
        run_time = now or utc_now()
        if staged.is_empty:
            return [model.merge(staged, raw, run_time)]
        versions = model.stamped(model.clean(raw), run_time)
        with merge_latest(staged, versions, STAGED_EVENT_ORDER) as merged:
            return [merged.draft]

    return StreamJob("staged_events", upsert, STAGED_EVENTS.valid, (EVENTS,))


def event_windows_job() -> StreamJob:
    """Build a job that counts distinct events per 15-minute window and event type."""
    return StreamJob("event_windows", _update_window_counts, _assign_windows, (EVENTS,))


def _assign_windows(raw: DataFrame) -> DataFrame:
    window_start = period_start("received_at", WINDOW_MINUTES).alias("window_start")
    return STAGED_EVENTS.all_versions(raw).select(
        "event_id", window_start, "event_type"
    )


def _update_window_counts(warehouse: Warehouse, events: DataFrame) -> list[Snapshot]:
    previous = warehouse.snapshot(COUNTED_EVENTS)
    updated = _append_new_events(previous, events.distinct())
    new_events = updated.without(previous).read()
    deltas = new_events.groupBy(*WINDOW_GRAIN).agg(F.count("*").alias("event_count"))
    return [
        updated,
        merge_totals(warehouse.snapshot(EVENT_WINDOWS), deltas, "event_count"),
    ]


def _append_new_events(target: Snapshot, events: DataFrame) -> Snapshot:
    """Append unseen events. Duplicates share a date, so only the batch's dates are scanned."""
    if target.is_empty:
        return target.append(events)
    with cached(events), target.on_dates(
        collect_distinct_dates(events, "window_start")
    ).finding(events) as existing:
        return target.append(anti_join(events, existing, events.columns))
