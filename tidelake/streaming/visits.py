"""Sessionize each user's events into visits with no gap longer than the idle timeout.

Events are first pre-aggregated per user into time buckets as long as the timeout, since no gap
within a bucket can end a visit. A user therefore has at most 48 partial visits a day regardless of
event volume, which bounds the window partitions below. Spark's `session_window` would sort all of
a user's events in one task, and needs a watermark that drops late rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.times import add_days_clamped, period_start
from tidelake.models.staging import STAGED_EVENTS
from tidelake.operators.joins import lookup_join
from tidelake.session import cached
from tidelake.sources.schemas import EVENTS
from tidelake.streaming.job import StreamJob
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.merge import replace_matched_rows
from tidelake.warehouse.tables import USER_VISITS

IDLE_MINUTES = 30
IDLE_TIMEOUT = timedelta(minutes=IDLE_MINUTES)


def visits_job() -> StreamJob:
    """Build a job that updates visits, extending and merging them when late events fill a gap."""
    return StreamJob("user_visits", _update_visits, _extract_activity, (EVENTS,))


def _extract_activity(raw: DataFrame) -> DataFrame:
    return STAGED_EVENTS.valid(raw).select("user_id", "received_at")


def _update_visits(warehouse: Warehouse, events: DataFrame) -> list[Snapshot]:
    """Merge the batch's partial visits with the stored visits they may affect, replacing those."""
    visits = warehouse.snapshot(USER_VISITS)
    partial_visits = _build_partial_visits(events)
    if visits.is_empty:
        return [visits.append(_merge_intervals(partial_visits))]
    with cached(partial_visits):
        earliest_date = partial_visits.agg(F.to_date(F.min("started_at"))).first()[0]
        if earliest_date is None:
            return []
        cutoff_date = add_days_clamped(earliest_date, -1)
        recent = visits.only(
            file for file in visits.files if max(file.days) >= cutoff_date
        )
        with recent.finding(partial_visits.select("user_id")) as user_visits:
            affected = _find_affected_visits(user_visits, partial_visits)
            merged = _merge_intervals(
                partial_visits.unionByName(affected.select(*partial_visits.columns))
            )
            return [replace_matched_rows(visits, affected, merged)]


def _build_partial_visits(events: DataFrame) -> DataFrame:
    buckets = events.groupBy(
        "user_id", period_start("received_at", IDLE_MINUTES).alias("period")
    )
    return buckets.agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("event_count"),
    ).drop("period")


def _find_affected_visits(existing: DataFrame, partial_visits: DataFrame) -> DataFrame:
    """Return existing visits within the idle timeout of the time range of a user's new events."""
    bounds = partial_visits.groupBy("user_id").agg(
        (F.min("started_at") - IDLE_TIMEOUT).alias("reach_from"),
        (F.max("ended_at") + IDLE_TIMEOUT).alias("reach_to"),
    )
    overlapping = lookup_join(existing, bounds, ["user_id"], "inner").filter(
        (F.col("ended_at") >= F.col("reach_from"))
        & (F.col("started_at") <= F.col("reach_to"))
    )
    return overlapping.select(*existing.columns)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each user's activity intervals that overlap or are at most the idle timeout apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = max_prior_end.isNull() | (
        F.col("started_at") > max_prior_end + IDLE_TIMEOUT
    )
    flagged = intervals.withColumn(
        "opened_at", F.when(is_new_visit, F.col("started_at"))
    )
    sessionized = flagged.withColumn("started_at", F.max("opened_at").over(user_window))
    return sessionized.groupBy("user_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("event_count").alias("event_count")
    )
