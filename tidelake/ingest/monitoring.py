"""Read-only monitoring reports on the landing area and the load history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.times import timestamp_ntz_literal, seconds_between
from tidelake.ingest.pipes import LOADED, PIPES, Pipe
from tidelake.operators.joins import lookup_join, union_all
from tidelake.operators.percentiles import exact_percentiles
from tidelake.operators.ranking import top_per_key
from tidelake.session import create_small_df

RECENT_LOADS_LIMIT = 100
PIPE_FILE_KEYS = ["pipe_name", "file_name"]


def new_files(
    listing_df: DataFrame,
    now: datetime,
    since_hours: float = 1,
    pipes: Sequence[Pipe] = PIPES,
) -> DataFrame:
    """Return files that landed under a pipe's prefix less than `since_hours` hours ago."""
    recent_df = listing_df.filter(
        F.col("last_modified")
        > timestamp_ntz_literal(now - timedelta(hours=since_hours))
    )
    return match_files_to_pipes(recent_df, pipes).select(
        "prefix", "file_name", "last_modified", "size_bytes"
    )


def recent_loads(
    history_df: DataFrame,
    now: datetime,
    hours: float = 1,
    limit: int = RECENT_LOADS_LIMIT,
) -> DataFrame:
    """Return each pipe's latest load attempts within the last `hours`, ranked from 1."""
    detail_columns = ["file_name", "status", "row_count", "first_error_message"]
    recent_df = history_df.filter(
        F.col("last_load_time") >= timestamp_ntz_literal(now - timedelta(hours=hours))
    )
    sort_order = [F.desc("last_load_time"), *map(F.asc_nulls_last, detail_columns)]
    latest_df = top_per_key(recent_df, ["pipe_name"], sort_order, limit)
    return latest_df.select("pipe_name", "position", *detail_columns, "last_load_time")


def pipe_status(
    listing_df: DataFrame, history_df: DataFrame, pipes: Sequence[Pipe] = PIPES
) -> DataFrame:
    """Return each pipe's loaded, failed and pending file counts and its last successful load."""
    file_status_df = history_df.groupBy(*PIPE_FILE_KEYS).agg(
        F.bool_or(_succeeded()).alias("loaded")
    )
    is_loaded = F.col("loaded")
    is_in_backlog = ~is_loaded.eqNullSafe(True)
    backlog_df = (
        match_files_to_pipes(listing_df, pipes)
        .join(file_status_df, PIPE_FILE_KEYS, "left")
        .groupBy("pipe_name")
        .agg(
            F.count("*").alias("listed_files"),
            F.count_if(is_loaded).alias("loaded_files"),
            F.count_if(~is_loaded).alias("failed_files"),
            F.count_if(is_loaded.isNull()).alias("pending_files"),
            F.sum(F.when(is_in_backlog, F.col("size_bytes"))).alias("waiting_bytes"),
            F.min(F.when(is_in_backlog, F.col("last_modified"))).alias(
                "oldest_waiting"
            ),
        )
    )
    latest_load = F.max(
        F.struct("last_load_time", F.col("file_name").alias("last_loaded_file"))
    )
    last_loads_df = (
        history_df.filter(_succeeded())
        .groupBy("pipe_name")
        .agg(latest_load.alias("newest"))
    )
    pipes_df = create_small_df(
        listing_df.sparkSession, [[pipe.name] for pipe in pipes], "pipe_name string"
    )
    return (
        pipes_df.join(backlog_df, "pipe_name", "left")
        .join(last_loads_df.select("pipe_name", "newest.*"), "pipe_name", "left")
        .fillna(0)
    )


def load_latency(
    listing_df: DataFrame, history_df: DataFrame, pipes: Sequence[Pipe] = PIPES
) -> DataFrame:
    """Return latency to first successful load, in seconds, per pipe and landing date."""
    successes_by_file = history_df.filter(_succeeded()).groupBy(*PIPE_FILE_KEYS)
    first_loads_df = successes_by_file.agg(F.min("last_load_time").alias("loaded_at"))
    files_df = match_files_to_pipes(listing_df, pipes).join(
        first_loads_df, PIPE_FILE_KEYS, "left"
    )
    latency_df = files_df.select(
        "pipe_name",
        F.to_date("last_modified").alias("landed_on"),
        seconds_between(F.col("last_modified"), F.col("loaded_at"))
        .cast("double")
        .alias("seconds"),
    )
    group_keys = ["pipe_name", "landed_on"]
    counts_df = latency_df.groupBy(*group_keys).agg(
        F.count("*").alias("listed_files"),
        F.count("seconds").alias("loaded_files"),
        F.max("seconds").alias("max_seconds"),
    )
    percentiles_df = exact_percentiles(
        latency_df, group_keys, "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95}
    )
    return lookup_join(counts_df, percentiles_df, group_keys)


def failure_causes(history_df: DataFrame) -> DataFrame:
    """Count failed attempts, affected files and files never loaded, per pipe and error."""
    failures_df = (
        history_df.filter(~_succeeded())
        .groupBy(*PIPE_FILE_KEYS, "first_error_message")
        .agg(F.count("*").alias("attempts"), F.max("last_load_time").alias("failed_at"))
    )
    loaded_df = (
        history_df.filter(_succeeded())
        .select(*PIPE_FILE_KEYS, F.lit(True).alias("loaded"))
        .distinct()
    )
    return (
        lookup_join(failures_df, loaded_df, PIPE_FILE_KEYS)
        .groupBy("pipe_name", "first_error_message")
        .agg(
            F.sum("attempts").alias("failed_attempts"),
            F.count("*").alias("failed_files"),
            F.count_if(F.col("loaded").isNull()).alias("unloaded_files"),
            F.max("failed_at").alias("last_failed_at"),
        )
    )


def backfill_report(
    pipe: Pipe,
    requested_df: DataFrame,
    prior_history_df: DataFrame,
    new_history_df: DataFrame,
    raw_df: DataFrame,
) -> DataFrame:
    """Return the backfill action (skipped, retried or loaded) and row counts per requested file.

    `prior_history_df` has the entries from before the backfill; `new_history_df` those it added.
    """
    matches_pipe = F.col("pipe_name") == pipe.name
    combined_df = union_all(
        [
            requested_df.select("file_name", F.lit(True).alias("requested")),
            prior_history_df.filter(matches_pipe).select(
                "file_name", _succeeded().alias("had_loaded")
            ),
            new_history_df.filter(matches_pipe).select(
                "file_name", "row_count", "rejected_count"
            ),
            raw_df.select(
                F.col("_source_file").alias("file_name"), F.lit(True).alias("stored")
            ),
        ]
    )
    already_loaded = F.bool_or("had_loaded")
    action = (
        F.when(already_loaded, "skipped")
        .when(~already_loaded, "retried")
        .otherwise("loaded")
    )
    files_df = combined_df.groupBy("file_name").agg(
        F.bool_or("requested").alias("requested"),
        action.alias("action"),
        F.sum("row_count").alias("rows_added"),
        F.sum("rejected_count").alias("rows_rejected"),
        F.count("stored").alias("rows_in_table"),
    )
    return files_df.filter("requested").drop("requested").fillna(0)


def match_files_to_pipes(
    listing_df: DataFrame, pipes: Sequence[Pipe] = PIPES
) -> DataFrame:
    """Add the matching `pipe_name` and `prefix` to each file, dropping unmatched files."""
    return listing_df.withColumns(
        {
            "pipe_name": F.coalesce(
                *[F.when(pipe.owns_file(), pipe.name) for pipe in pipes]
            ),
            "prefix": F.coalesce(
                *[F.when(pipe.owns_file(), pipe.prefix) for pipe in pipes]
            ),
        }
    ).filter(F.col("pipe_name").isNotNull())


def _succeeded() -> Column:
    return F.col("status") == LOADED
