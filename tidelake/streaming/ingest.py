"""Run ingestion pipes as streaming queries and report their live status."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.ingest.loader import load, read_load_history, sweep
from tidelake.ingest.pipes import Pipe
from tidelake.operators.joins import anti_join
from tidelake.session import create_small_df
from tidelake.sources.landing import LandingArea
from tidelake.streaming.job import StreamJob, start_triggered_action
from tidelake.warehouse import Snapshot, Warehouse

LIVE_STATE_SCHEMA = (
    "pipe_name string, state string, activity string, last_batch_id bigint, "
    "last_batch_at timestamp_ntz, last_batch_seconds double, last_error string"
)


def pipe_job(pipe: Pipe, now: datetime | None = None) -> StreamJob:
    """Build a job that loads a stream of landed files, or of their rows, through `pipe`."""
    name = pipe.name.lower()

    def load_batch(warehouse: Warehouse, batch: DataFrame) -> list[Snapshot]:
        return load(warehouse, pipe, batch, stream=name, now=now)

    return StreamJob(name, load_batch)


def start_pipe(
    warehouse: Warehouse, pipe: Pipe, landing: LandingArea, interval: str | None = None
) -> StreamingQuery:
    """Load new files from the pipe's directory every `interval`, or once if it is unset."""
    action = partial(sweep, warehouse, pipe, landing)
    return start_triggered_action(
        warehouse, f"{pipe.name.lower()}_on_folder", action, interval
    )


def get_live_status(
    warehouse: Warehouse, queries: Mapping[Pipe, StreamingQuery], landed: DataFrame
) -> DataFrame:
    """Return each pipe's state, last batch, throughput, last error and backlog.

    The backlog counts the files in `landed` (`pipe_name`, `file_name`) with no load attempt yet.
    """
    states = [_get_pipe_state(pipe, query) for pipe, query in queries.items()]
    states = create_small_df(warehouse.spark, states, LIVE_STATE_SCHEMA)
    history = read_load_history(warehouse).read()
    join_keys = ["pipe_name", "file_name"]
    pending = anti_join(
        landed.select(*join_keys).distinct(),
        history.select(*join_keys).distinct(),
        join_keys,
    )
    backlog = pending.groupBy("pipe_name").agg(F.count("*").alias("backlog_files"))
    is_last_batch = F.col("last_load_time") >= F.col("last_batch_at")
    metrics = {
        "last_batch_rows": F.when(
            is_last_batch, F.col("row_count") + F.col("rejected_count")
        ),
        "loaded_rows": "row_count",
        "rejected_rows": "rejected_count",
    }
    by_pipe = history.join(states, "pipe_name").groupBy("pipe_name")
    load_totals = by_pipe.agg(
        *[F.sum(expr).alias(name) for name, expr in metrics.items()]
    )
    return (
        states.join(backlog, "pipe_name", "left")
        .join(load_totals, "pipe_name", "left")
        .fillna(0, ["backlog_files", *metrics])
        .withColumn(
            "rows_per_second", F.try_divide("last_batch_rows", "last_batch_seconds")
        )
    )


def _get_pipe_state(pipe: Pipe, query: StreamingQuery) -> tuple:
    error = query.exception()
    state = "RUNNING" if query.isActive else "FAILED" if error else "STOPPED"
    batches = [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    last_batch = (None, None, None)
    if batches:
        last_progress = batches[-1]
        started_at = datetime.fromisoformat(last_progress.timestamp).replace(
            tzinfo=None
        )
        last_batch = (
            last_progress.batchId,
            started_at,
            last_progress.batchDuration / 1000,
        )
    return (
        pipe.name,
        state,
        query.status["message"],
        *last_batch,
        error and str(error),
    )
