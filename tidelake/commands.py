"""CLI command implementations. Each command returns a Run or the DataFrames to print."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelake.catalog import QUERIES, STREAM_JOBS
from tidelake.functions.times import utc_now
from tidelake.ingest import monitoring
from tidelake.ingest.loader import backfill_by_name, read_load_history
from tidelake.models.changes import summarise_backlog
from tidelake.operators.joins import union_all
from tidelake.plans import maintenance, refresh
from tidelake.plans.catch_up import catch_up
from tidelake.plans.erase import find_dormant_users, erase, find_orphan_personal_files
from tidelake.plans.restate import restate_revenue
from tidelake.plans.revert import revert_loads
from tidelake.plans.run import Run, with_retries
from tidelake.plans.setup import import_tables, set_up
from tidelake.session import create_small_df
from tidelake.settings import Settings
from tidelake.sources.extract import Extract
from tidelake.sources.landing import LandingArea
from tidelake.sources.schemas import RATE_SCHEMA
from tidelake.streaming.ingest import get_live_status, start_pipe
from tidelake.warehouse import ConcurrentChange, Warehouse
from tidelake.warehouse.tables import EXCHANGE_RATES

logger = logging.getLogger(__name__)

Report = dict[str, DataFrame]


class Commands:
    """CLI commands bound to a Spark session and deployment settings."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.warehouse = Warehouse(spark, settings.warehouse)
        self.landing = LandingArea(spark, settings.landing, settings.uploading)

    def setup(self) -> Report:
        """Create any missing warehouse layers, raw tables and landing directories."""
        set_up(self.warehouse, self.landing, self.settings.pipes)
        return {"tables": maintenance.get_table_stats(self.warehouse)}

    def take_over(self, extract: str) -> Report:
        """Bootstrap the empty raw tables and load history from another warehouse's extract."""
        source = Extract(self.spark, extract)
        import_tables(self.warehouse, source, load_log=source.table("load_log"))
        return self.setup()

    def add_rates(self, quotes: str) -> Report:
        """Append exchange rate quotes. The latest published quote for a day takes precedence."""
        rates_df = self.spark.read.schema(RATE_SCHEMA).parquet(quotes)
        self.warehouse.publish(self.warehouse.snapshot(EXCHANGE_RATES).append(rates_df))
        return {"tables": maintenance.get_table_stats(self.warehouse)}

    def ingest(self, pipes: Sequence[str], every: str | None) -> Report:
        """Ingest files from the landing area, either once or continuously."""
        selected_pipes = [
            self.settings.pipe(name) for name in pipes
        ] or self.settings.pipes
        set_up(self.warehouse, self.landing, selected_pipes)
        queries = {
            pipe: start_pipe(self.warehouse, pipe, self.landing, every)
            for pipe in selected_pipes
        }
        _await_queries(list(queries.values()))
        files_df = monitoring.match_files_to_pipes(
            self.landing.listing(), selected_pipes
        )
        return {"pipes": get_live_status(self.warehouse, queries, files_df)}

    def backfill(
        self, pipe: str, files: Sequence[str], since_hours: float | None
    ) -> Report:
        """Backfill a pipe's missed or failed files, optionally filtered by name or age."""
        selected_pipe = self.settings.pipe(pipe)
        prior_history = read_load_history(self.warehouse)
        if files:
            requested_df = create_small_df(self.spark, zip(files), "file_name string")
        elif since_hours is None:
            requested_df = self.landing.listing(selected_pipe.prefix)
        else:
            listing_df = self.landing.listing(selected_pipe.prefix)
            requested_df = monitoring.new_files(
                listing_df, utc_now(), since_hours, [selected_pipe]
            )
        backfill_by_name(self.warehouse, selected_pipe, self.landing, requested_df)
        return {
            "attempts": read_load_history(self.warehouse).without(prior_history).read()
        }

    def incremental(self) -> Run:
        """Check source freshness, merge new rows into staging, and run its data tests."""
        return self._retried(
            refresh.incremental_refresh,
            freshness_limit=timedelta(minutes=self.settings.freshness_limit_minutes),
            drop_invalid=self.settings.drop_invalid,
            test_changes_only=self.settings.test_changes_only,
        )

    def full_refresh(self, select: Sequence[str], rebuild: bool) -> Run:
        """Refresh staging, rebuild the marts, and publish the models that pass their tests."""
        return self._retried(
            refresh.full_refresh,
            select=select,
            rebuild=rebuild,
            drop_invalid=self.settings.drop_invalid,
        )

    def restate(self) -> Run:
        """Recompute the revenue mart only for dates that changed in staging."""
        return self._retried(restate_revenue)

    def catch_up(self) -> Run:
        """Merge a large backlog of raw rows in weekly batches, testing and committing each."""
        return self._retried(catch_up, drop_invalid=self.settings.drop_invalid)

    def revert(self, model: str, start: datetime, end: datetime) -> Run:
        """Roll back loads in a time range from a staging table, its raw table and the marts."""
        (selected_model,) = [m for m in refresh.STAGING_MODELS if m.table.name == model]
        return self._retried(
            revert_loads,
            model=selected_model,
            start=start,
            end=end,
            drop_invalid=self.settings.drop_invalid,
        )

    def erase(self, users: str | None, dormant_since: datetime | None) -> Report:
        """Erase users from every table and list the orphan files that need manual deletion."""
        if users:
            users_df = self.spark.read.parquet(users)
        else:
            users_df = find_dormant_users(self.warehouse, dormant_since)
        row_counts = [
            (str(table), count)
            for table, count in erase(self.warehouse, users_df).items()
        ]
        orphan_files = zip(find_orphan_personal_files(self.warehouse))
        return {
            "erased rows": create_small_df(
                self.spark, row_counts, "table_name string, row_count bigint"
            ),
            "files to delete": create_small_df(self.spark, orphan_files, "path string"),
        }

    def test(self, select: Sequence[str]) -> Run:
        """Test the published models without building anything."""
        return refresh.run_tests(self.warehouse, select=select)

    def stream(self, jobs: Sequence[str], every: str | None) -> Report:
        """Update live tables from the raw layer, either once or continuously."""
        _await_queries(
            [STREAM_JOBS[name].follow(self.warehouse, every) for name in jobs]
        )
        return {}

    def status(self, hours: float) -> Report:
        """Report pipe status, recent loads, failures, the staging backlog and table statistics."""
        warehouse = self.warehouse
        history_df = read_load_history(self.warehouse).read()
        backlog_dfs = [
            summarise_backlog(model, warehouse, warehouse.snapshot(model.table).mark)
            for model in refresh.STAGING_MODELS
        ]
        return {
            "pipes": monitoring.pipe_status(
                self.landing.listing(), history_df, self.settings.pipes
            ),
            "recent loads": monitoring.recent_loads(history_df, utc_now(), hours),
            "failures": monitoring.failure_causes(history_df),
            "staging backlog": union_all(backlog_dfs),
            "tables": maintenance.get_table_stats(warehouse),
        }

    def describe(self) -> Report:
        """List every stored column with its data type and null count."""
        return {"columns": maintenance.describe_columns(self.warehouse.snapshots())}

    def compact(self) -> Report:
        """Compact small files in every table and list orphan files."""
        for snapshot in self.warehouse.snapshots():
            try:
                compacted_count = maintenance.compact(self.warehouse, snapshot.table)
                logger.info("%s: gathered %d files", snapshot.table, compacted_count)
            except ConcurrentChange as conflict:
                logger.warning("%s, and is left for the next compaction", conflict)
        return {"unused files": maintenance.find_orphan_files(self.warehouse)}

    def query(self, name: str, extract: str | None, now: datetime | None) -> Report:
        """Run a report on the warehouse, or any query on an extract."""
        query = QUERIES[name]
        as_of = now or (None if extract else utc_now())
        kwargs = (
            {"now": as_of}
            if as_of and "now" in inspect.signature(query).parameters
            else {}
        )
        return {name: query(self.spark, extract or self.warehouse.root, **kwargs)}

    def sql(self, statement: str) -> Report:
        """Run Spark SQL on the published tables, using names such as marts_dim_users."""
        return {"result": self.warehouse.sql(statement)}

    def _retried(self, run_fn: Callable[..., Run], **options: object) -> Run:
        attempt = partial(run_fn, self.warehouse, **options)
        return with_retries(
            attempt, self.settings.retries, self.settings.retry_delay_seconds
        )


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest and propagate the error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
