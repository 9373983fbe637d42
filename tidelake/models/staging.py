"""Staging layer: validation, cleaning and deduplication of raw rows.

Versions are ordered by ingestion time and then by their raw values, so deduplication never depends
on arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.money import amount_tier, currency_code
from tidelake.functions.text import normalized
from tidelake.functions.times import timestamp_ntz_literal
from tidelake.functions.variants import as_variant, get_string_field, get_integer_field
from tidelake.operators.ranking import latest_per_key
from tidelake.operators.sieve import BloomFilter
from tidelake.sources.raw_layer import RawLayer
from tidelake.sources.schemas import EVENTS, TRANSACTIONS, USERS, RawSource
from tidelake.warehouse import Snapshot, tables
from tidelake.warehouse.data_files import Rows, prepare_rows_for_write, is_bulk
from tidelake.warehouse.merge import replace_keys

COMPLETED = "completed"


@dataclass(frozen=True, eq=False)
class StagingModel:
    """Defines how a raw source is transformed into a staging table.

    `faults` maps rule names to SQL conditions that mark a raw row as invalid. Deduplication keeps
    the row of each key that ranks highest by the SQL expressions in `version_order`.
    `run_time_column`, if set, records when a row was transformed.
    """

    source: RawSource
    table: tables.Table
    faults: Mapping[str, str]
    clean: Callable[[DataFrame], DataFrame]
    version_order: tuple[str, ...]
    run_time_column: str | None = None

    @property
    def keys(self) -> list[str]:
        return [self.source.key]

    def is_valid(self) -> Column:
        """Return a predicate that is true for rows matching none of the `faults` conditions."""
        return ~F.expr(" OR ".join(self.faults.values()))

    def valid(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows that pass validation."""
        return raw.filter(self.is_valid())

    def latest(self, raw: DataFrame) -> DataFrame:
        """Deduplicate raw rows, keeping the latest version of each key."""
        return latest_per_key(raw, self.keys, self.version_order)

    def all_versions(self, raw: DataFrame) -> DataFrame:
        """Clean all valid rows without deduplicating, as in an initial build."""
        return self.clean(self.valid(raw))

    def current(self, raw: DataFrame) -> DataFrame:
        """Return the latest valid row per key, cleaned. Any sequence of merges converges to this.

        Cleaning runs last, so the shuffle carries narrow rows and only retained rows are parsed.
        """
        return self.clean(self.latest(self.valid(raw)))

    def stamped(self, cleaned_df: DataFrame, now: datetime) -> DataFrame:
        """Set `run_time_column` to `now`, if the model defines one."""
        if self.run_time_column is None:
            return cleaned_df
        return cleaned_df.withColumn(self.run_time_column, timestamp_ntz_literal(now))

    def merge(
        self,
        target: Snapshot,
        increment: DataFrame,
        now: datetime,
        *,
        drop_invalid: bool = False,
    ) -> Snapshot:
        """Upsert raw rows that are newer than every row in `target`.

        Invalid versions are ignored by default. With `drop_invalid`, a key whose latest version
        is invalid, such as a payment whose amount was zeroed, is deleted instead.
        """
        candidates = increment if drop_invalid else self.valid(increment)
        upserts = self._winners_for(target, increment, now, drop_invalid)
        return replace_keys(target, candidates, upserts)

    def catch_up(
        self,
        target: Snapshot,
        raw_layer: RawLayer,
        now: datetime,
        *,
        drop_invalid: bool = False,
    ) -> Snapshot:
        """Merge rows ingested after the high-water mark of `target`, or all rows if it has none."""
        increment = raw_layer.raw(self.source, after=target.mark)
        return self.merge(target, increment, now, drop_invalid=drop_invalid)

    def rebuild(
        self,
        target: Snapshot,
        raw_layer: RawLayer,
        now: datetime,
        *,
        drop_invalid: bool = False,
    ) -> Snapshot:
        """Overwrite `target` with a full rebuild from the raw layer."""
        raw = raw_layer.raw(self.source)
        return target.overwrite(self._winners_for(target, raw, now, drop_invalid))

    def winners(
        self, raw: DataFrame, now: datetime, *, drop_invalid: bool = False
    ) -> DataFrame:
        """Validate, deduplicate, clean and timestamp `raw`, returning at most one row per key."""
        candidates = raw if drop_invalid else self.valid(raw)
        return self.stamped(self.all_versions(self.latest(candidates)), now)

    def _winners_for(
        self, target: Snapshot, raw: DataFrame, now: datetime, drop_invalid: bool
    ) -> Rows:
        """Prepare deduplicated rows for writing. In bulk loads, unique keys skip the shuffle."""
        candidates = raw if drop_invalid else self.valid(raw)
        if not is_bulk(target.spark, candidates.count()):
            return self.winners(raw, now, drop_invalid=drop_invalid)
        maybe_duplicates, unique_df = BloomFilter.of_repeats(
            candidates, self.keys
        ).split(candidates)
        deduped_df = self.winners(maybe_duplicates, now, drop_invalid=drop_invalid)
        cleaned_df = self.stamped(self.all_versions(unique_df), now)
        return prepare_rows_for_write(
            target.table, cleaned_df, deduped_df, taken_from=self.all_versions(raw)
        )


def clean_events(raw: DataFrame) -> DataFrame:
    """Normalise the event type, derive date and hour, and extract common properties into columns.

    The last two columns are tie-breakers that let a streaming job rank a stored row against a
    late-arriving version.
    """
    parsed_df = raw.withColumn("properties", as_variant(raw, "properties"))
    properties = F.col("properties")
    return parsed_df.select(
        "event_id",
        "user_id",
        normalized("event_type").alias("event_type"),
        "session_id",
        properties,
        "received_at",
        F.to_date("received_at").alias("event_date"),
        F.hour("received_at").alias("event_hour"),
        get_string_field(properties, "page").alias("page"),
        get_integer_field(properties, "duration_ms").alias("duration_ms"),
        get_string_field(properties, "referrer").alias("referrer"),
        "_ingested_at",
        "_source_file",
        "_row_number",
        F.col("event_type").alias("_raw_event_type"),
    )


def clean_transactions(raw: DataFrame, *extra: Column) -> DataFrame:
    """Normalise the text columns, and add the date, the completed flag and the amount tier.

    The flag checks the raw status: ' Completed ' is normalised to 'completed' but does not count
    as a sale. `quality.reconciliation.measure_completed_flag_gap` measures what this excludes.
    """
    return raw.select(
        "txn_id",
        "user_id",
        "amount",
        currency_code("currency").alias("currency"),
        normalized("status").alias("status"),
        normalized("type").alias("txn_type"),
        "created_at",
        "updated_at",
        F.to_date("created_at").alias("txn_date"),
        F.col("status").eqNullSafe(COMPLETED).alias("is_completed"),
        amount_tier(F.col("amount")).alias("amount_tier"),
        "_ingested_at",
        *extra,
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Extract plan and country from the properties column."""
    return raw.withColumn("_parsed", as_variant(raw, "properties")).select(
        "user_id",
        "email",
        get_string_field(F.col("_parsed"), "plan").alias("plan"),
        get_string_field(F.col("_parsed"), "country").alias("country"),
        "created_at",
        "updated_at",
        "_ingested_at",
    )


STAGED_EVENTS = StagingModel(
    source=EVENTS,
    table=tables.STG_EVENTS,
    faults={
        "null_event_id": "event_id IS NULL",
        "null_user_id": "user_id IS NULL",
        "null_received_at": "received_at IS NULL",
    },
    clean=clean_events,
    version_order=(
        "_ingested_at",
        "_source_file",
        "_row_number",
        "received_at",
        "user_id",
        "event_type",
        "session_id",
    ),
    run_time_column="_transformed_at",
)

# The event version order, expressed in staging table column names.
STAGED_EVENT_ORDER = tuple(
    "_raw_event_type" if expr == "event_type" else expr
    for expr in STAGED_EVENTS.version_order
)

STAGED_TRANSACTIONS = StagingModel(
    source=TRANSACTIONS,
    table=tables.STG_TRANSACTIONS,
    faults={
        "null_txn_id": "txn_id IS NULL",
        "null_amount": "amount IS NULL",
        "non_positive_amount": "amount <= 0",
        "null_created_at": "created_at IS NULL",
    },
    clean=clean_transactions,
    version_order=(
        "_ingested_at",
        "updated_at",
        "amount",
        "created_at",
        "status",
        "currency",
        "user_id",
        "type",
    ),
)

STAGED_USERS = StagingModel(
    source=USERS,
    table=tables.CURRENT_USERS,
    faults={"null_user_id": "user_id IS NULL"},
    clean=clean_users,
    version_order=(
        "_ingested_at",
        "updated_at",
        "created_at",
        "email",
        "string(properties)",
    ),
)


def filter_sales(staged_transactions: DataFrame) -> DataFrame:
    """Return the completed transactions, which count as revenue."""
    return staged_transactions.filter("is_completed")
