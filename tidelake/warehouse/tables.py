"""Definitions and storage layouts of all warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.functions.times import week_of
from tidelake.sources.schemas import EVENTS, TRANSACTIONS, USERS

LAYERS = ("raw", "staging", "marts", "audit")


@dataclass(frozen=True)
class Partitioning:
    """Daily or weekly partitioning on `source`, with the partition start date in `column`."""

    column: str
    source: str
    weekly: bool = False

    def value(self) -> Column:
        """Return the start date of each row's partition."""
        return week_of(self.source) if self.weekly else F.to_date(self.source)


def partition_by_week(source: str) -> Partitioning:
    """Partition by week, so merges that touch most recent days write a seventh as many files."""
    return Partitioning("week", source, weekly=True)


@dataclass(frozen=True)
class Table:
    """A table's location and storage layout.

    `partitioning` enables partition pruning for reads and merges. `sort_by` clusters rows within
    each partition, or across the whole table if it is unpartitioned. `keys` are the merge keys.
    `is_log` marks an append-only table, which any number of jobs may append to concurrently.
    """

    layer: str
    name: str
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    is_log: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def partition_column(self) -> str | None:
        return self.partitioning.column if self.partitioning else None

    def day(self) -> Column:
        """Return the partition source column as a date, or null if the table is unpartitioned."""
        return F.to_date(self.partitioning.source if self.partitioning else F.lit(None))


RAW_EVENTS = Table(
    "raw", "events", Partitioning("event_date", "received_at"), ("event_type",)
)
RAW_TRANSACTIONS = Table("raw", "transactions", Partitioning("txn_date", "created_at"))
RAW_USERS = Table("raw", "users")
RAW_TABLES = {EVENTS: RAW_EVENTS, TRANSACTIONS: RAW_TRANSACTIONS, USERS: RAW_USERS}
EXCHANGE_RATES = Table("raw", "exchange_rates")

REVENUE_GRAIN = ("txn_date", "currency")
WINDOW_GRAIN = ("window_start", "event_type")

STG_EVENTS = Table(
    "staging",
    "stg_events",
    Partitioning("event_date", "event_date"),
    sort_by=("event_id",),
    keys=("event_id",),
)
STG_TRANSACTIONS = Table(
    "staging",
    "stg_transactions",
    partition_by_week("txn_date"),
    ("txn_date", "txn_id"),
    keys=("txn_id",),
)
CURRENT_USERS = Table("staging", "current_users", keys=("user_id",))

FCT_DAILY_REVENUE = Table(
    "marts", "fct_daily_revenue", sort_by=("txn_date",), keys=REVENUE_GRAIN
)
DIM_USERS = Table("marts", "dim_users")
USER_HISTORY = Table("marts", "user_history")

LOAD_HISTORY = Table("audit", "load_history", is_log=True)
QUARANTINE = Table("audit", "quarantine", is_log=True)
TEST_RESULTS = Table("audit", "test_results", is_log=True)
RUN_STEPS = Table("audit", "run_steps", is_log=True)
STAGING_REJECTS = Table("audit", "staging_rejects")
WITHDRAWN_TABLES = {
    source: Table("audit", f"withdrawn_{raw.name}")
    for source, raw in RAW_TABLES.items()
}

# Tables maintained by streaming jobs.
LIVE_DAILY_REVENUE = Table("marts", "live_daily_revenue", keys=REVENUE_GRAIN)
LIVE_USER_VALUE = Table(
    "marts", "live_user_value", sort_by=("user_id",), keys=("user_id",)
)
EVENT_WINDOWS = Table("marts", "event_windows", keys=WINDOW_GRAIN)
USER_VISITS = Table(
    "marts",
    "user_visits",
    partition_by_week("ended_at"),
    keys=("user_id", "started_at"),
)
PURCHASE_MATCHES = Table(
    "marts",
    "purchase_matches",
    partition_by_week("received_at"),
    keys=("event_id", "user_id", "received_at"),
)
PAYMENT_QUALITY = Table("audit", "payment_quality", keys=("ingest_hour",))

# Streaming state tables. Each has one writer and must stay consistent with that job's aggregates.
REVENUE_PAYMENTS = Table(
    "staging",
    "revenue_payments",
    partition_by_week("created_at"),
    ("txn_id",),
    keys=("txn_id",),
)
USER_VALUE_PAYMENTS = replace(REVENUE_PAYMENTS, name="user_value_payments")
COUNTED_EVENTS = Table(
    "staging", "counted_events", partition_by_week("window_start"), ("event_id",)
)
MATCHABLE_SALES = Table(
    "staging", "matchable_sales", partition_by_week("time"), ("user_id",)
)

# Sketches and trained models.
DAILY_USER_SKETCHES = Table("marts", "daily_user_sketches")
SEGMENT_MODEL = Table("marts", "segment_model")
LAPSE_MODEL = Table("marts", "lapse_model")
FAILURE_MODEL = Table("marts", "failure_model")

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
