"""Entry points that run quality checks, profiles and reconciliations on a warehouse or extract."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidelake.ingest.pipes import EVENTS_PIPE
from tidelake.models.inputs import Inputs
from tidelake.models.marts import build_user_dimension
from tidelake.models.staging import STAGED_EVENTS, STAGED_TRANSACTIONS
from tidelake.operators.summaries import union_table_reports
from tidelake.quality import checks, profiles, reconciliation
from tidelake.sources.extract import AS_OF
from tidelake.sources.schemas import EVENTS, RAW_SOURCES, TRANSACTIONS, USERS, RawSource
from tidelake.warehouse import tables

# Columns that must be non-null for a row to be loaded or staged.
REQUIRED_COLUMNS = {
    "landing_events": ["event_id"],
    "landing_transactions": ["txn_id"],
    "raw_events": ["event_id", "user_id", "received_at"],
    "raw_transactions": ["txn_id", "amount", "created_at"],
    "raw_users": ["user_id"],
}

# Grouping and join keys for events.
EVENT_KEY_COLUMNS = ["user_id", "session_id", "event_type", "_source_file"]

# Source timestamp columns from which ingestion lag is measured.
PRODUCED_AT_COLUMNS = {EVENTS: "received_at", TRANSACTIONS: "updated_at"}


def check_freshness(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Check the time since each raw source last received data against the freshness limit."""
    return _report_per_raw_table(
        Inputs(spark, folder), lambda raw_df, _: checks.measure_freshness(raw_df, now)
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the staging tables and the user dimension."""
    inputs = Inputs(spark, folder)
    key_dfs = {
        "stg_events": inputs.events().selectExpr("event_id AS key_value"),
        "stg_transactions": inputs.transactions().selectExpr("txn_id AS key_value"),
        "dim_users": inputs.raw(USERS).selectExpr("user_id AS key_value"),
    }
    return union_table_reports(
        {
            name: checks.find_duplicate_keys(df, df.columns)
            for name, df in key_dfs.items()
        }
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in every column required for loading or staging."""
    inputs = Inputs(spark, folder)
    table_dfs = inputs.landed_rows() | {
        source.name: inputs.raw(source) for source in RAW_SOURCES
    }
    return union_table_reports(
        {
            name: checks.count_nulls(table_dfs[name], REQUIRED_COLUMNS[name])
            for name in table_dfs
        }
    )


def check_accepted_values(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Count status and tier values, flagging any outside their accepted lists."""
    inputs = Inputs(spark, folder)
    transactions_df = inputs.transactions()
    users_df = build_user_dimension(inputs.raw(USERS), transactions_df, now)
    payment_counts_df = checks.value_counts(transactions_df, "status", "amount_tier")
    return payment_counts_df.unionByName(checks.value_counts(users_df, "user_tier"))


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Find user IDs in staged events or payments that are missing from the users table."""
    inputs = Inputs(spark, folder)
    users_df = inputs.raw(USERS)
    return union_table_reports(
        {
            "stg_events": checks.unknown_users(
                inputs.events(), "received_at", users_df
            ),
            "stg_transactions": checks.unknown_users(
                inputs.transactions(), "created_at", users_df
            ),
        }
    )


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-positive raw amounts per payment type."""
    return checks.count_non_positive_amounts(Inputs(spark, folder).raw(TRANSACTIONS))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Check raw string columns against their declared maximum lengths."""
    return _report_per_raw_table(
        Inputs(spark, folder),
        lambda raw_df, source: checks.count_overlong_values(raw_df, source.max_lengths),
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and skew for every raw column."""
    return _report_per_raw_table(
        Inputs(spark, folder), lambda raw_df, _: profiles.profile_columns(raw_df)
    )


def json_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and value types of semi-structured columns to detect schema drift."""
    inputs = Inputs(spark, folder)
    return _report_per_raw_table(
        inputs,
        lambda raw_df, source: profiles.profile_json_keys(raw_df, source.json_column),
    )


def property_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of staged events with parseable page, duration and referrer values."""
    return profiles.measure_property_coverage(Inputs(spark, folder).events())


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys in raw events to identify bots, shared accounts and data skew."""
    return profiles.find_heavy_hitters(
        Inputs(spark, folder).raw(EVENTS), EVENT_KEY_COLUMNS
    )


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure ingestion lag into the raw layer per source and load date."""
    inputs = Inputs(spark, folder)
    return _report_per_raw_table(
        inputs,
        lambda raw_df, source: profiles.measure_ingest_lag(
            raw_df, PRODUCED_AT_COLUMNS[source]
        ),
        list(PRODUCED_AT_COLUMNS),
    )


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily volume anomalies per event type against a historical same-weekday baseline."""
    return profiles.detect_volume_anomalies(Inputs(spark, folder).events())


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw rows rejected by staging to the audit layer and report the rejection reasons."""
    inputs = Inputs(spark, folder)
    rejected_dfs = {
        model.source.name: reconciliation.find_rejected_rows(
            model, inputs.raw(model.source)
        )
        for model in (STAGED_EVENTS, STAGED_TRANSACTIONS)
    }
    return inputs.store(tables.STAGING_REJECTS, union_table_reports(rejected_dfs)).drop(
        "record"
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile payment row counts and amounts from the raw layer to the revenue mart."""
    return reconciliation.reconcile_payments(Inputs(spark, folder).raw(TRANSACTIONS))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile load history with raw events to find missing, duplicate and unlogged loads."""
    inputs = Inputs(spark, folder)
    return reconciliation.reconcile_loads(
        inputs.load_history(), inputs.raw(EVENTS), EVENTS_PIPE
    )


def completed_flag_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure revenue excluded from the marts because `is_completed` uses the raw status."""
    return reconciliation.measure_completed_flag_gap(
        Inputs(spark, folder).transactions()
    )


def _report_per_raw_table(
    inputs: Inputs,
    build_report: Callable[[DataFrame, RawSource], DataFrame],
    sources: Sequence[RawSource] = RAW_SOURCES,
) -> DataFrame:
    return union_table_reports(
        {source.name: build_report(inputs.raw(source), source) for source in sources}
    )
