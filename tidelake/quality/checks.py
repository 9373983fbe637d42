"""Data quality checks that identify and count violations in a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.money import AMOUNT_TIERS, USER_TIERS, total
from tidelake.functions.text import normalized
from tidelake.functions.times import timestamp_ntz_literal, seconds_between
from tidelake.models.users import get_distinct_user_ids
from tidelake.operators.summaries import build_summary_rows
from tidelake.sources.schemas import INGESTED_AT

# Twice the interval between incremental refreshes.
FRESHNESS_LIMIT = timedelta(minutes=30)

ACCEPTED_VALUES = {
    "status": ("pending", "completed", "failed", "cancelled", "refunded"),
    "amount_tier": AMOUNT_TIERS,
    "user_tier": USER_TIERS,
}


def measure_freshness(
    raw_df: DataFrame, now: datetime, limit: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Return one row with the latest ingestion time, its age, and whether it is within `limit`."""
    last_ingested_at = F.max(INGESTED_AT)
    return raw_df.agg(
        last_ingested_at.alias("last_ingested_at"),
        seconds_between(last_ingested_at, timestamp_ntz_literal(now))
        .cast("double")
        .alias("age_seconds"),
        (last_ingested_at >= timestamp_ntz_literal(now - limit))
        .eqNullSafe(True)
        .alias("is_fresh"),
        F.count_if(F.col(INGESTED_AT).isNull()).alias("unstamped_rows"),
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def count_nulls(rows: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Count the null values in each required column."""
    metrics = {
        name: {
            "total_rows": F.count("*"),
            "failing_rows": F.count_if(F.col(name).isNull()),
        }
        for name in required_columns
    }
    return _with_passed_flag(build_summary_rows(rows, "column_name", metrics))


def count_overlong_values(rows: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return each string column's longest length, in code points, and its over-limit row count."""
    metrics = {
        name: {
            "max_length": F.lit(limit),
            "longest": F.max(F.length(name)),
            "failing_rows": F.count_if(F.length(name) > limit),
        }
        for name, limit in max_lengths.items()
    }
    return _with_passed_flag(build_summary_rows(rows, "column_name", metrics))


def value_counts(rows: DataFrame, *columns: str) -> DataFrame:
    """Count each non-null value in `columns` and flag whether it is an accepted value."""
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "value")
    counts = (
        unpivoted_df.dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    accepted_checks = [
        F.when(
            F.col("column_name") == name, F.col("value").isin(*ACCEPTED_VALUES[name])
        )
        for name in columns
    ]
    return counts.withColumn("accepted", F.coalesce(*accepted_checks))


def unknown_users(rows: DataFrame, time: str, raw_users: DataFrame) -> DataFrame:
    """Return user ids missing from `raw_users`, with row counts and first and last seen times."""
    rows_by_user = rows.dropna(subset="user_id").groupBy("user_id")
    user_activity = rows_by_user.agg(
        F.count("*").alias("row_count"),
        F.min(time).alias("first_seen"),
        F.max(time).alias("last_seen"),
    )
    return user_activity.join(get_distinct_user_ids(raw_users), "user_id", "left_anti")


def count_non_positive_amounts(raw_transactions: DataFrame) -> DataFrame:
    """Count null, zero and negative raw amounts per transaction type."""
    amount = F.col("amount")
    counts = raw_transactions.groupBy(normalized("type").alias("txn_type")).agg(
        F.count("*").alias("total_rows"),
        F.count_if(amount.isNull()).alias("null_rows"),
        F.count_if(amount == 0).alias("zero_rows"),
        F.count_if(amount < 0).alias("negative_rows"),
        (F.count("*") - F.count_if(amount > 0)).alias("failing_rows"),
        total(F.when(amount < 0, amount)).alias("negative_total"),
    )
    return _with_passed_flag(counts)


def _with_passed_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("passed", F.col("failing_rows") == 0)
