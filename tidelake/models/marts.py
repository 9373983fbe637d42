"""The reporting marts: daily revenue and the user dimension."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.money import (
    TOTAL_TYPE,
    mean_rounded_to_cents,
    safe_divide,
    round_to_cents,
    total,
    user_tier,
)
from tidelake.functions.times import calendar_days_between, timestamp_ntz_literal
from tidelake.models.staging import filter_sales
from tidelake.operators.joins import lookup_join
from tidelake.operators.percentiles import exact_percentiles
from tidelake.warehouse.tables import REVENUE_GRAIN


def is_high_value() -> Column:
    """Return a predicate matching staged transactions in the top amount tier."""
    return F.col("amount_tier") == "high"


def high_value_revenue() -> Column:
    """Return an aggregate expression for the revenue from high-value transactions."""
    return total(F.when(is_high_value(), F.col("amount"))).alias("high_value_revenue")


def build_daily_revenue(staged_transactions: DataFrame, now: datetime) -> DataFrame:
    """Build the revenue mart: sales metrics, running total and growth per day and currency."""
    return with_trends(aggregate_daily_metrics(staged_transactions), now)


def aggregate_daily_metrics(staged_transactions: DataFrame) -> DataFrame:
    """Aggregate the metrics per day and currency that do not depend on other days."""
    sales = filter_sales(staged_transactions)
    totals = sales.groupBy(*REVENUE_GRAIN).agg(
        F.count("*").alias("txn_count"),
        F.count_distinct("user_id").alias("unique_customers"),
        total("amount").alias("gross_revenue"),
        high_value_revenue(),
        F.count_if(is_high_value()).alias("high_value_count"),
    )
    percentiles = exact_percentiles(
        sales,
        REVENUE_GRAIN,
        "amount",
        {"median_order_value": 0.5, "p95_order_value": 0.95},
    )
    return lookup_join(totals, percentiles, REVENUE_GRAIN).select(
        *REVENUE_GRAIN,
        "txn_count",
        "unique_customers",
        "gross_revenue",
        safe_divide(F.col("gross_revenue"), F.col("txn_count")).alias(
            "avg_order_value"
        ),
        "median_order_value",
        "p95_order_value",
        "high_value_revenue",
        "high_value_count",
    )


def with_trends(daily_metrics: DataFrame, now: datetime) -> DataFrame:
    """Add each currency's cumulative revenue and growth rate to its daily metrics.

    Growth is relative to the currency's previous day with sales, regardless of any gap. The
    windows run over daily aggregates, so partition size depends only on the number of days.
    """
    revenue = F.col("gross_revenue")
    window = Window.partitionBy("currency").orderBy("txn_date")
    return daily_metrics.select(
        "*",
        F.sum(revenue).over(window).cast(TOTAL_TYPE).alias("cumulative_revenue"),
        (safe_divide(revenue, F.lag(revenue).over(window)) - 1).alias(
            "revenue_growth_rate"
        ),
        timestamp_ntz_literal(now).alias("_updated_at"),
    )


def aggregate_purchase_history(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales per key: count, exact unrounded total, and first and last timestamps."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("total_transactions"),
        total("amount").alias("lifetime_value"),
        F.min("created_at").alias("first_transaction_at"),
        F.max("created_at").alias("last_transaction_at"),
    )


def aggregate_buyers(sales: DataFrame) -> DataFrame:
    """Aggregate purchase history per non-null `user_id`, summing without currency conversion."""
    return aggregate_purchase_history(
        sales.filter(F.col("user_id").isNotNull()), "user_id"
    )


def build_user_dimension(
    raw_users: DataFrame, staged_transactions: DataFrame, now: datetime
) -> DataFrame:
    """Enrich every raw user row with order count, lifetime value, tenure, recency and tier."""
    lifetime_value = F.col("lifetime_value")
    order_count = F.col("total_transactions")
    return lookup_join(
        raw_users, aggregate_buyers(filter_sales(staged_transactions)), ["user_id"]
    ).select(
        "user_id",
        "email",
        F.col("created_at").alias("signup_date"),
        order_count,
        round_to_cents(lifetime_value).alias("lifetime_value"),
        "first_transaction_at",
        "last_transaction_at",
        calendar_days_between("first_transaction_at", "last_transaction_at").alias(
            "tenure_days"
        ),
        mean_rounded_to_cents(lifetime_value, order_count).alias("avg_order_value"),
        user_tier(lifetime_value).alias("user_tier"),
        calendar_days_between("last_transaction_at", timestamp_ntz_literal(now)).alias(
            "days_since_last_txn"
        ),
        timestamp_ntz_literal(now).alias("_updated_at"),
    )
