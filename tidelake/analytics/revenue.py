"""Revenue by time, type, tier, plan and referrer, always reported per currency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.money import (
    TOTAL_TYPE,
    coalesce_to_zero,
    safe_divide,
    total,
    user_tier,
)
from tidelake.functions.times import truncate_to_month
from tidelake.functions.variants import with_pushdown_barrier
from tidelake.models.marts import high_value_revenue
from tidelake.models.users import get_distinct_user_ids, build_user_versions
from tidelake.operators.joins import union_all
from tidelake.operators.timeline import as_of_join, find_hot_keys

ATTRIBUTION_WINDOW = timedelta(days=7)


def with_month(sales: DataFrame) -> DataFrame:
    """Add `txn_month`, the first day of each sale's month."""
    return sales.withColumn("txn_month", truncate_to_month("txn_date"))


def txn_count() -> Column:
    """Return an aggregate expression that counts rows as `txn_count`."""
    return F.count("*").alias("txn_count")


def rollup(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct customers by currency, month and type, with subtotals."""
    keys = ["currency", "txn_month", "txn_type"]
    level = (
        F.when(F.grouping("txn_month") == 1, "currency")
        .when(F.grouping("txn_type") == 1, "month")
        .otherwise("type")
    )
    grouped = with_month(sales).groupingSets([keys, keys[:2], keys[:1]], *keys)
    totals = grouped.agg(
        txn_count(),
        F.count_distinct("user_id").alias("unique_customers"),
        total("amount").alias("gross_revenue"),
        high_value_revenue(),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def gap_filled_daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with trailing totals and week-over-week growth."""
    date_window = Window.partitionBy("currency").orderBy("txn_date")
    daily = sales.groupBy("currency", "txn_date").agg(
        txn_count(), total("amount").alias("gross_revenue")
    )
    # Fill gaps by exploding each date into one row per day until the next date with sales.
    days_to_next = F.coalesce(
        F.datediff(F.lead("txn_date").over(date_window), "txn_date"), F.lit(1)
    )
    exploded = daily.withColumn("span", days_to_next).withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    has_sales = F.col("offset") == 0
    gap_filled = exploded.select(
        "currency",
        F.date_add("txn_date", F.col("offset")).alias("txn_date"),
        F.when(has_sales, F.col("txn_count")).otherwise(0).alias("txn_count"),
        coalesce_to_zero(F.when(has_sales, F.col("gross_revenue"))).alias(
            "gross_revenue"
        ),
    )
    revenue = F.col("gross_revenue")
    return gap_filled.withColumns(
        {
            "revenue_7d": F.sum(revenue)
            .over(date_window.rowsBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "revenue_28d": F.sum(revenue)
            .over(date_window.rowsBetween(-27, 0))
            .cast(TOTAL_TYPE),
            "week_growth_rate": safe_divide(
                revenue, F.lag(revenue, 7).over(date_window)
            )
            - 1,
        }
    )


def by_user_tier(sales: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by user tier, using 'unknown' for buyers with no account."""
    month_keys = ["txn_month", "currency"]
    user_revenue = (
        with_month(sales)
        .groupBy("user_id", *month_keys)
        .agg(txn_count(), F.sum("amount").alias("revenue"))
        .join(
            get_distinct_user_ids(raw_users).withColumn("known", F.lit(True)),
            "user_id",
            "left",
        )
        .withColumn(
            "lifetime_value", F.sum("revenue").over(Window.partitionBy("user_id"))
        )
    )
    tier = F.when(F.col("known"), user_tier(F.col("lifetime_value"))).otherwise(
        "unknown"
    )
    totals = user_revenue.groupBy(*month_keys, tier.alias("user_tier")).agg(
        F.sum("txn_count").alias("txn_count"),
        F.count("user_id").alias("unique_customers"),
        total("revenue").alias("gross_revenue"),
    )
    month_revenue = F.sum("gross_revenue").over(Window.partitionBy(*month_keys))
    return totals.withColumn(
        "revenue_share", safe_divide(F.col("gross_revenue"), month_revenue)
    )


def by_plan_at_sale(sales: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by the buyer's plan at the time of each sale."""
    plans = build_user_versions(raw_users).select(
        "user_id", F.col("valid_from").alias("created_at"), "_ingested_at", "plan"
    )
    matched = _join_facts_as_of(sales, plans, raw_users)
    groups = with_month(matched).groupBy(
        "txn_month", "currency", F.col("match.plan").alias("plan")
    )
    return groups.agg(txn_count(), total("amount").alias("gross_revenue"))


def revenue_by_last_referrer(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Attribute revenue to the buyer's last-touch referrer within a seven-day lookback window."""
    touchpoints = events.select(
        "user_id",
        F.col("received_at").alias("created_at"),
        with_pushdown_barrier("referrer"),
    ).dropna(subset="referrer")
    matched = _join_facts_as_of(sales, touchpoints, events)
    is_recent = F.col("match.created_at") >= F.col("created_at") - ATTRIBUTION_WINDOW
    referrer = F.when(is_recent, F.col("match.referrer")).alias("referrer")
    return matched.groupBy(referrer, "currency").agg(
        txn_count(),
        F.count_distinct("user_id").alias("unique_customers"),
        total("amount").alias("revenue"),
    )


def _join_facts_as_of(
    sales: DataFrame, facts: DataFrame, facts_source: DataFrame
) -> DataFrame:
    """As-of join sales to facts, detecting hot keys from `facts_source` to avoid parsing JSON."""
    keys = ["user_id"]
    hot_keys = find_hot_keys(
        union_all([sales.select(*keys), facts_source.select(*keys)]), keys
    )
    projected_sales = sales.select(
        *keys, "created_at", "txn_date", "currency", "amount"
    )
    return as_of_join(projected_sales, facts, keys, "created_at", hot=hot_keys)
