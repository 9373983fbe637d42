"""Customer-level and cohort-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.analytics.revenue import txn_count, with_month
from tidelake.functions.money import (
    mean_rounded_to_cents,
    safe_divide,
    round_to_cents,
    total,
)
from tidelake.functions.times import truncate_to_month
from tidelake.models.marts import aggregate_purchase_history
from tidelake.models.users import get_distinct_user_ids
from tidelake.operators.ranking import top_per_key

TOP_CUSTOMERS = 10


def lifetime_value_by_currency(sales: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Compute each known user's lifetime value per currency and flag their most used currency."""
    history = aggregate_purchase_history(sales, "user_id", "currency")
    lifetime_value = F.col("lifetime_value")
    order_count = F.col("total_transactions")
    currency_rank_window = Window.partitionBy("user_id").orderBy(
        order_count.desc(), "currency"
    )
    return history.join(
        get_distinct_user_ids(raw_users), "user_id", "left_semi"
    ).select(
        "user_id",
        "currency",
        order_count,
        round_to_cents(lifetime_value).alias("lifetime_value"),
        mean_rounded_to_cents(lifetime_value, order_count).alias("avg_order_value"),
        "first_transaction_at",
        "last_transaction_at",
        (F.row_number().over(currency_rank_window) == 1).alias("is_main_currency"),
    )


def top_spenders(sales: DataFrame, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the `top_n` users by spend per month and currency, with their revenue share."""
    month_keys = ["txn_month", "currency"]
    sales_with_month = with_month(sales)
    by_user = sales_with_month.filter(F.col("user_id").isNotNull()).groupBy(
        *month_keys, "user_id"
    )
    spending = by_user.agg(txn_count(), total("amount").alias("revenue"))
    top_users = top_per_key(
        spending, month_keys, [F.desc("revenue"), F.asc("user_id")], top_n
    )
    totals = sales_with_month.groupBy(*month_keys).agg(
        F.sum("amount").alias("month_revenue")
    )
    share = safe_divide(F.col("revenue"), F.col("month_revenue")).alias("revenue_share")
    return top_users.join(totals, month_keys).select(
        *month_keys, "position", "user_id", "txn_count", "revenue", share
    )


def signup_cohorts(sales: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Aggregate buyers and revenue by monthly sign-up cohort and months since sign-up."""
    signups = raw_users.filter(F.col("created_at").isNotNull()).groupBy("user_id")
    user_cohorts = signups.agg(
        truncate_to_month(F.min("created_at")).alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    buyer_months = with_month(sales).groupBy("user_id", "currency", "txn_month")
    monthly_spend = buyer_months.agg(F.sum("amount").alias("spent"))

    age = (
        F.months_between("txn_month", "cohort_month")
        .cast("int")
        .alias("months_since_signup")
    )
    by_cohort = monthly_spend.join(user_cohorts, "user_id").groupBy(
        "cohort_month", "currency", age
    )
    activity = by_cohort.agg(
        F.count("*").alias("buyers"), total("spent").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month", "currency").orderBy(
        "months_since_signup"
    )
    cumulative_revenue = F.sum("revenue").over(cohort_window)
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "currency",
        "months_since_signup",
        "cohort_size",
        "buyers",
        "revenue",
        safe_divide(cumulative_revenue, F.col("cohort_size")).alias(
            "cumulative_revenue_per_user"
        ),
    )


def activity_profiles(
    raw_users: DataFrame, events: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return one row per known user with browsing and purchase metrics."""
    purchase_stats = sales.groupBy("user_id").agg(
        F.count("*").alias("sale_count"), F.max("created_at").alias("last_sale_at")
    )
    count_columns = ["event_count", "session_count", "active_days", "sale_count"]
    return (
        get_distinct_user_ids(raw_users)
        .join(_aggregate_user_events(events), "user_id", "left")
        .join(purchase_stats, "user_id", "left")
        .fillna(0, count_columns)
        .select(
            "user_id", *count_columns, "last_event_at", "last_sale_at", "top_event_type"
        )
    )


def _aggregate_user_events(events: DataFrame) -> DataFrame:
    """Count events by session, date and type in a single scan, then roll them up per user."""
    dimensions = ["session_id", "event_date", "event_type"]
    grouping_sets = [["user_id", dimension] for dimension in dimensions]
    dimension_counts = events.groupingSets(grouping_sets, "user_id", *dimensions).agg(
        F.count("*").alias("events"), F.max("received_at").alias("last_event_at")
    )
    type_rank = F.when(
        F.col("event_type").isNotNull(), F.struct(-F.col("events"), "event_type")
    )
    return dimension_counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("event_date").isNotNull(), F.col("events"))).alias(
            "event_count"
        ),
        F.count("session_id").alias("session_count"),
        F.count("event_date").alias("active_days"),
        F.max("last_event_at").alias("last_event_at"),
        F.min_by("event_type", type_rank).alias("top_event_type"),
    )
