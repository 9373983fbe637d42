"""Approximate reports that need one pass and one small shuffle, regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.money import total
from tidelake.functions.times import truncate_to_month, week_of
from tidelake.warehouse.tables import REVENUE_GRAIN

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
USER_SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def user_sketch() -> Column:
    """Aggregate `user_id` into a HyperLogLog sketch, hashing IDs so empty strings are counted."""
    hashed = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return F.hll_sketch_agg(hashed, USER_SKETCH_BITS)


def daily_revenue_estimates(sales: DataFrame) -> DataFrame:
    """Compute exact daily revenue with approximate customer counts and order-value percentiles."""
    percentiles = F.percentile_approx(
        F.col("amount").cast("double"), [0.5, 0.95], RANK_ACCURACY
    )
    return sales.groupBy(*REVENUE_GRAIN).agg(
        F.count("*").alias("txn_count"),
        total("amount").alias("gross_revenue"),
        F.hll_sketch_estimate(user_sketch()).alias("unique_customers"),
        percentiles[0].alias("median_order_value"),
        percentiles[1].alias("p95_order_value"),
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return one row per day with the event count and a bounded-size user sketch."""
    by_date = events.groupBy("event_date")
    return by_date.agg(F.count("*").alias("event_count"), user_sketch().alias("users"))


def active_user_estimates(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into event counts and estimated active users per day, week and month."""
    day = F.col("event_date")
    periods = F.stack(
        F.lit(3),
        F.lit("day"),
        day,
        F.lit("week"),
        week_of(day),
        F.lit("month"),
        truncate_to_month(day),
    )
    return (
        daily_sketches.select(
            periods.alias("grain", "period_start"), "event_count", "users"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        )
    )
