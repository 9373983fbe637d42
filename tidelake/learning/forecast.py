"""Two-week revenue forecast: a per-currency baseline level times shared weekday seasonality.

Seasonality is estimated from order counts across all currencies, since a single currency is too
noisy. The level is a median, so it is robust to a single very large order and is zero for a
currency with sparse sales. Both use the full history, with higher weights for recent days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.money import coalesce_to_zero, safe_divide, total
from tidelake.session import checkpointed

HORIZON_DAYS = 14

# Age at which a day has a quarter of the latest day's weight. Weights never decay to zero.
WEIGHT_DECAY_DAYS = 56

# Longer gaps between sales are treated as the shop being closed. Otherwise, one sale with a
# placeholder date would add centuries of zero-sales days to the series.
MAX_INACTIVE_DAYS = 14


def forecast_revenue(sales: DataFrame, start_date: date) -> DataFrame:
    """Return actual, naive and forecast revenue per currency and day from `start_date`."""
    daily = _build_daily_series(sales, start_date)
    is_history = F.col("txn_date") < start_date
    age_days = F.datediff(F.lit(start_date), "txn_date") - 1
    # Use decimal weights so that sums do not depend on row order.
    weight = F.pow(1 + age_days / WEIGHT_DECAY_DAYS, -2).cast("decimal(15,14)")
    history = daily.filter(is_history).withColumn("weight", weight)

    orders_per_day = safe_divide(
        F.sum(F.col("weight") * F.col("orders")), F.sum("weight")
    )
    seasonality = checkpointed(
        history.groupBy("weekday").agg(orders_per_day.alias("weekday_orders"))
    )
    deseasonalised = safe_divide(F.col("revenue"), F.col("weekday_orders")).alias(
        "value"
    )
    levels = _weighted_medians(
        history.join(seasonality, "weekday").select("*", deseasonalised)
    )
    last_week = daily.filter(
        is_history & (F.col("txn_date") >= start_date - timedelta(weeks=1))
    )
    naive = last_week.select(
        "currency", "weekday", F.col("revenue").alias("naive_revenue")
    )

    orders = F.coalesce(
        "weekday_orders", seasonality.agg(F.median("weekday_orders")).scalar()
    )
    horizon = daily.filter(~is_history).join(naive, ["currency", "weekday"], "left")
    return (
        horizon.join(levels, "currency")
        .join(seasonality, "weekday", "left")
        .select(
            "currency",
            "txn_date",
            F.col("revenue").alias("actual_revenue"),
            coalesce_to_zero("naive_revenue").alias("naive_revenue"),
            (F.col("level") * orders).alias("forecast_revenue"),
        )
    )


def _build_daily_series(sales: DataFrame, start_date: date) -> DataFrame:
    """Return orders and revenue on every open or forecast day, for each currency with history."""
    metrics = [F.count("*").alias("orders"), total("amount").alias("revenue")]
    daily = checkpointed(sales.groupBy("currency", "txn_date").agg(*metrics))
    end_date = F.lit(start_date + timedelta(HORIZON_DAYS - 1))
    day = F.col("txn_date")
    history = daily.filter(F.col("txn_date") < start_date)
    is_latest = day == history.agg(F.max(day)).scalar()
    fill_end = F.when(is_latest, end_date).otherwise(
        F.least(day + MAX_INACTIVE_DAYS, end_date)
    )
    date_ranges = history.select(F.sequence(day, fill_end).alias("days"))
    open_days = (
        date_ranges.select(F.explode("days").alias("day"))
        .agg(F.collect_set("day"))
        .scalar()
    )
    currencies = history.select("currency").distinct().withColumn("days", open_days)
    date_spine = currencies.select("currency", F.explode("days").alias("txn_date"))
    return date_spine.join(daily, ["currency", "txn_date"], "left").withColumns(
        {
            "orders": F.zeroifnull("orders"),
            "revenue": coalesce_to_zero("revenue"),
            "weekday": F.weekday("txn_date"),
        }
    )


def _weighted_medians(daily: DataFrame) -> DataFrame:
    """Return the lower weighted median of `value` for each currency, as `level`."""
    currency_window = Window.partitionBy("currency")
    cumulative_weight = F.sum("weight").over(currency_window.orderBy("value"))
    is_upper = (2 * cumulative_weight >= F.sum("weight").over(currency_window)).alias(
        "is_upper"
    )
    upper_half = (
        daily.dropna(subset="value")
        .select("currency", "value", is_upper)
        .filter("is_upper")
    )
    return upper_half.groupBy("currency").agg(F.min("value").alias("level"))
