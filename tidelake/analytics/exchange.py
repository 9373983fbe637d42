"""Revenue converted to USD at the exchange rate as of each transaction date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.money import (
    DEFAULT_CURRENCY,
    TOTAL_TYPE,
    currency_code,
    total,
    user_tier,
)
from tidelake.operators.joins import lookup_join, prepare_lookup
from tidelake.operators.ranking import latest_per_key
from tidelake.operators.timeline import as_of_join

CURRENCY_DATE_KEYS = ["currency", "txn_date"]


def with_usd_amount(sales: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add `amount_usd`, which is null for non-USD sales with no positive quote as of their date.

    Each date uses its latest published quote, falling back to the nearest earlier date. Rates
    are resolved once per currency and date, which avoids sorting the sales.
    """
    valid_quotes = quotes.filter(F.col("usd_rate") > 0).dropna(subset="rate_date")
    valid_quotes = valid_quotes.withColumn("currency", currency_code("currency"))
    valid_quotes = valid_quotes.withColumnRenamed("rate_date", "txn_date")
    latest = latest_per_key(
        valid_quotes, CURRENCY_DATE_KEYS, ["published_at", "rate_id"]
    )
    dates = sales.select(*CURRENCY_DATE_KEYS).distinct()
    matched = as_of_join(
        dates,
        latest.select(*CURRENCY_DATE_KEYS, "usd_rate"),
        ["currency"],
        "txn_date",
        hot=None,
    )
    rates = prepare_lookup(
        matched.select(*CURRENCY_DATE_KEYS, "match.usd_rate").dropna(), row_bytes=64
    )
    converted = F.round(F.col("amount") * F.col("usd_rate"), 4)
    amount_usd = F.when(
        F.col("currency") == DEFAULT_CURRENCY, F.col("amount")
    ).otherwise(converted)
    return lookup_join(sales, rates, CURRENCY_DATE_KEYS).withColumn(
        "amount_usd", amount_usd
    )


def usd_revenue(sales: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate USD revenue per day (with a running total) and per buyer (with their tier)."""
    grouped = with_usd_amount(sales, quotes).groupingSets(
        [["txn_date"], ["user_id"]], "txn_date", "user_id"
    )
    totals = grouped.agg(
        F.count("*").alias("txn_count"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted_count"),
        total("amount_usd").alias("revenue_usd"),
    )
    is_day = F.col("txn_date").isNotNull()
    running_total = F.sum("revenue_usd").over(
        Window.partitionBy(is_day, "user_id").orderBy("txn_date")
    )
    return totals.select(
        F.when(is_day, "day").otherwise("user").alias("level"),
        "*",
        F.when(is_day, running_total).cast(TOTAL_TYPE).alias("cumulative_revenue_usd"),
        F.when(F.col("user_id").isNotNull(), user_tier(F.col("revenue_usd"))).alias(
            "user_tier"
        ),
    )
