"""Churn prediction: identify buyers who will make no purchase in the next four weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.learning.logistic import LogisticModel

HORIZON = timedelta(days=28)

FEATURES = (
    "sale_recency",
    "recent_sales",
    "recent_sale_days",
    "event_recency",
    "recent_event_days",
)


def build_buyer_features(
    sales: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Build features as of `cutoff` and the `lapsed` label for users with a prior purchase.

    Count features cover the four weeks before the cutoff, so they are comparable across cutoffs.
    """
    txn_date = F.col("txn_date")
    lookback_start = cutoff - HORIZON
    is_prior = txn_date < cutoff
    recent_txn_date = F.when(is_prior & (txn_date >= lookback_start), txn_date)
    sales_features = (
        sales.filter(F.col("user_id").isNotNull() & (txn_date < cutoff + HORIZON))
        .groupBy("user_id")
        .agg(
            F.count_if(is_prior).alias("prior_sales"),
            F.datediff(F.lit(cutoff), F.max(F.when(is_prior, txn_date))).alias(
                "days_since_last_txn"
            ),
            F.bool_and(is_prior).alias("lapsed"),
            F.log1p(F.count(recent_txn_date)).alias("recent_sales"),
            F.log1p(F.count_distinct(recent_txn_date)).alias("recent_sale_days"),
        )
        .filter(F.col("prior_sales") > 0)
    )
    event_features = (
        events.filter(
            (F.col("event_date") >= lookback_start) & (F.col("event_date") < cutoff)
        )
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(cutoff), F.max("event_date")).alias("idle_days"),
            F.log1p(F.count_distinct("event_date")).alias("recent_event_days"),
        )
    )
    idle_days = F.coalesce("idle_days", F.lit(HORIZON.days + 1))
    return sales_features.join(event_features, "user_id", "left").withColumns(
        {
            "sale_recency": F.log1p("days_since_last_txn"),
            "event_recency": F.log1p(idle_days),
        }
    )


def fit_lapse_model(sales: DataFrame, events: DataFrame, cutoff: date) -> LogisticModel:
    """Train on buyers as of four weeks before `cutoff`, whose labels are complete by `cutoff`."""
    return LogisticModel.fit(
        build_buyer_features(sales, events, cutoff - HORIZON), "lapsed", FEATURES
    )


def score_lapses(
    model: LogisticModel, sales: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Return each buyer's lapse probability after `cutoff`, with the outcome observed so far."""
    probability = model.probability().alias("lapse_probability")
    buyers = build_buyer_features(sales, events, cutoff)
    return buyers.select(
        "user_id", "prior_sales", "days_since_last_txn", "lapsed", probability
    )
