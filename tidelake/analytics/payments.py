"""Payment reports: outcomes, out-of-order versions, status transitions and duplicate charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.money import safe_divide
from tidelake.functions.times import seconds_between, week_of
from tidelake.functions.variants import as_variant, get_string_field
from tidelake.models.staging import (
    STAGED_TRANSACTIONS,
    clean_transactions,
    filter_sales,
)
from tidelake.operators.ranking import latest_per_key
from tidelake.operators.timeline import Nearest, find_hot_keys, scan_in_order

DOUBLE_CHARGE_SECONDS = 60


def outcomes_by_method(raw: DataFrame) -> DataFrame:
    """Count completed, failed and refunded payments per week and payment method."""
    model = STAGED_TRANSACTIONS
    method = get_string_field(as_variant(raw, "metadata"), "method").alias("method")
    versions = model.valid(raw).select("*", method)
    latest = latest_per_key(versions, model.keys, [*model.version_order, "method"])
    payments = clean_transactions(latest, F.col("method"))
    outcomes = ("completed", "failed", "refunded")
    weekly = payments.groupBy(week_of("txn_date").alias("week_start"), "method").agg(
        F.count("*").alias("txn_count"),
        *[
            F.count_if(F.col("status") == status).alias(f"{status}_count")
            for status in outcomes
        ],
    )
    return weekly.withColumn(
        "failure_rate", safe_divide(F.col("failed_count"), F.col("txn_count"))
    )


def out_of_order_versions(raw: DataFrame) -> DataFrame:
    """Find payments for which merging by load time keeps a stale version."""
    load_order = STAGED_TRANSACTIONS.version_order
    update_order = [
        "updated_at",
        *[column for column in load_order if column != "updated_at"],
    ]
    latest_versions = (
        STAGED_TRANSACTIONS.valid(raw)
        .groupBy("txn_id")
        .agg(
            F.max(F.struct(*load_order)).alias("kept"),
            F.max(F.struct(*update_order)).alias("newest"),
        )
    )
    output_columns = [
        F.col(version)[field].alias(f"{version}_{field}")
        for version in ("kept", "newest")
        for field in ("updated_at", "status", "amount")
    ]
    is_outdated = F.col("newest.updated_at") > F.col("kept.updated_at")
    return latest_versions.filter(is_outdated).select("txn_id", *output_columns)


def status_transitions(raw: DataFrame) -> DataFrame:
    """Compute the count and duration of each payment status transition."""
    keys = ["txn_id"]
    order_by = ["updated_at", "status"]
    versions = clean_transactions(raw).select(*keys, *order_by).dropna().distinct()
    lag_spec = {"previous": Nearest(F.struct(*order_by))}
    lagged = scan_in_order(versions, keys, order_by, lag_spec, find_hot_keys(raw, keys))
    transitions = lagged.filter(F.col("previous.status") != F.col("status")).select(
        "txn_id",
        F.col("previous.status").alias("from_status"),
        F.col("status").alias("to_status"),
        seconds_between(F.col("previous.updated_at"), F.col("updated_at")).alias(
            "seconds"
        ),
    )
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"),
        F.count_distinct("txn_id").alias("txn_count"),
        safe_divide(F.sum("seconds"), F.count("*")).alias("avg_seconds"),
        F.max("seconds").cast("double").alias("max_seconds"),
    )


def duplicate_charges(
    raw: DataFrame, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find sales at most `within_seconds` after another with the same user, currency and amount."""
    keys = ["user_id", "currency", "amount"]
    order_by = ["created_at", "txn_id"]
    sales = (
        filter_sales(STAGED_TRANSACTIONS.current(raw)).select(*keys, *order_by).dropna()
    )
    hot_keys = find_hot_keys(clean_transactions(raw), keys)
    lagged = scan_in_order(
        sales, keys, order_by, {"previous": Nearest(F.struct(*order_by))}, hot_keys
    )
    gap = seconds_between(F.col("previous.created_at"), F.col("created_at"))
    return lagged.filter(gap <= within_seconds).select(
        "txn_id",
        F.col("previous.txn_id").alias("previous_txn_id"),
        *keys,
        "created_at",
        gap.cast("double").alias("gap_seconds"),
    )
