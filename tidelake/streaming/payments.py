"""Streaming jobs over payment versions: revenue, user value and data quality.

A later version can refund, correct or reassign a payment. Jobs therefore store the latest version
of each payment and update their totals incrementally from the versions a batch adds and replaces.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.money import round_to_cents, total, user_tier
from tidelake.functions.times import period_start
from tidelake.models.marts import aggregate_buyers, is_high_value
from tidelake.models.staging import (
    STAGED_TRANSACTIONS,
    clean_transactions,
    filter_sales,
)
from tidelake.models.users import get_distinct_user_ids
from tidelake.operators.joins import lookup_join, union_all
from tidelake.session import cached
from tidelake.sources.raw_layer import RawLayer
from tidelake.sources.schemas import INGESTED_AT, TRANSACTIONS, USERS
from tidelake.streaming.job import StreamJob
from tidelake.warehouse import Snapshot, Warehouse, tables
from tidelake.warehouse.merge import (
    UpsertResult,
    merge_latest,
    merge_totals,
    replace_matched_rows,
)

# Stores a buyer's exact total so that later sales can be added without rounding error.
UNROUNDED_VALUE = "_unrounded_value"


def daily_revenue_job() -> StreamJob:
    """Build a job that updates revenue per day and currency, dropping days left with no sales."""
    return StreamJob(
        "daily_revenue", _update_revenue, _filter_valid_versions, (TRANSACTIONS,)
    )


def user_value_job() -> StreamJob:
    """Build a job that updates lifetime value and tier, dropping buyers left with no sales."""
    return StreamJob(
        "user_value", _update_buyers, _filter_valid_versions, (TRANSACTIONS,)
    )


def quality_counts_job(user_source: RawLayer | None = None) -> StreamJob:
    """Build a job that counts rows with a staging violation or unknown user per ingestion hour.

    Each batch looks up users in `user_source`, defaulting to the warehouse's current state.
    """

    def update_counts(warehouse: Warehouse, flagged: DataFrame) -> list[Snapshot]:
        deltas = _count_hourly_violations(
            flagged, (user_source or warehouse).raw(USERS)
        )
        counts = warehouse.snapshot(tables.PAYMENT_QUALITY)
        return [merge_totals(counts, deltas, "total_rows")]

    return StreamJob(
        "payment_quality", update_counts, _flag_violations, (TRANSACTIONS,)
    )


def _filter_valid_versions(raw: DataFrame) -> DataFrame:
    """Return valid versions, left uncleaned because version ordering uses the raw values."""
    return STAGED_TRANSACTIONS.valid(raw).drop("metadata")


def _upsert_payments(
    payments: Snapshot, versions: DataFrame
) -> AbstractContextManager[UpsertResult]:
    return merge_latest(payments, versions, STAGED_TRANSACTIONS.version_order)


def _extract_sales(versions: DataFrame) -> DataFrame:
    return filter_sales(clean_transactions(versions))


def _get_signed_sales(merged: UpsertResult) -> DataFrame:
    """Return the sales that a merge added (`sign` = 1) and retracted (`sign` = -1)."""
    added = _extract_sales(merged.added).withColumn("sign", F.lit(1))
    return added.unionByName(
        _extract_sales(merged.replaced).withColumn("sign", F.lit(-1))
    )


def _signed_amount() -> Column:
    return F.when(F.col("sign") > 0, F.col("amount")).otherwise(-F.col("amount"))


def _update_revenue(warehouse: Warehouse, versions: DataFrame) -> list[Snapshot]:
    revenue = warehouse.snapshot(tables.LIVE_DAILY_REVENUE)
    with _upsert_payments(
        warehouse.snapshot(tables.REVENUE_PAYMENTS), versions
    ) as merged:
        deltas = _compute_revenue_deltas(_get_signed_sales(merged))
        return [merged.draft, merge_totals(revenue, deltas, "txn_count")]


def _compute_revenue_deltas(signed_sales: DataFrame) -> DataFrame:
    sign, amount = F.col("sign"), _signed_amount()
    return signed_sales.groupBy(*tables.REVENUE_GRAIN).agg(
        F.sum(sign).alias("txn_count"),
        total(amount).alias("gross_revenue"),
        F.sum(F.when(is_high_value(), sign).otherwise(0)).alias("high_value_count"),
        total(F.when(is_high_value(), amount)).alias("high_value_revenue"),
    )


def _update_buyers(warehouse: Warehouse, versions: DataFrame) -> list[Snapshot]:
    """Update each buyer's counts and sums incrementally from the batch.

    A max timestamp is not invertible, so a buyer's payments are reread if their latest sale is
    retracted.
    """
    target = warehouse.snapshot(tables.LIVE_USER_VALUE)
    with _upsert_payments(
        warehouse.snapshot(tables.USER_VALUE_PAYMENTS), versions
    ) as merged:
        if target.is_empty:
            return [
                merged.draft,
                target.append(
                    _compute_buyer_values(
                        aggregate_buyers(_extract_sales(merged.added))
                    )
                ),
            ]
        signed_sales = _get_signed_sales(merged).dropna(subset="user_id")
        with (
            target.finding(signed_sales.select("user_id")) as existing,
            cached(_apply_buyer_deltas(existing, signed_sales)) as updated,
        ):
            resolved = updated.filter("knows_last")
            to_recompute = updated.filter("NOT knows_last")
            if to_recompute.isEmpty():
                return [
                    merged.draft,
                    replace_matched_rows(
                        target, existing, _compute_buyer_values(resolved)
                    ),
                ]
            with merged.draft.finding(to_recompute.select("user_id")) as history:
                buyer_values = _compute_buyer_values(
                    union_all([resolved, aggregate_buyers(_extract_sales(history))])
                )
                return [
                    merged.draft,
                    replace_matched_rows(target, existing, buyer_values),
                ]


def _apply_buyer_deltas(existing: DataFrame, signed_sales: DataFrame) -> DataFrame:
    """Add `signed_sales` to the `existing` buyer totals, dropping buyers left with no sales."""
    is_added = F.col("sign") > 0
    created_at = F.col("created_at")
    deltas = signed_sales.select(
        "user_id",
        F.col("sign").alias("total_transactions"),
        _signed_amount().alias(UNROUNDED_VALUE),
        F.when(is_added, created_at).alias("last_transaction_at"),
        F.when(~is_added, created_at).alias("taken_back_at"),
    )
    last_sale = F.max("last_transaction_at")
    last_retracted = F.max("taken_back_at")
    by_user = union_all([existing, deltas]).groupBy("user_id")
    return by_user.agg(
        F.sum("total_transactions").alias("total_transactions"),
        total(UNROUNDED_VALUE).alias("lifetime_value"),
        last_sale.alias("last_transaction_at"),
        (last_retracted.isNull() | (last_retracted < last_sale)).alias("knows_last"),
    ).filter(F.col("total_transactions") > 0)


def _compute_buyer_values(buyer_totals: DataFrame) -> DataFrame:
    lifetime_value = F.col("lifetime_value")
    return buyer_totals.select(
        "user_id",
        "total_transactions",
        round_to_cents(lifetime_value).alias("lifetime_value"),
        "last_transaction_at",
        user_tier(lifetime_value).alias("user_tier"),
        lifetime_value.alias(UNROUNDED_VALUE),
    )


def _flag_violations(raw: DataFrame) -> DataFrame:
    return raw.select(
        period_start(INGESTED_AT, 60).alias("ingest_hour"),
        "user_id",
        (F.col("amount").isNull() | (F.col("amount") <= 0)).alias("bad_amount"),
        F.col("created_at").isNull().alias("null_created_at"),
        STAGED_TRANSACTIONS.is_valid().alias("valid_rows"),
    )


def _count_hourly_violations(flagged: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Count violations per hour, pre-aggregating by user to avoid skew in the lookup join."""
    flags = ["bad_amount", "null_created_at", "valid_rows"]
    per_user = flagged.groupBy("ingest_hour", "user_id").agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(flag).alias(flag) for flag in flags],
    )
    known_users = get_distinct_user_ids(raw_users).withColumn("known", F.lit(True))
    is_unknown = F.col("user_id").isNotNull() & F.col("known").isNull()
    return (
        lookup_join(per_user, known_users, ["user_id"])
        .groupBy("ingest_hour")
        .agg(
            *[F.sum(column).alias(column) for column in ["total_rows", *flags]],
            F.sum(F.when(is_unknown, F.col("valid_rows")).otherwise(0)).alias(
                "unknown_user"
            ),
        )
    )
