"""Match purchase events to subsequent payments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.times import add_days_clamped, is_on_dates
from tidelake.models.staging import STAGED_EVENTS, STAGED_TRANSACTIONS, filter_sales
from tidelake.operators.joins import semi_join, union_all
from tidelake.operators.timeline import as_of_join, find_hot_keys
from tidelake.session import cached
from tidelake.sources.schemas import EVENTS, TRANSACTIONS
from tidelake.streaming.job import StreamJob
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.merge import collect_distinct_dates, replace_keys
from tidelake.warehouse.tables import MATCHABLE_SALES, PURCHASE_MATCHES

PAYMENT_WINDOW = timedelta(minutes=15)


def purchase_match_job() -> StreamJob:
    """Build a job that matches each purchase to its first payment, even if either arrives late."""
    sources = (EVENTS, TRANSACTIONS)
    return StreamJob(
        "purchase_matches", _update_matches, _union_purchases_and_sales, sources
    )


def _union_purchases_and_sales(
    raw_events: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    """Union both inputs into rows of `user_id`, `time` and either `event_id` or `txn_id`."""
    purchases = STAGED_EVENTS.all_versions(raw_events).filter(
        F.col("event_type") == "purchase"
    )
    sales = filter_sales(STAGED_TRANSACTIONS.all_versions(raw_transactions)).dropna(
        subset="user_id"
    )
    return union_all(
        [
            purchases.select("user_id", F.col("received_at").alias("time"), "event_id"),
            sales.select("user_id", F.col("created_at").alias("time"), "txn_id"),
        ]
    )


def _update_matches(warehouse: Warehouse, arrived: DataFrame) -> list[Snapshot]:
    """Match the batch's purchases and rematch its buyers' stored purchases on nearby dates.

    The payment window can cross midnight, so a new sale can match a purchase from the previous
    day, and a purchase can match a sale from the next day.
    """
    matches = warehouse.snapshot(PURCHASE_MATCHES)
    with cached(arrived.distinct()) as batch:
        purchase_dates = _shift_dates(collect_distinct_dates(batch, "time"), -1, 0)
        new_sales = batch.dropna(subset="txn_id").drop("event_id")
        sales = warehouse.snapshot(MATCHABLE_SALES).append(new_sales)

        purchases = batch.dropna(subset="event_id").drop("txn_id")
        pruned_matches = matches.on_dates(purchase_dates)
        if not pruned_matches.is_empty:
            purchases = purchases.unionByName(
                _get_purchases_to_rematch(pruned_matches, purchase_dates, new_sales)
            )
        pruned_sales = sales.on_dates(_shift_dates(purchase_dates, 0, 1))
        with pruned_sales.finding(purchases.select("user_id")) as buyer_sales:
            matched = _match_first_payments(
                purchases, buyer_sales.select(*new_sales.columns)
            )
            keys = purchases.withColumnRenamed("time", "received_at")
            return [sales, replace_keys(matches, keys, matched, within=pruned_matches)]


def _get_purchases_to_rematch(
    matches: Snapshot, dates: set[date], new_sales: DataFrame
) -> DataFrame:
    """Return the stored purchases on `dates` whose user has a new sale."""
    candidates = matches.read().filter(is_on_dates("received_at", dates))
    affected = semi_join(
        candidates, new_sales.select("user_id").distinct(), ["user_id"]
    )
    return affected.select("user_id", F.col("received_at").alias("time"), "event_id")


def _match_first_payments(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(union_all([purchases, sales]), ["user_id"])
    matched = as_of_join(
        purchases.distinct(), sales, ["user_id"], "time", hot=hot_keys, ahead=True
    )
    payment = F.when(
        F.col("match.time") <= F.col("time") + PAYMENT_WINDOW, F.col("match")
    )
    return matched.select(
        "event_id",
        "user_id",
        F.col("time").alias("received_at"),
        payment["txn_id"].alias("txn_id"),
        payment["time"].alias("paid_at"),
    )


def _shift_dates(dates: set[date], *offsets: int) -> set[date]:
    return {add_days_clamped(day, offset) for day in dates for offset in offsets}
