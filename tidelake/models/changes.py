"""Reports on the backlog for the next merge and the changes made by a merge or rebuild."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.money import TOTAL_TYPE, total, user_tier
from tidelake.functions.times import timestamp_ntz_literal
from tidelake.models.staging import StagingModel, filter_sales
from tidelake.models.users import get_distinct_user_ids
from tidelake.operators.joins import lookup_join
from tidelake.sources.raw_layer import RawLayer, ingested_by
from tidelake.sources.schemas import INGESTED_AT
from tidelake.warehouse import Snapshot
from tidelake.warehouse.tables import REVENUE_GRAIN


@dataclass(frozen=True)
class MergeCounts:
    """Upsert metrics, derived from the table's row counts and the size of the incremental batch."""

    rows_before: int
    rows_after: int
    rows_read: int
    ids_read: int

    @property
    def inserted(self) -> int:
        return self.rows_after - self.rows_before

    @property
    def updated(self) -> int:
        return self.ids_read - self.inserted


def increment_size_aggregates(keys: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the `rows_read` and `ids_read` of an incremental batch."""
    return [F.count("*").alias("rows_read"), F.count_distinct(*keys).alias("ids_read")]


def summarise_backlog(
    model: StagingModel, raw_layer: RawLayer, high_water_mark: datetime | None
) -> DataFrame:
    """Return a one-row summary of the raw rows ingested after a staging table's high-water mark."""
    is_valid = model.is_valid()
    return raw_layer.raw(model.source, after=high_water_mark).agg(
        F.lit(model.table.name).alias("model"),
        timestamp_ntz_literal(high_water_mark).alias("high_water_mark"),
        F.count("*").alias("waiting_rows"),
        F.count_if(is_valid).alias("valid_rows"),
        F.count_distinct(F.when(is_valid, F.col(model.source.key))).alias("valid_ids"),
        F.min(INGESTED_AT).alias("waiting_since"),
    )


def classify_merge_actions(
    before: Snapshot, after: Snapshot, since: datetime | None
) -> DataFrame:
    """Label each row of `after` with its upsert `action` relative to `before`.

    Rows ingested up to `since` are unchanged, so only later rows are looked up.
    """
    keys = after.table.keys
    existing = before.read().select(*keys, F.lit("updated").alias("action"))
    upserted = lookup_join(after.read_after(since), existing, keys).fillna(
        {"action": "inserted"}
    )
    if since is None:
        return upserted
    unchanged = after.read().filter(ingested_by(since))
    return unchanged.withColumn("action", F.lit("kept")).unionByName(upserted)


def diff_payments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every payment in either snapshot with its previous amount and change type."""
    old = before.select(
        "txn_id",
        F.col("amount").alias("old_amount"),
        F.col("_ingested_at").alias("old_stamp"),
    )
    action = (
        F.when(F.col("amount").isNull(), "deleted")
        .when(F.col("old_amount").isNull(), "inserted")
        .when(F.col("_ingested_at").eqNullSafe(F.col("old_stamp")), "kept")
        .otherwise("updated")
    )
    return old.join(after, "txn_id", "full").select(
        "txn_id",
        action.alias("action"),
        "old_amount",
        "amount",
        "txn_date",
        "_ingested_at",
    )


def find_restated_days(
    before: DataFrame, after: DataFrame, reported_before: date
) -> DataFrame:
    """Return previously reported days whose count or revenue differs between staging snapshots."""
    reported = _union_sales(before, after).filter(F.col("txn_date") < reported_before)
    is_new, amount = F.col("is_new"), F.col("amount")
    daily = reported.groupBy(*REVENUE_GRAIN).agg(
        F.count_if(~is_new).alias("old_count"),
        F.count_if(is_new).alias("new_count"),
        total(F.when(~is_new, amount)).alias("old_revenue"),
        total(F.when(is_new, amount)).alias("new_revenue"),
        F.sum(F.when(is_new, amount).otherwise(-amount))
        .cast(TOTAL_TYPE)
        .alias("revenue_change"),
    )
    return daily.filter(
        (F.col("old_count") != F.col("new_count")) | (F.col("revenue_change") != 0)
    )


def find_tier_changes(
    before: DataFrame, after: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Return the users in `raw_users` whose tier differs between two staging snapshots."""
    is_new, amount = F.col("is_new"), F.col("amount")
    lifetime_values = (
        _union_sales(before, after)
        .groupBy("user_id")
        .agg(
            total(F.when(~is_new, amount)).alias("old_value"),
            total(F.when(is_new, amount)).alias("new_value"),
        )
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    tier_changes = lifetime_values.withColumns(
        {
            "old_tier": user_tier(old_value),
            "new_tier": user_tier(new_value),
            "direction": F.when(new_value > old_value, "up").otherwise("down"),
        }
    ).filter(F.col("old_tier") != F.col("new_tier"))
    return tier_changes.join(get_distinct_user_ids(raw_users), "user_id", "left_semi")


def _union_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.withColumn("is_new", F.lit(False))
    new = after.withColumn("is_new", F.lit(True))
    return filter_sales(old.unionByName(new))
