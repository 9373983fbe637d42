"""User dimension and version history models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.models.staging import clean_users
from tidelake.operators.ranking import latest_per_key
from tidelake.operators.timeline import Nearest, Sum, find_hot_keys, scan_in_order


def get_distinct_user_ids(raw_users: DataFrame) -> DataFrame:
    """Return distinct `user_id` values, which can be joined without fan-out."""
    return raw_users.select("user_id").distinct()


def build_user_versions(raw_users: DataFrame) -> DataFrame:
    """Return cleaned user versions with `valid_from` set to `updated_at`, or else `created_at`."""
    valid_from = F.coalesce("updated_at", "created_at")
    return (
        clean_users(raw_users)
        .withColumn("valid_from", valid_from)
        .filter(valid_from.isNotNull())
    )


def build_user_scd2(raw_users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 user dimension with one row per period of unchanged email and plan."""
    keys, order_by = ["user_id"], ["valid_from"]
    is_hot_key = find_hot_keys(raw_users, keys)
    versions_df = latest_per_key(
        build_user_versions(raw_users),
        [*keys, *order_by],
        ["_ingested_at", "email", "plan"],
    ).select(*keys, *order_by, F.struct("email", "plan").alias("state"))

    lagged_df = scan_in_order(
        versions_df, keys, order_by, {"previous": Nearest(F.col("state"))}, is_hot_key
    )
    changes_df = lagged_df.filter(~F.col("state").eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    scans = {
        "earlier": Sum(F.lit(1)),
        "valid_to": Nearest(F.col("valid_from"), ahead=True),
    }
    return scan_in_order(changes_df, keys, order_by, scans, is_hot_key).select(
        "user_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "state.email",
        "state.plan",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
