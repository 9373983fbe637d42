"""Skew-tolerant ordered windows and as-of joins.

A window sends all rows of a key to one task. That is the cheapest plan for typical keys, but does
not scale to hot keys such as shared accounts or bots. Hot keys are therefore range-partitioned into
consecutive slices, each slice is windowed separately, and a one-row summary per slice carries
values across partition boundaries. Both plans give the same result; only the cost differs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidelake.operators.joins import lookup_join, union_all
from tidelake.session import checkpointed

HOT_KEY_ROWS_SETTING = "spark.tidelake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 200

# Any key outside the top 10,000 holds under 0.01% of the rows, which is a normal load for a
# single task.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class Nearest:
    """Window aggregate for the nearest non-null `value` before each row, or after it if `ahead`."""

    value: Column
    ahead: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    def of_slice(self, order_by: Sequence[str]) -> Column:
        agg_fn = F.min_by if self.ahead else F.max_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def combined(self, slice_value: Column, carry_in: Column) -> Column:
        return F.coalesce(slice_value, carry_in)


@dataclass(frozen=True)
class Sum:
    """Running sum of `value` over the rows before each row, or after it if `ahead`."""

    value: Column
    ahead: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    def of_slice(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combined(self, slice_value: Column, carry_in: Column) -> Column:
        return slice_value + carry_in


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with too many rows for one task, or `None` if there are none.

    The result only affects the query plan, so `df` can be any cheap table with the same keys.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    frequent_keys = key_counts.filter(F.col("count") >= fraction * threshold)
    hot_keys = frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Nearest | Sum],
    hot: Column | None,
) -> DataFrame:
    """Add a column per window aggregate in `scans`, partitioned by `keys`, sorted by `order_by`."""
    if hot is None:
        return _scan_unsliced(df, keys, order_by, scans)
    unskewed_df = _scan_unsliced(df.filter(~hot), keys, order_by, scans)
    return unskewed_df.unionByName(_scan_sliced(df.filter(hot), keys, order_by, scans))


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    hot: Column | None,
    ahead: bool = False,
) -> DataFrame:
    """Join each left row to the last right row with the same key at or before its `time`.

    The right row is added as the struct `match`. With `ahead`, the first right row at or after
    `time` is used instead. Ties are broken by the remaining right columns. Both sides are unioned
    and sorted together, which avoids the row explosion of a range join.
    """
    value_cols = [column for column in right_df.columns if column not in (*keys, time)]
    timeline_df = union_all(
        [
            left_df.withColumn("_later", F.lit(not ahead)),
            right_df.select(
                *keys,
                time,
                F.lit(ahead).alias("_later"),
                F.struct(time, *value_cols).alias("_fact"),
            ),
        ]
    )
    scans = {"match": Nearest(F.col("_fact"), ahead)}
    matched_df = scan_in_order(timeline_df, keys, [time, "_later", "_fact"], scans, hot)
    return matched_df.filter(F.col("_fact").isNull()).drop("_later", "_fact")


def _build_running_window(
    keys: Sequence[str], order_by: Sequence[str], ahead: bool
) -> WindowSpec:
    """Build a window over all preceding rows, or all following rows if `ahead`.

    `ahead` reverses the sort order because Spark's unbounded following frames take quadratic time.
    """
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if ahead else F.asc, order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Nearest | Sum],
) -> DataFrame:
    windows = {
        name: _build_running_window(keys, order_by, scan.ahead)
        for name, scan in scans.items()
    }
    return df.withColumns(
        {name: scan.over(scan.value, windows[name]) for name, scan in scans.items()}
    )


def _scan_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Nearest | Sum],
) -> DataFrame:
    # `_origin` lets the partitioner split tied rows; the checkpoint keeps the boundaries stable.
    partitioned_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = partitioned_df.repartitionByRange(
        *keys, *order_by, "_origin"
    ).drop("_origin")
    sliced_df = checkpointed(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    )

    carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
    slice_summaries = sliced_df.groupBy(*keys, "_slice").agg(
        *[scan.of_slice(order_by).alias(column) for column, scan in carry_scans.items()]
    )
    carry_in_df = slice_summaries.withColumns(
        {
            column: scan.over(
                F.col(column), _build_running_window(keys, ["_slice"], scan.ahead)
            )
            for column, scan in carry_scans.items()
        }
    )
    partial_df = _scan_unsliced(sliced_df, [*keys, "_slice"], order_by, scans)
    # Safe to broadcast: the row count is at most the number of hot keys plus shuffle partitions.
    joined_df = lookup_join(partial_df, F.broadcast(carry_in_df), [*keys, "_slice"])
    combined_cols = {
        name: scan.combined(F.col(name), F.col(f"_carried_{name}"))
        for name, scan in scans.items()
    }
    return joined_df.withColumns(combined_cols).drop("_slice", *carry_scans)
