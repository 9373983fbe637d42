"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.joins import lookup_join

# A bucket's width is about 0.1% of the magnitude of its values.
BUCKETS_PER_LOG_UNIT = 1024


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, with one double column per quantile.

    Spark's built-in `percentile` holds all values of a group in the memory of one task. This
    function counts values into logarithmic buckets instead. Each group's histogram, whose size
    does not grow with its row count, identifies the buckets containing the target ranks, and only
    the distinct values in those buckets are sorted. Nulls are ignored, and groups with no non-null
    values are omitted.
    """
    value_counts = (
        df.select(*keys, F.col(value_col).cast("double").alias("_value"))
        .groupBy(*keys, "_value")
        .agg(F.count("_value").alias("_copies"))
        .filter(F.col("_copies") > 0)
        .withColumn("_bucket", _bucket_index(F.col("_value")))
    )
    ranks = {name: (F.col("_size") - 1) * q for name, q in quantiles.items()}
    target_buckets = _find_rank_buckets(value_counts, keys, list(ranks.values()))

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_value")
    candidates = lookup_join(
        value_counts, target_buckets, [*keys, "_bucket"], "inner"
    ).repartition(*keys)
    ranked_df = candidates.withColumn(
        "_start",
        F.col("_start") + F.sum("_copies").over(bucket_window) - F.col("_copies"),
    )
    percentiles = [
        _interpolate_at_rank(rank).alias(name) for name, rank in ranks.items()
    ]
    return ranked_df.groupBy(*keys, "_size").agg(*percentiles).drop("_size")


def _bucket_index(value: Column) -> Column:
    """Return the logarithmic bucket index, which is monotonically non-decreasing in `value`."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def _covers_rank(rank: Column) -> Column:
    """Return whether `rank` falls in the range [`_start`, `_start` + `_copies`)."""
    return (F.col("_start") <= rank) & (rank < F.col("_start") + F.col("_copies"))


def _find_rank_buckets(
    value_counts: DataFrame, keys: Sequence[str], ranks: list[Column]
) -> DataFrame:
    """Find the buckets containing each rank's floor and ceiling, with start rank and group size."""
    group_window = Window.partitionBy(*keys)
    histogram = value_counts.groupBy(*keys, "_bucket").agg(
        F.sum("_copies").alias("_copies")
    )
    bucket_ranges = histogram.withColumns(
        {
            "_start": F.sum("_copies").over(group_window.orderBy("_bucket"))
            - F.col("_copies"),
            "_size": F.sum("_copies").over(group_window),
        }
    )
    is_target = reduce(
        or_,
        [
            _covers_rank(round_fn(rank))
            for rank in ranks
            for round_fn in (F.floor, F.ceil)
        ],
    )
    return bucket_ranges.filter(is_target).drop("_copies")


def _interpolate_at_rank(rank: Column) -> Column:
    lower = F.max(F.when(_covers_rank(F.floor(rank)), F.col("_value")))
    upper = F.max(F.when(_covers_rank(F.ceil(rank)), F.col("_value")))
    return lower + (rank - F.floor(rank)).cast("double") * (upper - lower)
