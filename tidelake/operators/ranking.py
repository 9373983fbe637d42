"""Top-N ranking and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key, ranked by `order_by`, with a 1-based `position` column.

    Spark also applies rank limits (up to 1000) on the map side, so each task shuffles at most `n`
    rows per key, regardless of skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorting by the `order_by` SQL expressions descending, nulls last."""
    sort_cols = [F.expr(expr).desc_nulls_last() for expr in order_by]
    return top_per_key(df, keys, sort_cols, 1).drop("position")
