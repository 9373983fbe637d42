"""Equi-joins that qualify for skew join optimisation in adaptive query execution (AQE).

Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
aggregated on the join key needs no new shuffle, so a plain join against it leaves the hot key in
one task. These joins use null-safe equality, which Spark plans on derived key expressions: each
side then gets its own shuffle, and null keys match each other. Whether a side is small enough to
broadcast is left to Spark's size check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import checkpointed

# `prepare_lookup` broadcasts a table only if its size, estimated by row count, is within this limit.
BROADCAST_BYTES_SETTING = "spark.tidelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum table size, in bytes, that the library may explicitly broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Enrich `df` with the non-key columns of `lookup_df`, which has at most one row per key."""
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `other_df`. Deduplicate that side first if keys repeat heavily."""
    return lookup_join(df, other_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is in `other_df`. Deduplicate that side first if keys repeat heavily."""
    return lookup_join(df, other_df.select(*keys), keys, "left_anti")


def prepare_lookup(df: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Checkpoint `df` and broadcast it if small enough, assuming at most `row_bytes` per row.

    Spark does not know the size of a derived table until it has shuffled the other side of the
    join, which may be the full dataset. Above the threshold, a regular shuffle join is used.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    df = checkpointed(df)
    return F.broadcast(df) if df.count() * row_bytes <= threshold else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
