"""Raw data profiling: column statistics, JSON keys, heavy hitters, ingest lag and daily volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidelake.functions.times import seconds_between
from tidelake.functions.variants import comparable, parse_json, get_string_field
from tidelake.operators.joins import lookup_join, union_all
from tidelake.operators.percentiles import exact_percentiles
from tidelake.session import checkpointed
from tidelake.sources.schemas import INGESTED_AT

# Maps Spark variant types to JSON type names. All unlisted types are numbers.
JSON_TYPES = {
    "STRING": "string",
    "OBJECT": "object",
    "ARRAY": "array",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

# A heavy hitter occurs in at least 1% of rows. The sketch error is well under 0.1% of rows, so a
# 0.75% threshold catches every heavy hitter and excludes all values below 0.5%.
HEAVY_HITTER_MIN_SHARE = 0.0075
SKETCH_COUNTERS = 4096

# Per-task sketches are first merged into this many groups, so no single task receives them all.
SKETCH_GROUPS = 256

BASELINE_WEEKS = 4


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, blank and exact distinct counts, and its top value's frequency.

    Each column is aggregated separately in its native type, so Parquet column pruning applies and
    partial aggregation combines repeated values before the shuffle.
    """
    return union_all(_profile_column(df, field) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value, frequency = F.col("value"), F.col("count")
    is_blank = (
        F.trim(value) == "" if isinstance(field.dataType, StringType) else F.lit(False)
    )
    counts = df.groupBy(comparable(field).alias("value")).count()
    return counts.agg(
        F.lit(field.name).alias("column_name"),
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
        F.sum(F.when(is_blank, frequency)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.when(value.isNotNull(), frequency)).alias("top_value_rows"),
    ).fillna(0)


def profile_json_keys(raw_df: DataFrame, column: str) -> DataFrame:
    """Return the row count and ingestion time range per top-level key and value type in `column`.

    Rows with no keys are counted under the empty string key, with the reason as their `value_type`.
    """
    json_col = F.col(column)
    is_string = isinstance(raw_df.schema[column].dataType, StringType)
    parsed_df = raw_df.select(
        INGESTED_AT,
        json_col.isNull().alias("is_missing"),
        (parse_json(json_col) if is_string else json_col).alias("document"),
    )
    json_entries = raw_df.sparkSession.tvf.variant_explode_outer(
        F.col("document").outer()
    )
    # Array elements have no key. Keep only the first so that each array is counted once.
    exploded_df = parsed_df.lateralJoin(json_entries).filter(
        "key IS NOT NULL OR pos IS NULL OR pos = 0"
    )
    value_type = (
        F.when(F.col("key").isNotNull(), _json_type("value"))
        .when(F.col("is_missing"), "missing")
        .when(F.col("document").isNull(), "invalid")
        .when(_json_type("document") == "object", "empty_object")
        .otherwise("not_object")
    )
    json_key = F.coalesce("key", F.lit(""))
    return exploded_df.groupBy(
        json_key.alias("json_key"), value_type.alias("value_type")
    ).agg(
        F.count("*").alias("row_count"),
        F.min(INGESTED_AT).alias("first_ingested_at"),
        F.max(INGESTED_AT).alias("last_ingested_at"),
    )


def _json_type(variant_column: str) -> Column:
    type_map = F.create_map(
        *[F.lit(name) for pair in JSON_TYPES.items() for name in pair]
    )
    spark_type = F.substring_index(F.schema_of_variant(variant_column), "<", 1)
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))


def measure_property_coverage(events: DataFrame) -> DataFrame:
    """Return daily counts of staged events with each extracted property or an unparseable duration.

    Staging converts non-numeric durations to null instead of failing, so this is the only report
    that reveals a producer sending them.
    """
    raw_duration = get_string_field(F.col("properties"), "duration_ms")
    flagged_df = events.withColumn(
        "unreadable", F.when(F.col("duration_ms").isNull(), raw_duration)
    )
    property_columns = ["properties", "page", "duration_ms", "referrer"]
    return flagged_df.groupBy("event_date").agg(
        F.count("*").alias("event_count"),
        *[F.count(column).alias(f"with_{column}") for column in property_columns],
        F.count("unreadable").alias("unreadable_durations"),
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that occur in about 1% of rows or more, using top-k sketches in a single pass."""
    max_items_tracked = F.lit(SKETCH_COUNTERS)
    k = F.lit(int(1 / HEAVY_HITTER_MIN_SHARE) + 1)
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(name).cast("string"), max_items_tracked
        ).alias(name)
        for name in columns
    ]
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, k)
    candidates = (
        df.withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("top").alias("value", "estimated_rows"),
            "total_rows",
        )
    )
    is_heavy_hitter = (
        F.col("estimated_rows") >= F.col("total_rows") * HEAVY_HITTER_MIN_SHARE
    )
    return candidates.filter(F.col("value").isNotNull() & is_heavy_hitter)


def measure_ingest_lag(raw_df: DataFrame, event_time_column: str) -> DataFrame:
    """Return ingest lag statistics, in seconds, and late row counts per ingestion date."""
    lag, group_keys = F.col("lag"), ["ingest_date"]
    lag_df = raw_df.filter(
        F.col(event_time_column).isNotNull() & F.col(INGESTED_AT).isNotNull()
    ).select(
        F.to_date(INGESTED_AT).alias("ingest_date"),
        seconds_between(F.col(event_time_column), F.col(INGESTED_AT))
        .cast("double")
        .alias("lag"),
    )
    counts = lag_df.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(lag > 15 * 60).alias("over_15_minutes"),
        F.count_if(lag > 24 * 3600).alias("over_1_day"),
        F.count_if(lag < 0).alias("negative_rows"),
        F.max(lag).alias("max_lag"),
    )
    percentiles = exact_percentiles(
        lag_df, group_keys, "lag", {"median_lag": 0.5, "p95_lag": 0.95}
    )
    return lookup_join(counts, percentiles, group_keys).select(
        *counts.columns[:-1], "median_lag", "p95_lag", "max_lag"
    )


def detect_volume_anomalies(events: DataFrame) -> DataFrame:
    """Compare each event type's daily volume with its same-weekday mean over the prior four weeks.

    Each daily count is exploded onto the four later dates whose baseline includes it. A date on
    which a type has no events therefore still gets a row, without needing a date spine.
    """
    daily_counts = checkpointed(events.groupBy("event_date", "event_type").count())
    weeks_later = F.col("weeks_later")
    count = F.col("count")
    exploded_df = daily_counts.withColumn(
        "weeks_later", F.explode(F.lit(list(range(BASELINE_WEEKS + 1))))
    )
    target_date = F.date_add("event_date", weeks_later * 7).alias("event_date")
    baseline = F.sum(F.when(weeks_later > 0, count).otherwise(0)) / BASELINE_WEEKS
    volume_df = exploded_df.groupBy(target_date, "event_type").agg(
        F.sum(F.when(weeks_later == 0, count).otherwise(0)).alias("event_count"),
        baseline.alias("expected_count"),
    )
    start_date = daily_counts.agg(
        F.date_add(F.min("event_date"), 7 * BASELINE_WEEKS)
    ).scalar()
    end_date = daily_counts.agg(F.max("event_date")).scalar()
    in_range_df = volume_df.filter(F.col("event_date").between(start_date, end_date))
    actual = F.col("event_count")
    expected = F.col("expected_count")
    anomaly_label = F.when(actual < expected / 2, "low").when(
        actual > expected * 2, "high"
    )
    return in_range_df.withColumn("verdict", anomaly_label.otherwise("normal"))
