"""Reconciliation of row counts and amounts between warehouse layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.bits import bit_mask
from tidelake.functions.money import TOTAL_TYPE, safe_divide, total
from tidelake.functions.variants import row_to_json
from tidelake.ingest.pipes import LOADED, Pipe
from tidelake.models.staging import COMPLETED, STAGED_TRANSACTIONS, StagingModel
from tidelake.operators.joins import lookup_join, union_all
from tidelake.sources.schemas import INGESTED_AT
from tidelake.warehouse import tables

# The column summed to compute each model's control total.
CONTROL_TOTAL_COLUMNS = {
    tables.STG_TRANSACTIONS: "amount",
    tables.FCT_DAILY_REVENUE: "gross_revenue",
    tables.DIM_USERS: "lifetime_value",
}


def control_total(table: tables.Table) -> Column:
    """Return the control total aggregate for `table`, or null if it has no monetary column."""
    column = CONTROL_TOTAL_COLUMNS.get(table)
    return total(column) if column else F.lit(None).cast(TOTAL_TYPE)


def find_rejected_rows(model: StagingModel, raw_df: DataFrame) -> DataFrame:
    """Return staging rejects with their `reasons`, `has_valid_version` flag and full `record`."""
    reasons = [
        F.when(F.expr(condition), reason) for reason, condition in model.faults.items()
    ]
    record_id = F.col(model.source.key).alias("record_id")
    rejected_df = raw_df.filter(~model.is_valid()).select(
        record_id,
        F.concat_ws(",", *reasons).alias("reasons"),
        INGESTED_AT,
        row_to_json(raw_df.columns).alias("record"),
    )
    id_flags_df = raw_df.groupBy(record_id).agg(
        F.bool_or(model.is_valid()).alias("has_valid_version"),
        F.bool_or(~model.is_valid()).alias("has_rejects"),
    )
    return lookup_join(
        rejected_df,
        id_flags_df.filter("has_rejects").drop("has_rejects"),
        ["record_id"],
    )


def reconcile_payments(raw_transactions: DataFrame) -> DataFrame:
    """Aggregate payment row counts and amounts by currency and outcome.

    Outcomes are revenue, not completed, superseded and invalid. Superseded totals are computed
    as valid minus staged, which avoids ranking every version of an ID in a single task.
    """
    model = STAGED_TRANSACTIONS
    unstaged_outcome = F.when(model.is_valid(), "superseded").otherwise("invalid")
    staged_outcome = F.when(F.col("is_completed"), "revenue").otherwise("not_completed")
    raw_totals_df = _aggregate_by_outcome(
        model.clean(raw_transactions), unstaged_outcome
    )
    staged_totals_df = _aggregate_by_outcome(
        model.current(raw_transactions), staged_outcome
    )
    superseded_adjustment_df = staged_totals_df.select(
        "currency",
        F.lit("superseded").alias("fate"),
        (-F.col("row_count")).alias("row_count"),
        (-F.col("amount_total")).alias("amount_total"),
    )
    return (
        union_all([raw_totals_df, staged_totals_df, superseded_adjustment_df])
        .groupBy("currency", "fate")
        .agg(
            F.sum("row_count").alias("row_count"),
            total("amount_total").alias("amount_total"),
        )
        .filter(F.col("row_count") > 0)
    )


def _aggregate_by_outcome(payments_df: DataFrame, outcome: Column) -> DataFrame:
    return payments_df.groupBy("currency", outcome.alias("fate")).agg(
        F.count("*").alias("row_count"), total("amount").alias("amount_total")
    )


def reconcile_loads(history_df: DataFrame, raw_df: DataFrame, pipe: Pipe) -> DataFrame:
    """Compare per-file row counts between the load history and the raw table."""
    loads_df = history_df.filter(
        (F.col("pipe_name") == pipe.name) & (F.col("status") == LOADED)
    )
    logged_counts_df = loads_df.groupBy("file_name").agg(
        F.count("*").alias("load_count"),
        F.max(F.zeroifnull("row_count")).alias("logged_rows"),
    )
    row_diff = F.col("stored_rows") - F.col("logged_rows")
    verdict = (
        F.when(row_diff == 0, "ok")
        .when(row_diff < 0, "short")
        .when(row_diff > 0, "surplus")
    )
    return (
        logged_counts_df.join(_count_rows_per_file(raw_df), "file_name", "full")
        .fillna(0, ["load_count", "stored_rows", "stored_positions"])
        .withColumn("verdict", verdict.otherwise("unlogged"))
    )


def _count_rows_per_file(raw_df: DataFrame) -> DataFrame:
    """Count rows and distinct row numbers per file, shuffling row numbers as 64-bit bitmaps."""
    bitmaps_df = (
        raw_df.dropna(subset="_source_file")
        .groupBy(
            F.col("_source_file").alias("file_name"), F.shiftright("_row_number", 6)
        )
        .agg(
            F.count("*").alias("rows"),
            F.bit_or(bit_mask(F.col("_row_number"))).alias("positions"),
        )
    )
    return bitmaps_df.groupBy("file_name").agg(
        F.sum("rows").alias("stored_rows"),
        F.sum(F.bit_count("positions")).alias("stored_positions"),
    )


def measure_completed_flag_gap(staged_transactions: DataFrame) -> DataFrame:
    """Measure revenue missed by `is_completed`, per day and currency.

    A payment is missed when its status equals 'completed' only after normalization.
    """
    is_counted = F.col("is_completed")
    amount = F.col("amount")
    completed_df = staged_transactions.filter(F.col("status") == COMPLETED)
    daily_df = completed_df.groupBy(*tables.REVENUE_GRAIN).agg(
        F.count_if(is_counted).alias("counted_rows"),
        F.count_if(~is_counted).alias("missed_rows"),
        total(F.when(is_counted, amount)).alias("counted_revenue"),
        total(F.when(~is_counted, amount)).alias("missed_revenue"),
    )
    missed_share = safe_divide(
        F.col("missed_revenue"), F.col("missed_revenue") + F.col("counted_revenue")
    )
    return daily_df.filter(F.col("missed_rows") > 0).withColumn(
        "missed_share", missed_share
    )
