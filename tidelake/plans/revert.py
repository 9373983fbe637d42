"""Roll back a time range of bad loads from the raw, staging and marts layers."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.times import timestamp_ntz_literal
from tidelake.models.staging import StagingModel
from tidelake.plans.refresh import MARTS, write_marts
from tidelake.plans.run import Run
from tidelake.session import run_in_parallel
from tidelake.sources.raw_layer import ingested_by
from tidelake.sources.schemas import INGESTED_AT
from tidelake.warehouse import Warehouse
from tidelake.warehouse.merge import delete_where, replace_keys
from tidelake.warehouse.tables import RAW_TABLES, STG_TRANSACTIONS, WITHDRAWN_TABLES


def revert_loads(
    warehouse: Warehouse,
    model: StagingModel,
    start: datetime,
    end: datetime,
    *,
    drop_invalid: bool = False,
    now: datetime | None = None,
) -> Run:
    """Move raw rows ingested in `[start, end)` to the audit layer and restage the affected keys.

    Each affected key is deduplicated again from its remaining versions. The raw, audit and staging
    tables are published atomically once staging passes its tests, then dependent marts are rebuilt.
    A rerun finds no rows to move. Tables maintained by streaming jobs are not corrected.
    """
    with Run(warehouse, "revert loads", now, test_changes_only=True) as run:
        with run.step("withdraw loads"):
            raw = warehouse.snapshot(RAW_TABLES[model.source])
            withdrawn_df = raw.read().filter(_ingested_between(start, end))
            write_tasks = [
                partial(delete_where, raw, _ingested_between(start, end)),
                partial(
                    warehouse.snapshot(WITHDRAWN_TABLES[model.source]).append,
                    withdrawn_df,
                ),
            ]
            raw_draft, audit_draft = run_in_parallel(warehouse.spark, write_tasks)

        with run.step("restage withdrawn ids"):
            staging, affected_keys = warehouse.snapshot(
                model.table
            ), withdrawn_df.select(*model.keys)
            with raw_draft.finding(affected_keys) as versions:
                # A version above the high-water mark would advance it past rows not yet merged.
                eligible_versions = versions.filter(
                    ingested_by(staging.mark or datetime.min)
                )
                deduplicated_df = model.winners(
                    eligible_versions, run.now, drop_invalid=drop_invalid
                )
                staging = replace_keys(staging, affected_keys, deduplicated_df)

        run.test([staging])
        with run.step("publish withdrawal"):
            warehouse.publish(raw_draft, audit_draft, staging)
        if model.table == STG_TRANSACTIONS:
            run.publish_tested(write_marts(run, warehouse, MARTS))
    return run


def summarise_reverted_payments(
    withdrawn_df: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return each affected payment's withdrawn row count and the effect on its staging row."""
    counts = withdrawn_df.groupBy("txn_id").agg(F.count("*").alias("withdrawn_rows"))
    old_values = before_df.select(
        "txn_id",
        F.col("amount").alias("old_amount"),
        _ingested_between(start, end).alias("was_withdrawn"),
    )
    revert_action = F.when(F.col("amount").isNull(), "removed").otherwise("restored")
    action = (
        F.when(F.col("was_withdrawn"), revert_action)
        .otherwise("unchanged")
        .alias("action")
    )
    joined_df = counts.join(old_values, "txn_id", "left").join(
        after_df, "txn_id", "left"
    )
    staging_columns = ["amount", "txn_date", "is_completed", INGESTED_AT]
    return joined_df.select(
        "txn_id", "withdrawn_rows", action, "old_amount", *staging_columns
    )


def _ingested_between(start: datetime, end: datetime) -> Column:
    return (F.col(INGESTED_AT) >= timestamp_ntz_literal(start)) & (
        F.col(INGESTED_AT) < timestamp_ntz_literal(end)
    )
