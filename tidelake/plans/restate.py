"""Incrementally restate the revenue mart between nightly rebuilds.

Daily medians and distinct customer counts are not additive, but each depends on a single date. Only
the dates that changed in staging since the mart was built are therefore re-aggregated. Running
totals and growth rates are then recomputed from the mart's own rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tidelake.functions.times import is_on_dates
from tidelake.models.marts import aggregate_daily_metrics, with_trends
from tidelake.plans.run import Run
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.tables import FCT_DAILY_REVENUE, STG_TRANSACTIONS


def restate_revenue(warehouse: Warehouse, now: datetime | None = None) -> Run:
    """Recompute changed dates and publish the revenue mart. The result matches a full rebuild."""
    with Run(warehouse, "restate revenue", now) as run:
        with run.step("restate changed days"):
            version = warehouse.version()
            mart = warehouse.snapshot(FCT_DAILY_REVENUE, version)
            daily_metrics = _merge_restated_days(
                warehouse, mart, warehouse.snapshot(STG_TRANSACTIONS, version)
            )
            draft = replace(
                mart.overwrite(with_trends(daily_metrics, run.now)), built_from=version
            )
        run.publish_tested([draft])
    return run


def _merge_restated_days(
    warehouse: Warehouse, mart: Snapshot, staging: Snapshot
) -> DataFrame:
    if mart.built_from is None:
        return aggregate_daily_metrics(staging.read())
    changed_dates = staging.days_changed_since(
        warehouse.snapshot(STG_TRANSACTIONS, mart.built_from)
    )
    has_changed = is_on_dates("txn_date", changed_dates)
    restated_df = aggregate_daily_metrics(
        staging.on_dates(changed_dates).read().filter(has_changed)
    )
    unchanged_df = mart.read().filter(~has_changed)
    return unchanged_df.select(*restated_df.columns).unionByName(restated_df)
