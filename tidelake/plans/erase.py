"""Erase users from all tables. Payments are anonymised, not deleted, so revenue is unchanged."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.money import TOTAL_TYPE, total
from tidelake.functions.times import timestamp_ntz_literal
from tidelake.operators.joins import anti_join, lookup_join, union_all
from tidelake.session import cached, run_in_parallel
from tidelake.sources.raw_layer import RawLayer
from tidelake.sources.schemas import INGESTED_AT, RAW_SOURCES, TRANSACTIONS, USERS
from tidelake.warehouse import Snapshot, Warehouse, tables
from tidelake.warehouse.merge import collect_files_and_dates
from tidelake.warehouse.snapshot import LOCATION_COLUMNS

# In these tables, erasure nulls the personal columns. In all others, it deletes the user's rows.
PAYMENT_TABLES = (
    tables.RAW_TRANSACTIONS,
    tables.STG_TRANSACTIONS,
    tables.WITHDRAWN_TABLES[TRANSACTIONS],
    tables.REVENUE_PAYMENTS,
    tables.USER_VALUE_PAYMENTS,
)
PERSONAL_COLUMNS = ("user_id", "metadata")

# These tables store each rejected row in full, as JSON in the `record` column.
RECORD_TABLES = (tables.QUARANTINE, tables.STAGING_REJECTS)

_OWNER_COLUMN = "_owner"
_IS_ERASED_COLUMN = "_is_erased"


def find_dormant_users(raw_layer: RawLayer, since: datetime) -> DataFrame:
    """Return the `user_id` of each account with no rows ingested at or after `since`.

    Rows with a null ingestion timestamp do not count as activity.
    """
    is_recent = F.col(INGESTED_AT) >= timestamp_ntz_literal(since)
    active_ids = union_all(
        raw_layer.raw(s).filter(is_recent).select("user_id") for s in RAW_SOURCES
    )
    account_ids = raw_layer.raw(USERS).select("user_id")
    return anti_join(account_ids.distinct(), active_ids.distinct(), ["user_id"])


def erase(warehouse: Warehouse, users: DataFrame) -> dict[tables.Table, int]:
    """Erase `users` by exact `user_id` match and return the affected row count per table.

    Only files with matching rows are rewritten, and all tables are published atomically. The ids
    are never stored, and null ids are ignored. The operation is idempotent, so an interrupted
    erasure can be completed by repeating the call.

    Earlier row versions remain in the files listed by `find_orphan_personal_files`. These are
    deleted here only if this application created the warehouse. Otherwise the erasure is not
    complete until they are deleted separately.
    """
    affected_counts = {}

    def build_drafts() -> list[Snapshot]:
        snapshots = _get_personal_data_snapshots(warehouse)
        results = run_in_parallel(
            warehouse.spark, (partial(_draft_erasure, s, ids) for s in snapshots)
        )
        affected_counts.update((draft.table, row_count) for draft, row_count in results)
        return [draft for draft, _ in results] if any(affected_counts.values()) else []

    distinct_ids = (
        users.select(F.col("user_id").cast("string").alias(_OWNER_COLUMN))
        .dropna()
        .distinct()
    )
    with cached(distinct_ids.withColumn(_IS_ERASED_COLUMN, F.lit(True))) as ids:
        # Materialise the cache so Spark knows its size and can broadcast it if it is small.
        ids.count()
        warehouse.publish_with_retry(build_drafts)
    if warehouse.files.is_own(warehouse.root):
        for path in find_orphan_personal_files(warehouse):
            warehouse.files.remove_own(path)
    return affected_counts


def find_orphan_personal_files(warehouse: Warehouse) -> Iterator[str]:
    """Yield unreferenced files (replaced, abandoned or partly written) of tables with user ids."""
    for snapshot in _get_personal_data_snapshots(warehouse):
        referenced_paths = {
            f"{snapshot.location}/{file.path}" for file in snapshot.files
        }
        for path, _, size in warehouse.files.walk(snapshot.location):
            if size and path not in referenced_paths:
                yield path


def build_erasure_report(
    before: Snapshot, after: Snapshot, affected_count: int
) -> DataFrame:
    """Return one row with a table's erasure row counts, remaining users and remaining amount."""
    is_payment_table = after.table in PAYMENT_TABLES
    counts = {
        "rows_before": before.count(),
        "rows_deleted": 0 if is_payment_table else affected_count,
        "rows_anonymised": affected_count if is_payment_table else 0,
    }
    return after.read().agg(
        *(
            F.lit(row_count).cast("long").alias(name)
            for name, row_count in counts.items()
        ),
        F.count("*").alias("rows_after"),
        F.count_distinct("user_id").alias("users_after"),
        (total("amount") if is_payment_table else F.lit(None).cast(TOTAL_TYPE)).alias(
            "amount_after"
        ),
    )


def _get_personal_data_snapshots(warehouse: Warehouse) -> list[Snapshot]:
    snapshots = warehouse.snapshots()
    return [
        s for s in snapshots if "user_id" in s.schema.names or s.table in RECORD_TABLES
    ]


def _user_id_column(table: tables.Table) -> Column:
    is_json = table in RECORD_TABLES
    return F.get_json_object("record", "$.user_id") if is_json else F.col("user_id")


def _draft_erasure(stored: Snapshot, ids: DataFrame) -> tuple[Snapshot, int]:
    """Return a draft snapshot with the users erased, and the number of affected rows.

    A table with no matching rows is pinned so that a concurrent merge cannot reintroduce the users.
    """

    def with_erasure_flag(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.withColumn(_OWNER_COLUMN, _user_id_column(stored.table)),
            ids,
            [_OWNER_COLUMN],
        )

    with cached(
        with_erasure_flag(stored.read_placed())
        .filter(_IS_ERASED_COLUMN)
        .groupBy(*LOCATION_COLUMNS)
        .count()
    ) as match_counts:
        affected_files, affected_dates = collect_files_and_dates(stored, match_counts)
        if affected_files.is_empty:
            return stored.pinned(), 0
        affected_count = match_counts.agg(F.sum("count")).first()[0]

    df, columns, is_retained = (
        with_erasure_flag(affected_files.read()),
        stored.schema.names,
        F.col(_IS_ERASED_COLUMN).isNull(),
    )
    if stored.table in PAYMENT_TABLES:
        personal_columns = [name for name in columns if name in PERSONAL_COLUMNS]
        df = df.withColumns(
            {name: F.when(is_retained, F.col(name)) for name in personal_columns}
        )
    else:
        df = df.filter(is_retained)
    return (
        stored.rewrite(affected_files, df.select(*columns), lost_days=affected_dates),
        affected_count,
    )
