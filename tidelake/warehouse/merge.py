"""Copy-on-write merges and deletes that rewrite only the affected files.

A merge first scans the key column across all dates to find the files containing a changed key, so
a row that moves to another date leaves no duplicate. Those files are rewritten without the
outdated rows, new rows go into separate files, and all other files are untouched. Large files are
rewritten by the tasks that read them, without a shuffle. Merges add no read-time overhead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.joins import semi_join, anti_join, union_all
from tidelake.operators.ranking import latest_per_key
from tidelake.operators.sieve import BloomFilter
from tidelake.session import cached
from tidelake.warehouse.data_files import (
    PartitionedRows,
    Rows,
    is_bulk,
    get_relative_path,
)
from tidelake.warehouse.snapshot import FILE_COLUMN, LOCATION_COLUMNS, Snapshot


@dataclass(frozen=True)
class UpsertResult:
    """A merge's draft snapshot, added rows, and the key and order columns of replaced rows."""

    draft: Snapshot
    added: DataFrame
    replaced: DataFrame


def replace_keys(
    target: Snapshot,
    changed_keys: DataFrame,
    new_rows: Rows,
    *,
    within: Snapshot | None = None,
) -> Snapshot:
    """Return a draft of `target` with the rows matching `changed_keys` replaced by `new_rows`.

    This is an upsert that also deletes any changed key with no new row. `within` limits the scan
    to a subset of `target`, which must contain all existing rows with those keys.
    """
    search_scope = within or target
    if search_scope.is_empty:
        return target.append(new_rows)
    with search_scope.finding(changed_keys.select(*target.table.keys)) as matched:
        return replace_matched_rows(target, matched, new_rows)


def replace_matched_rows(
    target: Snapshot, matched: DataFrame, new_rows: Rows
) -> Snapshot:
    """Return a draft of `target` replacing `matched` (from `Snapshot.finding`) with `new_rows`."""
    keys = target.table.keys
    with cached(matched.select(*LOCATION_COLUMNS, *keys)) as outdated:
        affected, dates = collect_files_and_dates(target, outdated)
        if affected.is_empty:
            return target.append(new_rows)
        if is_bulk(target.spark, affected.count()):
            candidates, unmatched = BloomFilter.of_keys(outdated, keys).split(
                affected.read()
            )
            retained = PartitionedRows(
                unmatched, (anti_join(candidates, outdated, keys),)
            )
        else:
            retained = anti_join(affected.read(), outdated, keys)
        return target.rewrite(affected, retained, lost_days=dates, new=new_rows)


def delete_where(target: Snapshot, condition: Column) -> Snapshot:
    """Return a draft of `target` without the rows for which `condition` is true."""
    affected, dates = collect_files_and_dates(
        target, target.read_placed().filter(condition)
    )
    if affected.is_empty:
        return target
    retained = affected.read().filter(~condition.eqNullSafe(True))
    return target.rewrite(affected, retained, lost_days=dates)


@contextmanager
def merge_latest(
    target: Snapshot, versions: DataFrame, order: Sequence[str]
) -> Iterator[UpsertResult]:
    """Upsert the latest version of each key, tolerating out-of-order and duplicate delivery.

    Added and replaced rows stay cached inside the `with` block, for updating downstream totals.
    """
    keys = target.table.keys
    if target.is_empty:
        draft = target.append(latest_per_key(versions, keys, order))
        yield UpsertResult(draft, draft.read(), draft.only(()).read())
        return
    with (
        target.finding(versions.select(*keys)) as matched,
        cached(matched.select(*LOCATION_COLUMNS, *keys, *order)) as existing,
    ):
        # Only existing rows have a file path, so they win ties and a redelivery writes nothing.
        latest = latest_per_key(
            union_all([versions, existing]), keys, [*order, FILE_COLUMN]
        )
        with cached(
            latest.filter(F.col(FILE_COLUMN).isNull()).drop(*LOCATION_COLUMNS)
        ) as added:
            replaced = semi_join(existing, added, keys)
            yield UpsertResult(
                replace_matched_rows(target, replaced, added), added, replaced
            )


def merge_totals(target: Snapshot, deltas: DataFrame, count_column: str) -> Snapshot:
    """Add `deltas` (one row per key) to stored totals, dropping keys whose `count_column` is 0.

    The whole table is overwritten, which suits aggregates that grow with time, not data volume.
    """
    totals, keys = deltas, target.table.keys
    if not target.is_empty:
        sums = [
            F.sum(column.name).cast(column.dataType).alias(column.name)
            for column in deltas.schema
            if column.name not in keys
        ]
        totals = target.read().unionByName(deltas).groupBy(*keys).agg(*sums)
    return target.overwrite(totals.filter(F.col(count_column) != 0))


def collect_distinct_dates(df: DataFrame, time: str) -> set[date]:
    """Collect the distinct dates in the `time` column, for partition pruning."""
    return {day for (day,) in df.select(F.to_date(time)).distinct().collect()}


def collect_files_and_dates(
    target: Snapshot, df: DataFrame
) -> tuple[Snapshot, set[date]]:
    """Return the files and dates in the `LOCATION_COLUMNS` of `df`.

    Collects one row per file and date to the driver.
    """
    locations = df.select(*LOCATION_COLUMNS).distinct().collect()
    paths = {get_relative_path(path) for path, _ in locations}
    affected = target.only(file for file in target.files if file.path in paths)
    return affected, {day for _, day in locations if day}
