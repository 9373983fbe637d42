"""Table snapshots: the set of immutable Parquet files that make up one version of a table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidelake.operators.joins import semi_join
from tidelake.operators.sieve import BloomFilter
from tidelake.session import batched_listing, cached, run_in_parallel
from tidelake.sources.raw_layer import ingested_after
from tidelake.warehouse.data_files import (
    WRITE_ID,
    DataFile,
    Rows,
    collapse_paths,
    is_bulk,
    write_files,
)
from tidelake.warehouse.tables import Table

# Metadata columns that identify a stored row's file and date.
FILE_COLUMN = "_file"
LOCATION_COLUMNS = (FILE_COLUMN, "_day")


class MissingTable(LookupError):
    """Raised when a table is read before any job has created it."""


@dataclass(frozen=True, eq=False)
class Snapshot:
    """A committed version of a table, or an uncommitted draft of its next version.

    `append`, `overwrite` and `rewrite` return a draft. A draft can be read and tested like the
    table itself, but is invisible to other readers until `Warehouse.publish` commits it. `base` is
    the committed snapshot it derives from, and `added` holds the files containing its new rows.
    `revision` counts data changes, and `changed_in` maps each date to the last revision that
    changed it. `built_from` is the warehouse version the rows were derived from, if recorded.
    """

    spark: SparkSession
    table: Table
    location: str
    schema: StructType | None = None
    files: frozenset[DataFile] = frozenset()
    revision: int = 0
    changed_in: Mapping[date, int] = field(default_factory=dict)
    built_from: int | None = None
    altered_at: datetime | None = None
    base: Snapshot | None = None
    added: frozenset[DataFile] = frozenset()

    @property
    def exists(self) -> bool:
        return self.schema is not None

    @property
    def is_empty(self) -> bool:
        return not self.files

    @property
    def mark(self) -> datetime | None:
        """The high-water mark: the maximum stored `_ingested_at`. No data is read."""
        return max((file.mark for file in self.files if file.mark), default=None)

    @property
    def filled_until(self) -> datetime | None:
        """Like `mark`, but `datetime.min` for a non-empty table with no ingestion timestamps."""
        return None if self.is_empty else self.mark or datetime.min

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist yet. No data is read."""
        return sum(file.rows for file in self.files)

    def read(self) -> DataFrame:
        """Read the table's rows with a plain file scan."""
        return self._scan.select(*self.schema.names)

    def read_placed(self) -> DataFrame:
        """Read the table's rows along with their `LOCATION_COLUMNS`."""
        location_exprs = zip(
            [F.col("_metadata.file_path"), self.table.day()],
            LOCATION_COLUMNS,
            strict=True,
        )
        return self._scan.select(
            *self.schema.names, *(expr.alias(name) for expr, name in location_exprs)
        )

    def read_after(self, watermark: datetime | None) -> DataFrame:
        """Read the rows ingested after `watermark`, skipping files with no newer rows."""
        if watermark is None:
            return self.read()
        newer = self.only(
            file for file in self.files if file.mark and file.mark > watermark
        )
        return newer.read().filter(ingested_after(watermark))

    @contextmanager
    def finding(self, lookup_keys: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows matching `lookup_keys` on all its columns, with their `LOCATION_COLUMNS`.

        A range filter on the first column is pushed down to the Parquet statistics of files sorted
        by it. Computing the range also gives Spark the true size of `lookup_keys`, so that it is
        broadcast if small enough and no stored row is shuffled. Otherwise, large tables shuffle
        only the rows that pass a `BloomFilter`. The keys stay cached inside the `with` block.
        """
        key = F.col(lookup_keys.columns[0])
        with cached(lookup_keys.distinct()) as keys:
            bounds = keys.agg(F.min(key), F.max(key), F.bool_or(key.isNull()))
            min_key, max_key, has_null = bounds.first()
            in_range = key.between(min_key, max_key) | (
                key.isNull() & F.lit(bool(has_null))
            )
            candidates = self.read_placed().filter(in_range)
            if is_bulk(self.spark, self.count()):
                casts = {
                    n: F.col(n).try_cast(self.schema[n].dataType) for n in keys.columns
                }
                candidates = BloomFilter.of_keys(
                    keys.withColumns(casts), keys.columns
                ).caught(candidates)
            yield semi_join(candidates, keys, keys.columns)

    def only(self, files: Iterable[DataFile]) -> Snapshot:
        """Return a snapshot restricted to `files`, to read or to pass to `rewrite`."""
        return replace(self, files=frozenset(files), base=None)

    def without(self, other: Snapshot) -> Snapshot:
        """Return a snapshot of the files not in `other`, such as those written after it."""
        return self.only(self.files - other.files)

    def on_dates(self, dates: Iterable[date]) -> Snapshot:
        """Return a snapshot of a partitioned table pruned to the files with rows on `dates`."""
        date_set = set(dates)
        return self.only(
            file for file in self.files if date_set.intersection(file.days)
        )

    def days_changed_since(self, earlier: Snapshot) -> set[date]:
        """Return the dates with rows added or removed since the `earlier` snapshot."""
        return {
            day
            for day, revision in self.changed_in.items()
            if revision > earlier.revision
        }

    def create(self, schema: StructType) -> Snapshot:
        """Return a draft of an empty table, or `self` if the table already exists."""
        return self if self.exists else self._draft(schema, self.files, frozenset(), ())

    def pinned(self) -> Snapshot:
        """Return a draft with the same rows that conflicts with any concurrent change to them."""
        return self._draft(self.schema, self.files, frozenset(), ())

    def append(self, rows: Rows) -> Snapshot:
        """Return a draft with `rows` appended, or `self` if there are none and the table exists."""
        added_files = self._write(rows)
        if self.exists and not added_files:
            return self
        return self._draft(self.schema or rows.schema, self.files, added_files, ())

    def overwrite(self, rows: Rows) -> Snapshot:
        """Return a draft containing only `rows`, whose schema may differ from the current one."""
        added_files = write_files(rows, self.table, self.location)
        return self._draft(rows.schema, frozenset(), added_files, self.changed_in)

    def rewrite(
        self,
        affected: Snapshot,
        retained: Rows,
        *,
        lost_days: Iterable[date] | None = None,
        new: Rows | None = None,
    ) -> Snapshot:
        """Return a draft replacing the `affected` files with the `retained` and any `new` rows.

        `lost_days` are the dates of the removed rows. If it and `new` are omitted, only the file
        layout changes, so concurrent loads can commit first without a conflict.
        """
        writes = [
            partial(self._write, rows) for rows in (retained, new) if rows is not None
        ]
        rewritten_files, *added_files = run_in_parallel(self.spark, writes)
        files = (self.files - affected.files) | rewritten_files
        if lost_days is None and new is None:
            return replace(self, files=files, base=self.base or self)
        return self._draft(self.schema, files, frozenset(*added_files), lost_days or ())

    def _write(self, rows: Rows) -> frozenset[DataFile]:
        if self.exists and rows.schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self.table} holds {self.schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        return write_files(rows, self.table, self.location)

    def _draft(
        self,
        schema: StructType,
        retained_files: frozenset[DataFile],
        added_files: frozenset[DataFile],
        lost_days: Iterable[date],
    ) -> Snapshot:
        changed_dates = set(lost_days).union(*(file.days for file in added_files))
        return replace(
            self,
            schema=schema,
            files=retained_files | added_files,
            revision=self.revision + 1,
            changed_in={
                **self.changed_in,
                **dict.fromkeys(changed_dates, self.revision + 1),
            },
            built_from=None,
            base=self.base or self,
            added=self.added | added_files,
        )

    @cached_property
    def _scan(self) -> DataFrame:
        """The snapshot's file scan. Files are immutable, so they are listed only once."""
        if not self.exists:
            raise MissingTable(f"{self.table} has not been created")
        partition_column = self.table.partition_column
        fields = [*self.schema, StructField(WRITE_ID, StringType())]
        if partition_column not in (None, *self.schema.names):
            fields.append(StructField(partition_column, DateType()))
        reader = self.spark.read.schema(StructType(fields))
        if self.files:
            reader = reader.option("basePath", self.location)
        paths = [f"{self.location}/{path}" for path in collapse_paths(self.files)]
        with batched_listing(self.spark, len(paths)):
            return reader.parquet(*paths)
