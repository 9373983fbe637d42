"""Input tables and output storage for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.models.staging import (
    STAGED_EVENTS,
    STAGED_TRANSACTIONS,
    StagingModel,
    filter_sales,
)
from tidelake.sources.extract import Extract
from tidelake.sources.schemas import RATE_SCHEMA, RawSource
from tidelake.warehouse import Warehouse
from tidelake.warehouse.tables import EXCHANGE_RATES, LOAD_HISTORY, Table


class Inputs:
    """Access to the tables in `folder`, which is either a warehouse or an extract.

    A warehouse serves its published staging tables, with one row per id, and stores report
    output. An extract is read-only and contains only raw rows: staged rows are computed as an
    initial load without deduplication, and output is written to a scratch warehouse.
    """

    def __init__(self, spark: SparkSession, folder: str):
        warehouse = Warehouse(spark, folder)
        self._warehouse = warehouse if warehouse.version() else None
        self._extract = Extract(spark, folder)

    def raw(self, source: RawSource) -> DataFrame:
        """Return all rows of a raw table."""
        return (self._warehouse or self._extract).raw(source)

    def landed_rows(self) -> dict[str, DataFrame]:
        """Return the landing tables of rows not yet loaded, keyed by name. A warehouse has none."""
        names = () if self._warehouse else ("landing_events", "landing_transactions")
        return {name: self._extract.table(name) for name in names}

    def load_history(self) -> DataFrame:
        """Return all past file load attempts."""
        if self._warehouse:
            return self._warehouse.read(LOAD_HISTORY)
        return self._extract.table("load_log")

    def exchange_rates(self) -> DataFrame:
        """Return all published exchange rates. Empty for a warehouse until rates are added."""
        if self._warehouse:
            return self._warehouse.snapshot(EXCHANGE_RATES).create(RATE_SCHEMA).read()
        return self._extract.table("exchange_rates")

    def events(self) -> DataFrame:
        """Return the staged events."""
        return self._staged(STAGED_EVENTS)

    def transactions(self) -> DataFrame:
        """Return the staged transactions."""
        return self._staged(STAGED_TRANSACTIONS)

    def sales(self) -> DataFrame:
        """Return the staged transactions that count as revenue."""
        return filter_sales(self.transactions())

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite `table` with `df` and read it back."""
        return (self._warehouse or Warehouse.scratch(self._extract.spark)).store(
            table, df
        )

    def _staged(self, model: StagingModel) -> DataFrame:
        if self._warehouse:
            return self._warehouse.read(model.table)
        return model.all_versions(self._extract.raw(model.source))
