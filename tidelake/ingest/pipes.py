"""Pipe definitions that map landing directories to raw tables."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.sources.schemas import EVENTS, TRANSACTIONS, RawSource
from tidelake.warehouse.tables import RAW_TABLES, Table

# Status values for a file load attempt.
LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"


@dataclass(frozen=True)
class Pipe:
    """Configuration for loading files that match `prefix` into the raw table of `source`.

    Set `keeps_file_stamps` to preserve a file's existing `_ingested_at` values, e.g. when restoring
    an export. These rows may fall below the high-water mark, so rebuild staging afterwards.
    """

    name: str
    prefix: str
    source: RawSource
    keeps_file_stamps: bool = False

    @property
    def table(self) -> Table:
        return RAW_TABLES[self.source]

    def owns_file(self) -> Column:
        return F.col("file_name").startswith(self.prefix)


EVENTS_PIPE = Pipe("EVENTS_PIPE", "raw/events/", EVENTS)
TRANSACTIONS_PIPE = Pipe("TRANSACTIONS_PIPE", "raw/transactions/", TRANSACTIONS)
PIPES = (EVENTS_PIPE, TRANSACTIONS_PIPE)

# Maps each pipe to the extract table containing the rows of its landed files.
LANDING_TABLES = {
    EVENTS_PIPE: "landing_events",
    TRANSACTIONS_PIPE: "landing_transactions",
}
