"""Reader for extracts: exported input tables, each a Parquet file or directory `NAME.parquet`."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.sources.raw_layer import ingested_after, ingested_by
from tidelake.sources.schemas import INGESTED_AT, INPUT_SCHEMAS, RawSource

# For reproducibility, queries over an extract never use the system clock. By default they
# run as of `AS_OF` and assume the previous refresh ran at `LAST_RUN`.
AS_OF = datetime(2024, 3, 1)
LAST_RUN = datetime(2024, 2, 15)

# Maximum input bytes per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class Extract:
    """Reads the tables in `folder` with their declared schemas, in batch or as streams."""

    spark: SparkSession
    folder: str
    ingested_until: datetime | None = None

    def table(self, name: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # The braces make the path a glob, which a file stream accepts for a single file too.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)

    def until(self, cutoff: datetime) -> Extract:
        """Return a copy of this extract that reads the raw tables as of `cutoff`."""
        return replace(self, ingested_until=cutoff)

    def raw(self, source: RawSource, after: datetime | None = None) -> DataFrame:
        """Read `source`, optionally filtering to rows ingested strictly later than `after`."""
        df = self.table(source.name).filter(ingested_after(after))
        return (
            df
            if self.ingested_until is None
            else df.filter(ingested_by(self.ingested_until))
        )

    def last_ingested_at(self, source: RawSource) -> datetime | None:
        """Return the latest ingestion timestamp of `source`, or None if there is none."""
        return self.raw(source).agg(F.max(INGESTED_AT)).first()[0]
