"""Storage-independent raw layer interface used by the models."""

from __future__ import annotations

from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.times import timestamp_ntz_literal
from tidelake.sources.schemas import INGESTED_AT, RawSource


class RawLayer(Protocol):
    """Read access to the three raw tables, implemented by `Warehouse` and `Extract`."""

    def raw(self, source: RawSource, after: datetime | None = None) -> DataFrame:
        """Read `source`, optionally filtering to rows ingested strictly later than `after`."""

    def last_ingested_at(self, source: RawSource) -> datetime | None:
        """Return the latest ingestion timestamp of `source`, or None if there is none."""


def ingested_after(high_water_mark: datetime | None) -> Column:
    """Match rows ingested strictly after `high_water_mark`, or all rows if it is None."""
    return (
        F.lit(True)
        if high_water_mark is None
        else F.col(INGESTED_AT) > timestamp_ntz_literal(high_water_mark)
    )


def ingested_by(cutoff: datetime) -> Column:
    """Match rows ingested at or before `cutoff`, and rows with a null ingestion timestamp."""
    return F.col(INGESTED_AT).isNull() | (
        F.col(INGESTED_AT) <= timestamp_ntz_literal(cutoff)
    )
