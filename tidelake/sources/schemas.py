"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tidelake.functions.money import DEFAULT_CURRENCY
from tidelake.functions.variants import as_variant

INGESTED_AT = "_ingested_at"

STRING = StringType()
TIMESTAMP = TimestampNTZType()
LONG = LongType()
MONEY = DecimalType(18, 4)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class RawSource:
    """Schema and constraints for a raw source table.

    `schema` is the interchange schema, with `json_column` as a string; the warehouse stores
    that column as a variant. `key` is the only required column. `defaults` fill columns missing
    from a file. Violations of `max_lengths` are reported but never fail a load.
    """

    name: str
    schema: StructType
    key: str
    json_column: str
    max_lengths: Mapping[str, int]
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def producer_fields(self) -> list[StructField]:
        """The producer-supplied fields, excluding ingestion metadata columns prefixed with `_`."""
        return [column for column in self.schema if not column.name.startswith("_")]

    @property
    def stored_schema(self) -> StructType:
        """The schema of the raw table in the warehouse."""
        types = {column.name: column.dataType for column in self.schema}
        types[self.json_column] = VariantType()
        return StructType(
            [StructField(name, types[name], name != self.key) for name in types]
        )

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the warehouse schema."""
        stored_columns = [
            self._stored(df, column).alias(column.name) for column in self.schema
        ]
        return df.select(*stored_columns)

    def _stored(self, df: DataFrame, column: StructField) -> Column:
        if column.name == self.json_column:
            return as_variant(df, column.name)
        return F.col(column.name).cast(column.dataType)


EVENTS = RawSource(
    name="raw_events",
    schema=columns(
        event_id=STRING,
        user_id=STRING,
        event_type=STRING,
        session_id=STRING,
        properties=STRING,
        received_at=TIMESTAMP,
        server_time=TIMESTAMP,
        _ingested_at=TIMESTAMP,
        _source_file=STRING,
        _row_number=LONG,
    ),
    key="event_id",
    json_column="properties",
    max_lengths={
        "event_id": 64,
        "user_id": 32,
        "event_type": 64,
        "session_id": 64,
        "_source_file": 512,
    },
)

TRANSACTIONS = RawSource(
    name="raw_transactions",
    schema=columns(
        txn_id=STRING,
        user_id=STRING,
        amount=MONEY,
        currency=STRING,
        status=STRING,
        type=STRING,
        metadata=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        _ingested_at=TIMESTAMP,
    ),
    key="txn_id",
    json_column="metadata",
    max_lengths={"txn_id": 64, "user_id": 32, "currency": 3, "status": 32, "type": 32},
    defaults={"currency": DEFAULT_CURRENCY},
)

USERS = RawSource(
    name="raw_users",
    schema=columns(
        user_id=STRING,
        email=STRING,
        properties=STRING,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        _ingested_at=TIMESTAMP,
    ),
    key="user_id",
    json_column="properties",
    max_lengths={"user_id": 32, "email": 256},
)

RAW_SOURCES = (EVENTS, TRANSACTIONS, USERS)

# Landing area tables: records, file contents, the file listing and load history.
LANDING_SCHEMAS = {
    "landing_events": columns(
        event_id=STRING,
        user_id=STRING,
        event_type=STRING,
        session_id=STRING,
        properties=STRING,
        received_at=TIMESTAMP,
        server_time=TIMESTAMP,
        sdk_version=STRING,
        file_name=STRING,
        file_row=LONG,
    ),
    "landing_transactions": columns(
        txn_id=STRING,
        user_id=STRING,
        amount=MONEY,
        currency=STRING,
        status=STRING,
        type=STRING,
        metadata=columns(attempt=LONG, channel=STRING, method=STRING),
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        gateway=STRING,
        file_name=STRING,
        file_row=LONG,
    ),
    "landing_files": columns(
        file_name=STRING, last_modified=TIMESTAMP, content=BinaryType()
    ),
    "stage_listing": columns(
        file_name=STRING, last_modified=TIMESTAMP, size_bytes=LONG
    ),
    "load_log": columns(
        file_name=STRING,
        pipe_name=STRING,
        status=STRING,
        row_count=LONG,
        first_error_message=STRING,
        last_load_time=TIMESTAMP,
    ),
}

# Published daily exchange rates, in US dollars per unit of currency.
RATE_SCHEMA = columns(
    rate_id=LONG,
    currency=STRING,
    rate_date=DateType(),
    usd_rate=DecimalType(18, 8),
    published_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    **{source.name: source.schema for source in RAW_SOURCES},
    **LANDING_SCHEMAS,
    "exchange_rates": RATE_SCHEMA,
}
