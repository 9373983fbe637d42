"""Helpers for parsing semi-structured data and extracting top-level fields."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, VariantType

_END_MARKER = uuid.uuid4().hex

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def parse_json(text: Column) -> Column:
    """Parse a JSON string into a variant, returning null for malformed JSON or duplicate keys.

    Spark stops parsing after the first value, so it would accept `{"a":1}garbage`. To detect
    trailing content, the input is wrapped in an array and followed by a random sentinel that it
    cannot contain. The sentinel is the second element only if the input is exactly one value.
    """

    def extract_single_value(items: Column) -> Column:
        is_single_value = F.try_variant_get(items, "$[1]", "string") == _END_MARKER
        return F.when(is_single_value, F.try_variant_get(items, "$[0]", "variant"))

    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]'))
    )
    return F.transform(F.array(parsed_array), extract_single_value)[0]


def nested_to_json(value: Column) -> Column:
    """Serialize a struct, array or map to JSON with UTC timestamps, preserving duplicate keys."""
    return F.to_json(value, _JSON_OPTIONS)


def as_variant(df: DataFrame, column: str) -> Column:
    """Return a JSON string, nested or variant column as a variant. JSON `null` parses to null."""
    value = F.col(column)
    data_type = df.schema[column].dataType
    if isinstance(data_type, VariantType):
        return value
    if isinstance(data_type, StringType):
        return parse_json(F.when(~value.rlike(r"^\s*null\s*$"), value))
    return F.to_variant_object(value)


def comparable(column: StructField) -> Column:
    """Return `column` in a form that supports grouping and hashing; variants become JSON."""
    is_variant = isinstance(column.dataType, VariantType)
    return F.to_json(column.name) if is_variant else F.col(column.name)


def get_string_field(value: Column, key: str) -> Column:
    """Extract a top-level field as a string. Non-string values become compact, key-sorted JSON."""
    return F.try_variant_get(value, f"$.{key}", "string")


def get_integer_field(value: Column, key: str) -> Column:
    """Extract a top-level number or numeric string as an integer, or null for other values.

    Rounds half away from zero. Casts via string because a direct cast would convert `true` to 1.
    """
    return get_string_field(value, key).try_cast("decimal(38,0)")


def row_to_json(columns: Sequence[str]) -> Column:
    """Serialize `columns` to a JSON object with full-precision timestamps."""
    return F.to_json(F.struct(*columns), {**_JSON_OPTIONS, "ignoreNullFields": "true"})


def with_pushdown_barrier(column: str) -> Column:
    """Wrap `column` in a generator to block predicate pushdown.

    Otherwise Spark pushes later filters down to the scan and parses each row's JSON twice.
    """
    return F.explode(F.array(column)).alias(column)
