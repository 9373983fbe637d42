"""Read producer files of any size and with differing schemas using Spark's Parquet reader.

Spark applies one schema to all files and fails the whole job on a single corrupt file, so files are
grouped by the column types in their footers and each group is read twice. A validation pass counts
each file's rows and checks for cast failures. The second pass reads the valid files. Large files
are split across tasks, and no rows pass through Python.

Files that Spark cannot read in full fall back to Arrow, with one task per row group. Arrow either
reports the corruption or loads the file if it is valid but unusual, for example when two column
names differ only in case.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException, IllegalArgumentException, PySparkTypeError
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tidelake.files import HadoopFileSystem, escape_glob
from tidelake.functions.times import timestamp_ntz_literal
from tidelake.functions.variants import nested_to_json
from tidelake.operators.joins import union_all
from tidelake.session import (
    batched_listing,
    run_in_parallel,
    get_shared_dir,
    create_small_df,
)
from tidelake.sources.parquet_bytes import (
    decode_files,
    decode_row_groups,
    written_names,
)
from tidelake.sources.schemas import LONG, STRING, TIMESTAMP

MAX_BINARY_FILE_SETTING = "spark.sql.sources.binaryFile.maxLength"

# Without this setting, Spark rejects the nanosecond timestamps that pandas writes.
NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"

# Small files are coalesced into shared tasks. A scan gets up to one extra task per this many rows.
ROWS_PER_TASK = 100_000

_MAGIC = b"PAR1"
_HIDDEN_FROM_SPARK = re.compile(r"(/[._]|:)[^/]*$|\._COPYING_$")
_TIMESTAMP_PATTERN = r"^\s*\d{4}-\d\d-\d\d([ T]\d\d(:\d\d(:\d\d(\.\d+)?)?)?)?\s*$"

# A file's Arrow type for each declared column, or None where the column's default applies.
Layout = tuple[pa.DataType | None, ...]


@dataclass(frozen=True)
class _Footer:
    """A file's Parquet footer metadata, or the `error` raised while reading it."""

    name: str
    path: str
    uri: str = ""
    rows: int = 0
    layout: Layout = ()
    error: str | None = None


def read_files(
    spark: SparkSession,
    fs: HadoopFileSystem,
    paths: Mapping[str, str],
    target_fields: Sequence[StructField],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Read the files in `paths` (file name to path), in the output format of `decode_files`."""
    spark.conf.set(NANOSECONDS_SETTING, "true")
    footers = _load_footers(spark, fs, paths, target_fields, defaults)
    empty_or_failed = [
        (footer.name, footer.error) for footer in footers if not footer.rows
    ]
    footers_by_layout = defaultdict(list)
    for footer in filter(lambda footer: footer.rows, footers):
        footers_by_layout[footer.layout].append(footer)

    def read_group(group: list[_Footer], *, ignore_corrupt_files: bool) -> DataFrame:
        reader = spark.read.option("ignoreCorruptFiles", ignore_corrupt_files)
        with batched_listing(spark, len(group)) as num_tasks:
            df = _read_and_cast_rows(reader, group, target_fields, defaults)
        return df.coalesce(
            num_tasks + sum(footer.rows for footer in group) // ROWS_PER_TASK
        )

    def validate_group(group: list[_Footer]) -> dict[str, Row]:
        # Hashing forces Spark to decode every column, exposing corruption in any of them.
        checksum = F.bit_xor(F.xxhash64(*(field.name for field in target_fields)))
        aggs = F.count("*").alias("rows"), F.min("load_error").alias("error"), checksum
        try:
            stats_df = (
                read_group(group, ignore_corrupt_files=True)
                .groupBy("file_name")
                .agg(*aggs)
            )
        except (AnalysisException, PySparkTypeError):
            return {}
        return {row.file_name: row for row in stats_df.collect()}

    dfs, fallback_files = [], []
    validation_results = run_in_parallel(
        spark, [partial(validate_group, group) for group in footers_by_layout.values()]
    )
    for group, stats_by_file in zip(
        footers_by_layout.values(), validation_results, strict=True
    ):
        valid_files = []
        for footer in group:
            stats = stats_by_file.get(footer.name)
            if stats and stats.error:
                empty_or_failed.append((footer.name, stats.error))
            else:
                (
                    valid_files
                    if stats and stats.rows == footer.rows
                    else fallback_files
                ).append(footer)
        if valid_files:
            dfs.append(
                read_group(valid_files, ignore_corrupt_files=False).drop("load_error")
            )
    if fallback_files:
        dfs.extend(_read_with_arrow(spark, fs, fallback_files, target_fields, defaults))
    placeholder_df = create_small_df(
        spark, empty_or_failed, "file_name string, load_error string"
    )
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in target_fields
    }
    return union_all(
        [
            placeholder_df.withColumns(
                {**null_columns, "file_row": F.lit(None).cast(LONG)}
            ),
            *dfs,
        ]
    )


def _read_with_arrow(
    spark: SparkSession,
    fs: HadoopFileSystem,
    footers: Sequence[_Footer],
    target_fields: Sequence[StructField],
    defaults: Mapping[str, object],
) -> Iterator[DataFrame]:
    """Read files in place with Arrow, falling back to a shared-directory copy, then raw bytes."""
    paths = {footer.name: footer.path for footer in footers}
    metadata, copy_file = _read_footers_on_executors(spark, paths), _make_file_copier(
        spark, fs
    )
    if copied_paths := {
        name: copy_file(path) for name, path in paths.items() if name not in metadata
    }:
        paths, metadata = paths | copied_paths, metadata | _read_footers_on_executors(
            spark, copied_paths
        )
    row_groups = [
        (name, _to_arrow_path(paths[name]), index, first_row)
        for name, (row_counts, _) in metadata.items()
        for index, first_row in enumerate(accumulate(row_counts[:-1], initial=0))
    ]
    if row_groups:
        schema = "file_name string, address string, number int, first_row long"
        row_groups_df = create_small_df(spark, row_groups, schema).repartition(
            len(row_groups)
        )
        yield decode_row_groups(row_groups_df, target_fields, defaults)
    if inaccessible_files := [
        footer for footer in footers if footer.name not in metadata
    ]:
        yield decode_files(
            _read_binary_files(spark, inaccessible_files), target_fields, defaults
        )


def _to_arrow_path(path: str) -> str:
    return re.sub("^s3a:", "s3:", path.removeprefix("file:"))


def _make_file_copier(
    spark: SparkSession, fs: HadoopFileSystem
) -> Callable[[str], str]:
    """Build a function that copies a file from `fs` to shared storage and returns the new path."""

    @cache
    def get_scratch_location() -> tuple[HadoopFileSystem, str]:
        shared_fs = HadoopFileSystem(spark, get_shared_dir(spark))
        return shared_fs, shared_fs.qualified(
            shared_fs.make_scratch_folder(get_shared_dir(spark))
        )

    def copy_file(path: str) -> str:
        shared_fs, scratch_dir = get_scratch_location()
        target_path = f"{scratch_dir}/{uuid.uuid4().hex}"
        fs.copy(path, shared_fs, target_path)
        return target_path

    return copy_file


def _load_footers(
    spark: SparkSession,
    fs: HadoopFileSystem,
    paths: Mapping[str, str],
    target_fields: Sequence[StructField],
    defaults: Mapping[str, object],
) -> list[_Footer]:
    """Read footers on the executors, retrying any failures through the Hadoop file system."""
    metadata = _read_footers_on_executors(spark, paths)
    copy_file = _make_file_copier(spark, fs)

    def ensure_readable_path(path: str) -> str:
        """Copy the file if its name is hidden or contains a colon, as Spark cannot open those."""
        return copy_file(path) if _HIDDEN_FROM_SPARK.search(path) else path

    def load_footer(name: str, path: str) -> _Footer:
        try:
            row_counts, schema = metadata.get(name) or _read_footer(fs, path)
        except (
            pa.ArrowException,
            OSError,
            ValueError,
            IllegalArgumentException,
        ) as error:
            return _Footer(name, path, error=f"{type(error).__name__}: {error}")
        source_types = dict(zip(schema.names, schema.types))
        source_names = written_names(schema.names)
        layout = tuple(
            (
                source_types.get(source_names.get(field.name))
                if field.name in source_names or field.name in defaults
                else to_arrow_type(field.dataType)
            )
            for field in target_fields
        )
        path = ensure_readable_path(path) if any(row_counts) else path
        return _Footer(name, path, fs.uri(path), sum(row_counts), layout)

    return run_in_parallel(
        spark, [partial(load_footer, *item) for item in paths.items()]
    )


def _read_footers_on_executors(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, tuple[list[int], pa.Schema]]:
    """Read row group sizes and schemas from footers only, skipping files Arrow cannot open."""

    def read_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with (
                suppress(pa.ArrowException, OSError, ValueError),
                pq.ParquetFile(
                    file["address"], coerce_int96_timestamp_unit="us"
                ) as parquet_file,
            ):
                row_counts = [
                    parquet_file.metadata.row_group(i).num_rows
                    for i in range(parquet_file.num_row_groups)
                ]
                row_counts, schema_bytes = row_counts or [0], bytes(
                    parquet_file.schema_arrow.serialize()
                )
                yield pa.record_batch(
                    {
                        "name": [file["name"]],
                        "rows": [row_counts],
                        "schema": [schema_bytes],
                    }
                )

    arrow_paths = zip(paths, map(_to_arrow_path, paths.values()))
    paths_df = create_small_df(spark, arrow_paths, "name string, address string")
    footer_rows = paths_df.mapInArrow(
        read_metadata, "name string, rows array<long>, schema binary"
    ).collect()
    return {
        name: (row_counts, pa.ipc.read_schema(pa.py_buffer(schema_bytes)))
        for name, row_counts, schema_bytes in footer_rows
    }


def _read_footer(fs: HadoopFileSystem, path: str) -> tuple[list[int], pa.Schema]:
    """Read a file's row count and schema through the Hadoop file system.

    Transient access errors abort the load instead of marking the file as failed.
    """
    if not fs.exists(path):
        raise FileNotFoundError("there is no such file")
    trailer = fs.read_tail(path, 8)
    if len(trailer) < 8 or not trailer.endswith(_MAGIC):
        raise ValueError("the file is empty, cut short or not Parquet")
    footer_bytes = fs.read_tail(path, 8 + int.from_bytes(trailer[:4], "little"))
    parquet_file = pq.ParquetFile(
        pa.BufferReader(_MAGIC + footer_bytes), coerce_int96_timestamp_unit="us"
    )
    return [parquet_file.metadata.num_rows], parquet_file.schema_arrow


def _read_and_cast_rows(
    reader: DataFrameReader,
    footers: Sequence[_Footer],
    target_fields: Sequence[StructField],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Read files that share a layout, recording each row's first cast failure in `load_error`."""
    schema = StructType()
    columns = []
    errors = [F.lit(None).cast(STRING)]
    for field, source_type in zip(target_fields, footers[0].layout, strict=True):
        if source_type is None or pa.types.is_null(source_type):
            fill_value = defaults[field.name] if source_type is None else None
            value = (
                timestamp_ntz_literal(fill_value)
                if field.dataType == TIMESTAMP
                else F.lit(fill_value)
            )
        else:
            schema.add(field.name, _to_spark_type(source_type))
            value = _try_cast(F.col(field.name), source_type, field.dataType)
            error_message = (
                f"column {field.name}: a value is no {field.dataType.simpleString()}"
            )
            errors.append(
                F.when(F.col(field.name).isNotNull() & value.isNull(), error_message)
            )
        columns.append(value.cast(field.dataType).alias(field.name))

    df = reader.schema(schema).parquet(
        *(escape_glob(footer.path) for footer in footers)
    )
    row_index = F.col("_metadata.row_index")
    error = F.coalesce(*errors)
    return _select_with_file_name(
        df, footers, *columns, row_index.alias("file_row"), error.alias("load_error")
    )


def _to_spark_type(arrow_type: pa.DataType) -> DataType:
    if pa.types.is_timestamp(arrow_type):
        return LONG if arrow_type.unit == "ns" else TIMESTAMP
    return from_arrow_type(arrow_type, prefer_timestamp_ntz=True)


def _try_cast(value: Column, source_type: pa.DataType, target_type: DataType) -> Column:
    """Cast `value` to `target_type`, returning null if the cast fails."""
    if pa.types.is_nested(source_type):
        value = nested_to_json(value)
    elif pa.types.is_timestamp(source_type) and source_type.unit == "ns":
        microseconds = F.call_function("div", value, F.lit(1000))
        value = F.timestamp_add(
            "MICROSECOND", microseconds, timestamp_ntz_literal(datetime(1970, 1, 1))
        )
    text = (
        value
        if pa.types.is_string(source_type)
        else F.try_validate_utf8(value.cast(STRING))
    )
    if target_type != TIMESTAMP:
        return (value if pa.types.is_decimal(source_type) else text).try_cast(
            target_type
        )
    if not pa.types.is_timestamp(source_type):
        value = F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP))
    return F.when(
        value.between(
            timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
        ),
        value,
    )


def _read_binary_files(spark: SparkSession, footers: Sequence[_Footer]) -> DataFrame:
    """Read files as binary. Files over Spark's size limit get null content, so only they fail."""
    files_df = spark.read.format("binaryFile").load(
        [escape_glob(footer.path) for footer in footers]
    )
    within_limit = F.col("length") <= int(spark.conf.get(MAX_BINARY_FILE_SETTING))
    content_df = _select_with_file_name(
        files_df.where(within_limit), footers, "content"
    )
    oversized_df = _select_with_file_name(files_df.where(~within_limit), footers)
    return union_all([content_df, oversized_df])


def _select_with_file_name(
    df: DataFrame, footers: Sequence[_Footer], *columns: Column | str
) -> DataFrame:
    """Select `columns` and add `file_name`. The broadcast is limited to one load's file list."""
    name_lookup = [(footer.uri, footer.name) for footer in footers]
    name_lookup = create_small_df(
        df.sparkSession, name_lookup, "file_path string, file_name string"
    )
    with_path_df = df.select(*columns, "_metadata.file_path")
    return with_path_df.join(F.broadcast(name_lookup), "file_path").drop("file_path")
