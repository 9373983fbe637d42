"""Shuffle many small records, few of which are needed later, as one compressed row per bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tidelake.llm.arrays import sizes_to_offsets
from tidelake.llm.frames import repartition_without_coalescing

PACK_SCHEMA = "bucket long, pack binary, least_id long"


def pack_records(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Compress `records`, which must have a `doc_id` field, into `PACK_SCHEMA` rows.

    Records are bucketed by the upper 32 bits of their `hashes`.
    """
    bucket = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    offsets = sizes_to_offsets(np.bincount(bucket))
    non_empty = np.flatnonzero(np.diff(offsets))
    compressor = zstandard.ZstdCompressor(level=1)
    ordered = records.take(np.argsort(bucket, kind="stable"))
    packs = [
        compressor.compress(_byte_shuffle(ordered[offsets[i] : offsets[i + 1]]))
        for i in non_empty
    ]
    return pa.record_batch(
        {
            "bucket": non_empty,
            "pack": pa.array(packs, pa.binary()),
            "least_id": np.minimum.reduceat(ordered["doc_id"], offsets[non_empty]),
        }
    )


def partition_by_bucket(packs: DataFrame) -> DataFrame:
    """Repartition `packs` by bucket and sort each bucket's packs by minimum document id."""
    return repartition_without_coalescing(packs, "bucket").sortWithinPartitions(
        "bucket", "least_id"
    )


def unpack_records(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[Iterator[bytes]]:
    """Return one iterator of decompressed packs per bucket of `partition_by_bucket` output."""
    decompressor = zstandard.ZstdDecompressor()

    def decompress_pack(row: tuple) -> bytes:
        byte_planes = np.frombuffer(decompressor.decompress(row[1]), np.uint8)
        return byte_planes.reshape(dtype.itemsize, -1).T.copy().tobytes()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return (map(decompress_pack, packs) for _, packs in groupby(rows, itemgetter(0)))


def _byte_shuffle(records: np.ndarray) -> bytes:
    """Transpose `records` to group their bytes by position, which greatly improves compression."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.copy().tobytes()
