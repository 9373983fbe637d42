"""Generate seeds: hashed word n-grams used to match documents that share a passage.

A seed consists of its hash (`seed`), its `doc_id`, and the n-gram's `start` and `length` in words.
Seeds are first generated in a compact form, as one list per document and length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from tidelake.llm.packs import (
    PACK_SCHEMA,
    partition_by_bucket,
    pack_records,
    unpack_records,
)
from tidelake.llm.words import WHITESPACE_TABLE, SMALL_CHUNK_BYTES, Words, iter_chunks
from tidelake.operators.joins import lookup_join

BUCKET_SEEDS = 2**18

# Maximum occurrences of a seed to pack per batch. Packing more would skew its bucket.
MAX_PACKED_OCCURRENCES = 8

_SEED_DTYPE = np.dtype(
    [("seed", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")]
)
_SEEDS_SCHEMA = "seed long, doc_id long, start int, length int"
_REPEATED_SEEDS_SCHEMA = (
    f"{_SEEDS_SCHEMA}, source_id long, source_start int, leads_crowd boolean"
)
_SEED_LISTS_SCHEMA = "doc_id long, length int, seeds array<long>, starts array<int>"


def sample_seeds(
    docs: DataFrame, windows: Mapping[int, int], min_words: int
) -> DataFrame:
    """Select the n-gram with the minimum hash in each sliding window.

    `windows` maps each n-gram length to a window size in n-grams. Identical text yields the same
    seeds regardless of position, as in Schleimer et al., "Winnowing: Local Algorithms for Document
    Fingerprinting" (2003). Documents shorter than `min_words` yield no seeds.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SMALL_CHUNK_BYTES):
            words = Words.of(chunk["text"], WHITESPACE_TABLE)
            for length, window in windows.items():
                hashes, sizes = words.shingles(length)
                indices = find_minimizers(hashes, sizes, window)
                is_long_enough = np.repeat(words.counts >= min_words, sizes)
                yield _to_list_batch(
                    chunk, hashes, sizes, indices[is_long_enough[indices]], length
                )

    return docs.mapInArrow(sample, _SEED_LISTS_SCHEMA)


def generate_dense_seeds(docs: DataFrame, length: int, lookback: int) -> DataFrame:
    """Return every `length`-word n-gram starting up to `lookback` before any of a row's `starts`."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SMALL_CHUNK_BYTES):
            words = Words.of(chunk["text"], WHITESPACE_TABLE)
            hashes, sizes = words.shingles(length, words.fingerprints)
            doc_idx = parent_indices(chunk["starts"].value_lengths().to_numpy())
            starts = chunk["starts"].flatten().to_numpy()
            range_starts = np.maximum(starts - lookback, 0)
            counts = np.maximum(
                np.minimum(starts, words.counts[doc_idx] - length) + 1 - range_starts, 0
            )
            is_selected = np.zeros(len(hashes), bool)
            is_selected[
                concat_ranges(sizes_to_offsets(sizes)[doc_idx] + range_starts, counts)
            ] = True
            yield _to_list_batch(
                chunk, hashes, sizes, np.flatnonzero(is_selected), length
            )

    return docs.mapInArrow(extract_ngrams, _SEED_LISTS_SCHEMA)


def find_seed_origins(
    lists: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return repeated seeds with the `source_id` and `source_start` of their first occurrence.

    Most seeds occur once, so they are shuffled in packs and never expanded into rows. Overflow
    occurrences of a hot seed get their origin from a join, which can split the skewed key. `lists`
    is read several times, so it should be persisted. The result is persisted with `materialize`.
    """
    num_buckets = (
        lists.agg(F.sum(F.size("starts"))).first()[0] or 0
    ) // BUCKET_SEEDS + 1
    max_packed = MAX_PACKED_OCCURRENCES

    def pack_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in map(_to_seed_records, batches):
            capped_seeds = np.delete(
                seeds, _find_overflow_occurrences(seeds, max_packed)
            )
            yield pack_records(
                capped_seeds, capped_seeds["seed"].view(np.uint64), num_buckets
            )

    def resolve_origins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packs in unpack_records(batches, _SEED_DTYPE):
            seeds = np.frombuffer(b"".join(packs), _SEED_DTYPE)
            indices, ranks = _find_repeated_seeds(seeds)
            origins = seeds.take(indices[np.arange(len(indices)) - ranks])
            yield _to_row_batch(
                seeds.take(indices),
                source_id=origins["doc_id"].copy(),
                source_start=origins["start"].copy(),
                leads_crowd=ranks == max_packed - 1,
            )

    def extract_overflow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in map(_to_seed_records, batches):
            yield _to_row_batch(
                seeds.take(_find_overflow_occurrences(seeds, max_packed))
            )

    repeated_seeds = materialize(
        partition_by_bucket(lists.mapInArrow(pack_seeds, PACK_SCHEMA)).mapInArrow(
            resolve_origins, _REPEATED_SEEDS_SCHEMA
        )
    )
    origins = repeated_seeds.filter("leads_crowd").select(
        "seed", "source_id", "source_start"
    )
    overflow_seeds = materialize(
        lookup_join(
            lists.mapInArrow(extract_overflow, _SEEDS_SCHEMA),
            origins,
            ["seed"],
            "inner",
        )
    )
    return repeated_seeds.drop("leads_crowd").unionByName(overflow_seeds)


def find_minimizers(hashes: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of the sliding-window minima in `hashes`, split into lists by `sizes`.

    When repetitive text produces many ties, only the first and last in each block of `window`
    positions are kept. Every window still contains a minimizer.
    """
    if len(hashes) < window:
        return np.zeros(0, np.int64)

    def reduce_windows(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        covered = 1
        while step := min(covered, window - covered):
            values = reducer(values[:-step], values[step:])
            covered = covered + step
        return values

    doc_idx = parent_indices(sizes)
    keys = (hashes >> np.uint64(33)).astype(np.int32)
    is_within_doc = doc_idx[: len(doc_idx) - window + 1] == doc_idx[window - 1 :]
    minima = np.where(is_within_doc, reduce_windows(np.minimum, keys), -1)
    indices = np.flatnonzero(
        keys
        == reduce_windows(np.maximum, np.pad(minima, window - 1, constant_values=-1))
    )
    block_idx = (indices - sizes_to_offsets(sizes)[doc_idx[indices]]) // window
    is_group_start = np.diff(
        [doc_idx[indices], block_idx, keys[indices]], prepend=-1
    ).any(axis=0)
    return indices[is_group_start | np.roll(is_group_start, -1)]


def _to_seed_records(lists: pa.RecordBatch) -> np.ndarray:
    sizes = lists["seeds"].value_lengths().to_numpy()
    seeds = np.empty(sizes.sum(), _SEED_DTYPE)
    seeds["seed"], seeds["start"] = lists["seeds"].flatten(), lists["starts"].flatten()
    for name in "doc_id", "length":
        seeds[name] = np.repeat(lists[name].to_numpy(), sizes)
    return seeds


def _find_repeated_seeds(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of repeated `seeds` and each occurrence's zero-based rank within its seed.

    Results are sorted by seed, document and start position.
    """
    order = np.argsort(seeds["seed"])
    is_repeated = np.zeros(len(seeds), bool)
    repeats = np.flatnonzero(np.diff(seeds["seed"][order]) == 0)
    is_repeated[order[repeats]] = is_repeated[order[repeats + 1]] = True
    indices = np.flatnonzero(is_repeated)
    indices = indices[
        np.lexsort([seeds[name][indices] for name in ("start", "doc_id", "seed")])
    ]
    sorted_hashes = seeds["seed"][indices]
    return indices, np.arange(len(indices)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )


def _find_overflow_occurrences(seeds: np.ndarray, max_packed: int) -> np.ndarray:
    """Return the indices of occurrences beyond the first `max_packed` of each seed."""
    indices, ranks = _find_repeated_seeds(seeds)
    return indices[ranks >= max_packed]


def _to_row_batch(seeds: np.ndarray, **extra_columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: seeds[name].copy() for name in _SEED_DTYPE.names} | extra_columns
    )


def _to_list_batch(
    chunk: pa.RecordBatch,
    hashes: np.ndarray,
    sizes: np.ndarray,
    indices: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    bounds = sizes_to_offsets(sizes)
    list_offsets = np.searchsorted(indices, bounds).astype(np.int32)
    starts = (indices - np.repeat(bounds[:-1], np.diff(list_offsets))).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "length": np.full(len(chunk), length, np.int32),
            "seeds": pa.ListArray.from_arrays(
                list_offsets, hashes[indices].view(np.int64)
            ),
            "starts": pa.ListArray.from_arrays(list_offsets, starts),
        }
    )
