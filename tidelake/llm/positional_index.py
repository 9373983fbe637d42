"""A positional inverted index with phrase and proximity search.

The index is a Parquet table sharded by document, as in a search engine. Each row is a segment
covering a few megabytes of text and stores its terms and their posting lists. Frequent terms are
spread across all segments and a phrase never crosses a segment boundary, so neither indexing nor
searching needs a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    batch_slices,
)
from tidelake.llm.frames import broadcast, select_text_columns
from tidelake.llm.words import PUNCTUATION_TABLE, Words, iter_chunks
from tidelake.operators.joins import union_all

SEGMENT_BYTES = 4 * 2**20

# Approximate text size of each broadcast block of items. Each block requires one index scan.
ITEM_BLOCK_BYTES = 8 * 2**20

# Number of candidates a task processes per batch.
CANDIDATES_AT_ONCE = 2**19

# `positions` holds the concatenated posting lists, delta-encoded as little-endian 32-bit integers.
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, doc_words array<long>, terms array<string>, term_counts array<int>,"
    " positions binary"
)
_MATCH_SCHEMA = "segment long, slot long, doc_id long, item_id string, start long, end long, slack long"

# Segments are large rows, so the Parquet writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.statistics.truncate.length": "64",
}
_TERM_STRIDE = 2**33


def build_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word in `docs`, write the index to a new `path` and return it.

    Every row gets its own (`segment`, `slot`), including duplicates and rows with no id or text.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, segment_bytes):
            words = Words.of(chunk["text"], PUNCTUATION_TABLE)
            postings = np.sort(
                words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
            )
            arrays = {
                "doc_ids": chunk["doc_id"],
                "doc_words": pa.array(words.counts),
                "terms": words.vocabulary.cast(pa.string()),
                "term_counts": pa.array(np.bincount(words.ids), pa.int32()),
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(v)], v)
                for name, v in arrays.items()
            }
            positions = np.diff(postings, prepend=0).astype("<u4").tobytes()
            yield pa.record_batch({**row, "positions": [positions]})

    segments = select_text_columns(docs).mapInArrow(build_segments, _SEGMENT_SCHEMA)
    segments_with_ids = segments.withColumn("segment", F.monotonically_increasing_id())
    segments_with_ids.write.options(**_WRITE_OPTIONS).parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index that `build_index` wrote to `path`."""
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the location (`segment` and `slot`), `doc_id` and `n_words` of each indexed row."""
    documents = F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias(
        "slot", "document"
    )
    return index.select("segment", documents).select(
        "segment",
        F.col("slot").cast("long"),
        F.col("document.doc_ids").alias("doc_id"),
        F.col("document.doc_words").alias("n_words"),
    )


def search(
    index: DataFrame,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Search the index for each window of `window_words` words in `items` (`item_id`, `text`).

    A shorter item forms a single window, and an item with no words has none. A window matches when
    its words appear in order with at most `slop` intervening words. Overlapping matches of an item
    are merged into one row with `segment`, `slot`, `doc_id`, `item_id` as a string, and the word
    range [`start`, `end`). `slack` counts the intervening words, so 0 means an exact phrase match.
    """
    items = items.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    tables = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
    return union_all(
        _find_matches(index, _Windows.of(t, window_words), slop) for t in tables
    )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over `words`, each with its `item` and its `first` and `last` word index."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    item: np.ndarray
    first: np.ndarray
    last: np.ndarray
    size: int

    @classmethod
    def of(cls, items: pa.Table, size: int) -> _Windows:
        words = Words.of(items["text"].combine_chunks(), PUNCTUATION_TABLE)
        counts = np.maximum(words.counts - size + 1, words.counts > 0)
        item = parent_indices(counts)
        first = concat_ranges(words.bounds[:-1], counts)
        last = np.minimum(first + size, words.bounds[item + 1]) - 1
        item_ids = items["item_id"].combine_chunks()
        vocabulary = words.vocabulary.cast(pa.string())
        return cls(item_ids, vocabulary, words.ids, item, first, last, size)


class _Postings:
    """The posting lists of one segment, looked up by index into `_Windows.words`."""

    def __init__(self, segment: pa.StructScalar, windows: _Windows):
        counts = segment["term_counts"].values.to_numpy()
        positions = np.frombuffer(segment["positions"].as_buffer(), "<u4").cumsum(
            dtype=np.uint32
        )
        terms = pc.index_in(windows.vocabulary, segment["terms"].values).fill_null(
            len(counts)
        )
        self._terms = terms.to_numpy().astype(np.int64)[windows.words]
        self._bounds = 1 + sizes_to_offsets(counts)
        keys = parent_indices(counts) * _TERM_STRIDE + positions
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])
        self.sizes = np.append(counts, 0)[self._terms]

    def of(self, words: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of `words`."""
        indices = concat_ranges(self._bounds[self._terms[words]], self.sizes[words])
        return self._keys[indices] % _TERM_STRIDE

    def after(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each word's next position, or a value far past the segment if there is none."""
        base = self._terms[words] * _TERM_STRIDE
        return self._keys[np.searchsorted(self._keys, base + positions, "right")] - base

    def before(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each word's previous position, or a large negative value if there is none."""
        base = self._terms[words] * _TERM_STRIDE
        return self._keys[np.searchsorted(self._keys, base + positions) - 1] - base


def _find_matches(index: DataFrame, windows: _Windows, slop: int) -> DataFrame:
    windows_bc = broadcast(index.sparkSession, windows)

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            postings = _Postings(segment, windows_bc.value)
            for candidates in _intersect_postings(postings, windows_bc.value, slop):
                yield _verify_candidates(
                    segment, postings, windows_bc.value, slop, *candidates
                )

    return index.mapInArrow(search_segments, _MATCH_SCHEMA)


def _intersect_postings(
    postings: _Postings, windows: _Windows, slop: int
) -> Iterator[tuple]:
    """Yield batches of candidates as (window, rarest word, position of that word).

    The rarest word's posting list is intersected with the others in order of increasing frequency.
    Each list is shifted by its word's offset in the window, with a tolerance of `slop`.
    """
    missing_cumsum = sizes_to_offsets(postings.sizes == 0)
    eligible = np.flatnonzero(
        missing_cumsum[windows.first] == missing_cumsum[windows.last + 1]
    )
    for batch in np.array_split(
        eligible, 1 + len(eligible) * windows.size // CANDIDATES_AT_ONCE
    ):
        words = windows.first[batch, None] + np.arange(windows.size)
        words = np.minimum(words, windows.last[batch, None])
        rarest, *others = np.take_along_axis(
            words, postings.sizes[words].argsort(axis=1), 1
        ).T
        for row_slice in batch_slices(postings.sizes[rarest], CANDIDATES_AT_ONCE):
            row = row_slice.start + parent_indices(postings.sizes[rarest[row_slice]])
            position = postings.of(rarest[row_slice])
            for word in others:
                expected = position + word[row] - rarest[row]
                within_slop = (
                    postings.after(word[row], expected - slop - 1) <= expected + slop
                )
                row = row[within_slop]
                position = position[within_slop]
            if len(row):
                yield batch[row], rarest[row], position


def _verify_candidates(
    segment: pa.StructScalar,
    postings: _Postings,
    windows: _Windows,
    slop: int,
    window: np.ndarray,
    anchor: np.ndarray,
    position: np.ndarray,
) -> pa.RecordBatch:
    """Return the candidates whose words appear in order, within `slop` and in one document."""
    first = windows.first[window]
    last = windows.last[window]
    start, end = position.copy(), position.copy()
    for step in range(1, windows.size):
        left = anchor - step >= first
        right = anchor + step <= last
        start[left] = postings.before(anchor[left] - step, np.maximum(start[left], -1))
        end[right] = postings.after(anchor[right] + step, np.minimum(end[right], 2**32))
    slack = np.minimum(end, 2**32) - np.maximum(start, -1) - (last - first)

    doc_offsets = sizes_to_offsets(segment["doc_words"].values.to_numpy())
    slot = np.searchsorted(doc_offsets, position, "right") - 1
    is_match = (
        (slack <= slop) & (start >= doc_offsets[slot]) & (end < doc_offsets[slot + 1])
    )
    matches = np.stack([slot, windows.item[window], slack, start, end + 1])[:, is_match]
    slot, item, slack, start, end = _merge_overlapping_matches(matches)
    return pa.record_batch(
        {
            "segment": pa.repeat(segment["segment"], len(slot)),
            "slot": slot,
            "doc_id": segment["doc_ids"].values.take(slot),
            "item_id": windows.item_ids.take(item),
            "start": start - doc_offsets[slot],
            "end": end - doc_offsets[slot],
            "slack": slack,
        }
    )


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping (slot, item, slack, start, end) columns with equal slot, item and slack.

    Matches with the same item and slack have equal length, so sorting by start also sorts by end.
    """
    matches = matches[:, np.lexsort(matches[::-1])]
    is_start = np.diff(matches[:3], prepend=-1).any(axis=0) | (
        matches[3] >= np.roll(matches[4], 1)
    )
    return np.vstack([matches[:4, is_start], matches[4, np.roll(is_start, -1)]])
