"""Find the few short word runs (n-grams) in a corpus that could seed a match between documents.

There are as many runs as words, and most occur once, so they are shuffled in compressed packs, one
per hash bucket. Shared runs are then shuffled back by document in the same way. Most of those are
isolated common phrases, whereas a passage contains several close together in both documents,
as in Ukkonen, "Approximate String-Matching with q-grams and Maximal Matches" (1992). Only runs
with such neighbours are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrays import sizes_to_offsets, mix64, parent_indices, concat_ranges
from tidelake.llm.packs import (
    PACK_SCHEMA,
    partition_by_bucket,
    pack_records,
    unpack_records,
)
from tidelake.llm.words import WHITESPACE_TABLE, SMALL_CHUNK_BYTES, Words, iter_chunks
from tidelake.operators.joins import lookup_join, prepare_lookup

BUCKET_TEXT_BYTES = 4 * 2**20

# Whenever a task buffers this many more occurrences, it flushes those of frequent seeds unfiltered.
HELD_USES = 2**20
FREQUENT_USES = 64

# Only some runs are shared, so a document bucket covers this many times the text of a hash bucket.
_BUCKETS_PER_RETURN = 4

# Cap gaps between runs at this many words so that their sums stay precise as floats.
_MAX_GAP = 2**24

_OPEN = 1
_FOLLOWS = 2
_STUTTERS = 4
_FLAG_BITS = 3
_PAIRABLE, _SEEN_EARLIER, _SEEN_LATER = 8, 16, 32
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "<u4"), ("previous", "<i4"), ("start", "<i4"), ("doc_id", "<i8")]
)
_SHARED_RUN_DTYPE = np.dtype(
    {
        "names": ["doc_id", "start", "origin_id", "origin_start", "flags"],
        "formats": ["<i8", "<i4", "<i8", "<i4", "u1"],
    }
)
_OCCURRENCES_SCHEMA = (
    "doc_id long, start int, origin_id long, origin_start int, is_open boolean, follows boolean,"
    " stutters boolean"
)


def find_shared_runs(
    docs: DataFrame,
    text_bytes: int,
    passages: DataFrame,
    length: int,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Return occurrences of `length`-word runs that could start an open match within a passage.

    `is_open` means the occurrence could be part of a passage and is not covered by `passages`.
    `follows` means the preceding run is not covered, and `stutters` means the run repeats a single
    word. Equal runs reference the same early occurrence through `origin_id` and `origin_start`.
    Hash collisions occasionally give different runs the same origin, and the result can include
    false positives. Documents too short to be a source are skipped.
    """
    num_buckets = text_bytes // BUCKET_TEXT_BYTES + 1
    limits = (HELD_USES, FREQUENT_USES)
    min_source_words = math.floor(min_words * min_identity)

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            subchunks = iter_chunks([chunk], SMALL_CHUNK_BYTES)
            occurrences, hashes = zip(
                *(
                    _extract_occurrences(subchunk, length, min_source_words)
                    for subchunk in subchunks
                )
            )
            yield pack_records(
                np.frombuffer(b"".join(occurrences), _OCCURRENCE_DTYPE),
                np.concatenate(hashes),
                num_buckets,
            )

    def filter_shared_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packs in unpack_records(batches, _OCCURRENCE_DTYPE):
            for shared_runs in _sifted(packs, *limits):
                hashes = mix64(shared_runs["doc_id"].view(np.uint64))
                yield pack_records(
                    shared_runs, hashes, num_buckets // _BUCKETS_PER_RETURN + 1
                )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for packs in unpack_records(batches, _SHARED_RUN_DTYPE):
            shared_runs, positions = _sort_by_text_position(
                np.frombuffer(b"".join(packs), _SHARED_RUN_DTYPE)
            )
            flags = shared_runs["flags"].copy()
            in_passage, in_source = (
                has_enough_shared_neighbours(
                    positions, flags & seen_flag > 0, length, min_words, min_identity
                )
                for seen_flag in (_SEEN_EARLIER, _SEEN_LATER)
            )
            is_open = in_passage & (flags & _OPEN > 0)
            candidate_idx = np.flatnonzero(
                (is_open | in_source) & (flags & _PAIRABLE > 0)
            )
            occurrences = shared_runs.take(candidate_idx)
            yield pa.record_batch(
                {
                    **{
                        name: occurrences[name].copy()
                        for name in _SHARED_RUN_DTYPE.names
                        if name != "flags"
                    },
                    "is_open": is_open[candidate_idx],
                    "follows": occurrences["flags"] & _FOLLOWS > 0,
                    "stutters": occurrences["flags"] & _STUTTERS > 0,
                }
            )

    packs_by_run = partition_by_bucket(
        _with_covered_spans(docs, passages).mapInArrow(pack_occurrences, PACK_SCHEMA)
    )
    return partition_by_bucket(
        packs_by_run.mapInArrow(filter_shared_runs, PACK_SCHEMA)
    ).mapInArrow(select_candidates, _OCCURRENCES_SCHEMA)


def has_enough_shared_neighbours(
    positions: np.ndarray,
    is_shared: np.ndarray,
    length: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Flag the runs at the sorted `positions` that have enough shared runs nearby for a passage.

    An edit breaks at most `length` runs, leaving at least `min_intact_runs`. Each word adds
    `edit_rate` to the edit budget, so an edit's `net_cost` is its cost beyond the budget added by
    the words it spans. The runs from the first intact one to the last must cover that cost.
    """
    edit_rate = 1 - min_identity
    min_intact_runs = math.ceil(
        min_words * (1 - edit_rate * length) - length + 1 - 1e-9
    )
    # A run shared by chance can split a gap and add an edit. That must not reduce the budget.
    net_cost = min(max(1 - edit_rate * length, 0), edit_rate)
    shared_idx = np.flatnonzero(is_shared)
    deltas = np.diff(positions[shared_idx], prepend=-1)
    gaps = np.minimum(deltas[deltas > 0] - 1, _MAX_GAP)
    run_idx = np.arange(len(gaps))
    budget = edit_rate * run_idx - net_cost * np.cumsum(-(-gaps // length))
    suffix_max = np.maximum.accumulate(budget[::-1])[::-1]
    ends = np.searchsorted(-suffix_max, edit_rate * length + 1e-3 - budget, "right")
    in_passage = (
        np.maximum.accumulate(ends * (ends - run_idx >= min_intact_runs)) > run_idx
    )
    has_neighbours = np.zeros(len(positions), bool)
    has_neighbours[shared_idx] = in_passage[np.cumsum(deltas > 0) - 1]
    return has_neighbours


def _sort_by_text_position(shared_runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return `shared_runs` sorted by document and start, along with their global positions.

    Global positions lie on a single axis, with a large gap between documents.
    """
    doc_idx = (
        pa.array(shared_runs["doc_id"].copy()).dictionary_encode().indices.to_numpy()
    )
    positions = doc_idx.astype(np.int64) << 32 | shared_runs["start"]
    order = np.argsort(positions)
    return shared_runs.take(order), positions[order]


def _with_covered_spans(docs: DataFrame, passages: DataFrame) -> DataFrame:
    spans = F.collect_list(F.struct("first_word", "end_word")).alias("held")
    spans_by_doc = passages.groupBy("doc_id").agg(spans)
    avg_span_count = spans_by_doc.agg(F.ceil(F.avg(F.size("held")))).first()[0] or 0
    return lookup_join(
        docs, prepare_lookup(spans_by_doc, 48 + 32 * avg_span_count), ["doc_id"]
    )


def _extract_occurrences(
    chunk: pa.RecordBatch, length: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all run occurrences and their hashes for documents of at least `min_words` words."""
    words = Words.of(chunk["text"], WHITESPACE_TABLE)
    hashes, sizes = words.shingles(length, words.fingerprints)
    is_long_enough = words.counts >= min_words
    hashes = hashes[np.repeat(is_long_enough, sizes)]
    sizes = sizes * is_long_enough
    covered_spans = chunk["held"].flatten()
    doc_idx = parent_indices(chunk["held"].value_lengths().fill_null(0))
    span_starts, span_ends = (column.to_numpy() for column in covered_spans.flatten())
    counts = np.maximum(
        np.minimum(span_ends - length + 1, sizes[doc_idx]) - span_starts, 0
    )
    is_open = np.ones(len(hashes), np.uint8)
    is_open[concat_ranges(sizes_to_offsets(sizes)[doc_idx] + span_starts, counts)] = 0

    occurrences = np.empty(len(hashes), _OCCURRENCE_DTYPE)
    starts = concat_ranges(np.zeros_like(sizes), sizes)
    word_idx = starts + np.repeat(words.bounds[:-1], sizes)
    fingerprints = words.fingerprints
    is_repeated_word = np.ones(len(fingerprints), np.uint8)
    for step in range(1, length):
        is_repeated_word[:-step] &= fingerprints[step:] == fingerprints[:-step]
    follows_open = np.roll(is_open, 1) * (starts > 0)
    flags = (
        is_open * _OPEN
        | follows_open * _FOLLOWS
        | is_repeated_word[word_idx] * _STUTTERS
    )
    occurrences["key"] = hashes.astype(np.uint32) << _FLAG_BITS | flags
    occurrences["previous"] = fingerprints[word_idx - 1] * (starts > 0)
    occurrences["start"], occurrences["doc_id"] = starts, np.repeat(
        chunk["doc_id"].to_numpy(), sizes
    )
    return occurrences, hashes


def _sifted(
    packs: Iterable[bytes], max_buffered: int, frequency_threshold: int
) -> Iterator[np.ndarray]:
    """Yield one bucket's shared run occurrences without fully buffering any frequent seed."""
    buffer = bytearray()
    frequent_origins = np.zeros(0, _OCCURRENCE_DTYPE)
    limit = max_buffered
    for pack in packs:
        buffer += pack
        if len(buffer) > limit * _OCCURRENCE_DTYPE.itemsize:
            matched, unmatched = _split_by_origin_match(
                np.frombuffer(buffer, _OCCURRENCE_DTYPE), frequent_origins
            )
            yield matched
            origins, counts = _find_first_occurrences(unmatched)
            frequent_origins = _find_first_occurrences(
                np.append(frequent_origins, origins[counts > frequency_threshold])
            )[0]
            matched, unmatched = _split_by_origin_match(unmatched, frequent_origins)
            yield matched
            buffer = bytearray(unmatched.tobytes())
            limit = len(unmatched) + max_buffered
    occurrences = np.frombuffer(buffer, _OCCURRENCE_DTYPE)
    if len(frequent_origins):
        matched, occurrences = _split_by_origin_match(occurrences, frequent_origins)
        yield matched
    yield _find_shared_occurrences(occurrences)


def _extract_seed_keys(occurrences: np.ndarray) -> np.ndarray:
    return (occurrences["key"] >> _FLAG_BITS).astype(np.int64)


def _find_first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's first occurrence and occurrence count, sorted by seed key."""
    ordered = occurrences.take(
        np.lexsort([occurrences["start"], occurrences["doc_id"]])
    )
    _, first_idx, counts = np.unique(
        _extract_seed_keys(ordered), return_index=True, return_counts=True
    )
    return ordered.take(first_idx), counts


def _split_by_origin_match(
    occurrences: np.ndarray, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join `occurrences` to the sorted `origins` on seed key and return (matched, unmatched)."""
    has_origin = np.isin(_extract_seed_keys(occurrences), _extract_seed_keys(origins))
    matched_origins = origins.take(
        np.searchsorted(
            _extract_seed_keys(origins), _extract_seed_keys(occurrences)[has_origin]
        )
    )
    role_flags = _PAIRABLE | _SEEN_EARLIER | _SEEN_LATER
    matched = _to_shared_runs(
        occurrences.compress(has_origin),
        matched_origins["doc_id"],
        matched_origins["start"],
        role_flags,
    )
    return matched, occurrences.compress(~has_origin)


def _to_shared_runs(
    occurrences: np.ndarray,
    origin_ids: np.ndarray,
    origin_starts: np.ndarray,
    role_flags: np.ndarray | int,
) -> np.ndarray:
    """Convert `occurrences` to shared run records. Only pairable runs need their origin set."""
    shared_runs = np.empty(len(occurrences), _SHARED_RUN_DTYPE)
    is_pairable = role_flags & _PAIRABLE > 0
    shared_runs["doc_id"], shared_runs["start"] = (
        occurrences["doc_id"],
        occurrences["start"],
    )
    shared_runs["origin_id"] = origin_ids * is_pairable
    shared_runs["origin_start"] = origin_starts * is_pairable
    shared_runs["flags"] = (
        occurrences["key"] & (_OPEN | _FOLLOWS | _STUTTERS) | role_flags
    )
    return shared_runs


def _find_shared_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Return the occurrences of seeds that appear in more than one document.

    They are pairable up to the last document in which the seed is open and could start a new match.
    """
    sorted_keys = np.sort(
        _extract_seed_keys(occurrences) << 32 | np.arange(len(occurrences))
    )
    equals_previous = np.diff(sorted_keys >> 32, prepend=-1) == 0
    is_repeated = equals_previous | np.roll(equals_previous, -1)
    occurrences = occurrences.take(sorted_keys[is_repeated] & 0xFFFFFFFF)
    is_group_start = ~equals_previous[is_repeated]
    group_starts = np.flatnonzero(is_group_start)
    group_idx = np.cumsum(is_group_start) - 1
    doc_ids = occurrences["doc_id"].copy()

    def aggregate_by_seed(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        aggregates = values[group_starts]
        reducer.at(aggregates, group_idx, values)
        return aggregates[group_idx]

    previous_word_varies = aggregate_by_seed(
        np.maximum,
        occurrences["previous"] != occurrences["previous"][group_starts][group_idx],
    )
    can_start_match = (occurrences["key"] & _OPEN > 0) & (
        previous_word_varies | (occurrences["key"] & _FOLLOWS == 0)
    )
    origin_id = aggregate_by_seed(np.minimum, doc_ids)
    last_query_id = aggregate_by_seed(
        np.maximum, np.where(can_start_match, doc_ids, origin_id)
    )
    origin_start = aggregate_by_seed(
        np.minimum, np.where(doc_ids == origin_id, occurrences["start"], 2**31 - 1)
    )
    max_doc_id = aggregate_by_seed(np.maximum, doc_ids)
    is_pairable = (origin_id < last_query_id) & (doc_ids <= last_query_id)
    role_flags = (
        is_pairable * _PAIRABLE
        | (origin_id < doc_ids) * _SEEN_EARLIER
        | (doc_ids < max_doc_id) * _SEEN_LATER
    )
    return _to_shared_runs(occurrences, origin_id, origin_start, role_flags).compress(
        origin_id < max_doc_id
    )
