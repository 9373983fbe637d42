"""Pair each seed occurrence with every earlier occurrence that could share a passage with it.

Seeds that are adjacent at their first occurrence are shuffled together, so a frequent line produces
one or two excerpts per document that contains it. Excerpts are partitioned into tiles, where query
excerpts (`askers`) are matched to source excerpts as described in `rare_pieces`. A shared run is
paired at its first open seed, and only emitted if enough of the surrounding words match. Their
similarity is bounded first by their longest common subsequence (LCS), as in
Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (2004), and then by their edit distance.

Text that repeats a single word (`stutters`) has the same seed at every position. These adjacent
seeds are also shuffled together, and each is paired with every equal seed in the other excerpt.

Excerpts overlap, so their total size can be many times that of the corpus. Tiles are therefore
processed in sequential waves, and each wave's shuffle data is cleaned up before the next starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    batch_slices,
)
from tidelake.llm.chaining import max_allowed_edits
from tidelake.llm.frames import (
    repartition_without_coalescing,
    interim,
    checkpoint_and_clean_shuffles,
)
from tidelake.llm.rare_pieces import (
    max_inserted_words,
    has_sufficient_overlap,
    find_ngram_candidates,
)
from tidelake.llm.words import (
    WHITESPACE_TABLE,
    SMALL_CHUNK_BYTES,
    Words,
    as_bytes,
    iter_chunks,
)
from tidelake.operators.joins import lookup_join, prepare_lookup, union_all

TILE_USES = 2**14

# Target excerpt bytes per wave, as a multiple of the total text size. The minimum lets a small
# corpus run in a single wave.
WAVE_TEXT_SHARE = 2
LEAST_WAVE_BYTES = 2**28

# Words on each side of a seed that the LCS bound compares: one per bit of a 64-bit integer.
SIDE_WORDS = 64

# Consecutive seeds per excerpt, and the words of context the tighter bounds use on each side.
EXCERPT_SEEDS = 16
CONTEXT_WORDS = 80

# Extra source words needed because repeated-word seeds can match at any two excerpt offsets.
_SHIFT_WORDS = EXCERPT_SEEDS - 1

# Approximate cost of indexing a tile, in pair comparisons: a fixed cost plus a cost per row.
_INDEX_PAIRS = 2**9
_INDEX_PAIRS_PER_ROW = 8

_PAIRS_PER_BATCH = 2**15
_OCCURRENCES_PER_BATCH = 2**11
_WORD_HASHES_SCHEMA = "doc_id long, codes binary"
_EXCERPTS_SCHEMA = (
    "doc_id long, start int, grid long, height int, width int, asks int, follows int,"
    " stutters boolean, stretch long, middle binary, around binary"
)
_MATCHES_SCHEMA = "doc_id long, start int, source_id long, source_start int"


def find_earlier_occurrences(
    docs: DataFrame,
    text_bytes: int,
    occurrences: DataFrame,
    length: int,
    margin: int,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Return the open `occurrences` with the `source_id` and `source_start` of each candidate.

    `occurrences` comes from `find_shared_runs`. Candidates are equal seeds of `length` words in
    documents with a lower id. Within a tile, candidates that are identical for `margin` words on
    both sides are deduplicated, keeping the first.
    """

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in map(_to_numpy_columns, _rebatch_by_tile(batches)):
            similar_pairs = _find_similar_pairs(tiles, length, min_words, min_identity)
            for queries, sources, query_offsets, source_offsets in similar_pairs:
                yield pa.record_batch(
                    {
                        "doc_id": tiles["doc_id"][queries],
                        "start": (tiles["start"][queries] + query_offsets).astype(
                            np.int32
                        ),
                        "source_id": tiles["doc_id"][sources],
                        "source_start": (
                            tiles["start"][sources] + source_offsets
                        ).astype(np.int32),
                    }
                )

    max_insertions = max_inserted_words(
        CONTEXT_WORDS + EXCERPT_SEEDS, min_words, min_identity
    )
    context_size = CONTEXT_WORDS + max_insertions + _SHIFT_WORDS
    excerpt_bytes = 6 * (EXCERPT_SEEDS + length) + 4 * context_size
    wave_bytes = max(WAVE_TEXT_SHARE * text_bytes, LEAST_WAVE_BYTES)
    with interim() as materialize:
        with interim() as materialize_temp:
            positions = materialize_temp(
                _group_by_document(materialize_temp(_locate_excerpts(occurrences)))
            )
            num_copies = positions.agg(F.sum("copies")).first()[0] or 0
            matched_docs = docs.join(
                prepare_lookup(positions.select("doc_id")), "doc_id", "left_semi"
            )
            candidate_docs = materialize(
                lookup_join(
                    _hash_document_words(matched_docs),
                    positions.drop("copies"),
                    ["doc_id"],
                    "inner",
                )
            )
        waves = num_copies * excerpt_bytes // wave_bytes + 1
        matches = []
        for wave in range(waves):
            excerpts = _extract_excerpts(
                _filter_to_wave(candidate_docs, wave, waves),
                length,
                margin,
                context_size,
            )
            matches.append(
                checkpoint_and_clean_shuffles(
                    _tiles(excerpts, wave, waves).mapInArrow(
                        match_tiles, _MATCHES_SCHEMA
                    )
                )
            )
    return union_all(matches).withColumn("length", F.lit(length))


def _locate_excerpts(occurrences: DataFrame) -> DataFrame:
    """Return the `doc_id`, `start` and tile `grid` of each excerpt.

    Equal seeds get the same grid and, unless `stutters` is set, the same offset within their
    excerpts. `asks` and `follows` are bitmasks with one bit per offset.
    """
    offset_sql = f"IF(stutters, start, origin_start) % {EXCERPT_SEEDS}"
    block_sql = f"origin_start div IF(stutters, 1, {EXCERPT_SEEDS})"
    return occurrences.groupBy(
        "doc_id",
        F.expr(f"start - {offset_sql}").alias("start"),
        F.expr(f"xxhash64(origin_id, {block_sql}, stutters)").alias("grid"),
        "stutters",
    ).agg(
        F.expr(f"bit_or(shiftleft(int(is_open), {offset_sql}))").alias("asks"),
        F.expr(f"bit_or(shiftleft(int(follows), {offset_sql}))").alias("follows"),
    )


def _group_by_document(positions: DataFrame) -> DataFrame:
    """Collect excerpt positions and grids per `doc_id`, and count the `copies` the tiles need."""
    grids = positions.groupBy("grid").agg(
        F.ceil(F.count_if(F.col("asks") > 0) / TILE_USES).cast("int").alias("height"),
        F.ceil(F.count("*") / TILE_USES).cast("int").alias("width"),
        F.min("doc_id").alias("first_id"),
        F.max(F.when(F.col("asks") > 0, F.col("doc_id"))).alias("last_asker"),
    )
    position = F.struct(
        "start", "grid", "height", "width", "asks", "follows", "stutters"
    )
    active_grids = grids.filter("first_id < last_asker")
    active_positions = lookup_join(positions, active_grids, ["grid"], "inner").filter(
        "doc_id < last_asker OR asks > 0"
    )
    return active_positions.groupBy("doc_id").agg(
        F.collect_list(position).alias("places"),
        F.expr("sum(height + IF(asks > 0, width - 1, 0))").alias("copies"),
    )


def _hash_document_words(docs: DataFrame) -> DataFrame:
    """Encode each document as 32-bit word hashes (`codes`) to avoid tokenizing it in every wave."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SMALL_CHUNK_BYTES):
            words = Words.of(chunk["text"], WHITESPACE_TABLE)
            doc_codes = np.split(words.fingerprints.astype("<u4"), words.bounds[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "codes": [codes.tobytes() for codes in doc_codes],
                }
            )

    return docs.mapInArrow(encode, _WORD_HASHES_SCHEMA)


def _first_tile_in_wave(grid: Column, wave: int, waves: int) -> Column:
    """Return the first tile of `grid` in `wave`. The rest follow at a stride of `waves`."""
    return F.pmod(grid % waves + wave, F.lit(waves))


def _filter_to_wave(docs: DataFrame, wave: int, waves: int) -> DataFrame:
    """Filter each document's `places` to those whose grid has a tile in `wave`."""

    def is_in_wave(position: Column) -> Column:
        return (
            _first_tile_in_wave(position.grid, wave, waves)
            < position.height.cast("long") * position.width
        )

    return docs.withColumn("places", F.filter("places", is_in_wave))


def _extract_excerpts(
    docs: DataFrame, length: int, margin: int, context_size: int
) -> DataFrame:
    """Return one excerpt row per position.

    `middle` holds 32-bit hashes of the seed words and the preceding word. `around` holds 16-bit
    hashes of the seed words and of `context_size` words on each side.
    """
    span = EXCERPT_SEEDS + length - 1
    size = span + 2 * context_size

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_docs = as_bytes(batch["codes"])
            codes = np.frombuffer(b"".join(encoded_docs), "<u4")
            bounds = sizes_to_offsets(list(map(len, encoded_docs))) // codes.itemsize
            padded = np.insert(
                np.maximum(codes, 1), np.repeat(bounds, span + context_size), 0
            )
            codes_16bit = (1 + padded % (2**16 - 1)).astype("<u2") * (padded > 0)
            for doc_idx, positions in _iter_position_batches(
                batch["places"], np.diff(bounds)
            ):
                starts = bounds[doc_idx] + positions.field("start").to_numpy()
                window_starts = np.maximum(starts - margin, bounds[doc_idx]).tolist()
                window_ends = np.minimum(
                    starts + span + margin, bounds[doc_idx + 1]
                ).tolist()
                window_hashes = [
                    xxhash.xxh3_64_intdigest(codes[lo:hi], start + span - lo)
                    for lo, start, hi in zip(
                        window_starts, starts.tolist(), window_ends
                    )
                ]
                context_starts = starts + (span + context_size) * doc_idx + span
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_idx),
                        **dict(zip(positions.type.names, positions.flatten())),
                        "stretch": np.array(window_hashes, np.uint64).view(np.int64),
                        "middle": _extract_windows(
                            padded, context_starts + context_size - 1, span + 1
                        ),
                        "around": _extract_windows(codes_16bit, context_starts, size),
                    }
                )
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(extract, _EXCERPTS_SCHEMA)


def _extract_windows(codes: np.ndarray, starts: np.ndarray, size: int) -> pa.Array:
    """Return the window of `size` codes at each of `starts` as a binary value."""
    buffers = [None, pa.py_buffer(sliding_window_view(codes, size)[starts])]
    windows = pa.Array.from_buffers(
        pa.binary(size * codes.itemsize), len(starts), buffers
    )
    return windows.cast(pa.binary())


def _iter_position_batches(
    position_lists: pa.Array, doc_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Yield batches of document indices and excerpt positions.

    Positions past the end of a document are skipped: they belong to another with the same id.
    """
    doc_idx = parent_indices(position_lists.value_lengths().to_numpy())
    positions = position_lists.flatten()
    valid_idx = np.flatnonzero(
        positions.field("start").to_numpy() < doc_lengths[doc_idx]
    )
    for batch_start in range(0, len(valid_idx), _OCCURRENCES_PER_BATCH):
        batch_idx = valid_idx[batch_start : batch_start + _OCCURRENCES_PER_BATCH]
        yield doc_idx[batch_idx], positions.take(batch_idx)


def _tiles(excerpts: DataFrame, wave: int, waves: int) -> DataFrame:
    """Partition `excerpts` by `tile`, each with about `TILE_USES` queries and as many sources.

    Every query-source pair in a grid falls in exactly one tile.
    """
    salt = F.xxhash64("doc_id", "start")
    cells = F.expr(
        "array_union(IF(asks > 0, sequence(line, bigint(height) * width - 1, height), array()),"
        " sequence(file * height, (file + 1) * height - 1))"
    )
    tiled_excerpts = (
        excerpts.withColumns(
            {"line": F.pmod(salt, "height"), "file": F.pmod(salt, "width")}
        )
        .withColumn("cell", F.explode(cells))
        .filter(
            F.col("cell") % waves == _first_tile_in_wave(F.col("grid"), wave, waves)
        )
        .select(
            F.xxhash64("grid", "cell").alias("tile"),
            F.expr("IF(cell % height = line, asks, 0)").alias("asks"),
            F.expr("cell div height = file").alias("serves"),
            *("doc_id", "start", "follows", "stutters", "stretch", "middle", "around"),
        )
    )
    return repartition_without_coalescing(tiled_excerpts, "tile").sortWithinPartitions(
        "tile", "doc_id", "start"
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted `batches` so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if (
            last_tile_start
            or buffered
            and buffered[-1]["tile"][0].as_py() != tile_ids[-1]
        ):
            complete_tiles = pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
            yield complete_tiles
            pa.default_memory_pool().release_unused()
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _to_numpy_columns(tiles: pa.RecordBatch) -> dict[str, np.ndarray]:
    columns = {}
    for name, values in zip(tiles.schema.names, tiles.columns):
        if dtype := {"middle": "<u4", "around": "<u2"}.get(name):
            *_, offsets, data = values.buffers()
            start = np.frombuffer(offsets, np.int32)[values.offset]
            codes = np.frombuffer(data.slice(start, values.total_values_length), dtype)
            columns[name] = codes.reshape(len(tiles), -1)
        else:
            columns[name] = values.to_numpy(zero_copy_only=False)
    return columns


def _find_similar_pairs(
    tiles: dict, length: int, min_words: int, min_identity: float
) -> Iterator[np.ndarray]:
    """Yield the query, source and seed offsets of pairs within the LCS and edit distance bounds."""
    context = tiles["around"]
    criteria = (length, min_words, min_identity)
    byte_lookup = np.append(0, 1 + np.arange(2**16 - 1) % 255).astype(np.uint8)
    context_8bit = byte_lookup[context]
    size = context.shape[1]
    context_size = (size - EXCERPT_SEEDS - length + 1) // 2
    query_context = context[
        :, context_size - CONTEXT_WORDS : CONTEXT_WORDS - context_size
    ]
    alignment_width = context_size - _SHIFT_WORDS
    lcs_width = SIDE_WORDS + min(max_allowed_edits(min_words, min_identity), SIDE_WORDS)

    def get_side_windows(
        codes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        windows = sliding_window_view(codes.ravel(), width)
        return windows[context_size - width :, ::-1], windows[context_size + length :]

    for pairs in _rebatch_pairs(
        _find_first_seeds(
            tiles,
            query_context,
            _generate_candidate_pairs(tiles, query_context, *criteria),
            *criteria,
        )
    ):
        positions = pairs[:2] * size + pairs[2:]
        mismatch_masks = [
            _unmatched(side, side, *positions)
            for side in get_side_windows(context_8bit, lcs_width)
        ]
        candidate_idx = np.flatnonzero(
            _passes_overlap_filter(*mismatch_masks, *criteria)
        )
        for batch_start in range(0, len(candidate_idx), _OCCURRENCES_PER_BATCH):
            batch_idx = candidate_idx[
                batch_start : batch_start + _OCCURRENCES_PER_BATCH
            ]
            query_words, source_words = np.hstack(
                [
                    side[positions[:, batch_idx]]
                    for side in get_side_windows(context, alignment_width)
                ]
            )
            yield pairs[
                :,
                batch_idx[
                    _passes_edit_distance_filter(
                        query_words[:, :CONTEXT_WORDS], source_words, *criteria
                    )
                ],
            ]


def _generate_candidate_pairs(
    tiles: dict, query_context: np.ndarray, *criteria
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all excerpt pairs in small tiles, and pairs that share a rare n-gram in large tiles."""
    _, tile_idx = np.unique(tiles["tile"], return_inverse=True)
    queries, sources = np.flatnonzero(tiles["asks"]), np.flatnonzero(tiles["serves"])
    _, first_idx = np.unique(
        (tiles["tile"] ^ tiles["stretch"])[sources], return_index=True
    )
    sources = sources[np.sort(first_idx)]
    query_counts, source_counts = (
        np.bincount(tile_idx[idx], minlength=tile_idx[-1] + 1)
        for idx in (queries, sources)
    )
    query_bounds = sizes_to_offsets(query_counts)
    source_bounds = sizes_to_offsets(source_counts)
    is_large = query_counts * source_counts > _INDEX_PAIRS + _INDEX_PAIRS_PER_ROW * (
        query_counts + source_counts
    )
    for tile in np.flatnonzero(is_large):
        tile_queries = queries[query_bounds[tile] : query_bounds[tile + 1]]
        tile_sources = sources[source_bounds[tile] : source_bounds[tile + 1]]
        context_slice = (
            slice(None)
            if tiles["stutters"][tile_queries[0]]
            else slice(_SHIFT_WORDS, -_SHIFT_WORDS)
        )
        source_context = tiles["around"][tile_sources, context_slice]
        for query_idx, source_idx in find_ngram_candidates(
            query_context[tile_queries], source_context, CONTEXT_WORDS, *criteria
        ):
            yield tile_queries[query_idx], tile_sources[source_idx]
    queries = queries[~is_large[tile_idx[queries]]]
    first_idx = source_bounds[tile_idx[queries]]
    counts = source_counts[tile_idx[queries]]
    for batch in batch_slices(counts, _PAIRS_PER_BATCH):
        yield np.repeat(queries[batch], counts[batch]), sources[
            concat_ranges(first_idx[batch], counts[batch])
        ]


def _find_first_seeds(
    tiles: dict,
    query_context: np.ndarray,
    candidates: Iterable[tuple],
    length: int,
    *least,
) -> Iterator[np.ndarray]:
    """Yield queries, their earlier sources, and each shared run's first open seed offset in both."""
    seed_bits = 1 << np.arange(EXCERPT_SEEDS, dtype=np.int32)
    seed_words = tiles["middle"]
    is_open, follows_open = (
        tiles[name][:, None] & seed_bits > 0 for name in ("asks", "follows")
    )

    def match_same_offset(askers: np.ndarray, sources: np.ndarray) -> np.ndarray:
        equal = seed_words.take(askers, axis=0) == seed_words.take(sources, axis=0)
        is_run_start = ~(follows_open.take(askers, axis=0) & equal[:, :EXCERPT_SEEDS])
        pair_idx, offsets = np.divmod(
            np.flatnonzero(is_run_start & is_open.take(askers, axis=0)), EXCERPT_SEEDS
        )
        for step in range(1, length + 1):
            is_match = equal[pair_idx, offsets + step]
            pair_idx = pair_idx[is_match]
            offsets = offsets[is_match]
        return np.stack([askers[pair_idx], sources[pair_idx], offsets, offsets])

    def match_any_offset(askers: np.ndarray, sources: np.ndarray) -> np.ndarray:
        equal = seed_words[askers, :, None] == seed_words[sources, None]
        is_run_start = ~(
            follows_open[askers, :, None] & equal[:, :EXCERPT_SEEDS, :EXCERPT_SEEDS]
        )
        is_run_start &= is_open[askers, :, None]
        for step in range(1, length + 1):
            is_run_start &= equal[
                :, step : step + EXCERPT_SEEDS, step : step + EXCERPT_SEEDS
            ]
        matched = np.flatnonzero(is_run_start.any(axis=(1, 2)))
        query_words = query_context[askers[matched]]
        source_words = tiles["around"][sources[matched]]
        matched = matched[
            has_sufficient_overlap(
                query_words, source_words, CONTEXT_WORDS, length, *least
            )
        ]
        pair_idx, query_offsets, source_offsets = np.nonzero(is_run_start[matched])
        return np.stack(
            [
                askers[matched[pair_idx]],
                sources[matched[pair_idx]],
                query_offsets,
                source_offsets,
            ]
        )

    for queries, sources in candidates:
        is_earlier = tiles["doc_id"][sources] < tiles["doc_id"][queries]
        is_repeated_word = tiles["stutters"][queries]
        is_regular = is_earlier & ~is_repeated_word
        repeated_word_idx = np.flatnonzero(is_earlier & is_repeated_word)
        yield match_same_offset(queries[is_regular], sources[is_regular])
        for batch_start in range(0, len(repeated_word_idx), _OCCURRENCES_PER_BATCH):
            batch_idx = repeated_word_idx[
                batch_start : batch_start + _OCCURRENCES_PER_BATCH
            ]
            yield match_any_offset(queries[batch_idx], sources[batch_idx])


def _rebatch_pairs(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch to limits of about `_PAIRS_PER_BATCH` pairs and `_OCCURRENCES_PER_BATCH` queries."""
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        size = first_batch.shape[1]
        while (
            size < _PAIRS_PER_BATCH and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
            size += next_batch.shape[1]
        pairs = np.hstack(buffered)
        costs = np.where(
            np.diff(pairs[0], prepend=-1), _PAIRS_PER_BATCH // _OCCURRENCES_PER_BATCH, 1
        )
        yield from (pairs[:, batch] for batch in batch_slices(costs, _PAIRS_PER_BATCH))


def _unmatched(
    own: np.ndarray, other: np.ndarray, askers: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Return an LCS mismatch bitmask for each pair.

    The popcount of the lowest n bits is the number of unmatched words among the query's first n.
    """
    unique_queries, inverse = np.unique(askers, return_inverse=True)
    rows = own[unique_queries]
    band = own.shape[1] - SIDE_WORDS
    match_masks = np.zeros(256 * len(rows), np.uint64)
    table_offsets = 256 * np.arange(len(rows))
    for position in range(SIDE_WORDS):
        match_masks[table_offsets + rows[:, position]] |= np.uint64(1 << position)
    match_masks[table_offsets] = 0
    table_offsets = 256 * inverse
    bits = np.full(len(askers), 2**64 - 1, np.uint64)
    for position, codes in enumerate(np.ascontiguousarray(other[sources].T)):
        band_mask = (1 << min(position + band + 1, SIDE_WORDS)) - (
            1 << max(position - band, 0)
        )
        matched = match_masks.take(table_offsets + codes) & bits & np.uint64(band_mask)
        bits = (bits + matched) | (bits - matched)
    return bits


def _passes_overlap_filter(
    left_masks: np.ndarray,
    right_masks: np.ndarray,
    length: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Check if enough words match around each seed, or a passage could extend past the window."""
    mismatches = np.bitwise_count([left_masks, right_masks]).astype(np.int64)
    passes = mismatches.min(axis=0) <= (2 * min_words - 1) * (1 - min_identity) + 1e-9
    matches = 2 * SIDE_WORDS + length - mismatches.sum(axis=0)
    undecided_idx = np.flatnonzero(
        ~passes & (matches >= min_words * min_identity - 1e-9)
    )
    prefix_lengths = np.arange(SIDE_WORDS + 1)
    prefix_masks = np.array([(1 << n) - 1 for n in prefix_lengths.tolist()], np.uint64)
    left_slack, right_slack = (
        (1 - min_identity) * prefix_lengths
        - np.bitwise_count(bits[undecided_idx, None] & prefix_masks)
        for bits in (left_masks, right_masks)
    )
    max_right_slack = np.maximum.accumulate(right_slack[:, ::-1], axis=1)[:, ::-1]
    min_right_words = np.clip(min_words - length - prefix_lengths, 0, SIDE_WORDS)
    total_slack = (left_slack + max_right_slack[:, min_right_words]).max(axis=1) + (
        1 - min_identity
    ) * length
    passes[undecided_idx] = total_slack >= -1e-9
    return passes


def _passes_edit_distance_filter(
    own: np.ndarray, other: np.ndarray, length: int, min_words: int, min_identity: float
) -> np.ndarray:
    """Check if the edit distances around each pair's seed are low enough for a passage.

    `own` (queries) and `other` (sources) hold all left contexts, followed by all right contexts.
    """
    edits = _compute_min_edits(own.T.copy(), other.T.copy(), min_identity)
    prefix_lengths = np.append(np.arange(len(edits)), own.shape[1] + min_words)
    slack = (1 - min_identity) * prefix_lengths[:, None] - np.pad(
        edits, [(1, 0), (0, 0)]
    )
    left_slack, right_slack = np.hsplit(slack, 2)
    max_right_slack = np.maximum.accumulate(right_slack[::-1])[::-1]
    min_right_words = np.clip(min_words - length - prefix_lengths, 0, len(edits))
    return (left_slack + max_right_slack[min_right_words]).max(axis=0) + (
        1 - min_identity
    ) * length >= -1e-9


def _compute_min_edits(
    own: np.ndarray, other: np.ndarray, min_identity: float
) -> np.ndarray:
    """Compute, per column, the minimum edits for a passage ending after each word of `own`.

    The last row covers passages that extend further. A passage must end in two matching words with
    at most one edit between them. A longer source allows extra edits, which are deducted from the
    cost. `distances` stores edits minus source words, so inserting a source word costs nothing.
    """
    unreachable = len(other) + 1
    prefix_lengths = np.arange(unreachable, dtype=np.min_scalar_type(-unreachable - 1))[
        :, None
    ]
    distances = np.zeros((unreachable, own.shape[1]), prefix_lengths.dtype)
    equal, prev_equal, prev2_equal = np.zeros((3, *distances.shape), bool)
    edits = np.empty((len(own) + 1, own.shape[1]))
    equal[0] = True
    for position, codes in enumerate(own):
        prev2_equal, prev_equal, equal = prev_equal, equal, prev2_equal
        equal[0], equal[1:] = False, (other == codes) & (codes > 0)
        diagonal = distances[:-1] - equal[1:].view(np.int8)
        distances += 1
        np.minimum(distances[1:], diagonal, out=distances[1:])
        _cumulative_min_inplace(distances)
        extra_budget = np.ceil(
            (1 - min_identity) * np.maximum(prefix_lengths - position - 1, 0)
        ).astype(prefix_lengths.dtype)
        costs = distances + (prefix_lengths - extra_budget)
        can_end = prev_equal[:-1] | prev2_equal[:-1]
        can_end[1:] = can_end[1:] | can_end[:-1]
        penalties = (~(can_end & equal[1:])).view(np.int8) * prefix_lengths.dtype.type(
            unreachable
        )
        edits[position] = np.maximum(costs[1:], penalties).min(axis=0)
    edits[-1] = np.where(own[-1] > 0, costs.min(axis=0), unreachable)
    return np.where(edits < unreachable, edits, np.inf)


def _cumulative_min_inplace(rows: np.ndarray) -> None:
    """Compute the cumulative minimum of each column in place, in about two passes over `rows`."""
    if len(rows) > 1:
        odd, even = rows[1::2], rows[2::2]
        np.minimum(odd, rows[:-1:2], out=odd)
        _cumulative_min_inplace(odd)
        np.minimum(even, odd[: len(even)], out=even)
