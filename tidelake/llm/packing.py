"""Pack tokenised documents into training sequences to reduce padding.

Uses shortest-pack-first histogram packing, from Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). It runs on the histogram of chunk lengths, whose size depends on the
sequence length rather than the corpus size. The resulting patterns are joined back to the chunks
by length and by rank within that length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from tidelake.llm.frames import broadcast, select_text_columns
from tidelake.llm.tokens import Encoder
from tidelake.llm.words import iter_chunks
from tidelake.session import checkpointed, create_small_df

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1

# Chunks are ranked in about this many equal-sized slices, so that no length becomes a hot key.
RANK_SLICES = 2**16

_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: Encoder,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it into chunks of at most `max_tokens`.

    Each chunk has `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    and its `ids` as little-endian uint32. A null or empty text yields one chunk with only `end_id`.
    Duplicate rows and rows with a null id are chunked normally, and extra columns are ignored.
    """
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            ids, sizes = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            counts = -(-sizes // max_tokens)
            doc_idx = parent_indices(counts)
            start = max_tokens * concat_ranges(0 * counts, counts)
            length = np.minimum(sizes[doc_idx] - start, max_tokens)
            byte_offsets = (_ID_BYTES * sizes_to_offsets(length)).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": sizes[doc_idx],
                    "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
                }
            )

    return select_text_columns(docs).mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


def pack(chunks: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0. Ties in length are broken
    by `doc_id` and `start`, so the result does not depend on partitioning. Duplicate rows are each
    assigned a slot, other columns are preserved, and empty input produces no sequences.
    """
    spark = chunks.sparkSession
    chunk_struct = F.struct("*").alias("piece")
    df = checkpointed(
        chunks.drop("sequence_id", "offset").select("length", chunk_struct)
    )
    histogram = dict(df.groupBy("length").count().take(max_tokens + 1))
    if not all(length and 0 < length <= max_tokens for length in histogram):
        raise ValueError(f"every piece must have from 1 to {max_tokens} tokens")

    schema = "length long, first_rank long, end_rank long, first_id long, copies long, base long"
    slots = create_small_df(
        spark, _iter_pattern_slots(shortest_pack_first(histogram, max_tokens)), schema
    )
    joined = _rank_within_length(df, histogram).join(F.broadcast(slots), "length")
    return joined.filter("first_rank <= rank AND rank < end_rank").select(
        "piece.*",
        F.expr("first_id + (rank - first_rank) div copies AS sequence_id"),
        F.expr("base + (rank - first_rank) % copies * length AS offset"),
    )


def assemble_sequences(
    packed: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its chunks' `doc_ids` and `lengths`.

    Each sequence is padded to `max_tokens` with `pad_id`, unless its `n_tokens` is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        max_tokens
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(token_ids, (_ID_BYTES * padded_length).cast("int"), padding).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Counter[tuple[int, ...]]:
    """Return the number of sequences per packing pattern, given a histogram of chunk lengths.

    Lengths are processed in descending order and added to the shortest packs with enough room.
    Any remaining chunks start new packs. Each length adds at most three patterns.
    """
    packs = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            assigned = min(count, remaining)
            heapq.heappush(packs, (pack_length + length, (*pattern, length), assigned))
            if count > assigned:
                heapq.heappush(packs, (pack_length, pattern, count - assigned))
            remaining -= assigned
        per_pack = capacity // length
        for copies, count in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if copies and count:
                heapq.heappush(packs, (copies * length, (length,) * copies, count))
    patterns = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        patterns[pattern] += count
    return patterns


def _iter_pattern_slots(
    patterns: Mapping[tuple[int, ...], int],
) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and its sequence position for each length in each pattern."""
    first_id, ranks = 0, Counter()
    for pattern, count in patterns.items():
        offset = 0
        for length, run in groupby(pattern):
            copies = len(list(run))
            yield length, ranks[length], ranks[
                length
            ] + copies * count, first_id, copies, offset
            ranks[length] += copies * count
            offset += copies * length
        first_id += count


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a 0-based `rank` among chunks of the same length.

    Each length gets slices in proportion to its chunk count, so the slice table that is collected
    and broadcast has at most `RANK_SLICES` entries plus one per length.
    """
    per_slice = math.ceil(sum(histogram.values()) / RANK_SLICES)
    slice_counts = [
        (length, math.ceil(count / per_slice)) for length, count in histogram.items()
    ]
    slice_counts = create_small_df(
        df.sparkSession, slice_counts, "length long, slices long"
    )
    slice_expr = F.pmod(F.xxhash64("piece.doc_id", "piece.start"), F.col("slices"))
    sliced = df.join(F.broadcast(slice_counts), "length").withColumn(
        "slice", slice_expr
    )

    offsets, next_rank = [], Counter()
    for length, slice_id, size in sorted(
        sliced.groupBy("length", "slice").count().collect()
    ):
        offsets.append((length, slice_id, next_rank[length]))
        next_rank[length] += size
    offsets = create_small_df(
        df.sparkSession, offsets, "length long, slice long, earlier long"
    )
    window = Window.partitionBy("length", "slice").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = F.col("earlier") + F.row_number().over(window) - 1
    return sliced.join(F.broadcast(offsets), ["length", "slice"]).withColumn(
        "rank", rank
    )
