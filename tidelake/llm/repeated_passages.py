"""Find passages that are exact or near duplicates of text in an earlier document.

1. Sample each text for short seeds, which survive the edits in a near duplicate, and for long
   seeds, at least one of which occurs in every exact duplicate passage.
2. Join each occurrence of a seed to its first occurrence in the corpus. A passage shared by a
   million documents therefore produces a million matches rather than all pairs.
3. Chain the matches between each document and source (see `chaining`).
4. Fetch the source words around each chain in small blocks, and align the chain.

A seed may first occur in a document that contains only part of the passage. So wherever a long seed
is not yet covered by a passage with enough margin, every passage-length run around each of its
occurrences becomes a seed, and steps 2 to 4 are repeated. This finds all remaining exact duplicates.

Sampled seeds find most duplicates cheaply, but a near duplicate may preserve none of them. A final
pass therefore seeds every run that is short enough to survive in any passage, and pairs the seeds
not yet covered with all earlier occurrences that could share a passage (see `shared_runs` and
`seed_pairs`). This pass also aligns single-run chains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidelake.llm.arrays import sizes_to_offsets
from tidelake.llm.chaining import (
    OVERLAP_WORDS,
    Match,
    align,
    build_chains,
    find_next_mismatch,
    merge_seeds_into_runs,
)
from tidelake.llm.expressions import covered_length
from tidelake.llm.frames import (
    repartition_without_coalescing,
    interim,
    checkpoint_and_clean_shuffles,
    select_text_columns,
)
from tidelake.llm.seed_pairs import find_earlier_occurrences
from tidelake.llm.seeds import generate_dense_seeds, sample_seeds, find_seed_origins
from tidelake.llm.shared_runs import find_shared_runs
from tidelake.llm.spans import replace_spans
from tidelake.llm.words import WHITESPACE_TABLE, SMALL_CHUNK_BYTES, Words, iter_chunks
from tidelake.operators.joins import semi_join, lookup_join, prepare_lookup

BLOCK_WORDS = 64

_CHAINS_SCHEMA = "doc_id long, source_id long, runs array<array<int>>, first_block int, last_block int"
_BLOCKS_SCHEMA = "source_id long, block int, codes binary"
_PASSAGES_SCHEMA = (
    "doc_id long, start long, end long, first_word long, end_word long, source_doc_id long,"
    " source_first_word long, source_end_word long, identity double"
)


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds and seed sampling settings for repeated passages.

    A passage has at least `min_words` words and an identity (1 minus word edits per word) of at
    least `min_identity`. It cannot end in a region that is mostly edits, so unrelated words never
    pad a shorter duplicate. The fast first pass samples one seed from every `seed_window` runs of
    `seed_words` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    seed_window: int = 14

    @property
    def intact_words(self) -> int:
        """The number of consecutive unedited words guaranteed in a passage, wherever its edits fall."""

        def guaranteed_run_length(length: int) -> int:
            max_edits = math.floor((1 - self.min_identity) * length + 1e-9)
            return math.ceil((length - max_edits) / (max_edits + 1))

        return min(
            map(guaranteed_run_length, range(self.min_words, 2 * self.min_words))
        )

    @property
    def margin(self) -> int:
        """The number of context words an alignment may need on each side of a chain."""
        return self.min_words + math.ceil(2 * self.min_words / self.min_identity)


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return one row for each passage that also appears in a document with a lower id.

    A passage spans `start` to `end` in code points and `first_word` to `end_word` in words, both
    end-exclusive. `source_doc_id`, `source_first_word` and `source_end_word` locate its source, and
    `identity` is their similarity. Passages may overlap, and they cover every exact duplicate of
    at least `rule.min_words` words. Words are split on ASCII whitespace, with A-Z lowercased.

    Texts are searched in full, but duplicates within one text are ignored. Null texts, short texts
    and rows with a null id have no passages. Duplicate rows count once, extra columns are ignored,
    and empty input gives an empty result. Different texts with the same id share their passages.
    """
    docs_with_id = select_text_columns(docs).where(F.col("doc_id").isNotNull())
    sampled_passages = _find_sampled_passages(docs_with_id, rule)
    return sampled_passages.unionByName(
        _find_remaining_passages(docs_with_id, sampled_passages, rule)
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `text` with its `passages` removed, keeping first occurrences.

    `n_removed_words` counts the removed words. `has_repeat` is true for both the duplicate and the
    source that keeps the passage. A null text becomes empty, and a row with a null id is unchanged.
    """
    passage_struct = F.struct(*passages.drop("doc_id").columns)
    doc_and_source_rows = F.array(
        F.struct("doc_id", passage_struct.alias("passage")),
        F.struct(F.col("source_doc_id").alias("doc_id"), F.lit(None).alias("passage")),
    )
    sorted_passages = F.sort_array(F.collect_list("passage")).alias("found")
    passages_by_doc = (
        passages.select(F.inline(doc_and_source_rows))
        .groupBy("doc_id")
        .agg(sorted_passages)
    )
    doc_passages = F.coalesce("found", F.array())
    return lookup_join(select_text_columns(docs), passages_by_doc, ["doc_id"]).select(
        "doc_id",
        F.col("found").isNotNull().alias("has_repeat"),
        covered_length(doc_passages["first_word"], doc_passages["end_word"]).alias(
            "n_removed_words"
        ),
        doc_passages.alias("passages"),
        replace_spans(F.col("text"), doc_passages, lambda _: F.lit("")).alias("text"),
    )


def _find_sampled_passages(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Find passages from sampled seeds, then use dense seeds to find any missed exact duplicates."""
    long_seed_words = rule.min_words // 2 + 1
    margin = rule.min_words - long_seed_words
    windows = {rule.seed_words: rule.seed_window, long_seed_words: margin + 1}
    min_run_length = min(rule.seed_words + 1, rule.min_words) - OVERLAP_WORDS
    with interim() as materialize:
        with interim() as materialize_temp:
            seeds = find_seed_origins(
                materialize_temp(sample_seeds(docs, windows, rule.min_words)),
                materialize,
            )
        passages = _extend_to_passages(
            docs, _filter_later_occurrences(seeds), rule, least_run=min_run_length
        )

        long_seeds = seeds.where(F.col("length") == long_seed_words)
        uncovered_seeds = (
            _filter_uncovered_seeds(
                _filter_later_occurrences(long_seeds), passages, margin
            )
            .select("seed")
            .distinct()
        )
        occurrences_by_doc = semi_join(long_seeds, uncovered_seeds, ["seed"]).groupBy(
            "doc_id"
        )
        seed_starts = materialize(
            occurrences_by_doc.agg(F.collect_set("start").alias("starts"))
        )
        matching_docs = docs.join(
            prepare_lookup(seed_starts.select("doc_id")), "doc_id", "left_semi"
        )
        candidate_docs = materialize(
            lookup_join(matching_docs, seed_starts, ["doc_id"], "inner")
        )
        dense_seeds = find_seed_origins(
            materialize(generate_dense_seeds(candidate_docs, rule.min_words, margin)),
            materialize,
        )
        missed_seeds = _filter_uncovered_seeds(
            _filter_later_occurrences(dense_seeds), passages
        )
        return passages.unionByName(
            _extend_to_passages(candidate_docs.drop("starts"), missed_seeds, rule)
        )


def _find_remaining_passages(
    docs: DataFrame, known_passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find passages around all shared runs of `intact_words` not covered by `known_passages`."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    thresholds = rule.min_words, rule.min_identity
    occurrences = find_shared_runs(
        docs, text_bytes, known_passages, rule.intact_words, *thresholds
    )
    matches = find_earlier_occurrences(
        docs, text_bytes, occurrences, rule.intact_words, rule.margin, *thresholds
    )
    return _extend_to_passages(docs, matches, rule)


def _filter_later_occurrences(seeds: DataFrame) -> DataFrame:
    return seeds.where(F.col("doc_id") > F.col("source_id"))


def _filter_uncovered_seeds(
    seeds: DataFrame, passages: DataFrame, margin: int = 0
) -> DataFrame:
    """Return the `seeds` that no passage covers with at least `margin` extra words on each side."""
    blocks = F.expr(
        f"sequence(first_word div {BLOCK_WORDS}, end_word div {BLOCK_WORDS})"
    )
    passage_blocks = passages.select(
        F.col("doc_id").alias("owner"),
        "first_word",
        "end_word",
        F.explode(blocks).alias("block"),
    )
    join_conditions = [
        F.col("owner") == F.col("doc_id"),
        F.col("block") == F.expr(f"start div {BLOCK_WORDS}"),
        F.col("first_word") <= F.greatest(F.col("start") - margin, F.lit(0)),
        F.col("end_word") >= F.col("start") + F.col("length") + margin,
    ]
    return seeds.join(passage_blocks, join_conditions, "left_anti")


def _extend_to_passages(
    docs: DataFrame, matches: DataFrame, rule: PassageRule, least_run: int = 0
) -> DataFrame:
    """Extend seed `matches` into passages. All chains of a document are aligned in one task."""
    with interim() as materialize:
        chains = materialize(_build_chains(matches, rule, least_run))
        referenced_ids = chains.select(
            F.explode(F.array("doc_id", "source_id")).alias("doc_id")
        )
        docs = docs.join(
            prepare_lookup(referenced_ids.distinct()), "doc_id", "left_semi"
        )
        chain_list = F.collect_list(
            F.struct("source_id", "first_block", "last_block", "runs")
        )
        chains_by_doc = chains.groupBy("doc_id").agg(
            F.sort_array(chain_list).alias("chains")
        )
        chains_with_blocks = chains_by_doc.join(
            _collect_source_blocks(docs, chains), "doc_id"
        )
        alignment_inputs = lookup_join(docs, chains_with_blocks, ["doc_id"], "inner")
        return checkpoint_and_clean_shuffles(
            _align_chains(
                repartition_without_coalescing(alignment_inputs, "doc_id"), rule
            ).distinct()
        )


def _build_chains(matches: DataFrame, rule: PassageRule, least_run: int) -> DataFrame:
    """Group `matches` into chains, each with the range of source blocks around it.

    Single-run chains shorter than `least_run` are dropped.
    """
    row_type = to_arrow_type(StructType.fromDDL(_CHAINS_SCHEMA))

    def build_pair_chains(doc_id: int, source_id: int, seeds: list) -> Iterator[tuple]:
        for runs in build_chains(merge_seeds_into_runs(seeds)):
            if len(runs) > 1 or runs[0].length >= least_run:
                start = max(runs[0].source_start - rule.margin, 0)
                end = runs[-1].source_end + rule.margin
                yield doc_id, source_id, runs, start // BLOCK_WORDS, end // BLOCK_WORDS

    def build_partition_chains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seeds"].flatten().flatten().to_numpy().reshape(-1, 3)
            bounds = pairwise(
                sizes_to_offsets(batch["seeds"].value_lengths().to_numpy())
            )
            seed_lists = (sorted(seeds[start:end].tolist()) for start, end in bounds)
            pair_chains = map(
                build_pair_chains,
                batch["doc_id"].tolist(),
                batch["source_id"].tolist(),
                seed_lists,
            )
            yield _to_record_batch(
                [row for rows in pair_chains for row in rows], row_type
            )

    match = F.array(F.col("source_start") - F.col("start"), "start", "length")
    seeds_by_pair = matches.groupBy("doc_id", "source_id").agg(
        F.collect_list(match).alias("seeds")
    )
    return seeds_by_pair.mapInArrow(build_partition_chains, _CHAINS_SCHEMA)


def _collect_source_blocks(docs: DataFrame, chains: DataFrame) -> DataFrame:
    """Return, for each `doc_id`, the `blocks` of source word hashes needed to align its chains.

    Each source is tokenized once, regardless of how many documents reference it.
    """
    row_type = to_arrow_type(StructType.fromDDL(_BLOCKS_SCHEMA))

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SMALL_CHUNK_BYTES):
            words = Words.of(chunk["text"], WHITESPACE_TABLE)
            sources = zip(
                _to_python_list(chunk["doc_id"]),
                _to_python_list(chunk["wanted"]),
                _hash_words(words),
            )
            blocks = [
                (
                    source_id,
                    block_id,
                    hashes[BLOCK_WORDS * block_id :][:BLOCK_WORDS].tobytes(),
                )
                for source_id, block_ids, hashes in sources
                for block_id in block_ids
            ]
            yield _to_record_batch(blocks, row_type)

    block_col = F.explode(F.sequence("first_block", "last_block")).alias("block")
    required_blocks = chains.select("doc_id", "source_id", block_col).distinct()
    by_source = required_blocks.groupBy(F.col("source_id").alias("doc_id"))
    block_ids_by_source = by_source.agg(F.collect_set("block").alias("wanted"))
    blocks = lookup_join(docs, block_ids_by_source, ["doc_id"], "inner").mapInArrow(
        extract_blocks, _BLOCKS_SCHEMA
    )
    doc_blocks = lookup_join(required_blocks, blocks, ["source_id", "block"], "inner")
    return doc_blocks.groupBy("doc_id").agg(
        F.collect_list(F.struct(*blocks.columns)).alias("blocks")
    )


def _align_chains(alignment_inputs: DataFrame, rule: PassageRule) -> DataFrame:
    row_type = to_arrow_type(StructType.fromDDL(_PASSAGES_SCHEMA))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, SMALL_CHUNK_BYTES):
            words, doc_ids = (
                Words.of(chunk["text"], WHITESPACE_TABLE),
                chunk["doc_id"].tolist(),
            )
            documents = zip(
                _hash_words(words),
                _to_python_list(chunk["chains"]),
                _to_python_list(chunk["blocks"]),
            )
            matches = [
                (doc_index, source_id, match)
                for doc_index, document in enumerate(documents)
                for source_id, match in _find_document_matches(*document, rule)
            ]
            word_ranges = [
                words.bounds[doc_index] + (m.start, m.end - 1)
                for doc_index, _, m in matches
            ]
            spans = zip(*words.spans(*np.array(word_ranges, np.int64).reshape(-1, 2).T))
            rows = [
                (
                    doc_ids[doc_index],
                    *span,
                    m.start,
                    m.end,
                    source_id,
                    m.source_start,
                    m.source_end,
                    m.identity,
                )
                for (doc_index, source_id, m), span in zip(matches, spans)
            ]
            yield _to_record_batch(rows, row_type)

    return alignment_inputs.mapInArrow(align_partition, _PASSAGES_SCHEMA)


def _find_document_matches(
    word_hashes: np.ndarray, chains: list[tuple], blocks: list[tuple], rule: PassageRule
) -> Iterator[tuple[int, Match]]:
    """Yield one document's passages, aligning longer chains first and skipping covered chains."""
    block_lookup = {
        (source_id, block_id): block_hashes
        for source_id, block_id, block_hashes in blocks
    }
    is_covered = np.zeros(len(word_hashes), bool)
    margin = rule.margin
    sorted_chains = sorted(chains, key=lambda chain: chain[-1][0][0] - chain[-1][-1][1])
    for source_id, first_block, last_block, runs in sorted_chains:
        first_run = Match(*runs[0])
        last_run = Match(*runs[-1])
        block_ids = range(first_block, last_block + 1)
        source_hashes = np.frombuffer(
            b"".join([block_lookup[source_id, block_id] for block_id in block_ids]),
            "<u4",
        )
        offset, source_offset = (
            max(first_run.start - margin, 0),
            BLOCK_WORDS * first_block,
        )
        query_hashes = word_hashes[offset : last_run.end + margin]
        end = find_next_mismatch(
            last_run.moved(-offset, -source_offset),
            query_hashes.data,
            source_hashes.data,
        )
        if is_covered[first_run.start : offset + end].all():
            continue
        local_runs = [Match(*run).moved(-offset, -source_offset) for run in runs]
        for local_match in align(
            local_runs,
            query_hashes.tolist(),
            source_hashes.tolist(),
            rule.min_words,
            rule.min_identity,
        ):
            match = local_match.moved(offset, source_offset)
            is_covered[match.start : match.end] = True
            yield source_id, match


def _hash_words(words: Words) -> list[np.ndarray]:
    """Return an array of 32-bit word hashes for each text."""
    return np.split(words.fingerprints.astype("<u4"), words.bounds[1:-1])


def _to_python_list(values: pa.Array) -> list:
    """Convert a nested Arrow array with no nulls to lists and tuples, much faster than `tolist`."""
    if pa.types.is_struct(values.type):
        return list(zip(*map(_to_python_list, values.flatten())))
    if pa.types.is_list(values.type):
        items = _to_python_list(values.flatten())
        offsets = sizes_to_offsets(values.value_lengths().to_numpy())
        return [items[start:end] for start, end in pairwise(offsets.tolist())]
    return values.to_numpy(zero_copy_only=False).tolist()


def _to_record_batch(rows: list[tuple], row_type: pa.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
