"""Prune the candidate matches of a frequent seed using nearby rare n-grams, with no false negatives.

An n-gram here is a unigram or a bigram. One edit destroys at most one of a set of disjoint n-grams.
So if every possible passage around a seed contains more selected n-grams than its edit budget, its
source must contain at least one of them. The rarest sufficient n-grams are selected, as in Xiao et
al., "Ed-Join: An Efficient Algorithm for Similarity Joins with Edit Distance Constraints" (2008).

A context is a row of 16-bit word hashes centered on its seeds and zero-padded outside the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from tidelake.llm.arrays import sizes_to_offsets, concat_ranges, batch_slices

# Index hits are far cheaper than verifying a pair, and overlapping contexts often hit the same rows.
_HITS_PER_PAIR = 16

_OCCURRENCES_PER_BATCH = 2**10
_HITS_PER_BATCH = 2**18
_INFINITE_COST = np.float32(1e9)
_HASH_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA6B]], np.uint32)


def max_inserted_words(query_words: int, min_words: int, min_identity: float) -> int:
    """Return the maximum number of words a source can insert into `query_words` words of a passage.

    Throughout this module, the text outside the context counts as `min_words` matching words per
    side. If it added more than that to the edit budget, it would be a passage in its own right and
    would be found through its own seeds.
    """
    return math.floor(
        (query_words + 2 * min_words) * (1 - min_identity) / min_identity + 1e-9
    )


def find_ngram_candidates(
    queries: np.ndarray,
    sources: np.ndarray,
    margin: int,
    seed_length: int,
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, source) row indices that share one of the query's selected n-grams.

    Each query context has `margin` words on either side of its seeds. A query with no sufficient
    selection of n-grams is paired with every source.
    """
    match_params = margin, seed_length, min_words, min_identity
    ngram_ids, offsets, postings = _build_inverted_index(queries, sources)
    sizes = np.diff(offsets).astype(np.int32)
    match_all_id = len(offsets) - 2
    for start in range(0, len(queries), _OCCURRENCES_PER_BATCH):
        batch = slice(start, start + _OCCURRENCES_PER_BATCH)
        counts = sizes[ngram_ids[batch]]
        selected, is_sufficient = _select_rare_ngrams(
            queries[batch], counts, len(sources), *match_params
        )
        indices = np.flatnonzero(selected & (counts > 0))
        rows, ngrams = _deduplicate_pairs(
            indices // selected[0].size, ngram_ids[batch].ravel()[indices]
        )
        hits = np.bincount(rows, sizes[ngrams], len(selected)).astype(np.int64)
        can_prune = is_sufficient & (hits < _HITS_PER_PAIR * len(sources))
        uses_index = can_prune[rows]
        fallback_rows = np.flatnonzero(~can_prune)
        hits[fallback_rows] = len(sources)
        rows, ngrams = _deduplicate_pairs(
            np.append(rows[uses_index], fallback_rows),
            np.append(ngrams[uses_index], np.full(len(fallback_rows), match_all_id)),
        )
        for row_slice in batch_slices(hits, _HITS_PER_BATCH):
            chunk = slice(*np.searchsorted(rows, [row_slice.start, row_slice.stop]))
            candidates = postings[
                concat_ranges(offsets[ngrams[chunk]], sizes[ngrams[chunk]])
            ]
            yield _deduplicate_pairs(
                np.repeat(start + rows[chunk], sizes[ngrams[chunk]]), candidates
            )


def has_sufficient_overlap(
    queries: np.ndarray, sources: np.ndarray, *match_params
) -> np.ndarray:
    """Check, row by row, whether the query words missing from the source fit the edit budget.

    The contexts have the same layout as in `find_ngram_candidates`.
    """
    row_prefixes = np.arange(len(queries))[:, None] << 16
    source_keys = (row_prefixes | np.sort(sources, axis=1)).ravel()
    query_keys = row_prefixes | queries
    is_missing = (
        source_keys.take(np.searchsorted(source_keys, query_keys), mode="clip")
        != query_keys
    )
    return ~_exceeds_edit_budget(
        np.stack([is_missing, np.zeros_like(is_missing)], axis=1),
        queries > 0,
        *match_params,
    )


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of 32-bit integers."""
    pairs = left.astype(np.int64) << 32 | right
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _hash_ngrams(contexts: np.ndarray, bits: int) -> np.ndarray:
    """Hash the unigram and the bigram ending at each position of each context."""
    hashes = np.stack([contexts, contexts], axis=1, dtype=np.uint32)
    hashes[:, 1, 1:] |= hashes[:, 0, :-1] << 16
    hashes *= _HASH_MULTIPLIERS
    hashes >>= 32 - bits
    hashes += 1
    hashes *= contexts[:, None] > 0
    return hashes


def _build_inverted_index(
    queries: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an id for each query n-gram, posting list offsets by id, and the source row postings.

    Id 0 marks padding and matches no source. The last id matches every source.
    """
    bits = min(queries.size.bit_length() + 10, sources.size.bit_length() + 4, 24)
    query_hashes = _hash_ngrams(queries, bits)
    id_by_hash = np.zeros(2**bits + 1, np.int32)
    vocabulary = np.sort(query_hashes, axis=None)
    vocabulary = vocabulary[np.diff(vocabulary, prepend=np.uint32(0)) > 0]
    id_by_hash[vocabulary] = np.arange(1, len(vocabulary) + 1, dtype=np.int32)
    entries = [(len(vocabulary) + 1) << 32 | np.arange(len(sources))]
    for start in range(0, len(sources), _OCCURRENCES_PER_BATCH):
        ngram_ids = id_by_hash.take(
            _hash_ngrams(sources[start : start + _OCCURRENCES_PER_BATCH], bits)
        )
        is_new = ngram_ids > 0
        is_new[..., 1:] &= ngram_ids[..., 1:] != ngram_ids[..., :-1]
        indices = np.flatnonzero(is_new)
        ngrams, rows = _deduplicate_pairs(
            ngram_ids.ravel()[indices], start + indices // ngram_ids[0].size
        )
        entries.append(ngrams << 32 | rows)
    entries = np.concatenate(entries, dtype="<i8")
    entries.sort()
    postings, ngrams = entries.view("<i4").reshape(-1, 2).T
    sizes = np.zeros(len(vocabulary) + 3, np.int32)
    np.add.at(sizes[1:], ngrams, np.int32(1))
    return id_by_hash[query_hashes], np.cumsum(sizes, dtype=np.int32), postings.copy()


def _select_rare_ngrams(
    queries: np.ndarray, counts: np.ndarray, max_count: int, *match_params
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's selected n-grams and whether they are sufficient for lossless pruning.

    `counts` holds the number of sources that contain each n-gram.
    """
    selected = np.zeros(counts.shape, bool)
    is_sufficient = np.zeros(len(queries), bool)
    threshold = 0
    while threshold < max_count:
        rows = np.flatnonzero(~is_sufficient)
        selected[rows] = _select_disjoint_ngrams(counts[rows] <= threshold)
        is_sufficient[rows] = _exceeds_edit_budget(
            selected[rows], queries[rows] > 0, *match_params
        )
        remaining = counts[~is_sufficient]
        threshold = max(
            min(3 * threshold, max_count - 1),
            np.where(remaining > threshold, remaining, max_count).min(
                initial=max_count
            ),
        )
    return selected, is_sufficient


def _select_disjoint_ngrams(is_rare: np.ndarray) -> np.ndarray:
    """Select all rare unigrams, plus as many non-overlapping rare bigrams as fit between them."""
    unigrams = is_rare[:, 0]
    eligible_bigrams = (
        is_rare[:, 1] & ~unigrams & np.pad(~unigrams[:, :-1], [(0, 0), (1, 0)])
    )
    positions = np.arange(eligible_bigrams.shape[1], dtype=np.int16)
    run_lengths = positions - np.maximum.accumulate(
        positions * ~eligible_bigrams, axis=1
    )
    return np.stack([unigrams, run_lengths & 1 > 0], axis=1)


def _find_possible_ends(is_missing: np.ndarray, seed_length: int) -> np.ndarray:
    """Return a mask of the positions where a passage could end.

    After its last seed, any edits must be followed by at least as many matching words.
    """
    is_seed_end = ~is_missing
    for shift in range(1, seed_length):
        is_seed_end[:, shift:] &= ~is_missing[:, :-shift]
    score_deltas = (
        is_seed_end * np.int32(is_missing.shape[1]) + 1 - is_missing * np.int32(2)
    )
    score = np.cumsum(score_deltas, axis=1, dtype=np.int32)
    return score == np.maximum.accumulate(score, axis=1)


def _exceeds_edit_budget(
    ngrams: np.ndarray,
    in_text: np.ndarray,
    margin: int,
    seed_length: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Check whether every passage around the seeds lacks the edit budget to destroy all its `ngrams`.

    An insertion in the source can destroy a bigram, and costs less because it lengthens the passage.
    """
    unigrams = ngrams[:, 0]
    bigram_costs = ngrams[:, 1] * np.float32(min_identity)
    budget_deltas = np.float32(1 - min_identity) - unigrams - bigram_costs
    end_budget = np.cumsum(budget_deltas, axis=1)
    start_budget = budget_deltas + bigram_costs - end_budget
    can_start = _find_possible_ends(unigrams[:, ::-1], seed_length)[:, ::-1]
    can_end = _find_possible_ends(unigrams, seed_length)
    can_start[:, 1 - margin - seed_length :] = can_end[
        :, : margin + seed_length - 1
    ] = False
    can_start[:, 0] = can_end[:, -1] = True
    start_budget[:, 0] += (1 - min_identity) * min_words
    end_budget[:, -1] += (1 - min_identity) * min_words
    start_budget -= ~(can_start & in_text) * _INFINITE_COST
    end_budget -= ~(can_end & in_text) * _INFINITE_COST
    shifted_end_budget = end_budget[:, min(min_words, margin + seed_length) - 1 :]
    best_budget = (
        np.maximum.accumulate(start_budget[:, : shifted_end_budget.shape[1]], axis=1)
        + shifted_end_budget
    )
    return best_budget.max(axis=1) < -1e-3
