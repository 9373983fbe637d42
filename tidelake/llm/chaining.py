"""Seed-chain-extend alignment of the passages that two texts share.

Positions are zero-based word offsets with exclusive ends. Chaining follows Abouelhoda and
Ohlebusch, "Chaining Algorithms for Multiple Genome Comparison" (2005). Alignment advances the
furthest-reaching point of each diagonal one edit at a time, as in Ukkonen, "Algorithms for
Approximate String Matching" (1985).
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, count, product, zip_longest
from operator import ne
from typing import NamedTuple

# Chain score penalty per word between two runs, in either text. A matched word scores 1.
GAP_COST = 0.05
MAX_GAP_WORDS = 64

# Words trimmed from the end of each run. Runs next to an insertion may overlap by chance, which
# would prevent chaining them. Alignment recovers the trimmed words.
OVERLAP_WORDS = 3

# A chain is split at a gap whose edits exceed the allowance for its length by more than this.
MAX_EXCESS_EDITS = 8


class Match(NamedTuple):
    """A document span aligned to a source with `edits` insertions, deletions or substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def length(self) -> int:
        return max(self.end - self.start, self.source_end - self.source_start)

    @property
    def identity(self) -> float:
        return 1 - self.edits / self.length

    def moved(self, offset: int, source_offset: int) -> Match:
        start, end, source_start, source_end, edits = self
        return Match(
            start + offset,
            end + offset,
            source_start + source_offset,
            source_end + source_offset,
            edits,
        )


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, least: tuple):
        self._tree = [least] * (size + 1)

    def offer(self, slot: int, entry: tuple) -> None:
        node = slot + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], entry)
            node += node & -node

    def best_of_first(self, prefix_len: int) -> tuple:
        best = self._tree[0]
        while prefix_len:
            best = max(best, self._tree[prefix_len])
            prefix_len &= prefix_len - 1
        return best


def merge_seeds_into_runs(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge adjacent or overlapping seeds, given as sorted (source shift, start, length) tuples."""
    runs = []
    for shift, start, length in seeds:
        if runs and runs[-1][0] == shift and start <= runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], start + length)
        else:
            runs.append([shift, start, start + length])
    trimmed = (
        (shift, start, max(end - OVERLAP_WORDS, start + 1))
        for shift, start, end in runs
    )
    return sorted(
        Match(start, end, start + shift, end + shift) for shift, start, end in trimmed
    )


def chain_scores(runs: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each of the sorted `runs`, and its predecessor or -1.

    The gap cost decomposes into one term per run. The best predecessor is therefore a simple
    maximum over the runs that have ended in both texts: a sweep line enforces this in the document,
    and a Fenwick tree over end positions enforces it in the source.
    """
    source_ends = sorted(run.source_end for run in runs)
    pending = sorted(range(len(runs)), key=lambda index: runs[index].end, reverse=True)
    tree = MaxFenwickTree(len(runs), (-math.inf, -1))
    scores, predecessors = [], []
    for run in runs:
        while runs[pending[-1]].end <= run.start:
            index = pending.pop()
            prev_run = runs[index]
            adjusted_score = scores[index] + GAP_COST * (
                prev_run.end + prev_run.source_end
            )
            tree.offer(
                bisect_left(source_ends, prev_run.source_end), (adjusted_score, index)
            )
        adjusted_score, best_index = tree.best_of_first(
            bisect_right(source_ends, run.source_start)
        )
        prefix_score = adjusted_score - GAP_COST * (run.start + run.source_start)
        scores.append(run.length + max(prefix_score, 0))
        predecessors.append(best_index if prefix_score > 0 else -1)
    return scores, predecessors


def build_chains(runs: Sequence[Match]) -> Iterator[list[Match]]:
    """Group sorted `runs` into collinear chains, highest score first, splitting at large gaps."""
    if len(runs) == 1:
        yield list(runs)
        return
    scores, predecessors = chain_scores(runs)
    unassigned = set(range(len(runs)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            if chain and _gap_between(runs[index], chain[-1]).length > MAX_GAP_WORDS:
                break
            unassigned.remove(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    chain: Sequence[Match],
    words: list,
    source: list,
    min_words: int,
    min_identity: float,
) -> list[Match]:
    """Align `chain` into passages, splitting at gaps with too many edits and extending the ends.

    Runs come from hashes, so each is first verified against the actual words. Chaining may choose
    the wrong path, so any run not covered by a passage is also extended on its own.
    """

    def is_exact_match(run: Match) -> bool:
        span = words[run.start : run.end]
        return (
            len(span) == run.length
            and span == source[run.source_start : run.source_end]
        )

    runs = list(filter(is_exact_match, chain))
    passages = runs[:1]
    for run in runs[1:]:
        last = passages[-1]
        gap = _gap_between(passages[-1], run)
        edits = edit_distance(
            words[gap.start : gap.end], source[gap.source_start : gap.source_end]
        )
        merged = last._replace(
            end=run.end, source_end=run.source_end, edits=last.edits + edits
        )
        within_edit_limit = edits <= (1 - min_identity) * gap.length + MAX_EXCESS_EDITS
        if within_edit_limit and merged.identity >= min_identity:
            passages[-1] = merged
        else:
            passages.append(run)
    alignments = []
    for anchor in dict.fromkeys([*passages, *runs]):
        end = find_next_mismatch(anchor, words, source)
        if not any(
            other.start <= anchor.start and end <= other.end for other in alignments
        ):
            if passage := _extend_match(anchor, words, source, min_words, min_identity):
                alignments.append(passage)
    return alignments


def find_next_mismatch(match: Match, words: Sequence, source: Sequence) -> int:
    """Return the first index in `words` after `match` where the texts differ or either one ends."""
    one = words[match.end :]
    other = source[match.source_end :]
    return match.end + next(
        compress(count(), map(ne, one, other)), min(len(one), len(other))
    )


def max_allowed_edits(min_words: int, min_identity: float) -> int:
    """Return the edit limit for passages under twice `min_words`. Longer passages contain one."""
    return math.floor((2 * min_words - 1) * (1 - min_identity) / min_identity + 1e-9)


def edit_distance(one: list, other: list) -> int:
    """Return the Levenshtein distance between `one` and `other`."""
    target_diagonal = len(other) - len(one)
    return next(
        n
        for n, wavefront in enumerate(_iter_wavefronts(one, other))
        if wavefront.get(target_diagonal) == len(one)
    )


def _gap_between(earlier: Match, later: Match) -> Match:
    return Match(earlier.end, later.start, earlier.source_end, later.source_start)


def _extend_match(
    match: Match, words: list, source: list, min_words: int, min_identity: float
) -> Match | None:
    """Return the top-scoring extension of `match` that meets both thresholds, or None."""
    lookahead_edits = max_allowed_edits(min_words, min_identity)
    before = words[: match.start][::-1], source[: match.source_start][::-1]
    after = words[match.end :], source[match.source_end :]
    candidates = (
        Match(
            match.start - left.end,
            match.end + right.end,
            match.source_start - left.source_end,
            match.source_end + right.source_end,
            match.edits + left.edits + right.edits,
        )
        for left, right in product(
            _find_prefix_alignments(*before, lookahead_edits),
            _find_prefix_alignments(*after, lookahead_edits),
        )
    )
    passages = (
        m
        for m in candidates
        if m.end - m.start >= min_words and m.identity >= min_identity
    )
    return max(passages, key=lambda m: (m.length - 2 * m.edits, -m.edits), default=None)


def _find_prefix_alignments(
    one: list, other: list, lookahead_edits: int
) -> list[Match]:
    """Find prefix alignments of two texts, accepting edits if as many matching words follow."""
    alignments, best_score = [], 0
    for edits, wavefront in enumerate(_iter_wavefronts(one, other)):
        min_len = best_score + 2 * edits
        ends = [
            (end, end + diagonal)
            for diagonal, end in wavefront.items()
            if end >= min_len or end + diagonal >= min_len
        ]
        max_other_end = -1
        for end, other_end in sorted(ends, reverse=True):
            if other_end > max_other_end:
                alignments.append(Match(0, end, 0, other_end, edits))
                best_score = max(best_score, alignments[-1].length - 2 * edits)
                max_other_end = other_end
        if not edits:
            max_edits = _most_crossed(one[best_score:], other[best_score:])
        if edits >= min(
            alignments[-1].edits + lookahead_edits, max_edits
        ) or min_len >= max(len(one), len(other)):
            return alignments


def _most_crossed(one: list, other: list) -> int:
    """Return an upper bound on the edits in a prefix alignment with at least as many matches.

    Words common to both texts bound the prefix length. Within it, each occurrence matches only once.
    """
    if not one or not other:
        return 0
    shared = enumerate(compress(count(1), map(set(other).__contains__, one)), 1)
    max_len = 2 * max(
        [n_matches for n_matches, size in shared if 2 * n_matches >= size], default=0
    )
    count_diff, n_matches, max_edits = defaultdict(int), 0, 0
    for size, (word, other_word) in enumerate(
        zip_longest(one[:max_len], other[:max_len]), 1
    ):
        n_matches += count_diff[word] < 0
        count_diff[word] += 1
        n_matches += count_diff[other_word] > 0
        count_diff[other_word] -= 1
        if 2 * n_matches >= size:
            max_edits = size // 2
    return max_edits


def _iter_wavefronts(one: list, other: list) -> Iterator[dict[int, int]]:
    """Yield the furthest position in `one` reached on each diagonal after 0, 1, 2, ... edits."""
    size = len(one)
    other_size = len(other)
    wavefront = {0: -1}
    for edits in count():
        get_previous, wavefront = wavefront.get, {}
        min_diagonal = max(-edits, -size)
        same_pos = get_previous(min_diagonal - 1, -2)
        upper_pos = get_previous(min_diagonal, -2)
        for diagonal in range(min_diagonal, min(edits, other_size) + 1):
            pos = same_pos
            same_pos = upper_pos
            upper_pos = get_previous(diagonal + 1, -2)
            if pos <= same_pos:
                pos = same_pos + 1
            if pos <= upper_pos:
                pos = upper_pos + 1
            limit = size if size < other_size - diagonal else other_size - diagonal
            while pos < limit and one[pos] == other[pos + diagonal]:
                pos += 1
            wavefront[diagonal] = pos if pos < limit else limit
        yield wavefront
