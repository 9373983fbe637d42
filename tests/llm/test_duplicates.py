"""Test near-duplicate and repeated-passage detection against brute-force references."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    words,
)
from tidelake.llm import chaining, seed_pairs
from tidelake.llm.chaining import Match
from tidelake.llm.minhash import MinHash, ShingleSets
from tidelake.llm.near_duplicates import find_near_duplicates
from tidelake.llm.repeated_passages import find_repeated_passages, remove_passages
from tidelake.llm.seeds import find_minimizers
from tidelake.operators.joins import BROADCAST_BYTES_SETTING


def generate_near_duplicate_clusters(rng):
    """Generate chains and dense clusters of texts with similarities around the threshold."""

    def mutate(original, count):
        positions = set(rng.sample(range(len(original)), count))
        return [
            f"new{rng.random()}" if n in positions else word
            for n, word in enumerate(original)
        ]

    base = words(rng, 100)
    chain = [words(rng, 100)]
    boundary = list(map(str, range(13)))
    for _ in range(15):
        chain.append(mutate(chain[-1], rng.choice([1, 2, 2, 3])))
    texts = [mutate(base, rng.randrange(4)) for _ in range(70)] + chain
    texts += [
        boundary,
        boundary[:11],
        boundary[4:],
        ["A", "b"],
        ["a\tB"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    texts += [base[:40] + words(rng, 30) for _ in range(20)]
    return dict(zip(rng.sample(range(-50, 10**12), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "blocks", [{}, {"block_signatures": 8, "block_shingles": 2000}], ids=str
)
def test_components_match_brute_force_across_block_sizes(spark, configure, blocks):
    if blocks:
        configure({BROADCAST_BYTES_SETTING: "0"})
    texts = generate_near_duplicate_clusters(Random(10))
    actual_df = find_near_duplicates(
        create_documents_df(spark, texts), MinHash(shingle_words=4), **blocks
    )
    expected = brute_force.expected_near_duplicates(texts, 4)
    assert (
        collect_by_doc_id(actual_df, "n_shingles", "component_id", "kept") == expected
    )


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash = MinHash(shingle_words=1)

    def count_retained_pairs(overlap):
        shift = (100 - overlap) // 2
        spans = [
            (100 * n + side * shift, overlap + shift)
            for n in range(1000)
            for side in (0, 1)
        ]
        texts = [
            " ".join(map(str, range(start, start + size))) for start, size in spans
        ]
        signatures = minhash.signatures(ShingleSets.of(pa.array(texts), 1))
        agreement = signatures[::2] == signatures[1::2]
        assert agreement.mean() == pytest.approx(overlap / 100, abs=0.01)
        assert (
            agreement.mean(axis=1).std() < 1.15 * agreement.std() / minhash.hashes**0.5
        )
        pairs = np.arange(len(texts)).reshape(-1, 2)
        return sum(
            len(minhash.survivors(signatures, pair[0], pair[1:])) for pair in pairs
        )

    assert (count_retained_pairs(80), count_retained_pairs(50)) == (1000, 0)
    assert (1 - 0.8**minhash.band_hashes) ** minhash.bands <= minhash.miss_probability


def test_every_window_contains_minimizer_with_tied_hashes():
    rng = np.random.default_rng(11)
    sizes = np.array([300, 3, 0, 300, 7])
    window_size = 7
    hashes = rng.integers(0, 4, sizes.sum()).astype(np.uint64) << np.uint64(40)
    is_minimizer = np.isin(
        np.arange(len(hashes)), find_minimizers(hashes, sizes, window_size)
    )
    for offset, size in zip(sizes.cumsum() - sizes, sizes):
        for start in range(offset, offset + size - window_size + 1):
            window = slice(start, start + window_size)
            assert hashes[window].min() in hashes[window][is_minimizer[window]]


def test_fenwick_chain_scores_match_brute_force():
    rng = Random(12)
    spans = [(*rng.choices(range(900), k=2), rng.randint(1, 9)) for _ in range(200)]
    runs = sorted(Match(x, x + size, y, y + size) for x, y, size in spans)
    expected = []
    for run in runs:
        predecessor_scores = [
            score
            - chaining.GAP_COST
            * (run.start - prev.end + run.source_start - prev.source_end)
            for prev, score in zip(runs, expected)
            if prev.end <= run.start and prev.source_end <= run.source_start
        ]
        expected.append(run.length + max([0, *predecessor_scores]))
    assert chaining.chain_scores(runs)[0] == pytest.approx(expected)


def test_edit_distance_matches_brute_force():
    rng = Random(13)
    for _ in range(2000):
        left, right = (rng.choices("abc", k=rng.randrange(10)) for _ in range(2))
        assert chaining.edit_distance(left, right) == brute_force.edit_distance(
            left, right
        )


@pytest.fixture(scope="module")
def passage_corpus(spark):
    rng = Random(14)

    def add_filler(*passages):
        parts = [[*words(rng, 30, "south"), *passage] for passage in [*passages, []]]
        return [word for part in parts for word in part]

    long, short, medium, fragmented = (words(rng, size) for size in (300, 45, 70, 52))
    cases = {
        "source": add_filler(long, short, medium),
        "first half": add_filler(fragmented[:49]),
        "second half": add_filler(fragmented[3:]),
        "whole": add_filler(fragmented),
        "whole again": add_filler(fragmented),
        "fuzzy": add_filler(apply_random_edits(rng, long, 12)),
        "too short": add_filler(short),
        "reordered": add_filler(medium, [word.upper() for word in long]),
        "clean": add_filler(),
        "repeats itself": add_filler(*[words(rng, 80)] * 2),
    }
    cases |= {f"stutter {size}": add_filler(["so"] * size) for size in (30, 60, 400)}
    cases |= {
        f"excerpt {n}": add_filler(long[rng.randrange(250) :][: 40 + n])
        for n in range(30)
    }
    texts = dict(enumerate(map(" ".join, cases.values())))
    docs = create_documents_df(spark, texts)
    rows_by_id = collect_by_doc_id(remove_passages(docs, find_repeated_passages(docs)))
    return texts, rows_by_id, {name: rows_by_id[n] for n, name in enumerate(cases)}


def test_removes_all_exact_repeats_and_preserves_words_outside_passages(passage_corpus):
    texts, rows_by_id, _ = passage_corpus
    for doc_id, repeated in brute_force.find_duplicate_word_positions(texts).items():
        row = rows_by_id[doc_id]
        removed = {
            n for p in row["passages"] for n in range(p["first_word"], p["end_word"])
        }
        assert repeated <= removed and row["n_removed_words"] == len(removed)
        indexed_words = enumerate(texts[doc_id].split())
        assert row["text"].split() == [
            word for n, word in indexed_words if n not in removed
        ]


def test_passages_meet_min_length_and_reported_identity(passage_corpus):
    texts, rows_by_id, _ = passage_corpus
    for doc_id, row in rows_by_id.items():
        for passage in row["passages"]:
            query = texts[doc_id][passage["start"] : passage["end"]].lower().split()
            source = texts[passage["source_doc_id"]].lower().split()
            source = source[passage["source_first_word"] : passage["source_end_word"]]
            identity = 1 - brute_force.edit_distance(query, source) / max(
                len(query), len(source)
            )
            assert len(query) >= 50 and passage["source_doc_id"] < doc_id
            assert identity >= passage["identity"] >= 0.8


def test_detects_fuzzy_and_reordered_copies_and_ignores_clean_texts(passage_corpus):
    *_, cases = passage_corpus
    (fuzzy,) = cases["fuzzy"]["passages"]
    assert cases["fuzzy"]["n_removed_words"] > 290 and 0.95 < fuzzy["identity"] < 0.97
    assert cases["reordered"]["n_removed_words"] == 370
    assert (cases["source"]["has_repeat"], cases["source"]["passages"]) == (True, [])
    assert not any(
        cases[name]["has_repeat"] for name in ("clean", "too short", "repeats itself")
    )


def test_fully_removes_copies_down_to_min_length_and_identity(spark):
    # Synthetic data: sequences of numbered words, and copies with evenly spaced edits.
    texts, expected = [], {}
    for size, edit_pct, edit_type in product(
        (50, 60, 75, 100), (5, 10, 13, 20), range(3)
    ):
        source = [f"w{len(texts)}x{n}" for n in range(size)]
        copy, n_edits = list(source), size * edit_pct // 100
        for pos in (size * n // (n_edits + 1) for n in range(n_edits, 0, -1)):
            if edit_type == 0:
                copy[pos] = "changed"
            elif edit_type == 1:
                del source[pos]
            else:
                source.insert(pos, "dropped")
        texts += [" ".join(source), " ".join(["before", *copy, "after"])]
        expected |= {len(texts) - 2: 0, len(texts) - 1: size}
    docs = create_documents_df(spark, texts)
    actual = collect_by_doc_id(remove_passages(docs, find_repeated_passages(docs)))
    assert {
        doc_id: row["n_removed_words"] for doc_id, row in actual.items()
    } == expected


def test_fuzzy_copy_matches_source_despite_earlier_fragments(spark, monkeypatch):
    monkeypatch.setattr("tidelake.llm.seed_pairs.TILE_USES", 2)
    # Synthetic data: sequences of numbered words, their fragments, and copies with substitutions.
    texts, expected = [], set()
    for step in (5, 8, 27):
        source = [f"w{step}x{n}" for n in range(52)]
        for fragment in [source[:30], source[22:]] * 4:
            texts.append(
                [
                    f"own{len(texts)}",
                    *fragment,
                    *(f"{len(texts)}y{n}" for n in range(30)),
                ]
            )
        texts += [
            source,
            [word if n % step else "changed" for n, word in enumerate(source, 1)],
        ]
        expected.add((len(texts) - 1, len(texts) - 2, 0, 52))
    passages_df = find_repeated_passages(
        create_documents_df(spark, list(map(" ".join, texts)))
    )
    spans_df = passages_df.select("doc_id", "source_doc_id", "first_word", "end_word")
    assert set(map(tuple, spans_df.collect())) == expected


def test_seed_pair_overlap_filter_retains_every_passage():
    rng = Random(15)
    width = seed_pairs.SIDE_WORDS + chaining.max_allowed_edits(50, 0.8)

    def get_contexts(text, starts):
        padded = np.pad(np.array(text, np.uint8), width)
        before = [padded[start : start + width][::-1] for start in starts]
        return np.array(before), np.array(
            [padded[start + width + 4 :][:width] for start in starts]
        )

    for _ in range(300):
        query = rng.choices(range(1, 256), k=rng.randint(50, 160))
        source, gap = list(query), rng.randint(0, len(query) // 5)
        positions = [len(query) // 2] * gap + rng.sample(
            range(len(query)), len(query) // 5 - gap
        )
        for pos in sorted(positions, reverse=True):
            source[pos : pos + 1] = rng.choice([[0], [], [0, *source[pos : pos + 1]]])
        seeds = {tuple(source[n : n + 4]): n for n in range(len(source) - 3)}
        starts = [n for n in range(len(query) - 3) if tuple(query[n : n + 4]) in seeds]
        src_starts, pairs = [seeds[tuple(query[n : n + 4])] for n in starts], np.arange(
            len(starts)
        )
        contexts = zip(get_contexts(query, starts), get_contexts(source, src_starts))
        unmatched_bits = [
            seed_pairs._unmatched(*side, pairs, pairs) for side in contexts
        ]
        assert seed_pairs._passes_overlap_filter(*unmatched_bits, 4, 50, 0.8).any()
