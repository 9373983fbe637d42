"""Seed filtering prunes seeds that cannot belong to a passage, with no false negatives.

All texts are synthetic: numbered words, and copies of them with deliberate edits.
"""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.test_frequent_seeds import make_numbered_words, collect_passages
from tidelake.llm import seed_pairs, seeds, shared_runs
from tidelake.llm.repeated_passages import PassageRule
from tidelake.llm.words import WHITESPACE_TABLE, Words
from tidelake.session import checkpointed


@pytest.fixture
def excerpts(monkeypatch):
    """Count the excerpts shuffled for pairing, per document."""
    counts = Counter()
    original_tiles = seed_pairs._tiles

    def tiles_spy(*args):
        counts.update(
            row.doc_id for row in original_tiles(*args).select("doc_id").collect()
        )
        return original_tiles(*args)

    monkeypatch.setattr(seed_pairs, "_tiles", tiles_spy)
    return counts


def test_isolated_common_phrase_is_not_paired(spark, excerpts):
    phrase = make_numbered_words("phrase", 6)
    texts = [
        make_numbered_words(f"a{n}", 20) + phrase + make_numbered_words(f"b{n}", 28)
        for n in range(50)
    ]
    texts.append([word if n % 5 else "changed" for n, word in enumerate(texts[7], 1)])
    assert collect_passages(spark, texts) == {(50, 7, 0, 54)}
    assert set(excerpts) == {7, 50}


def test_repeated_word_yields_few_excerpts_and_matches_source_at_any_offset(
    spark, excerpts
):
    texts, expected = [], set()
    for n in range(seed_pairs.EXCERPT_SEEDS):
        repeated_run, suffix = [f"so{n}"] * 35, make_numbered_words(f"b{n}", 18)
        # The copy shares no 4-gram with its source outside the repeated-word run.
        edited_suffix = [
            word if i % 3 else f"changed{n}" for i, word in enumerate(suffix)
        ]
        edited_run = [
            word if i != 17 else f"broken{n}" for i, word in enumerate(repeated_run)
        ]
        texts += [
            repeated_run + make_numbered_words(f"c{n}", 20),
            make_numbered_words(f"d{n}", 15 - n) + repeated_run + suffix,
        ]
        texts.append(make_numbered_words(f"a{n}", n) + edited_run + edited_suffix)
        expected.add((3 * n + 2, 3 * n + 1, n, n + 53))
    actual = collect_passages(spark, texts)
    assert actual >= expected and {row[:2] for row in actual} == {
        row[:2] for row in expected
    }
    assert max(excerpts.values()) <= 3


@pytest.mark.parametrize(
    ("min_words", "percent"), [(50, 20), (50, 10), (30, 15), (20, 35), (9, 0)]
)
def test_intact_ngrams_have_enough_shared_neighbours_in_both_texts(min_words, percent):
    rng = Random(18)
    thresholds = (min_words, 1 - percent / 100)
    ngram_size = PassageRule(*thresholds).intact_words
    for _ in range(500):
        original = list(range(rng.randint(min_words, 3 * min_words)))
        edited, n_edits = list(original), len(original) * percent // 100
        evenly_spaced = [
            len(original) * n // (n_edits + 1) for n in range(1, n_edits + 1)
        ]
        for position in sorted(
            rng.choice([evenly_spaced, rng.sample(original, n_edits)]), reverse=True
        ):
            edited[position : position + 1] = rng.choice([[-1], [], [-1, position]])
        ngram_lists = [
            list(zip(*(text[n:] for n in range(ngram_size))))
            for text in (original, edited)
        ]
        for ngrams, other_ngrams in ngram_lists, ngram_lists[::-1]:
            is_intact = np.array([ngram in other_ngrams for ngram in ngrams])
            is_shared = is_intact | [rng.random() < 0.03 for _ in ngrams]
            keep_mask = shared_runs.has_enough_shared_neighbours(
                np.arange(len(ngrams)), is_shared, ngram_size, *thresholds
            )
            assert keep_mask[is_intact].all()


def test_repeated_seeds_map_to_first_occurrence_under_skew(spark, monkeypatch):
    monkeypatch.setattr(seeds, "BUCKET_SEEDS", 200)
    rng = Random(19)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(1000)]
    weights = [1 / rank for rank in range(1, len(hashes) + 1)]
    doc_ids = rng.sample(range(-50, 50), 60)
    seed_lists = [
        (doc_id, 8, rng.choices(hashes, weights, k=30), list(range(30)))
        for doc_id in doc_ids
    ]
    seed_lists += [seed_lists[0], (99, 8, [], [])]
    occurrences = [
        (seed, row[0], start) for row in seed_lists for start, seed in enumerate(row[2])
    ]
    first_locations = {
        seed: location for seed, *location in sorted(occurrences, reverse=True)
    }
    counts = Counter(seed for seed, *_ in occurrences)
    expected = sorted(
        (*row, 8, *first_locations[row[0]]) for row in occurrences if counts[row[0]] > 1
    )
    origins_df = seeds.find_seed_origins(
        spark.createDataFrame(seed_lists, seeds._SEED_LISTS_SCHEMA), checkpointed
    )
    assert sorted(map(tuple, origins_df.collect())) == expected


def test_fingerprints_match_iff_words_are_equal():
    rng = Random(20)
    fragments = ["a", "b", "\0", "é", "abcdefgh", "ijklmnop"]
    words = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(5000)]
    texts = pa.array([" ".join(words[:2000]), None, "\n".join(words[2000:])])
    fingerprints = Words.of(texts, WHITESPACE_TABLE).fingerprints.astype("<u4").tolist()
    assert (
        len(set(words))
        == len(set(fingerprints))
        == len(set(zip(words, fingerprints, strict=True)))
    )
