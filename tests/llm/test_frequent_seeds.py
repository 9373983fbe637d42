"""Frequent lines and repeated words make few pairs, and hide no passage.

All texts are made up for the tests: numbered words, and copies of them with deliberate edits.
"""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df
from tidelake.llm import chaining, rare_pieces, seed_pairs
from tidelake.llm.chaining import Match
from tidelake.llm.repeated_passages import find_repeated_passages
from tidelake.session import checkpointed

SMALL_LIMIT_OVERRIDES = {
    "shared_runs.BUCKET_TEXT_BYTES": 2**16,
    "shared_runs.HELD_USES": 100,
    "shared_runs.FREQUENT_USES": 3,
    "seed_pairs.TILE_USES": 150,
}


def make_numbered_words(name, count):
    return [f"{name}x{n}" for n in range(count)]


def collect_passages(spark, texts):
    found = find_repeated_passages(
        create_documents_df(spark, list(map(" ".join, texts))).repartition(4)
    )
    places = found.select("doc_id", "source_doc_id", "first_word", "end_word")
    return set(map(tuple, places.collect()))


@pytest.fixture
def compared(spark, monkeypatch):
    """How many times the words on one side of two seeds were compared."""
    count = spark.sparkContext.accumulator(0)
    unmatched = seed_pairs._unmatched

    def counting(own, other, askers, sources):
        count.add(len(askers))
        return unmatched(own, other, askers, sources)

    monkeypatch.setattr(seed_pairs, "_unmatched", counting)
    return count


@pytest.mark.parametrize(
    "sizes", [{}, SMALL_LIMIT_OVERRIDES], ids=["whole", "in parts"]
)
def test_a_frequent_line_pairs_only_texts_that_share_more(
    spark, monkeypatch, compared, sizes
):
    for name, size in sizes.items():
        monkeypatch.setattr(f"tidelake.llm.{name}", size)
    line = make_numbered_words("line", 20)
    texts = [
        make_numbered_words(f"a{n}", 30) + line + make_numbered_words(f"b{n}", 30)
        for n in range(400)
    ]
    # These copies keep no four words in a row but those of the line.
    texts[300][50:] = [
        word if n % 3 else "changed" for n, word in enumerate(texts[200][50:])
    ]
    texts[350][:30] = [
        word if n % 3 else "other" for n, word in enumerate(texts[100][:30], 1)
    ]
    assert collect_passages(spark, texts) == {(300, 200, 30, 80), (350, 100, 0, 50)}
    assert 0 < compared.value < 10 * len(texts)


def test_a_word_repeated_too_few_times_for_a_passage_pairs_few_texts(spark, compared):
    texts = [
        make_numbered_words(f"a{n}", 100)
        + ["so"] * (40 + n % 10)
        + make_numbered_words(f"b{n}", 100)
        for n in range(20)
    ]
    assert collect_passages(spark, texts) == set()
    assert compared.value < 200 * len(texts)


def test_waves_share_out_a_frequent_line_and_leave_only_results_on_disk(
    spark, monkeypatch
):
    for name, size in {"TILE_USES": 50, "LEAST_WAVE_BYTES": 1}.items():
        monkeypatch.setattr(seed_pairs, name, size)
    shuffled, tiles = [], seed_pairs._tiles

    def counting(*arguments):
        shuffled.append(tiles(*arguments).count())
        return tiles(*arguments)

    monkeypatch.setattr(seed_pairs, "_tiles", counting)
    line = make_numbered_words("line", 20)
    texts = [
        make_numbered_words(f"a{n}", 30) + line + make_numbered_words(f"b{n}", 30)
        for n in range(250)
    ]
    texts[240][50:] = [
        word if n % 3 else "changed" for n, word in enumerate(texts[120][50:])
    ]
    unrelated = checkpointed(spark.range(3))
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(folder.glob("rdd-*/part-*"))
    assert collect_passages(spark, texts) == {(240, 120, 30, 80)}
    assert max(shuffled) < sum(shuffled) / 2
    left = set(folder.glob("rdd-*/part-*")) - before
    assert 0 < sum(file.stat().st_size for file in left) < 20_000
    assert unrelated.count() == 3


def generate_fuzzy_pairs(random, count):
    """Two lists of word codes with a fuzzy copy near the least identity, and a seed they share."""
    while count:
        codes = range(1, random.choice([4, 30, 60_000]))
        shared = random.choices(codes, k=random.randint(45, 75))
        copy, size = list(shared), len(shared)
        edits = size // 5 + random.randint(-2, 2)
        gap = random.randint(0, edits)
        places = [random.randrange(size)] * gap + random.sample(
            range(size), edits - gap
        )
        for place in sorted(places, reverse=True):
            new = random.choice(codes)
            copy[place : place + 1] = random.choice(
                [[new], [], [new, *copy[place : place + 1]]]
            )
        own, source = (
            random.choices(codes, k=random.randrange(120))
            + part
            + random.choices(codes, k=ending)
            for part, ending in zip((shared, copy), random.choices([0, 120], k=2))
        )
        seeds = {tuple(source[n : n + 4]): n for n in range(len(source) - 3)}
        if starts := [n for n in range(len(own) - 3) if tuple(own[n : n + 4]) in seeds]:
            start, count = random.choice(starts), count - 1
            yield own, source, start, seeds[tuple(own[start : start + 4])]


def test_the_finer_bounds_let_through_every_seed_that_aligns():
    random = Random(16)
    sight = seed_pairs.CONTEXT_WORDS
    seeds = seed_pairs.EXCERPT_SEEDS
    reach = sight + rare_pieces.max_inserted_words(sight + seeds, 50, 0.8)
    aligned = 0
    dropped = 0

    def excerpt(text, start, side, span):
        return np.pad(np.array(text, np.uint16), 200)[200 + start - side :][
            : span + 2 * side
        ]

    def sides(text, start, side):
        codes = excerpt(text, start, side, 4)
        return np.array([codes[:side][::-1], codes[-side:]])

    for own, source, start, theirs in generate_fuzzy_pairs(random, 600):
        is_close = seed_pairs._passes_edit_distance_filter(
            sides(own, start, sight), sides(source, theirs, reach), 4, 50, 0.8
        )
        dropped += not is_close[0]
        if chaining.align(
            [Match(start, start + 1, theirs, theirs + 1)], own, source, 50, 0.8
        ):
            number = random.randrange(seeds)
            aligned = aligned + 1
            asker = excerpt(own, start - number, sight, seeds + 3)
            server = excerpt(source, theirs - number, reach, seeds + 3)
            ((_, partners),) = rare_pieces.find_ngram_candidates(
                asker[None], np.array([0 * server, server]), sight, 4, 50, 0.8
            )
            assert is_close[0] and 1 in partners
    assert aligned > 100 and dropped > 100


def test_giving_up_an_extension_early_changes_no_alignment(monkeypatch):
    def alignments():
        return [
            chaining.align(
                [Match(start, start + 1, theirs, theirs + 1)], own, source, 50, 0.8
            )
            for own, source, start, theirs in generate_fuzzy_pairs(Random(17), 500)
        ]

    quick = alignments()
    monkeypatch.setattr(
        chaining, "_most_crossed", lambda one, other: len(one) + len(other)
    )
    assert quick == alignments()
