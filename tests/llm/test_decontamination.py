"""Test positional index phrase and proximity search against a brute-force reference."""

from random import Random

from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, create_documents_df
from tests.rows import read_rows
from tidelake.llm import queries
from tidelake.llm.decontamination import contamination
from tidelake.llm.positional_index import build_index, open_index, search
from tidelake.session import create_small_df

ITEM_SCHEMA = "item_id long, text string"


def test_hits_match_brute_force_across_many_small_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tidelake.llm.positional_index.CANDIDATES_AT_ONCE", 500)
    rng = Random(15)

    def make_text(word_limit):
        return "".join(
            rng.choices(["a ", "A,", "b_", "b\n", "É "], k=rng.randrange(word_limit))
        )

    texts = dict(enumerate(make_text(200) for _ in range(150)))
    items = [(item_id, make_text(30) + "a b a b a b") for item_id in range(25)]
    items += [(100, "É É É"), (101, "é")]
    index = build_index(
        create_documents_df(spark, texts), str(tmp_path / "index"), segment_bytes=1000
    )
    actual = collect_by_doc_id(
        contamination(index, create_small_df(spark, items, ITEM_SCHEMA))
    )
    assert index.count() > 20
    for doc_id, expected in brute_force.expected_contamination(texts, items).items():
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"]) == (
            expected["n_words"],
            expected["n_hit"],
        )
        assert brute_force.sha256(row["item_ids"]) == expected["items_sha256"]


def test_proximity_enforces_order_distance_and_same_document_across_block_sizes(
    spark, tmp_path
):
    texts = [
        "x one two three",
        "one x two x three",
        "one x x x two three",
        "two one three",
    ]
    texts += ["one", "two three"]
    build_index(create_documents_df(spark, texts).coalesce(1), str(tmp_path / "index"))
    items = create_small_df(
        spark, [(7, "One, two, three!"), (8, "x x x"), (9, "four")], ITEM_SCHEMA
    )
    for block_bytes in (10, 1000):
        hits_df = search(
            open_index(spark, str(tmp_path / "index")), items, 10, 2, block_bytes
        )
        assert collect_sorted_rows(hits_df.drop("segment", "slot")) == [
            (0, "7", 1, 4, 0),
            (1, "7", 0, 5, 2),
            (2, "8", 1, 4, 0),
        ]


def test_sample_corpus_contamination_matches_brute_force(spark, sample_extract):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_extract, "documents")
    }
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_extract, "benchmark")
    ]
    expected = brute_force.expected_contamination(texts, items)
    assert any(row["contaminated"] for row in expected.values())
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, sample_extract), *expected[0]
        )
        == expected
    )
