"""Every query and stage on nulls, empty and long texts, duplicates, name collisions and no rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from corpus_pipeline import STAGES
from tests.llm import brute_force
from tests.llm.corpora import create_edge_case_documents, make_edge_case_rows
from tidelake.llm import queries
from tidelake.session import create_small_df

QUERIES = [
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.deduplicated_passages,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.packed_sequences,
    queries.secret_spans,
    queries.quality_rule_verdicts,
]
NAMES = [*(query.__name__ for query in QUERIES), *dict(STAGES)]
TEXTS = {doc_id: text for doc_id, text, *_ in make_edge_case_rows()}
ALL_IDS = Counter(doc_id for doc_id, *_ in make_edge_case_rows())
EMPTY_DOC_IDS = (0, 1, 2)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries and stages concurrently and return a lookup function for their rows."""

    def write_tables(max_rows):
        folder = str(tmp_path_factory.mktemp("corpus"))
        labels = [
            (0, 1, 1),
            (1, None, None),
            (None, 1, 0),
            *[(n, 1, 0) for n in [8, *range(5, 16)]],
        ]
        items = [(1, None), (2, ""), (3, TEXTS[9]), (3, TEXTS[9]), (None, TEXTS[10])]
        tables = {
            "documents": create_edge_case_documents(spark),
            "labels": create_small_df(
                spark, labels, "doc_id long, quality int, toxic int"
            ),
            "benchmark": create_small_df(spark, items, "item_id long, text string"),
        }
        for name, df in tables.items():
            df.limit(max_rows).write.parquet(f"{folder}/{name}.parquet")
        return folder

    def run_stage(stage, spark, folder):
        return stage(spark, queries.read_table(spark, folder), folder)

    jobs = dict(
        zip(NAMES, [*QUERIES, *(partial(run_stage, stage) for _, stage in STAGES)])
    )
    folders = {"odd": write_tables(100), "empty": write_tables(0)}
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, dataset): pool.submit(
                lambda job, path: job(spark, path).collect(), job, folder
            )
            for name, job in jobs.items()
            for dataset, folder in folders.items()
        }
    return lambda name, dataset="odd": futures[name, dataset].result()


def column(rows, name):
    return {row.doc_id: row[name] for row in rows}


@pytest.mark.parametrize("name", NAMES)
def test_empty_input_returns_no_rows(results, name):
    assert results(name, "empty") == []


@pytest.mark.parametrize("name", [*NAMES[:10], "secret_scan", "packing"])
def test_returns_one_result_per_input_row(results, name):
    rows = [row for row in results(name) if "pack" not in name or row.start == 0]
    assert Counter(row.doc_id for row in rows) == ALL_IDS


@pytest.mark.parametrize(
    "name", ["toxicity_scores", "quality_scores", "document_languages"]
)
def test_scores_are_in_range_and_zero_for_empty_documents(results, name):
    scores = column(results(name), "score")
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[doc_id] for doc_id in EMPTY_DOC_IDS] == [0, 0, 0]


def test_language_is_undetermined_for_text_without_letters(results):
    predictions = column(results("document_languages"), "lang_pred")
    assert predictions == {
        doc_id: "und" if doc_id in range(5) else "north" for doc_id in TEXTS
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "secret_spans",
            partial(brute_force.span_report, rules=brute_force.SECRET_RULES),
        ),
        (
            "personal_data_spans",
            lambda _: brute_force.span_report("", brute_force.PII_RULES),
        ),
        ("quality_rule_verdicts", brute_force.text_statistics),
    ],
)
def test_counts_match_brute_force(results, name, expected):
    for row in results(name):
        assert expected(TEXTS[row.doc_id]).items() <= row.asDict().items()


def test_small_corpus_falls_back_to_base_rules(results):
    for row in results("quality_rule_verdicts"):
        assert (row.kept, row.distance) == (not row.base_failed, None)


def test_deduplication_keeps_lowest_doc_id(results):
    assert {row.doc_id for row in results("near_duplicate_groups") if not row.kept} == {
        7
    }
    deduplicated = column(results("deduplicated_passages"), "text")
    assert deduplicated == {doc_id: text or "" for doc_id, text in TEXTS.items()} | {
        7: ""
    }


def test_duplicate_benchmark_items_count_once_and_null_id_items_still_match(results):
    contaminated = [
        row for row in results("benchmark_contamination") if row.contaminated
    ]
    assert column(contaminated, "n_items") == {9: 1, 10: 0}
    assert column(contaminated, "n_hit") == column(contaminated, "n_words")


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("minhash_near_dedup", [7, 8, 8]), ("benchmark_decontamination", [9, 10])],
)
def test_filter_drops_only_expected_rows_and_preserves_columns(
    spark, results, name, dropped
):
    assert ALL_IDS - Counter(row.doc_id for row in results(name)) == Counter(dropped)
    assert set(results(name)) <= set(create_edge_case_documents(spark).collect())


def test_quality_stage_drops_empty_documents_and_keeps_trusted_ones(spark, results):
    id_counts = Counter(row.doc_id for row in results("quality_classifier"))
    assert [id_counts[doc_id] for doc_id in (*EMPTY_DOC_IDS, 6, 7, 8, 9)] == [
        0,
        0,
        0,
        1,
        1,
        3,
        1,
    ]
    assert set(results("quality_classifier")) <= set(
        create_edge_case_documents(spark).collect()
    )


def test_redaction_changes_only_documents_with_secrets(spark, results):
    (changed,) = set(results("secret_scan")) - set(
        create_edge_case_documents(spark).collect()
    )
    assert (changed.doc_id, changed.text, changed.n_chars) == (4, "[REDACTED]", 10)
    assert changed.spans == changed.rules == "clash"
