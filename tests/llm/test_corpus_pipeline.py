"""End-to-end tests for the five-stage pipeline, with a test case injected for each stage."""

from random import Random
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from corpus_pipeline import run
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, create_documents_df, generate_text
from tests.llm.test_packing import encode_without_special_tokens
from tidelake.session import create_small_df


def test_packed_sequences_reflect_all_stages(spark, tmp_path):
    rng = Random(19)
    clean = [generate_text(rng, rng.randint(100, 200)) for _ in range(200)]
    question = generate_text(rng, 20)
    # Dummy password, not a real credential.
    with_secret = f"{generate_text(rng, 150)} password=madeupvalue"
    texts_to_drop = [
        f"{clean[3]} more",
        clean[4],
        f"{generate_text(rng, 150)} {question}",
    ]
    texts_to_drop += [
        "!! ".join(generate_text(rng, 100).upper().split()) for _ in range(30)
    ]
    texts = [*clean, with_secret, *texts_to_drop]
    rows = [
        (doc_id, text, "north", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (rows, DOCUMENT_SCHEMA),
        "labels": ([(n, 1) for n in range(120)], "doc_id long, quality int"),
        "benchmark": ([(0, question)], "item_id long, text string"),
    }
    for name, table in tables.items():
        create_small_df(spark, *table).write.parquet(str(tmp_path / f"{name}.parquet"))

    expected = encode_without_special_tokens(
        [*clean, with_secret.replace("password=madeupvalue", "[REDACTED]")]
    )
    token_counts = {
        chunk.doc_id: chunk.doc_tokens for chunk in run(spark, str(tmp_path)).collect()
    }
    assert token_counts == {doc_id: len(ids) + 1 for doc_id, ids in enumerate(expected)}


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, monkeypatch, tmp_path
):
    def run_with_filter(condition):
        stages = [
            ("first", first_stage),
            ("second", lambda _, docs, __: docs.filter(condition)),
        ]
        monkeypatch.setattr("corpus_pipeline.STAGES", stages)
        return run(spark, str(tmp_path), str(tmp_path / "stages"))

    create_documents_df(spark, list("abcd")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first_stage = Mock(side_effect=lambda _, docs, __: docs.filter("doc_id > 0"))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_with_filter("doc_id < 3 OR raise_error('stopped')")
    assert collect_sorted_rows(run_with_filter("doc_id < 3")) == [(1, "b"), (2, "c")]
    assert first_stage.call_count == 1


def test_empty_stage_output_preserves_columns(spark, monkeypatch, tmp_path):
    stages = [
        (name, lambda _, docs, __: docs.filter("text = 'b'").limit(0)) for name in "xy"
    ]
    monkeypatch.setattr("corpus_pipeline.STAGES", stages)
    create_documents_df(spark, ["a"]).write.parquet(str(tmp_path / "documents.parquet"))
    result = run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (["doc_id", "text"], 0)
