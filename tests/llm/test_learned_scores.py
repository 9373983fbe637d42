"""Toxicity, quality and language models on held-out documents. All insults are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from tidelake.llm import language, queries
from tidelake.llm.labels import labelled_sample
from tidelake.llm.quality_classifier import (
    classify_quality,
    score_quality,
    train_quality_model,
)
from tidelake.llm.text_features import extract_text_features
from tidelake.llm.toxicity import score_toxicity, train_toxicity
from tidelake.session import create_small_df

INSULTS = ["grumbo", "Snarfle!", "blix", "wretchkin"]


def insert_insults(rng, text):
    words = text.split(" ")
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_low_quality_text(rng, text):
    words = text.split()
    variants = [
        "### ".join(words),
        text.upper(),
        " ".join(words[:3] * 40),
        " | ".join(words),
    ]
    return rng.choice(variants)


def test_detects_sparse_insults_in_held_out_documents(spark):
    rng = Random(1)
    texts = [generate_text(rng, 100) for _ in range(500)]
    texts = [
        insert_insults(rng, text) if n % 5 == 0 else text
        for n, text in enumerate(texts)
    ]
    labels = create_small_df(
        spark, [(n, n % 5 == 0) for n in range(400)], "doc_id long, is boolean"
    )
    docs = create_documents_df(spark, texts)
    model = train_toxicity(docs, labels.selectExpr("doc_id", "int(is) AS toxic"))
    scored = collect_by_doc_id(score_toxicity(docs.filter("doc_id >= 400"), model))
    assert {n for n, row in scored.items() if row["score"] >= 0.5} == set(
        range(400, 500, 5)
    )

    (long_doc,) = score_toxicity(
        create_documents_df(spark, [f"{generate_text(rng, 20_000)} blix"]), model
    ).collect()
    assert long_doc.n_windows > 1000 and long_doc.n_toxic_windows >= 1


def test_training_sample_is_bounded_untruncated_and_deduplicated(spark):
    texts = [f"text {n % 30:05}" for n in range(60)]
    labels = spark.range(60).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    for max_rows, max_size, expected in [(4, 1000, 4), (100, 35, 3), (100, 1000, 15)]:
        sample = labelled_sample(
            create_documents_df(spark, texts), labels, "toxic", max_rows, max_size
        ).to_pydict()
        assert sorted(sample["label"]) == [0] * expected + [1] * expected
        assert len(set(sample["text"]) & set(texts)) == 2 * expected


@pytest.mark.parametrize("every", [3, 8])
def test_detects_low_quality_and_estimates_prior_without_negative_labels(
    spark, monkeypatch, every
):
    monkeypatch.setattr("tidelake.llm.quality_classifier.SHARD_ROWS", 600)
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(1200)]
    texts = [
        text if n % every else make_low_quality_text(rng, text)
        for n, text in enumerate(texts)
    ]
    is_trusted = F.expr(f"doc_id < 600 AND doc_id % {every} > 0")
    features_df = extract_text_features(create_documents_df(spark, texts)).withColumn(
        "is_trusted", is_trusted
    )
    model = train_quality_model(features_df)
    assert model.prior == pytest.approx(1 - 1 / every, abs=0.03)
    scored = collect_by_doc_id(
        score_quality(features_df.filter("doc_id >= 600"), model)
    )
    assert (
        np.mean([(row["score"] >= 0.5) == bool(n % every) for n, row in scored.items()])
        > 0.99
    )


def test_keeps_clean_corpus_with_or_without_trusted_documents(spark):
    rng = Random(3)
    docs = create_documents_df(
        spark, [generate_text(rng, rng.randint(20, 200)) for _ in range(600)]
    )
    for trusted_df in (docs.filter("doc_id < 200"), docs.limit(0)):
        assert classify_quality(docs, trusted_df).filter("score < 0.5").count() == 0


@pytest.mark.parametrize("copy_id", ["id + 1000", "7", "NULL"])
def test_duplicates_do_not_change_quality_scores(spark, monkeypatch, copy_id):
    monkeypatch.setattr("tidelake.llm.quality_classifier.SHARD_ROWS", 300)
    rng = Random(2)
    texts = [generate_text(rng, rng.randint(40, 200)) for _ in range(600)]
    docs = create_documents_df(
        spark,
        [
            text if n % 8 else make_low_quality_text(rng, text)
            for n, text in enumerate(texts)
        ],
    )
    trusted_df = docs.filter("doc_id < 300 AND doc_id % 8 > 0")
    duplicates_df = spark.range(300).select(
        F.expr(copy_id).cast("long"), F.lit(texts[7])
    )
    baseline = dict(classify_quality(docs, trusted_df).collect())
    with_duplicates = dict(
        classify_quality(docs.union(duplicates_df), trusted_df).collect()
    )
    assert [
        n for n in baseline if (baseline[n] >= 0.5) != (with_duplicates[n] >= 0.5)
    ] == []
    assert with_duplicates == pytest.approx(
        {n: baseline.get(n, baseline[7]) for n in with_duplicates}
    )


def test_detects_low_quality_with_small_trusted_set(spark, samples):
    folder = str(samples / "sf0.001")
    labels = queries.read_table(spark, folder, "labels")
    scored_df = queries.quality_scores(spark, folder).join(labels, "doc_id")
    keep_rates = dict(scored_df.groupBy("quality").avg("predicted").collect())
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.9


def test_segments_multilingual_text_by_spelling_and_script(spark):
    rng = Random(4)
    rows = [
        (n, generate_text(rng, 100, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    labelled_df = create_small_df(spark, rows, "doc_id long, text string, lang string")
    model = language.train_languages(labelled_df)
    north, south, east = (generate_text(rng, 30, lang)[:-1] for lang in SYLLABLES)
    texts = [
        f"🙂 {north} {north}. {south}, {east}!",
        f"{north} queña {north}",
        f"{north} да",
        "漢字",
    ]
    predictions = collect_by_doc_id(
        language.identify_languages(create_documents_df(spark, texts), model)
    )

    def get_spans(doc_id):
        return [
            (texts[doc_id][span["start"] : span["end"]], span["lang"])
            for span in predictions[doc_id]["spans"]
        ]

    assert get_spans(0) == [
        (f"{north} {north}", "north"),
        (south, "south"),
        (east, "east"),
    ]
    assert predictions[0]["lang"] == "north" and 0.35 < predictions[0]["score"] < 0.65
    assert get_spans(1) == [(texts[1], "north")]
    assert get_spans(2) == [(north, "north"), ("да", "east")]
    assert predictions[3]["lang"] in SYLLABLES


def test_training_raises_when_language_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        language.train_languages(
            create_documents_df(spark, list("abc")).withColumn("lang", F.col("text"))
        )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(5)
    sizes = np.array([5, 0, 1, 7, 3, 7, 0])
    penalty = 1.5
    scores = rng.normal(0, 2, (sizes.sum(), 3))
    span_starts, labels = language.viterbi(scores, sizes, penalty)
    word_labels = np.repeat(labels, np.diff([*span_starts, len(scores)]))

    def score_path(doc_scores, path):
        return doc_scores[range(len(path)), path].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    for start, end in pairwise(np.unique([0, *sizes.cumsum()])):
        best_score = max(
            score_path(scores[start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], word_labels[start:end]) == pytest.approx(
            best_score
        )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, samples, tmp_path, query, label
):
    folder = samples / "sf0.1"
    scored = collect_by_doc_id(query(spark, str(folder)))
    labels = queries.read_table(spark, folder, "labels")
    true_labels = {
        n: row[label]
        for n, row in collect_by_doc_id(labels).items()
        if scored[n]["held_out"]
    }
    for value in (0, 1):
        assert (
            np.mean(
                [
                    scored[n]["predicted"] == value
                    for n in true_labels
                    if true_labels[n] == value
                ]
            )
            > 0.9
        )

    flipped_label = F.when(
        F.expr(f"doc_id IN {tuple(true_labels)}"), 1 - F.col(label)
    ).otherwise(F.col(label))
    labels.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    assert collect_by_doc_id(query(spark, str(tmp_path))) == scored


def test_language_accuracy_on_held_out_documents(spark, sample_extract):
    predictions_df = queries.document_languages(spark, sample_extract).filter(
        "held_out"
    )
    joined_df = predictions_df.join(queries.read_table(spark, sample_extract), "doc_id")
    assert joined_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98
