"""Queries that run each corpus operator on a folder's `documents`, `labels` and `benchmark` tables.

Model-based operators exclude one fold of the documents from training and flag it as `held_out`, so
their accuracy can be evaluated from the output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.decontamination import find_contamination
from tidelake.llm.labels import assign_fold
from tidelake.llm.language import identify_languages, train_languages
from tidelake.llm.minhash import MinHash
from tidelake.llm.near_duplicates import find_near_duplicates
from tidelake.llm.packing import tokenize_and_chunk, pack
from tidelake.llm.personal_data import DETECTORS, find_personal_data
from tidelake.llm.quality_classifier import classify_quality
from tidelake.llm.quality_rules import apply_quality_rules
from tidelake.llm.repeated_passages import find_repeated_passages, remove_passages
from tidelake.llm.secret_scan import BASE_RULES, find_secrets
from tidelake.llm.tokens import Encoder
from tidelake.llm.toxicity import score_toxicity, train_toxicity


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the Parquet file or directory `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four of five label folds."""
    docs = read_table(spark, folder)
    held_out = assign_fold(5) == 0
    model = train_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, such as email and IP addresses, card and phone numbers."""
    kinds = [detector.kind for detector in DETECTORS if detector.base]
    detections = find_personal_data(read_table(spark, folder))
    return _build_span_report(detections, kinds, lambda span: span["is_base"])


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    docs = read_table(spark, folder)
    return remove_passages(docs, find_repeated_passages(docs))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    overlap = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on positive labels from two of three folds."""
    held_out = assign_fold(3) == 1
    trusted = read_table(spark, folder, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    return _select_predictions(
        classify_quality(read_table(spark, folder), trusted), held_out
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language and language spans, training on three of four folds."""
    docs = read_table(spark, folder)
    held_out = assign_fold(4) == 2
    predictions = identify_languages(docs, train_languages(docs.filter(~held_out)))
    predicted_lang = F.col("lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), predicted_lang, "score", "spans"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicates(read_table(spark, folder), MinHash(shingle_words=4))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2048 tokens."""
    return pack(tokenize_with_checksums(read_table(spark, folder)).drop("ids"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of passwords, keys and tokens in each document."""
    kinds = [rule.kind for rule in BASE_RULES]
    detections = find_secrets(read_table(spark, folder))
    return _build_span_report(detections, kinds, lambda span: span["kind"].isin(kinds))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it is an inlier for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(read_table(spark, folder))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Chunk `docs` with the default tokenizer and add a CRC32 checksum of each chunk's `ids`."""
    chunks = tokenize_and_chunk(docs, Encoder.from_file())
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def _build_span_report(
    detections: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", is_base)
    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
