"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and all but the last preserve the input schema,
including any extra columns. Each output is materialized as Parquet in the shared directory, so
losing an executor never triggers recomputation of an earlier stage. Every stage accepts an empty
table, and texts are never truncated.

Usage: `spark-submit corpus_pipeline.py TABLES OUTPUT [--stages FOLDER]`.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.decontamination import drop_contaminated
from tidelake.llm.frames import scratch_path, read_or_materialize
from tidelake.llm.near_duplicates import drop_near_duplicates
from tidelake.llm.packing import pack
from tidelake.llm.quality_classifier import classify_quality
from tidelake.llm.queries import tokenize_with_checksums, read_table
from tidelake.llm.secret_scan import REDACTED, redact_secrets
from tidelake.operators.joins import anti_join, prepare_lookup
from tidelake.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on those labelled as high quality.

    Null texts and texts with no words are dropped. If a row is rejected, all rows with the same
    `doc_id` (including null) are dropped.
    """
    positive_labels = read_table(spark, sf_dir, "labels").filter(F.col("quality") == 1)
    rejected = classify_quality(docs, positive_labels).filter(F.col("score") < 0.5)
    return anti_join(
        docs, prepare_lookup(rejected.select("doc_id").distinct()), ["doc_id"]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the least id of each group of near duplicates: five-word shingles, similarity 0.8.

    A repeated row stays once. Null texts and rows without an id are like nothing else, and stay.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item.

    Null texts are retained. If a row is contaminated, all rows with the same `doc_id` (including
    null) are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. No rows are dropped, and null texts remain null."""
    masked = redact_secrets(docs)
    length = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked.withColumn("n_chars", length) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences, treating null text as empty.

    Returns one row per document chunk with its token `ids`, as expected by `assemble_sequences`.
    """
    return pack(tokenize_with_checksums(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    If `stages_dir` is set, stage outputs persist there after the application exits, and an
    interrupted run resumes after the last completed stage. Use a new directory whenever the input
    changes.
    """
    docs = read_table(spark, sf_dir)
    base_dir = stages_dir or scratch_path(spark, "stages")
    for name, stage in STAGES:
        docs = read_or_materialize(
            spark, f"{base_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages", help="a folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.stages).write.parquet(args.output)


if __name__ == "__main__":
    main()
