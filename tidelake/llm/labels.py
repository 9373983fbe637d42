"""Label aggregation, fold assignment and sampling for training documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.frames import select_text_columns, text_or_empty
from tidelake.operators.joins import lookup_join
from tidelake.operators.ranking import top_per_key
from tidelake.session import cached, create_small_df


def assign_fold(n_folds: int) -> Column:
    """Assign each document to one of `n_folds` folds by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def sample_by_hash(df: DataFrame, hash_col: str, n_rows: int) -> DataFrame:
    """Return the `n_rows` rows with the smallest `hash_col`, a uniformly distributed 64-bit hash.

    Each task would otherwise send its smallest `n_rows` rows to a single node. Prefiltering to a
    small multiple of `n_rows` in total keeps that transfer from growing with the table.
    """
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    threshold = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return (
        df.filter(F.col(hash_col) <= threshold)
        .orderBy(hash_col, *df.drop(hash_col).columns)
        .limit(n_rows)
    )


def aggregate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum `label` per `doc_id`, ignoring null ids and values other than 0 or 1."""
    valid_labels = labels.filter(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    bytes_per_class: int,
) -> pa.Table:
    """Sample distinct full texts and their `label` by hash, within per-class row and byte limits.

    Sampling uses only fingerprints and sizes, so only the selected texts are shuffled or collected.
    """
    hashed_docs = select_text_columns(
        docs, F.xxhash64(text_or_empty()).alias("fingerprint")
    )
    doc_sizes = hashed_docs.select(
        "doc_id", "fingerprint", F.octet_length("text").alias("size")
    )
    labelled = lookup_join(
        doc_sizes, aggregate_labels(labels, label_col), ["doc_id"], "inner"
    )
    deduplicated = labelled.groupBy("fingerprint", "size").agg(
        F.max("label").alias("label")
    )

    selected = []
    with cached(deduplicated):
        for label in (0, 1):
            remaining_bytes, class_df = bytes_per_class, deduplicated.filter(
                F.col("label") == label
            )
            for fingerprint, size, _ in sample_by_hash(
                class_df, "fingerprint", rows_per_class
            ).collect():
                if size <= remaining_bytes:
                    selected.append((fingerprint, label))
                    remaining_bytes -= size

    selected_df = create_small_df(
        docs.sparkSession, selected, "fingerprint long, label int"
    )
    matched_docs = hashed_docs.join(F.broadcast(selected_df), "fingerprint")
    sample = top_per_key(matched_docs, ["fingerprint"], [F.col("doc_id")], 1)
    return (
        sample.select("fingerprint", "text", "label").toArrow().sort_by("fingerprint")
    )
