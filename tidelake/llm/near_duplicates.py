"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

1. Compute all signatures in one pass. Deduplicate identical shingle sets, keeping the minimum id.
2. Bucket texts by signature band. Texts that share a bucket are candidates.
3. Compare signatures batch by batch within each bucket, pruning pairs that are too unlikely to
   reach the threshold. The remaining pairs link texts into small, tight clusters.
4. Fetch only the texts in those clusters and verify the unpruned pairs on their full shingle sets.

Bucket and cluster sizes are not capped. Large ones are split as described in `linking`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.frames import select_text_columns
from tidelake.llm.linking import CandidateMatcher, link_within_groups, with_component
from tidelake.llm.minhash import MinHash, ShingleSets
from tidelake.llm.words import as_bytes, iter_chunks
from tidelake.operators.joins import semi_join, anti_join, lookup_join, prepare_lookup
from tidelake.operators.ranking import top_per_key
from tidelake.session import checkpointed

BLOCK_SIGNATURES = 512
BLOCK_SHINGLES = 2**17


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_signatures: int = BLOCK_SIGNATURES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the minimum id in a connected component of near duplicates, and that document
    is the one kept. Texts are split on ASCII whitespace, with A-Z lowercased, and never truncated.
    A text shorter than a shingle counts as one shingle. Rows with null text, no words or a null id
    are never linked and always kept. Duplicate rows get the same result, extra columns are ignored,
    and empty input returns an empty result. Different texts sharing an id may merge components.

    The block sizes limit the work per task and do not affect the result.
    """
    sketches = checkpointed(_compute_signatures(docs, minhash))
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_digest = sketches.filter(is_linkable).groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct_sketches = checkpointed(by_digest.agg(F.min("doc_id").alias("doc_id")))

    signatures = distinct_sketches.select("doc_id", "signature")
    buckets = _find_candidate_buckets(signatures, minhash)
    candidates = link_within_groups(
        buckets,
        signatures,
        partial(_build_signature_matcher, minhash),
        block_signatures,
    )
    links = _verify_candidate_links(
        docs, distinct_sketches, candidates, minhash, block_shingles
    )

    components = with_component(distinct_sketches, links).select("digest", "component")
    component = F.when(is_linkable, F.col("component")).otherwise(F.col("doc_id"))
    return lookup_join(sketches, components, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row for the minimum id of each component.

    All columns are preserved, as are rows with a null id.
    """
    flagged = find_near_duplicates(docs, minhash).filter(F.col("doc_id").isNotNull())
    stats = flagged.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = prepare_lookup(stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    unaffected = anti_join(docs, affected_ids, ["doc_id"])
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    duplicates = semi_join(docs, duplicate_ids, ["doc_id"]).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = top_per_key(duplicates, ["doc_id"], [F.col("row.text").desc()], 1)
    return unaffected.union(deduplicated.select("row.*"))


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = ShingleSets.of(chunk["text"], minhash.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(sets[row]) for row in range(len(chunk))
                    ],
                    "signature": [row.tobytes() for row in minhash.signatures(sets)],
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return select_text_columns(docs).mapInArrow(sketch_partition, schema)


def _find_candidate_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each LSH bucket that has at least two documents.

    Near duplicates collide in many bands, so buckets with identical members are deduplicated.
    """
    band_width = minhash.band_hashes
    band_starts = F.sequence(F.lit(1), F.lit(minhash.hashes), F.lit(band_width))
    bucket = F.xxhash64("first", F.substring("signature", "first", band_width))
    entries = signatures.withColumn("first", F.explode(band_starts)).select(
        bucket.alias("group"), "doc_id"
    )
    buckets = entries.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("membership")
    )
    by_membership = buckets.filter(F.col("size") > 1).groupBy("size", "membership")
    bucket_ids = prepare_lookup(
        by_membership.agg(F.min("group").alias("group")).select("group")
    )
    return semi_join(entries, bucket_ids, ["group"]).withColumn("weight", F.lit(1))


def _verify_candidate_links(
    docs: DataFrame,
    sketches: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    roots = candidates.select(
        F.col("component").alias("doc_id"), "component"
    ).distinct()
    clusters = prepare_lookup(candidates.unionByName(roots))
    members = lookup_join(sketches, clusters, ["doc_id"], "inner")
    texts = semi_join(select_text_columns(docs), clusters, ["doc_id"])
    payloads = lookup_join(
        texts, members.select("doc_id", "signature"), ["doc_id"], "inner"
    )
    weight = (F.col("n_shingles") + minhash.hashes).alias("weight")
    members = members.select(F.col("component").alias("group"), "doc_id", weight)
    return link_within_groups(
        members,
        checkpointed(payloads),
        partial(_build_jaccard_matcher, minhash),
        block_shingles,
    )


def _build_signature_matcher(
    minhash: MinHash, rows: pa.StructArray
) -> CandidateMatcher:
    signatures = np.frombuffer(b"".join(as_bytes(rows.field("signature"))), np.uint8)
    return partial(minhash.survivors, signatures.reshape(len(rows), -1))


def _build_jaccard_matcher(minhash: MinHash, rows: pa.StructArray) -> CandidateMatcher:
    prefilter = _build_signature_matcher(minhash, rows)
    sets = ShingleSets.of(rows.field("text"), minhash.shingle_words)
    return lambda index, candidates: minhash.confirmed(
        sets, index, prefilter(index, candidates)
    )
