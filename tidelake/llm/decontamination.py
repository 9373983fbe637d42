"""Detect benchmark contamination in a training corpus using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.expressions import covered_length
from tidelake.llm.frames import scratch_path
from tidelake.llm.positional_index import build_index, indexed_documents, search
from tidelake.operators.joins import anti_join, prepare_lookup

WINDOW_WORDS = 10
SLOP = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Index `docs` in the shared directory and return their `contamination` by `benchmark`."""
    index = build_index(docs, scratch_path(docs.sparkSession, "word_index"))
    return contamination(index, benchmark, window_words, slop)


def contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Report each indexed row's overlap with `benchmark` (`item_id`, `text`).

    Alongside `doc_id` and `n_words`, `n_hit` counts the words covered by exact matches of
    `window_words` consecutive item words, and `item_ids` lists those items as sorted strings.
    `near_item_ids` also includes items that match with up to `slop` intervening words.

    Texts are searched in full. Null texts and items are treated as empty. An item without an id
    produces hits but is not listed, and duplicate items count once. Rows with duplicate or null ids
    each get their own result. Extra columns are ignored. An empty benchmark produces no hits, and
    an empty corpus gives an empty result.
    """
    is_exact = F.col("slack") == 0
    matches = search(index, benchmark, window_words, slop)
    matches_by_doc = matches.groupBy("segment", "slot").agg(
        F.collect_set(F.when(is_exact, F.struct("start", "end"))).alias("hits"),
        F.collect_set(F.when(is_exact, F.col("item_id"))).alias("item_ids"),
        F.collect_set("item_id").alias("near_item_ids"),
    )
    n_hit = F.coalesce(covered_length(F.col("hits.start"), F.col("hits.end")), F.lit(0))
    item_id_cols = [
        F.sort_array(F.coalesce(c, F.array())).alias(c)
        for c in ("item_ids", "near_item_ids")
    ]
    documents = indexed_documents(index).join(
        matches_by_doc, ["segment", "slot"], "left"
    )
    return documents.select("doc_id", "n_words", n_hit.alias("n_hit"), *item_id_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop every `doc_id` for which any row has an exact n-gram match with `benchmark`."""
    index = build_index(docs, scratch_path(docs.sparkSession, "word_index"))
    contaminated_ids = (
        search(index, benchmark, window_words).select("doc_id").distinct()
    )
    return anti_join(docs, prepare_lookup(contaminated_ids), ["doc_id"])
