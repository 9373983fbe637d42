"""Connected components of pairwise matches within groups, without materialising all pairs.

Each task takes a tile of documents, compares only pairs that are not yet connected, and emits at
most one link per document. A group that fits in one block is one tile. Larger ones take two passes:

1. Hash-partition the group into blocks twice, with different salts. The blocks overlap, so a large
   cluster of duplicates merges into one component in linear time.
2. Compare blocks of documents outside the largest component with each other and with the blocks
   of that component. This covers every pair that could merge two components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.components import connected_components
from tidelake.operators.joins import lookup_join
from tidelake.session import checkpointed

# A factory builds a matcher from a tile's rows. The matcher returns the candidates matching a row.
CandidateMatcher = Callable[[int, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.StructArray], CandidateMatcher]

# Target minimum number of documents per block, regardless of their weight.
MIN_BLOCK_DOCUMENTS = 8


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    build_matcher: MatcherFactory,
    block_weight: int,
) -> DataFrame:
    """Map each linked `doc_id` to its `component`, the minimum id in it. That root id has no row.

    `members` has `group`, `doc_id` and `weight` (the payload size). `payloads` has `doc_id` and
    the columns that `build_matcher` reads. A task holds about twice `block_weight` at a time.
    """
    capped_weight = F.least(
        "weight", F.lit(max(1, block_weight // MIN_BLOCK_DOCUMENTS))
    )
    members = members.withColumn("weight", capped_weight)
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    sized_members = checkpointed(lookup_join(members, sizes, ["group"], "inner"))
    links = _components(
        _find_links(_build_intra_block_tiles(sized_members), payloads, build_matcher)
    )

    multi_block_members = sized_members.filter(F.col("blocks") > 1)
    if multi_block_members.isEmpty():
        return links
    tiles = _build_cross_block_tiles(
        with_component(multi_block_members, links), block_weight
    )
    new_links = checkpointed(_find_links(tiles, payloads, build_matcher))
    return links if new_links.isEmpty() else _components(links.unionByName(new_links))


def with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add each row's `component` from `links`, defaulting to its own `doc_id`."""
    joined = lookup_join(df, links, ["doc_id"])
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def merge_labels(labels: np.ndarray, partners: CandidateMatcher) -> np.ndarray:
    """Return a copy of `labels` with matching rows' components merged under their minimum label."""
    labels = labels.copy()
    for index in range(len(labels) - 1):
        candidates = index + 1 + np.flatnonzero(labels[index + 1 :] != labels[index])
        if len(candidates) and len(matches := partners(index, candidates)):
            to_merge = np.append(labels[matches], labels[index])
            labels[np.isin(labels, to_merge, kind="sort")] = to_merge.min()
    return labels


def _assign_block(num_blocks: Column, *salt: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group", *salt), num_blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    salts = F.sequence(F.lit(1), F.least("blocks", F.lit(2)))
    tile = F.array("group", "deal", _assign_block(F.col("blocks"), "deal"))
    salted = members.withColumn("deal", F.explode(salts))
    return salted.select(
        tile.alias("tile"), "doc_id", F.col("doc_id").alias("component")
    )


def _build_cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair blocks into tiles. Blocks outside the largest component are numbered first."""
    components = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = components.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight") / block_weight).alias("settled_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "stray_blocks"
        ),
    )
    num_outside = F.col("stray_blocks")
    num_inside = F.col("settled_blocks")
    is_outside = F.col("component") != F.col("largest")
    block = F.when(is_outside, _assign_block(num_outside)).otherwise(
        num_outside + _assign_block(num_inside)
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside, num_outside + num_inside).otherwise(num_outside) - 1,
    )
    pending = lookup_join(members, groups.filter(num_outside > 0), ["group"], "inner")
    tile = F.array("group", F.least(block, "other"), F.greatest(block, "other")).alias(
        "tile"
    )
    return pending.withColumn("other", F.explode(other_blocks)).select(
        tile, "doc_id", "component"
    )


def _find_links(
    tiles: DataFrame, payloads: DataFrame, build_matcher: MatcherFactory
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            labels = [
                tile.values.field("component").to_numpy() for tile in batch["rows"]
            ]
            matchers = (build_matcher(tile.values) for tile in batch["rows"])
            merged = np.concatenate(list(map(merge_labels, labels, matchers)))
            labels = np.concatenate(labels)
            yield pa.record_batch({"doc_id": labels, "component": merged}).filter(
                labels != merged
            )

    joined = lookup_join(tiles, payloads, ["doc_id"], "inner")
    rows = F.collect_list(F.struct("component", *payloads.columns)).alias("rows")
    grouped = joined.groupBy("tile").agg(rows).filter(F.size("rows") > 1)
    return grouped.select("rows").mapInArrow(
        link_partition, "doc_id long, component long"
    )


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("doc_id", "component")
