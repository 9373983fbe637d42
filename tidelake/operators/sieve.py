"""Bloom filter for pre-filtering join or deduplication candidates before a shuffle.

The filter is stored as a DataFrame that never exceeds the broadcast threshold. It has no false
negatives but may have false positives, so matching rows still need an exact check. Adding keys
raises the false positive rate, which costs extra work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.joins import get_broadcast_threshold
from tidelake.session import checkpointed

_ROW_BYTES = 32


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter: each key sets three bits in one of `slots` slots (rows of `bits`)."""

    keys: Sequence[str]
    slots: int
    bits: DataFrame

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from all keys in `df`, including null keys."""
        return cls._of_hashes(df.select(F.xxhash64(*keys).alias("hash")), keys)

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in `df`. Only key hashes are shuffled."""
        hash_counts = df.groupBy(F.xxhash64(*keys).alias("hash")).count()
        return cls._of_hashes(hash_counts.filter(F.col("count") > 1), keys)

    def caught(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter. Key types must match the filter's."""
        return self._sifted(df, "left_semi")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Each part rescans `df`."""
        materialized = replace(self, bits=checkpointed(self.bits))
        return materialized.caught(df), materialized._sifted(df, "left_anti")

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build the filter with non-nullable columns, so a query's joins can share one broadcast."""
        num_slots = max(get_broadcast_threshold(hashes.sparkSession) // _ROW_BYTES, 1)
        slot, mask = _slot_and_bits(F.col("hash"), num_slots)
        bits_df = hashes.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
        return cls(keys, num_slots, bits_df.fillna(0))

    def _sifted(self, df: DataFrame, how: str) -> DataFrame:
        slot, mask = _slot_and_bits(F.xxhash64(*self.keys), self.slots)
        might_contain = (F.col("_slot") == slot) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.bits), might_contain, how)


def _slot_and_bits(key_hash: Column, num_slots: int) -> tuple[Column, Column]:
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    return F.shiftrightunsigned(key_hash, 18) % num_slots, reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )
