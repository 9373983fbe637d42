"""Array column expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an array, computed in blocks for efficiency on long arrays."""

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def scan_block(block: Column, offset: Column) -> Column:
        return let(
            offset,
            lambda base: F.transform(
                block, lambda _, i: base + total(F.slice(block, 1, i + 1))
            ),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        def scan_with_offsets(sums: Column) -> Column:
            return F.transform(
                blocks, lambda block, i: scan_block(block, total(F.slice(sums, 1, i)))
            )

        return let(F.transform(blocks, total), scan_with_offsets)

    return F.flatten(let(let(numbers, split_into_blocks), scan_all_blocks))


def covered_length(starts: Column, ends: Column) -> Column:
    """Return the length of the union of the intervals defined by `starts` and `ends`.

    Sorting starts and ends independently preserves the union, and each resulting interval only
    needs to be checked for overlap with its predecessor.
    """

    def sum_lengths(sorted_ends: Column) -> Column:
        def incremental_length(start: Column, i: Column) -> Column:
            return sorted_ends[i] - F.greatest(start, F.get(sorted_ends, i - 1))

        return total(F.transform(F.sort_array(starts), incremental_length))

    return let(F.sort_array(ends), sum_lengths)
