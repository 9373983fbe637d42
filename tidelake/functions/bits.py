"""Bitsets that store small sets of integers in a long."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a long with a single bit set, indexed by the lowest six bits of `position`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
