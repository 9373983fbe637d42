"""String normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(text: Column | str) -> Column:
    """Lowercase `text` and trim surrounding spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(text))
