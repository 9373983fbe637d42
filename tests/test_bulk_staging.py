"""Large builds and merges shuffle only the necessary rows. All test data is synthetic."""

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import at
from tidelake.operators.sieve import BloomFilter
from tidelake.session import create_small_df
from tidelake.warehouse.tables import STG_EVENTS, STG_TRANSACTIONS

pytestmark = pytest.mark.usefixtures("bulk")

NOW = at("03-01")


def test_bloom_filter_split_handles_null_keys_and_preserves_all_rows(spark):
    df = create_small_df(spark, zip([None, None, "a", "a", "b"]), "key string")
    matched_df, unmatched_df = BloomFilter.of_repeats(df, ["key"]).split(df)
    assert (collect_sorted_rows(matched_df), collect_sorted_rows(unmatched_df)) == (
        [*zip([None, None, "a", "a"])],
        [("b",)],
    )
