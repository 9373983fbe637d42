"""Tests for the uniqueness rule, which compares key hashes first. All keys are synthetic."""

import pytest

from tests.rows import noise
from tidelake.operators.joins import BROADCAST_BYTES_SETTING
from tidelake.quality.rules import evaluate, unique
from tidelake.session import create_small_df
from tidelake.warehouse.tables import STG_EVENTS


@pytest.fixture
def ids(spark):
    keys = [*map(noise, [*range(1000), 7, 7, 8]), None, None]
    return create_small_df(spark, zip(keys), "event_id string")


def test_unique_keys_are_not_shuffled(ids, shuffling):
    (finding,), shuffle_bytes = shuffling(
        evaluate, STG_EVENTS, ids, [unique("event_id")]
    )
    assert finding.failures == 3 and shuffle_bytes < 100_000


def test_hash_false_positives_are_not_counted_as_failures(ids, configure):
    configure({BROADCAST_BYTES_SETTING: "0"})
    (finding,) = evaluate(STG_EVENTS, ids, [unique("event_id")])
    assert finding.failures == 3
