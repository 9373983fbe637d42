"""Tests for the operators against brute-force results, with and without hot-key handling."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tidelake.operators.components import connected_components
from tidelake.operators.joins import (
    BROADCAST_BYTES_SETTING,
    semi_join,
    anti_join,
    lookup_join,
    prepare_lookup,
)
from tidelake.operators.percentiles import exact_percentiles
from tidelake.operators.ranking import latest_per_key
from tidelake.operators.timeline import (
    HOT_KEY_ROWS_SETTING,
    Nearest,
    Sum,
    as_of_join,
    find_hot_keys,
    scan_in_order,
)
from tidelake.session import create_small_df

KEYS = ["hot", "hot", "hot", "a", "b", None]


@pytest.fixture(params=["no key is hot", "one key is hot", "all keys are hot"])
def hot(request, spark):
    conditions = {
        "one key is hot": F.col("key").eqNullSafe("hot"),
        "all keys are hot": F.lit(True),
    }
    return conditions.get(request.param)


def test_joins_are_null_safe(spark):
    df = create_small_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_small_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("b", None),
    ]
    assert collect_sorted_rows(semi_join(df, lookup_df.union(lookup_df), ["key"])) == [
        (None,),
        ("a",),
    ]
    assert collect_sorted_rows(anti_join(df, lookup_df, ["key"])) == [("b",)]


def test_lookup_against_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(200_000).withColumn("key", F.expr("IF(id % 4 > 0, -1, id)"))
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.agg(F.max("count"), F.sum("id"))
    assert totals_df.collect()[0] == (150_000, sum(range(200_000)))
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, size, is_broadcast
):
    configure(
        {BROADCAST_BYTES_SETTING: "320", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    joined_df = semi_join(spark.range(100), prepare_lookup(spark.range(size)), ["id"])
    assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        size,
    )


def test_latest_per_key_ranks_nulls_lowest_and_prunes_before_shuffle(spark):
    rows = [
        ("a", None, "z"),
        ("a", 1, "B"),
        ("a", 1, "a"),
        ("a", 1, "a"),
        ("b", None, None),
    ]
    versions_df = create_small_df(spark, rows, "key string, time int, text string")
    latest_df = latest_per_key(versions_df, ["key"], ["time", "text"])
    assert collect_sorted_rows(latest_df) == [("a", 1, "a"), ("b", None, None)]
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)


def test_exact_percentiles_match_numpy(spark):
    rng = Random(1)
    groups = {
        "one": [5.0],
        "two": [1.0, 1e12],
        "equal": [7.0] * 50,
        "twenty": list(map(float, range(20))),
        "twenty-one": list(map(float, range(21))),
        "one bucket": [1e9 + rng.random() for _ in range(200)],
        None: [rng.choice([-1, 0, 1]) * rng.lognormvariate(0, 5) for _ in range(500)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_small_df(
        spark, [*rows, ("no values", None)], "key string, value double"
    )
    quantiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    expected = [
        (key, *np.quantile(values, [0, 0.5, 0.95, 1])) for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(exact_percentiles(df, ["key"], "value", quantiles)),
        expected,
    )


def test_find_hot_keys_uses_configured_row_threshold(spark, configure):
    df = spark.range(30_000).withColumn("key", F.expr("IF(id % 3 = 0, NULL, id)"))
    assert find_hot_keys(df, ["key"]) is None
    configure({HOT_KEY_ROWS_SETTING: "2000"})
    assert collect_sorted_rows(
        df.filter(find_hot_keys(df, ["key"])).select("key").distinct()
    ) == [(None,)]


def test_scans_include_preceding_and_following_rows_across_slices(spark, hot):
    rng = Random(2)
    rows = [
        (rng.choice(KEYS), time, rng.choice([time] + [None] * 30))
        for time in range(300)
    ]
    value = F.col("value")
    scans = {
        "before": Nearest(value),
        "after": Nearest(value, ahead=True),
        "so_far": Sum(value),
    }

    def compute_expected_row(key, time, current_value):
        values = [(t, v) for k, t, v in rows if k == key and v is not None]
        preceding = [v for t, v in values if t < time]
        following = [v for t, v in values if t > time]
        return (
            key,
            time,
            current_value,
            (preceding or [None])[-1],
            (following or [None])[0],
            sum(preceding),
        )

    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "key string, time int, value int"
    )
    result_df = scan_in_order(df, ["key"], ["time"], scans, hot)
    assert_same_rows(
        collect_sorted_rows(result_df), [compute_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_join_matches_brute_force(spark, hot, ahead):
    rng = Random(3)
    left_rows = [
        (rng.choice(KEYS), rng.choice([20, rng.randrange(40)])) for _ in range(300)
    ]
    right_rows = [
        (rng.choice(KEYS), rng.randrange(5, 35), rng.choice("xy")) for _ in range(40)
    ]

    def find_match(key, time):
        candidates = [
            (t, v)
            for k, t, v in right_rows
            if k == key and (t >= time if ahead else t <= time)
        ]
        return (min if ahead else max)(candidates, default=None)

    joined_df = as_of_join(
        create_small_df(spark, left_rows, "key string, time int"),
        create_small_df(spark, right_rows, "key string, time int, value string"),
        ["key"],
        "time",
        hot=hot,
        ahead=ahead,
    )
    assert_same_rows(
        collect_sorted_rows(joined_df), [(*row, find_match(*row)) for row in left_rows]
    )


@pytest.mark.parametrize("shape", ["chain", "hub", "sparse", "empty"])
def test_connected_components_match_brute_force(spark, shape):
    rng = Random(4)
    edges = {
        "chain": list(pairwise(rng.sample(range(64), 64))),
        "hub": [(500, node) for node in range(501)],
        "sparse": [(rng.randrange(150), rng.randrange(150)) for _ in range(80)] * 2,
        "empty": [],
    }[shape]
    components = defaultdict(set)
    for src, dst in edges:
        merged = {src, dst} | components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    result_df = connected_components(
        create_small_df(spark, edges, "one int, other int")
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)
