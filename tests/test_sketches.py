"""Tests that approximate reports match brute-force results within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.rows import at, make_event, make_payment, read_rows, write_extract
from tidelake.analytics.queries import approx_active_users, approx_daily_revenue
from tidelake.quality.queries import EVENT_KEY_COLUMNS, approx_hot_keys


@pytest.fixture(scope="module")
def crowded_extract(tmp_path_factory):
    """Write a high-cardinality, multi-file extract so every sketch must estimate and merge."""
    rng = Random(6)
    extract_dir = tmp_path_factory.mktemp("crowded")

    def sample_user_id():
        return rng.choices(
            ["bot", "busy", str(rng.randrange(10**5))], [330, 12, 658]
        )[0]

    for part, day in enumerate(["01-31", "02-01", "02-01"]):
        events = [
            make_event("e", user_id=sample_user_id(), received_at=at(day))
            for _ in range(20_000)
        ]
        amounts = [f"{rng.lognormvariate(4, 2) + 1:.2f}" for _ in range(20_000)]
        sales = [
            make_payment("t", amount, user_id=sample_user_id(), created_at=at(day))
            for amount in amounts
        ]
        write_extract(extract_dir, part, raw_events=events, raw_transactions=sales)
    return str(extract_dir)


@pytest.fixture(params=["crowded_extract", "odd_extract", "empty_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def approx_distinct_count(user_ids):
    return pytest.approx(len(set(user_ids) - {None}), rel=0.05, abs=2)


def test_daily_revenue_has_exact_totals_and_estimates_within_tolerance(spark, extract):
    daily_sales = defaultdict(list)
    for row in read_rows(extract, "raw_transactions"):
        if (
            (row["amount"] or 0) > 0
            and row["created_at"]
            and row["status"] == "completed"
        ):
            currency = "USD" if row["currency"] is None else row["currency"].upper()
            daily_sales[row["created_at"].date(), currency].append(row)

    for result in approx_daily_revenue(spark, extract).collect():
        sales = daily_sales.pop((result.txn_date, result.currency))
        amounts = sorted(sale["amount"] for sale in sales)
        assert (result.txn_count, result.gross_revenue) == (len(amounts), sum(amounts))
        assert result.unique_customers == approx_distinct_count(
            sale["user_id"] for sale in sales
        )
        for quantile, estimate in (
            (0.5, result.median_order_value),
            (0.95, result.p95_order_value),
        ):
            min_rank = max(math.floor((quantile - 0.01) * len(amounts)), 1)
            max_rank = min(
                math.ceil((quantile + 0.01) * len(amounts) + 1), len(amounts)
            )
            assert (
                float(amounts[min_rank - 1]) <= estimate <= float(amounts[max_rank - 1])
            )
    assert not daily_sales


def test_approx_active_users_counts_each_user_once_per_period(spark, extract):
    users_by_period = defaultdict(list)
    for row in read_rows(extract, "raw_events"):
        if row["user_id"] is not None and row["received_at"]:
            day = row["received_at"].date()
            users_by_period["day", day].append(row["user_id"])
            users_by_period["week", day - timedelta(day.weekday())].append(
                row["user_id"]
            )
            users_by_period["month", day.replace(day=1)].append(row["user_id"])

    for result in approx_active_users(spark, extract).collect():
        user_ids = users_by_period.pop((result.grain, result.period_start))
        assert (result.event_count, result.active_users) == (
            len(user_ids),
            approx_distinct_count(user_ids),
        )
    assert not users_by_period


def test_approx_hot_keys_finds_all_frequent_values_and_excludes_rare_values(
    spark, extract
):
    rows = read_rows(extract, "raw_events")
    column_values = [
        (column, row[column]) for row in rows for column in EVENT_KEY_COLUMNS
    ]
    counts = Counter(pair for pair in column_values if pair[1] is not None)
    for hot_key in approx_hot_keys(spark, extract).collect():
        exact_count = counts.pop((hot_key.column_name, hot_key.value))
        assert hot_key.total_rows == len(rows)
        assert exact_count >= 0.005 * len(rows)
        assert abs(hot_key.estimated_rows - exact_count) <= 0.0025 * len(rows)
    assert all(count < 0.01 * len(rows) for count in counts.values())
