"""Tests for the staging models and marts against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import at, make_payment, create_raw_df, make_user
from tidelake.models import marts, queries
from tidelake.models.staging import STAGED_TRANSACTIONS
from tidelake.sources.schemas import TRANSACTIONS, USERS
from tidelake.warehouse.tables import STG_EVENTS, STG_TRANSACTIONS

NOW = at("03-01")


def test_completed_flag_uses_raw_status(spark):
    rows = [
        make_payment("a"),
        make_payment("b", status=" Completed "),
        make_payment("c", status=None),
    ]
    staged_df = STAGED_TRANSACTIONS.all_versions(
        create_raw_df(spark, TRANSACTIONS, *rows)
    )
    assert collect_sorted_rows(staged_df, "txn_id", "status", "is_completed") == [
        ("a", "completed", True),
        ("b", "completed", False),
        ("c", None, False),
    ]


def test_daily_revenue_compares_with_previous_day_with_sales(spark):
    later_date = {"created_at": at("02-09")}
    raw_df = create_raw_df(
        spark,
        TRANSACTIONS,
        make_payment("a", "100"),
        make_payment("b", "1900", user_id=None, currency=None),
        make_payment("c", "3000", **later_date),
        make_payment("d", "7", currency="eur", **later_date),
        make_payment("e", "50", status="failed"),
    )
    mart_df = marts.build_daily_revenue(
        STAGED_TRANSACTIONS.all_versions(raw_df), NOW
    ).drop("_updated_at")
    assert_same_rows(
        collect_sorted_rows(mart_df),
        [
            (
                date(2024, 2, 1),
                "USD",
                2,
                1,
                2000,
                1000.0,
                1000.0,
                1810.0,
                1900,
                1,
                2000,
                None,
            ),
            (
                date(2024, 2, 9),
                "USD",
                1,
                1,
                3000,
                3000.0,
                3000.0,
                3000.0,
                3000,
                1,
                5000,
                0.5,
            ),
            (date(2024, 2, 9), "EUR", 1, 1, 7, 7.0, 7.0, 7.0, 0, 0, 7, None),
        ],
    )


def test_user_dimension_assigns_tier_before_rounding_and_keeps_duplicates(spark):
    raw_df = create_raw_df(
        spark,
        TRANSACTIONS,
        make_payment("a", "499.998", created_at=at("02-27 23:00")),
        make_payment("b", "499.998", created_at=at("02-28 01:00")),
        make_payment("c", "5000", user_id="stranger"),
    )
    users_df = create_raw_df(
        spark, USERS, make_user("u1"), make_user("u1"), make_user("idle")
    )
    dimension_df = marts.build_user_dimension(
        users_df, STAGED_TRANSACTIONS.all_versions(raw_df), NOW
    )
    columns = [
        "user_id",
        "lifetime_value",
        "user_tier",
        "tenure_days",
        "days_since_last_txn",
    ]
    buyer = ("u1", Decimal("1000.00"), "silver", 1, 2)
    assert collect_sorted_rows(dimension_df, *columns) == [
        ("idle", None, "bronze", None, None),
        buyer,
        buyer,
    ]
