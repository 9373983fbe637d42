"""Tests for the reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import at, make_event, make_payment, make_user, write_extract
from tidelake.analytics import queries as analytics
from tidelake.models import queries as models
from tidelake.quality import queries as quality


def day(month_and_day):
    return at(month_and_day).date()


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a report on only the given rows and collects the sorted result."""

    def run_report(query, *columns, **tables):
        return collect_sorted_rows(
            query(spark, write_extract(tmp_path, **tables)), *columns
        )

    return run_report


def test_funnel_counts_only_strictly_ordered_steps(report):
    view = "page_view"
    cart = "add_to_cart"
    checkout = "checkout"
    purchase = " Purchase"
    sessions = {
        "buys": [(view, 1), (cart, 2), (checkout, 3), (purchase, 4)],
        "carts too early, then again": [(cart, 0), (view, 1), (cart, 2), (purchase, 3)],
        "ties": [(view, 1), (cart, 1), (checkout, 2)],
        "never views": [(cart, 1), (checkout, 2), (purchase, 3)],
        None: [(view, 1)],
    }
    events = [
        make_event(
            "e",
            session_id=session_id,
            event_type=event_type,
            received_at=at(f"02-01 10:0{minute}"),
        )
        for session_id, steps in sessions.items()
        for event_type, minute in steps
    ]
    events.append(
        make_event("e", session_id="idle", event_type="login", received_at=at("02-02"))
    )
    assert report(analytics.purchase_funnel, raw_events=events * 2) == [
        (day("02-01"), 4, 3, 2, 1, 1, 1 / 3),
        (day("02-02"), 1, 0, 0, 0, 0, None),
    ]


def test_retention_counts_users_returning_after_inactive_week(report):
    visits = {
        "u1": ["01-07 23:59", "01-08"],
        "u2": ["01-01", "01-21"],
        "u3": ["01-09", "01-10"],
    }
    events = [
        make_event("e", user_id=user_id, received_at=at(ts))
        for user_id in visits
        for ts in visits[user_id]
    ]
    assert report(analytics.weekly_retention, raw_events=events) == [
        (day("01-01"), 0, 2, 2, 1.0),
        (day("01-01"), 1, 2, 1, 0.5),
        (day("01-01"), 2, 2, 1, 0.5),
        (day("01-08"), 0, 1, 1, 1.0),
    ]


def test_volume_anomalies_use_zero_filled_four_week_same_weekday_baseline(report):
    counts = {
        "at double": {"01-01": 4, "01-29": 2},
        "above double": {"01-08": 2, "01-22": 2, "01-29": 3},
        "at half": {"01-15": 8, "01-29": 1},
        "gone": {"01-22": 1},
        "other weekday": {"01-02": 9},
    }
    events = [
        make_event("e", event_type=event_type, received_at=at(ts))
        for event_type, daily_counts in counts.items()
        for ts, count in daily_counts.items()
        for _ in range(count)
    ]
    assert report(quality.volume_anomalies, raw_events=events) == [
        (day("01-29"), "above double", 3, 1.0, "high"),
        (day("01-29"), "at double", 2, 1.0, "normal"),
        (day("01-29"), "at half", 1, 2.0, "normal"),
        (day("01-29"), "gone", 0, 0.25, "low"),
    ]


def test_revenue_calendar_fills_gaps_and_uses_seven_day_lookback(report):
    sales = {"02-01": "10", "02-03": "5", "02-08": "25", "02-09": "1"}
    rows = [
        make_payment("t", amount, created_at=at(ts)) for ts, amount in sales.items()
    ]
    assert [
        row[1:] for row in report(analytics.revenue_calendar, raw_transactions=rows)
    ] == [
        (day("02-01"), 1, 10, 10, 10, None),
        (day("02-02"), 0, 0, 10, 10, None),
        (day("02-03"), 1, 5, 15, 15, None),
        *[
            (day(f"02-0{day_of_month}"), 0, 0, 15, 15, None)
            for day_of_month in range(4, 8)
        ],
        (day("02-08"), 1, 25, 30, 40, 1.5),
        (day("02-09"), 1, 1, 31, 41, None),
    ]


def test_cohort_revenue_is_averaged_over_all_cohort_users(report):
    users = [
        make_user("u1"),
        make_user("u1", created_at=at("02-05")),
        make_user("idle"),
    ]
    users += [make_user("x", created_at=None)]
    sales = [
        make_payment(
            "a", "4", created_at=at("01-31 23:59").replace(year=2023, month=12)
        ),
        make_payment("b", "6"),
        make_payment("b", "6"),
        make_payment("c", "99", user_id="x"),
    ]
    assert report(
        analytics.signup_cohorts, raw_users=users, raw_transactions=sales
    ) == [
        (day("01-01"), "USD", -1, 2, 1, 4, 2.0),
        (day("01-01"), "USD", 1, 2, 1, 12, 8.0),
    ]


def test_currency_conversion_uses_latest_revision_of_most_recent_prior_rate(report):
    quotes = [
        ("eur", "02-02", "1.1", "02-02"),
        ("EUR", "02-02", "1.23455", "02-09"),
        ("EUR", "02-03", "-1", "02-03"),
        ("EUR", "02-05", "7", "02-05"),
        ("USD", "02-01", "2", "02-01"),
    ]
    rates = [
        {
            "rate_id": rate_id,
            "currency": currency,
            "rate_date": day(rate_date),
            "usd_rate": Decimal(rate),
        }
        | {"published_at": at(published_at)}
        for rate_id, (currency, rate_date, rate, published_at) in enumerate(quotes)
    ]
    sales = [
        make_payment("too early", "50", currency="EUR"),
        make_payment("dollars", "99", currency=None),
        make_payment("on sunday", "1", currency="eur", created_at=at("02-04")),
        make_payment(
            "nobody", "1", currency="GBP", user_id=None, created_at=at("02-04")
        ),
    ]
    query = analytics.revenue_in_base_currency
    eur_in_usd = Decimal("1.2346")
    assert report(query, raw_transactions=sales, exchange_rates=rates) == [
        ("day", day("02-01"), None, 2, 1, 99, 99, None),
        ("day", day("02-04"), None, 2, 1, eur_in_usd, 99 + eur_in_usd, None),
        ("user", None, None, 1, 1, 0, None, None),
        ("user", None, "u1", 3, 1, 99 + eur_in_usd, None, "silver"),
    ]


def test_referrer_attribution_uses_seven_day_window(report):
    def make_referral(referrer, ts):
        return make_event(
            "e", properties=f'{{"referrer":"{referrer}"}}', received_at=at(ts)
        )

    events = [
        make_referral("mail", "01-01"),
        make_referral("search", "01-02"),
        make_referral("ad", "02-01"),
    ]
    sale_times = {"1": "01-02", "2": "01-09", "4": "01-09 00:00:01"}
    sales = [
        make_payment("t", amount, created_at=at(ts))
        for amount, ts in sale_times.items()
    ]
    tables = {"raw_events": events, "raw_transactions": sales}
    attributed_revenue = report(
        analytics.referrer_attribution, "referrer", "revenue", **tables
    )
    assert attributed_revenue == [(None, 4), ("search", 3)]


PLAN_CHANGES = [
    make_user("u1", properties='{"plan":"free"}'),
    make_user("u1", properties='{"plan":"free"}', updated_at=at("01-15")),
    make_user("u1", properties='{"plan":"pro"}', updated_at=at("02-01 10:00")),
]


def test_revenue_is_attributed_to_plan_at_time_of_sale(report):
    sales = [
        make_payment("a", "1", created_at=at("02-01 09:59")),
        make_payment("b", "2"),
    ]
    tables = {"raw_users": PLAN_CHANGES, "raw_transactions": sales}
    revenue_by_plan = report(
        analytics.revenue_by_plan_at_sale, "plan", "gross_revenue", **tables
    )
    assert revenue_by_plan == [("free", 1), ("pro", 2)]


def test_user_history_skips_unchanged_versions(report):
    columns = ["version", "plan", "valid_from", "valid_to"]
    assert report(models.user_history, *columns, raw_users=PLAN_CHANGES) == [
        (1, "free", at("01-01"), at("02-01 10:00")),
        (2, "pro", at("02-01 10:00"), None),
    ]


def test_rollup_subtotals_count_distinct_customers(report):
    sales = [
        make_payment("a", type="fee"),
        make_payment("b"),
        make_payment("c", created_at=at("01-05")),
    ]
    columns = ["level", "txn_month", "txn_type", "unique_customers", "gross_revenue"]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert report(analytics.revenue_rollup, *columns, raw_transactions=sales) == [
        ("currency", None, None, 1, 30),
        ("month", january, None, 1, 10),
        ("month", february, None, 1, 20),
        ("type", january, None, 1, 10),
        ("type", february, None, 1, 10),
        ("type", february, "fee", 1, 10),
    ]


def test_active_users_are_counted_over_rolling_7_and_28_day_windows(report):
    visits = {"01-01": "u1", "01-07": "u2", "01-08": "u2", "01-28": "u3", "01-29": "u3"}
    events = [
        make_event("e", user_id=user_id, received_at=at(ts))
        for ts, user_id in visits.items()
    ]
    assert report(analytics.active_users, raw_events=events) == [
        (day("01-01"), 1, 1, 1, 1, 1.0),
        (day("01-07"), 1, 2, 2, 1, 1 / 2),
        (day("01-08"), 1, 1, 2, 0, 1 / 2),
        (day("01-28"), 1, 1, 3, 1, 1 / 3),
        (day("01-29"), 1, 1, 2, 0, 1 / 2),
    ]


SESSION_EVENTS = [
    make_event("b", session_id="s", properties='{"page":"/a","duration_ms":"10.5"}'),
    make_event("a", session_id="s", properties='{"page":"/z"}'),
    make_event(
        "c", session_id="s", properties='{"page":"/a","duration_ms":31}', user_id="u2"
    ),
    make_event(
        "d", session_id="s", event_type="PURCHASE", received_at=at("02-01 11:00")
    ),
    make_event("d", event_type="purchase", received_at=at("02-01 11:59")),
]


def test_session_summary_uses_first_and_last_pages_as_entry_and_exit(report):
    assert report(analytics.session_summary, raw_events=SESSION_EVENTS) == [
        ("s", at("02-01 10:00"), at("02-01 11:00"), 4, 2, "/z", "/a", True)
    ]


def test_page_durations_are_rounded_before_interpolation(report):
    assert report(analytics.page_engagement, raw_events=SESSION_EVENTS) == [
        ("/a", 2, 2, 2, 21.0, 21.0, 30.0),
        ("/z", 1, 1, 0, None, None, None),
    ]


def test_hourly_activity_counts_rows_and_distinct_ids_separately(report):
    assert report(analytics.hourly_event_activity, raw_events=SESSION_EVENTS) == [
        (day("02-01"), 10, "page_view", 3, 3, 2, 1),
        (day("02-01"), 11, "purchase", 2, 1, 1, 1),
    ]


def test_activity_profile_breaks_event_type_ties_and_includes_inactive_users(report):
    users = [make_user("u1"), make_user("u1"), make_user("idle")]
    tables = {
        "raw_events": SESSION_EVENTS,
        "raw_transactions": [make_payment("a")],
        "raw_users": users,
    }
    assert report(analytics.user_activity_profile, **tables) == [
        ("idle", 0, 0, 0, 0, None, None, None),
        ("u1", 4, 1, 1, 1, at("02-01 11:59"), at("02-01 10:00"), "page_view"),
    ]


def test_top_customers_breaks_ties_by_id_and_includes_anonymous_sales_in_total(report):
    sales = [make_payment("t", "1", user_id=user_id) for user_id in "abcdefghijkk"]
    sales += [make_payment("t", "8", user_id=None)]
    columns = ["position", "user_id", "revenue_share"]
    assert report(analytics.top_customers, *columns, raw_transactions=sales) == [
        (1, "k", 0.1),
        *[(position, user_id, 0.05) for position, user_id in enumerate("abcdefghi", 2)],
    ]


TWO_CURRENCIES = {
    "raw_users": [make_user("u1"), make_user("u1")],
    "raw_transactions": [
        make_payment("a", "75"),
        make_payment("b", "25", currency="eur"),
        make_payment("c", "225", user_id="stranger"),
    ],
}


def test_main_currency_ties_are_broken_alphabetically(report):
    columns = ["user_id", "currency", "lifetime_value", "is_main_currency"]
    assert report(analytics.user_value_by_currency, *columns, **TWO_CURRENCIES) == [
        ("u1", "EUR", 25, True),
        ("u1", "USD", 75, False),
    ]


def test_user_tier_uses_total_across_currencies(report):
    columns = ["currency", "user_tier", "gross_revenue", "revenue_share"]
    assert report(analytics.revenue_by_user_tier, *columns, **TWO_CURRENCIES) == [
        ("EUR", "silver", 25, 1.0),
        ("USD", "silver", 75, 0.25),
        ("USD", "unknown", 225, 0.75),
    ]


def version(status, minute, ingestion_date):
    timestamps = {
        "updated_at": at(f"02-01 10:0{minute}"),
        "_ingested_at": at(ingestion_date),
    }
    return make_payment("a", status=status, metadata='{"method":"card"}', **timestamps)


# Out-of-order arrival: "completed" is newer than "failed" but was ingested before it.
VERSIONS = [
    version("pending", 0, "02-02"),
    version("Pending ", 1, "02-03"),
    version("completed", 4, "02-04"),
    version("failed", 2, "02-05"),
]


def test_transitions_follow_update_times_and_skip_unchanged_statuses(report):
    assert report(analytics.status_transitions, raw_transactions=VERSIONS * 2) == [
        ("failed", "completed", 1, 1, 120.0, 120.0),
        ("pending", "failed", 1, 1, 60.0, 60.0),
    ]


def test_out_of_order_versions_are_reported(report):
    assert report(analytics.out_of_order_versions, raw_transactions=VERSIONS) == [
        ("a", at("02-01 10:02"), "failed", 10, at("02-01 10:04"), "completed", 10)
    ]


def test_payment_outcomes_use_last_ingested_version(report):
    assert report(
        analytics.payment_outcomes, raw_transactions=[*VERSIONS, make_payment("b")]
    ) == [
        (day("01-29"), None, 1, 1, 0, 0, 0.0),
        (day("01-29"), "card", 1, 0, 1, 0, 1.0),
    ]


def test_reconciliation_assigns_each_raw_payment_to_one_category(report):
    rows = [
        *VERSIONS,
        make_payment("b", "7"),
        make_payment("b", "7"),
        make_payment("c", "-2"),
        make_payment("d", None),
    ]
    assert report(quality.layer_reconciliation, raw_transactions=rows) == [
        ("USD", "invalid", 2, -2),
        ("USD", "not_completed", 1, 10),
        ("USD", "revenue", 1, 7),
        ("USD", "superseded", 4, 37),
    ]


def test_duplicate_charges_require_different_ids_within_one_minute(report):
    sale_times = {"a": "10:00", "b": "10:01", "c": "10:02:00.000001"}
    sales = [
        make_payment(txn_id, created_at=at(f"02-01 {time}"))
        for txn_id, time in sale_times.items()
    ]
    columns = ["txn_id", "previous_txn_id", "gap_seconds"]
    rows = [*sales * 2, make_payment("d", "11")]
    assert report(analytics.duplicate_charges, *columns, raw_transactions=rows) == [
        ("b", "a", 60)
    ]


def test_accounts_are_linked_transitively_but_not_through_unknown_users(report):
    emails = {"a": " X@example.com", "b": "x@example.com", "c": "", "d": ""}
    visits = [
        ("b", "s1"),
        ("c", "s1"),
        ("stranger", "s1"),
        ("stranger", "s2"),
        ("d", "s2"),
    ]
    tables = {
        "raw_users": [
            make_user(user_id, email=email) for user_id, email in emails.items()
        ],
        "raw_events": [
            make_event("e", user_id=user_id, session_id=session_id)
            for user_id, session_id in visits
        ],
    }
    groups = report(analytics.linked_accounts, **tables)
    assert groups == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_completed_flag_gap_counts_space_padded_but_not_tab_padded_status(report):
    statuses = {"30": "completed", "10": " Completed", "99": "completed\t"}
    rows = [
        make_payment("t", amount, status=status) for amount, status in statuses.items()
    ]
    gaps = report(quality.completed_flag_gap, raw_transactions=rows)
    assert gaps == [(day("02-01"), "USD", 1, 1, 30, 10, 0.25)]


LATE_REFUND = {
    "raw_users": [make_user("u1")],
    "raw_transactions": [
        make_payment("a", "95"),
        make_payment("b", "5"),
        make_payment("b", "5", status="refunded", _ingested_at=at("02-20")),
    ],
}


def test_late_refund_restates_daily_revenue(report):
    assert report(models.late_arrivals, **LATE_REFUND) == [
        (day("02-01"), "USD", 2, 1, 100, 95, -5)
    ]


def test_late_refund_downgrades_user_tier(report):
    tier_changes = report(models.user_tier_changes, **LATE_REFUND)
    assert tier_changes == [("u1", 100, 95, "silver", "bronze", "down")]


def test_staging_rejects_list_all_reasons_and_flag_ids_with_valid_version(report):
    tables = {
        "raw_events": [
            make_event("e", user_id=None, received_at=None),
            make_event("kept", user_id=""),
        ],
        "raw_transactions": [make_payment("a"), make_payment("a", "0")],
    }
    columns = ["record_id", "reasons", "has_valid_version"]
    assert report(quality.staging_rejects, *columns, **tables) == [
        ("a", "non_positive_amount", True),
        ("e", "null_user_id,null_received_at", False),
    ]
