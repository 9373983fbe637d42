"""Tests for the ML models: holdout accuracy, determinism and absence of data leakage."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.comparing import collect_sorted_rows
from tests.rows import at, make_payment, read_rows, write_extract
from tidelake.learning import queries
from tidelake.learning.logistic import INTERCEPT, LogisticModel, get_category_bucket
from tidelake.learning.queries import FORECAST_FROM, HOLD_OUT_FROM
from tidelake.session import create_small_df

# Maps each model's query to (prediction column, lower bound, upper bound).
PREDICTIONS = {
    queries.user_segments: ("segment", 0, 3),
    queries.lapse_prediction: ("lapse_probability", 0, 1),
    queries.payment_failure_risk: ("failure_probability", 1e-12, 1 - 1e-12),
    queries.revenue_forecast: ("forecast_revenue", 0, 1e30),
}


@pytest.fixture(scope="module")
def large_extract(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def valid_payments(large_extract):
    payments = pd.read_parquet(f"{large_extract}/raw_transactions.parquet").astype(
        {"amount": float}
    )
    payments["currency"] = payments.currency.fillna("USD").str.upper()
    return payments[(payments.amount > 0) & payments.created_at.notna()]


@pytest.fixture(scope="module")
def sales(valid_payments):
    return valid_payments[valid_payments.status == "completed"]


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_logistic_regression_recovers_true_weights_and_round_trips_through_table(spark):
    rng, rows = Random(7), []
    for _ in range(20_000):
        size = rng.gauss(0, 1)
        kind = rng.choice(["risky", None])
        odds = math.exp(-1 + 0.8 * size + 1.5 * (kind == "risky"))
        rows.append((size, kind, rng.random() < odds / (1 + odds)))
    train_df = create_small_df(spark, rows, "size double, kind string, failed boolean")
    model = LogisticModel.fit(train_df, "failed", ["size"], ["kind"])
    true_weights = {
        INTERCEPT: -1,
        ("size", None): 0.8,
        ("kind", get_category_bucket("risky")): 1.5,
    }
    assert model.weights == pytest.approx(true_weights, abs=0.1)
    assert LogisticModel.from_table(model.to_table(spark)) == model


def test_rare_category_gets_its_own_weight(spark):
    rows = [("rare", True)] * 40 + [("usual", i % 10 == 0) for i in range(20_000)]
    train_df = create_small_df(spark, rows, "kind string, failed boolean")
    weights = LogisticModel.fit(train_df, "failed", [], ["kind"]).weights
    assert (
        weights["kind", get_category_bucket("rare")]
        > weights["kind", get_category_bucket("usual")] + 2
    )


def test_failure_risk_does_not_clip_large_amounts(spark, tmp_path):
    before_cutoff = {"created_at": at("01-01")}
    rows = [make_payment(f"small {i}", "1", **before_cutoff) for i in range(20)]
    rows += [
        make_payment(f"large {i}", "50", status="failed", **before_cutoff)
        for i in range(20)
    ]
    rows += [make_payment("small, yet failed", "1", status="failed", **before_cutoff)]
    rows += [make_payment("large, yet fine", "5000000", **before_cutoff)]
    rows += [make_payment("a", "2e6"), make_payment("b", "3e6")]
    extract_dir = write_extract(tmp_path, raw_transactions=rows)
    lower_risk, higher_risk = collect_sorted_rows(
        queries.payment_failure_risk(spark, extract_dir), "failure_probability"
    )
    assert lower_risk < higher_risk


def test_forecast_uses_old_sales_and_is_robust_to_placeholder_dates(spark, tmp_path):
    def run_forecast(name, rows):
        extract_dir = write_extract(tmp_path / name, raw_transactions=rows)
        forecast_df = queries.revenue_forecast(spark, extract_dir)
        return [
            value for (value,) in collect_sorted_rows(forecast_df, "forecast_revenue")
        ]

    daily_sales = [
        make_payment("t", created_at=FORECAST_FROM - timedelta(days_ago))
        for days_ago in range(1, 120)
    ]
    assert run_forecast("plain", daily_sales) == pytest.approx([10] * 14)
    assert run_forecast("one more", [*daily_sales, daily_sales[-1]])[-1] > 10.1
    undated_sale = make_payment("t", created_at=datetime.min)
    assert run_forecast(
        "placeholder", [*daily_sales[:30], undated_sale]
    ) == pytest.approx([10] * 14)


def test_segmentation_raises_if_not_converged(spark, odd_extract, monkeypatch):
    monkeypatch.setattr("tidelake.learning.segments.MAX_PASSES", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        queries.user_segments(spark, odd_extract)


def test_segments_converge_with_inertia_no_higher_than_value_quartiles(
    spark, large_extract, sales
):
    users = (
        queries.user_segments(spark, large_extract)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    lifetime_value = users.lifetime_value.astype(float)
    assert lifetime_value.to_dict() == pytest.approx(
        sales.groupby("user_id").amount.sum().to_dict()
    )
    features = [
        np.log(users.total_transactions),
        np.log(lifetime_value),
        users.days_since_last_txn,
    ]
    points = pd.concat(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features],
        axis=1,
    )

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(users.segment).mean().to_numpy()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == users.segment).mean() >= 0.97
    assert compute_inertia(users.segment) <= compute_inertia(
        pd.qcut(lifetime_value.rank(method="first"), 4, labels=False)
    )
    assert list(lifetime_value.groupby(users.segment).mean().sort_values().index) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [(["5", "5"], [0, 0]), (["1", "1", "1.01", "1.02", "9000"], [0, 0, 1, 2, 3])],
)
def test_small_input_yields_one_segment_per_distinct_point(
    spark, tmp_path, amounts, segments
):
    rows = [
        make_payment("t", amount, user_id=f"u{i}") for i, amount in enumerate(amounts)
    ]
    segments_df = queries.user_segments(
        spark, write_extract(tmp_path, raw_transactions=rows)
    )
    assert [
        segment for _, segment in collect_sorted_rows(segments_df, "user_id", "segment")
    ] == segments


def test_lapse_prediction_auc_beats_recency_baseline(spark, large_extract, sales):
    buyers = (
        queries.lapse_prediction(spark, large_extract).toPandas().set_index("user_id")
    )
    prior_sales = sales[sales.created_at < HOLD_OUT_FROM]
    holdout_end = HOLD_OUT_FROM + timedelta(days=28)
    returning_ids = sales[
        sales.created_at.between(HOLD_OUT_FROM, holdout_end, inclusive="left")
    ].user_id
    assert (
        buyers.prior_sales.to_dict() == prior_sales.groupby("user_id").size().to_dict()
    )
    assert (buyers.lapsed == ~buyers.index.isin(returning_ids)).all()
    recency_auc = area_under_curve(buyers.days_since_last_txn, buyers.lapsed)
    assert area_under_curve(buyers.lapse_probability, buyers.lapsed) > recency_auc


def test_failure_risk_log_loss_beats_base_rate(spark, large_extract, valid_payments):
    scored = (
        queries.payment_failure_risk(spark, large_extract)
        .toPandas()
        .set_index("txn_id")
    )
    is_failed = valid_payments.status.str.strip(" ").str.lower() == "failed"
    versions = valid_payments.assign(failed=is_failed).groupby("txn_id")
    labels = versions.failed.any()
    is_train = versions.created_at.min() < HOLD_OUT_FROM
    assert scored.failed.to_dict() == labels[~is_train].to_dict()
    baseline_loss = log_loss(labels[is_train].mean(), scored.failed)
    assert log_loss(scored.failure_probability, scored.failed) < 0.98 * baseline_loss


def test_forecast_beats_seasonal_naive_baseline(spark, large_extract, sales):
    forecast = queries.revenue_forecast(spark, large_extract).toPandas()
    mean_sale = (
        sales[sales.created_at < FORECAST_FROM].groupby("currency").amount.mean()
    )
    daily_revenue = (
        sales.groupby(["currency", sales.created_at.dt.date]).amount.sum().to_dict()
    )
    assert len(forecast) == 14 * len(mean_sale)
    for row in forecast.itertuples():
        seasonal_lag = timedelta(
            weeks=1 + (row.txn_date - FORECAST_FROM.date()).days // 7
        )
        dates = (row.txn_date, row.txn_date - seasonal_lag)
        expected = [daily_revenue.get((row.currency, date), 0) for date in dates]
        assert [float(row.actual_revenue), float(row.naive_revenue)] == pytest.approx(
            expected
        )

    def compute_scaled_error(predicted):
        abs_errors = (
            predicted.astype(float) - forecast.actual_revenue.astype(float)
        ).abs()
        return (abs_errors / forecast.currency.map(mean_sale)).sum()

    assert compute_scaled_error(forecast.forecast_revenue) < compute_scaled_error(
        forecast.naive_revenue
    )


@pytest.mark.parametrize("query", PREDICTIONS, ids=lambda query: query.__name__)
def test_edge_case_predictions_are_in_bounds_and_independent_of_row_order(
    spark, tmp_path, odd_rows, odd_extract, empty_extract, query
):
    column, lower_bound, upper_bound = PREDICTIONS[query]
    predictions_df = query(spark, odd_extract)
    assert {
        lower_bound <= value <= upper_bound
        for (value,) in collect_sorted_rows(predictions_df, column)
    } == {True}
    for part in range(3):
        part_tables = {name: rows[::-1][part::3] for name, rows in odd_rows.items()}
        write_extract(tmp_path, part, **part_tables)
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        predictions_df
    )
    assert query(spark, empty_extract).isEmpty()


@pytest.mark.parametrize(
    ("query", "cutoff", "change"),
    [
        (queries.lapse_prediction, HOLD_OUT_FROM, {"user_id": "u1"}),
        (queries.payment_failure_risk, HOLD_OUT_FROM, {"status": "failed"}),
        (queries.revenue_forecast, FORECAST_FROM, {"amount": Decimal(7)}),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, tmp_path, samples, query, cutoff, change
):
    def build_extract(name, overrides):
        def build_rows(table, time_column):
            indexed_rows = enumerate(read_rows(samples / "sf0.001", table))
            rows = [row | {"txn_id": str(i)} for i, row in indexed_rows]
            return [
                row | overrides if (row[time_column] or at("01-01")) >= cutoff else row
                for row in rows
            ]

        return write_extract(
            tmp_path / name,
            raw_events=build_rows("raw_events", "received_at"),
            raw_transactions=build_rows("raw_transactions", "created_at"),
        )

    original_df = query(spark, build_extract("original", {}))
    modified_df = query(spark, build_extract("new", change))
    columns = [original_df.columns[0], PREDICTIONS[query][0]]
    assert collect_sorted_rows(original_df) != collect_sorted_rows(modified_df)
    assert collect_sorted_rows(original_df, *columns) == collect_sorted_rows(
        modified_df, *columns
    )
