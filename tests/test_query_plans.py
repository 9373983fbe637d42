"""Tests for the query plan properties needed to scale to large, skewed tables."""

import re

import pytest

from tests.comparing import assert_matches_sql, get_physical_plan
from tidelake.analytics import queries as analytics
from tidelake.catalog import QUERIES, REPORTS
from tidelake.equivalent_sql import sql_for
from tidelake.models import marts
from tidelake.models.inputs import Inputs
from tidelake.operators.timeline import HOT_KEY_ROWS_SETTING
from tidelake.sources.extract import AS_OF, LAST_RUN, Extract
from tidelake.sources.schemas import EVENTS

NON_ML_REPORTS = [
    name for name, query in REPORTS.items() if "learning" not in query.__module__
]
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "collect_list",
)


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the plans of written or checkpointed DataFrames, which the final plan omits."""
    captured_plans = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def capture_plan(df):
        captured_plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(capture_plan(df))))
    return captured_plans


@pytest.mark.parametrize("name", NON_ML_REPORTS)
def test_reports_avoid_cross_joins_collect_list_and_python_udfs(
    spark, odd_extract, plans, name
):
    plans.append(get_physical_plan(REPORTS[name](spark, odd_extract)))
    assert any(odd_extract in plan for plan in plans)
    assert [
        operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in "".join(plans)
    ] == []


def test_revenue_mart_pushes_down_filters_and_prunes_columns(spark, odd_extract):
    plan = get_physical_plan(
        marts.build_daily_revenue(Inputs(spark, odd_extract).transactions(), AS_OF)
    )
    scans = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema: (.*)", plan)
    assert scans
    for filters, columns in scans:
        assert "GreaterThan(amount,0" in filters and "status,completed" in filters
        assert "metadata" not in columns and "updated_at" not in columns


def test_high_water_mark_filter_is_pushed_down(spark, odd_extract):
    incremental_df = Extract(spark, odd_extract).raw(EVENTS, after=LAST_RUN)
    assert "GreaterThan(_ingested_at,2024-02-15" in get_physical_plan(incremental_df)


def test_properties_are_parsed_once_and_only_where_they_are_used(spark, odd_extract):
    assert (
        get_physical_plan(Inputs(spark, odd_extract).events()).count("parseJson") == 1
    )
    assert (
        get_physical_plan(analytics.referrer_attribution(spark, odd_extract)).count(
            "parseJson"
        )
        == 1
    )
    assert "properties" not in get_physical_plan(
        analytics.active_users(spark, odd_extract)
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_charges",
        "referrer_attribution",
        "revenue_by_plan_at_sale",
        "status_transitions",
        "user_history",
    ],
)
def test_splitting_hot_keys_preserves_results(spark, configure, odd_extract, name):
    configure({HOT_KEY_ROWS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        QUERIES[name](spark, odd_extract), sql_for(QUERIES[name]), odd_extract
    )
