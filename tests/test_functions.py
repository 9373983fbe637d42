"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import at
from tidelake.functions import money, times, variants
from tidelake.functions.text import normalized
from tidelake.session import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that `column_fn` maps each key of `cases` to its value."""

    def assert_cases(sql_type, column_fn, cases):
        input_df = create_small_df(spark, zip(cases), f"value {sql_type}")
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_cases


def with_decimal_keys(cases):
    return {key and Decimal(key): value for key, value in cases.items()}


def test_amount_tier_lower_bounds_are_exclusive(check):
    cases = {"100": "low", "100.0001": "medium", "1000": "medium", "1000.0001": "high"}
    check("decimal(18,4)", money.amount_tier, with_decimal_keys(cases))


def test_user_tier_lower_bounds_are_inclusive(check):
    cases = {
        None: "bronze",
        "100": "silver",
        "999.996": "silver",
        "1e3": "gold",
        "1e4": "platinum",
    }
    check("decimal(18,4)", money.user_tier, with_decimal_keys(cases))


def test_currency_is_defaulted_and_upper_cased_but_not_trimmed(check):
    check(
        "string",
        money.currency_code,
        {None: "USD", "eur": "EUR", " gbp": " GBP", "": ""},
    )


def test_mean_rounded_to_cents_avoids_double_rounding(check):
    cases = {
        "5000": Decimal("0.01"),
        "4999.9999": Decimal("0.00"),
        "1005000": Decimal("1.01"),
    }
    check(
        "decimal(38,4)",
        lambda total: money.mean_rounded_to_cents(total, F.lit(10**6)),
        with_decimal_keys(cases),
    )


def test_normalizing_strips_spaces_but_not_tabs(check):
    check(
        "string",
        normalized,
        {" Page_View ": "page_view", "\tÉCHEC": "\téchec", None: None},
    )


def test_calendar_days_between_counts_date_boundaries(check):
    start = times.timestamp_ntz_literal(at("02-28 23:00"))
    cases = {at("02-28 23:59"): 0, at("02-29 01:00"): 1, at("03-01"): 2}
    check("timestamp_ntz", lambda end: times.calendar_days_between(start, end), cases)


def test_time_functions_ignore_session_time_zone_dst_gap(check):
    start = times.timestamp_ntz_literal(at("03-10 01:30"))
    check(
        "timestamp_ntz",
        lambda end: times.seconds_between(start, end),
        {at("03-10 03:30"): 7200},
    )
    periods = {
        at("03-10 02:44:59.999999"): at("03-10 02:30"),
        at("03-10 02:45"): at("03-10 02:45"),
    }
    check("timestamp_ntz", lambda timestamp: times.period_start(timestamp, 15), periods)


def test_weeks_start_on_monday(check):
    cases = {
        datetime(2023, 12, 31, 23): date(2023, 12, 25),
        at("01-01"): date(2024, 1, 1),
    }
    check("timestamp_ntz", times.week_of, cases)


def test_periods_must_divide_an_hour():
    with pytest.raises(ValueError, match="do not divide"):
        times.period_start("time", 25)


def test_parse_json_returns_null_for_malformed_input_or_duplicate_keys(check):
    # These invalid JSON strings are synthetic.
    invalid_json = [
        "",
        '{"a":',
        '{"a":1}x',
        '{"a":1} {"b":2}',
        '{"a":1,"a":2}',
        '{"o":{"a":1,"a":2}}',
    ]
    invalid_json += ['{"a":1},"b":5', '{"a":1}}]]junk', '{"a":1}},{"x":1']
    invalid_json += ["1,2", "1]", '1,"x"]', "[1", '"a']
    cases = {' {"b": 1, "a": [true]} ': '{"a":[true],"b":1}', "7": "7"} | dict.fromkeys(
        invalid_json
    )
    check("string", lambda text: F.to_json(variants.parse_json(text)), cases)


def test_string_field_lookup_is_top_level_and_case_sensitive(check):
    cases = {
        '{"k":"é"}': "é",
        '{"k":{"b":1,"a":2}}': '{"a":2,"b":1}',
        '{"k":false}': "false",
    }
    cases |= dict.fromkeys(['{"K":"x"}', '{"k":null}', '{"o":{"k":1}}', '["k"]'])
    check(
        "string",
        lambda text: variants.get_string_field(variants.parse_json(text), "k"),
        cases,
    )


def test_integer_field_rounds_half_away_from_zero_and_is_null_if_invalid(check):
    values = {"12.5": 13, "-12.5": -13, '"12.4"': 12, "1e3": 1000}
    values |= dict.fromkeys(['"n/a"', '""', "true", "[1]", "1e40"])
    cases = {f'{{"k":{text}}}': expected for text, expected in values.items()}
    check(
        "string",
        lambda text: variants.get_integer_field(variants.parse_json(text), "k"),
        cases,
    )
