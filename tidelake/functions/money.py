"""Exact monetary arithmetic and tier classification for payments and users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CURRENCY = "USD"
TOTAL_TYPE = "decimal(38,4)"

# Exclusive lower bounds on payment amount. The first matching tier applies.
AMOUNT_TIER_BOUNDS = {"high": 1000, "medium": 100}
LOWEST_AMOUNT_TIER = "low"

# Inclusive lower bounds on user lifetime value. The first matching tier applies.
USER_TIER_BOUNDS = {"platinum": 10000, "gold": 1000, "silver": 100}
LOWEST_USER_TIER = "bronze"

AMOUNT_TIERS = (*AMOUNT_TIER_BOUNDS, LOWEST_AMOUNT_TIER)
USER_TIERS = (*USER_TIER_BOUNDS, LOWEST_USER_TIER)


def currency_code(currency: Column | str) -> Column:
    """Uppercase the currency code, using the default for nulls. Whitespace is not trimmed."""
    return F.upper(F.coalesce(currency, F.lit(DEFAULT_CURRENCY)))


def amount_tier(amount: Column) -> Column:
    """Return the tier for a payment amount."""
    cases = [F.when(amount > bound, tier) for tier, bound in AMOUNT_TIER_BOUNDS.items()]
    return F.coalesce(*cases, F.lit(LOWEST_AMOUNT_TIER))


def user_tier(lifetime_value: Column) -> Column:
    """Return a user's tier. Pass the unrounded lifetime value; null means no purchases."""
    cases = [
        F.when(lifetime_value >= bound, tier)
        for tier, bound in USER_TIER_BOUNDS.items()
    ]
    return F.coalesce(*cases, F.lit(LOWEST_USER_TIER))


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null `amount` with zero and cast to `TOTAL_TYPE`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate `amount` to an exact sum, or zero if there are no non-null values."""
    return coalesce_to_zero(F.sum(amount))


def round_to_cents(amount: Column | str) -> Column:
    """Round `amount` half up to two decimal places."""
    return F.round(amount, 2).cast("decimal(38,2)")


def mean_rounded_to_cents(amount_sum: Column, count: Column) -> Column:
    """Return the mean of positive amounts, rounded half up to two decimal places.

    Integer division avoids double rounding: a decimal average is already rounded, which can push
    a mean just below half a cent up to exactly half.
    """
    doubled_cents = amount_sum.cast("decimal(32,4)") * 200
    cents = F.call_function("div", doubled_cents + count, count * 2)
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(38,2)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
