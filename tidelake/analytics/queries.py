"""Report entry points. Each reads from a `folder` containing a warehouse or an extract."""

from pyspark.sql import DataFrame, SparkSession

from tidelake.analytics import (
    accounts,
    customers,
    engagement,
    exchange,
    payments,
    revenue,
    sketches,
)
from tidelake.models.inputs import Inputs
from tidelake.sources.schemas import EVENTS, TRANSACTIONS, USERS
from tidelake.warehouse import tables


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue and distinct customers by currency, month and payment type, with subtotals."""
    return revenue.rollup(Inputs(spark, folder).sales())


def revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report gap-filled daily revenue with trailing totals and week-over-week growth."""
    return revenue.gap_filled_daily_revenue(Inputs(spark, folder).sales())


def revenue_in_base_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily revenue and each buyer's lifetime value in USD, using daily exchange rates."""
    inputs = Inputs(spark, folder)
    return exchange.usd_revenue(inputs.sales(), inputs.exchange_rates())


def revenue_by_user_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue by user tier."""
    inputs = Inputs(spark, folder)
    return revenue.by_user_tier(inputs.sales(), inputs.raw(USERS))


def revenue_by_plan_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue by the buyer's plan at the time of sale, not their current plan."""
    inputs = Inputs(spark, folder)
    return revenue.by_plan_at_sale(inputs.sales(), inputs.raw(USERS))


def referrer_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute sales to the buyer's last-touch referrer within a seven-day lookback window."""
    inputs = Inputs(spark, folder)
    return revenue.revenue_by_last_referrer(inputs.sales(), inputs.events())


def user_value_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Report each user's lifetime value per currency."""
    inputs = Inputs(spark, folder)
    return customers.lifetime_value_by_currency(inputs.sales(), inputs.raw(USERS))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten highest-spending customers per month and currency."""
    return customers.top_spenders(Inputs(spark, folder).sales())


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Report buyers and revenue by monthly sign-up cohort and months since sign-up."""
    inputs = Inputs(spark, folder)
    return customers.signup_cohorts(inputs.sales(), inputs.raw(USERS))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report browsing and purchase metrics, with one row per known user."""
    inputs = Inputs(spark, folder)
    return customers.activity_profiles(
        inputs.raw(USERS), inputs.events(), inputs.sales()
    )


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or session."""
    inputs = Inputs(spark, folder)
    return accounts.find_linked_accounts(inputs.raw(USERS), inputs.raw(EVENTS))


def payment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly completion, failure and refund counts by payment method."""
    return payments.outcomes_by_method(Inputs(spark, folder).raw(TRANSACTIONS))


def out_of_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments whose latest version was overwritten by a late-arriving older version."""
    return payments.out_of_order_versions(Inputs(spark, folder).raw(TRANSACTIONS))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the count and duration of each payment status transition."""
    return payments.status_transitions(Inputs(spark, folder).raw(TRANSACTIONS))


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate charges with different IDs, which a merge by ID cannot deduplicate."""
    return payments.duplicate_charges(Inputs(spark, folder).raw(TRANSACTIONS))


def hourly_event_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, users and sessions per hour and event type."""
    return engagement.hourly_activity(Inputs(spark, folder).events())


def page_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report views, unique users and duration statistics per page."""
    return engagement.page_engagement(Inputs(spark, folder).events())


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each session's time range, counts, entry and exit pages, and purchase flag."""
    return engagement.session_summaries(Inputs(spark, folder).events())


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions per day that reach view, cart, checkout and purchase, in that order."""
    return engagement.purchase_funnel(Inputs(spark, folder).events())


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact counts of daily, 7-day and 28-day active users, and new users."""
    return engagement.active_users(Inputs(spark, folder).events())


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly retention rates for each week's cohort of new users."""
    return engagement.weekly_retention(Inputs(spark, folder).events())


def approx_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact daily revenue with approximate customer counts and percentiles in one pass."""
    return sketches.daily_revenue_estimates(Inputs(spark, folder).sales())


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily user sketches and use them to estimate daily, weekly and monthly active users."""
    inputs = Inputs(spark, folder)
    daily_sketches = sketches.daily_user_sketches(inputs.events())
    return sketches.active_user_estimates(
        inputs.store(tables.DAILY_USER_SKETCHES, daily_sketches)
    )
