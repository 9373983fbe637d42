"""User engagement reports: activity, pages, sessions, the purchase funnel and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.money import safe_divide
from tidelake.functions.times import week_of
from tidelake.operators.joins import lookup_join, union_all
from tidelake.operators.percentiles import exact_percentiles
from tidelake.session import checkpointed

# Ordered funnel steps, mapping each output column to the event type that completes the step.
FUNNEL_STEPS = {
    "viewed": "page_view",
    "carted": "add_to_cart",
    "checked_out": "checkout",
    "purchased": "purchase",
}


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events, users and sessions per hour and event type."""
    return events.groupBy("event_date", "event_hour", "event_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("event_id").alias("unique_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )


def page_engagement(events: DataFrame) -> DataFrame:
    """Compute views, unique users and duration statistics per page.

    The views are read twice, so they are checkpointed to avoid parsing their properties again.
    """
    page_views = events.filter(F.col("event_type") == "page_view")
    views = checkpointed(page_views.select("page", "user_id", "duration_ms")).dropna(
        subset="page"
    )
    page_stats = views.groupBy("page").agg(
        F.count("*").alias("views"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count("duration_ms").alias("timed_views"),
        F.avg(F.col("duration_ms").cast("double")).alias("avg_duration_ms"),
    )
    duration_percentiles = exact_percentiles(
        views,
        ["page"],
        "duration_ms",
        {"median_duration_ms": 0.5, "p95_duration_ms": 0.95},
    )
    return lookup_join(page_stats, duration_percentiles, ["page"])


def session_summaries(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, counts, entry and exit pages, and purchase flag."""
    page_visit = F.when(
        F.col("page").isNotNull(), F.struct("received_at", "event_id", "page")
    )
    sessions = events.filter(F.col("session_id").isNotNull()).groupBy("session_id")
    return sessions.agg(
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min(page_visit)["page"].alias("entry_page"),
        F.max(page_visit)["page"].alias("exit_page"),
        F.bool_or(F.col("event_type").eqNullSafe("purchase")).alias("purchased"),
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per day that reach each funnel step strictly after the previous step.

    Each step joins only its own event type to one row per session still in the funnel, which
    avoids collecting or sorting a session's events.
    """
    keys = ["session_id"]
    type_col = F.col("event_type")
    event_time = F.col("received_at")
    session_events = events.filter(F.col("session_id").isNotNull()).select(
        *keys, type_col, event_time
    )
    (first_step, first_event_type), *later_steps = FUNNEL_STEPS.items()
    reached = session_events.groupBy(*keys).agg(
        F.to_date(F.min(event_time)).alias("session_date"),
        F.min(F.when(type_col == first_event_type, event_time)).alias("reached_at"),
    )
    first_step_aggs = [
        F.count("*").alias("sessions"),
        F.count("reached_at").alias(first_step),
    ]
    step_counts = [reached.groupBy("session_date").agg(*first_step_aggs)]
    for step, event_type in later_steps:
        joined = lookup_join(
            session_events.filter(type_col == event_type), reached, keys, "inner"
        )
        eligible = joined.filter(event_time > F.col("reached_at"))
        reached = eligible.groupBy(*keys, "session_date").agg(
            F.min(event_time).alias("reached_at")
        )
        step_counts.append(
            reached.groupBy("session_date").agg(F.count("reached_at").alias(step))
        )

    count_aggs = [F.sum(column).alias(column) for column in ("sessions", *FUNNEL_STEPS)]
    daily = union_all(step_counts).groupBy("session_date").agg(*count_aggs).fillna(0)
    return daily.withColumn(
        "conversion_rate", safe_divide(F.col("purchased"), F.col("viewed"))
    )


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact counts of daily, trailing 7-day and 28-day active users, and new users.

    Each active day covers the span until the user's next one, so a user is counted once in any
    trailing window. Rows are aggregated by span before being exploded into calendar dates, which
    keeps the exploded row count independent of the number of users.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next = F.datediff(F.lead("event_date").over(user_window), "event_date")
    user_days = events.select("user_id", "event_date").distinct()
    spans = user_days.select(
        "event_date",
        F.lag("event_date").over(user_window).isNull().alias("is_first"),
        F.least(days_to_next, F.lit(28)).alias("span"),
    )
    age, user_count = F.col("age"), F.col("count")
    day_offsets = F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    exploded = spans.groupBy(*spans.columns).count().withColumn("age", day_offsets)
    daily = exploded.groupBy(F.date_add("event_date", age).alias("event_date")).agg(
        F.sum(F.when(age == 0, user_count)).alias("daily_users"),
        F.sum(F.when(age < 7, user_count)).alias("users_7d"),
        F.sum(user_count).alias("users_28d"),
        F.sum(F.when((age == 0) & F.col("is_first"), user_count).otherwise(0)).alias(
            "new_users"
        ),
    )
    stickiness = safe_divide(F.col("daily_users"), F.col("users_28d"))
    return daily.filter(F.col("daily_users").isNotNull()).withColumn(
        "stickiness", stickiness
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention rates, with cohorts defined by each user's first active week."""
    user_weeks = events.select(
        "user_id", week_of("event_date").alias("week")
    ).distinct()
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    activity = cohorts.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("active_users")
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    return activity.withColumn(
        "cohort_size", F.first("active_users").over(cohort_window)
    ).select(
        "cohort_week",
        "weeks_later",
        "cohort_size",
        "active_users",
        safe_divide(F.col("active_users"), F.col("cohort_size")).alias(
            "retention_rate"
        ),
    )
