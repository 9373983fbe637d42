"""Registry of the queries and streaming jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tidelake.analytics import queries as analytics
from tidelake.ingest import queries as ingest
from tidelake.learning import queries as learning
from tidelake.models import queries as models
from tidelake.plans import drills
from tidelake.plans import queries as plans
from tidelake.quality import queries as quality
from tidelake.streaming import events, payments, purchases, visits
from tidelake.streaming import queries as streaming

Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Reports read a warehouse or an extract. The other queries test-run a job against an extract.
REPORTS = _discover_queries(analytics, quality, learning) | {
    "user_history": models.user_history
}
QUERIES = _discover_queries(ingest, models, plans, drills, streaming) | REPORTS

STREAM_JOBS = {
    job.name: job
    for job in (
        events.staged_events_job(),
        events.event_windows_job(),
        payments.daily_revenue_job(),
        payments.user_value_job(),
        payments.quality_counts_job(),
        visits.visits_job(),
        purchases.purchase_match_job(),
    )
}


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
