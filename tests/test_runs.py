"""Tests for setup, scheduled runs and table maintenance."""

from datetime import date

import pytest
from tests.rows import (
    at,
)
from tidelake.models.marts import build_daily_revenue
from tidelake.plans import maintenance, restate
from tidelake.plans.catch_up import catch_up
from tidelake.plans.run import with_retries
from tidelake.warehouse import tables

NOW = at("02-01 10:35")


def failures(run):
    return {
        (finding.severity, finding.test_name)
        for finding in run.findings
        if finding.failures
    }


def test_failing_run_raises_after_two_retries():
    attempts = []

    def always_fail():
        attempts.append(len(attempts) + 1)
        raise OSError("unreachable")

    with pytest.raises(OSError, match="unreachable"):
        with_retries(always_fail, delay_seconds=0)
    assert attempts == [1, 2, 3]
