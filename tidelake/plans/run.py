"""Pipeline runs: sequences of steps that stop at the first failure and leave an audit trail."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from tidelake.functions.times import utc_now
from tidelake.quality.rules import Finding, get_error_rules, evaluate, get_warning_rules
from tidelake.session import run_in_parallel, create_small_df
from tidelake.warehouse import MissingTable, Snapshot, Warehouse
from tidelake.warehouse.tables import RUN_STEPS, TEST_RESULTS, Table

logger = logging.getLogger(__name__)

# Possible outcomes of a step and its run.
DONE = "done"
STALE = "stale"
FAILED = "failed"
CRASHED = "crashed"

RETRIES = 2
RETRY_DELAY_SECONDS = 300

RUN_SCHEMA = "run_id string, run_name string, run_at timestamp_ntz"
STEP_SCHEMA = "position int, step string, outcome string, seconds double, detail string"
TEST_RESULT_SCHEMA = (
    "table_name string, test_name string, severity string, failures bigint"
)


class StepFailed(Exception):
    """Raised when data fails a blocking check. Unlike a crash, this should not be retried."""

    def __init__(self, outcome: str, reason: str):
        super().__init__(reason)
        self.outcome = outcome


class Run:
    """Context manager that tracks a pipeline run. Use as `with Run(...) as run`.

    `StepFailed` exits the block, sets `outcome` and is suppressed; other exceptions propagate. The
    steps and test results so far are always written to the audit layer. With `test_changes_only`,
    tests cover all stored rows for the keys a draft wrote, rather than the whole table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        now: datetime | None = None,
        *,
        test_changes_only: bool = False,
    ):
        self.warehouse = warehouse
        self.name = name
        self.now = now or utc_now()
        self.id = uuid.uuid4().hex
        self.first_version = warehouse.version()
        self.outcome = DONE
        self.stale_sources: list[str] = []
        self.findings: list[Finding] = []
        self._test_changes_only = test_changes_only
        self._steps: list[tuple] = []

    def __enter__(self) -> Run:
        return self

    def __exit__(self, kind, error, traceback) -> bool:
        append_tasks = [partial(self._append_log, RUN_STEPS, STEP_SCHEMA, self._steps)]
        if finding_rows := [astuple(finding) for finding in self.findings]:
            append_tasks.append(
                partial(
                    self._append_log, TEST_RESULTS, TEST_RESULT_SCHEMA, finding_rows
                )
            )
        self.warehouse.publish(*run_in_parallel(self.warehouse.spark, append_tasks))
        return isinstance(error, StepFailed)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Record the duration and outcome of the enclosed block."""
        start_time, detail = time.monotonic(), None
        try:
            yield
        except BaseException as error:
            self.outcome = error.outcome if isinstance(error, StepFailed) else CRASHED
            detail = str(error)
            raise
        finally:
            elapsed_seconds = time.monotonic() - start_time
            self._steps.append(
                (len(self._steps) + 1, name, self.outcome, elapsed_seconds, detail)
            )
            logger.info(
                "%s: %s after %.1f s. %s",
                name,
                self.outcome,
                elapsed_seconds,
                detail or "",
            )

    def test(
        self, snapshots: Sequence[Snapshot], raw_users: DataFrame | None = None
    ) -> None:
        """Test `snapshots` in one step, including warning-level tests if `raw_users` is given."""
        with self.step(f"test {_format_table_names(snapshots)}"):
            test_tasks = [
                partial(self._findings, snapshot, raw_users) for snapshot in snapshots
            ]
            findings = list(
                chain.from_iterable(run_in_parallel(self.warehouse.spark, test_tasks))
            )
            self.findings += findings
            if blocking_failures := [
                str(finding) for finding in findings if finding.blocks
            ]:
                raise StepFailed(FAILED, "; ".join(blocking_failures))

    def publish_tested(
        self, drafts: Sequence[Snapshot], raw_users: DataFrame | None = None
    ) -> None:
        """Test `drafts` and publish them atomically only if all blocking tests pass."""
        self.test(drafts, raw_users)
        with self.step(f"publish {_format_table_names(drafts)}"):
            self.warehouse.publish(*drafts)

    def failed_tests(self, table: Table) -> int | None:
        """Return the number of blocking tests `table` failed, or `None` if it was not tested."""
        table_findings = [
            finding for finding in self.findings if finding.table_name == str(table)
        ]
        return (
            sum(finding.blocks for finding in table_findings)
            if table_findings
            else None
        )

    def _findings(
        self, snapshot: Snapshot, raw_users: DataFrame | None
    ) -> list[Finding]:
        warning_rules = (
            [] if raw_users is None else get_warning_rules(snapshot.table, raw_users)
        )
        rules = [*get_error_rules(snapshot.table), *warning_rules]
        added = snapshot.only(snapshot.added)
        if not self._test_changes_only or added.files == snapshot.files:
            return evaluate(snapshot.table, snapshot.read(), rules)
        with snapshot.finding(added.read().select(*snapshot.table.keys)) as affected_df:
            return evaluate(snapshot.table, affected_df, rules)

    def _append_log(
        self, table: Table, entry_schema: str, entries: list[tuple]
    ) -> Snapshot:
        rows = [(self.id, self.name, self.now, *entry) for entry in entries]
        log_df = create_small_df(
            self.warehouse.spark, rows, f"{RUN_SCHEMA}, {entry_schema}"
        )
        return self.warehouse.snapshot(table).append(log_df)


def with_retries[Result](
    operation: Callable[[], Result],
    max_retries: int = RETRIES,
    delay_seconds: float = RETRY_DELAY_SECONDS,
) -> Result:
    """Call `operation`, retrying after a crash. This is safe as runs resume from stored state."""
    for _ in range(max_retries):
        try:
            return operation()
        except MissingTable:
            raise
        except Exception as error:
            logger.warning("retrying in %s s after: %s", delay_seconds, error)
            time.sleep(delay_seconds)
    return operation()


def _format_table_names(snapshots: Sequence[Snapshot]) -> str:
    return ", ".join(snapshot.table.name for snapshot in snapshots)
