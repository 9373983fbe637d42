"""Data quality rules. Errors block a table from being published; warnings are only recorded."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.joins import union_all
from tidelake.operators.sieve import BloomFilter
from tidelake.operators.summaries import build_summary_rows
from tidelake.quality.checks import ACCEPTED_VALUES, find_duplicate_keys, unknown_users
from tidelake.sources.schemas import EVENTS, TRANSACTIONS, USERS
from tidelake.warehouse import tables

ERROR = "error"
WARNING = "warning"


@dataclass(frozen=True)
class Rule:
    """A data quality test. `violations` is a row-level predicate or a query for failing rows."""

    name: str
    violations: Column | Callable[[DataFrame], DataFrame]
    severity: str = ERROR


@dataclass(frozen=True)
class Finding:
    """The result of evaluating a rule on a table, with the number of failing rows or keys."""

    table_name: str
    test_name: str
    severity: str
    failures: int

    @property
    def blocks(self) -> bool:
        return self.severity == ERROR and self.failures > 0

    def __str__(self) -> str:
        return f"{self.table_name} fails {self.test_name} {self.failures} times"


def unique(*keys: str) -> Rule:
    """Build a uniqueness rule for `keys`.

    Key hashes are compared first, so a table without duplicates shuffles only the hashes.
    """

    def find_duplicates(rows: DataFrame) -> DataFrame:
        return find_duplicate_keys(
            BloomFilter.of_repeats(rows, keys).caught(rows), keys
        )

    return Rule(f"unique_{'_'.join(keys)}", find_duplicates)


def not_null(column: str) -> Rule:
    return Rule(f"not_null_{column}", F.col(column).isNull())


def positive_rule(column: str) -> Rule:
    return Rule(f"positive_{column}", F.col(column) <= 0)


def accepted_values_rule(column: str) -> Rule:
    return Rule(f"accepted_{column}", ~F.col(column).isin(*ACCEPTED_VALUES[column]))


def max_length_rules(max_lengths: Mapping[str, int]) -> list[Rule]:
    return [
        Rule(f"length_{name}", F.length(name) > limit)
        for name, limit in max_lengths.items()
    ]


def known_user_rule(time: str, raw_users: DataFrame) -> Rule:
    return Rule("known_user_id", partial(unknown_users, time=time, raw_users=raw_users))


def get_error_rules(table: tables.Table) -> list[Rule]:
    """Return the rules for model invariants. A failure indicates a bug and aborts the run."""
    return {
        tables.STG_EVENTS: [
            unique("event_id"),
            *map(not_null, ["event_id", "user_id", "received_at"]),
        ],
        tables.STG_TRANSACTIONS: [
            unique("txn_id"),
            *map(not_null, ["txn_id", "amount", "created_at"]),
            positive_rule("amount"),
            accepted_values_rule("amount_tier"),
        ],
        tables.CURRENT_USERS: [unique("user_id"), not_null("user_id")],
        tables.FCT_DAILY_REVENUE: [
            unique(*tables.REVENUE_GRAIN),
            *map(not_null, [*tables.REVENUE_GRAIN, "gross_revenue"]),
            positive_rule("gross_revenue"),
        ],
        tables.DIM_USERS: [
            not_null("user_id"),
            not_null("user_tier"),
            accepted_values_rule("user_tier"),
        ],
    }[table]


def get_warning_rules(table: tables.Table, raw_users: DataFrame) -> list[Rule]:
    """Return the rules for upstream data expectations. Failures are recorded but non-blocking."""
    payment_max_lengths = {
        "txn_type" if name == "type" else name: limit
        for name, limit in TRANSACTIONS.max_lengths.items()
    }
    rules_by_table = {
        tables.STG_EVENTS: [
            known_user_rule("received_at", raw_users),
            *max_length_rules(EVENTS.max_lengths),
        ],
        tables.STG_TRANSACTIONS: [
            known_user_rule("created_at", raw_users),
            accepted_values_rule("status"),
            *max_length_rules(payment_max_lengths),
        ],
        tables.DIM_USERS: [unique("user_id"), *max_length_rules(USERS.max_lengths)],
    }
    return [replace(rule, severity=WARNING) for rule in rules_by_table.get(table, [])]


def evaluate(
    table: tables.Table, rows: DataFrame, rules: Sequence[Rule]
) -> list[Finding]:
    """Count the violations of every rule in one query. Row-level predicates share a single scan."""
    predicate_aggs = {
        rule.name: {"failures": F.count_if(rule.violations)}
        for rule in rules
        if isinstance(rule.violations, Column)
    }
    count_dfs = [
        rule.violations(rows).agg(
            F.lit(rule.name).alias("name"), F.count("*").alias("failures")
        )
        for rule in rules
        if rule.name not in predicate_aggs
    ]
    if predicate_aggs:
        count_dfs.append(build_summary_rows(rows, "name", predicate_aggs))
    failures = dict(union_all(count_dfs).collect())
    return [
        Finding(str(table), rule.name, rule.severity, failures[rule.name])
        for rule in rules
    ]
