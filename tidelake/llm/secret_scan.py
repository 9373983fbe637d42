"""Secret scanning: a trigram index finds candidates for each rule, and its regex verifies them.

Only built-in functions run on the executors. Each document is checked only against patterns it
could match, so extra rules are cheap. Rules without required trigrams run on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.spans import select_by_rule, find_matches, replace_spans
from tidelake.llm.trigram_index import (
    ANY_TEXT,
    build_index,
    find_candidates,
    build_trigram_query,
)
from tidelake.operators.joins import lookup_join, prepare_lookup

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A regex for one `kind` of secret. If `confirm` is set, a match must also contain that pattern."""

    kind: str
    pattern: str
    confirm: str | None = None


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[a-z0-9+/_.=-]++""",
        confirm=r"""^[^:=]++[:=] *+["']?+.{6}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)

# The published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}+|github_pat_[A-Za-z0-9_]{22,}+)"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}+"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}+"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"(?<=[a-z])://[^\s:/@]++:[^\s/@]++@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans` (`kind`, `start`, `end`), sorted by start, then rule.

    `index` is a precomputed `build_index` result for these documents, built on the fly if omitted.
    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows and rows
    with a null id are scanned as usual, extra columns are ignored, and empty input gives no rows.
    """
    return _scan_documents(docs, rules, index).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each secret in `docs` with `[REDACTED]`, preserving all rows and columns."""
    redacted_text = replace_spans(
        F.col("row.text"), F.col("spans"), lambda _: F.lit(REDACTED)
    )
    scanned = _scan_documents(docs, rules, index)
    return scanned.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Find each document's `spans`, nesting its columns in a `row` struct to avoid name collisions."""
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != ANY_TEXT
    }
    candidates = find_candidates(
        build_index(docs) if index is None else index, indexed_queries
    )
    nested_docs = docs.select("doc_id", F.struct("*").alias("row"))
    nested_docs = lookup_join(
        nested_docs,
        prepare_lookup(candidates, row_bytes=48 + 4 * len(rules)),
        ["doc_id"],
    )

    def is_confirmed(match: Column) -> Column:
        checks = [
            match["match"].rlike(r.confirm) if r.confirm else F.lit(True) for r in rules
        ]
        return select_by_rule(match["rule"], checks)

    def to_sort_key(match: Column) -> Column:
        return F.struct(*(match[name].alias(name) for name in ("start", "rule", "end")))

    def to_span(match: Column) -> Column:
        kind = F.lit([rule.kind for rule in rules])[match["rule"]]
        return F.struct(
            kind.alias("kind"), *(match[name].alias(name) for name in ("start", "end"))
        )

    is_candidate = [
        (
            F.array_contains("rules", rule_id)
            if rule_id in indexed_queries
            else F.lit(True)
        )
        for rule_id in queries
    ]
    matches = find_matches(
        F.col("row.text"), [rule.pattern for rule in rules], is_candidate
    )
    sorted_matches = F.sort_array(
        F.transform(F.filter(matches, is_confirmed), to_sort_key)
    )
    return nested_docs.withColumn("spans", F.transform(sorted_matches, to_span))
