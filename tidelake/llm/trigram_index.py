"""An inverted index of character trigrams for finding candidate documents for a regex.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Both indexed texts and
queries are lowercased, with every non-ASCII character replaced by `?`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.expressions import let
from tidelake.llm.frames import text_or_empty

# Disjunctive normal form: a text matches if it contains all trigrams of at least one clause.
Query = frozenset[frozenset[str]]
ANY_TEXT: Query = frozenset({frozenset()})

# Queries exceeding these limits are relaxed, which adds false positives but no false negatives.
MAX_CLASS_CHARACTERS = 8
MAX_ALTERNATIVES = 32

_STRIP_TRIGRAMS = 256
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


def build_index(docs: DataFrame) -> DataFrame:
    """Return the distinct (`trigram`, `doc_id`) postings of `docs`. Null texts produce none.

    Store the result to reuse it in later scans. If it is queried directly, Spark pushes the
    trigram filter down, so only the requested postings are shuffled.
    """

    def split_into_chunks(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(data) - 2, F.lit(_STRIP_TRIGRAMS))
        return F.transform(
            starts, lambda start: F.substring(data, start, _STRIP_TRIGRAMS + 2)
        )

    # Binary values allow constant-time indexing, and chunking keeps the exploded rows small.
    normalised = F.lower(F.regexp_replace(text_or_empty(), r"[^\x00-\x7F]", "?")).cast(
        "binary"
    )
    chunks = let(
        normalised, lambda data: F.when(F.length(data) >= 3, split_into_chunks(data))
    )
    return (
        docs.select("doc_id", F.explode(chunks).alias("strip"))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("strip") - 2)))
        .select(F.substring("strip", "at", 3).cast("string").alias("trigram"), "doc_id")
        .distinct()
    )


def find_candidates(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each `doc_id` matching any of `queries`, with the matching query ids as `rules`.

    The postings of all queries are intersected in a single aggregation, with group size bounded
    by the number of queried trigrams.
    """

    def matches_query(query: Query) -> Column:
        clauses = F.array(
            *(F.lit(sorted(clause)) for clause in sorted(query, key=sorted))
        )
        return F.exists(
            clauses, lambda clause: F.size(F.array_except(clause, "trigrams")) == 0
        )

    query_trigrams = sorted(
        {
            trigram
            for query in queries.values()
            for clause in query
            for trigram in clause
        }
    )
    postings = index.filter(F.col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("trigrams")
    )
    matches = F.array(
        *(F.when(matches_query(query), rule) for rule, query in queries.items())
    )
    rules = F.array_compact(matches.cast("array<int>"))
    return doc_trigrams.select("doc_id", rules.alias("rules")).filter(
        F.size("rules") > 0
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for `pattern`.

    The pattern is parsed by Python's regex parser, so it should mean the same in Java and Python.
    Returns `ANY_TEXT` if Python cannot parse it or no more selective query can be derived.
    """
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return ANY_TEXT


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    """Return the exact set of strings `nodes` can match if small, otherwise a query they satisfy."""
    query, strings, is_exact = ANY_TEXT, {""}, True
    for node in nodes:
        part = _analyse_node(*node)
        if isinstance(part, set) and len(strings) * len(part) <= MAX_ALTERNATIVES:
            strings = {left + right for left in strings for right in part}
            continue
        query = _and_queries(query, _as_query(strings))
        is_exact = False
        if isinstance(part, set):
            strings = part
        else:
            query, strings = _and_queries(query, part), {""}
    return strings if is_exact else _and_queries(query, _as_query(strings))


def _analyse_node(opcode: int, argument: object) -> set[str] | Query:
    if opcode == syntax.LITERAL:
        return _analyse_node(syntax.RANGE, (argument, argument))
    if opcode == syntax.RANGE and argument[1] < 128:
        return {
            chr(code_point).lower()
            for code_point in range(argument[0], argument[1] + 1)
        }
    if opcode == syntax.IN:
        members = _or_queries([_analyse_node(*member) for member in argument])
        return members if len(members) <= MAX_CLASS_CHARACTERS else ANY_TEXT
    if opcode == syntax.BRANCH:
        return _or_queries([_analyse_sequence(branch) for branch in argument[1]])
    if opcode == syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _or_queries([{""}, _analyse_sequence(body)])
        prefix = _analyse_sequence(list(body) * min(min_repeats, 3))
        return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
    return {""} if opcode in _ZERO_WIDTH else ANY_TEXT


def _or_queries(parts: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(part, set) for part in parts):
        return set().union(*parts)
    return _simplify_clauses(reduce(frozenset.union, map(_as_query, parts)))


def _and_queries(left_query: Query, right_query: Query) -> Query:
    combined = _simplify_clauses(
        {left | right for left in left_query for right in right_query}
    )
    return (
        combined
        if len(combined) <= max(MAX_ALTERNATIVES, len(right_query))
        else left_query
    )


def _as_query(part: set[str] | Query) -> Query:
    if not isinstance(part, set):
        return part
    return _simplify_clauses(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in part}
    )


def _simplify_clauses(clauses: set[frozenset[str]] | Query) -> Query:
    """Remove redundant clauses that are strict supersets of another clause."""
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )
