"""Finding and replacing spans of a text with built-in functions alone.

A span is a struct with `start` and `end` in code points from 0, the end exclusive. Everything here
works within one row, so nothing is shuffled, and no step rereads the text for each match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.llm.expressions import let, running_totals

# Decoding drops a leading byte order mark. This one goes in place of any that the text has itself.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_matches(
    text: Column, patterns: Sequence[str], is_wanted: Sequence[Column], context: int = 0
) -> Column:
    """The leftmost non-overlapping matches of each of `patterns` whose `is_wanted` holds.

    Each is a span with `rule`, the number of its pattern, and the text of the `match`. `before`
    and `after` hold up to `context` characters around it, as far as that pattern's next match.
    No pattern may match the empty text.
    """

    def cut_by(rule: int, pattern: str) -> Column:
        def with_gaps(matches: Column) -> Column:
            gaps = F.split(text, pattern).alias("gaps")
            parts = F.struct(F.lit(rule).alias("rule"), matches.alias("matches"), gaps)
            return F.when(F.size(matches) > 0, parts)

        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        return F.when(is_wanted[rule], let(matches, with_gaps))

    def located(cut: Column) -> Column:
        matches, gaps = cut["matches"], cut["gaps"]
        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            running_totals(strides),
            lambda end, i: F.struct(
                cut["rule"].alias("rule"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("match"),
                F.right(gaps[i], F.lit(context)).alias("before"),
                F.left(gaps[i + 1], F.lit(context)).alias("after"),
            ),
        )

    cuts = F.array(*(cut_by(rule, pattern) for rule, pattern in enumerate(patterns)))
    return F.flatten(F.transform(F.filter(cuts, lambda cut: cut.isNotNull()), located))


def select_by_rule(rule: Column, values: Sequence[Column]) -> Column:
    """The value at position `rule`. The others are not computed."""
    chosen = F.when(rule == 0, values[0])
    for number, value in enumerate(values[1:], 1):
        chosen = chosen.when(rule == number, value)
    return chosen


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """`text` with each span replaced. Spans that overlap are replaced together, as their first.

    Without spans the text is returned as it is, null included.
    """

    def excerpt(encoded: Column, start: Column, end: Column) -> Column:
        piece = F.substring(
            encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), piece), "UTF-32")

    def rebuilt(found: Column, ends: Column, encoded: Column) -> Column:
        def up_to(span: Column, i: Column) -> Column:
            resume = F.coalesce(F.get(ends, i - 1), F.lit(0))
            piece = F.concat(excerpt(encoded, resume, span["start"]), replacement(span))
            return F.when(span["start"] >= resume, piece)

        in_order = F.array_sort(
            found, lambda a, b: F.signum(a["start"] - b["start"]).cast("int")
        )
        rest = excerpt(encoded, F.element_at(ends, -1), F.length(encoded) / 4)
        return F.concat(F.array_join(F.transform(in_order, up_to), ""), rest)

    def of(found: Column) -> Column:
        # In UTF-32 a position is found at once, where UTF-8 has to be read from its beginning.
        changed = let(
            F.encode(text, "UTF-32"),
            lambda encoded: let(
                F.sort_array(found["end"]), lambda e: rebuilt(found, e, encoded)
            ),
        )
        return F.when(F.size(found) > 0, changed).otherwise(text)

    return let(spans, of)
