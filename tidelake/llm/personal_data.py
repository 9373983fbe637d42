"""PII detection using regex matching, checksum validation and context keyword scoring.

Detection is a single column expression of built-in functions, with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.expressions import let, total
from tidelake.llm.frames import text_or_empty
from tidelake.llm.spans import select_by_rule, find_matches, replace_spans

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5

# Nearby keywords that raise the score of each PII kind, and keywords that lower it for all kinds.
CONTEXT_WORDS = {
    "email": "e-?mail|mailto|contact|kontakt|courriel|correo",
    "ip": "ip|ipv4|ipv6|address|host|server|client|login",
    "card": "card|credit|debit|visa|mastercard|amex|cvv|expires|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "ssn": "ssn|social security",
    "routing": "routing|aba",
    "mac": "mac|device|ethernet|bssid",
}
NEGATIVE_CONTEXT_WORDS = "version|release|isbn|order|invoice|serial|tracking|sku"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    return total(
        F.transform(F.split(digits, ""), lambda digit, i: term_fn(digit.cast("int"), i))
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = F.reverse(_extract_digits(match))
    return F.length(digits).between(13, 19) & (_digit_sum(digits, luhn_term) % 10 == 0)


def is_iban(match: Column) -> Column:
    """Validate the IBAN length and checksum: 1 mod 97 with the first four characters moved last."""

    def mod97_step(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    has_valid_checksum = F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1
    return F.length(rotated).between(15, 34) & has_valid_checksum


def is_routing_number(match: Column) -> Column:
    """Validate the ABA checksum: the nine digits, weighted 3, 7, 1, sum to a multiple of 10."""
    return _digit_sum(match, lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]) % 10 == 0


def is_ip_address(match: Column) -> Column:
    """Check that every IPv4 octet is at most 255."""
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return F.length(_extract_digits(match)).between(9, 15)


@dataclass(frozen=True)
class PiiDetector:
    """A regex that finds candidate spans of one `kind`, with a `score` before context adjustment.

    A match must pass the `confirm` validator, if set. Spans from a `base` detector are reported
    regardless of score. `hint` is a cheap regex prefilter: texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    base: bool = False
    hint: str = "[0-9]"


# The possessive quantifiers and lookbehinds do not change the matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        base=True,
        hint="@",
    ),
    PiiDetector(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, is_ip_address, base=True
    ),
    PiiDetector("card", r"[0-9](?:[ -]?+[0-9])++", 0.7, is_card_number, base=True),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, is_phone_number, base=True),
    # The greedy base patterns consume adjacent numbers and fail validation. These two are bounded.
    PiiDetector(
        "card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        0.6,
        is_card_number,
    ),
    PiiDetector(
        "phone", r"(?:\+1[ .-]?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])", 0.6
    ),
    PiiDetector(
        "phone",
        r"(?<![0-9+])[0-9]{2,5}(?:[ /.-][0-9]{2,8}){1,4}\b",
        0.3,
        is_phone_number,
    ),
    PiiDetector("ip", r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b", 0.6),
    PiiDetector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.9,
        is_iban,
    ),
    PiiDetector(
        "ssn", r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b", 0.4
    ),
    PiiDetector("routing", r"\b[0-3][0-9]{8}\b", 0.3, is_routing_number),
    PiiDetector(
        "mac", r"\b[0-9A-Fa-f]{2}([:-])(?:[0-9A-Fa-f]{2}\1){4}[0-9A-Fa-f]{2}\b", 0.4
    ),
)


def find_pii_spans(
    text: Column,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The personal data in `text`, as spans with `kind`, `score` and `is_base`.

    They are ordered by kind, as the detectors list them, and then by start. A span that is not a
    base one needs `min_score`, and is left out if it lies within the one before it of its kind.
    """
    kinds = list(dict.fromkeys(detector.kind for detector in detectors))
    hints = list(dict.fromkeys(detector.hint for detector in detectors))

    def find_candidates(hint_matches: Column) -> Column:
        should_search = [
            hint_matches[hints.index(detector.hint)] for detector in detectors
        ]
        patterns = [detector.pattern for detector in detectors]
        return find_matches(text, patterns, should_search, CONTEXT_CHARACTERS)

    def is_valid(candidate: Column) -> Column:
        checks = [
            d.confirm(candidate["match"]) if d.confirm else F.lit(True)
            for d in detectors
        ]
        return select_by_rule(candidate["rule"], checks)

    def score_candidate(candidate: Column) -> Column:
        rule = candidate["rule"]
        context = F.concat_ws(" ", candidate["before"], candidate["after"])
        boost = select_by_rule(
            rule,
            [_contains_keywords(context, CONTEXT_WORDS.get(d.kind)) for d in detectors],
        )
        adjustment = CONTEXT_WEIGHT * (
            boost - _contains_keywords(context, NEGATIVE_CONTEXT_WORDS)
        )
        score = F.round(F.lit([d.score for d in detectors])[rule] + adjustment, 2)
        span = F.struct(
            F.lit([d.kind for d in detectors])[rule].alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("score"),
            F.lit([d.base for d in detectors])[rule].alias("is_base"),
        )
        kind_index = F.lit([kinds.index(d.kind) for d in detectors])[rule]
        sort_key = F.array(kind_index, candidate["start"], -candidate["end"], rule)
        return F.struct(sort_key.alias("order"), span.alias("span"))

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            prev = F.get(spans, i - 1)
            is_distinct = (
                (i == 0) | (prev["kind"] != span["kind"]) | (prev["end"] < span["end"])
            )
            return span["is_base"] | is_distinct

        return F.filter(spans, should_keep)

    candidates = let(F.array(*(text.rlike(hint) for hint in hints)), find_candidates)
    ordered = F.sort_array(
        F.transform(F.filter(candidates, is_valid), score_candidate)
    )["span"]
    accepted = F.filter(
        ordered, lambda span: span["is_base"] | (span["score"] >= min_score)
    )
    return let(accepted, deduplicate_spans)


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` that `find_pii_spans` detects in its full text.

    Null and empty texts have no spans. Duplicate rows and rows with a null id are processed
    normally, extra columns are ignored, and empty input produces an empty result.
    """
    return docs.select(
        "doc_id", find_pii_spans(text_or_empty(), detectors, min_score).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    detectors: Sequence[PiiDetector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`, leaving other data unchanged."""
    spans = find_pii_spans(text_or_empty(), detectors, min_score)
    redacted = replace_spans(
        F.col("text"),
        spans,
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    return docs.withColumn("text", redacted)


def _contains_keywords(context: Column, keywords: str | None) -> Column:
    return (
        context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int") if keywords else F.lit(0)
    )
