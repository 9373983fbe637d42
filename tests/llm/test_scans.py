"""PII and secret scanning. All addresses, numbers and credentials are synthetic."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, create_documents_df
from tidelake.llm import queries
from tidelake.llm.personal_data import find_personal_data, redact_personal_data
from tidelake.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from tidelake.llm.trigram_index import (
    ANY_TEXT,
    build_index,
    find_candidates,
    build_trigram_query,
)
from tidelake.operators.joins import BROADCAST_BYTES_SETTING

CARD_NUMBER = "4111 1111 1111 1111"

PII_FRAGMENTS = [
    *"+ -.@(é🙂\n_",
    "a",
    "b.c",
    "@x.y",
    "1.2",
    "255",
    "256",
    "0000",
    CARD_NUMBER,
    "+4930123",
]
SECRET_FRAGMENTS = [
    *" :=\"'é🙂\nK",
    *["token", "PassWd", "api_key", "APIKEY", "ſecret", "secret="],
    *["AKIA", "ABCDEFGH", "0a1b2c3d4e5f"],
]


def generate_fuzz_texts(fragments, count):
    """Generate texts with near misses and adjacent or overlapping matches, plus one very long text."""
    rng = Random(6)
    sizes = [rng.randrange(30) for _ in range(count)] + [20_000]
    return ["".join(rng.choices(fragments, k=size)) for size in sizes]


def collect_matches(spark, find_spans, texts):
    spans = collect_by_doc_id(find_spans(create_documents_df(spark, texts)))
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans[n]["spans"]
        ]
        for n, text in enumerate(texts)
    ]


def extract_trigrams(text):
    normalized = re.sub(r"[^\x00-\x7F]", "?", text).lower()
    return {normalized[i : i + 3] for i in range(len(normalized) - 2)}


@pytest.mark.parametrize(
    ("query", "parts", "rules", "by_start"),
    [
        (queries.personal_data_spans, PII_FRAGMENTS, brute_force.PII_RULES, False),
        (queries.secret_spans, SECRET_FRAGMENTS, brute_force.SECRET_RULES, True),
    ],
    ids=["personal data", "secrets"],
)
def test_base_spans_match_brute_force_without_python_udfs(
    spark, tmp_path, query, parts, rules, by_start
):
    texts = generate_fuzz_texts(parts, 3000)
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = dict(
        enumerate(brute_force.span_report(text, rules, by_start) for text in texts)
    )
    assert all(any(row[f"n_{kind}"] for row in expected.values()) for kind in rules)
    result_df = query(spark, str(tmp_path))
    assert collect_by_doc_id(result_df, *expected[0]) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_extended_pii_rules_validate_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "my SSN is 123-45-6789": [("ssn", "123-45-6789")],
        "see 123-45-6789": [],
        "030 1234 5678 (Telefon)": [("phone", "030 1234 5678")],
        "routing 123456780, not 123456781": [("routing", "123456780")],
        "order (555) 555-0100": [],
        "+1 (555) 555-0100": [("phone", "+1 (555) 555-0100")],
        f"+1 (555) 555-0100 {CARD_NUMBER}": [
            ("card", CARD_NUMBER),
            ("phone", "+1 (555) 555-0100"),
        ],
    }
    assert collect_matches(spark, find_personal_data, list(cases)) == list(
        cases.values()
    )


def test_context_adjusts_score_without_dropping_base_span(spark):
    docs = create_documents_df(
        spark, ["version 1.2.3.4", "1.2.3.4", "1.2.3.4 is the server"]
    )
    scores = collect_sorted_rows(find_personal_data(docs), "doc_id", "spans.score")
    assert scores == [(0, [0.3]), (1, [0.6]), (2, [0.9])]


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        "@" + "a" * 300_000,
        "1 " * 150_000,
        "1-" * 150_000,
        "a@b" + ".c" * 150_000,
    ]
    assert list(map(len, collect_matches(spark, find_personal_data, texts))) == [
        0,
        0,
        0,
        1,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    pii_df = create_documents_df(
        spark, [f"\ufeff🙂 a@b.c\ufeff and {CARD_NUMBER}.", None, "plain"]
    )
    expected = [(0, "\ufeff🙂 [EMAIL]\ufeff and [CARD]."), (1, None), (2, "plain")]
    assert collect_sorted_rows(redact_personal_data(pii_df)) == expected
    secrets_df = create_documents_df(
        spark, [f"é token = '{'0a' * 15}zz' AKIA{'X' * 16}"]
    )
    assert collect_sorted_rows(redact_secrets(secrets_df), "text") == [
        ("é [REDACTED]' [REDACTED]",)
    ]


def test_extended_secret_rules_match_with_broadcast_disabled(spark, configure):
    configure(
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    format_pem_marker = "-----{} RSA PRIVATE KEY-----".format
    secrets = {
        "private_key": f"{format_pem_marker('BEGIN')}\nmade+up=\n{format_pem_marker('END')}",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "stripe": "sk_live_" + "x" * 24,
        "google": "AIza" + "x" * 35,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    }
    texts = [f"use {secret} here" for secret in secrets.values()] + [
        "ftp://me:pw@example.com"
    ]
    expected = [[pair] for pair in secrets.items()] + [[("url_password", "://me:pw@")]]
    assert collect_matches(spark, find_secrets, texts) == expected


def test_stored_index_contains_all_trigrams_and_selects_candidates(spark, tmp_path):
    texts = [
        "",
        "ab",
        "é Token=abcdefg",
        "oke ken tok",
        "token " * 200 + "end",
        "f" * 24,
    ]
    docs = create_documents_df(spark, texts)
    build_index(docs).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    postings = [
        (trigram, n)
        for n, text in enumerate(texts)
        for trigram in extract_trigrams(text)
    ]
    assert collect_sorted_rows(index) == sorted(postings)
    assert collect_sorted_rows(
        find_candidates(index, {7: build_trigram_query("token")})
    ) == [(2, [7]), (3, [7]), (4, [7])]

    def get_flagged_ids(rules, postings):
        return sorted(
            collect_by_doc_id(
                find_secrets(docs, rules, postings).where(F.size("spans") > 0)
            )
        )

    assert get_flagged_ids(RULES, index) == [2, 5]
    assert get_flagged_ids(RULES, index.limit(0)) == [5]
    assert get_flagged_ids([Rule("short", "ab")], index.limit(0)) == [1, 2]


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("ab?cd", ["abc bcd", "acd"]),
        ("(abc|xy[zw])+.*end", ["abc end", "xyz end", "xyw end"]),
        ("[0-9a-f]{24}", [""]),
        ("abc|x", [""]),
        ("(abc)*", [""]),
        (r"\p{L}abc", [""]),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, clauses):
    assert build_trigram_query(pattern) == {
        frozenset(clause.split()) for clause in clauses
    }
    assert (build_trigram_query(pattern) == ANY_TEXT) == (clauses == [""])


@pytest.mark.parametrize(
    "pattern",
    [
        "ab{2,5}c(de|f)?gh",
        "x[^a]yzé[ab]{2}w{4}v",
        "(ab|c+d)(e|fg){2}h",
        "(?:abc)?+d.ef",
    ],
)
@settings(database=None, derandomize=True, deadline=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    trigrams = extract_trigrams(data.draw(st.from_regex(pattern)))
    assert any(clause <= trigrams for clause in build_trigram_query(pattern))
