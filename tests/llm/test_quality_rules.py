"""Check text statistics against brute force, and robust covariance estimates against NumPy."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparing import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_text
from tidelake.llm.quality_rules import apply_quality_rules, compute_text_statistics
from tidelake.llm.robust_covariance import fit_mcd
from tidelake.session import create_small_df


def test_statistics_match_brute_force_without_python_udfs(spark):
    rng, fragments = Random(7), [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "🙂#",
        "\x85|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    texts += ["a " * count for count in (4, 5, 6, 50_000)]
    expected = dict(enumerate(map(brute_force.text_statistics, texts)))
    for counts in expected.values():
        del counts["base_failed"]
    stats_df = compute_text_statistics(create_documents_df(spark, texts))
    assert collect_by_doc_id(stats_df, *expected[0]) == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(stats_df))


def test_mcd_is_robust_to_outliers_and_minimizes_determinant(spark):
    rng = np.random.default_rng(8)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    large = np.vstack(
        [rng.multivariate_normal([3, -2], covariance, 4000), [[6, -5]] * 400]
    )
    small = np.vstack([rng.normal(size=(9, 2)), rng.normal(9, 1, size=(3, 2))])
    groups = {
        "large": large,
        "small": small,
        "flat": np.ones((20, 2)),
        "too small": small[:5],
    }
    rows = [
        (name, vector.tolist())
        for name, vectors in groups.items()
        for vector in vectors
    ]
    df = create_small_df(spark, rows, "group string, vector array<double>")
    estimates = dict(fit_mcd(df, [1e-3, 1e-3], support=0.75, min_rows=10).collect())

    assert set(estimates) == {"large", "small", "flat"}
    assert estimates["large"].center == pytest.approx([3, -2], abs=0.1)
    assert np.linalg.inv(estimates["large"].precision) == pytest.approx(
        covariance, abs=0.25
    )
    best_subset = min(
        combinations(small, 9),
        key=lambda subset: np.linalg.det(np.cov(np.array(subset).T)),
    )
    assert estimates["small"].center == pytest.approx(np.mean(best_subset, axis=0))
    assert np.array(estimates["flat"].precision) == pytest.approx(1e6 * np.eye(2))


def test_detects_outliers_per_source(spark):
    rng = Random(9)

    def make_table_text():
        return " | ".join(generate_text(rng, 100).split())

    texts = [("blog", generate_text(rng, rng.randint(20, 300))) for _ in range(300)]
    texts += [(None, make_table_text()) for _ in range(60)]
    n_inliers = len(texts) + 1
    texts += [
        ("tiny", generate_text(rng, 100)),
        ("tiny", make_table_text()),
        ("blog", make_table_text()),
    ]
    texts += [
        ("blog", generate_text(rng, 100).upper()),
        (None, generate_text(rng, 100)),
        ("blog", "short"),
    ]
    rows = [(n, text, "north", source) for n, (source, text) in enumerate(texts)]
    docs = create_small_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    results = collect_by_doc_id(apply_quality_rules(docs))
    assert {n for n, row in results.items() if not row["kept"]} == set(
        range(n_inliers, len(texts))
    )
    assert [n for n, row in results.items() if row["base_failed"]] == [len(texts) - 1]
