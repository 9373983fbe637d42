"""Quality filtering with two fixed thresholds, then outlier detection per language and source.

Text statistics are computed with built-in functions. A robust mean and covariance estimate for each
language and source is then used to reject multivariate outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.expressions import covered_length, let
from tidelake.llm.frames import select_text_columns
from tidelake.llm.robust_covariance import (
    chi_square_quantile,
    max_estimate_row_bytes,
    fit_mcd,
    squared_distance,
)
from tidelake.operators.joins import lookup_join, prepare_lookup
from tidelake.session import checkpointed

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Feature expressions and their minimum standard deviations. Square roots stabilise the variance of
# proportions. Most texts have no symbols or repeats, so without these floors a single occurrence
# would give an infinite distance.
FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.10,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_non_letters / word_chars)": 0.10,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

# A document is compared with the first of these groups that is large enough.
GROUPING_LEVELS = (("lang", "source"), ("lang",), ())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_text_statistics(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's `doc_id`, `extra_cols` and counts over its full text (all 0 if null).

    `word_chars` counts the code points in words, `n_lines` the non-blank lines, and `n_dup_lines`
    the non-blank lines that duplicate an earlier one. `n_repeat_words` counts the words covered by
    any 5-gram that occurs more than once in the text.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    parsed = select_text_columns(docs, *extra_cols).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\s]"),
    }
    return parsed.select(
        "doc_id", *extra_cols, *(c.cast("long").alias(n) for n, c in counts.items())
    )


def apply_quality_rules(
    docs: DataFrame,
    *,
    support: float = 0.75,
    alpha: float = 1e-5,
    min_group_rows: int = 50,
) -> DataFrame:
    """Return `compute_text_statistics` rows with `base_failed`, `kept` and a robust `distance`.

    A text fails the base rules if it has fewer than ten words or over 20% of its words are in
    repeats, so null and empty texts fail. Other texts are kept unless their Mahalanobis distance
    exceeds the threshold that gives a false positive rate of `alpha` on normally distributed data.
    Minimum covariance determinant (MCD) estimates are fitted on all texts that pass the base rules,
    using the most central `support` fraction of each group.

    A null `lang` or `source` is a valid group key. A group smaller than `min_group_rows` falls back
    to its language, then to the whole corpus. If that is also too small, `distance` is null and
    only the base rules apply. Duplicate rows are each counted and returned, extra columns are
    ignored, and empty input produces an empty result.
    """
    n_features = len(FEATURE_STDDEV_FLOORS)
    is_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    statistics = checkpointed(compute_text_statistics(docs, "lang", "source"))
    df = statistics.withColumn("base_failed", is_short | is_repetitive).withColumn(
        "vector",
        F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURE_STDDEV_FLOORS))),
    )
    group_keys = [
        F.xxhash64(F.to_json(F.struct(F.lit(len(cols)), *cols)))
        for cols in GROUPING_LEVELS
    ]
    levels = F.posexplode(F.array(*group_keys)).alias("level", "group")
    valid_df = df.filter(~F.col("base_failed"))
    floors = list(FEATURE_STDDEV_FLOORS.values())
    fitted = fit_mcd(valid_df.select(levels, "vector"), floors, support, min_group_rows)

    groups = (
        valid_df.select("lang", "source")
        .distinct()
        .select(group_keys[0].alias("peers"), levels)
    )
    candidates = lookup_join(groups, fitted, ["group"], "inner").groupBy("peers")
    estimates = candidates.agg(F.min_by("estimate", "level").alias("estimate"))
    estimates = prepare_lookup(estimates, max_estimate_row_bytes(n_features))
    df = lookup_join(df.withColumn("peers", group_keys[0]), estimates, ["peers"])
    is_scorable = F.col("estimate").isNotNull() & ~F.col("base_failed")
    df = df.withColumn(
        "distance", F.when(is_scorable, F.sqrt(squared_distance(n_features)))
    )
    is_inlier = F.col("distance") ** 2 <= chi_square_quantile(1 - alpha, n_features)
    is_kept = F.coalesce(is_inlier, ~F.col("base_failed")).alias("kept")
    return df.select(
        *statistics.drop("lang", "source").columns, "base_failed", is_kept, "distance"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. The sort is skipped for texts with no duplicates.
    """

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_covered(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return let(
            F.filter(sorted_ngrams, is_duplicate)["first"],
            lambda starts: covered_length(
                starts, F.transform(starts, lambda s: s + REPEAT_WINDOW)
            ),
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda w, i: F.struct(w.alias("window"), i.alias("first"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, let(F.sort_array(indexed), count_covered)
        ).otherwise(0)

    ngram_starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    n_repeated = let(F.transform(ngram_starts, build_ngram), count_from_ngrams)
    return F.when(F.size(words) > REPEAT_WINDOW, n_repeated).otherwise(0)
