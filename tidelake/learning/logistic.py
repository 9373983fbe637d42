"""Logistic regression stored as a table of weights.

MLlib fits the model. The weights are then rounded to remove nondeterminism from floating-point
summation order, and stored as rows. Scoring is a plain column expression.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import cached, create_small_df

# A numeric feature (name, None), a categorical hash bucket (feature, bucket), or the intercept.
Term = tuple[str | None, int | None]
INTERCEPT: Term = (None, None)

# Hash buckets per categorical feature, which bounds model size regardless of cardinality. Rare
# categories are not dropped: the ridge penalty keeps their weights near zero.
CATEGORY_BUCKETS = 512

# L2 regularisation strength. Divided by the number of examples, so it weakens as the data grows.
RIDGE_STRENGTH = 10.0
MIN_RIDGE = 1e-6

WEIGHT_PLACES = 5

# Keeps probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per term."""

    weights: Mapping[Term, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> LogisticModel:
        """Fit a model to the boolean `label_col`. Single-class data gives a smoothed base rate."""
        with cached(examples.select(label_col, *numeric_cols, *categorical_cols)) as df:
            n_rows, n_positive = df.agg(F.count("*"), F.count_if(label_col)).first()
            if n_positive in (0, n_rows):
                return cls(
                    {INTERCEPT: math.log((n_positive + 1) / (n_rows - n_positive + 1))}
                )
            terms = [(name, None) for name in numeric_cols] + _collect_used_buckets(
                df, categorical_cols
            )
            train_df = df.select(
                F.col(label_col).cast("double").alias("label"),
                array_to_vector(F.array(*map(_term_value, terms))).alias("features"),
            )
            ridge = max(RIDGE_STRENGTH / n_rows, MIN_RIDGE)
            fitted = GeneralizedLinearRegression(family="binomial", regParam=ridge).fit(
                train_df
            )
        weights = zip(
            [INTERCEPT, *terms], [fitted.intercept, *fitted.coefficients], strict=True
        )
        return cls(
            {term: round(float(weight), WEIGHT_PLACES) for term, weight in weights}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        return cls({(row.feature, row.bucket): row.weight for row in table.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(*term, weight) for term, weight in self.weights.items()]
        return create_small_df(spark, rows, "feature string, bucket int, weight double")

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the model's feature columns."""
        terms = sorted(self.weights, key=repr)
        log_odds = sum(_term_value(term) * self.weights[term] for term in terms)
        clipped = F.least(
            F.greatest(log_odds, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS)
        )
        return 1 / (1 + F.exp(-clipped))


def get_category_bucket(category: str) -> int:
    """Return the hash bucket for `category`."""
    return zlib.crc32(category.encode()) % CATEGORY_BUCKETS


def _bucket(column: str) -> Column:
    return F.crc32(column) % CATEGORY_BUCKETS


def _term_value(term: Term) -> Column:
    feature, bucket = term
    if feature is None:
        return F.lit(1.0)
    value = F.col(feature) if bucket is None else _bucket(feature) == bucket
    return F.coalesce(value.cast("double"), F.lit(0.0))


def _collect_used_buckets(df: DataFrame, features: Sequence[str]) -> list[Term]:
    if not features:
        return []
    values = df.unpivot([], list(features), "feature", "category").dropna()
    return sorted(
        map(tuple, values.select("feature", _bucket("category")).distinct().collect())
    )
