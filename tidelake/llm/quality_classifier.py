"""A quality classifier trained with positive-unlabelled (PU) learning, without negative labels.

The corpus is a mixture of good (positive) and bad (negative) text. Given the class prior, the
fraction of good text, the loss on negatives is the corpus loss minus the prior times the loss on
trusted text. The model minimises the resulting risk with the non-negative correction of Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The prior comes from the
best bin estimator of Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).

Every distinct text is used as an unlabelled example. The examples are sharded at random, one task
fits a linear model per shard, and the weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.arrays import sigmoid
from tidelake.llm.frames import broadcast, checkpoint_and_clean_shuffles
from tidelake.llm.labels import sample_by_hash
from tidelake.llm.text_features import as_matrix, extract_text_features
from tidelake.operators.joins import lookup_join
from tidelake.session import checkpointed

SHARD_ROWS = 20_000
TRAINING_STEPS = 300
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3

# Extra weight decay for the ranking model, divided by its number of positives. Overfitting a small
# sample would rank held-out trusted text with the negatives and push the estimated prior towards 1.
RANKING_WEIGHT_DECAY = 1.0

SCORE_BINS = 200
MIN_SCALE = 0.02
MAX_PRIOR = 0.99


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each feature's deviation above or below its mean on trusted text."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    prior: float = 0.5

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept and each z-score's log-scaled excess above 1 and below -1."""
        z_scores = (features - self.center) / self.scale
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0)
        return np.column_stack([np.ones(len(features)), np.log1p(excess)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.inputs(features) @ self.weights)


def classify_quality(
    docs: DataFrame, trusted: DataFrame, max_positives: int = 20_000
) -> DataFrame:
    """Return each row's `doc_id` and a quality `score` from 0 to 1, where 0.5 or more means good.

    `trusted` lists the `doc_id` of known good documents. Features are computed on the full text,
    without truncation. Texts that are null or have no words score 0. With no trusted text, no model
    is trained and all other texts score 0.5. Duplicate rows and rows with a null id are scored
    normally, extra columns are ignored, and empty input produces an empty result.
    """
    labels = (
        trusted.select("doc_id", F.lit(True).alias("is_trusted")).dropna().distinct()
    )
    features_df = checkpointed(
        lookup_join(extract_text_features(docs), labels, ["doc_id"])
    )
    model = train_quality_model(
        features_df.fillna({"is_trusted": False}), max_positives
    )
    return score_quality(features_df, model).select("doc_id", "score")


def train_quality_model(
    features_df: DataFrame, max_positives: int = 20_000
) -> QualityModel | None:
    """Train a model on `extract_text_features` rows with a boolean `is_trusted` column.

    The positives are a random sample of at most `max_positives` trusted rows. Half are used to fit
    an initial model that only needs to rank. The prior is estimated by comparing its scores on all
    documents with those on held-out trusted documents. Returns None if no text is trusted.

    Texts are deduplicated, and a text is trusted if any of its duplicates is. Duplicates therefore
    cannot bias the model or skew a shard, regardless of their count or ids.
    """
    hash_key = F.col("fingerprint").alias("draw")
    grouped = features_df.filter(F.col("n_words") > 0).groupBy(
        hash_key, "n_words", "features"
    )
    train_df = checkpoint_and_clean_shuffles(
        grouped.agg(F.bool_or("is_trusted").alias("is_trusted"))
    )
    sample = sample_by_hash(
        train_df.filter("is_trusted"), "draw", max_positives
    ).toArrow()
    if not len(sample):
        return None
    positives = as_matrix(sample["features"])
    n_shards = math.ceil(train_df.count() / SHARD_ROWS)
    model = QualityModel(
        positives.mean(axis=0), np.maximum(positives.std(axis=0), MIN_SCALE)
    )

    half = math.ceil(len(sample) / 2)
    ranker = _fit_weights(
        model,
        positives[:half],
        train_df,
        n_shards,
        WEIGHT_DECAY + RANKING_WEIGHT_DECAY / half,
    )
    is_held_out = F.col("is_trusted") & (
        F.col("draw") > sample["draw"][half - 1].as_py()
    )
    prior = _estimate_prior(
        score_quality(train_df.withColumn("is_unseen", is_held_out), ranker)
    )
    return _fit_weights(
        replace(model, prior=prior), positives, train_df, n_shards, WEIGHT_DECAY
    )


def score_quality(features_df: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score `extract_text_features` rows, replacing the `features` column with `score`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = model.scores(as_matrix(batch["features"])) if model else 0.5
            scores = np.where(batch["n_words"].to_numpy() > 0, scores, 0.0)
            yield batch.drop_columns("features").append_column(
                "score", pa.array(scores)
            )

    schema = (
        features_df.drop("features")
        .withColumn("score", F.lit(None).cast("double"))
        .schema
    )
    return features_df.mapInArrow(score_batches, schema)


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float
) -> np.ndarray:
    """Fit linear weights with Adam to minimise the non-negative PU risk under sigmoid loss.

    A negative-class risk below zero can only result from overfitting, so in that case the update
    is a gradient ascent step on that risk.
    """
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]))
    for step in range(1, TRAINING_STEPS + 1):
        pos_scores = sigmoid(positives @ weights)
        unl_scores = sigmoid(unlabelled @ weights)
        pos_grad = (pos_scores * (1 - pos_scores)) @ positives / len(positives)
        unl_grad = (unl_scores * (1 - unl_scores)) @ unlabelled / len(unlabelled)
        neg_risk = unl_scores.mean() - prior * pos_scores.mean()
        neg_grad = unl_grad - prior * pos_grad
        grad = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        grad += decay * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        step_size = LEARNING_RATE * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weights = weights - step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _fit_weights(
    model: QualityModel,
    positives: np.ndarray,
    train_df: DataFrame,
    n_shards: int,
    decay: float,
) -> QualityModel:
    positives_bc = broadcast(train_df.sparkSession, model.inputs(positives))

    def fit_shard(shard: pa.Table) -> pa.Table:
        unlabelled = model.inputs(as_matrix(shard.sort_by("draw")["features"]))
        weights = minimise_risk(positives_bc.value, unlabelled, model.prior, decay)
        return pa.table({"input": np.arange(len(weights)), "weight": weights})

    sharded = train_df.select(
        F.pmod("draw", F.lit(n_shards)).alias("shard"), "draw", "features"
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "input long, weight double"
    )
    mean_weights = sorted(shard_weights.groupBy("input").avg("weight").collect())
    return replace(model, weights=np.array([weight for _, weight in mean_weights]))


def _estimate_prior(scored: DataFrame) -> float:
    """Estimate the class prior with the best bin estimator.

    Above a score threshold that no negative reaches, the fraction of the corpus is the prior times
    the fraction of held-out trusted text. The chosen threshold minimises the upper confidence
    bound on the ratio of the two fractions.
    """
    bins = scored.groupBy(F.floor(F.col("score") * SCORE_BINS))
    counts = np.array(sorted(bins.agg(F.count("*"), F.count_if("is_unseen")).collect()))
    tail_counts = counts[::-1, 1:].cumsum(axis=0)
    totals = tail_counts[-1]
    if not totals.all():
        return MAX_PRIOR
    corpus_fraction, trusted_fraction = (tail_counts[tail_counts[:, 1] > 0] / totals).T
    margin = np.sqrt(math.log(4 / 0.1) / (2 * totals)).sum()
    best_bin = np.argmin((corpus_fraction + margin) / trusted_fraction)
    return min(float(corpus_fraction[best_bin] / trusted_fraction[best_bin]), MAX_PRIOR)
