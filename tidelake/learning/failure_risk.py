"""Predict payment failure probability from features available at creation time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.variants import as_variant, get_string_field
from tidelake.learning.logistic import LogisticModel
from tidelake.models.staging import STAGED_TRANSACTIONS, clean_transactions

METADATA_KEYS = ("method", "channel", "attempt")
CATEGORIES = ("currency", "txn_type", *METADATA_KEYS)


def labelled_payments(raw_df: DataFrame) -> DataFrame:
    """Return one feature row per payment, labelled `failed` if any of its versions failed.

    Features come from a single version, selected by feature values alone. Selecting by update or
    load time would cause target leakage.
    """
    metadata = as_variant(raw_df, "metadata").alias("metadata")
    metadata_columns = {
        key: get_string_field(F.col("metadata"), key) for key in METADATA_KEYS
    }
    features_df = clean_transactions(
        STAGED_TRANSACTIONS.valid(raw_df), metadata
    ).withColumns(metadata_columns)
    payments_df = features_df.groupBy("txn_id").agg(
        F.min("created_at").alias("created_at"),
        F.bool_or(F.col("status").eqNullSafe("failed")).alias("failed"),
        F.max(F.struct("amount", *CATEGORIES)).alias("features"),
    )
    log_amount = F.log1p("features.amount").alias("log_amount")
    return payments_df.select(
        "txn_id", "created_at", "failed", "features.*", log_amount
    )


def fit_failure_model(payments_df: DataFrame, cutoff: date) -> LogisticModel:
    """Fit a logistic regression on labelled payments created before `cutoff`."""
    train_df = payments_df.filter(F.to_date("created_at") < cutoff)
    return LogisticModel.fit(train_df, "failed", ["log_amount"], CATEGORIES)


def score_payments(
    model: LogisticModel, payments_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the failure probability of each labelled payment created on or after `cutoff`."""
    holdout_df = payments_df.filter(F.to_date("created_at") >= cutoff)
    probability = model.probability().alias("failure_probability")
    return holdout_df.select("txn_id", "created_at", "failed", probability)
