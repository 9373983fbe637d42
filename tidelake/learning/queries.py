"""Queries that train and apply the models on a warehouse or an extract.

Each model is stored and reloaded before it is applied. `now` is the training cutoff: rows on or
after that date never affect the model and serve as a holdout set for evaluation.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidelake.learning import failure_risk, forecast, lapse, segments
from tidelake.learning.logistic import LogisticModel
from tidelake.models.inputs import Inputs
from tidelake.session import checkpointed
from tidelake.sources.extract import AS_OF
from tidelake.sources.schemas import TRANSACTIONS
from tidelake.warehouse import tables

# By default the last month of an extract is held out, and its last two weeks are forecast.
HOLD_OUT_FROM = datetime(2024, 2, 1)
FORECAST_FROM = datetime(2024, 2, 16)


def user_segments(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Cluster buyers into segments 0 to 3 by ascending value, as an alternative to fixed tiers."""
    inputs = Inputs(spark, folder)
    profiles = checkpointed(segments.buyer_profiles(inputs.sales(), now))
    model_df = inputs.store(
        tables.SEGMENT_MODEL, segments.fit_segments(profiles).to_table(spark)
    )
    return segments.SegmentModel.from_table(model_df).assign(profiles)


def lapse_prediction(
    spark: SparkSession, folder: str, now: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the 28 days from `now`."""
    inputs = Inputs(spark, folder)
    sales, events = inputs.sales(), inputs.events()
    model = lapse.fit_lapse_model(sales, events, now.date())
    model_df = inputs.store(tables.LAPSE_MODEL, model.to_table(spark))
    return lapse.score_lapses(
        LogisticModel.from_table(model_df), sales, events, now.date()
    )


def payment_failure_risk(
    spark: SparkSession, folder: str, now: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Score failure risk for payments on or after the date of `now`, training on earlier ones."""
    inputs = Inputs(spark, folder)
    payments = checkpointed(failure_risk.labelled_payments(inputs.raw(TRANSACTIONS)))
    model = failure_risk.fit_failure_model(payments, now.date())
    model_df = inputs.store(tables.FAILURE_MODEL, model.to_table(spark))
    return failure_risk.score_payments(
        LogisticModel.from_table(model_df), payments, now.date()
    )


def revenue_forecast(
    spark: SparkSession, folder: str, now: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast 14 days of revenue per currency, with actuals and a seasonal naive baseline."""
    return forecast.forecast_revenue(Inputs(spark, folder).sales(), now.date())
