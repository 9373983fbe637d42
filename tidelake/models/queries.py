"""Run the models against an extract. Tables are written to a scratch warehouse and read back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.models import changes, marts, users
from tidelake.models.inputs import Inputs
from tidelake.models.staging import (
    STAGED_EVENTS,
    STAGED_TRANSACTIONS,
    STAGED_USERS,
    StagingModel,
)
from tidelake.operators.joins import union_all
from tidelake.sources.extract import AS_OF, LAST_RUN, Extract
from tidelake.sources.schemas import EVENTS, INGESTED_AT, TRANSACTIONS, USERS
from tidelake.warehouse import Snapshot, tables


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's email and plan for point-in-time reporting."""
    inputs = Inputs(spark, folder)
    return inputs.store(tables.USER_HISTORY, users.build_user_scd2(inputs.raw(USERS)))


def staging_backlog(
    spark: SparkSession, folder: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Report each staging table's high-water mark as of `last_run` and its raw row backlog."""
    extract = Extract(spark, folder)

    def get_high_water_mark(model: StagingModel) -> datetime | None:
        staged = model.valid(extract.until(last_run).raw(model.source))
        return staged.agg(F.max(INGESTED_AT)).first()[0]

    models = (STAGED_EVENTS, STAGED_TRANSACTIONS)
    return union_all(
        changes.summarise_backlog(model, extract, get_high_water_mark(model))
        for model in models
    )


def late_arrivals(
    spark: SparkSession, folder: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Return revenue days reported at `last_run` and since restated by late or updated payments."""
    before, after = _stage_payments_before_and_after(Extract(spark, folder), last_run)
    return changes.find_restated_days(before, after, last_run.date())


def user_tier_changes(
    spark: SparkSession, folder: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Return the users whose tier has changed since `last_run`."""
    extract = Extract(spark, folder)
    return changes.find_tier_changes(
        *_stage_payments_before_and_after(extract, last_run), extract.raw(USERS)
    )


def _stage_payments_before_and_after(
    extract: Extract, cutoff: datetime
) -> list[DataFrame]:
    extracts = (extract.until(cutoff), extract)
    return [
        STAGED_TRANSACTIONS.current(source.raw(TRANSACTIONS)) for source in extracts
    ]
