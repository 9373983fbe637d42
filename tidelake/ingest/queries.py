"""File ingestion and monitoring queries that run against an extract."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.ingest import monitoring
from tidelake.ingest.loader import backfill
from tidelake.ingest.pipes import (
    EVENTS_PIPE,
    LANDING_TABLES,
    PIPES,
    TRANSACTIONS_PIPE,
    Pipe,
)
from tidelake.plans.setup import import_tables
from tidelake.session import run_in_parallel
from tidelake.sources.extract import AS_OF, Extract
from tidelake.sources.schemas import EVENTS
from tidelake.streaming.ingest import pipe_job
from tidelake.warehouse import tables


def list_new_files(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Return files that landed under each pipe's prefix within the last hour."""
    return monitoring.new_files(Extract(spark, folder).table("stage_listing"), now)


def load_history(spark: SparkSession, folder: str, now: datetime = AS_OF) -> DataFrame:
    """Return each pipe's 100 latest load attempts within the last hour."""
    return monitoring.recent_loads(Extract(spark, folder).table("load_log"), now)


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pipe's loaded, failed and pending file counts and its last successful load."""
    extract = Extract(spark, folder)
    return monitoring.pipe_status(
        extract.table("stage_listing"), extract.table("load_log")
    )


def file_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return file load latency per pipe and landing date."""
    extract = Extract(spark, folder)
    return monitoring.load_latency(
        extract.table("stage_listing"), extract.table("load_log")
    )


def load_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each load error with the number of affected files that are still not loaded."""
    return monitoring.failure_causes(Extract(spark, folder).table("load_log"))
