"""Queries that each run a pipeline on an extract in a scratch warehouse and report the result."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.money import total
from tidelake.functions.times import timestamp_ntz_literal
from tidelake.ingest.loader import backfill
from tidelake.ingest.pipes import EVENTS_PIPE, TRANSACTIONS_PIPE
from tidelake.models.marts import build_daily_revenue, build_user_dimension
from tidelake.models.staging import STAGED_EVENTS, STAGED_TRANSACTIONS, StagingModel
from tidelake.operators.summaries import union_table_reports
from tidelake.plans import maintenance, refresh
from tidelake.plans.catch_up import merge_week_by_week
from tidelake.plans.erase import find_dormant_users, erase, build_erasure_report
from tidelake.plans.restate import restate_revenue
from tidelake.plans.revert import revert_loads, summarise_reverted_payments
from tidelake.plans.setup import import_tables, set_up
from tidelake.session import run_in_parallel
from tidelake.sources.extract import AS_OF, LAST_RUN, Extract
from tidelake.sources.schemas import EVENTS, INGESTED_AT, TRANSACTIONS, USERS
from tidelake.streaming.ingest import pipe_job
from tidelake.warehouse import tables
