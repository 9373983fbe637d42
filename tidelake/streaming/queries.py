"""Queries that run a streaming job over a full extract and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.variants import get_string_field
from tidelake.ingest.pipes import EVENTS_PIPE, LANDING_TABLES, TRANSACTIONS_PIPE
from tidelake.operators.joins import union_all
from tidelake.sources.extract import AS_OF, Extract
from tidelake.streaming import events, payments, purchases, visits
from tidelake.streaming.ingest import get_live_status, pipe_job
from tidelake.streaming.job import StreamJob
from tidelake.warehouse import tables
