"""Spark session setup, the shared checkpoint directory and job execution helpers."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
PATHS_PER_TASK = 500

_active_default_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from `spark-submit` or `settings`."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("tidelake")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where small tasks are cheap and file listing needs no job."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.ui.showConsoleProgress": "false",
    }


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily set a Spark config value unless the session already defines it.

    The default is reference-counted, so contexts in different threads can safely overlap.
    """
    with _defaults_lock:
        use_default = (
            _active_default_counts[spark, name] > 0
            or spark.conf.get(name, None) is None
        )
        if use_default:
            spark.conf.set(name, value)
            _active_default_counts[spark, name] += 1
    try:
        yield
    finally:
        if use_default:
            with _defaults_lock:
                _active_default_counts[spark, name] -= 1
                if not _active_default_counts[spark, name]:
                    del _active_default_counts[spark, name]
                    spark.conf.unset(name)


@contextmanager
def batched_listing(spark: SparkSession, paths: int) -> Iterator[int]:
    """Temporarily batch file listing for the given number of paths, yielding the task count.

    By default Spark launches one task per path, and each sends several kilobytes to the driver.
    """
    num_tasks = max(spark.sparkContext.defaultParallelism, paths // PATHS_PER_TASK)
    with default_setting(spark, LISTING_TASKS_SETTING, num_tasks):
        yield num_tasks


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which every executor reaches and none owns.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of Python rows, such as a run report."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
