"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.files import HadoopFileSystem
from tidelake.session import checkpointed, get_shared_dir

# By default Spark sends Python Arrow batches of up to 64 MB and holds several copies in memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_text_columns(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid name collisions with output columns.

    Also limits the session's Arrow batch size to `BATCH_BYTES`, unless a limit is already set.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its upstream shuffle files from the executors.

    Spark would otherwise keep the files until the driver's next garbage collection.
    """
    checkpointed_df = checkpointed(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


@contextmanager
def interim() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `checkpoint_and_clean_shuffles` wrapper whose checkpoints are deleted on exit."""
    with ExitStack() as cleanup:

        def checkpoint(df: DataFrame) -> DataFrame:
            checkpointed_df = checkpoint_and_clean_shuffles(df)
            checkpoint_dir = (
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            fs = path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
            cleanup.callback(fs.delete, path, True)
            return checkpointed_df

        yield checkpoint


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy `df` with a fixed count to prevent AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new path in the cluster's shared directory that is deleted on application exit."""
    shared_dir = get_shared_dir(spark)
    return (
        f"{HadoopFileSystem(spark, shared_dir).make_scratch_folder(shared_dir)}/{name}"
    )


def read_or_materialize(
    spark: SparkSession, folder: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table committed in `folder`, first writing `build_df()` there if there is none.

    Each attempt writes to its own subdirectory, then records that name in the `finished` marker.
    Partial output from an interrupted attempt is therefore never read and needs no cleanup.
    """
    fs = HadoopFileSystem(spark, folder)
    marker = f"{folder}/finished"
    if not fs.exists(marker):
        attempt_id = uuid.uuid4().hex
        build_df().write.parquet(f"{folder}/{attempt_id}")
        fs.create_text(marker, attempt_id)
    return spark.read.parquet(f"{folder}/{fs.read_text(marker)}")


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast `model` to the executors, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
