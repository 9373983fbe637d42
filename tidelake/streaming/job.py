"""Write streams to warehouse tables in idempotent micro-batches.

These jobs must not drop late rows, so they cannot expire state with a watermark. To avoid an
unbounded state store, state is kept in date-partitioned tables, and each micro-batch writes only
its changes. All tables in a batch are committed atomically with the batch ID, so a batch that
Spark replays after a restart is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidelake.sources.schemas import RawSource
from tidelake.warehouse import Snapshot, Warehouse
from tidelake.warehouse.tables import RAW_TABLES


@dataclass(frozen=True)
class StreamJob:
    """A named job: `prepare` is a row-level transform, and `apply` builds each batch's drafts.

    `prepare` takes one DataFrame per input. For a job on raw tables, `sources` lists the inputs.
    """

    name: str
    apply: Callable[[Warehouse, DataFrame], Sequence[Snapshot]]
    prepare: Callable[..., DataFrame] = lambda df: df
    sources: tuple[RawSource, ...] = ()

    def start(
        self, warehouse: Warehouse, *streams: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process `streams` every `interval`. If it is unset, process available data and stop."""
        checkpoint = _get_checkpoint_path(warehouse, self.name)
        if warehouse.last_batch(self.name) is not None and not warehouse.files.exists(
            checkpoint
        ):
            raise RuntimeError(
                f"{checkpoint} is missing, so {self.name} would repeat its input"
            )
        on_batch = partial(self._apply_once, warehouse)
        return _start(self.prepare(*streams), on_batch, checkpoint, interval)

    def drain(self, warehouse: Warehouse, *streams: DataFrame) -> None:
        """Process all data added to `streams` since the last run, blocking until done."""
        self.start(warehouse, *streams).awaitTermination()

    def follow(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Process the warehouse's raw tables incrementally.

        A file stream over their directories would also pick up uncommitted and compacted files, so
        each trigger uses the latest manifest to read the rows loaded since the previous trigger.
        """
        name = f"{self.name}_on_raw"
        return start_triggered_action(
            warehouse, name, partial(self._catch_up, warehouse, name), interval
        )

    def _apply_once(
        self, warehouse: Warehouse, batch: DataFrame, batch_id: int
    ) -> None:
        last_batch_id = warehouse.last_batch(self.name)
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(f"the checkpoint of {self.name} is behind its tables")
        if batch_id != last_batch_id:
            warehouse.publish_with_retry(
                partial(self.apply, warehouse, batch), (self.name, batch_id)
            )

    def _catch_up(self, warehouse: Warehouse, name: str) -> None:
        """Process new raw rows, recording the latest warehouse version read as the batch ID."""
        start_version = warehouse.last_batch(name) or 0
        end_version = warehouse.version()
        snapshot_pairs = [
            (
                warehouse.snapshot(table, start_version),
                warehouse.snapshot(table, end_version),
            )
            for table in map(RAW_TABLES.get, self.sources)
        ]
        if any(old.revision != new.revision for old, new in snapshot_pairs):
            batch = self.prepare(
                *[new.read_after(old.filled_until) for old, new in snapshot_pairs]
            )
            warehouse.publish_with_retry(
                partial(self.apply, warehouse, batch), (name, end_version)
            )


def start_triggered_action(
    warehouse: Warehouse, name: str, action: Callable[[], object], interval: str | None
) -> StreamingQuery:
    """Run `action` every `interval`, or once if unset. The action must track its own progress."""
    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return _start(
        ticks, lambda *_: action(), _get_checkpoint_path(warehouse, name), interval
    )


def _get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"


def _start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()
