"""Shared helpers for running checkpointed streaming queries, indefinitely or until the input is exhausted."""

import threading
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline import settings

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "200 milliseconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
ONCE_TRIGGER: Trigger = {"once": True}

_POLL_INTERVAL_SECONDS = 1

# Applied unless already set on the session. RocksDB keeps state off-heap. No-data micro-batches are disabled
# because no output here depends on a watermark.
_DEFAULT_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(
    df: DataFrame, writer: DataStreamWriter, checkpoint_path: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query for ``df``, resuming from any offsets and state saved at ``checkpoint_path``."""
    with settings.applied(df.sparkSession, _DEFAULT_STREAMING_CONF, override=False):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that passes each non-empty micro-batch and its ID to ``write_batch``, which must be idempotent."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return start(
        df, df.writeStream.foreachBatch(write_cached), checkpoint_path, trigger
    )


class BackgroundTask:
    """Runs ``task`` repeatedly on a background thread, throttled to at most a ``duty_cycle`` fraction of the time."""

    def __init__(self, task: Callable[[], object], duty_cycle: float) -> None:
        self.failure: Exception | None = None
        self._stopping = threading.Event()
        self._thread = threading.Thread(
            target=self._repeat, args=(task, duty_cycle), daemon=True
        )
        self._thread.start()

    def _repeat(self, task: Callable[[], object], duty_cycle: float) -> None:
        delay_seconds = 0.0
        while self.failure is None and not self._stopping.wait(
            max(delay_seconds, _POLL_INTERVAL_SECONDS)
        ):
            start_time = time.monotonic()
            try:
                task()
            except Exception as exc:
                # Re-raised in the thread that awaits the queries.
                self.failure = exc
            delay_seconds = (time.monotonic() - start_time) * (1 / duty_cycle - 1)

    def stop(self) -> None:
        """Stop scheduling runs and wait for any run in progress to finish."""
        self._stopping.set()
        self._thread.join()


@dataclass
class Streams:
    """Manages a job's streaming queries and background tasks (``chores``) like a single ``StreamingQuery``.

    The ``afterwards`` callback runs once all queries have terminated normally.
    """

    queries: list[StreamingQuery]
    afterwards: Callable[[], object] | None = None
    chores: Sequence[BackgroundTask] = ()

    @classmethod
    def of(cls, job: "StreamingQuery | Streams") -> "Streams":
        """Wrap a single query, or return an existing ``Streams`` unchanged."""
        return job if isinstance(job, cls) else cls([job])

    def fed_by(self, upstream: "Streams") -> "Streams":
        """Return a copy with the running upstream job's queries and background tasks prepended."""
        return replace(
            self,
            queries=[*upstream.queries, *self.queries],
            chores=[*upstream.chores, *self.chores],
        )

    @property
    def isActive(self) -> bool:
        """Whether all queries are active."""
        return all(query.isActive for query in self.queries)

    def processAllAvailable(self) -> None:
        """Block until each query, in order, has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()
        self._raise_chore_failure()

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If a query or background task fails, stop the rest and raise its error."""
        try:
            while not all(
                [
                    query.awaitTermination(_POLL_INTERVAL_SECONDS)
                    for query in self.queries
                ]
            ):
                self._raise_chore_failure()
        finally:
            self.stop()
        self._raise_chore_failure()
        if self.afterwards:
            self.afterwards()

    def stop(self) -> None:
        """Stop all queries and background tasks."""
        for query in self.queries:
            query.stop()
        for task in self.chores:
            task.stop()

    def _raise_chore_failure(self) -> None:
        for task in self.chores:
            if task.failure:
                raise task.failure
