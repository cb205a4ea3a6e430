"""Replay a recorded feed as a stream: deduplicated by ``seq``, in arrival order, and in bounded micro-batches."""

import math
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline import settings
from wickline.functions.times import SECOND
from wickline.schemas import STREAM_SCHEMA
from wickline.sources.broker import with_broker_time
from wickline.storage.folders import ZSTD_WRITE_OPTIONS, SharedDirectory
from wickline.storage.outputs import list_active_runs, is_run
from wickline.streaming.packs import deduplicate_by_range
from wickline.streaming.runner import Streams, Trigger

# Jobs with per-series state process all of a series' messages in a batch in one task. Batch size scales with the
# cluster until the hottest producer key has about this many records per batch.
MAX_KEY_RECORDS = 1_000_000

_RECORD_COLUMNS = ["seq", "topic", "msg_key", "received_at", "value", "lane"]

# ``monotonically_increasing_id`` starts each partition (one file here) at its index times 2^33.
ROW_BITS = 33
_INBOX_METRIC_NAME = "inbox"


class FileStreamInbox:
    """A directory of record files that a stream consumes in append order, one file per core in each batch.

    Each record's global position (``place``) is assigned on write, so it does not depend on batch boundaries. Each
    append writes one segment directory, merging source partitions by broker time, then by ``lane`` and ``seq``.

    ``key_records`` limits the hottest key's records per batch; with None, batch size scales only with the cluster.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_records: int | None = MAX_KEY_RECORDS
    ) -> None:
        self.spark = spark
        self.key_records = key_records or math.inf
        self.folder = SharedDirectory(spark, path)
        self.folder.make("ready")
        self.files_per_batch = spark.sparkContext.defaultParallelism
        self._own_additions: list[tuple[int, str]] = []
        self._readers: list[StreamingQuery] = []

    def append(self, records_df: DataFrame) -> None:
        """Atomically append the records whose ``seq`` is not already in the inbox."""
        self.ship(
            self._unseen(records_df) if self.folder.names("ready") else records_df,
            uuid.uuid4().hex,
        )

    def _unseen(self, records_df: DataFrame) -> DataFrame:
        """Return records with a new ``seq``. Payloads are joined only if new and existing ``seq`` values interleave."""
        seq_bounds = F.min("seq"), F.max("seq")
        reader = self.spark.read.schema(STREAM_SCHEMA).option(
            "recursiveFileLookup", True
        )
        in_incoming_range = F.col("seq").between(*records_df.agg(*seq_bounds).first())
        existing_seqs_df = (
            reader.parquet(self.folder / "ready")
            .filter(in_incoming_range)
            .select("seq")
        )
        min_seq, max_seq = existing_seqs_df.agg(*seq_bounds).first()
        if min_seq is None:
            return records_df
        in_existing_range = F.col("seq").between(min_seq, max_seq)
        out_of_range_df = records_df.filter(~in_existing_range | F.isnull("seq"))
        new_in_range_df = records_df.filter(in_existing_range).join(
            existing_seqs_df, "seq", "left_anti"
        )
        return (
            out_of_range_df
            if new_in_range_df.isEmpty()
            else out_of_range_df.unionByName(new_in_range_df)
        )

    def ship(self, records_df: DataFrame, label: str) -> None:
        """Append records known to be new as one segment. Skip the write if the latest segment has the same label."""
        next_file_index, last_label = max(
            self.folder.names("ready"), default="0-"
        ).split("-", 1)
        if label == last_label:
            return
        new_df = (
            self.spark.read.schema(STREAM_SCHEMA)
            .parquet()
            .unionByName(records_df, allowMissingColumns=True)
        )
        new_df = new_df.select(*_RECORD_COLUMNS).fillna(0, "lane")
        key_counts_df = new_df.groupBy("msg_key", "lane").count()
        total_count, max_key_count, is_multi_partition = key_counts_df.selectExpr(
            "sum(count)", "max(count)", "min(lane) < max(lane)"
        ).first()
        if not total_count:
            return

        records_per_batch = self.files_per_batch * settings.get_replay_file_records(
            self.spark
        )
        num_files = self.files_per_batch * math.ceil(
            max(total_count / records_per_batch, max_key_count / self.key_records)
        )
        if is_multi_partition:
            sort_columns = ["broker_time", "lane", "seq"]
            partitioned_df = with_broker_time(
                new_df, ["lane"], "seq"
            ).repartitionByRange(num_files, *sort_columns)
        else:
            partitioned_df = deduplicate_by_range(new_df, "seq", num_files)
            sort_columns = ["seq"]
        first_file_index = int(next_file_index)
        staging_dir = f"staged-{uuid.uuid4().hex}"
        position = (
            F.monotonically_increasing_id() + (first_file_index << ROW_BITS)
        ).alias("place")
        ordered_df = partitioned_df.sortWithinPartitions(*sort_columns).select(
            *_RECORD_COLUMNS, position
        )
        ordered_df.write.options(maxRecordsPerFile=0, **ZSTD_WRITE_OPTIONS).parquet(
            self.folder / staging_dir
        )
        self._stamp(
            staging_dir, time.time_ns() // 1_000_000 + first_file_index * SECOND
        )
        segment_dir = f"ready/{first_file_index + num_files:012d}-{label}"
        self.folder.move(staging_dir, segment_dir)
        self._own_additions.append((first_file_index + num_files, segment_dir))
        self._remove_taken()

    def _remove_taken(self) -> None:
        """Delete this instance's segments once all readers commit a batch from a later one; always keep the latest."""
        committed_indices = [
            index
            for index in map(_get_last_committed_file, self._readers)
            if index is not None
        ]
        while committed_indices and self._own_additions[0][0] <= min(committed_indices):
            self.folder.remove(self._own_additions.pop(0)[1])

    def _stamp(self, staging_dir: str, first_mtime_ms: int) -> None:
        """Set increasing mtimes: Spark's file source reads in mtime order, but parallel writers finish in any order."""
        file_names = [
            name for name in self.folder.names(staging_dir) if name.startswith("part-")
        ]
        file_names.sort(key=lambda name: int(name.split("-")[1]))
        mtimes = range(
            first_mtime_ms, first_mtime_ms + len(file_names) * SECOND, SECOND
        )
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    self.folder.stamp,
                    [f"{staging_dir}/{name}" for name in file_names],
                    mtimes,
                )
            )

    def stream(self) -> DataFrame:
        """Return a stream of all current and future records in the inbox."""
        reader = self.spark.readStream.schema(STREAM_SCHEMA).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.option("recursiveFileLookup", True).parquet(self.folder / "ready")

    def hand_to(
        self,
        start_job: Callable[[DataFrame, Trigger], StreamingQuery | Streams],
        trigger: Trigger,
    ) -> Streams:
        """Start a job as the exclusive consumer of this inbox, which must be populated only through ``ship``.

        Spark lists the whole inbox on every trigger. To keep that cheap, each later write deletes this instance's
        earlier segments that all the job's queries have committed. Files are retained for lagging or stopped queries.
        """
        job = Streams.of(
            start_job(
                self.stream().observe(
                    _INBOX_METRIC_NAME, F.max("place").alias("place")
                ),
                trigger,
            )
        )
        self._readers = job.queries
        return job


def _get_last_committed_file(query: StreamingQuery) -> int | None:
    """Return the last committed file index in a query's recent progress: -1 if unknown, None if it reads no inbox."""
    metrics = [
        progress.observedMetrics.get(_INBOX_METRIC_NAME)
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    if metrics and all(metric is None for metric in metrics):
        return None
    return (
        max(
            (metric["place"] or 0 for metric in metrics if metric is not None),
            default=-1,
        )
        >> ROW_BITS
    )


def replay(
    spark: SparkSession,
    path: str,
    inbox_path: str,
    key_records: int | None = MAX_KEY_RECORDS,
) -> DataFrame:
    """Stream the Parquet records at ``path``, which may be in any order, through an inbox.

    Each call appends the records added since the previous call, so a restarted job resumes with the new data. If
    ``path`` contains ``run=`` directories, as written by a ``Recording``, only completed runs are read.
    """
    has_run_dirs = any(map(is_run, SharedDirectory(spark, path).names()))
    paths = (
        [f"{path}/{run_dir}" for run_dir in list_active_runs(spark, path)]
        if has_run_dirs
        else [path]
    )
    inbox = FileStreamInbox(spark, inbox_path, key_records)
    inbox.append(spark.read.schema(STREAM_SCHEMA).parquet(*paths))
    return inbox.stream()
