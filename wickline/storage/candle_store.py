"""Parquet-backed candle table with one row per candle, including its indicators.

``revisions``      the streaming job's journal, appended by Spark's file sink and partitioned by batch and symbol bucket
``hot``, ``cold``  compacted candles partitioned by date and symbol bucket, sorted by key, with key bloom filters
``index``          the partitions that make up the table and their per-series statistics (see ``day_index``)

The table consists of the partitions in the latest committed index plus any later journal batches. An update rewrites
only the affected partitions to new directories, then commits atomically by publishing a new index.
"""

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wickline import settings
from wickline.functions.times import to_partition_date
from wickline.operators.frames import explode_history, join_series
from wickline.schemas import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    DERIVED_COLUMNS,
    SERIES_KEY,
    STORE_COLUMNS,
    STORE_SCHEMA,
)
from wickline.storage.day_index import (
    ENTRY_COLUMNS,
    INDEX_SCHEMA,
    build_index_entries,
    build_day_index,
)
from wickline.storage.folders import ZSTD_WRITE_OPTIONS, SharedDirectory
from wickline.storage.outputs import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_runs,
    get_latest_run_path,
)
from wickline.storage.snapshot import (
    DAY_SCHEMA,
    SNAPSHOT_COLUMNS,
    Snapshot,
    union_writes,
    key_hash,
    build_merge_aggregates,
    symbol_bucket,
)
from wickline.storage.table import FileSinkTable

_JOURNAL_PARTITION_COLUMNS = ["batch", "buckets", "bucket"]
REVISION_SCHEMA = f"{STORE_SCHEMA}, version bigint, late boolean, is_signal boolean, run int, batch bigint, buckets int, bucket int"

_DAY_PARTITION_COLUMNS = ["date", "bucket"]
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#key_hash": "true",
    "parquet.enable.dictionary#key_hash": "false",
    # Each row group uses the smallest of ten candidate filter sizes that fits its keys.
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#key_hash": "10",
    "parquet.bloom.filter.fpp#key_hash": "0.0001",
}


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the table first. That job's commit is left intact."""


def to_candle_only_writes(candles: DataFrame) -> DataFrame:
    """Add null indicator columns so that upserting the candles preserves their stored indicators."""
    schema = StructType.fromDDL(STORE_SCHEMA)
    null_columns = [
        f"NULL::{schema[name].dataType.simpleString()} AS {name}"
        for name in DERIVED_COLUMNS
    ]
    return candles.selectExpr(*CANDLE_COLUMNS, *null_columns)


class CandleStore:
    """Candle table updated by the streaming job and the maintenance jobs.

    Reads and ``compact`` can run concurrently with the streaming job; stop it before calling ``add``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = SharedDirectory(spark, path)
        self.revisions = FileSinkTable(
            spark,
            self.folder / "revisions",
            REVISION_SCHEMA,
            partition_by=_JOURNAL_PARTITION_COLUMNS,
        )
        self._own_runs: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all committed batches and writes, isolated from later commits."""
        index_path = get_latest_run_path(self.spark, self.folder / "index")
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(
            *filter(None, [index_path])
        )
        commit_counts = (
            index.filter("recent").select("batches", "upserts").first()
            if index_path
            else None
        )
        batch_count, upsert_count = commit_counts or (0, 0)
        pending_batches = range(batch_count, self.revisions.batches())
        journal = (
            self.revisions.read()
            if pending_batches
            else self.spark.read.schema(REVISION_SCHEMA).parquet()
        )
        pending = journal.filter(
            F.col("batch").between(pending_batches.start, pending_batches.stop - 1)
        ).withColumns(
            {
                "stale_writes": F.expr("bigint(late)"),
                "cold": F.lit(False),
                "key_hash": key_hash(),
            }
        )
        return Snapshot(
            self.folder.path, index_path, index, pending, pending_batches, upsert_count
        )

    def read(self) -> DataFrame:
        """Return the unexpired candles."""
        snapshot = self.snapshot()
        return snapshot.read(
            ~F.col("cold") | F.col("date").isin(*snapshot.pending_dates())
        ).filter("NOT cold")

    def cold(self) -> DataFrame:
        """Return the expired candles. Late messages still update them."""
        return self.snapshot().read(F.col("cold")).filter("cold")

    def candles(self) -> DataFrame:
        """Return the unexpired candles without their indicators."""
        return self.read().select(*CANDLE_COLUMNS)

    def history(self) -> DataFrame:
        """Return each candle's 26-slot history, derived on read to avoid storing redundant data."""
        return explode_history(self.snapshot().read().select(*CANDLE_COLUMNS))

    def journal_writer(self, revisions: DataFrame) -> DataStreamWriter:
        """Return the writer for the streaming job's upserts. Each batch records its bucket count."""
        num_buckets = settings.get_symbol_buckets(self.spark)
        bucketed = revisions.withColumns(
            {
                "buckets": F.lit(num_buckets),
                "bucket": symbol_bucket("symbol", num_buckets),
            }
        )
        return self.revisions.writer(bucketed)

    def add(self, df: DataFrame) -> None:
        """Atomically upsert one row per candle, ordered after all existing revisions. ``df`` is evaluated twice."""
        snapshot = self.snapshot()
        writes = df.selectExpr(
            *STORE_COLUMNS, "bigint(n IS NULL)", "false", f"{2**63 - 1}L"
        )
        self._rewrite(
            snapshot, snapshot.pending_writes().union(writes), snapshot.upserts + 1
        )

    def compact(self, retention_cutoffs: DataFrame | None = None) -> None:
        """Merge pending revisions into their partitions so each candle is stored once, with its values unchanged.

        ``retention_cutoffs`` holds a ``first_kept`` start time per series; earlier candles move to the cold tier.
        This is a no-op if there are no pending revisions or expiring candles.
        """
        snapshot, expiring_dirs = self.snapshot(), {}
        if retention_cutoffs is not None:
            entries = snapshot.index.filter("NOT cold").join(
                retention_cutoffs, SERIES_KEY
            )
            expiring_dirs = snapshot.folders(entries.filter("first_start < first_kept"))
        if snapshot.pending_batches or expiring_dirs:
            self._rewrite(
                snapshot,
                snapshot.pending_writes(),
                snapshot.upserts,
                retention_cutoffs,
                expiring_dirs,
            )

    def obsolete(self, grace_seconds: float = 0) -> list[str]:
        """List directories unreferenced for at least ``grace_seconds``, including orphans from aborted writes."""
        index_run = next(
            list_committed_runs(self.spark, self.folder / "index", grace_seconds), None
        )
        if index_run is None:
            return []
        index = self.spark.read.schema(INDEX_SCHEMA).parquet(
            self.folder / f"index/{index_run}"
        )
        dirs = {row.folder for row in index.select("folder").distinct().collect()}
        active = {*dirs, f"index/{index_run}"}
        parents = {path.rsplit("/", depth)[0] for path in dirs for depth in (1, 2)}

        def find_unused(name: str) -> list[str]:
            if name not in parents:
                return [] if name in active else [name]
            return [
                path
                for child in self.folder.names(name)
                if "=" in child
                for path in find_unused(f"{name}/{child}")
            ]

        runs = [
            (subdir, run)
            for subdir in ("hot", "cold", "index")
            for run in self.folder.names(subdir)
            if "=" in run
        ]
        return [
            name
            for subdir, run in runs
            if run[: len(index_run)] <= index_run
            for name in find_unused(f"{subdir}/{run}")
        ]

    def free_space(self, grace_seconds: float = 0) -> list[str]:
        """Delete the obsolete directories written by this instance and return the remaining obsolete paths.

        The operator must clean up those paths and the journal batches, which posting and redelivery still read.
        """
        remaining_paths = []
        for name in self.obsolete(grace_seconds):
            if name.split("/")[1] in self._own_runs:
                self.folder.remove(name)
            else:
                remaining_paths.append(self.folder / name)
        return remaining_paths

    def _check_journal(self, snapshot: Snapshot) -> None:
        """Raise if a pending batch has data files but is missing from the file sink's metadata log."""
        written_count = sum(
            self.revisions.folder.has(f"batch={batch}")
            for batch in snapshot.pending_batches
        )
        if (
            written_count
            and snapshot.pending.select("batch").distinct().count() < written_count
        ):
            raise RuntimeError(
                f"the journal of {self.folder.path} has forgotten batches before they were compacted"
            )

    def _filed(self, df: DataFrame, millis: str = "start_time") -> DataFrame:
        bucket = symbol_bucket("symbol", settings.get_symbol_buckets(self.spark))
        return df.withColumns({"date": to_partition_date(millis), "bucket": bucket})

    def _rewrite(
        self,
        snapshot: Snapshot,
        writes: DataFrame,
        upsert_count: int,
        retention_cutoffs: DataFrame | None = None,
        expiring_dirs: Iterable[str] = (),
    ) -> None:
        """Rewrite the partitions affected by ``writes`` or listed in ``expiring_dirs``, then publish a new index."""
        self._check_journal(snapshot)
        index_run = f"run={int(snapshot.edition.rsplit('=')[-1]) + 1 if snapshot.edition else 1:012d}"
        data_run = f"{index_run}-{uuid.uuid4().hex}"
        self._own_runs.add(data_run)
        partitions = self._filed(writes).select(*_DAY_PARTITION_COLUMNS).distinct()
        affected = self._filed(snapshot.index, "first_start").join(
            partitions, _DAY_PARTITION_COLUMNS, "left_semi"
        )
        replaced_dirs = sorted({*snapshot.folders(affected), *expiring_dirs})

        df = union_writes(snapshot.scan(replaced_dirs), writes)
        if retention_cutoffs is not None:
            df = join_series(df, retention_cutoffs, "left")
            df = df.withColumn(
                "cold", F.expr("(cold OR start_time < first_kept) IS TRUE")
            )
        self._write(df, data_run)
        entries = self._entries(f"hot/{data_run}").union(
            self._entries(f"cold/{data_run}")
        )

        replaced_df = self.spark.createDataFrame(
            pa.table({"folder": pa.array(replaced_dirs, pa.string())})
        )
        entries = entries.union(
            snapshot.index.join(replaced_df, "folder", "left_anti").select(
                *ENTRY_COLUMNS
            )
        )
        self._publish(
            build_day_index(entries, snapshot.pending_batches.stop, upsert_count),
            data_run,
            index_run,
        )

    def _publish(self, index: DataFrame, data_run: str, index_run: str) -> None:
        """Stage an index and commit it by rename. If two jobs share a base index, only the first commit succeeds."""
        staging_dir = f"_{uuid.uuid4().hex}"
        writer = (
            index.sortWithinPartitions("recent", "date")
            .write.partitionBy("recent")
            .options(**SUCCESS_MARKER_OPTIONS)
        )
        writer.parquet(self.folder / f"hot/{data_run}/{staging_dir}")
        self.folder.make("index")
        self.folder.move(f"hot/{data_run}/{staging_dir}", f"index/{index_run}")
        # Renaming onto an existing directory nests the source inside it, where readers ignore it.
        if self.folder.has(f"index/{index_run}/{staging_dir}"):
            raise ConcurrentWriteError(
                f"another job has changed {self.folder.path} meanwhile; run this one again"
            )
        self._own_runs.add(index_run)

    def _write(self, writes: DataFrame, data_run: str) -> None:
        """Merge writes by candle key and save them to the hot or cold tier of a new run, using a single shuffle.

        Range partitioning spreads a skewed series across tasks.
        """
        sort_columns = [*_DAY_PARTITION_COLUMNS, *CANDLE_KEY]
        staging_dir = f"{data_run}-staged"
        self._own_runs.add(staging_dir)
        # A string aggregate makes Spark use sort-based aggregation instead of hash aggregation.
        tier = F.expr("min(if(cold, 'cold', 'hot')) AS tier")
        merged = (
            self._filed(writes)
            .repartitionByRange(*sort_columns)
            .groupBy(*sort_columns)
            .agg(*build_merge_aggregates(), tier)
        )
        output = merged.select(
            *SNAPSHOT_COLUMNS,
            key_hash().alias("key_hash"),
            "tier",
            *_DAY_PARTITION_COLUMNS,
        )
        writer = output.sortWithinPartitions("tier", *sort_columns).write.partitionBy(
            "tier", *_DAY_PARTITION_COLUMNS
        )
        writer.options(**_BLOOM_FILTER_OPTIONS).option(
            "parquet.block.row.count.limit", settings.get_row_group_rows(self.spark)
        )
        writer.options(**ZSTD_WRITE_OPTIONS).parquet(self.folder / f"hot/{staging_dir}")
        for tier_name in ("hot", "cold"):
            if self.folder.has(f"hot/{staging_dir}/tier={tier_name}"):
                self.folder.make(tier_name)
                self.folder.move(
                    f"hot/{staging_dir}/tier={tier_name}", f"{tier_name}/{data_run}"
                )
        self.folder.remove(f"hot/{staging_dir}")

    def _entries(self, run_dir: str) -> DataFrame:
        """Build the index entries for a run directory. The result is empty if no candles were written there."""
        paths = [self.folder / run_dir] if self.folder.has(run_dir) else []
        df = self.spark.read.schema(f"{DAY_SCHEMA}, date date, bucket int").parquet(
            *paths
        )
        return build_index_entries(
            df.withColumn(
                "folder", F.expr(f"concat('{run_dir}/date=', date, '/bucket=', bucket)")
            )
        )
