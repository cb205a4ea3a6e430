"""Append-only tables stored as plain Parquet datasets, partitioned by date.

They work with any Parquet reader. Files are never modified or deleted, and each table supports one writer at a time.
"""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wickline.functions.times import HOUR, to_partition_date, clamp_to_calendar
from wickline.storage.folders import ZSTD_WRITE_OPTIONS, SharedDirectory

# Deduplicates a DataFrame to one row per key, given the name of the version column that orders its writes.
MergeFunction = Callable[[DataFrame, str], DataFrame]

_PENDING_DIR = "_pending"


class VersionedTable:
    """A table partitioned by the date (and hour, if ``hourly``) of ``millis``, an expression that is constant per key.

    Each write assigns its rows a ``version`` from the writer's clock. With ``merge``, the table is keyed and each
    key's versions are merged on read. A pending marker hides a write from ``read`` until it commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        millis: str,
        merge: MergeFunction | None = None,
        hourly: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = SharedDirectory(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.merge = merge
        hour_partition = (
            {"hour": F.expr(f"{clamp_to_calendar(millis)} div {HOUR} % 24")}
            if hourly
            else {}
        )
        self._partitions = {"date": to_partition_date(millis), **hour_partition}
        self._stored_schema = f"{schema}, version bigint"

    def writes(self, near: DataFrame | None = None) -> DataFrame:
        """Return the rows of all committed writes. With ``near``, scan only the partitions its rows map to."""
        partition_dirs = [""] if near is None else self._folders_of(near)
        pending_versions = self.folder.names(_PENDING_DIR)
        paths = [self.folder / name for name in partition_dirs if self.folder.has(name)]
        df = self.spark.read.schema(self._stored_schema).parquet(*paths)
        pending_versions += self.folder.names(_PENDING_DIR)
        return df.filter(~F.col("version").isin([*map(int, pending_versions)])).select(
            *self.schema.names, "version"
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions of ``near``. Later writes do not affect the result."""
        df = self.writes(near)
        return (self.merge(df, "version") if self.merge else df).drop("version")

    def follow(self) -> DataFrame:
        """Read the table as a stream. Retried writes may produce duplicate rows."""
        self.folder.make("")
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )

    def add(self, df: DataFrame) -> None:
        """Append to a log, or upsert one row per key into a keyed table."""
        version = time.time_ns()
        sort_columns = [*self._partitions, self.schema.names[0]]
        output = df.select(
            *self.schema.names, F.lit(version).alias("version")
        ).withColumns(self._partitions)
        output = output.hint("rebalance", *self._partitions).sortWithinPartitions(
            *sort_columns
        )
        with self.folder.marked(f"{_PENDING_DIR}/{version}"):
            output.write.partitionBy(*self._partitions).mode("append").parquet(
                self.folder.path
            )

    def add_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose key matches no stored row, regardless of its age. ``df`` is evaluated twice."""
        self.add(df.join(self.writes(near=df), list(key), "left_anti"))

    def _folders_of(self, df: DataFrame) -> list[str]:
        partitions = df.select(
            *(
                column.cast("string").alias(name)
                for name, column in self._partitions.items()
            )
        )
        return [
            "/".join(map("=".join, row.asDict().items()))
            for row in partitions.distinct().collect()
        ]


def count_logged_batches(directory: SharedDirectory, log_name: str) -> int:
    """Return the number of batches recorded in a streaming metadata log, whose files Spark names by batch ID."""
    batch_ids = (name.removesuffix(".compact") for name in directory.names(log_name))
    return max(
        (int(batch_id) + 1 for batch_id in batch_ids if batch_id.isdigit()), default=0
    )


class FileSinkTable:
    """A table written by Spark's streaming file sink, which commits each batch exactly once.

    Rows are partitioned by the date of ``millis`` or by the ``partition_by`` columns, which must be last in the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        millis: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = SharedDirectory(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._date = {"date": to_partition_date(millis)} if millis else {}
        self._partition_by = [*partition_by, *self._date]
        self._stored_schema = f"{schema}, date date" if millis else schema

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends ``df`` to the table."""
        self.folder.make("_spark_metadata")
        writer = (
            df.withColumns(self._date)
            .select(*self.schema.names, *self._date)
            .writeStream.format("parquet")
        )
        return writer.partitionBy(*self._partition_by).options(
            path=self.folder.path, **ZSTD_WRITE_OPTIONS
        )

    def batches(self) -> int:
        """Return the number of committed batches."""
        return count_logged_batches(self.folder, "_spark_metadata")

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        paths = [self.folder.path] if self.folder.has("") else []
        return (
            self.spark.read.schema(self._stored_schema)
            .parquet(*paths)
            .drop(*self._date)
        )

    def follow(self, max_batch_bytes: int) -> DataFrame:
        """Read the table as a stream. Each micro-batch reads up to ``max_batch_bytes``, or a single larger file."""
        reader = self.spark.readStream.schema(self._stored_schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(self.folder.path).drop(*self._date)
