"""Streaming jobs that land raw feed records and monitor feed health and activity gaps.

All queries are stateless. Sources deliver each record once, and a replayed micro-batch replaces its own rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import utc_date
from wickline.operators import messages
from wickline.operators.candles import last_write
from wickline.schemas import STREAM_SCHEMA, columns_to_ddl
from wickline.sources.broker import get_enabled_topics
from wickline.storage.folders import SharedDirectory
from wickline.storage.table import VersionedTable
from wickline.streaming import runner

_MICROS_PER_SECOND = 1_000_000
_COUNT_COLUMNS = ["records", "valid", *messages.REJECT_REASONS, "value_bytes"]


class RawLandingJob:
    """Writes raw records from enabled topics exactly once, partitioned by UTC arrival date."""

    def __init__(
        self, spark: SparkSession, folder: str, subscriptions: DataFrame
    ) -> None:
        self.spark = spark
        self.folder = SharedDirectory(spark, folder)
        self.topics = get_enabled_topics(subscriptions)

    def start(
        self,
        records: DataFrame,
        trigger: runner.Trigger = runner.PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query. Spark's file sink provides exactly-once semantics."""
        self.folder.make("records")
        subscribed_df = records.join(self.topics, "topic", "left_semi")
        output_df = subscribed_df.withColumn("received_date", utc_date("received_at"))
        writer = (
            output_df.writeStream.format("parquet")
            .partitionBy("received_date")
            .option("path", self.folder / "records")
        )
        return runner.start(output_df, writer, self.folder / "checkpoint", trigger)

    def read(self) -> DataFrame:
        """Read the landed records."""
        return self.spark.read.schema(f"{STREAM_SCHEMA}, received_date date").parquet(
            self.folder / "records"
        )


def aggregate_window_counts(
    decoded_df: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Count records, validation results and bytes per topic and sliding window of ``received_at``."""
    return (
        decoded_df.groupBy(
            "topic", F.window("received_at", window_duration, slide_duration)
        )
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(reject_reason IS NULL) AS valid"),
            *[
                F.expr(f"count_if(reject_reason = '{reason}') AS {reason}")
                for reason in messages.REJECT_REASONS
            ],
            F.sum("bytes").alias("value_bytes"),
        )
        .withColumn("window_start", F.unix_millis("window.start"))
    )


def _merge_batch_counts(counts: DataFrame, order: str) -> DataFrame:
    deduplicated_df = last_write(counts, order, ["topic", "window_start", "batch"])
    return deduplicated_df.groupBy("topic", "window_start").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


class FeedHealth:
    """Maintains traffic and reject counts per topic and sliding window in ``table``.

    Each micro-batch appends partial counts that the table sums, so late records still update their windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: str = "10 minutes",
        slide_duration: str = "5 minutes",
    ) -> None:
        self.folder = folder
        self.window = (window_duration, slide_duration)
        schema = f"topic string, {columns_to_ddl(['window_start', 'batch', *_COUNT_COLUMNS], 'bigint')}"
        self.table = VersionedTable(
            spark, f"{folder}/windows", schema, "window_start", _merge_batch_counts
        )

    def start(
        self,
        records: DataFrame,
        trigger: runner.Trigger = runner.PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query. Records may arrive in any order."""
        decoded_df = messages.decode(
            records.filter("received_at IS NOT NULL")
        ).selectExpr(
            "topic",
            "received_at",
            "reject_reason",
            "coalesce(octet_length(value), 0) AS bytes",
        )
        return runner.start_foreach_batch(
            decoded_df, self._write, f"{self.folder}/checkpoint", trigger
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(
            aggregate_window_counts(batch_df, *self.window).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
        )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each symbol's sessions that overlap or are at most ``gap_seconds`` apart.

    Sessions starting in the same ``gap_seconds`` bucket always merge. They are pre-aggregated before the
    shuffle, so the session window receives one row per bucket even for a hot symbol.
    """
    agg_exprs = [
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.sum("messages").alias("messages"),
        F.sum("closed_messages").alias("closed_messages"),
    ]
    start_micros = "unix_micros(first_received)"
    end_micros = "unix_micros(last_received)"
    gap_micros = gap_seconds * _MICROS_PER_SECOND
    gap_duration = F.expr(
        f"make_interval(0, 0, 0, 0, 0, 0, ({end_micros} - {start_micros} + {gap_micros})::decimal(18,0) / {_MICROS_PER_SECOND})"
    )
    return (
        sessions.groupBy(
            "symbol",
            F.expr(f"{start_micros} - pmod({start_micros}, {gap_micros}) AS span"),
        )
        .agg(*agg_exprs)
        .groupBy("symbol", F.session_window("first_received", gap_duration))
        .agg(*agg_exprs)
        .drop("session_window")
    )


class FeedSessions:
    """Maintains each symbol's activity sessions in ``table``.

    Each micro-batch appends partial sessions that the table merges with existing ones. A streaming session
    window would require a watermark, which would prevent a late message from merging two finalized sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 90) -> None:
        self.folder = folder
        self.gap_seconds = gap_seconds
        counts_ddl = columns_to_ddl(["messages", "closed_messages", "batch"], "bigint")
        schema = f"symbol string, first_received timestamp, last_received timestamp, {counts_ddl}"
        self.table = VersionedTable(
            spark,
            f"{folder}/sessions",
            schema,
            "unix_millis(first_received)",
            self._merge,
        )

    def start(
        self,
        records: DataFrame,
        trigger: runner.Trigger = runner.PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query. Records may arrive in any order."""
        valid_df = messages.select_accepted(
            messages.decode(records.filter("received_at IS NOT NULL")), "received_at"
        )
        sessions = valid_df.selectExpr(
            "symbol",
            "received_at AS first_received",
            "received_at AS last_received",
            "1L AS messages",
            "bigint(closed) AS closed_messages",
        )
        return runner.start_foreach_batch(
            sessions, self._write, f"{self.folder}/checkpoint", trigger
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(
            merge_sessions(batch_df, self.gap_seconds).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
        )

    def _merge(self, sessions: DataFrame, order: str) -> DataFrame:
        return merge_sessions(
            last_write(sessions, order, ["symbol", "first_received", "batch"]),
            self.gap_seconds,
        )
