"""Input loaders and helpers shared by most queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline import settings
from wickline.operators import messages
from wickline.operators.blocks import Blocks
from wickline.operators.candles import last_write
from wickline.operators.indicators import INDICATOR_INPUTS, compute_indicators
from wickline.sources.replay import replay
from wickline.sources.tables import read_records, read_table, get_table_path
from wickline.storage.scratch import generate_unique_path, materialize
from wickline.streaming.runner import AVAILABLE_NOW_TRIGGER, Streams, Trigger

# The market benchmark symbol, and the default for queries that take a symbol.
REFERENCE_SYMBOL = "ZELQOR"


def load_archive_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each candle in the archive."""
    return last_write(read_table(spark, data_dir, "candle_archive"))


def stored_indicators(
    spark: SparkSession, data_dir: str, gate: bool = True
) -> DataFrame:
    """Load the archived candles and compute their indicators."""
    return compute_indicators(
        load_archive_candles(spark, data_dir).select(*INDICATOR_INPUTS), gate=gate
    )


def read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed records."""
    return read_records(spark, get_table_path(data_dir, "kline_messages"))


def read_feed_revisions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the valid feed messages as typed rows, without deduplicating them."""
    return messages.select_accepted(
        messages.decode(read_feed_records(spark, data_dir)), *extra_columns
    )


def materialize_distinct_revisions(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    """Materialize the deduplicated ``seq`` and ``columns`` of valid messages so the feed is decoded only once."""
    return materialize(
        read_feed_revisions(spark, data_dir).select("seq", *columns).distinct(),
        "revisions",
    )


def split_feed_records(
    spark: SparkSession, data_dir: str, num_splits: int
) -> list[DataFrame]:
    """Split the raw records into ``num_splits`` consecutive ranges, dividing the distinct ``seq`` values evenly."""
    records_df = read_table(spark, data_dir, "kline_messages")
    seqs_df = materialize(
        records_df.selectExpr("true AS feed", "seq").distinct(), "seqs"
    )
    split_index = F.expr(f"(n - 1) * {num_splits} div {seqs_df.count() or 1}")
    numbered_df = Blocks.plan(seqs_df, ["feed"], "seq").spread(seqs_df)
    seq_bounds = {
        index: bounds
        for index, *bounds in numbered_df.groupBy(split_index)
        .agg(F.min("seq"), F.max("seq"))
        .collect()
    }
    return [
        records_df.filter(F.col("seq").between(*seq_bounds.get(index, (1, 0))))
        for index in range(num_splits)
    ]


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed records in ``seq`` order, in micro-batches of bounded size."""
    return replay(
        spark,
        get_table_path(data_dir, "kline_messages"),
        generate_unique_path(spark, "inbox"),
    )


def read_scaled_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed in batches that scale with the cluster, for jobs that never hold a series in one task."""
    return replay(
        spark,
        get_table_path(data_dir, "kline_messages"),
        generate_unique_path(spark, "inbox"),
        key_records=None,
    )


def run_until_drained(
    start_job: Callable[[DataFrame, Trigger], StreamingQuery | Streams],
    stream_df: DataFrame,
) -> None:
    """Run a streaming job until it has processed all available input."""
    spark = stream_df.sparkSession
    # Streaming queries never coalesce small partitions, and each partition commits a state store in every batch.
    num_partitions = min(
        settings.get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    with settings.applied(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        query = start_job(stream_df, AVAILABLE_NOW_TRIGGER)
    query.awaitTermination()
