"""Kafka source for the live feed. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.operators.blocks import Blocks

# ``seq`` packs a record's offset, its topic's index in the topic list, and its partition into 63 bits.
MAX_TOPICS = 2**10
MAX_PARTITIONS = 2**12

# Jobs that read Kafka directly process all of a series' messages in a batch in one task, so their batch size is
# capped. A ``Recording`` scales its batch size with the cluster instead.
MAX_BATCH_RECORDS = 1_000_000


def get_enabled_topics(subscriptions_df: DataFrame) -> DataFrame:
    """Return each distinct ``topic`` enabled by at least one row, without normalizing its name."""
    return subscriptions_df.filter("enabled").select("topic").distinct()


def collect_enabled_topics(subscriptions_df: DataFrame) -> list[str]:
    """Collect the enabled topics into a sorted subscription list."""
    topics = sorted(
        row.topic for row in get_enabled_topics(subscriptions_df).take(MAX_TOPICS + 1)
    )
    if len(topics) > MAX_TOPICS:
        raise ValueError(f"one job reads at most {MAX_TOPICS} topics")
    return topics


def build_reader_options(servers: str, topics: Sequence[str]) -> dict[str, str]:
    """Build Kafka reader options that subscribe to ``topics`` from the earliest offsets."""
    if not 0 < len(topics) <= MAX_TOPICS:
        raise ValueError(
            f"subscribe to between 1 and {MAX_TOPICS} topics, not {len(topics)}"
        )
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MAX_BATCH_RECORDS),
    }


def to_records(kafka_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert raw Kafka rows to the record schema used for replay.

    ``seq`` is unique and increases within a topic partition, identified by ``lane``. Offsets do not indicate arrival
    order across partitions, and a batch may consume partitions unevenly. This suits series that each stay in one
    partition; use a ``Recording`` to order other series first. Add new topics at the end of the list.
    """
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic")) - 1
    partition_limit_error = F.raise_error(
        f"a topic may have at most {MAX_PARTITIONS} partitions"
    )
    partition = F.when(
        F.col("partition") < MAX_PARTITIONS, F.col("partition")
    ).otherwise(partition_limit_error)
    topic_partition_id = topic_index * MAX_PARTITIONS + partition
    return kafka_df.select(
        (F.col("offset") * MAX_TOPICS * MAX_PARTITIONS + topic_partition_id).alias(
            "seq"
        ),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string"),
        topic_partition_id.cast("int").alias("lane"),
        F.expr("bigint(NULL) AS place"),
    )


def with_broker_time(
    records_df: DataFrame, partition_columns: list[str], offset_column: str
) -> DataFrame:
    """Add ``broker_time``, the running maximum of ``received_at`` per partition, for an order-preserving merge.

    Duplicate records fall in the same block, so they are also deduplicated without an extra shuffle.
    """
    blocks = Blocks.plan(records_df, partition_columns, offset_column)
    timestamped_df = blocks.running(
        blocks.assign(records_df),
        maxima={"broker_time": F.col("received_at")},
        inclusive=True,
    )
    dedup_window = Window.partitionBy(
        *dict.fromkeys(
            [*partition_columns, "block", offset_column, *records_df.columns]
        )
    ).orderBy(offset_column)
    deduplicated_df = timestamped_df.withColumn(
        "_copy", F.row_number().over(dedup_window)
    ).filter("_copy = 1")
    return deduplicated_df.select(*records_df.columns, "broker_time")


def read_kafka_batch(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all raw Kafka rows currently available in ``topics`` as a batch."""
    return (
        spark.read.format("kafka")
        .options(**{**build_reader_options(servers, topics), **(options or {})})
        .load()
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read raw Kafka rows as a stream; ``options`` extend or override the default reader options."""
    return (
        spark.readStream.format("kafka")
        .options(**{**build_reader_options(servers, topics), **(options or {})})
        .load()
    )


def read_broker(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka stream and convert it to the feed record schema."""
    return to_records(read_kafka_stream(spark, servers, topics, options), topics)
