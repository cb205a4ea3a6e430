"""Synthetic test records in the schema of Spark's Kafka source."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.builders import feed

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def make_two_partition_records(
    values: list, second_partition_interval: int = 2
) -> list[dict]:
    """Build Kafka records from candles or strings, one second apart, routing every nth to the second partition."""
    rows, offsets = [], [0, 0]
    for record in feed(values):
        partition = int(record["seq"] % second_partition_interval == 0)
        position = {
            "topic": "feed",
            "partition": partition,
            "offset": offsets[partition],
        }
        rows.append(
            position
            | {"value": record["value"].encode(), "timestamp": record["received_at"]}
        )
        offsets[partition] += 1
    return rows


def split_into_batches(rows: list, num_batches: int) -> list[list]:
    return [
        rows[start:end]
        for start, end in pairwise(
            len(rows) * i // num_batches for i in range(num_batches + 1)
        )
    ]


def _to_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(KAFKA_SCHEMA)))


def make_kafka_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows))


def make_kafka_stream(
    spark: SparkSession, source_dir: Path, batches: list[list[dict]]
) -> DataFrame:
    """Create a file-backed stream that emits exactly the given micro-batches."""
    source_dir.mkdir(exist_ok=True)
    for batch_id, rows in enumerate(batches):
        pq.write_table(_to_arrow_table(rows), source_dir / f"{batch_id}.parquet")
        os.utime(source_dir / f"{batch_id}.parquet", (10**9 + batch_id,) * 2)
    return (
        spark.readStream.schema(KAFKA_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(source_dir))
    )
