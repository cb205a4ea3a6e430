"""Readers for the input tables in a data directory, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from wickline import schemas
from wickline.sizing import saturates_cluster

SCHEMAS = {
    "kline_messages": schemas.RECORD_SCHEMA,
    "candle_archive": schemas.CANDLE_SCHEMA,
    "store_cells": schemas.CELL_SCHEMA,
    "lookup_requests": schemas.REQUEST_SCHEMA,
    "delivery_attempts": schemas.ATTEMPT_SCHEMA,
    "subscriptions": schemas.SUBSCRIPTION_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw feed records. Repartition scans with few splits, since decoding costs far more than the shuffle."""
    records_df = spark.read.schema(schemas.RECORD_SCHEMA).parquet(path)
    return (
        records_df
        if saturates_cluster(records_df)
        else records_df.repartition(spark.sparkContext.defaultParallelism, "seq")
    )
