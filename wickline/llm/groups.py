"""Skew-tolerant helpers for aggregating by key and joining the results back to the rows."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import settings
from wickline.llm.columns import temp_column_name
from wickline.storage.scratch import materialize

LANES_PER_PARTITION = 4
MIN_LANE_ROWS = 64

_LOW_FOOTPRINT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def low_footprint_writes(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which writes use small Arrow batches and clean up shuffle files on completion."""
    return settings.applied(spark, _LOW_FOOTPRINT_WRITE_CONF)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame by writing it to shared scratch storage and reading it back."""
    with low_footprint_writes(df.sparkSession):
        return materialize(df, label)


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the given aggregates and the row count as ``group_rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias("group_rows"), *aggregates)


def deduplicate_by_key(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``key`` with ``group_rows`` and ``columns``, which must be constant within each key."""
    return aggregate_by_keys(
        df, ["key"], *(F.first(column).alias(column) for column in columns)
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per key and the number of matching rows in ``group_rows``.

    Rows of a skewed key are spread over salt buckets (lanes) by a hash of ``salt``. A bucket holds a quarter of an
    average partition, so there are at most four skewed keys per partition, and only those keys are broadcast.
    """
    groups = stored(groups, "groups")
    bucket_column = temp_column_name()
    total_rows = groups.agg(F.sum("group_rows")).first()[0] or 0
    rows_per_bucket = max(
        MIN_LANE_ROWS,
        total_rows
        / (LANES_PER_PARTITION * settings.get_shuffle_partitions(df.sparkSession)),
    )
    num_buckets = F.ceil(F.col("group_rows") / rows_per_bucket)
    skewed_keys = F.broadcast(
        groups.filter(num_buckets > 1).select(*keys, num_buckets.alias(bucket_column))
    )
    salted_df = df.join(skewed_keys, list(keys), "left").withColumn(
        bucket_column, F.pmod(F.xxhash64(salt), F.nvl(bucket_column, F.lit(1)))
    )
    replicated_groups = groups.withColumn(
        bucket_column, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop("group_rows")
    return salted_df.join(replicated_groups, [*keys, bucket_column], how).drop(
        bucket_column
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    return salted_join(df, aggregate_by_keys(df, keys, *aggregates), keys, salt)


def join_results(
    docs: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``results`` (``key``, ``group_rows``, ...) as a struct column; return the DataFrame and column name."""
    result_column = temp_column_name()
    key_column = temp_column_name()
    result_struct = F.struct(
        *(column for column in results.columns if column not in ("key", "group_rows"))
    )
    packed_results = results.select(
        F.col("key").alias(key_column), "group_rows", result_struct.alias(result_column)
    )
    return (
        salted_join(
            docs.withColumn(key_column, key),
            packed_results,
            [key_column],
            "doc_id",
            "left",
        ).drop(key_column),
        result_column,
    )
