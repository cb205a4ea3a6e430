"""Helpers for reading and repartitioning the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wickline.sizing import saturates_cluster
from wickline.sources.tables import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def spread(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition by ``key`` if the scan has too few splits to use all cores. Text costs far more to process than to shuffle."""
    return (
        df
        if saturates_cluster(df)
        else df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    )
