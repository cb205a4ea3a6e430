"""Working space under ``spark.checkpoint.dir``, which outlives any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickline.storage.folders import ZSTD_WRITE_OPTIONS, SharedDirectory


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _get_application_dir(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/wickline/{spark.sparkContext.applicationId}"


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory for persistent output."""
    return f"{_get_application_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, dense: bool = False) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage of a reused DataFrame: downstream steps read only the columns they need, and
    executor loss never triggers upstream recomputation. The files are deleted when the application exits.
    ``dense`` enables zstd compression, which gives smaller files but slightly slower writes.
    """
    spark = rows.sparkSession
    path = f"{SharedDirectory(spark, _get_application_dir(spark)).make_temporary(label)}/rows"
    rows.write.options(**(ZSTD_WRITE_OPTIONS if dense else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so files do not accumulate across micro-batches."""
    spark = rows.sparkSession
    name = f"{label}-{uuid.uuid4().hex}"
    directory = SharedDirectory(spark, _get_application_dir(spark))
    try:
        rows.write.options(**ZSTD_WRITE_OPTIONS).parquet(directory / name)
        yield spark.read.schema(rows.schema).parquet(directory / name)
    finally:
        directory.remove(name)
