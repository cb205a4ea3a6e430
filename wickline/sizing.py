"""Estimate input sizes without scanning the data. Inaccurate estimates affect performance, never correctness."""

from pyspark.sql import DataFrame

# Approximate minimum size of a Spark file split.
_MIN_SPLIT_BYTES = 4 * 2**20

# Files up to this size are cheap to broadcast to every executor.
_BROADCAST_THRESHOLD_BYTES = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and also drives its broadcast decisions."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def saturates_cluster(scan_df: DataFrame) -> bool:
    """Return whether a file scan is large enough to keep most cores busy."""
    return (
        2 * estimate_size_bytes(scan_df)
        > _MIN_SPLIT_BYTES * scan_df.sparkSession.sparkContext.defaultParallelism
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, avoiding a shuffle of the other side of a join."""
    return estimate_size_bytes(df) <= _BROADCAST_THRESHOLD_BYTES
