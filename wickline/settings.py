"""Session settings for performance tuning. They do not affect results beyond floating-point rounding."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_BLOCK_ROWS_KEY = "spark.wickline.minBlockRows"
REPLAY_FILE_RECORDS_KEY = "spark.wickline.replayFileRecords"
SYMBOL_BUCKETS_KEY = "spark.wickline.symbolBuckets"
ROW_GROUP_ROWS_KEY = "spark.wickline.rowGroupRows"

_CONF_LOCK = threading.RLock()


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the minimum block size, in rows, for splitting a long series or hot key."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_KEY, "65536"))


def get_replay_file_records(spark: SparkSession) -> int:
    """Return the target number of records per core per micro-batch when replaying a recorded feed."""
    return int(spark.conf.get(REPLAY_FILE_RECORDS_KEY, "125000"))


def get_symbol_buckets(spark: SparkSession) -> int:
    """Return the number of symbol buckets per date or batch in a candle table. Safe to change at any time."""
    return int(spark.conf.get(SYMBOL_BUCKETS_KEY, "8"))


def get_row_group_rows(spark: SparkSession) -> int:
    """Return the rows per compacted row group. Each group shares a bloom filter, so a lookup reads a whole group."""
    return int(spark.conf.get(ROW_GROUP_ROWS_KEY, "131072"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def applied(
    spark: SparkSession, values: Mapping[str, object], override: bool = True
) -> Iterator[None]:
    """Apply session settings within a ``with`` block. If ``override`` is false, set only keys that are unset."""
    with _CONF_LOCK:
        current_conf = {key: spark.conf.get(key, None) for key in values}
        saved_conf = {
            key: value
            for key, value in current_conf.items()
            if override or value is None
        }
        try:
            for key in saved_conf:
                spark.conf.set(key, str(values[key]))
            yield
        finally:
            for key, value in saved_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
