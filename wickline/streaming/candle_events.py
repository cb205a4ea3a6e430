"""Candle-level streaming jobs: first closes, 30-minute rollups, and 1m versus 5m consistency checks.

All queries are stateless. Each micro-batch is reconciled with the stored hourly partitions it affects, so
arbitrarily late messages are included and batch cost does not grow with the age of the job. Keys are fine-grained
to avoid skew: a hot symbol is pre-aggregated before the shuffle and distributed across all tasks after it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.times import MINUTE, floor_to_period
from wickline.operators import messages
from wickline.operators.candles import last_write
from wickline.operators.resample import resample, filter_minute_aligned
from wickline.schemas import (
    AMOUNT_SCHEMA,
    CANDLE_KEY,
    CANDLE_SCHEMA,
    KEY_SCHEMA,
    PRICE_TYPE,
    PRICE_COLUMNS,
    VOLUME_COLUMNS,
    columns_to_ddl,
)
from wickline.storage.table import VersionedTable
from wickline.streaming import runner

_CLOSED_CANDLE_SCHEMA = (
    f"{KEY_SCHEMA}, seq bigint, end_time bigint, {AMOUNT_SCHEMA}, received_at timestamp"
)
_COARSE_CANDLE_DURATION = 5 * MINUTE

_hourly_table = partial(VersionedTable, millis="start_time", hourly=True)


class ClosedCandles:
    """Appends each candle to ``table`` exactly once, when it first closes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = _hourly_table(spark, f"{folder}/closed", _CLOSED_CANDLE_SCHEMA)

    def start(
        self,
        records: DataFrame,
        trigger: runner.Trigger = runner.PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query. Records must arrive in ``seq`` order."""
        closed_df = messages.select_accepted(
            messages.decode(records), "received_at"
        ).filter("closed")
        return runner.start_foreach_batch(
            closed_df, self._write, f"{self.folder}/checkpoint", trigger
        )

    def _write(self, batch_df: DataFrame, _: int) -> None:
        self.table.add_new(last_write(batch_df, "~seq"), CANDLE_KEY)


class CandleRollup:
    """Maintains rolled-up candles in ``table``, upserting only those affected by each micro-batch.

    Rollups are recomputed from the latest stored revision of each minute, so revisions are never double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 30) -> None:
        if not 0 < minutes < 1_000:
            raise ValueError(f"a roll-up spans 1 to 999 minutes, not {minutes}")
        self.folder = folder
        self.minutes = minutes
        amounts_ddl = f"{columns_to_ddl(PRICE_COLUMNS, PRICE_TYPE)}, {columns_to_ddl(VOLUME_COLUMNS, 'decimal(38,8)')}"
        schema = f"symbol string, start_time bigint, {amounts_ddl}, minutes bigint, closed boolean"
        keep_latest = partial(last_write, key=["symbol", "start_time"])
        self.table = _hourly_table(
            spark, f"{folder}/candles", schema, merge=keep_latest
        )
        self._revisions = _hourly_table(spark, f"{folder}/minutes", CANDLE_SCHEMA)

    def start(
        self,
        records: DataFrame,
        trigger: runner.Trigger = runner.PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query. Records may arrive in any order."""
        revisions = filter_minute_aligned(
            messages.select_accepted(messages.decode(records))
        )
        return runner.start_foreach_batch(
            revisions, self._write, f"{self.folder}/checkpoint", trigger
        )

    def _write(self, batch_df: DataFrame, _: int) -> None:
        self._revisions.add(last_write(batch_df))
        bucket_start = floor_to_period(
            F.col("start_time"), self.minutes * MINUTE
        ).alias("span")
        affected_keys = batch_df.select("symbol", bucket_start).distinct()
        minute_starts = F.explode(
            F.sequence(
                "span", F.col("span") + (self.minutes - 1) * MINUTE, F.lit(MINUTE)
            )
        )
        stored_revisions = self._revisions.read(
            near=affected_keys.select("span")
            .distinct()
            .select(minute_starts.alias("start_time"))
        )
        latest_revisions = last_write(
            stored_revisions.select("*", bucket_start).join(
                affected_keys, ["symbol", "span"], "left_semi"
            )
        )
        self.table.add(resample(latest_revisions, [f"{self.minutes}m"]))


def join_candle_levels(
    closed_df: DataFrame, tolerance_minutes: int = 10, is_new: str = "true"
) -> DataFrame:
    """Join closed 1m candles to the enclosing 5m candles received within ``tolerance_minutes`` of them.

    A 5m candle overlaps at most two five-minute buckets, even if unaligned. Adding the bucket to the join key
    limits the range check to a few rows. The SQL predicate ``is_new`` must hold for at least one side.
    """
    duration_ms = _COARSE_CANDLE_DURATION
    fine_df = closed_df.filter("kline_level = '1m'").selectExpr(
        "symbol",
        f"start_time div {duration_ms} AS span",
        "start_time",
        "high",
        "low",
        "received_at",
        f"{is_new} AS is_new",
    )
    coarse_df = closed_df.filter("kline_level = '5m'").selectExpr(
        "symbol",
        f"explode(sequence(start_time div {duration_ms}, (start_time + {duration_ms - 1}) div {duration_ms})) AS span",
        *[f"{name} AS coarse_{name}" for name in ("high", "low", "received_at")],
        "start_time AS coarse_start",
        f"{is_new} AS coarse_is_new",
    )
    return (
        fine_df.join(coarse_df, ["symbol", "span"])
        .filter(
            f"(is_new OR coarse_is_new) AND start_time - coarse_start BETWEEN 0 AND {duration_ms - 1}"
        )
        .filter(
            f"abs(unix_micros(received_at) - unix_micros(coarse_received_at)) <= {tolerance_minutes * MINUTE * 1_000}"
        )
        .withColumn("out_of_range", F.expr("high > coarse_high OR low < coarse_low"))
    )


class LevelConsistencyJob:
    """Writes 1m/5m candle pairs to ``table``, flagging 1m prices outside the 5m candle's range."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        prices_ddl = columns_to_ddl(
            ["high", "low", "coarse_high", "coarse_low"], PRICE_TYPE
        )
        schema = f"symbol string, start_time bigint, coarse_start bigint, {prices_ddl}, out_of_range boolean"
        deduplicate = partial(last_write, key=["symbol", "start_time", "coarse_start"])
        self.table = _hourly_table(spark, f"{folder}/pairs", schema, merge=deduplicate)
        self._seen = _hourly_table(
            spark, f"{folder}/seen", f"{_CLOSED_CANDLE_SCHEMA}, batch bigint"
        )

    def start(
        self,
        closed_df: DataFrame,
        trigger: runner.Trigger = runner.PROCESSING_TIME_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query on closed candles, such as ``ClosedCandles.table.follow()``."""
        candles = closed_df.filter("kline_level IN ('1m', '5m')")
        return runner.start_foreach_batch(
            candles, self._write, f"{self.folder}/checkpoint", trigger
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.add(batch_df.withColumn("batch", F.lit(batch_id).cast("bigint")))
        lookup_bounds_expr = f"explode(array(start_time - {_COARSE_CANDLE_DURATION}, start_time + {_COARSE_CANDLE_DURATION})) AS start_time"
        self.table.add(
            join_candle_levels(
                self._seen.read(near=batch_df.selectExpr(lookup_bounds_expr)),
                is_new=f"batch = {batch_id}",
            )
        )
