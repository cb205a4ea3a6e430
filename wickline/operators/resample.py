"""Resampling of candle series: downsampling to coarser intervals and forward-filling short gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import MINUTE, floor_to_period, interval_ms
from wickline.operators.frames import partition_with_overlap
from wickline.operators.scans import block_window
from wickline.schemas import CANDLE_KEY, VOLUME_TYPE


def filter_minute_aligned(df: DataFrame) -> DataFrame:
    """Keep one-minute candles or revisions that start on a minute boundary."""
    return df.filter(f"kline_level = '1m' AND start_time % {MINUTE} = 0")


def resample(
    candles: DataFrame, levels: Sequence[str] = ("5m", "30m", "1h", "1d")
) -> DataFrame:
    """Aggregate one-minute candles to each of ``levels``.

    An output candle is ``closed`` only if every minute has a closed candle; ``minutes`` counts the input candles.
    """
    targets = [
        F.struct(F.lit(level).alias("target"), interval_ms(repr(level)).alias("length"))
        for level in levels
    ]
    bucket = floor_to_period(F.col("start_time"), F.col("length"))
    return (
        filter_minute_aligned(candles)
        .select("*", F.inline(F.array(*targets)))
        .groupBy("symbol", "target", "length", bucket.alias("bucket"))
        .agg(
            F.min_by("open", "start_time").alias("open"),
            F.max_by("close", "start_time").alias("close"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
            F.sum("quote_volume").alias("quote_volume"),
            F.count("*").alias("minutes"),
            F.expr(f"count_if(closed) * {MINUTE} = length").alias("closed"),
        )
        .withColumnsRenamed({"target": "kline_level", "bucket": "start_time"})
        .drop("length")
    )


def fill_gaps(candles: DataFrame, max_gap: int = 60) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap`` whole intervals with zero-volume candles at the previous close."""
    time_to_next = F.try_subtract(
        F.lead("start_time").over(block_window()), "start_time"
    )
    intervals_expr = "distance div step"
    fill_count_expr = f"if(distance % step = 0 AND {intervals_expr} <= {max_gap + 1}, {intervals_expr} - 1, 0)"
    return (
        partition_with_overlap(candles, 0, 1)
        .withColumns({"distance": time_to_next, "step": interval_ms()})
        .filter("owned")
        .withColumn("filler", F.expr(f"explode(sequence(0L, {fill_count_expr}))"))
        .withColumn("start_time", F.expr("start_time + filler * step"))
        .selectExpr(
            *CANDLE_KEY,
            "if(filler > 0, close, open) AS open",
            "close",
            f"if(filler > 0, 0::{VOLUME_TYPE}, volume) AS volume",
            "if(filler > 0, true, closed) AS closed",
            "filler > 0 AS filled",
        )
    )
