"""Feed traffic statistics for capacity planning. Inputs are typed revisions with ``received_at``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import DAY, HOUR, floor_to_period
from wickline.schemas import CANDLE_KEY

# HyperLogLog sketches with 2^15 buckets take at most 32 kB and have a standard error below 0.6%.
SKETCH_BITS = 15


def _with_hour_start(revisions: DataFrame) -> DataFrame:
    timestamped = revisions.filter("received_at IS NOT NULL")
    return timestamped.withColumn(
        "hour_start", floor_to_period(F.unix_millis("received_at"), HOUR)
    )


def compute_lag_quantiles(revisions: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute the p50, p95, p99 and maximum arrival lag of closed candles per topic and hour.

    Lag is in milliseconds since the candle's end time. The relative rank error is at most ``1 / accuracy``.
    """
    return (
        _with_hour_start(revisions.filter("closed"))
        .selectExpr(
            "seq", "topic", "hour_start", "unix_millis(received_at) - end_time AS lag"
        )
        .distinct()
        .groupBy("topic", "hour_start")
        .agg(
            F.count("*").alias("messages"),
            F.max("lag").alias("max_lag"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("lags"),
        )
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS p50_lag",
            "lags[1] AS p95_lag",
            "lags[2] AS p99_lag",
        )
    )


def build_hourly_sketches(revisions: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the distinct candles and symbols in each hour."""
    return (
        _with_hour_start(revisions)
        .groupBy("hour_start")
        .agg(
            F.hll_sketch_agg(F.xxhash64(*CANDLE_KEY), SKETCH_BITS).alias("candles"),
            F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct candle and symbol counts by merging the hourly sketches."""
    grains_expr = f"stack(3, 'hour', hour_start, 'day', hour_start - pmod(hour_start, {DAY}), 'all', 0L)"
    return (
        sketches.selectExpr(
            f"{grains_expr} AS (grain, period_start)", "candles", "symbols"
        )
        .groupBy("grain", "period_start")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("candles", "symbols")
            ]
        )
    )


def heavy_symbols(revisions: DataFrame, share_denominator: int = 50) -> DataFrame:
    """Find the symbols that account for at least ``1 / share_denominator`` of each hour's messages.

    Map-side aggregation keeps the shuffle as small as a sketch would, with exact counts. At most
    ``share_denominator`` symbols can qualify, so only that many per hour are compared with the hourly total.
    """
    counts = (
        _with_hour_start(revisions)
        .select("seq", "hour_start", "symbol")
        .distinct()
        .groupingSets(
            [["hour_start"], ["hour_start", "symbol"]], "hour_start", "symbol"
        )
        .agg(F.count("*").alias("messages"))
    )
    # The hourly total row has a null symbol and sorts first.
    rank_window = Window.partitionBy("hour_start").orderBy(F.desc("messages"), "symbol")
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= share_denominator + 1)
        .withColumn("hour_messages", F.first("messages").over(rank_window))
        .filter(
            f"symbol IS NOT NULL AND messages * {share_denominator} >= hour_messages"
        )
        .select("hour_start", "symbol", "hour_messages", "messages")
    )
