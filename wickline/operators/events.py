"""Detect indicator events (MACD crossovers, RSI zones and divergences) and measure forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import RSI_PERIOD, is_crossover, macd_side, rsi_zone
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.functions.times import interval_ms
from wickline.operators.blocks import Blocks
from wickline.operators.frames import (
    lag_in_block,
    is_previous_closed,
    plan_series_blocks,
    with_simple_rsi,
)
from wickline.operators.indicators import (
    INDICATOR_INPUTS,
    with_indicators,
    with_prior_state,
)
from wickline.operators.scans import block_window
from wickline.schemas import CANDLE_KEY, SERIES_KEY

# RSI values within this tolerance are treated as equal.
RSI_MARGIN = 1e-6


def _detect_crossover_rows(
    candles: DataFrame, blocks: Blocks, periods: Periods
) -> DataFrame:
    df = with_prior_state(candles.select(*INDICATOR_INPUTS), periods, blocks)
    return (
        with_indicators(df, periods)
        .filter(F.col("owned") & is_crossover(periods))
        .select(
            *CANDLE_KEY,
            "block",
            "n",
            macd_side().alias("direction"),
            "close",
            "rsi",
            "macd",
        )
    )


def find_crossovers(
    candles: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Find MACD signal line crossovers, with the number of candles since the previous crossover."""
    blocks = plan_series_blocks(candles)
    crossovers = blocks.reusable(
        _detect_crossover_rows(candles, blocks, periods), "crossovers"
    )
    return blocks.running(crossovers, maxima={"last_n": F.col("n")}).selectExpr(
        *CANDLE_KEY,
        "direction",
        "double(close) AS close",
        "rsi",
        "macd",
        "n - last_n AS candles_since",
    )


def summarize_forward_returns(
    candles: DataFrame,
    horizons: Sequence[int] = (1, 5, 15, 60),
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Summarize the return from each crossover to the candle exactly ``horizon`` intervals later, for each horizon."""
    crossover_horizons = (
        _detect_crossover_rows(candles, plan_series_blocks(candles), periods)
        .filter("close > 0")
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .withColumn(
            "start_time", F.try_add("start_time", F.col("horizon") * interval_ms())
        )
    )
    target_closes = candles.select(*CANDLE_KEY, F.col("close").alias("target"))
    forward_return = F.expr("double(target - close) / double(close)")
    return (
        crossover_horizons.join(target_closes, CANDLE_KEY, "left")
        .groupBy("kline_level", "direction", "horizon")
        .agg(
            F.count("*").alias("crossovers"),
            F.count("target").alias("measured"),
            F.avg(forward_return).alias("mean_return"),
            F.stddev_samp(forward_return).alias("stddev_return"),
            F.expr("avg(int(target > close))").alias("share_rising"),
        )
    )


def _with_gated_rsi(candles: DataFrame, blocks: Blocks, overlap: int) -> DataFrame:
    """Partition candles into blocks and add the indicator table's gated RSI, valid for ``overlap`` rows each side."""
    df = with_simple_rsi(blocks.spread(candles, RSI_PERIOD + overlap, overlap))
    return df.withColumn("rsi", F.when(is_previous_closed(), F.col("rsi")))


def find_rsi_zone_episodes(candles: DataFrame) -> DataFrame:
    """Find runs of consecutive overbought or oversold candles in each series."""
    blocks = plan_series_blocks(candles)
    boundary_flags = {
        "enters": ~F.col("zone").eqNullSafe(lag_in_block("zone")),
        "is_newest": F.lead("start_time").over(block_window()).isNull(),
    }
    zone_candles = (
        _with_gated_rsi(candles, blocks, 1)
        .withColumn("zone", rsi_zone())
        .withColumns(boundary_flags)
        .filter("owned AND zone IS NOT NULL")
        .select(*CANDLE_KEY, "block", "zone", "rsi", *boundary_flags)
    )
    episode_start = {"first_start": F.expr("if(enters, start_time, NULL)")}
    return (
        blocks.running(
            blocks.reusable(zone_candles, "zones"), maxima=episode_start, inclusive=True
        )
        .groupBy(*SERIES_KEY, "first_start", "zone")
        .agg(
            F.max("start_time").alias("last_start"),
            F.count("*").alias("candles"),
            F.expr("if(zone = 'overbought', max(rsi), min(rsi))").alias("extreme_rsi"),
            F.bool_or("is_newest").alias("ongoing"),
        )
        .select(
            *SERIES_KEY,
            "first_start",
            "last_start",
            "zone",
            "candles",
            "extreme_rsi",
            "ongoing",
        )
    )


def find_divergences(candles: DataFrame, radius: int = 3) -> DataFrame:
    """Find bearish (higher peak, lower RSI) and bullish (lower trough, higher RSI) divergences.

    A peak closes strictly above the ``radius`` candles on each side, and is compared with the previous peak.
    """
    blocks = plan_series_blocks(candles)
    neighbours = [
        lag_in_block("close", offset) for offset in range(-radius, radius + 1) if offset
    ]
    has_full_window = neighbours[0].isNotNull() & neighbours[-1].isNotNull()
    close = F.col("close")
    is_peak = F.when(has_full_window & (close > F.greatest(*neighbours)), True).when(
        has_full_window & (close < F.least(*neighbours)), False
    )
    extrema = (
        _with_gated_rsi(candles, blocks, radius)
        .withColumn("is_peak", is_peak)
        .filter("owned AND is_peak IS NOT NULL")
        .select(*CANDLE_KEY, "block", "is_peak", "close", "rsi")
    )
    extremum = F.struct("start_time", "close", "rsi")
    extrema_by_type = {
        "peak": F.when(F.col("is_peak"), extremum),
        "trough": F.when(~F.col("is_peak"), extremum),
    }
    bearish_sql = f"close > last.close AND last.rsi - rsi > {RSI_MARGIN}"
    bullish_sql = f"close < last.close AND rsi - last.rsi > {RSI_MARGIN}"
    return (
        blocks.running(blocks.reusable(extrema, "turns"), maxima=extrema_by_type)
        .withColumn("last", F.expr("if(is_peak, peak, trough)"))
        .filter(f"if(is_peak, {bearish_sql}, {bullish_sql})")
        .selectExpr(
            *CANDLE_KEY,
            "if(is_peak, 'bearish', 'bullish') AS kind",
            "close",
            "rsi",
            "last.start_time AS earlier_start",
            "last.close AS earlier_close",
            "last.rsi AS earlier_rsi",
        )
    )
