"""Backtest of MACD signals across all symbols, with one equal-weight portfolio per level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import is_signal, macd_side
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.functions.times import interval_ms
from wickline.operators.blocks import Blocks
from wickline.operators.frames import (
    lag_in_block,
    partition_with_overlap,
    drop_overlap_rows,
)
from wickline.operators.indicators import INDICATOR_INPUTS, compute_indicators
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.storage.scratch import materialize

_TIME_KEY = ["kline_level", "start_time"]


def _compute_signal_returns(candles: DataFrame, periods: Periods) -> DataFrame:
    """Return each signal with its position flag (``held``) and one-interval forward return (``earning``)."""
    is_held = F.expr("closed IS TRUE AND close > 0") & (macd_side() == "up")
    df = compute_indicators(candles.select(*INDICATOR_INPUTS), periods)
    df = materialize(
        df.select(
            *CANDLE_KEY, "close", F.when(is_signal(periods), is_held).alias("held")
        ),
        "stances",
    )
    # Join on start time instead of taking the next row, because an off-grid candle may lie in between.
    prev_start_time = F.try_subtract("start_time", interval_ms()).alias("start_time")
    next_closes = df.filter("close > 0").select(
        *SERIES_KEY, prev_start_time, F.col("close").alias("next_close")
    )
    forward_return = F.expr(
        "if(held AND next_close IS NOT NULL, double(next_close) / double(close) - 1, 0)"
    )
    return (
        df.filter("held IS NOT NULL")
        .join(next_closes, CANDLE_KEY, "left")
        .withColumn("earning", forward_return)
    )


def _aggregate_holdings(signals: DataFrame) -> DataFrame:
    """Compute the mean return and the current, previous and retained holding counts per level and start time."""
    aggregations = [
        F.count_if("held").alias("held"),
        F.expr("nvl(avg(if(held, earning, NULL)), 0) AS period_return"),
    ]
    period_stats = materialize(
        signals.groupBy(*_TIME_KEY).agg(*aggregations), "moments"
    )
    blocks = Blocks.plan(period_stats, ["kline_level"], "start_time")
    lag_columns = {
        "since": F.lag("start_time").over(blocks.window),
        "before": F.lag("held", 1, 0).over(blocks.window),
    }
    holdings = drop_overlap_rows(
        partition_with_overlap(signals.filter("held"), 1).withColumn(
            "since", lag_in_block("start_time")
        )
    )
    retained_counts = holdings.groupBy(*_TIME_KEY, "since").agg(
        F.count("*").alias("stayed")
    )
    period_stats = drop_overlap_rows(
        blocks.spread(period_stats, before=1).withColumns(lag_columns)
    )
    return period_stats.join(retained_counts, [*_TIME_KEY, "since"], "left").fillna(
        0, "stayed"
    )


def backtest_portfolio(
    candles: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Backtest an equal-weight portfolio of closed signals with MACD up, rebalanced at each signal time without fees.

    ``turnover`` is the sum of absolute weight changes, ``equity`` compounds the returns from 1, and ``drawdown`` is
    the relative decline from peak equity. A holding without a positive close one interval later has zero return.
    """
    timeline = materialize(
        _aggregate_holdings(
            materialize(_compute_signal_returns(candles, periods), "signals")
        ),
        "timeline",
    )
    blocks = Blocks.plan(timeline, ["kline_level"], "start_time")
    with_growth = blocks.running(
        blocks.assign(timeline),
        totals={"growth": F.log1p("period_return")},
        inclusive=True,
    )
    with_peak = blocks.running(
        blocks.reusable(with_growth, "growth"),
        maxima={"peak": F.col("growth")},
        inclusive=True,
    )
    # A retained holding keeps the smaller of its old and new weights; all other weight counts as turnover.
    turnover_expr = "signum(held) + signum(before) - 2 * stayed / greatest(held, before, 1) AS turnover"
    return with_peak.selectExpr(
        *_TIME_KEY,
        "held",
        "period_return",
        turnover_expr,
        "exp(growth) AS equity",
        "1 - exp(growth - greatest(peak, 0)) AS drawdown",
    )
