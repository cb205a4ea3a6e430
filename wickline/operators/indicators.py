"""Compute EMA, MACD and RSI for every candle.

The computation has two stages. The first attaches the state accumulated over the *preceding* candles of the
series, from a scan in batch or the state store in streaming. The second, ``with_indicators``, advances that state
by one candle. Batch and streaming share this stage, so results are bit-identical and revisions never compound.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import (
    RSI_PERIOD,
    gain_ticks,
    next_ema,
    relative_strength,
)
from wickline.functions.series_tail import (
    PRIOR_STATE_SCHEMA,
    TAIL_CANDLES,
    Candles,
    compute_prior_state,
)
from wickline.functions.smoothing import (
    DEFAULT_PERIODS,
    Averages,
    Periods,
    macd_levels,
    smooth,
    wilder_steps,
)
from wickline.functions.times import interval_ms
from wickline.operators.blocks import LAYOUT_COLUMNS, Blocks
from wickline.operators.carries import LinearRecurrence, with_carry
from wickline.operators.frames import (
    lag_in_block,
    partition_with_overlap,
    drop_overlap_rows,
    is_previous_closed,
    plan_series_blocks,
    with_simple_rsi,
)
from wickline.operators.scans import scan
from wickline.schemas import CANDLE_KEY, INDICATOR_COLUMNS, SERIES_KEY

# Candle columns required to compute the indicators.
INDICATOR_INPUTS = [*CANDLE_KEY, "open", "close", "closed"]


def _advance_averages(
    periods: Periods, count: int, levels: np.ndarray, closes: np.ndarray
) -> np.ndarray:
    return macd_levels(closes, periods, Averages(count, *levels))[:, -1]


def _prior_state_step(
    periods: Periods, state: tuple | None, *columns: np.ndarray
) -> tuple[tuple, list[np.ndarray]]:
    """Compute each candle's prior state. The scan ``state`` holds the trailing candles and the averages after them."""
    carries, is_owned, intervals, *candle_columns = columns
    tail_candles, averages = state or (Candles(), Averages.of(*carries[0]))
    new_candles = Candles(*candle_columns)
    candles = tail_candles.followed_by(new_candles)
    levels = macd_levels(new_candles.price[is_owned], periods, averages)
    prior_levels = np.zeros((len(levels), len(candles.price)))
    prior_levels[:, len(tail_candles.price) + np.flatnonzero(is_owned)] = levels[:, :-1]
    state = candles.take(slice(-TAIL_CANDLES, None)), Averages.of(
        averages.count + is_owned.sum(), *levels[:, -1]
    )
    return state, [
        column[-len(intervals) :]
        for column in compute_prior_state(candles, prior_levels, intervals[0])
    ]


def with_prior_state(
    candles: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    blocks: Blocks | None = None,
    before: int = 0,
    resume: Column | None = None,
) -> DataFrame:
    """Partition candles as ``partition_with_overlap`` does, and add the ``PRIOR_STATE_SCHEMA`` columns to owned rows.

    Expects one row per candle. If the input starts partway through a series, pass the state before its first row
    as ``resume``, an array of the ``Averages`` fields.
    """
    blocks = blocks or plan_series_blocks(candles)
    close = F.expr("double(close)")
    recurrence = LinearRecurrence(3, partial(_advance_averages, periods))
    df = with_carry(
        blocks.spread(candles, max(before, TAIL_CANDLES)),
        blocks,
        recurrence,
        close,
        resume,
    )
    if resume is not None:
        df = df.withColumn("n", F.col("n") + resume[0].cast("bigint"))
    candle_columns = [
        F.col("start_time"),
        close,
        gain_ticks(),
        F.expr("closed IS TRUE"),
    ]
    inputs = [F.col("carry"), F.col("owned"), interval_ms(), *candle_columns]
    return scan(df, partial(_prior_state_step, periods), inputs, PRIOR_STATE_SCHEMA)


def with_indicators(
    df: DataFrame, periods: Periods = DEFAULT_PERIODS, gate: bool = True
) -> DataFrame:
    """Add ``ticks`` and the six indicators to a batch or streaming DataFrame that has ``n`` and the prior state.

    Column names are fixed regardless of ``periods``. The MACD line starts one candle after the slow EMA is seeded,
    and the RSI one candle after its window fills. With ``gate``, all six are null unless ``prev_closed`` is true.
    """
    base_indicators = {
        "ema12": next_ema("prior_fast", "double(close)", "n", periods.fast),
        "ema26": next_ema("prior_slow", "double(close)", "n", periods.slow),
        "rsi": relative_strength(
            "prior_rise + greatest(ticks, 0)", "prior_fall - least(ticks, 0)"
        ),
    }
    df = (
        df.withColumn("ticks", gain_ticks())
        .withColumns(base_indicators)
        .withColumn("macd_line", F.expr(f"if(n > {periods.slow}, ema12 - ema26, NULL)"))
        .withColumn(
            "signal_line",
            next_ema(
                "prior_signal", "macd_line", f"n - {periods.slow}", periods.signal
            ),
        )
        .withColumn("macd", F.expr("macd_line - signal_line"))
    )
    return df.withColumns(
        {
            name: F.expr(f"if(prev_closed, {name}, NULL)")
            for name in INDICATOR_COLUMNS
            if gate
        }
    )


def compute_indicators(
    candles: DataFrame, periods: Periods = DEFAULT_PERIODS, gate: bool = True
) -> DataFrame:
    """Add ``n``, ``prev_closed``, the prior state and the six indicators to a DataFrame with one row per candle.

    The averages are updated for every candle, gated or not. All columns of ``candles`` pass through a Python
    worker, so select only ``INDICATOR_INPUTS`` and the columns needed downstream.
    """
    return with_indicators(
        drop_overlap_rows(with_prior_state(candles, periods)), periods, gate
    )


def indicator_table(
    candles: DataFrame, periods: Periods = DEFAULT_PERIODS, gate: bool = True
) -> DataFrame:
    """Return only the key, close, ``n``, ``prev_closed`` and the six indicators for each candle."""
    df = compute_indicators(candles.select(*INDICATOR_INPUTS), periods, gate)
    return df.select(*CANDLE_KEY, "close", "n", "prev_closed", *INDICATOR_COLUMNS)


def _compute_wilder_averages(
    period: int, count: int, levels: np.ndarray, changes: np.ndarray
) -> np.ndarray:
    """Compute the average gain and loss before and after each price change.

    The first candle's change of 0 is added to the seed sum but does not count towards the period.
    """
    gains_and_losses = np.maximum(changes, 0), np.maximum(-changes, 0)
    return np.array(
        [
            smooth(values, period, count - 1, level, wilder_steps)
            for values, level in zip(gains_and_losses, levels)
        ]
    )


def _wilder_smoothing_step(
    period: int, state: tuple | None, *columns: np.ndarray
) -> tuple[tuple, np.ndarray]:
    carries, is_owned, changes = columns
    count, *levels = state or carries[0]
    averages = _compute_wilder_averages(period, int(count), levels, changes[is_owned])
    return (count + is_owned.sum(), *averages[:, -1]), averages[:, np.cumsum(is_owned)]


def smoothed_rsi(candles: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute Wilder's smoothed close-to-close RSI, as shown on charts, alongside the stored simple RSI."""
    blocks = plan_series_blocks(candles)
    change = F.coalesce(
        (F.col("close") - lag_in_block("close")).cast("double"), F.lit(0.0)
    ).alias("change")
    df = with_simple_rsi(blocks.spread(candles, period), period).select(
        *CANDLE_KEY, *LAYOUT_COLUMNS, "n", "rsi", change
    )
    recurrence = LinearRecurrence(
        2, lambda *args: _compute_wilder_averages(period, *args)[:, -1]
    )
    df = with_carry(df, blocks, recurrence, F.col("change"))
    inputs = [F.col("carry"), F.col("owned"), F.col("change")]
    df = scan(
        df, partial(_wilder_smoothing_step, period), inputs, "rise double, fall double"
    )
    wilder_rsi = relative_strength("rise", "fall", period)
    return drop_overlap_rows(df).select(
        *CANDLE_KEY, wilder_rsi.alias("smoothed_rsi"), F.col("rsi").alias("simple_rsi")
    )


def compute_rsi_quantiles(candles: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the 5th, 50th and 95th RSI percentiles per series, with relative rank error at most ``1 / accuracy``."""
    df = with_simple_rsi(partition_with_overlap(candles, RSI_PERIOD)).withColumn(
        "prev_closed", is_previous_closed()
    )
    return (
        df.filter("owned AND prev_closed AND rsi IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("candles"),
            F.percentile_approx("rsi", [0.05, 0.5, 0.95], accuracy).alias("rsi"),
        )
        .selectExpr(
            *SERIES_KEY,
            "candles",
            "rsi[0] AS rsi_p05",
            "rsi[1] AS rsi_p50",
            "rsi[2] AS rsi_p95",
        )
    )
