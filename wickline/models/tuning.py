"""Grid search over MACD periods, scored by the next candle's gain whenever the histogram is positive."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.measures import NOISE_TOLERANCE, TICKS_PER_UNIT, gain_ticks
from wickline.functions.smoothing import (
    DEFAULT_PERIODS,
    Averages,
    Periods,
    signal_levels,
    smooth,
)
from wickline.operators.blocks import LAYOUT_COLUMNS, Blocks
from wickline.operators.carries import LinearRecurrence, with_carry
from wickline.operators.frames import is_previous_closed, plan_series_blocks
from wickline.operators.scans import block_window, scan
from wickline.schemas import CANDLE_KEY, SERIES_KEY, columns_to_ddl
from wickline.storage.scratch import materialize

DEFAULT_GRID = tuple(
    Periods(fast, slow, signal)
    for fast in (8, 12)
    for slow in (21, 26, 34)
    for signal in (5, 9)
)

PARAM_COLUMNS = ["fast_period", "slow_period", "signal_period"]


def _distinct_price_periods(grid: Sequence[Periods]) -> list[int]:
    """Return the distinct fast and slow periods, so that shared price EMAs are computed only once."""
    return sorted({period for params in grid for period in (params.fast, params.slow)})


def _compute_grid_emas(
    grid: Sequence[Periods], count: int, seeds: Sequence[float], closes: np.ndarray
) -> np.ndarray:
    """Return the price EMAs, then each parameter set's signal line, as an initial value plus one value per close."""
    emas = {
        period: smooth(closes, period, count, seed)
        for period, seed in zip(_distinct_price_periods(grid), seeds)
    }
    signals = [
        signal_levels(
            (emas[params.fast] - emas[params.slow])[1:],
            params,
            Averages(count, signal=seed),
        )
        for params, seed in zip(grid, seeds[len(emas) :])
    ]
    return np.array([*emas.values(), *signals])


def _compute_holdings(
    grid: Sequence[Periods], state: tuple | None, *columns: np.ndarray
) -> tuple[tuple, list[np.ndarray]]:
    """Return the updated state and, for each parameter set, whether a position is held after each close."""
    carries, is_owned, closes = columns
    count, *seeds = state or carries[0]
    levels = _compute_grid_emas(grid, int(count), seeds, closes[is_owned])[
        :, np.cumsum(is_owned)
    ]
    emas = dict(zip(_distinct_price_periods(grid), levels))
    holdings = [
        emas[params.fast] - emas[params.slow] - signal
        > NOISE_TOLERANCE * np.abs(emas[params.slow])
        for params, signal in zip(grid, levels[len(emas) :])
    ]
    return (count + is_owned.sum(), *levels[:, -1]), holdings


def _prepare_scorable_candles(
    candles: DataFrame, blocks: Blocks, grid: Sequence[Periods]
) -> DataFrame:
    """Return the candles every parameter set can score, with the next gain and a ``held<index>`` flag per set."""
    warmup = max(params.first_signal for params in grid)
    df = (
        blocks.spread(candles, 1, 1)
        .withColumns(
            {
                "prev_closed": is_previous_closed(),
                "next_ticks": F.lead(gain_ticks()).over(block_window()),
            }
        )
        .withColumn(
            "is_scored",
            F.expr(
                f"owned AND n >= {warmup} AND prev_closed AND next_ticks IS NOT NULL"
            ),
        )
        .select(
            *CANDLE_KEY,
            *LAYOUT_COLUMNS,
            "is_scored",
            "next_ticks",
            F.col("close").cast("double"),
        )
    )
    recurrence = LinearRecurrence(
        len(_distinct_price_periods(grid)) + len(grid),
        lambda *state: _compute_grid_emas(grid, *state)[:, -1],
    )
    df = with_carry(df, blocks, recurrence, F.col("close"))
    flag_schema = columns_to_ddl(
        [f"held{index}" for index in range(len(grid))], "boolean"
    )
    holdings = scan(
        df,
        partial(_compute_holdings, grid),
        [F.col("carry"), F.col("owned"), F.col("close")],
        flag_schema,
    )
    return holdings.filter("is_scored").drop("close", "opens", "owned")


def _aggregate_by_params(
    scored: DataFrame, keys: list[str], grid: Sequence[Periods]
) -> DataFrame:
    """Return the ``scored`` and ``held`` candle counts and the ``ticks`` gained, per group and parameter set."""

    def metrics_expr(index: int, params: Periods) -> str:
        return (
            f"struct({params.fast} AS fast_period, {params.slow} AS slow_period, {params.signal} AS signal_period,"
            f" count_if(held{index}) AS held, sum(if(held{index}, next_ticks, 0)) AS ticks)"
        )

    metric_structs = ", ".join(
        metrics_expr(index, params) for index, params in enumerate(grid)
    )
    return (
        scored.groupBy(*keys)
        .agg(
            F.count("*").alias("scored"), F.expr(f"array({metric_structs}) AS outcomes")
        )
        .select(*keys, "scored", F.inline("outcomes"))
    )


def _ticks_to_gain(ticks_col: str, alias: str) -> Column:
    return (F.col(ticks_col) / TICKS_PER_UNIT).alias(alias)


def sweep_periods(
    candles: DataFrame, grid: Sequence[Periods] = DEFAULT_GRID
) -> DataFrame:
    """Score every parameter set in ``grid`` on every series in a single pass over the candles."""
    totals = _aggregate_by_params(
        _prepare_scorable_candles(candles, plan_series_blocks(candles), grid),
        SERIES_KEY,
        grid,
    )
    return totals.select(
        *SERIES_KEY,
        *PARAM_COLUMNS,
        "scored",
        "held",
        _ticks_to_gain("ticks", "total_gain"),
    )


def run_walk_forward(
    candles: DataFrame,
    grid: Sequence[Periods] = DEFAULT_GRID,
    baseline: Periods = DEFAULT_PERIODS,
    n_folds: int = 4,
    min_scored_candles: int = 20,
) -> DataFrame:
    """Select each series' best parameters on earlier folds and test them against ``baseline`` on the next fold.

    Ties are broken by the shortest periods.
    """
    if baseline not in grid:
        raise ValueError(f"the grid must contain the default periods {baseline}")
    blocks = plan_series_blocks(candles)
    scored = materialize(_prepare_scorable_candles(candles, blocks, grid), "scored")
    series_counts = (
        scored.groupBy(*SERIES_KEY).count().filter(F.col("count") >= min_scored_candles)
    )
    indexed = blocks.join(
        blocks.running(scored, totals={"index": F.lit(1)}), series_counts
    )
    with_folds = indexed.withColumn("fold", F.expr(f"int({n_folds} * index div count)"))

    train_window = (
        Window.partitionBy(*SERIES_KEY, *PARAM_COLUMNS)
        .orderBy("fold")
        .rowsBetween(-n_folds, -1)
    )
    ranking_key = F.struct(
        "trained", *[(-F.col(name)).alias(name) for name in PARAM_COLUMNS]
    )
    is_baseline = F.array(*PARAM_COLUMNS) == F.lit(
        [baseline.fast, baseline.slow, baseline.signal]
    )
    return (
        _aggregate_by_params(with_folds, [*SERIES_KEY, "fold"], grid)
        .repartition(*SERIES_KEY)
        .withColumn("trained", F.sum("ticks").over(train_window))
        .filter("fold > 0")
        .groupBy(*SERIES_KEY, "fold")
        .agg(
            F.max_by(
                F.struct(*PARAM_COLUMNS, "scored", "trained", "ticks"), ranking_key
            ).alias("best"),
            F.max(F.when(is_baseline, F.col("ticks"))).alias("default_ticks"),
        )
        .select(
            *SERIES_KEY,
            "fold",
            *[f"best.{name}" for name in [*PARAM_COLUMNS, "scored"]],
            _ticks_to_gain("best.trained", "train_gain"),
            _ticks_to_gain("best.ticks", "test_gain"),
            _ticks_to_gain("default_ticks", "default_gain"),
        )
    )
