"""Per-series volume and volatility forecasts, fitted by a single-pass grid search."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import gain
from wickline.functions.smoothing import DEFAULT_PERIODS, decayed_sums, smoothing_factor
from wickline.operators.carries import LinearRecurrence, with_carry
from wickline.operators.frames import lag_in_block, plan_series_blocks
from wickline.operators.scans import score_candidates
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.storage.scratch import materialize

# Upper bound on GARCH persistence (alpha + beta), which keeps the variance mean-reverting.
MAX_PERSISTENCE = 0.999


def _to_sql_array(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values.tolist())})"


def _decayed_sum_recurrence(decays: np.ndarray) -> LinearRecurrence:
    return LinearRecurrence(
        len(decays), lambda _, totals, inputs: decayed_sums(inputs, decays, totals)[-1]
    )


def _sum_squared_errors(
    alphas: np.ndarray, state: np.ndarray | None, *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the updated state and each alpha's sum of squared forecast errors, with the candle count appended."""
    carries, is_owned, volume_changes = columns
    # Each error is the volume change plus (1 - alpha) times the previous error.
    errors = decayed_sums(
        volume_changes[is_owned], 1 - alphas, carries[0][1:] if state is None else state
    )
    return errors[-1], np.append(
        np.einsum("ij,ij->j", errors[1:], errors[1:]), len(errors) - 1
    )


def fit_volume_smoothing(
    candles: DataFrame, steps: int = 100, least_candles: int = 30
) -> DataFrame:
    """Find the EMA smoothing factor, in multiples of ``1 / steps``, that best predicts each series' next closed volume.

    ``default_rmse`` is the baseline error, using the smoothing factor of the fast price EMA.
    """
    alphas = np.append(
        np.arange(1, steps + 1) / steps, smoothing_factor(DEFAULT_PERIODS.fast)
    )
    default_index, count_index = steps, steps + 1
    volumes = candles.filter("closed AND volume IS NOT NULL").select(
        *CANDLE_KEY, F.col("volume").cast("double")
    )
    blocks = plan_series_blocks(candles)
    volume_change = F.coalesce(F.col("volume") - lag_in_block("volume"), F.lit(0.0))
    df = blocks.spread(volumes, before=1).withColumn("change", volume_change)
    df = with_carry(df, blocks, _decayed_sum_recurrence(1 - alphas), F.col("change"))
    inputs = [F.col("carry"), F.col("owned"), F.col("change")]
    return (
        score_candidates(df, partial(_sum_squared_errors, alphas), inputs, len(alphas))
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr(
                f"bigint(max(if(candidate = {count_index}, total, NULL))) AS candles"
            ),
            F.expr(
                f"max(if(candidate = {default_index}, total, NULL)) AS default_total"
            ),
            F.expr(
                f"min(if(candidate < {count_index}, struct(total, candidate), NULL)) AS best"
            ),
        )
        .filter(F.col("candles") >= least_candles)
        .selectExpr(
            *SERIES_KEY,
            "candles",
            "sqrt(try_divide(default_total, candles - 1)) AS default_rmse",
            f"{_to_sql_array(alphas)}[best.candidate] AS alpha",
            "sqrt(try_divide(best.total, candles - 1)) AS rmse",
        )
    )


def _sum_variance_losses(
    alphas: np.ndarray,
    betas: np.ndarray,
    state: np.ndarray | None,
    *columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated state and each (alpha, beta) pair's total loss, with end-of-series variance forecasts appended.

    Squared gains and variances are normalized by the mean squared gain. Each variance is then one plus
    alpha times the sum of earlier shocks, decayed by a factor of beta per candle.
    """
    carries, is_owned, squared_gains, is_last = columns
    unique_betas, beta_indices = np.unique(betas, return_inverse=True)
    shock_sums = decayed_sums(
        squared_gains[is_owned] - 1,
        unique_betas,
        carries[0][1:] if state is None else state,
    )
    variances = 1 + alphas * shock_sums[:-1, beta_indices]
    losses = (np.log(variances) + squared_gains[is_owned, None] / variances).sum(axis=0)
    next_variances = (1 + alphas * shock_sums[-1, beta_indices]) * is_last[-1]
    return shock_sums[-1], np.concatenate([losses, next_variances])


def fit_volatility(
    candles: DataFrame, steps: int = 20, least_candles: int = 50
) -> DataFrame:
    """Fit a GARCH(1,1) model to each series' closed gains and forecast the next candle's volatility.

    The long-run variance is the mean squared gain; alpha and beta are grid-searched in multiples of ``1 / steps``.
    """
    max_steps = math.floor(MAX_PERSISTENCE * steps)
    alphas, betas = (
        np.array(
            [
                (alpha, beta)
                for alpha in range(max_steps + 1)
                for beta in range(max_steps + 1 - alpha)
            ]
        ).T
        / steps
    )
    blocks = plan_series_blocks(candles)
    squared_gains = materialize(
        candles.filter("closed").select(*CANDLE_KEY, F.pow(gain(), 2).alias("square")),
        "squares",
    )
    series_stats = (
        squared_gains.groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("candles"), F.avg("square").alias("mean_square"))
        .filter(f"candles >= {least_candles} AND mean_square > 0")
    )
    normalized_square = F.expr("square / mean_square")
    df = with_carry(
        blocks.spread(blocks.join(squared_gains, series_stats)),
        blocks,
        _decayed_sum_recurrence(np.unique(betas)),
        normalized_square - 1,
    )
    inputs = [
        F.col("carry"),
        F.col("owned"),
        normalized_square,
        F.expr("owned AND n = candles"),
    ]
    return (
        score_candidates(
            df, partial(_sum_variance_losses, alphas, betas), inputs, len(alphas)
        )
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, F.expr(f"candidate % {len(alphas)} AS pair"))
        .agg(
            F.min_by("total", "candidate").alias("loss"),
            F.max_by("total", "candidate").alias("upcoming"),
        )
        .groupBy(*SERIES_KEY)
        .agg(F.min(F.struct("loss", "pair", "upcoming")).alias("best"))
        .join(series_stats, SERIES_KEY)
        .selectExpr(
            *SERIES_KEY,
            "candles",
            "mean_square",
            f"{_to_sql_array(alphas)}[best.pair] AS alpha",
            f"{_to_sql_array(betas)}[best.pair] AS beta",
            "best.loss / candles + ln(mean_square) AS loss",
            "sqrt(best.upcoming * mean_square) AS next_volatility",
        )
    )
