"""Per-series autoregressive models of candle gains, fitted by least squares."""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import TICKS_PER_UNIT, gain_ticks
from wickline.operators.frames import (
    lag_in_block,
    partition_with_overlap,
    is_previous_closed,
)
from wickline.schemas import SERIES_KEY


def _solve_normal_equations(moments: np.ndarray) -> list[float] | None:
    """Return the coefficients and the residual sum of squares, or None if there is no unique solution.

    ``moments`` is the upper triangle of the Gram matrix, with the target last. Exact rational arithmetic
    distinguishes a singular system from an ill-conditioned one without needing a tolerance.
    """
    if any(moment is None for moment in moments):
        return None
    size = math.isqrt(2 * len(moments))
    matrix = np.empty((size, size), dtype=object)
    matrix[np.triu_indices(size)] = matrix.T[np.triu_indices(size)] = [
        Fraction(moment) for moment in moments
    ]
    for pivot in range(size - 1):
        if matrix[pivot, pivot] == 0:
            return None
        pivot_row = matrix[pivot] / matrix[pivot, pivot]
        matrix -= np.outer(matrix[:, pivot], pivot_row)
        matrix[pivot] = pivot_row
    return [float(value) for value in matrix[:, -1]]


def _solve_normal_equations_batch(moments: pd.Series) -> pd.Series:
    return moments.map(_solve_normal_equations)


def fit_autoregression(
    candles: DataFrame, lags: int = 3, min_examples: int = 30
) -> DataFrame:
    """Regress each closed candle's gain on the previous ``lags`` gains; series without a unique fit get nulls.

    Spark aggregates the normal equations exactly, so the solver receives only one small array per series.
    """
    lag_columns = {
        f"lag{lag}": lag_in_block("ticks", lag) for lag in range(1, lags + 1)
    }
    terms = ["1::decimal(18,0)", *lag_columns, "ticks"]
    moments_sql = ", ".join(
        f"try_sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    return (
        partition_with_overlap(
            candles.withColumn(
                "ticks", gain_ticks().try_cast("bigint").try_cast("decimal(18,0)")
            ),
            lags,
        )
        .withColumns({**lag_columns, "prev_closed": is_previous_closed()})
        .where(f"owned AND closed AND prev_closed AND n > {lags}")
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("examples"), F.expr(f"array({moments_sql}) AS moments"))
        .where(F.col("examples") >= min_examples)
        .withColumn(
            "fit",
            F.pandas_udf(_solve_normal_equations_batch, "array<double>")("moments"),
        )
        .selectExpr(
            *SERIES_KEY,
            "examples",
            f"fit[0] / {TICKS_PER_UNIT} AS intercept",
            *[f"fit[{lag}] AS weight{lag}" for lag in range(1, lags + 1)],
            f"sqrt(fit[{lags + 1}] / examples) / {TICKS_PER_UNIT} AS rmse",
        )
    )
