"""Test that splitting a long series with flat and zero-price runs into blocks does not change the results."""

import pytest

from tests.builders import MINUTE, START_MS
from tests.comparing import assert_same_rows
from wickline import settings
from wickline.models.forecasts import fit_volatility, fit_volume_smoothing
from wickline.models.tuning import sweep_periods
from wickline.operators.frames import plan_series_blocks
from wickline.operators.indicators import indicator_table, smoothed_rsi

SERIES_LENGTH = 260_000


def long_series(spark, min_block_rows):
    """Build a series whose price drops 15 orders of magnitude, then has flat and zero runs of 100,000 candles each."""
    session = spark.newSession()
    session.conf.set(settings.MIN_BLOCK_ROWS_KEY, min_block_rows)

    def build_price_sql(index_sql):
        wave_sql = f"2 + sin({index_sql} / 17) + pmod(hash({index_sql}), 9) / 10"
        flat_cases_sql = f"WHEN {index_sql} BETWEEN 40000 AND 139999 THEN 5 WHEN {index_sql} BETWEEN 150000 AND 249999 THEN 0"
        return f"cast(CASE {flat_cases_sql} ELSE if(id < 20000, 1e9, 1e-6) * ({wave_sql}) END AS decimal(18,8))"

    return session.range(SERIES_LENGTH).selectExpr(
        "'A' AS symbol",
        "'1m' AS kline_level",
        f"{START_MS} + id * {MINUTE} AS start_time",
        f"{build_price_sql('(id - 1)')} AS open",
        f"{build_price_sql('id')} AS close",
        "cast(pmod(hash(id), 1000) AS decimal(28,8)) AS volume",
        "id % 97 > 0 AS closed",
    )


@pytest.mark.parametrize(
    "job",
    [
        indicator_table,
        smoothed_rsi,
        sweep_periods,
        fit_volume_smoothing,
        fit_volatility,
    ],
)
def test_split_series_matches_unsplit_series(spark, job):
    split_df = long_series(spark, 12_100)
    unsplit_df = long_series(spark, SERIES_LENGTH)
    assert plan_series_blocks(split_df).cuts is not None
    assert plan_series_blocks(unsplit_df).cuts is None
    assert_same_rows(
        job(split_df).toArrow(), job(unsplit_df).toArrow(), relative=1e-12, absolute=0
    )
