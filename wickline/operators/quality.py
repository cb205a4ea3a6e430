"""Data quality checks for stored candles: gap detection, value validation and cross-level reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.functions.times import interval_ms
from wickline.operators.frames import lag_in_block, partition_with_overlap
from wickline.operators.resample import resample
from wickline.operators.scans import block_window
from wickline.schemas import AMOUNT_COLUMNS, CANDLE_KEY, SERIES_KEY

# Check name -> SQL predicate that is true when a candle fails the check. ``step`` is the level's interval.
QUALITY_CHECKS = {
    "missing_value": "high IS NULL OR low IS NULL OR volume IS NULL OR quote_volume IS NULL OR closed IS NULL",
    "price_range": "high < greatest(open, close, low) OR low > least(open, close)",
    "non_positive_price": "least(open, close, high, low) <= 0",
    "negative_volume": "least(volume, quote_volume) < 0",
    "off_grid": "start_time % step != 0",
    "wrong_end": "try_subtract(end_time, start_time) IS DISTINCT FROM step - 1",
    "left_open": "NOT closed AND next_start IS NOT NULL",
}


def find_gaps(candles: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Find the gaps in each series and flag those that suppress the next candle's signal."""
    return (
        partition_with_overlap(candles, 1)
        .withColumn("step", interval_ms())
        .withColumn("gap_start", F.try_add(lag_in_block("start_time"), "step"))
        .filter("owned AND gap_start < start_time")
        .selectExpr(
            *SERIES_KEY,
            "gap_start",
            "start_time AS gap_end",
            "(start_time::decimal(20,0) - gap_start + step - 1) div step AS missing",
            f"n >= {periods.first_signal} AS signal_lost",
        )
    )


def audit_candles(candles: DataFrame) -> DataFrame:
    """Run ``QUALITY_CHECKS`` and return one row per candle and failed check."""
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in QUALITY_CHECKS.items()
    )
    return (
        partition_with_overlap(candles, 0, 1)
        .withColumns(
            {
                "next_start": F.lead("start_time").over(block_window()),
                "step": interval_ms(),
            }
        )
        .filter("owned")
        .selectExpr(*CANDLE_KEY, f"explode(array({check_exprs})) AS problem", "seq")
        .filter("problem IS NOT NULL")
    )


def reconcile_levels(
    candles: DataFrame, levels: Sequence[str] = ("5m", "30m", "1h")
) -> DataFrame:
    """Compare each closed candle of ``levels`` with the roll-up of the same symbol's one-minute candles."""
    stored = candles.filter(F.col("kline_level").isin(*levels) & F.col("closed"))
    resampled = resample(candles, levels).select(
        *CANDLE_KEY, F.struct(*AMOUNT_COLUMNS, "minutes", "closed").alias("rolled")
    )
    mismatch_exprs = ", ".join(
        f"if({name} <=> rolled.{name}, NULL, '{name}')" for name in AMOUNT_COLUMNS
    )
    status_expr = """CASE
        WHEN rolled IS NULL THEN 'no_minutes'
        WHEN NOT rolled.closed THEN 'incomplete'
        WHEN differing != '' THEN 'mismatch'
        ELSE 'match'
    END"""
    return (
        stored.join(resampled, CANDLE_KEY, "left")
        .withColumn("differing", F.expr(f"concat_ws(',', {mismatch_exprs})"))
        .withColumn("status", F.expr(status_expr))
        .selectExpr(
            *CANDLE_KEY,
            "coalesce(rolled.minutes, 0) AS minutes",
            "status",
            "if(status = 'mismatch', differing, NULL) AS differing",
        )
    )
