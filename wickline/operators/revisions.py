"""Batch replay of the feed in arrival order, to audit candle revisions and reproduce the streaming job's output.

Every function expects typed revisions deduplicated by ``seq`` and scans its input more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import is_signal, macd_side
from wickline.functions.series_tail import PRIOR_STATE
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.operators.blocks import Blocks
from wickline.operators.candles import last_write
from wickline.operators.frames import drop_overlap_rows
from wickline.operators.indicators import (
    INDICATOR_INPUTS,
    with_indicators,
    with_prior_state,
)
from wickline.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS, SERIES_KEY
from wickline.storage.scratch import materialize


def with_lateness(revisions: DataFrame) -> DataFrame:
    """Add a ``late`` flag marking revisions that arrived after a newer candle of the same series."""
    blocks = Blocks.plan(revisions, SERIES_KEY, "seq")
    df = blocks.running(
        blocks.assign(revisions), maxima={"newest": F.col("start_time")}
    )
    return df.select(
        *revisions.columns, F.expr("coalesce(start_time < newest, false) AS late")
    )


def _with_live_indicators(
    revisions: DataFrame, periods: Periods
) -> tuple[DataFrame, Blocks]:
    """Return the revisions with indicators added, and the per-candle block plan.

    A candle's prior state is computed from the latest on-time revisions of earlier candles and joined to
    all of its revisions. Late revisions get null state.
    """
    flagged = materialize(
        with_lateness(revisions.select("seq", *INDICATOR_INPUTS)), "lateness"
    )
    prior_states = drop_overlap_rows(
        with_prior_state(last_write(flagged.filter("NOT late")), periods)
    )
    state_columns = ["n", *PRIOR_STATE]
    candle_blocks = Blocks.plan(flagged, CANDLE_KEY, "seq")
    df = candle_blocks.join(
        flagged, prior_states.select(*CANDLE_KEY, *state_columns), "left"
    )
    df = df.withColumns(
        {name: F.expr(f"if(late, NULL, {name})") for name in state_columns}
    )
    return (
        with_indicators(df, periods).withColumn("is_signal", is_signal(periods)),
        candle_blocks,
    )


def compute_live_indicators(
    revisions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute the streaming job's indicators for each revision in batch, parallelizing even within a series."""
    return _with_live_indicators(revisions, periods)[0]


def compute_signal_drift(
    revisions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Summarize how each candle's live signals drift across revisions, and count its MACD side changes."""
    indicators, candle_blocks = _with_live_indicators(revisions, periods)
    signals = indicators.filter("is_signal").withColumn("side", macd_side())
    signals = candle_blocks.reusable(
        signals.select(*CANDLE_KEY, "seq", "closed", "rsi", "macd", "side"), "signals"
    )
    return (
        candle_blocks.spread(signals, before=1)
        .withColumn(
            "changes_side", F.col("side") != F.lag("side").over(candle_blocks.window)
        )
        .filter("owned")
        .groupBy(*CANDLE_KEY)
        .agg(
            F.count("*").alias("signals"),
            F.min_by("macd", "seq").alias("first_macd"),
            F.max_by("macd", "seq").alias("last_macd"),
            F.min("rsi").alias("min_rsi"),
            F.max("rsi").alias("max_rsi"),
            F.count_if("changes_side").alias("side_changes"),
            F.max_by("closed", "seq").alias("last_closed"),
        )
    )


def audit_revisions(revisions: DataFrame) -> DataFrame:
    """Count resends, volume drops, and late and post-close messages per candle, and flag reopened candles."""
    candle_blocks = Blocks.plan(revisions, CANDLE_KEY, "seq")
    values = F.struct(*CANDLE_VALUE_COLUMNS)
    change_flags = {
        "is_resend": values == F.lag(values).over(candle_blocks.window),
        "drops_volume": F.col("volume") < F.lag("volume").over(candle_blocks.window),
    }
    flagged = candle_blocks.reusable(with_lateness(revisions), "lateness")
    return (
        candle_blocks.spread(flagged, before=1)
        .withColumns(change_flags)
        .filter("owned")
        .groupBy(*CANDLE_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_resend").alias("resends"),
            F.expr("coalesce(count(*) - min(if(closed, n, NULL)), 0) AS after_close"),
            F.count_if("drops_volume").alias("volume_drops"),
            F.count_if("late").alias("late_messages"),
            F.expr("bool_or(closed) AND NOT max_by(closed, seq) AS reopened"),
        )
    )
