"""Rolling window measures over a fixed number of candles.

Inputs must have one row per candle. Window frames are row-based rather than time-based, so they span gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import (
    RSI_PERIOD,
    TICKS_PER_UNIT,
    gain,
    gain_ticks,
    relative_strength,
)
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.functions.times import interval_ms
from wickline.operators.blocks import LAYOUT_COLUMNS, Blocks
from wickline.operators.scans import block_window
from wickline.schemas import CANDLE_KEY, PRICE_SCALE_FACTOR, SERIES_KEY
from wickline.sizing import is_broadcastable

HISTORY_SLOTS = 26

# Maps the store's history measure names to columns; ``closed`` is the close price, not the closed flag.
HISTORY_MEASURES = {
    "open": "open",
    "closed": "close",
    "volume": "volume",
    "gain": "gain",
}


def plan_series_blocks(candles: DataFrame) -> Blocks:
    """Plan the block boundaries used to split long series."""
    return Blocks.plan(candles, SERIES_KEY, "start_time")


def join_series(
    candles: DataFrame, series_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one row per series to candles, broadcasting a small lookup to avoid sizing or shuffling the candles."""
    if is_broadcastable(series_lookup):
        return candles.join(F.broadcast(series_lookup), SERIES_KEY, how)
    return plan_series_blocks(candles).join(candles, series_lookup, how)


def partition_with_overlap(
    candles: DataFrame, before: int, after: int = 0
) -> DataFrame:
    """Partition candles into blocks and add the row number ``n``.

    Blocks overlap so that ``block_window`` frames of ``before`` preceding and ``after`` following rows are complete.
    """
    return plan_series_blocks(candles).spread(candles, before, after)


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows and layout columns added by ``partition_with_overlap``, leaving one row per candle."""
    return df.filter("owned").drop(*LAYOUT_COLUMNS)


def lag_in_block(column: Column | str, offset: int = 1) -> Column:
    """Return the value of ``column`` from ``offset`` rows earlier, ignoring time gaps."""
    return F.lag(column, offset).over(block_window())


def rolling_aggregate(aggregate: Column, window_size: int) -> Column:
    """Apply an aggregate over the trailing ``window_size`` candles, including the current one."""
    return aggregate.over(block_window().rowsBetween(1 - window_size, 0))


def is_consecutive() -> Column:
    """Return whether the previous candle starts exactly one interval earlier."""
    return F.try_subtract("start_time", lag_in_block("start_time")) == interval_ms()


def is_previous_closed() -> Column:
    """Return whether the candle exactly one interval earlier exists and is closed; never null."""
    return F.coalesce(is_consecutive() & lag_in_block("closed"), F.lit(False))


def history_depth() -> Column:
    """Return the number of slots in a row's history. Requires ``n`` and ``prev_closed``."""
    return F.expr(f"int(if(prev_closed, least(n, {HISTORY_SLOTS}), 1))")


def collect_history(value: Column, num_slots: int = HISTORY_SLOTS) -> Column:
    """Collect a non-null ``value`` from the current and, if ``prev_closed``, preceding candles, newest first."""
    recent_values = F.reverse(rolling_aggregate(F.collect_list(value), num_slots))
    return F.when(F.col("prev_closed"), recent_values).otherwise(F.array(value))


def history_slot() -> Column:
    """Build the struct stored for each candle in a history."""
    return F.struct(
        F.col("start_time").alias("slot_start_time"),
        "open",
        "close",
        "volume",
        gain().alias("gain"),
    )


def with_previous(candles: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<column>`` from the candle exactly one interval earlier, and ``prev_closed``."""
    is_adjacent = is_consecutive()
    prev_columns = {
        f"prev_{name}": F.when(is_adjacent, lag_in_block(name)) for name in columns
    }
    return drop_overlap_rows(
        partition_with_overlap(candles, 1).withColumns(
            {**prev_columns, "prev_closed": is_previous_closed()}
        )
    )


def with_history(
    candles: DataFrame, value: Column | None = None, num_slots: int = HISTORY_SLOTS
) -> DataFrame:
    """Add ``n``, ``prev_closed`` and a ``history`` array of ``value``, which defaults to ``history_slot()``."""
    return drop_overlap_rows(
        partition_with_overlap(candles, max(num_slots - 1, 1))
        .withColumn("prev_closed", is_previous_closed())
        .withColumn(
            "history",
            collect_history(history_slot() if value is None else value, num_slots),
        )
    )


def explode_history(candles: DataFrame) -> DataFrame:
    """Explode each candle's history into one row per ``slot``, where 0 is the candle itself."""
    exploded = with_history(candles).select(
        *CANDLE_KEY, F.posexplode("history").alias("slot", "candle")
    )
    return exploded.select(*CANDLE_KEY, "slot", "candle.*")


def select_history_measure(candles: DataFrame, measure: str) -> DataFrame:
    """Select one of ``HISTORY_MEASURES`` from each history, with slot labels such as ``closed-03``."""
    if measure not in HISTORY_MEASURES:
        raise ValueError(
            f"measure must be one of {', '.join(HISTORY_MEASURES)}, not {measure!r}"
        )
    value = F.struct(
        F.col(HISTORY_MEASURES[measure]).cast("double").alias("measure_value")
    )
    labels = F.split(
        F.lit(",".join(f"{measure}-{slot:02d}" for slot in range(HISTORY_SLOTS))), ","
    )
    return (
        with_history(candles.withColumn("gain", gain()), value)
        .select(*CANDLE_KEY, F.posexplode("history").alias("slot", "entry"))
        .select(
            *CANDLE_KEY,
            "slot",
            F.get(labels, "slot").alias("label"),
            "entry.measure_value",
        )
    )


def compute_simple_moving_averages(
    candles: DataFrame, periods: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute the moving average of the close for each period as ``sma<period>``, null until the window is full."""
    avg_close = F.avg(F.col("close").cast("double"))
    sma_columns = [
        F.when(F.col("n") >= period, rolling_aggregate(avg_close, period)).alias(
            f"sma{period}"
        )
        for period in periods
    ]
    return drop_overlap_rows(
        partition_with_overlap(candles, max(periods) - 1).select(
            *CANDLE_KEY, "n", *sma_columns, "owned"
        )
    )


def with_simple_rsi(df: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``avg_gain``, ``avg_loss`` and ``rsi`` to candles already partitioned with overlap.

    The averages are simple means of intra-candle gains, not smoothed close-to-close changes. They are defined
    from candle number ``period`` onwards, and the RSI from one candle later.
    """
    rolling_sums = {
        "_rise": rolling_aggregate(F.expr("sum(if(_ticks > 0, _ticks, 0))"), period),
        "_fall": rolling_aggregate(F.expr("sum(if(_ticks < 0, -_ticks, 0))"), period),
    }
    measures = {
        "avg_gain": F.expr(
            f"if(n >= {period}, _rise / {TICKS_PER_UNIT} / {period}, NULL)"
        ),
        "avg_loss": F.expr(
            f"if(n >= {period}, _fall / {TICKS_PER_UNIT} / {period}, NULL)"
        ),
        "rsi": relative_strength("_rise", "_fall", period),
    }
    return (
        df.withColumn("_ticks", gain_ticks())
        .withColumns(rolling_sums)
        .withColumns(measures)
        .drop("_ticks", *rolling_sums)
    )


def compute_simple_rsi(candles: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute average gain, average loss and RSI for each candle, whether or not the previous one is closed."""
    df = drop_overlap_rows(
        with_simple_rsi(partition_with_overlap(candles, period - 1), period)
    )
    return df.select(*CANDLE_KEY, "n", "avg_gain", "avg_loss", "rsi")


def label_warmup_phases(
    candles: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Label each candle with its warm-up phase, or as ``gated`` if it follows a gap or an unclosed candle."""
    phase_sql = f"""CASE
        WHEN n > 1 AND NOT prev_closed THEN 'gated'
        WHEN n < {periods.fast} THEN 'collecting'
        WHEN n = {periods.fast} THEN 'seed_fast'
        WHEN n < {periods.slow} THEN 'fast_only'
        WHEN n = {periods.slow} THEN 'seed_slow'
        ELSE 'steady'
    END AS phase"""
    depth = history_depth().alias("history_depth")
    return with_previous(candles).select(
        *CANDLE_KEY, "n", "prev_closed", depth, F.expr(phase_sql)
    )


def price_bands(
    candles: DataFrame, period: int = 26, num_stddev: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands at ``num_stddev`` standard deviations from the SMA, and the volume-weighted close."""
    close = F.col("close").cast("double")
    volume_weight = F.expr("if(volume > 0, double(volume), NULL)")
    sma_name = f"sma{period}"
    # Use exact integer differences from the current close to preserve precision at high prices with low variance.
    scaled_close = F.col("_units")
    deltas = {
        f"_d{offset}": (lag_in_block(scaled_close, offset) - scaled_close).cast(
            "double"
        )
        for offset in range(1, period)
    }
    sum_sql = " + ".join(deltas)
    sum_squares_sql = " + ".join(f"{name} * {name}" for name in deltas)
    stddev_sql = f"sqrt({period} * ({sum_squares_sql}) - power({sum_sql}, 2)) / {period * PRICE_SCALE_FACTOR}"
    rolling_columns = {
        sma_name: rolling_aggregate(F.avg(close), period),
        "weighted_close": F.try_divide(
            rolling_aggregate(F.sum(close * volume_weight), period),
            rolling_aggregate(F.sum(volume_weight), period),
        ),
    }
    scaled_candles = candles.withColumn(
        "_units", (F.col("close") * PRICE_SCALE_FACTOR).cast("bigint")
    )
    return (
        partition_with_overlap(scaled_candles, period - 1)
        .withColumns(rolling_columns | deltas)
        .filter(f"owned AND n >= {period}")
        .withColumn("deviation", F.expr(stddev_sql))
        .selectExpr(
            *CANDLE_KEY,
            sma_name,
            "deviation",
            f"{sma_name} + double({num_stddev}) * deviation AS upper_band",
            f"{sma_name} - double({num_stddev}) * deviation AS lower_band",
            "weighted_close",
        )
    )


def volume_spikes(candles: DataFrame, factor: int = 5) -> DataFrame:
    """Find candles with a full history whose volume is at least ``factor`` times the median of the earlier slots."""
    prior_volumes = F.collect_list("volume").over(
        block_window().rowsBetween(1 - HISTORY_SLOTS, -1)
    )
    # Twice the median is an exact decimal, so the comparison needs no division.
    twice_median_sql = "get(volumes, int((size(volumes) - 1) / 2)) + get(volumes, int(size(volumes) / 2))"
    return (
        partition_with_overlap(candles, HISTORY_SLOTS - 1)
        .withColumns({"prev_closed": is_previous_closed(), "volumes": prior_volumes})
        .filter(f"owned AND prev_closed AND n >= {HISTORY_SLOTS}")
        .withColumn("volumes", F.explode(F.array(F.sort_array("volumes"))))
        .withColumn("middle_pair", F.expr(twice_median_sql))
        .filter(f"middle_pair > 0 AND 2 * volume >= {factor} * middle_pair")
        .withColumn("usual_volume", F.expr("double(middle_pair) / 2"))
        .withColumns({"ratio": F.expr("double(volume) / usual_volume"), "gain": gain()})
        .select(*CANDLE_KEY, "volume", "usual_volume", "ratio", "gain")
    )
