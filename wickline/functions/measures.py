"""Gain, RSI and MACD expressions shared by batch and streaming jobs. String arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.smoothing import DEFAULT_PERIODS, Periods, smoothing_factor

# Gains have seven decimal places; a tick is one unit in the last place.
TICKS_PER_UNIT = 10**7

RSI_PERIOD = 14
OVERBOUGHT = 70
OVERSOLD = 30

# Histogram values within this fraction of the slow EMA are treated as floating-point noise.
NOISE_TOLERANCE = 1e-12

# Round to six decimal places so floating-point error does not affect threshold checks or ranking.
ROUNDED_RSI_SQL = "round(rsi, 6)"


def gain_ticks() -> Column:
    """Return the price change relative to the larger of ``open`` and ``close``, in ticks; 0 if the divisor is 0.

    Ticks are integers stored as doubles, so their sums are exact in any order and cannot overflow.
    """
    relative_change = "try_divide(double(close) - double(open), greatest(double(open), double(close)))"
    # Adding zero normalizes the -0.0 from a tiny loss to 0.0.
    return F.expr(f"coalesce(rint({relative_change} * {TICKS_PER_UNIT}) + 0D, 0D)")


def gain() -> Column:
    """Return the signed price change relative to the larger of ``open`` and ``close``, to seven decimal places."""
    return gain_ticks() / TICKS_PER_UNIT


def relative_strength(gains: str, losses: str, period: int = RSI_PERIOD) -> Column:
    """Compute RSI from summed or averaged gains and losses; null if both are zero or ``n <= period``."""
    return F.expr(
        f"if(n > {period}, try_divide(100 * ({gains}), ({gains}) + ({losses})), NULL)"
    )


def next_ema(prior_ema: str, value: str, position: str, period: int) -> Column:
    """Compute the EMA after the input at 1-based ``position``; null until there are ``period`` inputs.

    ``prior_ema`` is the EMA before that input or, until the EMA is seeded, the sum of the earlier inputs.
    """
    return F.expr(f"""CASE
        WHEN {position} > {period} THEN ({value} - {prior_ema}) * {smoothing_factor(period)!r}D + {prior_ema}
        WHEN {position} = {period} THEN ({prior_ema} + {value}) / {period}
    END""")


def is_signal(periods: Periods = DEFAULT_PERIODS) -> Column:
    """Check whether a row is past warm-up and follows a closed candle. Requires ``n`` and ``prev_closed``."""
    return F.expr(f"(n >= {periods.first_signal} AND prev_closed) IS TRUE")


def macd_side(histogram: str = "macd", slow_ema: str = "ema26") -> Column:
    """Return ``up`` if the MACD line exceeds its signal line by more than the noise tolerance, else ``down``."""
    return F.expr(
        f"if({histogram} > {NOISE_TOLERANCE} * abs({slow_ema}), 'up', 'down')"
    )


def is_crossover(periods: Periods = DEFAULT_PERIODS) -> Column:
    """Check whether this candle and the previous one are signals on opposite sides. Requires indicators and prior state."""
    prior_is_signal = F.expr(f"n > {periods.first_signal} AND prior_gate")
    prior_side = macd_side("prior_fast - prior_slow - prior_signal", "prior_slow")
    return is_signal(periods) & prior_is_signal & (macd_side() != prior_side)


def rsi_zone() -> Column:
    """Classify ``rsi`` as ``overbought`` or ``oversold``; null if it is null or between the thresholds."""
    return F.expr(f"""CASE
        WHEN {ROUNDED_RSI_SQL} >= {OVERBOUGHT} THEN 'overbought'
        WHEN {ROUNDED_RSI_SQL} <= {OVERSOLD} THEN 'oversold'
    END""")
