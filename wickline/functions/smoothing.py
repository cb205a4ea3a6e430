"""Exponential moving averages over NumPy arrays: the only indicator step that a window frame cannot express."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

_LANE_LENGTH = 256
_MIN_LANES = 96
_SWEEPS = 4


@dataclass(frozen=True, order=True)
class Periods:
    """Periods of the fast EMA, the slow EMA and the signal line (the EMA of their difference)."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    def __post_init__(self) -> None:
        if not (1 <= self.fast <= self.slow and self.signal >= 1):
            raise ValueError(f"periods must be positive, and fast at most slow: {self}")

    @property
    def first_signal(self) -> int:
        """Position of the first candle that can emit a signal, right after the signal line is seeded."""
        return self.slow + self.signal + 1


DEFAULT_PERIODS = Periods()


class Averages(NamedTuple):
    """MACD state after ``count`` candles. An EMA that is not yet seeded holds its running sum."""

    count: int = 0
    fast: float = 0.0
    slow: float = 0.0
    signal: float = 0.0

    @classmethod
    def of(cls, count: float, *levels: float) -> "Averages":
        """Build the state from its serialized form of four doubles."""
        return cls(int(count), *map(float, levels))


def smoothing_factor(period: int) -> float:
    """Return the weight (alpha) of a new input in an EMA with the given period."""
    return 2 / (period + 1)


def ema_steps(period: int, level: float | np.ndarray, inputs: Iterable) -> list:
    """Return the EMA after each input, for one series or a vector of them. Matches ``next_ema`` bit for bit."""
    alpha = smoothing_factor(period)
    return [level := (value - level) * alpha + level for value in inputs]


def wilder_steps(period: int, level: float | np.ndarray, inputs: Iterable) -> list:
    """Like ``ema_steps``, but with Wilder's smoothing, where a new input has weight ``1 / period``."""
    prior_weight = float(period - 1)
    total_weight = float(period)
    return [level := (prior_weight * level + value) / total_weight for value in inputs]


def _scan_in_lanes(
    scan_fn: Callable[..., list], level: float, inputs: np.ndarray
) -> np.ndarray:
    """Return exactly the output of ``scan_fn``, vectorizing long inputs by splitting them into parallel lanes.

    Each sweep seeds a lane with the preceding lane's final value from the previous sweep. The effect of the seed
    decays, so lanes quickly converge bit for bit. Unconverged lanes and leftover inputs are scanned sequentially.
    """
    num_lanes = len(inputs) // _LANE_LENGTH
    if num_lanes < _MIN_LANES:
        return np.array(scan_fn(level, inputs.tolist()))
    lane_inputs, remainder = np.split(inputs, [num_lanes * _LANE_LENGTH])
    grid = lane_inputs.reshape(num_lanes, -1).T.copy()
    ends = np.full(num_lanes, level)
    for _ in range(_SWEEPS):
        starts = np.append(level, ends[:-1])
        *_, ends = rows = scan_fn(starts, grid)
    levels = np.column_stack(rows)
    for lane in range(1, num_lanes):
        if starts[lane] != levels[lane - 1, -1]:
            levels[lane] = scan_fn(float(levels[lane - 1, -1]), grid[:, lane].tolist())
    return np.append(levels, scan_fn(float(levels[-1, -1]), remainder.tolist()))


def smooth(
    inputs: np.ndarray,
    period: int,
    prior_count: int = 0,
    level: float = 0.0,
    scan_fn: Callable[..., list] = ema_steps,
) -> np.ndarray:
    """Compute a moving average seeded with the mean of its first ``period`` inputs.

    ``level`` is the state after ``prior_count`` earlier inputs. The result starts with that level, followed by one
    entry per input.
    """
    warmup_count = max(period - prior_count, 0)
    sums = np.cumsum(np.append(float(level), inputs[:warmup_count]))
    if 0 < warmup_count <= len(inputs):
        sums[-1] /= period
    return np.append(
        sums,
        _scan_in_lanes(
            partial(scan_fn, period), float(sums[-1]), inputs[warmup_count:]
        ),
    )


def signal_levels(
    macd_line: np.ndarray, periods: Periods, initial_state: Averages
) -> np.ndarray:
    """Compute the signal line from the MACD line (fast minus slow). It starts after the slow EMA is seeded."""
    skip_count = min(max(periods.slow - initial_state.count, 0), len(macd_line))
    prior_count = max(initial_state.count - periods.slow, 0)
    levels = smooth(
        macd_line[skip_count:], periods.signal, prior_count, initial_state.signal
    )
    return np.concatenate([np.zeros(skip_count), levels])


def macd_levels(
    closes: np.ndarray, periods: Periods, initial_state: Averages
) -> np.ndarray:
    """Return the fast, slow and signal EMAs as three rows; column ``i`` is their state after ``i`` closes."""
    fast = smooth(closes, periods.fast, initial_state.count, initial_state.fast)
    slow = smooth(closes, periods.slow, initial_state.count, initial_state.slow)
    return np.stack(
        [fast, slow, signal_levels((fast - slow)[1:], periods, initial_state)]
    )


def decayed_sums(
    inputs: np.ndarray, decays: np.ndarray, initial_totals: np.ndarray
) -> np.ndarray:
    """Compute ``total = decay * total + input`` for each decay; row ``i`` holds the totals after ``i`` inputs.

    Uses a blocked scan: the inputs are reshaped into a square matrix whose rows are scanned in parallel, then the
    carry is propagated between rows. The loops therefore need only about ``2 * sqrt(n)`` iterations.
    """
    block_size = math.isqrt(len(inputs)) + 1
    blocks = np.pad(inputs, (0, block_size * block_size - len(inputs))).reshape(
        block_size, block_size, 1
    )
    totals = np.repeat(blocks, len(decays), axis=2)
    for column in range(1, block_size):
        totals[:, column] += decays * totals[:, column - 1]
    decay_powers = decays ** np.arange(1, block_size + 1)[:, None]
    carry = initial_totals
    for row in totals:
        row += decay_powers * carry
        carry = row[-1]
    return np.vstack([initial_totals, totals.reshape(-1, len(decays))[: len(inputs)]])
