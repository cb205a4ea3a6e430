"""Bounded per-series state for computing indicators incrementally.

Batch jobs carry this state across Arrow batches; streaming jobs keep it in the state store.
"""

from typing import NamedTuple

import numpy as np

from wickline.functions.measures import RSI_PERIOD
from wickline.functions.smoothing import Averages, Periods, macd_levels
from wickline.schemas import PRIOR_EMA_COLUMNS

TAIL_CANDLES = RSI_PERIOD

# Columns derived from preceding candles. ``prior_rise`` and ``prior_fall`` sum the gains and losses of the previous
# 13 candles, in ticks; ``prior_ticks`` and ``prior_gate`` are the previous candle's gain and ``prev_closed``.
PRIOR_STATE = {
    "prev_closed": "boolean",
    **dict.fromkeys(
        [*PRIOR_EMA_COLUMNS, "prior_rise", "prior_fall", "prior_ticks"], "double"
    ),
    "prior_gate": "boolean",
}
PRIOR_STATE_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in PRIOR_STATE.items()
)


class Candles(NamedTuple):
    """Consecutive candles of one series as parallel arrays; ``price`` is the close."""

    start_time: np.ndarray = np.zeros(0, np.int64)
    price: np.ndarray = np.zeros(0)
    ticks: np.ndarray = np.zeros(0)
    closed: np.ndarray = np.zeros(0, bool)

    def followed_by(self, other: "Candles") -> "Candles":
        """Return these candles concatenated with ``other``."""
        return Candles(
            *(
                np.append(left, np.asarray(right, left.dtype))
                for left, right in zip(self, other)
            )
        )

    def take(self, indexer: np.ndarray | slice) -> "Candles":
        """Return the candles selected by ``indexer``."""
        return Candles(*(values[indexer] for values in self))


class SeriesTail(NamedTuple):
    """The most recent candles of a series and the EMA state preceding them."""

    averages: Averages = Averages()
    candles: Candles = Candles()


def compute_prior_state(
    candles: Candles, prior_emas: np.ndarray, interval_ms: int
) -> list[np.ndarray]:
    """Compute ``PRIOR_STATE`` for consecutive candles, given the EMA state before each and the series interval.

    A candle's state is complete only if the input includes its 13 predecessors, or all of them if it has fewer.
    """
    ticks = candles.ticks
    prev_closed = np.append(
        False, (np.diff(candles.start_time) == interval_ms) & candles.closed[:-1]
    )
    kernel = np.append(0.0, np.ones(RSI_PERIOD - 1))
    prior_rise, prior_fall = (
        np.convolve(np.maximum(changes, 0), kernel)[: len(ticks)]
        for changes in (ticks, -ticks)
    )
    return [
        prev_closed,
        *prior_emas,
        prior_rise,
        prior_fall,
        np.append(0.0, ticks[:-1]),
        np.append(False, prev_closed[:-1]),
    ]


def advance_tail(
    initial_averages: Averages, candles: Candles, interval_ms: int, periods: Periods
) -> tuple[SeriesTail, list[np.ndarray]]:
    """Return the updated tail and each candle's ``PRIOR_STATE``. ``candles`` must start with the previous tail."""
    emas = macd_levels(candles.price, periods, initial_averages)
    tail_start = max(len(candles.price) - TAIL_CANDLES, 0)
    averages = Averages.of(initial_averages.count + tail_start, *emas[:, tail_start])
    return SeriesTail(
        averages, candles.take(slice(tail_start, None))
    ), compute_prior_state(candles, emas[:, :-1], interval_ms)
