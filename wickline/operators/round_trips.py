"""Round-trip trade simulation over recorded signals: enter when oversold, exit when overbought or at a stop-loss.

Whether a signal is an entry depends on all earlier signals. To avoid running a long series in a single task, it
is split into segments (the ``stretch`` column). Each segment is summarized as a mapping from initial to final
position. A short sequential pass resolves the actual initial positions, then all segments are simulated in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import settings
from wickline.functions.measures import is_signal, rsi_zone
from wickline.schemas import (
    CANDLE_KEY,
    KEY_SCHEMA,
    PRICE_TYPE,
    PRICE_SCALE_FACTOR,
    SERIES_KEY,
)
from wickline.storage.scratch import materialize

_SEGMENT_KEY = [*SERIES_KEY, "stretch"]
_SERIES_SCHEMA = "symbol string, kline_level string"

# A position is [entry start time, entry price, stop price]; an empty list means no open position.
_POSITION_COLUMNS = ["start_time", "price", "stop"]
_SUMMARY_SCHEMA = f"{_SERIES_SCHEMA}, stretch bigint, if_flat array<bigint>, lows array<bigint>, if_left array<array<bigint>>"
_INITIAL_POSITION_SCHEMA = f"{KEY_SCHEMA}, price bigint, stop bigint, stretch bigint"
_TRIP_SCHEMA = f"{_SERIES_SCHEMA}, entry_start bigint, entry_price bigint, exit_start bigint, exit_price bigint, stopped boolean"


class _SignalSegment:
    """Consecutive signals of one series. Rows are zero-indexed, and ``end`` is the sentinel for "not found"."""

    def __init__(self, signals: pd.DataFrame) -> None:
        signals = signals.sort_values("start_time")
        self.end = len(signals)
        self.positions = signals[_POSITION_COLUMNS].to_numpy()
        self.times, self.prices, self.stops = self.positions.T
        self._entries = np.append(np.flatnonzero(signals["enters"]), self.end)
        self._leaves = np.append(np.flatnonzero(signals["leaves"]), self.end)

    def first_leave(self, start_idx: int) -> int:
        """Return the index of the first overbought signal at or after ``start_idx``."""
        return self._leaves[np.searchsorted(self._leaves, start_idx)]

    def trips(self, start_idx: int) -> Iterator[tuple[int, int]]:
        """Yield the entry and exit indices of each round trip, starting at ``start_idx`` with no open position."""
        while (
            start_idx < self.end
            and (entry_idx := self._entries[np.searchsorted(self._entries, start_idx)])
            < self.end
        ):
            exit_idx = self.first_leave(entry_idx)
            stop_hits = np.flatnonzero(
                self.prices[entry_idx + 1 : exit_idx] <= self.stops[entry_idx]
            )
            exit_idx = entry_idx + 1 + stop_hits[0] if len(stop_hits) else exit_idx
            yield entry_idx, exit_idx
            start_idx = exit_idx + 1


def _summarize_segment(key: tuple, signals: pd.DataFrame) -> pd.DataFrame:
    """Compute a segment's final position for every possible initial position.

    ``if_flat`` applies when the segment starts with no position. Otherwise the final position is the
    ``if_left`` element for the first of ``lows`` that is at or below the initial position's stop price.
    """
    segment = _SignalSegment(signals)
    position_cache: dict[int, list[int]] = {}

    def get_final_position(start_idx: int) -> list[int]:
        visited_entries, position = [], []
        for entry_idx, exit_idx in segment.trips(start_idx):
            if entry_idx in position_cache or exit_idx == segment.end:
                position = position_cache.get(
                    entry_idx, segment.positions[entry_idx].tolist()
                )
                break
            visited_entries.append(entry_idx)
        position_cache.update(dict.fromkeys(visited_entries, position))
        return position

    # An initial position can only exit at a new low or, regardless of its stop, at the first overbought signal.
    overbought_idx = segment.first_leave(0)
    low_prices, low_indices = np.unique(
        np.minimum.accumulate(segment.prices[:overbought_idx]), return_index=True
    )
    candidate_exits = list(zip(low_prices[::-1].tolist(), low_indices[::-1].tolist()))
    if overbought_idx < segment.end:
        candidate_exits.append((np.iinfo(np.int64).min, overbought_idx))
    lows, final_positions = [], []
    for low, candidate_idx in candidate_exits:
        final_position = get_final_position(candidate_idx + 1)
        if final_positions and final_positions[-1] == final_position:
            lows[-1] = low
        else:
            lows.append(low)
            final_positions.append(final_position)
    return pd.DataFrame([(*key, get_final_position(0), lows, final_positions)])


def _resolve_initial_positions(key: tuple, summaries: pd.DataFrame) -> pd.DataFrame:
    """Resolve the open position, if any, carried into each segment of a series."""
    position, initial_positions = [], []
    for summary in summaries.sort_values("stretch").itertuples():
        if len(position) == 0:
            position = summary.if_flat
            continue
        initial_positions.append((*key, *position, summary.stretch))
        stop_hits = np.flatnonzero(
            summary.lows <= position[_POSITION_COLUMNS.index("stop")]
        )
        position = summary.if_left[stop_hits[0]] if len(stop_hits) else position
    return pd.DataFrame(
        initial_positions, columns=[*SERIES_KEY, *_POSITION_COLUMNS, "stretch"]
    )


def _simulate_segment_trades(key: tuple, signals: pd.DataFrame) -> pd.DataFrame:
    """Simulate the round trips in a segment. A trade that is still open uses its entry as a placeholder exit."""
    segment = _SignalSegment(signals)
    entry_indices, exit_indices = (
        np.array(list(segment.trips(0)), dtype=int).reshape(-1, 2).T
    )
    exit_indices = np.where(exit_indices == segment.end, entry_indices, exit_indices)
    trades = {
        "entry_start": segment.times[entry_indices],
        "entry_price": segment.prices[entry_indices],
        "exit_start": segment.times[exit_indices],
        "exit_price": segment.prices[exit_indices],
        "stopped": segment.prices[exit_indices] <= segment.stops[entry_indices],
    }
    return pd.DataFrame(dict(zip(SERIES_KEY, key)) | trades)


def simulate_round_trips(indicators: DataFrame, stop_percent: int = 1) -> DataFrame:
    """Return one row per trade, with its exit and return. The stop-loss is ``stop_percent`` below the entry close."""
    segment_size = settings.get_min_block_rows(indicators.sparkSession)
    signals = (
        indicators.where(is_signal())
        .withColumn("zone", rsi_zone())
        .selectExpr(
            *CANDLE_KEY,
            f"bigint(close * {PRICE_SCALE_FACTOR}) AS price",
            f"close * {PRICE_SCALE_FACTOR} * {100 - stop_percent} div 100 AS stop",
            f"n div {segment_size} AS stretch",
            "zone <=> 'oversold' AND close > 0 AS enters",
            "zone <=> 'overbought' AS leaves",
        )
    )
    signals = materialize(signals, "trade-signals")
    if not signals.where("stretch > 0").isEmpty():
        summaries = signals.groupBy(*_SEGMENT_KEY).applyInPandas(
            _summarize_segment, _SUMMARY_SCHEMA
        )
        initial_positions = summaries.groupBy(*SERIES_KEY).applyInPandas(
            _resolve_initial_positions, _INITIAL_POSITION_SCHEMA
        )
        signals = signals.unionByName(
            initial_positions.selectExpr("*", "true AS enters", "false AS leaves")
        )

    def to_decimal_price(scaled_column: str) -> str:
        return f"cast({scaled_column}::decimal(18,0) / {PRICE_SCALE_FACTOR} AS {PRICE_TYPE})"

    # A trade spanning several segments is emitted by each of them, but only the last can contain its exit.
    exit_expr = "max(if(exit_start > entry_start, struct(exit_start, exit_price, stopped), NULL)) AS closing"
    return (
        signals.groupBy(*_SEGMENT_KEY)
        .applyInPandas(_simulate_segment_trades, _TRIP_SCHEMA)
        .groupBy(*SERIES_KEY, "entry_start", "entry_price")
        .agg(F.expr(exit_expr))
        .selectExpr(
            *SERIES_KEY,
            "entry_start",
            f"{to_decimal_price('entry_price')} AS entry_close",
            "closing.exit_start",
            f"{to_decimal_price('closing.exit_price')} AS exit_close",
            "CASE WHEN closing IS NULL THEN 'open' WHEN closing.stopped THEN 'stop' ELSE 'overbought' END"
            " AS exit_reason",
            "(closing.exit_price - entry_price) / entry_price AS trip_return",
        )
    )
