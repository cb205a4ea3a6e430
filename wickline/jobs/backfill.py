"""Batch backfills that replay the recorded feed. Rerunning a job overwrites its previous output."""

from pyspark.sql import DataFrame

from wickline.functions.keys import candle_key
from wickline.functions.measures import gain
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.operators import messages
from wickline.operators.candles import last_write
from wickline.operators.frames import (
    HISTORY_SLOTS,
    history_depth,
    collect_history,
    history_slot,
    drop_overlap_rows,
)
from wickline.operators.indicators import (
    INDICATOR_INPUTS,
    compute_indicators,
    with_indicators,
    with_prior_state,
)
from wickline.operators.signals import payload, select_signals
from wickline.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS, INDICATOR_COLUMNS
from wickline.storage.outputs import publish
from wickline.storage.scratch import materialize


def validated_candles(records: DataFrame, output: str) -> DataFrame:
    """Return the latest valid message per candle. Records are decoded once; rejects go to ``output/quarantine``."""
    decoded_df = messages.decode(records.select("seq", "topic", "value"))
    decoded_df = materialize(
        messages.clear_valid_raw_text(decoded_df), "decoded", dense=True
    )
    publish(messages.select_rejected(decoded_df), f"{output}/quarantine")
    return last_write(messages.select_accepted(decoded_df))


def backfill_indicators(
    records: DataFrame, output: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Write every candle with its history and indicators to ``output/indicators`` and return the written table.

    Candles are ordered by start time, so late-arriving messages are processed in event-time order.
    """
    candles_df = with_prior_state(
        validated_candles(records, output), periods, before=HISTORY_SLOTS
    )
    derived_columns = {
        "key": candle_key(),
        "gain": gain(),
        "history_depth": history_depth(),
        "history": collect_history(history_slot()),
    }
    indicators_df = drop_overlap_rows(
        with_indicators(candles_df, periods).withColumns(derived_columns)
    ).select(
        *CANDLE_KEY,
        "key",
        "seq",
        *CANDLE_VALUE_COLUMNS,
        "gain",
        "n",
        "prev_closed",
        "history_depth",
        *INDICATOR_COLUMNS,
        "history",
    )
    return publish(indicators_df, f"{output}/indicators")


def backfill_signals(
    records: DataFrame, output: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Write one signal per candle after warm-up: a table to ``output/signals``, JSON Lines to ``output/payloads``."""
    indicators_df = compute_indicators(
        validated_candles(records, output).select(*INDICATOR_INPUTS), periods
    )
    signals_df = publish(
        select_signals(indicators_df, periods=periods).withColumn("payload", payload()),
        f"{output}/signals",
    )
    publish(signals_df.select("payload"), f"{output}/payloads", file_format="text")
    return signals_df
