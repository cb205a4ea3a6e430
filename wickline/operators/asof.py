"""Point-in-time (as-of) joins that look up the latest known value of a series at a given time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.keys import with_key_parts
from wickline.functions.measures import is_signal
from wickline.functions.times import interval_ms
from wickline.operators.blocks import Blocks
from wickline.operators.indicators import INDICATOR_INPUTS, compute_indicators
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.storage.scratch import materialize


def _candle_end_time() -> Column:
    return F.try_add("start_time", interval_ms())


def as_of_join(
    probes: DataFrame, facts: DataFrame, join_keys: list[str], probe_id_col: str
) -> DataFrame:
    """Join each probe to the maximum ``fact`` with matching keys and a ``time`` at or before the probe's.

    Probes and facts are unioned into one timeline per key and the latest fact is forward-filled, so each probe
    matches at most one fact. ``probe_id_col`` breaks ties between probes, which lets a hot timestamp be split
    across blocks. Both inputs are scanned more than once and should be cheap to read.
    """
    timeline = probes.withColumn(
        "_place",
        F.expr(f"struct(time, true AS is_probe, bigint({probe_id_col}) AS id)"),
    )
    fact_rows = facts.select(
        *join_keys,
        "fact",
        F.expr("struct(time, false AS is_probe, 0L AS id)").alias("_place"),
    )
    timeline = timeline.unionByName(
        fact_rows.filter("_place.time IS NOT NULL"), allowMissingColumns=True
    )
    blocks = Blocks.plan(timeline, join_keys, "_place")
    return (
        blocks.running(blocks.assign(timeline), maxima={"latest": F.col("fact")})
        .filter("_place.is_probe")
        .select(*probes.columns, F.col("latest").alias("fact"))
    )


def signals_as_of(signals: DataFrame, requests: DataFrame) -> DataFrame:
    """For each valid request, return the latest signal whose candle had ended by the requested time."""
    signal_columns = ["start_time", "close", "rsi", "macd"]
    facts = signals.select(
        *SERIES_KEY,
        _candle_end_time().alias("time"),
        F.struct(*signal_columns).alias("fact"),
    )
    parsed_requests = with_key_parts(
        requests.select("request_id", "candle_key", "kline_level").distinct()
    )
    probes = parsed_requests.filter("start_time IS NOT NULL").selectExpr(
        "request_id", *SERIES_KEY, "start_time AS time"
    )
    # Requests with a null level get a separate join key, so they never match a fact.
    probes = probes.withColumn("has_level", F.isnotnull("kline_level")).fillna(
        "", "kline_level"
    )
    facts = materialize(facts, "signals").withColumn("has_level", F.lit(True))
    joined = as_of_join(probes, facts, [*SERIES_KEY, "has_level"], "request_id")
    return joined.select(
        "request_id", "symbol", F.col("time").alias("asked_time"), "fact.*"
    )


def with_coarse_indicators(
    candles: DataFrame, level: str = "1m", coarse_levels: Sequence[str] = ("5m", "30m")
) -> DataFrame:
    """Join each signal at ``level`` to the indicators of its symbol's latest completed candle per coarse level."""
    inputs = candles.filter(F.col("kline_level").isin(level, *coarse_levels)).select(
        *INDICATOR_INPUTS
    )
    is_base_level = F.col("kline_level") == level
    indicators = compute_indicators(inputs).filter(
        F.when(is_base_level, is_signal()).otherwise(F.col("closed"))
    )
    indicators = materialize(
        indicators.select(*CANDLE_KEY, "rsi", "macd", _candle_end_time().alias("time")),
        "levels",
    )
    probes = indicators.filter(is_base_level).withColumn(
        "kline_level", F.explode(F.lit(list(coarse_levels)))
    )
    facts = indicators.filter(~is_base_level).withColumn(
        "fact", F.struct("start_time", "rsi", "macd")
    )
    return as_of_join(probes, facts, SERIES_KEY, "start_time").selectExpr(
        "symbol",
        "start_time",
        "kline_level AS coarse_level",
        "rsi",
        "macd",
        "fact.start_time AS coarse_start",
        "fact.rsi AS coarse_rsi",
        "fact.macd AS coarse_macd",
    )
