"""Candle table maintenance: loading, upserting new messages and recomputing indicators.

Each job commits a single atomic write, so an interrupted run leaves the table unchanged and is safe to retry.
Stop the streaming job before running these; on restart, it resumes from the updated table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import RSI_PERIOD
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.operators.candles import classify_changes, last_write, get_latest_rows
from wickline.operators.frames import join_series, drop_overlap_rows
from wickline.operators.indicators import (
    compute_indicators,
    with_indicators,
    with_prior_state,
)
from wickline.schemas import (
    CANDLE_COLUMNS,
    CANDLE_KEY,
    DERIVED_COLUMNS,
    PRIOR_EMA_COLUMNS,
    SERIES_KEY,
)
from wickline.storage.candle_store import CandleStore, to_candle_only_writes
from wickline.storage.scratch import materialize


def load_store(
    store: CandleStore, candles_df: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Write complete candle series to the store, along with their indicators."""
    store.add(compute_indicators(candles_df.select(*CANDLE_COLUMNS), periods))


def _classify_changes(store: CandleStore, incoming_df: DataFrame) -> DataFrame:
    """Label each incoming candle with its merge ``action``, reading only the matching dates and series."""
    incoming_df = materialize(incoming_df, "incoming", dense=True)
    return materialize(
        classify_changes(store.snapshot().at_keys(incoming_df).read(), incoming_df),
        "changes",
        dense=True,
    )


def merge_candles(store: CandleStore, incoming_df: DataFrame) -> DataFrame:
    """Upsert candles regardless of the stored ``seq``, and return them with the ``action`` taken.

    Stored indicators are not updated; use ``refresh_indicators`` to merge and also recompute them.
    """
    changes_df = _classify_changes(store, incoming_df)
    store.add(to_candle_only_writes(changes_df.filter("action != 'unchanged'")))
    return changes_df


def _recompute_from(
    stored_df: DataFrame,
    changed: DataFrame | None,
    start_points_df: DataFrame,
    periods: Periods,
) -> DataFrame:
    """Merge in the ``changed`` candles and recompute indicators from each series' ``point`` onward.

    ``stored_df`` must contain only the affected series. EMAs resume from the state stored a few candles before the
    point, so earlier rows are not recomputed. A series with no stored state there is recomputed from the beginning.
    """
    columns = [name for name in CANDLE_COLUMNS if name in stored_df.columns]
    versions_df = stored_df.selectExpr(*columns, "0 AS version")
    if changed is not None:
        versions_df = versions_df.union(changed.selectExpr(*columns, "1 AS version"))

    preceding_df = join_series(
        stored_df.select(*CANDLE_KEY, "n", *PRIOR_EMA_COLUMNS), start_points_df
    ).filter("start_time < point")
    state_sql = "struct(start_time, n - 1 AS count, prior_fast AS fast, prior_slow AS slow, prior_signal AS signal)"
    saved_states_df = (
        get_latest_rows(preceding_df, RSI_PERIOD)
        .groupBy(*SERIES_KEY)
        .agg(F.expr(f"min({state_sql}) AS resume"))
    )
    initial_state_sql = f"struct({-(2**63)}L AS start_time, 0L AS count, 0D AS fast, 0D AS slow, 0D AS signal)"
    resume_states_df = start_points_df.join(
        saved_states_df, SERIES_KEY, "left"
    ).selectExpr(
        *SERIES_KEY,
        "point",
        f"if(resume.count IS NULL, {initial_state_sql}, resume) AS resume",
    )

    recent_df = join_series(
        versions_df, materialize(resume_states_df, "starts")
    ).filter("start_time >= resume.start_time")
    if changed is not None:
        recent_df = last_write(recent_df, "version", [*CANDLE_KEY, "point", "resume"])
    tails_df = materialize(recent_df, "tails", dense=True)
    resume_state = F.expr(
        "array(double(resume.count), resume.fast, resume.slow, resume.signal)"
    )
    affected_df = drop_overlap_rows(
        with_prior_state(tails_df, periods, resume=resume_state)
    ).filter("start_time >= point")
    return materialize(
        with_indicators(affected_df, periods).select(*columns, *DERIVED_COLUMNS),
        "rewritten",
        dense=True,
    )


def _recompute_affected_series(
    store: CandleStore,
    periods: Periods,
    columns: Sequence[str],
    changed: DataFrame | None = None,
    asked: DataFrame | None = None,
    lasting: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and recomputed candles of each series, from its first changed, requested or stale candle.

    Only ``columns`` and the saved EMA state are read. The stored rows are materialized only if pending revisions must
    be merged into them, or if ``lasting`` is set so that they stay readable after the table deletes their directories.
    """
    snapshot = store.snapshot()
    candidate_keys_df = snapshot.stale_starts()
    for candles_df in (changed, asked):
        if candles_df is not None:
            candidate_keys_df = candidate_keys_df.union(candles_df.select(*CANDLE_KEY))
    start_points_df = materialize(
        candidate_keys_df.groupBy(*SERIES_KEY).agg(F.min("start_time").alias("point")),
        "points",
    )
    stored_df = snapshot.since(start_points_df, RSI_PERIOD).select(
        *columns, "n", *PRIOR_EMA_COLUMNS
    )
    if lasting or snapshot.pending_batches:
        stored_df = materialize(stored_df, "touched", dense=True)
    return stored_df, _recompute_from(stored_df, changed, start_points_df, periods)


def compute_current_indicators(
    store: CandleStore,
    keys_df: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    columns: Sequence[str] = CANDLE_COLUMNS,
) -> DataFrame:
    """Return the stored candles for the given keys with up-to-date indicators, without modifying the table.

    ``columns`` lists the candle columns to return with the indicators and must include ``INDICATOR_INPUTS``.
    """
    stored_keys_df = store.snapshot().at_keys(keys_df).read().select(*CANDLE_KEY)
    matched_keys_df = materialize(
        stored_keys_df.join(keys_df.select(*CANDLE_KEY).distinct(), CANDLE_KEY), "found"
    )
    return _recompute_affected_series(store, periods, columns, asked=matched_keys_df)[
        1
    ].join(matched_keys_df, CANDLE_KEY, "left_semi")


def refresh_indicators(
    store: CandleStore, incoming_df: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Upsert candles and rewrite each series from its earliest changed candle or unrepaired late message.

    Afterwards, all stored indicators match a full batch recomputation. Returns the rewritten rows as stored, with a
    ``was_stored`` flag indicating whether each candle already existed.
    """
    changed_df = _classify_changes(store, incoming_df).filter("action != 'unchanged'")
    _, rewritten_df = _recompute_affected_series(
        store, periods, CANDLE_COLUMNS, changed=changed_df
    )
    store.add(rewritten_df)
    return (
        rewritten_df.join(changed_df.select(*CANDLE_KEY, "action"), CANDLE_KEY, "left")
        .withColumn("was_stored", F.expr("action IS DISTINCT FROM 'inserted'"))
        .drop("action")
    )


def repair_late_indicators(
    store: CandleStore, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Recompute indicators made stale by late messages and return the old and new values. No signals are sent.

    The streaming job stores late candles without updating any indicators, as does ``merge_candles``. The table
    tracks these writes until they are repaired, so no range is repaired twice.
    """
    live_df, repaired_df = _recompute_affected_series(
        store, periods, [*CANDLE_COLUMNS, "stale_writes", "rsi", "macd"], lasting=True
    )
    if not repaired_df.isEmpty():
        store.add(repaired_df)
    old_values_df = live_df.selectExpr(
        *CANDLE_KEY,
        "stale_writes AS late_messages",
        "rsi AS live_rsi",
        "macd AS live_macd",
    )
    return old_values_df.join(
        repaired_df.select(*CANDLE_KEY, "rsi", "macd"), CANDLE_KEY
    )
