"""Check queries against hand-computed results on small synthetic datasets."""

import pytest

from tests.builders import (
    MINUTE,
    START_MS,
    to_decimal,
    make_candle,
    feed,
    make_series,
    write_tables,
)
from wickline.plans.catalog import QUERIES

MIDNIGHT_KEY = "AAA;2024-01-01 00:00:00 UTC"

# Forty flat candles, a gain of 1/11, a loss of 3/11, then one flat candle: RSI goes from null to 100 to 25.
SPIKE_CLOSES = [100] * 41 + [110, 80, 80]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return QUERIES[name](spark, write_tables(tmp_path, **tables))

    return run_query


def rows(df, order_by, *columns):
    return [tuple(row) for row in df.orderBy(order_by).selectExpr(*columns).collect()]


def minutes(column):
    return f"({column} - {START_MS}) / {MINUTE}"


def make_ramp_series(length):
    """Build a series in which candle n has close price n."""
    return make_series(list(range(length + 1)))


def test_partial_upsert_preserves_omitted_indicators(run):
    puts = [
        (1, "indexes", "ema12", "1.5"),
        (1, "indexes", "rsi", "40"),
        (3, "indexes", "ema12", "-2"),
    ]
    puts += [(2, "indexes", "ema12", "9"), (4, "history", "rsi", "99")]
    cells = [
        dict(
            zip(["put_seq", "family", "qualifier", "cell_value"], put),
            row_key=MIDNIGHT_KEY,
        )
        for put in puts
    ]
    assert rows(
        run("indicator_upsert", store_cells=cells * 2),
        "row_key",
        "ema12",
        "rsi",
        "macd",
    ) == [(-2, 40, None)]


def test_lookup_returns_requested_columns_of_latest_write_and_drops_unmatched_requests(
    run,
):
    lookups = [
        (MIDNIGHT_KEY, "1m", ["close", "unknown", None]),
        (MIDNIGHT_KEY, "1m", []),
        (MIDNIGHT_KEY, "1m", None),
    ]
    lookups += [
        (MIDNIGHT_KEY, "5m", None),
        (MIDNIGHT_KEY, None, None),
        ("AAA;2024-01-01 00:00:30 UTC", "1m", None),
    ]
    columns = ["request_id", "candle_key", "kline_level", "wanted"]
    requests = [
        dict(zip(columns, (request_id, *request)))
        for request_id, request in enumerate(lookups)
    ]
    result = run(
        "candle_lookup",
        candle_archive=[make_candle(1, 5, 6, seq=9), make_candle(1)],
        lookup_requests=requests * 2,
    )
    assert rows(result, "request_id", "request_id", "open", "close") == [
        (0, None, 6),
        (1, 5, 6),
        (2, 5, 6),
    ]


def test_symbol_scan_requires_exact_case_sensitive_match(run):
    symbols = ["ZELQOR", "ZELQORB", "zelqor", "ZELQ"]
    candles = [
        make_candle(1, close=close, symbol=symbol)
        for close, symbol in enumerate(symbols)
    ]
    candles += [make_candle(1, close=7, symbol="ZELQOR", kline_level="5m", volume=None)]
    assert rows(
        run("symbol_scan", candle_archive=candles), "close", "close", "volume"
    ) == [(0, 10), (7, None)]


def test_sma_uses_row_based_window_across_gaps(run):
    candles = [row for row in make_ramp_series(27) if row["close"] != 12]
    result = rows(run("sma", candle_archive=candles), "start_time", "sma12", "sma26")
    assert result[10] == (None, None)
    assert result[11] == (pytest.approx((66 + 13) / 12), None)
    assert result[25] == pytest.approx((21.5, (378 - 12) / 26))


def test_warmup_phase_labels_each_candle(run):
    candles = make_ramp_series(29)
    candles[27] |= {"closed": None}
    phases = [
        phase
        for [phase] in rows(
            run("warmup_phase", candle_archive=candles), "start_time", "phase"
        )
    ]
    assert phases[:25] == ["collecting"] * 11 + ["seed_fast"] + ["fast_only"] * 13
    assert phases[25:] == ["seed_slow", "steady", "steady", "gated"]


def test_previous_candle_is_exactly_one_interval_earlier(run):
    candles = [
        make_candle(n, close=n, kline_level="5m", closed=n != 6)
        for n in (1, 6, 11, 12, 22)
    ]
    result = rows(
        run("previous_value", candle_archive=candles),
        "start_time",
        "prev_close",
        "prev_closed",
    )
    assert result == [
        (None, False),
        (1, True),
        (6, False),
        (None, False),
        (None, False),
    ]


def test_latest_candles_returns_last_25_by_start_time_not_write_order(run):
    candles = [
        *make_ramp_series(30),
        make_candle(2, close=99, seq=50),
        make_candle(30, close=77, seq=51),
        make_candle(1, close=3, symbol="BBB"),
    ]
    result = rows(
        run("latest_candles", candle_archive=candles),
        ["symbol", "recency"],
        "recency",
        "close",
    )
    assert result == [
        (1, 77),
        *((recency, 31 - recency) for recency in range(2, 26)),
        (1, 3),
    ]


def test_latest_macd_lines_skip_candle_after_unclosed_candle(run):
    candles = make_ramp_series(40)
    candles[36] |= {"closed": False}
    minute_expr = f"(start_time - {START_MS}) div {MINUTE} + 1"
    result = rows(
        run("latest_macd_lines", candle_archive=candles),
        "start_time",
        minute_expr,
        "macd_line",
    )
    # On a linear ramp, an N-period moving average lags by (N - 1) / 2.
    assert result == [
        (n, pytest.approx(12.5 - 5.5)) for n in (31, 32, 33, 34, 35, 36, 37, 39, 40)
    ]


def test_previous_key_supports_arbitrary_minute_offsets(run):
    cases = [
        (MIDNIGHT_KEY, None),
        (MIDNIGHT_KEY, 0),
        (MIDNIGHT_KEY, -780),
        (MIDNIGHT_KEY, 525_600),
        ("AAA;2023-02-29 00:00:00 UTC", 1),
    ]
    requests = [
        {"request_id": n, "candle_key": key, "minutes_back": offset}
        for n, (key, offset) in enumerate(cases)
    ]
    assert [
        key
        for [key] in rows(
            run("previous_key", lookup_requests=requests), "request_id", "previous_key"
        )
    ] == [
        "AAA;2023-12-31 23:59:00 UTC",
        MIDNIGHT_KEY,
        "AAA;2024-01-01 13:00:00 UTC",
        "AAA;2023-01-01 00:00:00 UTC",
        None,
    ]


def test_resample_aggregates_5m_buckets_and_closes_only_complete_ones(run):
    candles = make_series([4, 9, 2, 5, 6, 7, 8])
    candles[1] |= {"volume": to_decimal("0.5")}
    result = run("candle_resample", candle_archive=candles).filter("kline_level = '5m'")
    expected = [(4, 7, 9, 2, 40.5, 5, True), (7, 8, 8, 7, 10, 1, False)]
    assert (
        rows(
            result,
            "start_time",
            "open",
            "close",
            "high",
            "low",
            "volume",
            "minutes",
            "closed",
        )
        == expected
    )


def test_series_gaps_round_up_and_flag_lost_signals_only_after_warmup(run):
    candles = [
        *make_ramp_series(34),
        make_candle(37),
        make_candle(40, start_time=START_MS + 38 * MINUTE + 1),
    ]
    result = rows(
        run("series_gaps", candle_archive=candles),
        "gap_end",
        minutes("gap_start"),
        "missing",
        "signal_lost",
    )
    assert result == [(34, 2, False), (37, 2, True)]


def test_gap_fill_forward_fills_close_for_gaps_up_to_60_candles(run):
    result = run(
        "gap_fill",
        candle_archive=[make_candle(1, close=7), make_candle(62), make_candle(124)],
    ).filter("filled")
    expected = [(minute, 7, 7, 0) for minute in range(1, 61)]
    assert (
        rows(result, "start_time", minutes("start_time"), "open", "close", "volume")
        == expected
    )


def test_quality_audit_reports_all_violations_in_latest_write(run):
    candles = [
        make_candle(1, high=None, low=to_decimal(102)),
        make_candle(2, 0, 1),
        make_candle(2, volume=None, seq=0),
    ]
    candles += [
        make_candle(3, volume=to_decimal(-1), closed=False),
        make_candle(4, start_time=START_MS + 3 * MINUTE + 1),
    ]
    candles += [make_candle(5), make_candle(6, end_time=0, closed=False)]
    assert rows(
        run("candle_quality_audit", candle_archive=candles),
        ["seq", "problem"],
        "seq",
        "problem",
    ) == [
        (1, "missing_value"),
        (1, "price_range"),
        (2, "non_positive_price"),
        (3, "left_open"),
        (3, "negative_volume"),
        (4, "off_grid"),
        (6, "wrong_end"),
    ]


def test_reconciles_closed_coarse_candles_against_minute_candles(run):
    coarse_fields = {
        "kline_level": "5m",
        "volume": to_decimal(50),
        "quote_volume": to_decimal(5_000),
    }
    candles = [
        *make_ramp_series(12),
        make_candle(1, 0, 5, **coarse_fields),
        make_candle(6, 5, 11, **coarse_fields) | {"volume": None},
    ]
    candles += [
        make_candle(11, **coarse_fields),
        make_candle(16, **coarse_fields),
        make_candle(21, closed=False, **coarse_fields),
    ]
    result = rows(
        run("level_reconciliation", candle_archive=candles),
        "start_time",
        "minutes",
        "status",
        "differing",
    )
    assert result[:2] == [(5, "match", None), (5, "mismatch", "close,high,volume")]
    assert result[2:] == [(2, "incomplete", None), (0, "no_minutes", None)]


def test_revision_audit_detects_resends_late_messages_and_reopened_candles(run):
    initial = make_candle(1, closed=False)
    lower_volume = make_candle(1, closed=False, volume=to_decimal(5))
    result = run(
        "revision_audit",
        kline_messages=feed(
            [
                initial,
                initial,
                make_candle(1),
                lower_volume,
                make_candle(2),
                lower_volume,
            ]
        )
        * 2,
    )
    columns = [
        "messages",
        "resends",
        "after_close",
        "volume_drops",
        "late_messages",
        "reopened",
    ]
    assert rows(result, "start_time", *columns) == [
        (5, 2, 2, 1, 1, True),
        (1, 0, 0, 0, 0, False),
    ]


def test_indicator_is_stale_if_last_written_before_candle_overwrite(run):
    puts = [
        (seq, "kline_30m", "start_time", start)
        for seq, start in [(1, "100"), (3, "200"), (5, "200"), (6, "n/a")]
    ]
    puts += [
        (2, "indexes", "rsi", "40"),
        (2, "indexes", "ema12", "1"),
        (4, "indexes", "ema12", None),
    ]
    cells = [
        dict(
            zip(["put_seq", "family", "qualifier", "cell_value"], put),
            row_key=MIDNIGHT_KEY,
        )
        for put in puts
    ]
    columns = [
        "candles",
        "surviving_start",
        "lost_start",
        "overwritten_at",
        "stale_indicators",
    ]
    assert rows(
        run("row_key_collisions", store_cells=cells * 2), "row_key", *columns
    ) == [(2, 200, 100, 3, 1)]


def test_price_spike_triggers_up_then_down_macd_crossover(run):
    result = run("macd_crossovers", candle_archive=make_series(SPIKE_CLOSES))
    up, down = rows(
        result,
        "start_time",
        minutes("start_time"),
        "direction",
        "candles_since",
        "macd",
    )
    assert up == (40, "up", None, pytest.approx(0.8 * 10 * (2 / 13 - 2 / 27)))
    assert down[:3] == (41, "down", 1)


def test_forward_return_requires_candle_at_horizon(run):
    result = run("signal_forward_returns", candle_archive=make_series(SPIKE_CLOSES))
    result = rows(
        result,
        ["horizon", "direction"],
        "crossovers",
        "measured",
        "mean_return",
        "share_rising",
    )
    assert (
        result
        == [(1, 1, 0, 0), (1, 1, pytest.approx(-3 / 11), 0)] + [(1, 0, None, None)] * 6
    )


def test_price_spike_yields_overbought_then_oversold_episode(run):
    result = run("rsi_zone_episodes", candle_archive=make_series(SPIKE_CLOSES))
    expected = [
        ("overbought", 1, pytest.approx(100), False),
        ("oversold", 2, pytest.approx(25), True),
    ]
    assert (
        rows(result, "first_start", "zone", "candles", "extreme_rsi", "ongoing")
        == expected
    )


def test_higher_peak_with_lower_rsi_is_bearish_divergence(run):
    result = run(
        "price_rsi_divergences",
        candle_archive=make_series(
            [100] * 21 + [110, 100, 100, 100, 120, 100, 100, 100]
        ),
    )
    expected = [
        (
            "bearish",
            120,
            pytest.approx(100 * (1 / 11 + 1 / 6) / (2 / 11 + 1 / 6)),
            110,
            pytest.approx(100),
        )
    ]
    assert (
        rows(
            result, "start_time", "kind", "close", "rsi", "earlier_close", "earlier_rsi"
        )
        == expected
    )


def test_asof_lookup_matches_only_signals_from_ended_candles(run):
    lookups = [
        ("00:41:00", "1m"),
        ("00:40:59", "1m"),
        ("23:00:00", "1m"),
        ("00:35:59", "1m"),
        ("00:41:00", None),
    ]
    requests = [
        {
            "request_id": n,
            "candle_key": f"AAA;2024-01-01 {time} UTC",
            "kline_level": level,
        }
        for n, (time, level) in enumerate([*lookups, ("soon", "1m")])
    ]
    result = run(
        "indicator_asof_lookup",
        candle_archive=make_series(SPIKE_CLOSES),
        lookup_requests=requests * 2,
    )
    assert [close for [close] in rows(result, "request_id", "close")] == [
        110,
        100,
        80,
        None,
        None,
    ]


def test_multi_level_signals_join_coarse_candle_from_its_last_minute_onward(run):
    candles = [
        *make_series(SPIKE_CLOSES),
        make_candle(31, kline_level="5m"),
        make_candle(36, kline_level="5m"),
    ]
    result = run(
        "multi_level_signals",
        candle_archive=[*candles, make_candle(1, kline_level="30m", closed=False)],
    )
    coarse_starts = [
        start
        for [start] in rows(
            result, ["coarse_level", "start_time"], minutes("coarse_start")
        )
    ]
    assert coarse_starts == [None] * 8 + [30] * 4 + [35] * 4


def test_market_snapshot_and_breadth_for_three_symbols(run):
    candles = [
        *make_series(SPIKE_CLOSES),
        *make_series(SPIKE_CLOSES[:42], symbol="BBB"),
        make_candle(43, symbol="BBB"),
    ]
    candles += make_series(SPIKE_CLOSES[:37], symbol="CCC")
    result = rows(
        run("market_snapshot", candle_archive=candles),
        "symbol",
        "candles_since",
        "behind_ms",
        "rsi_rank",
    )
    assert result == [(0, 0, 2), (1, 2 * MINUTE, 1), (0, 7 * MINUTE, None)]
    columns = [
        "symbols",
        "advancing",
        "declining",
        "macd_up",
        "overbought",
        "oversold",
        "advance_line",
    ]
    result = rows(run("market_breadth", candle_archive=candles), "start_time", *columns)
    assert result[:5] == [(3, 0, 0, 0, 0, 0, 0)] + [(2, 0, 0, 0, 0, 0, 0)] * 4
    assert result[5:] == [
        (2, 2, 0, 2, 2, 0, 2),
        (1, 0, 1, 0, 0, 1, 1),
        (1, 0, 0, 0, 0, 1, 1),
    ]


def test_top_movers_break_ties_by_symbol_and_exclude_flat_symbols(run):
    closes = dict.fromkeys("ABCDEFGHIJ", 125) | {"X": 100, "Y": 50, "Z": 200}
    result = run(
        "top_movers",
        candle_archive=[
            make_candle(1, 100, close, symbol=symbol)
            for symbol, close in closes.items()
        ],
    )
    expected = [
        (1, "Z", 0.5),
        *((rank, symbol, 0.2) for rank, symbol in enumerate("ABCDEFGHI", 2)),
        (1, "Y", -0.5),
    ]
    assert rows(result, ["side", "place"], "place", "symbol", "gain") == expected


def test_beta_equals_ratio_of_symbol_gains_to_lead_symbol_gains(run):
    series_specs = [
        ("ZELQOR", 1, 20),
        ("DOUBLE", 2, 20),
        ("FLAT", 0, 20),
        ("SHORT", 2, 19),
    ]
    candles = [
        make_candle(n + 1, 100, 100 - n % 3 * scale, symbol=symbol)
        for symbol, scale, length in series_specs
        for n in range(length)
    ]
    result = rows(
        run("lead_symbol_beta", candle_archive=candles),
        "symbol",
        "pairs",
        "beta",
        "correlation",
    )
    assert result == [pytest.approx((20, 2, 1)), (20, pytest.approx(0), None)]


def test_backtest_return_spans_exactly_one_interval_despite_off_grid_candle(run):
    rising = make_series([100] * 41 + [110, 121])
    reversing = make_series([100] * 41 + [105, 84], symbol="BBB")
    off_grid = make_candle(99, 110, 110, start_time=rising[40]["start_time"] + 30_000)
    result = run("portfolio_backtest", candle_archive=[*rising, off_grid, *reversing])
    # Both are held at candle 41 and return 10% and -20%. Both then exit: AAA follows the off-grid candle and BBB fell.
    expected = [(0, 0, 0, 1, 0)] * 5 + [
        (2, -0.05, 1, 0.95, 0.05),
        (0, 0, 1, 0.95, 0.05),
    ]
    columns = ["held", "period_return", "turnover", "equity", "drawdown"]
    assert rows(result, "start_time", *columns) == [
        pytest.approx(row) for row in expected
    ]


def test_revision_drift_tracks_indicators_and_side_changes_of_open_candle(run):
    revisions = [make_candle(41, 100, close, closed=False) for close in (127, 73, 154)]
    result = run(
        "signal_revision_drift",
        kline_messages=feed(make_series([100] * 41) + revisions),
    )
    # From flat EMAs, a move of 27 gives a MACD line of 27 * (2/13 - 2/27); the signal line is one fifth of that.
    first_macd = 0.8 * (54 / 13 - 2)
    columns = [
        "signals",
        "first_macd",
        "last_macd",
        "min_rsi",
        "max_rsi",
        "side_changes",
        "last_closed",
    ]
    assert rows(result, "start_time", *columns)[-1] == pytest.approx(
        (3, first_macd, 2 * first_macd, 0, 100, 2, False)
    )


def test_resampled_indicators_use_buckets_as_candles_and_are_null_after_incomplete_bucket(
    run,
):
    result = run(
        "resampled_indicators",
        candle_archive=[row for row in make_ramp_series(75) if row["seq"] != 63],
    )
    # Bucket close prices are 5, 10, ..., so their 12-period average lags by 27.5.
    expected = [
        (12, 60, True, 32.5),
        (13, 65, True, 37.5),
        (14, 70, False, None),
        (15, 75, True, 47.5),
    ]
    assert (
        rows(
            result.filter("kline_level = '5m' AND n > 11"),
            "n",
            "n",
            "close",
            "prev_closed",
            "ema12",
        )
        == expected
    )


def test_period_sweep_holds_after_rise_and_earns_next_gain_for_all_parameter_sets(run):
    result = run(
        "macd_period_sweep", candle_archive=make_series([100] * 46 + [200, 250])
    )
    assert (
        rows(result, "fast_period", "scored", "held", "total_gain")
        == [(3, 1, 0.2)] * 12
    )


def test_walk_forward_breaks_ties_by_lowest_periods_and_evaluates_on_next_fold(run):
    # Candles 44 to 63 are scored. From candle 53 onward the price doubles each candle, which is a gain of 0.5.
    result = run(
        "walk_forward_tuning",
        candle_archive=make_series([1] * 53 + [2**power for power in range(1, 13)]),
    )
    columns = [
        "fast_period",
        "slow_period",
        "signal_period",
        "scored",
        "train_gain",
        "test_gain",
        "default_gain",
    ]
    gains = [(0, 0.5, 0.5), (0.5, 2.5, 2.5), (3, 2.5, 2.5)]
    assert rows(result, "fold", *columns) == [
        (8, 21, 5, 5, *fold_gains) for fold_gains in gains
    ]


def test_volume_spike_threshold_is_five_times_median_of_non_null_volumes(run):
    volumes = [None, *range(1, 25)]
    candles = [
        make_candle(n, 80, 100, symbol=symbol, volume=volume and to_decimal(volume))
        for symbol, last_volume in [("AAA", 62.5), ("BBB", 62.49999999)]
        for n, volume in enumerate([*volumes, last_volume], 1)
    ]
    result = run("volume_spikes", candle_archive=candles)
    assert rows(result, "symbol", "symbol", "usual_volume", "ratio", "gain") == [
        ("AAA", 12.5, 5, 0.2)
    ]


def test_pair_correlation_uses_only_overlapping_minutes(run):
    def make_alternating_series(symbol, minutes, inverted=()):
        return [
            make_candle(
                n, *(80, 100)[:: 1 if n % 2 != (n in inverted) else -1], symbol=symbol
            )
            for n in minutes
        ]

    # B moves opposite to A in 4 of 40 minutes and C in all 40. D has too few overlapping minutes.
    candles = make_alternating_series("A", range(1, 61)) + make_alternating_series(
        "B", range(1, 41), inverted=range(1, 5)
    )
    candles += make_alternating_series(
        "C", range(1, 41), inverted=range(1, 41)
    ) + make_alternating_series("D", range(32, 70))
    result = rows(run("correlated_pairs", candle_archive=candles), "symbol_a", "*")
    assert result == [("A", "B", 40, pytest.approx(0.8))]
