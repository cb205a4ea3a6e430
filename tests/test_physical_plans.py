"""Test the physical plan properties that affect performance at scale."""

import re

import pytest

from wickline.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(name, mode="simple"):
        QUERIES[name](spark, data_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


def test_symbol_scan_pushes_down_filter_and_prunes_columns(plan_of):
    plan = plan_of("symbol_scan", "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(symbol,ZELQOR\)", plan)
    assert not re.search(r"ReadSchema: .*(high|quote_volume)", plan)


@pytest.mark.parametrize(
    "name", ["signal_filter", "smoothed_rsi", "candle_history", "rsi_zone_episodes"]
)
def test_series_queries_shuffle_candles_once_after_deduplication(plan_of, name):
    assert len(re.findall(r"Exchange hashpartitioning\((?!.*zone)", plan_of(name))) == 2


@pytest.mark.parametrize(
    "name",
    ["candle_project", "sma", "rsi", "candle_history", "price_bands", "candle_lookup"],
)
def test_decoding_and_window_queries_avoid_python_udfs_and_unscalable_operators(
    plan_of, name
):
    assert not re.search(
        "Python|Pandas|MapInArrow|SinglePartition|Cartesian|NestedLoop", plan_of(name)
    )


@pytest.mark.parametrize("name", ["latest_candles", "top_movers", "heavy_symbols"])
def test_top_n_queries_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


def test_filters_do_not_duplicate_message_decoding(plan_of):
    assert plan_of("feed_lag_quantiles").count("regexp_replace") == 1
