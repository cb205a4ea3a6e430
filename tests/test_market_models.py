"""Test cross-symbol models against brute-force reference implementations."""

from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.builders import make_candle, make_df, make_series
from tests.comparing import (
    load_archived_candles,
    assert_same_rows,
    run_reference_query,
    run_reference_query_pandas,
)
from wickline.models import correlation, factor, patterns, shapes
from wickline.operators.components import connected_components
from wickline.plans.learning import history_clusters
from wickline.plans.shared import load_archive_candles


def load_gain_patterns(data_dir) -> pd.DataFrame:
    slots = run_reference_query_pandas("candle_history", data_dir).query(
        "kline_level == '1m'"
    )
    return slots.pivot(
        index=["symbol", "start_time"], columns="slot", values="gain"
    ).dropna()


def test_correlations_match_reference_with_small_symbol_and_time_blocks(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(correlation, "TILE_SYMBOLS", 7)
    monkeypatch.setattr(correlation, "LANE_MINUTES", 50)
    pairs_df = correlation.correlated_pairs(load_archive_candles(spark, data_dir))
    assert_same_rows(
        pairs_df.toArrow(), run_reference_query("correlated_pairs", data_dir)
    )


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    nodes = Random(2).sample(range(100, 140), 40)
    edges = [
        *zip(nodes, nodes[1:]),
        *((99, leaf) for leaf in range(50, 60)),
        (1, 2),
        (2, 1),
    ]
    component_by_node = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert component_by_node == dict.fromkeys(nodes, 100) | dict.fromkeys(
        [99, *range(50, 60)], 50
    ) | {1: 1, 2: 1}


@pytest.mark.parametrize(
    ("folder", "direct_symbols"), [("data_dir", 100), ("odd_dir", 100), ("odd_dir", 0)]
)
def test_market_factor_matches_leading_singular_vector(
    request, spark, folder, direct_symbols
):
    folder = request.getfixturevalue(folder)
    closed_candles = load_archived_candles(folder).query(
        "closed and kline_level == '1m'"
    )
    gains = closed_candles.pivot(index="start_time", columns="symbol", values="gain")
    gains = gains.loc[:, (gains.count() >= 30) & gains.any()]
    _, singular_values, singular_vectors = np.linalg.svd(
        gains.fillna(0) / np.sqrt((gains**2).sum()), full_matrices=False
    )

    actual = factor.compute_market_factor(
        load_archive_candles(spark, folder), direct_symbols=direct_symbols
    ).toPandas()
    actual = actual.set_index("symbol").sort_index()
    assert actual.candles.to_dict() == gains.count().to_dict()
    assert (
        np.linalg.norm(
            actual.loading - singular_vectors[0] * np.sign(singular_vectors[0].sum())
        )
        < 1e-4
    )
    assert actual.explained.to_numpy() == pytest.approx(
        singular_values[0] ** 2 / len(actual), rel=1e-8
    )


def test_market_factor_handles_tied_leading_singular_values(spark):
    starts = {"A": 1, "B": 1, "C": 71, "D": 71}
    candles = [
        make_candle(start + n, 100, 100 + n % 7, symbol=symbol)
        for symbol, start in starts.items()
        for n in range(35)
    ]
    actual = (
        factor.compute_market_factor(make_df(spark, candles), direct_symbols=0)
        .toPandas()
        .sort_values("symbol")
    )
    a, b, c, d = actual.loading
    assert (a, c, a * a + c * c, actual.explained.max()) == pytest.approx(
        (b, d, 0.5, 0.5), abs=1e-4
    )


@pytest.mark.parametrize(
    ("folder", "slack", "piece_patterns"),
    [("data_dir", 1.1, 8_192), ("data_dir", 1.1, 100), ("odd_dir", 1.0, 20)],
)
def test_similar_histories_are_within_approximation_ratio_of_exact_neighbours(
    request, spark, monkeypatch, folder, slack, piece_patterns
):
    monkeypatch.setattr(patterns, "WAVE_PROBES", 20)
    folder = request.getfixturevalue(folder)
    gain_patterns = load_gain_patterns(folder)
    actual = patterns.find_similar_histories(
        load_archive_candles(spark, folder), 5, slack, 1.0, piece_patterns
    ).toPandas()
    for (symbol, start_time), probe in (
        gain_patterns.groupby("symbol").tail(1).iterrows()
    ):
        candidates = gain_patterns.query(
            "symbol != @symbol and start_time < @start_time"
        )
        distances = np.sqrt(((candidates - probe) ** 2).sum(axis=1))
        matches = actual[
            (actual.symbol == symbol) & (actual.start_time == start_time)
        ].sort_values("place")
        match_keys = list(zip(matches.match_symbol, matches.match_start))
        assert len(set(match_keys)) == len(match_keys) == min(5, len(candidates))
        assert matches.distance.tolist() == pytest.approx(
            distances[match_keys].tolist(), abs=1e-12
        )
        assert (
            matches.distance.to_numpy() <= slack * np.sort(distances)[:5] + 1e-12
        ).all()


@pytest.fixture
def table(spark):
    def make_patterns_df(points, first_id):
        ids = np.arange(first_id, first_id + len(points))
        columns = {"symbol": ids.astype(str), "start_time": ids, "pattern": [*points]}
        return spark.createDataFrame(pa.table(columns))

    return make_patterns_df


def test_recall_is_at_least_90_percent_outside_calibration_sample(table, data_dir):
    points = np.unique(load_gain_patterns(data_dir).to_numpy(), axis=0)
    probes, indexed_points = np.split(
        np.random.default_rng(0).permutation(points), [1_000]
    )
    neighbours = (
        patterns.PatternIndex.build(table(indexed_points, 0))
        .nearest(table(probes, len(indexed_points)), 5, 1.0, 0.95)
        .toPandas()
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(indexed_points - probe, axis=1))[4] for probe in probes]
    )
    miss_count = (
        neighbours.distance
        > kth_distances[neighbours.start_time - len(indexed_points)] * (1 + 1e-9)
    ).sum()
    assert len(neighbours) == 5 * len(probes)
    assert miss_count <= 0.1 * 5 * (len(probes) - patterns.CALIBRATION_PROBES)


def test_search_scans_smaller_fraction_of_larger_index_and_meets_approximation_ratio(
    table,
):
    scan_fractions = []
    probes = np.random.default_rng(0).normal(size=(400, 26))
    for index_size in (2_000, 50_000):
        indexed_points = np.random.default_rng(index_size).normal(size=(index_size, 26))
        index = patterns.PatternIndex.build(table(indexed_points, 0))
        probes_df = table(probes, index_size)
        cells_to_search = patterns.estimate_cells_to_search(
            index.trial(probes_df, 5), 5, 1.1, 0.98
        )
        scan_fractions.append(
            index.visits(probes_df, cells_to_search).groupBy().sum("size").first()[0]
            / index_size
            / len(probes)
        )
        neighbours = (
            index.search(probes_df, 5, cells_to_search)
            .toPandas()
            .sort_values(["start_time", "distance"])
        )
        exact_distances = np.ravel(
            [
                np.sort(np.linalg.norm(indexed_points - probe, axis=1))[:5]
                for probe in probes
            ]
        )
        assert (
            neighbours.groupby("start_time").head(5).distance <= 1.1 * exact_distances
        ).mean() > 0.94
    assert scan_fractions[1] < min(scan_fractions[0] / 2, 0.1)


def test_every_shape_contributes_to_its_centroid(spark):
    labels = np.arange(60_000) % 8
    points = 10 * np.eye(26)[labels] + np.random.default_rng(0).normal(
        0, 0.01, (len(labels), 26)
    )
    model = shapes.ShapeModel.fit(spark.createDataFrame(pa.table({"shape": [*points]})))
    means = [
        points[labels == centroid.argmax()].mean(axis=0) for centroid in model.centres
    ]
    assert model.sizes.tolist() == [7_500] * 8
    np.testing.assert_allclose(model.centres, means, rtol=0, atol=1e-10)


def test_history_clusters_converge(market):
    gain_patterns = load_gain_patterns(market[1])
    gain_patterns = gain_patterns[gain_patterns.any(axis=1)]
    points = gain_patterns.to_numpy() / np.linalg.norm(
        gain_patterns, axis=1, keepdims=True
    )
    assignments = (
        history_clusters(*market)
        .toPandas()
        .set_index(["symbol", "start_time"])
        .sort_index()
    )
    assert assignments.index.equals(gain_patterns.index)
    assert set(assignments.cluster) == set(range(8))
    centroids = np.array(
        [points[assignments.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    next_iteration_inertia = (
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
    )
    assert (
        0.997 <= next_iteration_inertia / (assignments.distance**2).sum() <= 1 + 1e-12
    )


def test_rare_shapes_get_own_cluster_and_cluster_count_is_capped_at_distinct_shapes(
    spark,
):
    constant_gain_candles = [
        make_candle(n, 100, 100 + step, symbol=f"by {step}")
        for step in (1, 3)
        for n in range(1, 100)
    ]
    unit_shapes_df = shapes.materialize_unit_shapes(
        make_df(
            spark,
            constant_gain_candles
            + make_series([1, 2] * 14)
            + make_series([5] * 40, symbol="flat"),
        )
    )
    model = shapes.ShapeModel.fit(unit_shapes_df)
    assert sorted(row["size"] for row in model.to_frame(spark).collect()) == [1, 1, 148]
    assert max(row.distance for row in model.label(unit_shapes_df).collect()) < 1e-9
