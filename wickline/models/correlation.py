"""Pairwise correlation of symbols, and clustering of correlated symbols.

Each pair of symbols overlaps on a different set of minutes, so pairs cannot be pruned with a sketch or index.
The search is exact but avoids creating a row per pair and minute: symbols are hash-partitioned into tiles, and
each pair of tiles is reduced with a few matrix products inside a task, which emits only the sums.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline import settings
from wickline.functions.measures import gain_ticks
from wickline.operators.blocks import Blocks
from wickline.operators.components import connected_components
from wickline.schemas import columns_to_ddl
from wickline.storage.scratch import materialize

TILE_SYMBOLS = 512
MIN_TILES = 4

# Tiles are shuffled as one row per time bucket, each packing about this many minutes into flat arrays.
MINUTES_PER_BUCKET = 128

# With fewer tile pairs than tasks, also partition by time (``lane``), with at least this many minutes per partition.
LANE_MINUTES = 16_384

_SUM_COLUMNS = ["shared", "a", "b", "aa", "bb", "ab"]
_SUM_SCHEMA = f"{columns_to_ddl(['tile_a', 'tile_b', 'column_a', 'column_b'], 'bigint')}, {columns_to_ddl(_SUM_COLUMNS, 'double')}"

# Pairs within this margin below the threshold pass the prefilter and are left to the final filter.
_PREFILTER_MARGIN = 1e-6


def materialize_minute_gains(candles: DataFrame) -> DataFrame:
    """Materialize the gains of closed one-minute candles, in ticks, for reuse."""
    closed_candles = candles.filter("kline_level = '1m' AND closed")
    return materialize(
        closed_candles.select("symbol", "start_time", gain_ticks().alias("ticks")),
        "gains",
    )


def _pack_time_buckets(gains: DataFrame, num_buckets: int) -> DataFrame:
    """Hash minutes into ``num_buckets`` time buckets (``sheet``) and pack the gains into one row per bucket and tile."""
    packed_gains_sql = """struct(
        minutes.start_time AS times, transform(minutes, minute -> size(minute.entries)) AS sizes,
        flatten(minutes.entries).column AS columns, flatten(minutes.entries).ticks AS ticks
    ) AS gains"""
    return (
        gains.withColumn("sheet", F.pmod(F.xxhash64("start_time"), num_buckets))
        .repartition("sheet", "tile")
        .groupBy("sheet", "tile", "start_time")
        .agg(F.collect_list(F.struct("column", "ticks")).alias("entries"))
        .groupBy("sheet", "tile")
        .agg(F.collect_list(F.struct("start_time", "entries")).alias("minutes"))
        .selectExpr("sheet", "tile", packed_gains_sql)
    )


def _shuffle_tile_pairs(
    buckets: DataFrame, num_tiles: int, lanes: int, num_tasks: int
) -> DataFrame:
    """Return one row per time bucket and tile pair, replicating each tile to its pairs' tasks in a single shuffle."""
    side_aggs = [
        F.expr(f"first(if(tile = tile_{side}, gains, NULL), true) AS gains_{side}")
        for side in "ab"
    ]
    return (
        buckets.withColumn("other", F.expr(f"explode(sequence(0L, {num_tiles - 1}))"))
        .selectExpr(
            "*",
            "least(tile, other) AS tile_a",
            "greatest(tile, other) AS tile_b",
            f"sheet % {lanes} AS lane",
        )
        .repartition(num_tasks, "tile_a", "tile_b", "lane")
        .groupBy("tile_a", "tile_b", "lane", "sheet")
        .agg(*side_aggs)
        .dropna()
    )


def _unpack_gains(gains: pa.StructScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a bucket into its timestamps and a stacked gain matrix and presence mask, with one row per timestamp."""
    times, sizes, columns, ticks = (
        gains[name].values.to_numpy() for name in ("times", "sizes", "columns", "ticks")
    )
    rows = np.repeat(np.arange(len(times)), sizes)
    matrices = np.zeros((2, len(times), width))
    matrices[0, rows, columns], matrices[1, rows, columns] = ticks, 1
    return times, matrices


def _iter_tile_products(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield the ``_SUM_COLUMNS`` statistics as six matrices for each tile pair and time bucket."""
    for batch in batches:
        for tile_a, tile_b, *buckets in zip(
            *batch.select(["tile_a", "tile_b", "gains_a", "gains_b"]).columns
        ):
            (times_a, matrices_a), (times_b, matrices_b) = (
                _unpack_gains(gains, width) for gains in buckets
            )
            _, indices_a, indices_b = np.intersect1d(
                times_a, times_b, assume_unique=True, return_indices=True
            )
            (a, mask_a), (b, mask_b) = (
                matrices_a[:, indices_a],
                matrices_b[:, indices_b],
            )
            operands = [
                (mask_a, mask_b),
                (a, mask_b),
                (mask_a, b),
                (a * a, mask_b),
                (mask_a, b * b),
                (a, b),
            ]
            yield (tile_a.as_py(), tile_b.as_py()), np.stack(
                [left.T @ right for left, right in operands]
            )


def _aggregate_pair_sums(
    width: int,
    least_shared: int,
    least_correlation: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (tile_a, tile_b), products in groupby(
        _iter_tile_products(batches, width), key=itemgetter(0)
    ):
        sums = sum(product for _, product in products)
        shared, a, b, aa, bb, ab = sums
        denominator = np.sqrt(
            np.maximum((shared * aa - a * a) * (shared * bb - b * b), 0)
        )
        is_candidate = shared >= least_shared
        if least_correlation > -1:
            is_candidate &= (denominator > 0) & (
                shared * ab - a * b
                >= (least_correlation - _PREFILTER_MARGIN) * denominator
            )
        left, right = np.nonzero(
            np.triu(is_candidate, 1) if tile_a == tile_b else is_candidate
        )
        tile_ids = {
            "tile_a": np.full(len(left), tile_a),
            "tile_b": np.full(len(left), tile_b),
        }
        yield pa.record_batch(
            tile_ids
            | {"column_a": left, "column_b": right}
            | dict(zip(_SUM_COLUMNS, sums[:, left, right]))
        )


def correlated_pairs(
    candles: DataFrame, least_correlation: float = 0.7, least_shared: int = 30
) -> DataFrame:
    """Return all symbol pairs whose closed one-minute gains are correlated over their shared minutes."""
    gains = materialize_minute_gains(candles)
    # Exclude symbols with too few gains or zero variance, as they cannot be part of a correlated pair.
    is_eligible = F.expr(
        f"count(*) >= {least_shared} AND min(ticks) < max(ticks) AS can_pair"
    )
    candidates = materialize(
        gains.groupBy("symbol").agg(is_eligible).filter("can_pair"), "candidates"
    )
    num_symbols = candidates.count()
    num_minutes = gains.agg(F.approx_count_distinct("start_time")).first()[0]
    num_tiles = max(math.ceil(num_symbols / TILE_SYMBOLS), MIN_TILES)
    num_tile_pairs = math.comb(num_tiles + 1, 2)
    num_partitions = settings.get_shuffle_partitions(candles.sparkSession)
    num_time_partitions = max(
        min(4 * num_partitions // num_tile_pairs, num_minutes // LANE_MINUTES), 1
    )
    num_tasks = min(num_partitions, 2 * num_tile_pairs * num_time_partitions)

    symbol_lookup = candidates.select(
        "symbol", F.expr(f"pmod(xxhash64(symbol), {num_tiles}) AS tile")
    )
    tile_window = Window.partitionBy("tile").orderBy("symbol")
    symbol_lookup = materialize(
        symbol_lookup.withColumn("column", F.row_number().over(tile_window) - 1),
        "roster",
    )
    width = (symbol_lookup.agg(F.max("column")).first()[0] or 0) + 1
    tiled_gains = Blocks.plan(gains, ["symbol"], "start_time").join(
        gains, symbol_lookup
    )
    buckets = _pack_time_buckets(
        tiled_gains,
        max(math.ceil(num_minutes / MINUTES_PER_BUCKET), num_time_partitions),
    )
    lookup_a, lookup_b = (
        symbol_lookup.toDF(f"name_{side}", f"tile_{side}", f"column_{side}")
        for side in "ab"
    )

    # A task can prefilter a pair only if it sees all of the pair's minutes.
    prefilter_thresholds = (
        (least_shared, least_correlation) if num_time_partitions == 1 else (1, -1.0)
    )
    correlation_sql = (
        "(shared * ab - a * b) / sqrt((shared * aa - a * a) * (shared * bb - b * b))"
    )
    return (
        _shuffle_tile_pairs(buckets, num_tiles, num_time_partitions, num_tasks)
        .sortWithinPartitions("tile_a", "tile_b")
        .mapInArrow(
            partial(_aggregate_pair_sums, width, *prefilter_thresholds), _SUM_SCHEMA
        )
        .groupBy("tile_a", "tile_b", "column_a", "column_b")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .withColumn(
            "correlation",
            F.expr(
                f"if(shared * aa > a * a AND shared * bb > b * b, {correlation_sql}, NULL)"
            ),
        )
        .filter(
            (F.col("shared") >= least_shared)
            & (F.col("correlation") >= least_correlation)
        )
        .join(lookup_a, ["tile_a", "column_a"])
        .join(lookup_b, ["tile_b", "column_b"])
        .selectExpr(
            "least(name_a, name_b) AS symbol_a",
            "greatest(name_a, name_b) AS symbol_b",
            "bigint(shared) AS shared",
            "least(correlation, 1) AS correlation",
        )
    )


def cluster_by_correlation(
    candles: DataFrame, least_correlation: float = 0.7, least_shared: int = 30
) -> DataFrame:
    """Group symbols into connected components of the one-minute correlation graph, labelled by their lowest symbol."""
    pairs = correlated_pairs(candles, least_correlation, least_shared).select(
        "symbol_a", "symbol_b"
    )
    pairs = materialize(pairs, "pairs")
    components = connected_components(pairs).toDF("symbol", "cluster")
    cluster_sizes = components.groupBy("cluster").agg(
        F.count("*").alias("cluster_size")
    )
    degrees = (
        pairs.select(F.explode(F.array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .count()
    )
    return (
        candles.filter("kline_level = '1m'")
        .select("symbol")
        .distinct()
        .join(
            Blocks.plan(components, ["cluster"], "symbol").join(
                components, cluster_sizes
            ),
            "symbol",
            "left",
        )
        .join(degrees, "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(cluster, symbol) AS cluster",
            "coalesce(cluster_size, 1) AS cluster_size",
            "coalesce(count, 0) AS links",
        )
    )
