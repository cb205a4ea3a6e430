"""Approximate nearest-neighbour search over patterns: the 26 gains in a one-minute candle's full history.

An inverted file (IVF) index partitions patterns into cells around k-means centres, with more cells for larger
datasets. Each probe (query pattern) searches only its nearest cells. The number of cells to search is calibrated
on every run: a sample of probes is searched exhaustively, and the rest search as many cells as the sample needed
to find its true neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.measures import TICKS_PER_UNIT, gain_ticks
from wickline.models.arrays import to_matrix
from wickline.models.centres import (
    iter_distance_scores,
    compute_cluster_stats,
    with_nearest_centre,
)
from wickline.operators.candles import get_latest_rows
from wickline.operators.frames import HISTORY_SLOTS, with_history
from wickline.schemas import CANDLE_KEY
from wickline.storage.scratch import materialize

# Approximate size limits for each search group: patterns per cell chunk (``piece``) and probes per batch (``wave``).
PATTERNS_PER_CHUNK = 8_192
WAVE_PROBES = 65_536
_PROBES_PER_BLOCK = 256

# The number of centres is about the square root of the pattern count. At this limit they take 3.4 MB.
MAX_CELLS = 16_384
CALIBRATION_PROBES = 128
_KMEANS_ITERATIONS = 2

_PATTERN_COLUMNS = ["symbol", "start_time", "pattern"]
_MATCH_SCHEMA = "symbol string, start_time bigint, turn int, match_symbol string, match_start bigint, distance double"


def extract_gain_patterns(candles: DataFrame) -> DataFrame:
    """Return the ``pattern`` (gains in ticks, newest first) of each one-minute candle with a full history."""
    histories = with_history(candles.filter("kline_level = '1m'"), gain_ticks())
    return histories.filter(f"prev_closed AND n >= {HISTORY_SLOTS}").select(
        *CANDLE_KEY, F.col("history").alias("pattern")
    )


def _find_nearest_patterns(
    count: int, probes: pa.Table, patterns: pa.Table
) -> pa.Table:
    """Find up to ``count`` nearest neighbours for each probe among earlier patterns of other symbols."""
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(probes) and len(patterns):
        probe_vectors, pattern_vectors = (
            to_matrix(table["pattern"].combine_chunks()) for table in (probes, patterns)
        )
        symbols = pa.concat_arrays(probes["symbol"].chunks + patterns["symbol"].chunks)
        probe_symbols, pattern_symbols = np.split(
            symbols.dictionary_encode().indices.to_numpy(), [len(probe_vectors)]
        )
        probe_times = probes["start_time"].to_numpy()
        pattern_times = patterns["start_time"].to_numpy()
        squared_norms = np.einsum("ij,ij->i", pattern_vectors, pattern_vectors)
        for rows in np.array_split(
            np.arange(len(probe_vectors)),
            math.ceil(len(probe_vectors) / _PROBES_PER_BLOCK),
        ):
            is_eligible = (probe_symbols[rows, None] != pattern_symbols) & (
                probe_times[rows, None] > pattern_times
            )
            distance_scores = np.where(
                is_eligible,
                squared_norms - 2 * probe_vectors[rows] @ pattern_vectors.T,
                np.inf,
            )
            nearest = np.argpartition(
                distance_scores, min(count, len(pattern_vectors)) - 1, axis=1
            )[:, :count]
            row_indices, column_indices = np.nonzero(
                np.take_along_axis(is_eligible, nearest, axis=1)
            )
            probe_indices = rows[row_indices]
            match_indices = nearest[row_indices, column_indices]
            results.append(
                (
                    probe_indices,
                    match_indices,
                    np.linalg.norm(
                        probe_vectors[probe_indices] - pattern_vectors[match_indices],
                        axis=1,
                    ),
                )
            )
    probe_indices, match_indices, distances = (
        np.concatenate(column) for column in zip(*results)
    )
    return pa.table(
        {
            "symbol": probes["symbol"].take(probe_indices),
            "start_time": probes["start_time"].take(probe_indices),
            "turn": probes["turn"].take(probe_indices),
            "match_symbol": patterns["symbol"].take(match_indices),
            "match_start": patterns["start_time"].take(match_indices),
            "distance": distances,
        }
    )


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("symbol").orderBy(
        "distance", "match_symbol", "match_start"
    )
    return matches.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= count
    )


def _fit_centres(patterns: DataFrame) -> np.ndarray:
    """Fit k-means centres on all patterns, seeded with one pattern per hash bucket."""
    num_cells = min(math.isqrt(patterns.count()), MAX_CELLS)
    if num_cells == 0:
        return np.zeros((1, HISTORY_SLOTS))
    seed_ids = (
        patterns.groupBy(F.pmod("id", F.lit(num_cells)))
        .agg(F.min("id").alias("id"))
        .select("id")
    )
    centres = to_matrix(
        patterns.join(F.broadcast(seed_ids), "id")
        .toArrow()
        .sort_by("id")["pattern"]
        .combine_chunks()
    )
    for _ in range(_KMEANS_ITERATIONS):
        *_, centres = compute_cluster_stats(patterns, "pattern", centres)
    return centres


@dataclass(frozen=True)
class PatternIndex:
    """An IVF index of centres, each cell's ``size`` and chunk count (``pieces``), and patterns by cell and chunk."""

    centres: np.ndarray
    cells: DataFrame
    filed: DataFrame

    @classmethod
    def build(
        cls, patterns: DataFrame, chunk_size: int = PATTERNS_PER_CHUNK
    ) -> "PatternIndex":
        """Index all patterns. Cells are chunked by size to handle skew, as flat-price periods all map to one cell."""
        patterns = patterns.select(
            *_PATTERN_COLUMNS, F.xxhash64("symbol", "start_time").alias("id")
        )
        centres = _fit_centres(patterns)
        assignments = materialize(
            with_nearest_centre(patterns, "pattern", centres).withColumnRenamed(
                "cluster", "cell"
            ),
            "filed",
        )
        size_aggs = [
            F.count("*").alias("size"),
            F.expr(f"count(*) div {chunk_size} + 1 AS pieces"),
        ]
        cells = materialize(
            assignments.groupBy("cell").agg(
                *size_aggs, F.min("start_time").alias("earliest")
            ),
            "cells",
        )
        chunked_patterns = assignments.join(F.broadcast(cells), "cell").selectExpr(
            *_PATTERN_COLUMNS, "cell", "pmod(id, pieces) AS piece"
        )
        return cls(centres, cells, chunked_patterns)

    def visits(self, probes: DataFrame, max_cells: int) -> DataFrame:
        """Pair each probe with its ``max_cells`` nearest cells, ranked by ``turn``, dropping those with no earlier rows."""
        centres = self.centres

        def append_nearest_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for scores in iter_distance_scores(
                    to_matrix(batch["pattern"]), centres
                ):
                    nearest_cells = pa.array(
                        list(np.argsort(scores)[:, :max_cells].astype(np.int32))
                    )
                    yield batch[: len(scores)].append_column("route", nearest_cells)
                    batch = batch[len(scores) :]

        probes = probes.select(*_PATTERN_COLUMNS)
        probes_with_cells = probes.mapInArrow(
            append_nearest_cells, f"{probes.schema.toDDL()}, route array<int>"
        )
        probe_cell_pairs = probes_with_cells.select(
            *_PATTERN_COLUMNS, F.posexplode("route").alias("turn", "cell")
        )
        return probe_cell_pairs.join(F.broadcast(self.cells), "cell").filter(
            "earliest < start_time"
        )

    def search(
        self, probes: DataFrame, count: int, max_cells: int = MAX_CELLS
    ) -> DataFrame:
        """Return each probe's top ``count`` matches from every chunk of its ``max_cells`` nearest cells."""
        group_keys = ["cell", "piece", "wave"]
        num_batches = probes.count() // WAVE_PROBES + 1
        key_exprs = [
            "explode(sequence(0L, pieces - 1)) AS piece",
            f"pmod(xxhash64(symbol), {num_batches}) AS wave",
        ]
        keyed_probes = self.visits(probes, max_cells).selectExpr(
            *_PATTERN_COLUMNS, "turn", "cell", *key_exprs
        )
        keyed_patterns = self.filed.withColumn(
            "wave", F.expr(f"explode(sequence(0L, {num_batches - 1}))")
        )
        cogrouped = keyed_probes.groupBy(*group_keys).cogroup(
            keyed_patterns.groupBy(*group_keys)
        )
        return materialize(
            cogrouped.applyInArrow(
                partial(_find_nearest_patterns, count), _MATCH_SCHEMA
            ),
            "matches",
        )

    def trial(self, probes: DataFrame, count: int) -> DataFrame:
        """Search all cells for a calibration sample of up to ``CALIBRATION_PROBES`` probes."""
        return self.search(
            probes.orderBy(F.xxhash64("symbol")).limit(CALIBRATION_PROBES), count
        )

    def nearest(
        self,
        probes: DataFrame,
        count: int,
        max_distance_ratio: float,
        target_recall: float,
    ) -> DataFrame:
        """Return each probe's matches ranked by ``place``: exact for the calibration sample, approximate for the rest.

        Probes with too few matches in their nearest cells fall back to an exhaustive search, so each gets
        ``count`` matches whenever that many exist.
        """
        matches = self.trial(probes, count)
        if probes.count() > CALIBRATION_PROBES:
            remaining_probes = probes.join(
                matches.select("symbol").distinct(), "symbol", "left_anti"
            )
            approx_matches = self.search(
                remaining_probes,
                count,
                estimate_cells_to_search(
                    matches, count, max_distance_ratio, target_recall
                ),
            )
            completed_symbols = (
                approx_matches.groupBy("symbol").count().filter(F.col("count") >= count)
            )
            matches = matches.union(
                approx_matches.join(completed_symbols, "symbol", "left_semi")
            )
            if not (
                fallback_probes := remaining_probes.join(
                    completed_symbols, "symbol", "left_anti"
                )
            ).isEmpty():
                matches = matches.union(self.search(fallback_probes, count))
        return _select_top_matches(matches, count)


def estimate_cells_to_search(
    calibration_matches: DataFrame,
    count: int,
    max_distance_ratio: float,
    target_recall: float,
) -> int:
    """Estimate how many cells a probe must search to reach ``target_recall`` on the calibration sample.

    A match counts if its distance is at most ``max_distance_ratio`` times that of the true neighbour at its rank.
    """
    bounds = _select_top_matches(calibration_matches, count).select(
        "symbol", "place", (max_distance_ratio * F.col("distance")).alias("bound")
    )
    running_count = F.row_number().over(
        Window.partitionBy("symbol", "place").orderBy("turn")
    )
    within_bound = (
        calibration_matches.join(F.broadcast(bounds), "symbol")
        .filter("distance <= bound")
        .withColumn("found", running_count)
    )
    cell_ranks = (
        within_bound.filter(f"found <= {count}")
        .filter("found = place")
        .select("turn")
        .collect()
    )
    return 1 + int(np.quantile(cell_ranks or [0], target_recall, method="higher"))


def find_similar_histories(
    candles: DataFrame,
    count: int = 5,
    max_distance_ratio: float = 1.0,
    target_recall: float = 0.95,
    chunk_size: int = PATTERNS_PER_CHUNK,
) -> DataFrame:
    """For each symbol's latest pattern, find the ``count`` most similar earlier patterns of other symbols.

    For about a ``target_recall`` fraction of the rows, the distance is at most ``max_distance_ratio`` times that of
    the true neighbour at the same rank. With a ratio of 1, that fraction is a lower bound on recall.
    """
    patterns = materialize(extract_gain_patterns(candles), "patterns")
    index = PatternIndex.build(patterns, chunk_size)
    probes = materialize(get_latest_rows(patterns, 1), "probes")
    return index.nearest(probes, count, max_distance_ratio, target_recall).selectExpr(
        "symbol",
        "place",
        "start_time",
        "match_symbol",
        "match_start",
        f"distance / {TICKS_PER_UNIT} AS distance",
    )
