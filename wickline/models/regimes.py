"""Market regime detection with a single Gaussian hidden Markov model (HMM), fitted by Baum-Welch.

Features are normalized against each series' own baseline, so all series share the same three hidden states.
Each series is split into short sequences that are processed in parallel. Adjacent sequences overlap, so
candles at a sequence boundary still have context on both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.measures import RSI_PERIOD, TICKS_PER_UNIT, gain_ticks
from wickline.models.arrays import sum_over_batches
from wickline.operators.frames import drop_overlap_rows, plan_series_blocks
from wickline.operators.indicators import (
    INDICATOR_INPUTS,
    with_indicators,
    with_prior_state,
)
from wickline.schemas import KEY_SCHEMA, SERIES_KEY
from wickline.storage.scratch import materialize

REGIMES = ["calm", "trending", "turbulent"]

# ``move`` and ``turnover`` are log-scaled absolute gain and volume; the ``usual_`` columns are their series means.
# ``pace`` is the mean absolute gain over a trailing window of candles, in ticks.
FEATURES = {
    "move": "move - usual_move",
    "recent_move": "log1p(pace) - usual_move",
    "turnover": "turnover - usual_turnover",
    "rsi_lean": "abs(rsi / 50 - 1)",
    "macd_lean": f"log1p(try_divide(abs(macd_line) * {TICKS_PER_UNIT}, abs(ema26) * (1 + pace)))",
}

# Clip features to this magnitude so that a zero price or a constant series gives an extreme but finite value.
_FEATURE_LIMIT = 3

SEQUENCE_CANDLES = 256
CONTEXT_CANDLES = 16
_SEQUENCES_PER_CHUNK = 512

# The variance floor prevents a state from collapsing onto flat periods, where features are nearly constant.
_MIN_VARIANCE = 0.01


def build_feature_sequences(candles: DataFrame) -> DataFrame:
    """Return one row per sequence, with each candle's features in ``steps``. Missing features are null."""
    blocks = plan_series_blocks(candles)
    log_columns = {
        "move": F.log1p(F.abs(gain_ticks())),
        "turnover": F.expr("ln(double(volume))"),
    }
    inputs = candles.withColumns(log_columns).select(*INDICATOR_INPUTS, *log_columns)
    series_means = inputs.groupBy(*SERIES_KEY).agg(
        F.expr("avg(nullif(move, 0)) AS usual_move"),
        F.expr("avg(turnover) AS usual_turnover"),
    )
    indicators = with_indicators(
        drop_overlap_rows(with_prior_state(inputs, blocks=blocks)), gate=False
    )

    def sequence_id_expr(offset: int) -> str:
        return f"greatest(n - 1 + {offset}, 0) div {SEQUENCE_CANDLES}"

    sequence_range_expr = f"sequence({sequence_id_expr(-CONTEXT_CANDLES)}, {sequence_id_expr(CONTEXT_CANDLES)})"
    feature_exprs = ", ".join(
        f"{formula} AS {name}" for name, formula in FEATURES.items()
    )
    step_expr = f"struct(start_time, sequence = {sequence_id_expr(0)} AS counted, {feature_exprs})"
    sequences = (
        blocks.join(indicators, series_means)
        .fillna(float(_FEATURE_LIMIT), "usual_move")
        .withColumn(
            "pace",
            F.expr(f"try_divide(prior_rise + prior_fall, least(n, {RSI_PERIOD}) - 1)"),
        )
        .withColumn("sequence", F.expr(f"explode({sequence_range_expr})"))
        .groupBy(*SERIES_KEY, "sequence")
        .agg(F.expr(f"sort_array(collect_list({step_expr})) AS steps"))
    )
    return materialize(sequences, "sequences")


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _SEQUENCES_PER_CHUNK)
        for offset in range(0, len(batch), _SEQUENCES_PER_CHUNK)
    )


def _unpack_steps(steps: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded start times, ``counted`` mask and features (NaN if missing), indexed by step and sequence."""
    lengths = steps.value_lengths().to_numpy()
    valid_mask = np.arange(lengths.max()) < lengths[:, None]

    def pad(field: pa.Array, fill_value: object) -> np.ndarray:
        values = np.full(valid_mask.shape, fill_value)
        values[valid_mask] = field.to_numpy(zero_copy_only=False)
        return values.T

    times, counted, *features = steps.flatten().flatten()
    stacked = np.stack([pad(feature, np.nan) for feature in features], axis=-1)
    return (
        pad(times, 0),
        pad(counted, False),
        np.clip(stacked, -_FEATURE_LIMIT, _FEATURE_LIMIT),
    )


@dataclass(frozen=True)
class RegimeModel:
    """Gaussian HMM with transition probabilities, feature means and variances for each state in ``REGIMES``."""

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def initial(cls) -> "RegimeModel":
        """Return rough initial parameters for the three states, to be refined by ``fit``."""
        means = np.array(
            [
                [-0.3, 0.0, -0.2, 0.2, 0.3],
                [0.0, 0.3, 0.0, 0.5, 0.8],
                [0.6, 0.9, 0.4, 0.2, 0.3],
            ]
        )
        return cls(
            0.94 * np.eye(len(REGIMES)) + 0.02,
            means,
            np.tile([1.0, 0.15, 0.8, 0.04, 0.08], (len(REGIMES), 1)),
        )

    @classmethod
    def fit(cls, sequences: DataFrame, tolerance: float = 0.01) -> "RegimeModel":
        """Run Baum-Welch until the log-likelihood per candle improves by less than ``tolerance`` (must be > 0)."""
        model = cls.initial()
        prev_mean_log_likelihood = -np.inf
        n_states = len(REGIMES)
        n_means = len(REGIMES) * len(FEATURES)
        # The variance floor bounds the likelihood, so the loop terminates.
        while True:
            totals = sum_over_batches(
                sequences.select("steps"),
                model._statistics,
                2 + n_states**2 + 3 * n_means,
            )
            (log_likelihood, n_candles), transition_counts, moments = np.split(
                totals, [2, 2 + n_states**2]
            )
            model = model._updated(
                transition_counts.reshape(n_states, n_states),
                *moments.reshape(3, n_states, -1),
            )
            if (
                n_candles == 0
                or log_likelihood / n_candles - prev_mean_log_likelihood < tolerance
            ):
                return model._in_regime_order()
            prev_mean_log_likelihood = log_likelihood / n_candles

    def label(self, sequences: DataFrame) -> DataFrame:
        """Return one row per candle with its most likely ``regime`` and that regime's posterior ``probability``."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
                times, counted, features = _unpack_steps(chunk["steps"])
                posteriors, sequence_indices = (
                    self._smooth(features, counted)[0][counted],
                    np.nonzero(counted)[1],
                )
                labels = {
                    "start_time": times[counted],
                    "regime": pa.array(REGIMES).take(posteriors.argmax(axis=1)),
                    "probability": posteriors.max(axis=1),
                }
                yield pa.record_batch(
                    {name: chunk[name].take(sequence_indices) for name in SERIES_KEY}
                    | labels
                )

        return sequences.mapInArrow(
            decode, f"{KEY_SCHEMA}, regime string, probability double"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row of parameters per regime, with means and variances in ``FEATURES`` order."""
        params = {name: values.tolist() for name, values in vars(self).items()}
        return spark.createDataFrame(pa.table({"regime": REGIMES, **params}))

    def _smooth(
        self, features: np.ndarray, counted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward and return the state posteriors, expected transition counts and log-likelihood."""
        observed = ~np.isnan(features)
        values = np.nan_to_num(features)
        precision = 1 / self.variances
        constant = np.log(2 * np.pi * self.variances) + self.means**2 * precision
        log_emissions = (
            values @ (self.means * precision).T
            - (values**2 @ precision.T + observed @ constant.T) / 2
        )
        log_max = log_emissions.max(axis=-1, keepdims=True)
        emissions = np.exp(log_emissions - log_max)

        forward = np.empty_like(emissions)
        scale = np.empty_like(log_max)
        prior = np.full(len(REGIMES), 1 / len(REGIMES))
        for step in range(len(emissions)):
            joint = prior * emissions[step]
            scale[step] = joint.sum(axis=-1, keepdims=True)
            forward[step] = joint / scale[step]
            prior = forward[step] @ self.transitions
        emissions /= scale
        backward = np.ones_like(emissions)
        for step in range(len(emissions) - 1, 0, -1):
            backward[step - 1] = (emissions[step] * backward[step]) @ self.transitions.T

        transition_counts = self.transitions * (
            forward[:-1][counted[1:]].T @ (emissions * backward)[1:][counted[1:]]
        )
        return (
            np.minimum(forward * backward, 1),
            transition_counts,
            float((np.log(scale) + log_max)[counted].sum()),
        )

    def _statistics(self, batch: pa.RecordBatch) -> np.ndarray:
        stats = []
        for chunk in _split_batch(batch):
            _, counted, features = _unpack_steps(chunk["steps"])
            posteriors, transition_counts, log_likelihood = self._smooth(
                features, counted
            )
            values = np.nan_to_num(features[counted])
            moments = [
                posteriors[counted].T @ term
                for term in (~np.isnan(features[counted]), values, values**2)
            ]
            stats.append(
                np.concatenate(
                    [
                        [log_likelihood, counted.sum()],
                        transition_counts.ravel(),
                        np.ravel(moments),
                    ]
                )
            )
        return np.sum(stats, axis=0)

    def _updated(
        self,
        counts: np.ndarray,
        weights: np.ndarray,
        sums: np.ndarray,
        sq_sums: np.ndarray,
    ) -> "RegimeModel":
        # Treat the current model as one pseudo-observation, so a state with no candles keeps its parameters.
        counts = counts + self.transitions + 1e-6
        means = (sums + self.means) / (weights + 1)
        variances = (sq_sums + self.variances + self.means**2) / (
            weights + 1
        ) - means**2
        return RegimeModel(
            counts / counts.sum(axis=1, keepdims=True),
            means,
            np.maximum(variances, _MIN_VARIANCE),
        )

    def _in_regime_order(self) -> "RegimeModel":
        """Reorder the states to match ``REGIMES``.

        The most volatile state is turbulent. Of the other two, the one with the larger RSI deviation is trending.
        """
        feature_means = dict(zip(FEATURES, self.means.T))
        *other_states, turbulent = np.argsort(
            feature_means["move"] + feature_means["recent_move"]
        )
        order = [
            *sorted(other_states, key=lambda state: feature_means["rsi_lean"][state]),
            turbulent,
        ]
        return RegimeModel(
            self.transitions[np.ix_(order, order)],
            self.means[order],
            self.variances[order],
        )
