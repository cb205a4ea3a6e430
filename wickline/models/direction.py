"""Logistic regression that predicts whether the next one-minute candle rises, for batch and streaming signals."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.measures import (
    RSI_PERIOD,
    TICKS_PER_UNIT,
    gain_ticks,
    is_signal,
)
from wickline.functions.times import MINUTE
from wickline.operators.blocks import Blocks
from wickline.operators.indicators import INDICATOR_INPUTS, compute_indicators
from wickline.schemas import CANDLE_KEY
from wickline.storage.outputs import publish, get_latest_run_path
from wickline.storage.scratch import materialize

LEVEL = "1m"

# Signal features. Scaling by the mean absolute gain (``usual``) lets one model fit symbols of any volatility.
# Every feature is bounded, so an outlier such as a zero price cannot distort the fit.
FEATURES = {
    "move": "tanh(try_divide(ticks, 3 * usual))",
    "move_sign": "signum(ticks)",
    "prior_move": "tanh(try_divide(prior_ticks, 3 * usual))",
    "rsi_tilt": "rsi / 50 - 1",
    "macd_tilt": f"tanh(try_divide(macd * {TICKS_PER_UNIT}, abs(ema26) * usual))",
}

_INTERCEPT = "intercept"
_WEIGHT_SCHEMA = "feature string, weight double"


def with_features(signals: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to rows with indicators and prior state. No feature looks ahead of the current row."""
    with_scale = signals.withColumn(
        "usual", F.expr(f"(prior_rise + prior_fall + abs(ticks)) / {RSI_PERIOD}")
    )
    return with_scale.withColumns(
        {name: F.expr(f"coalesce({formula}, 0)") for name, formula in FEATURES.items()}
    )


def build_labelled_examples(candles: DataFrame) -> DataFrame:
    """Return the features and ``rose`` label of each signal whose next minute closed with a nonzero gain."""
    minute_candles = candles.filter(F.col("kline_level") == LEVEL).select(
        *INDICATOR_INPUTS
    )
    labels = (
        minute_candles.withColumn("ticks", gain_ticks())
        .filter("closed AND ticks != 0")
        .selectExpr(
            "symbol",
            f"try_subtract(start_time, {MINUTE}) AS start_time",
            "ticks > 0 AS rose",
        )
    )
    signals = with_features(
        compute_indicators(minute_candles).filter(is_signal())
    ).select(*CANDLE_KEY, *FEATURES)
    return materialize(signals.join(labels, ["symbol", "start_time"]), "examples")


def split_by_time(
    df: DataFrame, train_percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets after the earliest start time that covers ``train_percent`` of the rows."""
    counts = df.groupBy("kline_level", "start_time").count()
    blocks = Blocks.plan(counts, ["kline_level"], "start_time")
    running_counts = blocks.running(
        blocks.assign(counts), totals={"covered": F.col("count")}, inclusive=True
    )
    cutoff = (
        running_counts.filter(100 * F.col("covered") >= train_percent * df.count())
        .agg(F.min("start_time"))
        .first()[0]
    )
    return df.filter(F.col("start_time") <= cutoff), df.filter(
        F.col("start_time") > cutoff
    )


@dataclass(frozen=True)
class DirectionModel:
    """A fitted logistic regression, stored as its feature weights and intercept."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, reg_param: float = 0.01) -> "DirectionModel":
        """Fit on labelled examples. If either class is missing, predict the smoothed positive rate instead."""
        num_examples, num_positives = train.selectExpr(
            "count(*)", "count_if(rose)"
        ).first()
        if num_positives in (0, num_examples):
            return cls(
                {
                    _INTERCEPT: math.log(
                        (num_positives + 1) / (num_examples - num_positives + 1)
                    )
                }
            )
        labelled = train.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.expr("double(rose) AS label"),
        )
        model = LogisticRegression(regParam=reg_param, tol=1e-4, family="binomial").fit(
            labelled
        )
        return cls(
            {
                _INTERCEPT: model.intercept,
                **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DirectionModel":
        """Load the latest model saved at ``path``."""
        run_path = get_latest_run_path(spark, path)
        if run_path is None:
            raise FileNotFoundError(f"no direction model is saved at {path}")
        return cls(dict(spark.read.schema(_WEIGHT_SCHEMA).parquet(run_path).collect()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights as a small table, replacing any previous model."""
        weights = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        publish(spark.createDataFrame(weights).coalesce(1), path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a rise to a batch or streaming DataFrame with feature columns."""
        terms = [
            f"{weight!r}D * {1 if name == _INTERCEPT else name}"
            for name, weight in sorted(self.weights.items())
        ]
        return df.withColumn(
            "probability", F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
        )
