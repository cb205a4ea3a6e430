"""Per-series anomaly scores based on each candle's gain, price range and quote volume."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.measures import gain
from wickline.operators.frames import plan_series_blocks
from wickline.schemas import CANDLE_KEY, SERIES_KEY

# The 99.9th percentile of the score for a three-dimensional normal distribution (chi-squared, 3 degrees of freedom).
ANOMALY_THRESHOLD = 16.27

# Below this determinant the features are nearly collinear, so the distance is not meaningful.
MIN_DETERMINANT = 1e-6


def compute_anomaly_scores(candles: DataFrame, min_candles: int = 30) -> DataFrame:
    """Score each valid, closed candle by its squared Mahalanobis distance from the series mean."""
    features = {
        "g": gain(),
        "r": F.expr("double(high - low) / double(close)"),
        "t": F.expr("log1p(double(quote_volume))"),
    }
    valid_candles = candles.filter(
        "closed AND close > 0 AND high IS NOT NULL AND low IS NOT NULL AND quote_volume >= 0"
    )
    feature_rows = valid_candles.withColumns(features).select(*CANDLE_KEY, *features)

    feature_pairs = list(combinations(features, 2))
    moment_exprs = [f"avg({x}) AS mean_{x}" for x in features]
    moment_exprs += [
        f"if(min({x}) < max({x}), stddev_pop({x}), NULL) AS spread_{x}"
        for x in features
    ]
    moment_exprs += [f"covar_pop({x}, {y}) AS {x}{y}" for x, y in feature_pairs]
    series_stats = (
        feature_rows.groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("candles"), *map(F.expr, moment_exprs))
        .filter(F.col("candles") >= min_candles)
        .withColumns(
            {
                f"{x}{y}": F.expr(f"try_divide({x}{y}, spread_{x} * spread_{y})")
                for x, y in feature_pairs
            }
        )
        .withColumn(
            "determinant", F.expr("1 + 2 * gr * gt * rt - gr * gr - gt * gt - rt * rt")
        )
    )

    # Quadratic form of the standardized features with the adjugate of their correlation matrix.
    quadratic_form = """
        g * g * (1 - rt * rt) + r * r * (1 - gt * gt) + t * t * (1 - gr * gr)
        + 2 * (g * r * (gt * rt - gr) + g * t * (gr * rt - gt) + r * t * (gr * gt - rt))
    """
    return (
        plan_series_blocks(candles)
        .join(feature_rows, series_stats)
        .withColumns(
            {x: F.expr(f"try_divide({x} - mean_{x}, spread_{x})") for x in features}
        )
        .withColumn(
            "score",
            F.expr(
                f"if(determinant >= {MIN_DETERMINANT}, ({quadratic_form}) / determinant, NULL)"
            ),
        )
        .select(
            *CANDLE_KEY, "score", (F.col("score") > ANOMALY_THRESHOLD).alias("unusual")
        )
    )
