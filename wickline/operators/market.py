"""Cross-symbol analytics: screening snapshots, market breadth, top movers and betas against a lead symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.measures import (
    ROUNDED_RSI_SQL,
    gain,
    gain_ticks,
    is_signal,
    macd_side,
    rsi_zone,
)
from wickline.functions.times import DAY, floor_to_period
from wickline.operators.blocks import Blocks
from wickline.operators.candles import latest_value_aggregates
from wickline.operators.resample import resample
from wickline.schemas import CANDLE_KEY, SERIES_KEY
from wickline.storage.scratch import materialize

TIME_KEY = ["kline_level", "start_time"]


def snapshot(indicators: DataFrame) -> DataFrame:
    """Return each series' latest signal, its lag behind the level's latest candle, and its RSI rank in that level."""
    latest_per_series = (
        indicators.withColumn("signal_time", F.when(is_signal(), F.col("start_time")))
        .groupBy(*SERIES_KEY)
        .agg(
            *latest_value_aggregates(
                ["start_time", "n", "close", "rsi", "macd"], "signal_time"
            ),
            F.max("n").alias("length"),
            F.max("start_time").alias("series_end"),
        )
        .withColumn(
            "standing",
            F.expr(
                f"struct(rsi IS NULL AS is_blank, -{ROUNDED_RSI_SQL} AS score, symbol)"
            ),
        )
    )
    latest_per_series = materialize(latest_per_series, "snapshot")
    level_ends = latest_per_series.groupBy("kline_level").agg(
        F.max("series_end").alias("level_end")
    )

    # Most series share one level, so rank in blocks to avoid skew. Tied rows inherit the preceding row's rank.
    signals = latest_per_series.filter("start_time IS NOT NULL")
    blocks = Blocks.plan(signals, ["kline_level"], "standing")
    numbered = blocks.spread(
        signals.withColumn("candles_since", F.expr("length - n")).drop("n"), before=1
    )
    is_tied = F.col("standing.score") == F.lag("standing.score").over(blocks.window)
    numbered = numbered.withColumn(
        "place", F.when(is_tied, None).otherwise(F.col("n"))
    ).filter("owned")
    ranked = blocks.running(numbered, maxima={"rank": F.col("place")}, inclusive=True)
    return blocks.join(ranked, level_ends).selectExpr(
        *CANDLE_KEY,
        "double(close) AS close",
        "rsi",
        "macd",
        "candles_since",
        "try_subtract(level_end, start_time) AS behind_ms",
        "if(rsi IS NULL, NULL, rank) AS rsi_rank",
    )


def breadth(indicators: DataFrame) -> DataFrame:
    """Compute market breadth per level and start time: signal counts, median RSI and the advance-decline line."""
    label_columns = {"side": macd_side(), "zone": rsi_zone()}
    signals = (
        indicators.filter(is_signal())
        .withColumns(label_columns)
        .select(*CANDLE_KEY, "ticks", "rsi", *label_columns)
    )
    signals = materialize(signals, "breadth")
    counts = signals.groupBy(*TIME_KEY).agg(
        F.count("*").alias("symbols"),
        F.expr("count_if(ticks > 0) AS advancing"),
        F.expr("count_if(ticks < 0) AS declining"),
        F.expr("count_if(side = 'up') AS macd_up"),
        F.expr("count_if(zone = 'overbought') AS overbought"),
        F.expr("count_if(zone = 'oversold') AS oversold"),
    )
    blocks = Blocks.plan(counts, ["kline_level"], "start_time")
    net_advances = {"advance_line": F.expr("advancing - declining")}
    advance_lines = blocks.running(
        blocks.assign(counts), totals=net_advances, inclusive=True
    )
    medians = exact_median(signals, TIME_KEY, "rsi", "symbol").withColumnRenamed(
        "median", "median_rsi"
    )
    return advance_lines.join(medians, TIME_KEY, "left").select(
        *counts.columns, "median_rsi", "advance_line"
    )


def exact_median(
    df: DataFrame, keys: list[str], value_column: str, tiebreak_column: str
) -> DataFrame:
    """Compute the exact ``median`` of non-null values per group, by row number if a group is too large for one task."""
    non_null_df = df.filter(F.isnotnull(value_column)).select(
        *keys, value_column, F.struct(value_column, tiebreak_column).alias("_rank")
    )
    blocks = Blocks.plan(non_null_df, keys, "_rank")
    if blocks.cuts is None:
        return non_null_df.groupBy(*keys).agg(F.median(value_column).alias("median"))
    numbered_with_counts = blocks.join(
        blocks.spread(non_null_df).filter("owned"), non_null_df.groupBy(*keys).count()
    )
    return (
        numbered_with_counts.filter("2 * n BETWEEN count AND count + 2")
        .groupBy(*keys)
        .agg(F.avg(value_column).alias("median"))
    )


def top_movers(candles: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` gainers and losers of each hour from one-minute candles."""
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        F.desc("strength"), "symbol"
    )
    return (
        resample(candles, ["1h"])
        .withColumns({"hour_start": F.col("start_time"), "gain": gain()})
        .filter("gain != 0")
        .withColumns(
            {
                "side": F.expr("if(gain > 0, 'gainer', 'loser')"),
                "strength": F.abs("gain"),
            }
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("hour_start", "side", "place", "symbol", "gain", "quote_volume")
    )


def compute_lead_betas(
    candles: DataFrame, lead_symbol: str, min_pairs: int = 20
) -> DataFrame:
    """Compute the beta and correlation of closed-candle gains against ``lead_symbol``, per series and UTC day."""
    is_lead = F.col("symbol") == lead_symbol
    blocks = Blocks.plan(candles.filter(~is_lead), TIME_KEY, "symbol")
    gains = candles.filter("closed").select(*CANDLE_KEY, gain_ticks().alias("own"))
    lead_gains = gains.filter(is_lead).select(*TIME_KEY, F.col("own").alias("leading"))
    return (
        blocks.join(gains.filter(~is_lead), lead_gains)
        .groupBy(
            *SERIES_KEY, floor_to_period(F.col("start_time"), DAY).alias("day_start")
        )
        .agg(
            F.count("*").alias("pairs"),
            F.covar_pop("own", "leading").alias("shared"),
            F.when(F.min("leading") < F.max("leading"), F.var_pop("leading")).alias(
                "lead_variance"
            ),
            F.when(F.min("own") < F.max("own"), F.var_pop("own")).alias("own_variance"),
        )
        .filter(F.col("pairs") >= min_pairs)
        .selectExpr(
            *SERIES_KEY,
            "day_start",
            "pairs",
            "try_divide(shared, lead_variance) AS beta",
            "try_divide(shared, sqrt(lead_variance * own_variance)) AS correlation",
        )
    )
