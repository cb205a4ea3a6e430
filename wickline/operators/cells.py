"""Convert to and from the wide-column store layout, where each value is a string cell under a row key and family."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import formats
from wickline.functions.formats import (
    format_gain,
    format_indicator,
    parse_strict,
    format_plain,
)
from wickline.functions.keys import candle_key
from wickline.functions.measures import gain
from wickline.functions.smoothing import DEFAULT_PERIODS, Periods
from wickline.operators.blocks import Blocks
from wickline.operators.frames import (
    HISTORY_MEASURES,
    HISTORY_SLOTS,
    collect_history,
    drop_overlap_rows,
)
from wickline.operators.indicators import with_indicators, with_prior_state
from wickline.schemas import (
    CANDLE_KEY,
    CANDLE_VALUE_COLUMNS,
    INDICATOR_COLUMNS,
    PRICE_COLUMNS,
    PRICE_TYPE,
    SERIES_KEY,
    VOLUME_COLUMNS,
    VOLUME_TYPE,
)

# The store's column families. Despite its name, the first holds candles of every level.
CANDLE_FAMILY = "kline_30m"
HISTORY_FAMILY = "history"
INDICATOR_FAMILY = "indexes"

# Maps each qualifier in the candle family to its DataFrame column.
CANDLE_QUALIFIERS = {
    "start_time": "start_time",
    "end_time": "end_time",
    "open": "open",
    "close": "close",
    "high": "high",
    "low": "low",
    "volume": "volume",
    "kline_level": "kline_level",
    "btc_volume": "quote_volume",
    "closed": "closed",
}

# For each column, the regex a cell value must match and the type it is cast to.
_CELL_TYPES = {
    "kline_level": ("(?s).+", "string"),
    "closed": ("true|false", "boolean"),
    **dict.fromkeys(["start_time", "end_time"], (formats.TIME_PATTERN, "bigint")),
    **dict.fromkeys(PRICE_COLUMNS, (formats.PRICE_PATTERN, PRICE_TYPE)),
    **dict.fromkeys(VOLUME_COLUMNS, (formats.VOLUME_PATTERN, VOLUME_TYPE)),
}

# A write missing any of these columns is not a valid candle.
_REQUIRED_COLUMNS = ["kline_level", "start_time", "end_time", "open", "close"]

# Each candle expands to up to 120 cells, so tasks are sized by candle count rather than shuffle bytes.
CANDLES_PER_TASK = 10_000
_CANDLES_PER_CHUNK = 512


def _filter_family(cells: DataFrame, family: str) -> DataFrame:
    return cells.filter(F.col("family") == family)


def merge_indicator_cells(cells: DataFrame) -> DataFrame:
    """Merge partial indicator writes into one row per row key, keeping the latest valid value of each column."""
    parsed_value = parse_strict(F.col("cell_value"), formats.NUMBER_PATTERN, "double")
    latest_aggs = [
        F.expr(f"max_by(number, if(qualifier = '{name}', put_seq, NULL)) AS {name}")
        for name in INDICATOR_COLUMNS
    ]
    return (
        _filter_family(cells, INDICATOR_FAMILY)
        .withColumn("number", parsed_value)
        .filter(F.col("qualifier").isin(INDICATOR_COLUMNS) & F.isnotnull("number"))
        .groupBy("row_key")
        .agg(
            *latest_aggs,
            F.count_distinct("put_seq").alias("puts"),
            F.max("put_seq").alias("last_put_seq"),
        )
    )


def parse_candle_writes(cells: DataFrame) -> DataFrame:
    """Pivot the candle family into one typed row per write; ``lacks`` lists missing or invalid required columns."""

    def pivot_qualifier(qualifier: str, column: str) -> Column:
        parsed_value = parse_strict(F.col("cell_value"), *_CELL_TYPES[column])
        return F.max(F.when(F.col("qualifier") == qualifier, parsed_value)).alias(
            column
        )

    missing_columns_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in _REQUIRED_COLUMNS
    )
    return (
        _filter_family(cells, CANDLE_FAMILY)
        .groupBy("row_key", "put_seq")
        .agg(
            *[
                pivot_qualifier(qualifier, column)
                for qualifier, column in CANDLE_QUALIFIERS.items()
            ]
        )
        .withColumn("symbol", F.substring_index("row_key", ";", 1))
        .withColumn(
            "lacks", F.expr(f"nullif(concat_ws(',', {missing_columns_sql}), '')")
        )
    )


def recover_candles(writes: DataFrame) -> DataFrame:
    """Return the latest complete write for each candle.

    Candles are identified by their start time cell, so those that collided on a 12-hour row key are all recovered.
    """
    latest_write = F.max_by(
        F.struct("put_seq", *CANDLE_VALUE_COLUMNS), F.struct("put_seq", "row_key")
    ).alias("last")
    return (
        writes.filter("lacks IS NULL")
        .groupBy(*CANDLE_KEY)
        .agg(latest_write)
        .select(*CANDLE_KEY, "last.*")
    )


def find_key_collisions(cells: DataFrame) -> DataFrame:
    """Find row keys where one candle overwrote another, and count the stale indicators under each key."""
    start_time = parse_strict(F.col("cell_value"), *_CELL_TYPES["start_time"])
    start_time_writes = (
        _filter_family(cells, CANDLE_FAMILY)
        .filter("qualifier = 'start_time'")
        .select("row_key", "put_seq", start_time.alias("start"))
        .dropna()
        .distinct()
    )
    blocks = Blocks.plan(start_time_writes, ["row_key"], "put_seq")
    # The current candle was first stored by the last write that changed the row's start time.
    overwrite_seq_sql = "if(start != replaced, put_seq, NULL)"
    collisions = (
        blocks.spread(start_time_writes, before=1)
        .withColumn("replaced", F.lag("start").over(blocks.window))
        .filter("owned")
        .groupBy("row_key")
        .agg(
            F.count_distinct("start").alias("candles"),
            F.expr(f"max_by(start, {overwrite_seq_sql}) AS surviving_start"),
            F.expr(f"max_by(replaced, {overwrite_seq_sql}) AS lost_start"),
            F.expr(f"max({overwrite_seq_sql}) AS overwritten_at"),
        )
        .filter("candles > 1")
    )
    latest_puts = (
        _filter_family(cells, INDICATOR_FAMILY)
        .groupBy("row_key", "qualifier")
        .agg(F.max("put_seq").alias("put"))
    )
    return (
        collisions.join(latest_puts, "row_key", "left")
        .groupBy(*collisions.columns)
        .agg(F.expr("count_if(put < overwritten_at) AS stale_indicators"))
    )


def _split_into_chunks(df: DataFrame, count: int) -> DataFrame:
    """Repartition ``count`` candles into small blocks by ``n``, adding the overlap rows needed for their histories."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(count / CANDLES_PER_TASK),
        min(parallelism, count // _CANDLES_PER_CHUNK),
        1,
    )
    owner_block, last_block = (
        f"(n - 1 + {offset}) div {_CANDLES_PER_CHUNK}"
        for offset in (0, HISTORY_SLOTS - 1)
    )
    return (
        df.withColumn(
            "block", F.expr(f"explode(sequence({owner_block}, {last_block}))")
        )
        .withColumn("owned", F.expr(f"block = {owner_block}"))
        .repartition(num_partitions, *SERIES_KEY, "block")
    )


def to_cells(candles: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Unpivot candles into cells of the store's candle, history and indicator families.

    ``cell_value`` holds each cell's string value; ``indicator`` also holds the unrounded value for indicator cells.
    Each task processes about ``CANDLES_PER_TASK`` candles, regardless of input size or series length.
    """

    def build_cell_sql(
        family: str, qualifier: str, value_sql: str, indicator_sql: str = "double(NULL)"
    ) -> str:
        return f"'{family}', '{qualifier}', {value_sql}, {indicator_sql}"

    # Format each number once, before it is copied into the histories of the next 25 candles.
    text_columns = {
        f"{column}_text": format_plain(F.col(column))
        for column in CANDLE_QUALIFIERS.values()
    }
    text_columns |= {
        f"{name}_text": format_indicator(F.col(name)) for name in INDICATOR_COLUMNS
    }
    text_columns |= {"gain_text": format_gain(gain()), "row_key": candle_key()}
    history_entry = F.struct(
        *[f"{column}_text" for column in HISTORY_MEASURES.values()]
    )

    cell_exprs = [
        build_cell_sql(CANDLE_FAMILY, qualifier, f"{column}_text")
        for qualifier, column in CANDLE_QUALIFIERS.items()
    ]
    cell_exprs += [
        build_cell_sql(INDICATOR_FAMILY, name, f"{name}_text", name)
        for name in INDICATOR_COLUMNS
    ]
    cell_exprs += [
        build_cell_sql(
            HISTORY_FAMILY,
            f"{measure}-{slot:02d}",
            f"get(history, {slot}).{column}_text",
        )
        for measure, column in HISTORY_MEASURES.items()
        for slot in range(HISTORY_SLOTS)
    ]
    unpivot_sql = f"stack({len(cell_exprs)}, {', '.join(sorted(cell_exprs))}) AS (family, qualifier, cell_value, indicator)"
    df = with_indicators(
        _split_into_chunks(
            drop_overlap_rows(with_prior_state(candles, periods)), candles.count()
        ),
        periods,
    )
    return (
        drop_overlap_rows(
            df.withColumns(text_columns).withColumn(
                "history", collect_history(history_entry)
            )
        )
        .selectExpr(*CANDLE_KEY, "row_key", unpivot_sql)
        .filter("cell_value IS NOT NULL")
    )


def formatted(indicators: DataFrame) -> DataFrame:
    """Format each candle's times, gain and indicators as strings using the store's number formats."""
    return indicators.select(
        *CANDLE_KEY,
        format_plain(F.col("start_time")).alias("start_text"),
        format_plain(F.col("end_time")).alias("end_text"),
        format_gain(gain()).alias("gain_text"),
        *[
            format_indicator(F.col(name)).alias(f"{name}_text")
            for name in INDICATOR_COLUMNS
        ],
    )
