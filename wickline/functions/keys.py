"""Text keys such as ``AAA;2024-01-01 13:00:00 UTC``, by which readers and receivers name a candle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import parse_utc_millis, format_utc

_KEY_PATTERN = r"\A[^;]++;[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] UTC\z"


def candle_key(start_time: str = "start_time") -> Column:
    """Build a key from ``symbol`` and a timestamp (24-hour clock, second precision); null outside 1970 to 9999."""
    return F.expr(f"concat(symbol, ';', {format_utc(start_time)}, ' UTC')")


def with_key_parts(df: DataFrame, key: str = "candle_key") -> DataFrame:
    """Add ``symbol`` and ``start_time`` parsed from the key; both are null for a malformed key or invalid date."""
    millis_expr = parse_utc_millis(f"substring_index({key}, ';', -1)")
    # ``explode`` blocks predicate pushdown, which would repeat the parsing in every filter on the parsed columns.
    parsed_df = df.withColumn(
        "_millis",
        F.expr(
            f"explode(array(if({key} RLIKE r'{_KEY_PATTERN}', {millis_expr}, NULL)))"
        ),
    )
    return parsed_df.selectExpr(
        *df.columns,
        f"if(_millis >= 0, substring_index({key}, ';', 1), NULL) AS symbol",
        "if(_millis >= 0, _millis, NULL) AS start_time",
    )
