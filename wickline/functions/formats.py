"""Parse and format the numeric strings used by the feed and the wide-column store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for valid prices, volumes, epoch timestamps and indicators.
PRICE_PATTERN = r"-?[0-9]{1,10}(?:\.[0-9]{1,8})?"
VOLUME_PATTERN = r"-?[0-9]{1,20}(?:\.[0-9]{1,8})?"
TIME_PATTERN = r"[0-9]{1,15}"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Number formats for gains and indicators in the store.
GAIN_FORMAT = "0.0000000"
INDICATOR_FORMAT = "#.########"


def parse_strict(text: Column, pattern: str, sql_type: str) -> Column:
    """Cast strings that fully match ``pattern``; return null for anything else, including padded values."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(sql_type))


def format_plain(value: Column) -> Column:
    """Cast an integer, decimal or boolean to string, preserving decimal scale and avoiding scientific notation."""
    # A regular cast renders small decimals as 1E-8 when ANSI mode is off.
    return value.try_cast("string")


def format_gain(gain: Column) -> Column:
    """Format a gain with a leading digit and exactly seven decimal places."""
    return F.call_function("format_number", gain, F.lit(GAIN_FORMAT))


def format_indicator(value: Column) -> Column:
    """Format an indicator rounded half-even to eight decimal places, without trailing zeros."""
    return F.call_function("format_number", value, F.lit(INDICATOR_FORMAT))
