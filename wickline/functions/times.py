"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_UNIT_MS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_LEVEL_PATTERN = r"\A[1-9][0-9]{0,2}[smhd]\z"


def interval_ms(level_col: str = "kline_level") -> Column:
    """Parse a candle interval such as ``5m`` into milliseconds. Unrecognized formats default to one minute."""
    unit_cases = " ".join(
        f"WHEN '{suffix}' THEN {unit_ms}" for suffix, unit_ms in _UNIT_MS.items()
    )
    parsed_ms = f"try_cast(left({level_col}, length({level_col}) - 1) AS bigint) * CASE right({level_col}, 1) {unit_cases} END"
    return F.expr(f"if({level_col} RLIKE r'{_LEVEL_PATTERN}', {parsed_ms}, {MINUTE})")


def floor_to_period(millis: Column, period_ms: Column | int) -> Column:
    """Round a time down to the start of its epoch-aligned period of ``period_ms``."""
    return millis - F.pmod(millis, F.lit(period_ms))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        (floor_to_period(F.unix_millis(timestamp), DAY) / DAY).cast("int")
    )


def clamp_to_calendar(millis: str) -> str:
    """Return SQL that clamps a time to the years 1970 to 9999. Null maps to the epoch."""
    return f"least(greatest({millis}, 0), {MAX_EPOCH_MS})"


def to_partition_date(millis: str) -> Column:
    """Return the UTC partition date for a time."""
    return F.expr(f"date_from_unix_date(int({clamp_to_calendar(millis)} div {DAY}))")


def format_utc(millis: str) -> str:
    """Return SQL that formats a time as ``yyyy-MM-dd HH:mm:ss`` in UTC; null outside the years 1970 to 9999."""
    timestamp = f"timestampadd(SECOND, ({millis}) div {SECOND}, {_EPOCH_SQL})"
    return f"if({millis} BETWEEN 0 AND {MAX_EPOCH_MS}, string({timestamp}), NULL)"


def parse_utc_millis(text: str) -> str:
    """Return SQL that parses a leading UTC ``yyyy-MM-dd HH:mm:ss`` to epoch milliseconds; null for an invalid date."""
    # Casting to a timestamp would use the session time zone, where the time may not exist (e.g. a DST gap).
    unit_ms_by_position = {12: HOUR, 15: MINUTE, 18: SECOND}
    time_terms = [
        f"try_cast(substr({text}, {pos}, 2) AS int) * {unit_ms}"
        for pos, unit_ms in unit_ms_by_position.items()
    ]
    return " + ".join(
        [f"unix_date(try_cast(left({text}, 10) AS date)) * {DAY}L", *time_terms]
    )
