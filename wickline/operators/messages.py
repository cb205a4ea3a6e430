"""Decoding and validation of raw kline messages.

Example of a valid message (extra fields, field order and whitespace are ignored)::

    {"e":"kline","s":"AAA","k":{"t":1704067200000,"T":1704067259999,"i":"1m",
     "o":"100.0","c":"107.0","h":"108.0","l":"99.0","v":"10.0","x":true,"q":"1070.0"}}
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.formats import PRICE_PATTERN, VOLUME_PATTERN
from wickline.functions.json_values import (
    extract_string,
    json_type,
    object_fields,
    parse_with_sentinel,
    extract_strict_object,
    extract_typed_scalar,
)
from wickline.functions.times import MAX_EPOCH_MS
from wickline.schemas import CANDLE_KEY, CANDLE_VALUE_COLUMNS, PRICE_TYPE, VOLUME_TYPE

REJECT_REASONS = ["bad_json", "not_kline", "bad_field"]
REJECT_SCHEMA = "seq bigint, topic string, value string, reject_reason string"


class KlineField(NamedTuple):
    """Mapping from a kline JSON field to its output column and SQL type."""

    name: str
    column: str
    sql_type: str


# Candle fields of the nested object ``k``, in the order producers usually serialize them.
CANDLE_FIELDS = [
    KlineField("t", "start_time", "bigint"),
    KlineField("T", "end_time", "bigint"),
    KlineField("i", "kline_level", "string"),
    KlineField("o", "open", PRICE_TYPE),
    KlineField("c", "close", PRICE_TYPE),
    KlineField("h", "high", PRICE_TYPE),
    KlineField("l", "low", PRICE_TYPE),
    KlineField("v", "volume", VOLUME_TYPE),
    KlineField("x", "closed", "boolean"),
    KlineField("q", "quote_volume", VOLUME_TYPE),
]
_SYMBOL_FIELD = KlineField("s", "symbol", "string")
_FIELDS = [_SYMBOL_FIELD, *CANDLE_FIELDS]

# SQL type -> (expected variant type of the JSON value, validation predicate on its text).
_WIRE_TYPES = {
    "string": ("STRING", "!= ''"),
    "bigint": ("BIGINT", f"::bigint BETWEEN 0 AND {MAX_EPOCH_MS}"),
    "boolean": ("BOOLEAN", "IS NOT NULL"),
    PRICE_TYPE: ("STRING", rf"RLIKE r'\A{PRICE_PATTERN}\z'"),
    VOLUME_TYPE: ("STRING", rf"RLIKE r'\A{VOLUME_PATTERN}\z'"),
}

# Matching values need no further validation: no escapes, and timestamps too short to exceed the year 9999.
_SHORT_INTEGER_PATTERN = "0|[1-9][0-9]{0,13}+"
_FAST_PATH_VALUE_PATTERNS = {
    "string": r'"([^"\\\x00-\x1f]++)"',
    "bigint": f"({_SHORT_INTEGER_PATTERN})",
    "boolean": "(true|false)",
    PRICE_TYPE: f'"({PRICE_PATTERN})"',
    VOLUME_TYPE: f'"({VOLUME_PATTERN})"',
}


def _build_fast_path_pattern() -> str:
    """Build a regex matching valid messages in the common compact layout, with one capture group per field.

    Nearly all traffic has this layout, and a single regex match is much cheaper than parsing the JSON.
    """
    known_keys = "".join(field.name for field in CANDLE_FIELDS)
    candle_pattern = ",".join(
        f'"{field.name}":{_FAST_PATH_VALUE_PATTERNS[field.sql_type]}'
        for field in CANDLE_FIELDS
    )
    extras_pattern = rf'(?:,"[A-Za-z&&[^{known_keys}]]":(?:{_SHORT_INTEGER_PATTERN}|"[-.0-9]*+")){{0,16}}'
    header_pattern = f'"e":"kline",(?:"E":(?:{_SHORT_INTEGER_PATTERN}),)?"s":{_FAST_PATH_VALUE_PATTERNS["string"]}'
    return rf'\A\{{{header_pattern},"k":\{{{candle_pattern}{extras_pattern}\}}\}}\z'


def _fast_path_fields_expr() -> str:
    """Build SQL that extracts the fields as strings by regex, or empty strings if the fast path does not match."""
    pattern = rf"{_build_fast_path_pattern()}|\A(?s).*"
    replacement = '"'.join(f"${group}" for group in range(1, len(_FIELDS) + 1))
    return f"""split(regexp_replace(value, r'{pattern}', '{replacement}'), '"')"""


def _parsed_fields_expr() -> str:
    """Build SQL that extracts a parsed message's fields as strings, with null for missing or mistyped fields."""

    def extract_field(map_column: str, json_path: str, field: KlineField) -> str:
        variant = f"{map_column}['{field.name}']"
        if field.sql_type == "string":
            return extract_string(variant, "value", f"{json_path}.{field.name}")
        return extract_typed_scalar(variant, _WIRE_TYPES[field.sql_type][0])

    exprs = [
        extract_field("_message", "$", _SYMBOL_FIELD),
        *[extract_field("_candle", "$.k", field) for field in CANDLE_FIELDS],
    ]
    return f"array({', '.join(exprs)})"


def _reject_reason_expr() -> str:
    """Build SQL that returns the first applicable reject reason, or null for a valid message."""
    checks = [
        f"_texts[{index}] {_WIRE_TYPES[field.sql_type][1]}"
        for index, field in enumerate(_FIELDS)
    ]
    # The parser normalizes -0 to 0. To detect it, replace every -0 with -1 and check that the value is still 0.
    reparsed_json = "try_parse_json(replace(value, '-0', '-1'))"
    checks += [
        f"(_texts[{index}] != '0' OR try_variant_get({reparsed_json}, '$.k.{field.name}', 'bigint') = 0)"
        for index, field in enumerate(_FIELDS)
        if field.sql_type == "bigint"
    ]
    return f"""CASE
        WHEN _usual[0] != '' THEN NULL
        WHEN _message IS NULL THEN 'bad_json'
        WHEN {extract_typed_scalar("_message['e']", "STRING")} IS DISTINCT FROM 'kline' THEN 'not_kline'
        WHEN ({" AND ".join(checks)}) IS NOT TRUE THEN 'bad_field'
    END"""


def decode(records: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the typed candle columns to a batch or streaming DataFrame of raw records.

    The reason is the first match among ``bad_json`` (not exactly one strict JSON object), ``not_kline``
    (another event type) and ``bad_field`` (a field is missing, mistyped or out of range). The candle columns are
    null for rejected records and non-null otherwise. Malformed input never fails the job.
    """
    typed_columns = [
        f"if(reject_reason IS NULL, try_cast(_texts[{index}] AS {field.sql_type}), NULL) AS {field.column}"
        for index, field in enumerate(_FIELDS)
    ]
    # ``inline`` blocks predicate pushdown, which would otherwise repeat the parse for each downstream filter.
    validation_expr = (
        f"inline(array(struct({_reject_reason_expr()} AS reject_reason, _texts)))"
    )
    return (
        records.selectExpr("*", f"{_fast_path_fields_expr()} AS _usual")
        .selectExpr(
            "*", f"if(_usual[0] = '', {parse_with_sentinel('value')}, NULL) AS _sealed"
        )
        .selectExpr("*", f"{extract_strict_object('_sealed', 'value')} AS _message")
        .selectExpr("*", object_fields("_message['k']") + " AS _candle")
        .selectExpr(
            "*", f"if(_usual[0] != '', _usual, {_parsed_fields_expr()}) AS _texts"
        )
        .selectExpr(*records.columns, validation_expr)
        .selectExpr(*records.columns, "reject_reason", *typed_columns)
    )


def select_accepted(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid messages as typed revisions, with any ``extra_columns``. Duplicates are retained."""
    return decoded.filter(F.col("reject_reason").isNull()).select(
        "seq", *CANDLE_KEY, *CANDLE_VALUE_COLUMNS, *extra_columns
    )


def select_rejected(decoded: DataFrame) -> DataFrame:
    """Return deduplicated rejected records with their raw value and reject reason."""
    rejected = decoded.filter(F.col("reject_reason").isNotNull())
    return rejected.select("seq", "topic", "value", "reject_reason").distinct()


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return rejected records with their reason. Fast-path messages are always valid, so they skip decoding."""
    slow_path_records = records.filter(
        f"(value RLIKE r'{_build_fast_path_pattern()}') IS NOT TRUE"
    )
    return decode(slow_path_records).filter("reject_reason IS NOT NULL")


def clear_valid_raw_text(decoded: DataFrame) -> DataFrame:
    """Null out the raw text of valid messages, which accounts for most of their size and is no longer needed."""
    return decoded.withColumn(
        "value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    )


def _filter_json_objects(records: DataFrame) -> DataFrame:
    """Keep records that are a single JSON object and add ``event_type`` (null unless ``e`` is a string)."""
    return (
        records.withColumn("_sealed", F.expr(parse_with_sentinel("value")))
        .withColumn(
            "_message",
            F.expr(f"explode(array({extract_strict_object('_sealed', 'value')}))"),
        )
        .filter("_message IS NOT NULL")
        .selectExpr(
            *records.columns,
            extract_string("_message['e']", "value", "$.e") + " AS event_type",
        )
    )


def extract_raw_fields(records: DataFrame) -> DataFrame:
    """Extract the kline fields of every JSON object as unvalidated strings, for debugging rejected records."""
    candle_columns = [f"k['{field.name}'] AS {field.column}" for field in CANDLE_FIELDS]
    return (
        _filter_json_objects(records.select("seq", "value").distinct())
        .selectExpr(
            "seq",
            "event_type",
            "inline(array(from_json(value, 's string, k map<string,string>')))",
        )
        .selectExpr("seq", "event_type", "s AS symbol", *candle_columns)
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count messages by event type, field and JSON type, for top-level fields and those nested in ``k``."""
    # Fast-path messages that differ only in their digits share a schema, so normalize digits and parse each once.
    template_expr = f"if(value RLIKE r'{_build_fast_path_pattern()}', regexp_replace(value, '[0-9][.0-9]*', '1'), value) AS value"
    stat_columns = ["messages", "first_seq", "last_seq"]
    aggregations = [
        agg_func(name).alias(name)
        for agg_func, name in zip((F.sum, F.min, F.max), stat_columns)
    ]
    templates = (
        records.selectExpr("seq", template_expr)
        .distinct()
        .selectExpr("value", "1L AS messages", "seq AS first_seq", "seq AS last_seq")
        .groupBy("value")
        .agg(*aggregations)
    )
    return (
        _filter_json_objects(templates)
        .fillna("", "event_type")
        .withColumn("fields", F.from_json("value", "map<string,variant>"))
        .withColumn("nested", F.from_json("value", "k map<string,variant>")["k"])
        .selectExpr(
            *stat_columns,
            "event_type",
            "explode(map('', fields, 'k', nested)) AS (parent, fields)",
        )
        .selectExpr(
            *stat_columns, "event_type", "parent", "explode(fields) AS (field, value)"
        )
        .groupBy(
            "event_type",
            "parent",
            "field",
            F.expr(json_type("value")).alias("json_type"),
        )
        .agg(*aggregations)
    )
