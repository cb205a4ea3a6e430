"""Test message decoding and validation. All messages are synthetic, and most are deliberately malformed."""

import json
import re
from decimal import Decimal
from random import Random

from tests.builders import (
    START_MS,
    make_candle,
    compact,
    feed,
    make_df,
    make_kline_message,
)
from wickline.operators import messages

VALID_MESSAGE = compact(make_kline_message(make_candle(1, 100, 107)))


def mutate_message(old: str, new: str) -> str:
    assert old in VALID_MESSAGE
    return VALID_MESSAGE.replace(old, new, 1)


VALIDATION_CASES = [
    (VALID_MESSAGE, None),
    (f" \n{VALID_MESSAGE}\t", None),
    (json.dumps(json.loads(VALID_MESSAGE), indent=2, sort_keys=True), None),
    (mutate_message('"e"', '"\\u0065"'), None),
    (mutate_message('"AAA"', '" "'), None),
    (mutate_message('"x":true', '"x":false,"X":{"t":[-0,null]}'), None),
    (mutate_message(f'"t":{START_MS}', '"t":0,"z":-0'), None),
    (mutate_message(f'"t":{START_MS}', '"t":253402300799999'), None),
    (mutate_message('"10.00000000"', f'"-{"9" * 20}.{"9" * 8}"'), None),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    (VALID_MESSAGE[:-1], "bad_json"),
    (f"[{VALID_MESSAGE}]", "bad_json"),
    (f"{VALID_MESSAGE} x", "bad_json"),
    (f"{VALID_MESSAGE}{VALID_MESSAGE}", "bad_json"),
    (f"{VALID_MESSAGE},1]", "bad_json"),
    (f"\ufeff{VALID_MESSAGE}", "bad_json"),
    (compact(VALID_MESSAGE), "bad_json"),
    (VALID_MESSAGE.replace('"', "'"), "bad_json"),
    (mutate_message("}}", "},}"), "bad_json"),
    (mutate_message('"AAA"', '"A\tA"'), "bad_json"),
    (mutate_message(f'"t":{START_MS}', f'"t":0{START_MS}'), "bad_json"),
    (mutate_message('"x":true', '"x":true,"z":NaN'), "bad_json"),
    ("{}", "not_kline"),
    (mutate_message('"kline"', '"Kline"'), "not_kline"),
    (mutate_message('"kline"', '["kline"]'), "not_kline"),
    (mutate_message('"e"', '"E"'), "not_kline"),
    ('{"e":"kline","s":"AAA"}', "bad_field"),
    (
        compact(
            make_kline_message(make_candle(1))
            | {"k": compact(make_kline_message(make_candle(1))["k"])}
        ),
        "bad_field",
    ),
    (mutate_message('"AAA"', '""'), "bad_field"),
    (mutate_message('"AAA"', "7"), "bad_field"),
    (mutate_message("true", '"true"'), "bad_field"),
    *[
        (mutate_message(f'"t":{START_MS}', f'"t":{time}'), "bad_field")
        for time in ("-0", "-1", "1.0", "1e3", '"1"', "null")
    ],
    *[
        (mutate_message(f'"t":{START_MS}', f'"t":{time}'), "bad_field")
        for time in (253402300800000, 10**30)
    ],
    *[
        (mutate_message('"107.00000000"', price), "bad_field")
        for price in ("107", '"1."', '".5"', '"+1"', '"1\\n"', '"١"')
    ],
    *[
        (mutate_message('"107.00000000"', price), "bad_field")
        for price in ('"12345678901"', '"0.123456789"', '"1e2"')
    ],
]


class RawJsonInt(str):
    """A JSON integer literal, preserved as its source text."""


def reference_reject_reason(text: str | None) -> str | None:
    """Return the expected reject reason, or None if valid, using Python's JSON parser as a reference."""
    try:
        parsed = json.loads(text, parse_int=RawJsonInt, parse_constant=int)
    except (TypeError, ValueError):
        return "bad_json"
    if not isinstance(parsed, dict):
        return "bad_json"
    if parsed.get("e") != "kline":
        return "not_kline"
    fields = (
        parsed["k"] | {"s": parsed.get("s")}
        if isinstance(parsed.get("k"), dict)
        else {}
    )
    rules = [
        ("si", str, "(?s).+"),
        ("tT", RawJsonInt, "[0-9]+"),
        ("x", bool, "True|False"),
    ]
    rules += [
        ("ochl", str, r"-?[0-9]{1,10}(\.[0-9]{1,8})?"),
        ("vq", str, r"-?[0-9]{1,20}(\.[0-9]{1,8})?"),
    ]
    fields_valid = all(
        type(fields.get(name)) is expected_type
        and re.fullmatch(pattern, str(fields[name]))
        for names, expected_type, pattern in rules
        for name in names
    )
    return (
        None
        if fields_valid and max(int(fields["t"]), int(fields["T"])) <= 253402300799999
        else "bad_field"
    )


def decode_values(spark, values):
    return messages.decode(make_df(spark, feed(values), "kline_messages"))


def collect_reject_reasons(spark, values):
    return [
        (row.value, row.reject_reason)
        for row in decode_values(spark, values).orderBy("seq").collect()
    ]


def test_reject_reason_is_first_failing_rule(spark):
    assert (
        collect_reject_reasons(spark, [value for value, _ in VALIDATION_CASES])
        == VALIDATION_CASES
    )


def test_fuzzed_message_reject_reasons_match_reference_parser(spark):
    rng, values = Random(3), []
    base_message = mutate_message("}}", ',"L":5,"V":"1.5"}}').replace(
        '"s"', '"E":17,"s"'
    )
    for _ in range(4_000):
        position = rng.randrange(len(base_message) + 1)
        replacement = rng.choice(
            ['"', "\\", " ", "\n", ",", ":", "}", "]", "-", ".", "0", "9", "é", ""]
        )
        values.append(
            base_message[:position]
            + replacement
            + base_message[position + rng.choice([0, 1, 1, 2]) :]
        )
    assert collect_reject_reasons(spark, values) == [
        (value, reference_reject_reason(value)) for value in values
    ]


def test_json_formatting_and_escapes_do_not_affect_decoded_revision(spark):
    row = make_candle(
        1,
        "0.00000001",
        "-9999999999.99999999",
        symbol='É"\\/;\n',
        kline_level="1M",
        closed=False,
    )
    variants = [row, json.dumps(make_kline_message(row), indent=1, sort_keys=True)]
    first, second = (
        messages.select_accepted(decode_values(spark, variants))
        .orderBy("seq")
        .collect()
    )
    assert first.asDict() == row
    assert second.asDict() == row | {"seq": 2}
    assert first.open == Decimal("1e-8")


def test_rejected_records_keep_raw_value_and_are_deduplicated(spark):
    records = feed([VALID_MESSAGE, " {", None]) * 2
    rejected_df = messages.select_rejected(
        messages.decode(make_df(spark, records, "kline_messages"))
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        (2, "feed", " {", "bad_json"),
        (3, "feed", None, "bad_json"),
    ]


def test_extracts_raw_fields_from_rejected_messages(spark):
    records = feed(
        [mutate_message('"107.00000000"', '"n/a"'), '{"e":"trade","s":"BBB"}', "[]"]
    )
    bad_price, trade = (
        messages.extract_raw_fields(make_df(spark, records * 2, "kline_messages"))
        .orderBy("seq")
        .collect()
    )
    assert (bad_price.close, bad_price.start_time, bad_price.end_time) == (
        "n/a",
        str(START_MS),
        str(START_MS + 59_999),
    )
    assert (trade.event_type, trade.symbol, trade.close) == ("trade", "BBB", None)


def test_field_profile_distinguishes_names_and_types_up_to_two_levels_deep(spark):
    values = [
        '{"e":"Ω","\\u00e9":null,"k":{"t":1e3,"T":[],"t ":{"deeper":1}}}',
        '{"k":"{}","e":true}',
        "[{}]",
    ]
    profile_df = messages.profile_fields(
        make_df(spark, feed(values) * 2, "kline_messages")
    )
    assert sorted(profile_df.drop("first_seq", "last_seq").collect()) == [
        ("", "", "e", "boolean", 1),
        ("", "", "k", "string", 1),
        ("Ω", "", "e", "string", 1),
        ("Ω", "", "k", "object", 1),
        ("Ω", "", "é", "null", 1),
        ("Ω", "k", "T", "array", 1),
        ("Ω", "k", "t", "number", 1),
        ("Ω", "k", "t ", "object", 1),
    ]


def test_unpaired_surrogate_does_not_fail_job(spark):
    values = [
        mutate_message('"AAA"', symbol)
        for symbol in ('"\\ud800"', '"\\ud800x"', '"x\\udc00y"')
    ]
    assert len(decode_values(spark, values).collect()) == 3
