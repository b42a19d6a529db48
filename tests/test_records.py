"""Tests for raw record parsing, type conversion and rejection. All invalid records are synthetic."""

import json

import pytest

from playmart.runtime import literal_rows
from playmart.sources.files import Prefix, RawRecords
from playmart.sources.mapping import JsonPath
from playmart.sources.records import Source
from tests.samples import MAPPING, write_files

CONVERSION_CASES = [
    ("userId", '""', None),
    ("userId", '"  "', None),
    ("userId", "null", None),
    ("userId", '" +007 "', 7),
    ("userId", "9223372036854775807", 2**63 - 1),
    ("status", "-2147483648", -(2**31)),
    ("length", "2.5", 3),
    ("length", '" -2.5 "', -3),
    ("length", '".5"', 1),
    ("length", "2e2", 200),
    ("length", "0.49999999999999999999", 0),
    ("length", '"0.49999999999999999999"', 0),
    ("length", '"1e-99999999"', 0),
    ("length", "999999999999999999.4", 10**18 - 1),
    ("length", "123456789012345677", 123456789012345677),
    ("registration", "1600263092609.0", 1600263092609),
    ("song", '""', ""),
    ("song", r'" aé\n"', " aé\n"),
    ("song", "1999", "1999"),
    ("song", "4.20", "4.20"),
    ("song", "-12345678.5e0", "-12345678.5e0"),
    ("song", r'"7 \"1.50\""', '7 "1.50"'),
    ("song", "true", "true"),
    ("song", '{"a":[1,"b"]}', '{"a":[1,"b"]}'),
    ("song", '{"a":1e400}', '{"a":1e400}'),
    (
        "song",
        '[1.50, 1e2, 12345678901234567890.123, "2.50"]',
        '[1.50,1e2,12345678901234567890.123,"2.50"]',
    ),
    ("song", '"[1.50, 2]"', "[1.50, 2]"),
    ("song", f'"x", "other": [-{"9" * 1_001}.5, 1, {"9" * 2_000}]', "x"),
    ("length", "2.5" + "0" * 1_001, 3),
    ("song", json.dumps("é" * 128), "é" * 128),
]

REJECTION_CASES = [
    ("userId", '"x1"', "bad_number"),
    ("userId", "9223372036854775808", "bad_number"),
    ("userId", r'"1\n"', "bad_number"),
    ("userId", r'"\t"', "bad_number"),
    ("userId", '"١"', "bad_number"),
    ("status", "2147483648", "bad_number"),
    ("status", "200.0", "bad_number"),
    ("status", "2e2", "bad_number"),
    ("status", "true", "bad_number"),
    ("length", '"NaN"', "bad_number"),
    ("length", '"1d"', "bad_number"),
    ("length", "[1]", "bad_number"),
    ("length", "1e400", "bad_number"),
    ("length", "9" * 1_001, "bad_number"),
    ("song", "9" * 1_001, "too_long"),
    ("length", '"1e99999999"', "bad_number"),
    ("length", "999999999999999999.5", "bad_number"),
    ("song", json.dumps("é" * 128 + "x"), "too_long"),
]

NOT_SINGLE_JSON_OBJECT = [
    "17",
    "null",
    "[{}]",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]}",
    '{}],"a":[1',
    '{},"a":{}',
    '{}},"a":{"b":1',
]
MALFORMED = [
    *NOT_SINGLE_JSON_OBJECT,
    "{",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
]
MALFORMED += ['{"a": 0' + "1" * 1_001 + "}", "{" + "1" * 1_001 + ": 1}"]


def parse(spark, lines, mapping=MAPPING):
    raw_df = literal_rows(
        spark, list(enumerate(lines)), line_no="bigint", text="string"
    )
    return sorted(
        Source.logs(RawRecords(raw_df), mapping).parse().collect(),
        key=lambda row: row.line_no,
    )


def test_values_are_converted(spark):
    rows = parse(spark, [f'{{"{key}": {text}}}' for key, text, _ in CONVERSION_CASES])
    assert [row.verdict for row in rows] == ["accepted"] * len(CONVERSION_CASES)
    assert [
        (key, text, row[key.lower()])
        for (key, text, _), row in zip(CONVERSION_CASES, rows)
    ] == CONVERSION_CASES


def test_records_with_invalid_values_are_rejected(spark):
    rows = parse(spark, [f'{{"{key}": {text}}}' for key, text, _ in REJECTION_CASES])
    assert [(row.column_name, row.reason) for row in rows] == [
        (key.lower(), reason) for key, _, reason in REJECTION_CASES
    ]


def test_record_must_be_single_valid_json_object(spark):
    rows = parse(spark, MALFORMED)
    assert [(row.raw_text, row.column_name, row.reason) for row in rows] == [
        (line, None, "malformed") for line in MALFORMED
    ]


def test_blank_records_are_skipped(spark):
    assert [row.verdict for row in parse(spark, ["", " \t\r\n", " "])] == [
        "skipped",
        "skipped",
        "rejected",
    ]


def test_byte_order_mark_is_ignored_in_files_and_archives(spark, tmp_path):
    lines = ['\ufeff{"song": "\ufeff"}'] * 2
    write_files(tmp_path, {"log.json": "\n".join(lines)})
    file_rows = (
        Source.logs(Prefix.of(spark, f"{tmp_path}/").lines(), MAPPING).parse().collect()
    )
    assert [(row.verdict, row.song) for row in file_rows + parse(spark, lines)] == [
        ("accepted", "\ufeff")
    ] * 4


def test_first_invalid_column_is_reported(spark):
    (row,) = parse(spark, ['{"userId": "x", "status": "x", "ts": "x"}'])
    assert row.column_name == "status"


def test_keys_are_case_sensitive_and_top_level(spark):
    (row,) = parse(
        spark, [json.dumps({"userid": "x", "device": {"ts": 5}, "extra": "y" * 999})]
    )
    assert (row.verdict, row.userid, row.ts) == ("accepted", None, None)


def test_mapping_is_positional_and_supports_nested_paths(spark):
    mapping = ["$['Song']", "$.device.ids[1]", "$.song", "$['a.b']", *MAPPING[4:]]
    (row,) = parse(
        spark,
        [json.dumps({"Song": "A", "song": "b", "device": {"ids": [1, 2]}, "a.b": "c"})],
        mapping,
    )
    assert (row.artist, row.auth, row.firstname, row.gender, row.song) == (
        "A",
        "2",
        "b",
        "c",
        "b",
    )


def test_invalid_mappings_raise_value_error(spark):
    with pytest.raises(ValueError, match="17 paths for 18 columns"):
        parse(spark, [], MAPPING[1:])
    with pytest.raises(ValueError, match="not a JSON path"):
        JsonPath.parse("artist")
