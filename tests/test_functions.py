import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from playmart.functions import calendar
from playmart.functions.json_text import split_objects, extract_string_fields
from playmart.functions.numbers import round_whole
from playmart.functions.text import device_kind
from playmart.runtime import literal_rows


def evaluate(spark, values, sql_type, column_fn):
    df = literal_rows(spark, [(value,) for value in values], value=sql_type)
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rounds_half_away_from_zero(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(0)
    values = [0.5, 1.5, 2.5, -2.5, 0.49999999999999994, -0.0, 2.0**52 - 0.5, 9.9e17]
    values += [rng.uniform(-500, 500) for _ in range(200)]
    expected = [Decimal(value).quantize(Decimal(1), ROUND_HALF_UP) for value in values]
    assert evaluate(spark, values, "double", round_whole) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_seconds_truncate_toward_zero_but_dates_and_hours_floor(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    dst_gap_ms = 1_615_689_000_999
    timestamps = [-1_500, -500, dst_gap_ms, None]
    assert evaluate(spark, timestamps, "bigint", calendar.to_second) == [
        dt.datetime(1969, 12, 31, 23, 59, 59),
        dt.datetime(1970, 1, 1),
        dt.datetime(2021, 3, 14, 2, 30),
        None,
    ]
    pre_epoch_date = dt.date(1969, 12, 31)
    assert evaluate(spark, timestamps, "bigint", calendar.utc_date) == [
        *[pre_epoch_date] * 2,
        dt.date(2021, 3, 14),
        None,
    ]
    assert evaluate(spark, timestamps, "bigint", calendar.hour_of_day) == [
        23,
        23,
        2,
        None,
    ]


def test_calendar_fields_use_iso_week_and_calendar_year(spark):
    days = [dt.datetime(2018, 12, 31, 5), dt.datetime(2021, 1, 3)]
    fields = evaluate(
        spark,
        days,
        "timestamp_ntz",
        lambda day: F.array(*calendar.calendar_fields(day).values()),
    )
    assert fields == [[5, 31, 1, 12, 2018, 1], [0, 3, 53, 1, 2021, 0]]


def test_extracts_device_between_first_parenthesis_and_next_semicolon(spark):
    user_agents = [
        "X (Phone; OS)",
        "a; b (c) (d; e)",
        "X ( a\nb ;",
        "X (;a;",
        "X (Phone)",
        None,
    ]
    assert evaluate(spark, user_agents, "string", device_kind) == [
        "Phone",
        "c) (d",
        " a\nb ",
        *["unknown"] * 3,
    ]


def test_objects_are_split_only_outside_strings(spark):
    nested_json = r'{"a": "}{\"}{\\", "b": {"c": [{}, {}]}}'
    long_json = '{"a": "' + '\\"x' * 100_000 + '"}'
    texts = [
        f"{nested_json}\n{nested_json}{{}} ",
        "{},{}",
        '{}{"open',
        " \n",
        long_json * 2,
    ]
    expected = [
        [nested_json, f"\n{nested_json}", "{} "],
        ["{},{}"],
        ["{}", '{"open'],
        [],
        [long_json] * 2,
    ]
    assert evaluate(spark, texts, "string", split_objects) == expected


def test_extract_string_fields_ignores_non_string_values(spark):
    texts = [
        '{"k": "12"}',
        '{"k": 12}',
        '{"k": {"k": "x"}}',
        r'{"x": "\"k\": \"", "k": "~é"}',
        '{"k": ""}',
    ]
    assert evaluate(
        spark, texts, "string", lambda text: extract_string_fields(text, ["k"])[0]
    ) == ["12", None, None, "~é", ""]
