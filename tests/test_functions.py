"""Tests for column expressions against hand-computed values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coldframe.functions import calibration, rules, text, timestamps
from coldframe.functions.json_text import as_number, with_parsed_json


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    """Yield a helper that evaluates an expression on each value of column ``x``, with ANSI mode on and off."""

    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return dict(
            zip(values, [result for (result,) in df.select(expression).collect()])
        )

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield evaluate
    spark.conf.unset("spark.sql.ansi.enabled")


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(apply):
    expected = {
        "\t a b\r\n": "a b",
        "\N{NO-BREAK SPACE}a\N{IDEOGRAPHIC SPACE}\x85": "a",
        "a\nb": "a\nb",
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        f"a{' ' * 200_000}b ": f"a{' ' * 200_000}b",
        "  ": "",
        None: None,
    }
    assert apply(text.trim("x"), expected) == expected


def test_number_parsing_accepts_decimal_comma_and_rejects_invalid_formats(apply):
    expected = {" 12,5 ": 12.5, ",5": 0.5, "+3": 3.0, "1,5e2": 150.0}
    expected |= dict.fromkeys(
        [
            "1.234,5",
            "abc",
            "1d",
            "1f",
            "nan",
            "Infinity",
            "0x1F",
            "1e999",
            "-",
            ".",
            "",
            None,
        ]
    )
    assert (
        apply(text.parse_double(text.normalize_decimal_separator("x")), expected)
        == expected
    )


def test_parse_reading_value_rounds_from_exact_decimal_digits(apply):
    expected = {
        "12.34565": Decimal("12.3457"),
        "-12.34565": Decimal("-12.3457"),
        "0.000049999999999999999999999": Decimal(0),
        "999999.99994": Decimal("999999.9999"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        "5e-5": Decimal("0.0001"),
    }
    expected |= dict.fromkeys(["999999.99995", "1000000", "1e999999999", "12,5", "1\n"])
    assert apply(text.parse_reading_value(F.col("x")), expected) == expected


def test_parse_iso_timestamp_requires_seconds_and_defaults_to_utc(apply):
    noon = datetime(2025, 6, 18, 12)
    expected = dict.fromkeys(
        ["2025-06-18T12:00:00", "2025-06-18 12:00:00Z", "2025-06-18T09:00:00-03:00"],
        noon,
    )
    expected["2025-06-18T17:30:00.25+0530"] = noon.replace(microsecond=250_000)
    expected |= dict.fromkeys(["2025-06-18", "2025-06-18T12:00", "x", None])
    expected |= dict.fromkeys(["2025-02-30T12:00:00", "2025-06-18T12:00:60"])
    assert apply(text.parse_iso_timestamp(F.col("x")), expected) == expected


def test_floor_time_rounds_down_before_and_after_epoch(apply):
    timestamp = F.timestamp_micros("x")
    bucket_and_date = F.struct(
        timestamps.floor_time(timestamp, 30), timestamps.utc_date(timestamp)
    )
    floored = apply(bucket_and_date, [-1, 29_999_999], "long")
    assert tuple(floored[-1]) == (
        datetime(1969, 12, 31, 23, 59, 30),
        date(1969, 12, 31),
    )
    assert tuple(floored[29_999_999]) == (datetime(1970, 1, 1), date(1970, 1, 1))


def test_calibration_curves(apply):
    expected = {
        0: [15, 20, 15, 0, 0, 350],
        310: [16, 25, 24.9817, 7.5702, 7.5702, 474],
        620: [18, 30, 35, 15.1404, 15.1404, 599],
        621: [18, 30, 20.0132, 15.1648, 15.1648, 600],
        1810: [26, 50, 35, 44.2002, 44.2002, 1079],
        4095: [40, 90, 35, 100, 100, 2000],
        -37: [15, 20, 15, 0, 0, 336],
        2**31 - 1: [40, 90, 35, 100, 100, 865286801],
        None: [None] * 6,
    }
    curves = F.array(
        *[
            F.round(curve(F.col("x")), 4)
            for curve in calibration.CALIBRATION_CURVES.values()
        ]
    )
    assert apply(curves, expected, "int") == expected


def test_dry_soil_threshold_is_exclusive(apply):
    results = apply(
        F.struct(rules.needs_water("x"), rules.soil_status("x")),
        [29.9999, 30.0, None],
        "double",
    )
    assert list(map(tuple, results.values())) == [(1, "low"), (0, "ok"), (None, None)]


def test_json_parsing_requires_exactly_one_valid_value(spark):
    valid = ["[1]", ' {"a": 1}\n', '{"a": 1, "a": 2}', "null", '"x"']
    invalid = [
        "[1] x",
        "[1]]",
        "[1],[2]",
        '{"a": 1}}',
        "[1,]",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        "[1",
        "",
        None,
    ]
    parsed = with_parsed_json(
        spark.createDataFrame([(body,) for body in valid + invalid], "body string"),
        "body",
    )
    assert [
        row.body
        for row in parsed.filter("document IS NOT NULL").select("body").collect()
    ] == valid


def test_as_number_returns_null_for_non_numeric_json(apply):
    expected = {
        "12": 12.0,
        "-1.5e1": -15.0,
        '"12"': None,
        "true": None,
        "null": None,
        "[12]": None,
    }
    assert apply(as_number(F.parse_json("x")), expected) == expected
