"""Test scalar expressions on hand-picked values."""

import math

import pytest
from pyspark.sql.functions import col

from gatecast.functions.calendar import date_key, weekday_name
from gatecast.functions.clock import (
    clock_time,
    day_part,
    format_clock,
    pad_clock,
    parse_clock,
)
from gatecast.functions.sql import quoted, text
from gatecast.functions.statistics import f_test_p_value
from gatecast.sources.tables import create_local_dataframe


def assert_maps(spark, column_fn, expected: dict):
    df = create_local_dataframe(spark, ([value] for value in expected), "value string")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_weekday_name_requires_exact_day_number(spark):
    invalid_cases = dict.fromkeys(["0", "8", "17", "01", " 1", "", None])
    assert_maps(
        spark,
        weekday_name,
        {"1": "Monday", "4": "Thursday", "7": "Sunday", **invalid_cases},
    )


def test_date_key_skips_null_parts_and_does_not_validate(spark):
    parts = [
        ("2008", "1", "3"),
        ("2008", None, "3"),
        (None, None, None),
        ("2008", "02", "32"),
    ]
    keys_df = create_local_dataframe(
        spark, parts, "y string, m string, d string"
    ).select(date_key("y", "m", "d"))
    assert [key for (key,) in keys_df.collect()] == [
        "2008/1/3",
        "2008/3",
        "",
        "2008/02/32",
    ]


def test_pad_clock_pads_only_short_nonempty_values(spark):
    expected = {
        "7": "0007",
        "45": "0045",
        "930": "0930",
        "12345": "12345",
        "": "",
        None: None,
    }
    assert_maps(spark, pad_clock, expected)


def test_clock_formatting_and_validation(spark):
    assert_maps(spark, format_clock, {"1955": "19:55", None: None})
    assert_maps(
        spark,
        parse_clock,
        {"09:30": "09:30", "24:00": "00:00", "25:10": None, "12:75": None},
    )


def test_clock_time_accepts_only_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        [
            "2401",
            "1275",
            "12345",
            "9:30",
            "09:30",
            ":30",
            " 930",
            "930\n",
            "٩٣٠",
            "",
            None,
        ]
    )
    assert_maps(
        spark,
        clock_time,
        {"0": "00:00", "7": "00:07", "930": "09:30", "2400": "00:00", **invalid_cases},
    )


def test_day_part_upper_bounds_are_inclusive(spark):
    expected = {
        "06:00": "Night",
        "06:01": "Morning",
        "12:00": "Morning",
        "12:01": "Afternoon",
        "17:00": "Afternoon",
        "17:01": "Evening",
        "20:00": "Evening",
        "20:01": "Night",
        None: "Night",
    }
    assert_maps(spark, day_part, expected)


def test_quoting_escapes_special_characters(spark):
    value = "it's a `back\\slash`.x"
    row = spark.range(1).selectExpr(f"{text(value)} AS {quoted(value)}").first()
    assert row.asDict() == {value: value}


@pytest.mark.parametrize(
    ("degrees", "closed_form"),
    [
        (1, lambda f: 2 / math.pi * math.atan2(1, math.sqrt(f))),
        (2, lambda f: 1 - math.sqrt(f / (f + 2))),
        (4, lambda f: 1 - math.sqrt(f / (f + 4)) * (1 + 2 / (f + 4))),
        (10**14, lambda f: math.erfc(math.sqrt(f / 2))),
    ],
)
def test_p_values_match_closed_forms(spark, degrees, closed_form):
    scores = [0.0, 1e-6, 0.5, 3.84, 20.0, 150.0]
    df = create_local_dataframe(
        spark, ([f] for f in [*scores, math.inf, None]), "f double"
    )
    p_values = dict(df.selectExpr("f", f_test_p_value("f", degrees)).collect())
    assert [p_values[f] for f in scores] == pytest.approx(
        [closed_form(f) for f in scores], rel=1e-9, abs=0
    )
    assert (p_values[math.inf], p_values[None]) == (0, None)
