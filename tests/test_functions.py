"""Tests for column functions on known values and edge cases."""

import csv
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from georec.functions import daypart, haversine, is_valid_point, parsing, utc_date
from georec.functions.times import day_key, hour_start
from georec.sources.schemas import TEXT, build_schema
from tests.support import table


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in table(spark, schema, rows).select(expression).collect()]


def evaluate_texts(spark, texts, column_fn):
    return evaluate(
        spark, "text string", [(text,) for text in texts], column_fn(F.col("text"))
    )


def test_haversine_matches_known_distances(spark):
    expected_km = {
        (0, 0, 0, 0): 0,
        (0, 0, 0, 1): 111.194927,
        (0, 179.5, 0, -179.5): 111.194927,
        (0, 0, 90, 0): 10007.543398,
        (0, 0, 0, 180): 20015.086796,
        (-12, 10, 12, -170): 20015.086796,
        (None, 0, 0, 0): None,
        (0, math.nan, 0, 0): None,
        (0, 0, math.inf, 0): None,
    }
    schema = "a double, b double, c double, d double"
    actual_km = evaluate(spark, schema, expected_km, haversine("a", "b", "c", "d"))
    assert actual_km == pytest.approx(list(expected_km.values()))
    actual_m = evaluate(
        spark, schema, [(0, 0, 0, 1)], haversine("a", "b", 0, 1, unit="m")
    )
    assert actual_m == pytest.approx([111_194.927])


def test_unknown_options_raise_value_error(spark):
    with pytest.raises(ValueError, match="unit"):
        haversine(0, 0, 0, 0, unit="miles")
    with pytest.raises(ValueError, match="day"):
        day_key("time", "week")


def test_valid_point_bounds_are_inclusive(spark):
    points = [(90, 180), (-90, -180), (90.01, 0), (0, -180.01), (None, 0)]
    result = evaluate(
        spark, "lat double, lon double", points, is_valid_point("lat", "lon")
    )
    assert result == [True, True, False, False, None]


def test_dayparts_change_every_six_hours(spark):
    times = [
        (datetime(2024, 2, 1, hour, 59),) for hour in (0, 5, 6, 11, 12, 17, 18, 23)
    ]
    result = evaluate(spark, "time timestamp_ntz", [*times, (None,)], daypart("time"))
    assert result == [
        *["night"] * 2,
        *["morning"] * 2,
        *["day"] * 2,
        *["evening"] * 2,
        None,
    ]


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    rows = [(datetime(2024, 3, 10, 2, 30, 15),)]
    result = evaluate(spark, "time timestamp_ntz", rows, hour_start("time"))
    assert result == [datetime(2024, 3, 10, 2)]


def test_utc_date_rolls_over_at_midnight_utc(spark):
    result = evaluate(
        spark, "s long", [(1704067199,), (1704067200,), (-1,)], utc_date("s")
    )
    assert result == [date(2023, 12, 31), date(2024, 1, 1), date(1969, 12, 31)]


def test_csv_fields_match_stdlib_csv_reader(spark):
    # Fuzz with synthetic lines, most of them malformed.
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('a""\\ ,,é$', k=rng.randint(1, 14))) for _ in range(3000)
    ]
    lines.append('"' + 'long "" text, ' * 8000 + '",end')
    expected = [[field or None for field in next(csv.reader([line]))] for line in lines]
    assert evaluate_texts(spark, lines, parsing.csv_fields) == expected


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {" +7 ": 7, "-0012": -12},
            ["4.0", "2147483648", "1e3", "7\t", "٣", ""],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "1L"]),
        (
            "double",
            {"1.": 1, ".5": 0.5, " -2E2": -200},
            ["1,5", "NaN", "inf", "1e999", "1d", "."],
        ),
        (
            "timestamp_ntz",
            {" 2024-02-29 08:15:00.1230 ": datetime(2024, 2, 29, 8, 15, 0, 123000)},
            [
                "2023-02-29 08:15:00",
                "2024-04-01",
                "2024-04-01 24:00:00",
                "2024-04-01T08:15:00",
            ],
        ),
    ],
)
def test_parse_strict_returns_null_for_invalid_values(
    spark, data_type, readable, unreadable
):
    texts = [*readable, *unreadable]
    result = evaluate_texts(
        spark, texts, lambda text: parsing.parse_strict(text, data_type)
    )
    assert result == [*readable.values(), *[None] * len(unreadable)]


def test_json_line_must_be_exactly_one_object(spark):
    valid = {
        '{"a":"\\u00e9"}': "é",
        ' {"b":{"a":"inner"},"b":1} ': None,
        '{"a":""}': "",
    }
    # Synthetic lines that are intentionally malformed.
    malformed = [
        '{"a":"x"',
        '{"a":"x"} tail',
        '{"a":"x"},{}',
        '{"a":"x"},{}]',
        "{'a':'x'}",
    ]
    malformed += [
        '[{"a":"x"}]',
        "null",
        "7",
        '"a"',
        '{"a":"x",}',
        '{"b":NaN}',
        '{"b":[',
    ]
    result = evaluate_texts(
        spark,
        [*valid, *malformed],
        lambda line: parsing.parse_json_object(line, build_schema(a=TEXT)),
    )
    assert [record.a for record in result[: len(valid)]] == list(valid.values())
    assert result[len(valid) :] == [None] * len(malformed)
