"""Tests for CSV parsing and raw-layer ingestion. The malformed lines are synthetic."""

import gzip
import os
from dataclasses import replace
from decimal import Decimal

import pytest
from aerostrata.schema import SRC_FLIGHTS, SRC_WEATHER
from aerostrata.sources.csv import ISO, WEATHER_FEED, TimeFormat, parse_lines
from aerostrata.sources.tables import Field, Table
from tests.builders import parse_ts, make_df

SMALL_FEED = replace(
    WEATHER_FEED,
    fields=(
        Field("whole", "int", required=True),
        Field("part", "decimal(3,1)"),
        Field("text", "string", width=4),
        Field("time", "timestamp_ntz"),
    ),
)
NOW = parse_ts("2021-02-01")
LATER = parse_ts("2021-03-01")


def parse_and_collect(spark, lines, *columns, feed=SMALL_FEED):
    parsed_df = parse_lines(
        make_df(spark, "line_text string", [(line,) for line in lines]), feed
    )
    return {
        row[0]: tuple(row[1:])
        for row in parsed_df.select("line_text", *columns).collect()
    }


def test_valid_lines_parse_to_exact_typed_values(spark):
    expected = {
        "1;;;": (None, 1, None, None, None),
        '"+01";-2.25;"";': (None, 1, Decimal("-2.3"), "", None),
        '-1;.5;"a;""b";10.03.2024 02:30': (
            None,
            -1,
            Decimal("0.5"),
            'a;"b',
            parse_ts("2024-03-10 02:30"),
        ),
        "1;99.94;NULL;29.02.2024 23:59:59": (
            None,
            1,
            Decimal("99.9"),
            "NULL",
            parse_ts("2024-02-29 23:59:59"),
        ),
        "1;7.; 霧𝒬 ;": (None, 1, Decimal("7.0"), " 霧𝒬 ", None),
        f"{'0' * 50}1;0.04{'9' * 50};;": (None, 1, Decimal("0.0"), None, None),
    }
    assert parse_and_collect(spark, expected, "reason", *SMALL_FEED.columns) == expected


def test_invalid_lines_report_first_error(spark):
    misquoted_lines = [
        '1;;"a;',
        '1;;a"b;',
        '1;;"a"b;',
        '1;; "a";',
        '1;;;;"',
        '1;;"' + '""' * 9000,
    ]
    lines_by_error = {
        ("shape", None): ["", "1;;", "1;;;;", *misquoted_lines],
        ("missing", "whole"): [";x;;"],
        ("type", "whole"): [
            '"";;;',
            "1.0;;;",
            " 1;;;",
            "2147483648;;;",
            "１;;;",
            "NULL;x;;",
        ],
        ("type", "part"): [
            "1;99.95;;",
            "1;1e1;;",
            "1;1,5;;",
            "1;.;;",
            f"1;{'9' * 60};;",
        ],
        ("width", "text"): ["1;;abcde;x", '1;;"' + 'a""' * 9000 + '";'],
        ("type", "time"): [
            "1;;;30.02.2024 10:00",
            "1;;;01.01.2024 24:00",
            "1;;;1.1.2024 10:00",
            "1;;;01.01.2024",
        ],
    }
    expected = {
        line: error for error, lines in lines_by_error.items() for line in lines
    }
    assert parse_and_collect(spark, expected, "reason", "field_name") == expected


def test_time_formats_are_configurable(spark):
    feed = replace(
        SMALL_FEED,
        time_formats=[
            TimeFormat("dense", r"(\d{4})(\d\d)(\d\d)T(\d\d)", "$1-$2-$3 $4:00"),
            ISO,
        ],
    )
    expected = {
        "1;;;20240105T06": (parse_ts("2024-01-05 06:00"), "dense", None),
        "1;;;2024-01-05 06:00:07": (parse_ts("2024-01-05 06:00:07"), "iso", None),
        "1;;;2024-02-30 06:00": (None, "iso", "type"),
        "1;;;05.01.2024 06:00": (None, None, "type"),
    }
    assert (
        parse_and_collect(spark, expected, "time", "time_form", "reason", feed=feed)
        == expected
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
