"""Tests for schedule parsing, wall-clock arithmetic and weather classification."""

from datetime import date

from aerostrata.functions.schedule import clock_minutes, leading_date, trailing_seconds
from aerostrata.functions.times import (
    HOUR,
    day_number_sql,
    micros_between,
    time_bucket_ceil,
    date_filter_sql,
    add_minutes,
    time_bucket,
    time_bucket_start,
)
from aerostrata.plans.weather import classify_observations
from tests.builders import (
    RAW_OBSERVATION_FIELDS,
    parse_ts,
    make_df,
    make_observation,
    collect_sorted,
)


def evaluate_on_texts(spark, column_fn, texts):
    return dict(
        make_df(spark, "text string", [(text,) for text in texts])
        .select("text", column_fn("text"))
        .collect()
    )


def test_leading_date_requires_valid_date_and_ascii_digits(spark):
    valid = ["1/5/2024", "01/05/2024 00:00:00", "1/5/2024 12:00:00 AM", "1/5/2024 a/b"]
    invalid = [
        "2/29/2023",
        "13/1/2024",
        "1/5/24",
        " 1/5/2024",
        "1/5/2024\n",
        "１/５/２０２４",
        "1/1/0000",
        "",
        None,
    ]
    expected = (
        dict.fromkeys(valid, date(2024, 1, 5))
        | {"2/29/2024": date(2024, 2, 29)}
        | dict.fromkeys(invalid)
    )
    assert evaluate_on_texts(spark, leading_date, expected) == expected


def test_clock_minutes_left_pads_and_accepts_times_up_to_2400(spark):
    invalid = dict.fromkeys(
        ["2401", "2460", "0975", "09300", "9:30", " 930", "-1", "TBD", "", None]
    )
    expected = {
        "0": 0,
        "5": 5,
        "130": 90,
        "0930": 570,
        "2359": 1439,
        "2400": 1440,
        **invalid,
    }
    assert evaluate_on_texts(spark, clock_minutes, expected) == expected


def test_date_filter_selects_same_rows_as_day_numbers(spark):
    dates = [
        "-0005-01-01",
        "0001-01-01",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2024-03-10",
        "9999-12-31",
    ]
    boundary_rows = [
        (f"{day} {time_of_day}",)
        for day in dates
        for time_of_day in ("00:00:00", "23:59:59.999999")
    ]
    texts = make_df(spark, "text string", [(None,), *boundary_rows])
    day_filters = [
        [],
        [0],
        [20240229],
        [20240228, 20240229, 20240301],
        [0, 20240309, 20240311],
        [-49899, 10101, 99991231],
    ]
    for data_type in ("timestamp_ntz", "date"):
        times = texts.selectExpr(f"CAST(text AS {data_type}) AS time")
        conditions = [date_filter_sql("time", days) for days in day_filters]
        for day, *selected in times.selectExpr(
            day_number_sql("time"), *conditions
        ).collect():
            assert selected == [day in days for days in day_filters]


def test_trailing_seconds_ignores_am_and_pm(spark):
    expected = {
        "d 12:00:00 AM": 43200,
        "d 1:02 PM": 3720,
        "d 23:59:59": 86399,
        "d 24:00": 0,
        "d  1:00": 0,
        "d": 0,
    }
    assert evaluate_on_texts(spark, trailing_seconds, expected) == expected


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    times = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [("2024-03-10 01:30", "2024-03-10 03:00:00.000001")],
    )
    buckets = times.withColumns(
        {
            "own": time_bucket("a", HOUR),
            "next": time_bucket_ceil("a", HOUR),
            "late": time_bucket_ceil("b", HOUR),
        }
    )
    bucket_starts = [time_bucket_start(name, HOUR) for name in ("own", "next", "late")]
    assert tuple(
        buckets.select(
            *bucket_starts, add_minutes("a", "60"), micros_between("a", "b")
        ).first()
    ) == (
        parse_ts("2024-03-10 01:00"),
        parse_ts("2024-03-10 02:00"),
        parse_ts("2024-03-10 04:00"),
        parse_ts("2024-03-10 02:30"),
        5_400_000_001,
    )


def test_classifies_weather_type_and_rounds_temperature(spark):
    rows = [
        make_observation("2021-01-01", -0.4, ww_present="Light Snow, mist"),
        make_observation("2021-01-02", 2.5, ww_recent="THUNDERSTORM, rain"),
        make_observation("2021-01-03", -2.5, ww_present="Freezing drizzle"),
        make_observation("2021-01-04", 0, ww_present="snow grains"),
        make_observation(
            "2021-01-05", 0, ww_present="thunder", ww_recent="storm, ſnow"
        ),
    ]
    result = collect_sorted(
        classify_observations(make_df(spark, RAW_OBSERVATION_FIELDS, rows)),
        "date_start",
        "weather_type_dk",
        "t",
    )
    assert [row[1:] for row in result] == [
        ("101001", 0),
        ("010100", 3),
        ("100010", -3),
        ("011000", 0),
        ("000000", 0),
    ]
