"""Integration tests for warehouse jobs over successive batches, with hand-computed expected results."""

from datetime import date

import pytest

from aerostrata import schema
from aerostrata.cli import main
from aerostrata.jobs import runner
from aerostrata.jobs.detail import rebuild_detail_layer
from aerostrata.jobs.lineage import FACT_LINEAGE
from aerostrata.jobs.mart import DAILY_SUMMARY, refresh_daily_summary
from aerostrata.jobs.staging import (
    LOAD_VALIDATION_RESULTS,
    stage_flights,
    stage_flights_strictly,
    stage_weather,
)
from aerostrata.operators.constraints import ConstraintViolation
from aerostrata.operators.temporal import OPEN_END
from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED, Delivery
from tests.builders import (
    AIRPORT_SCHEMA,
    parse_ts,
    make_flight,
    make_df,
    make_observation,
    collect_sorted,
    write_csv,
)


def test_loads_three_batches_from_csv_to_mart(
    spark, warehouse, airports, tmp_path, clock
):
    def load_batch(name, flights, weather):
        flight_files = (
            [write_csv(tmp_path / name / "f.csv", FLIGHT_FEED, flights)]
            if flights
            else []
        )
        weather_files = (
            [write_csv(tmp_path / name / "w.csv", WEATHER_FEED, weather)]
            if weather
            else []
        )
        runner.run_warehouse(
            spark,
            warehouse.location,
            airports,
            flight_files,
            weather_files,
            now=clock(),
        )
        return {
            int(row.flight_number): row
            for row in warehouse.read(schema.FACT_DEPARTURE).collect()
        }

    facts = load_batch(
        "first",
        [
            make_flight(flight_number=101, crs_dep_time="0559"),
            make_flight(flight_number=102, crs_dep_time="0600"),
            make_flight(flight_number=103, crs_dep_time="0930", dep_delay_minutes=14.5),
            make_flight(flight_number=104, crs_dep_time="1200"),
            make_flight(flight_number=105, crs_dep_time="2350", dep_delay_minutes=20),
            make_flight(flight_number=106, crs_dep_time="2400"),
            make_flight(
                flight_number=107,
                crs_dep_time="1300",
                dep_delay_minutes=None,
                cancelled=1,
                cancellation_code="B",
            ),
            make_flight(flight_number=108, tail_number=None),
            make_flight(flight_number=109, origin="DEN"),
            make_flight(flight_number=110, dest="ZZZ"),
            make_flight(flight_number=111, month=13),
        ],
        [
            make_observation(
                "05.01.2021 06:00",
                -0.4,
                ww_present="Light Snow, mist",
                ff10_max_gust_value=12,
            ),
            make_observation("05.01.2021 12:00", 2.5, ww_recent="Thunderstorm, rain"),
        ],
    )
    weather = {
        number: (row.weather_type_dk, row.t, row.max_gws)
        for number, row in facts.items()
    }
    assert weather == dict.fromkeys([102, 103], ("101001", 0, 12)) | dict.fromkeys(
        range(104, 108), ("010100", 3, None)
    )
    assert {
        (row.airport_origin_dk, row.airport_destination_dk, row.author)
        for row in facts.values()
    } == {(7, 2, "2")}
    assert (facts[103].flight_actual_time, facts[103].dep_delay_min) == (
        parse_ts("2021-01-05 09:45"),
        14.5,
    )
    assert facts[105].flight_actual_time == parse_ts("2021-01-06 00:10")
    assert facts[106].flight_scheduled_ts == parse_ts("2021-01-06")
    assert facts[107].flight_actual_time is None
    assert (
        collect_sorted(warehouse.read(schema.FLIGHTS), "flight_scheduled_date")
        == [(date(2021, 1, 5),)] * 9
    )
    ids = collect_sorted(warehouse.read(schema.ID_FLIGHTS), "dwh_id", "flight_number")
    assert [dwh_id for dwh_id, _ in ids] == list(range(1, 11))

    facts = load_batch(
        "late weather",
        [],
        [make_observation("05.01.2021 09:00", -2.5, ww_present="Freezing drizzle")],
    )
    assert (facts[102].weather_type_dk, facts[103].weather_type_dk, facts[103].t) == (
        "101001",
        "100010",
        -3,
    )
    assert collect_sorted(warehouse.read(schema.ID_WEATHER), "dwh_id", "local_time")[
        -1
    ] == (3, parse_ts("2021-01-05 09:00"))

    facts = load_batch(
        "correction",
        [make_flight(flight_number=102, crs_dep_time="0600", dep_delay_minutes=30)],
        [],
    )
    assert (len(facts), facts[102].flight_actual_time) == (
        6,
        parse_ts("2021-01-05 06:30"),
    )
    assert warehouse.read(schema.SRC_FLIGHTS).count() == 12
    assert (
        collect_sorted(warehouse.read(schema.ID_FLIGHTS), "dwh_id", "flight_number")
        == ids
    )
    assert collect_sorted(
        warehouse.read(schema.INVALID_FLIGHTS), "flight_number", "reason"
    ) == [(111, "month_range")]
    assert collect_sorted(
        warehouse.read(schema.UNUSABLE_FLIGHTS), "flight_number", "reason"
    ) == [(108, "tail_not_null")]
    assert collect_sorted(warehouse.read(schema.UNKNOWN_DESTINATIONS), "dest_code") == [
        ("ZZZ",)
    ]


def test_refresh_reprocesses_only_flights_with_changed_data_or_weather(
    warehouse, airports, flight_log, weather_log, clock
):
    def make_flight_on(day, number, load_day, **overrides):
        return make_flight(
            flight_date=f"{day}/2021",
            flight_number=number,
            loaded_ts=f"2021-06-0{load_day}",
            **overrides,
        )

    flights = [
        make_flight_on("1/5", 1, 1),
        make_flight_on("2/5", 2, 1, dep_delay_minutes=90),
        make_flight_on("2/6", 3, 1),
        make_flight_on("2/9", 4, 1),
    ]
    flights.append(make_flight_on("4/5", 5, 2))
    weather = [
        make_observation(f"2021-0{month}-01", loaded_ts=f"2021-05-0{month}")
        for month in (1, 3, 5)
    ]
    first_ts, second_ts = clock(), clock()
    runner.refresh_all(
        warehouse, flight_log(*flights), weather_log(*weather), airports, first_ts
    )
    refresh_daily_summary(warehouse)
    tables = [warehouse.table(spec) for spec in (schema.FLIGHTS, schema.FACT_DEPARTURE)]
    files_before = [
        sorted(table.read([20210105, 20210206, 20210405]).inputFiles())
        for table in tables
    ]

    flights.append(make_flight_on("2/5", 2, 3, dep_delay_minutes=5))
    weather.append(make_observation("2021-02-08", -9, loaded_ts="2021-06-03"))
    runner.refresh_all(
        warehouse, flight_log(*flights), weather_log(*weather), airports, second_ts
    )
    refresh_daily_summary(warehouse)

    # Flight 5 was loaded exactly at the watermark, so staging rereads it but detects no change.
    expected = [
        ("1", 5, first_ts),
        ("2", 5, second_ts),
        ("3", 5, first_ts),
        ("4", -9, second_ts),
        ("5", 5, first_ts),
    ]
    assert (
        collect_sorted(
            warehouse.read(schema.FACT_DEPARTURE), "flight_number", "t", "loaded_ts"
        )
        == expected
    )
    assert [
        sorted(table.read([20210105, 20210206, 20210405]).inputFiles())
        for table in tables
    ] == files_before
    assert [len(files) for files in files_before] == [3, 3]
    assert collect_sorted(
        warehouse.read(DAILY_SUMMARY), "max_delay", "late", "departures"
    ) == [(0, 0, 1)] * 4 + [(5, 0, 1)]


def test_late_observation_splits_interval_started_months_earlier(
    warehouse, airports, weather_log, clock
):
    times = [parse_ts(f"2021-{month:02}-15") for month in (1, 2, 4, 6, 8, 9)]
    initial_rows = [
        make_observation(time, loaded_ts=time) for time in times if time.month != 4
    ]
    late_rows = [
        make_observation(times[2], loaded_ts="2021-10-01", icao_code=code)
        for code in ("KLNK", "XXXX")
    ]
    first_ts, second_ts = clock(), clock()
    runner.refresh_weather(warehouse, weather_log(*initial_rows), airports, first_ts)
    history = warehouse.table(schema.AIRPORT_WEATHER)
    files_before = sorted(history.read([20210115, 20210615, 20210915]).inputFiles())
    runner.refresh_weather(
        warehouse, weather_log(*initial_rows, *late_rows), airports, second_ts
    )

    expected = zip(
        times,
        [*times[1:], OPEN_END],
        [first_ts, first_ts, second_ts, first_ts, first_ts, first_ts],
        strict=True,
    )
    assert collect_sorted(
        history.read(), "date_start", "date_end", "loaded_ts"
    ) == list(expected)
    assert (
        sorted(history.read([20210115, 20210615, 20210915]).inputFiles())
        == files_before
        != []
    )
    assert collect_sorted(warehouse.read(schema.UNKNOWN_STATIONS), "icao_code") == [
        ("XXXX",)
    ]


def test_withdrawn_flight_falls_back_to_other_key_variant_or_remains_until_rebuild(
    warehouse, airports, flight_log, clock
):
    midnight_flight = make_flight(
        flight_date="1/31/2021",
        crs_dep_time="2400",
        tail_number="OLD",
        loaded_ts="2021-03-01",
    )
    key_variant = make_flight(
        flight_date="2/1/2021",
        crs_dep_time="0",
        tail_number="NEW",
        loaded_ts="2021-03-02",
    )
    unique_flight = make_flight(
        flight_number=7, tail_number="LONE", loaded_ts="2021-03-02"
    )
    withdrawals = [
        {**row, "tail_number": None, "loaded_ts": "2021-03-03"}
        for row in (key_variant, unique_flight)
    ]

    runner.refresh_flights(
        warehouse,
        flight_log(midnight_flight, key_variant, unique_flight),
        airports,
        clock(),
    )
    assert collect_sorted(warehouse.read(schema.FLIGHTS), "tail_number") == [
        ("LONE",),
        ("NEW",),
    ]
    runner.refresh_flights(
        warehouse,
        flight_log(midnight_flight, key_variant, unique_flight, *withdrawals),
        airports,
        clock(),
    )
    assert collect_sorted(warehouse.read(schema.FLIGHTS), "tail_number") == [
        ("LONE",),
        ("OLD",),
    ]

    ids = collect_sorted(warehouse.read(schema.ID_FLIGHTS))
    rebuild_detail_layer(warehouse, airports, clock())
    assert collect_sorted(warehouse.read(schema.FLIGHTS), "tail_number") == [("OLD",)]
    assert collect_sorted(warehouse.read(schema.ID_FLIGHTS)) == ids


def test_repeated_or_earlier_run_timestamps_do_not_lose_rows(
    warehouse, airports, flight_log, weather_log
):
    flights, observations = [], []
    for day, now in enumerate(("2022-01-02", "2022-01-02", "2022-01-01"), start=1):
        flights.append(
            make_flight(flight_date=f"1/{day}/2021", loaded_ts=f"2021-02-0{day}")
        )
        observations.append(
            make_observation(f"2021-01-0{day}", day, loaded_ts=f"2021-02-0{day}")
        )
        runner.refresh_all(
            warehouse,
            flight_log(*flights),
            weather_log(*observations),
            airports,
            parse_ts(now),
        )
    assert collect_sorted(warehouse.read(schema.FACT_DEPARTURE), "t") == [
        (1,),
        (2,),
        (3,),
    ]


def test_empty_and_rejected_loads_leave_staging_and_watermark_unchanged(
    warehouse, weather_log, clock
):
    stage_weather(warehouse, weather_log(make_observation("2021-01-05")), clock())
    staged = collect_sorted(warehouse.read(schema.STAGING_WEATHER))

    stage_weather(warehouse, weather_log(), clock())
    with pytest.raises(ConstraintViolation, match="t_air_temperature_not_null"):
        stage_weather(
            warehouse,
            weather_log(make_observation("2021-01-06", None, loaded_ts="2021-03-01")),
            clock(),
        )
    assert collect_sorted(warehouse.read(schema.STAGING_WEATHER)) == staged
    assert warehouse.marker(schema.STAGING_WEATHER) == parse_ts("2021-02-01")


def test_strict_staging_skips_all_rows_of_rejected_load(warehouse, flight_log, clock):
    raw_df = flight_log(
        make_flight(flight_number=1, loaded_ts="2021-02-01"),
        make_flight(flight_number=1, loaded_ts="2021-02-01", quarter=0),
        make_flight(flight_number=2, loaded_ts="2021-02-02"),
        make_flight(flight_number=3, loaded_ts="2021-02-02", cancellation_code="E"),
        make_flight(flight_number=4, loaded_ts="2021-02-03", crs_dep_time="2460"),
    )
    stage_flights_strictly(warehouse, raw_df, clock())
    assert [
        row[-1] for row in collect_sorted(warehouse.read(LOAD_VALIDATION_RESULTS))
    ] == ["accepted", "refused", "staged_only"]
    assert collect_sorted(warehouse.read(schema.STAGING_FLIGHTS), "flight_number") == [
        (1,),
        (4,),
    ]


def test_file_delivered_before_watermark_is_still_staged(
    spark, warehouse, airports, tmp_path, clock
):
    manifest_schema = "folder string, file_name string, first_line bigint, delivered_ts timestamp_ntz, station string"
    manifest_df = make_df(
        spark,
        manifest_schema,
        [("1 +", "a", 2, "2021-05-01", None), ("2 +", "b", 2, "2021-02-01", None)],
    )
    for number in (1, 2):
        path = write_csv(
            tmp_path / f"{number} +" / "f.csv",
            FLIGHT_FEED,
            [make_flight(flight_number=number)],
        )
        runner.run_warehouse(
            spark,
            warehouse.location,
            airports,
            Delivery([path], manifest_df),
            now=clock(),
        )
    staged = collect_sorted(
        warehouse.read(schema.STAGING_FLIGHTS), "flight_number", "raw_loaded_ts"
    )
    assert staged == [(1, parse_ts("2021-05-01")), (2, parse_ts("2021-02-01"))]


def test_cli_loads_files_and_applies_airport_lookup_changes(
    spark, warehouse, airports, tmp_path, capsys
):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    airports.write.parquet(old_path)
    airports.union(make_df(spark, AIRPORT_SCHEMA, [(9, "LNK", "KLNK")])).write.parquet(
        new_path
    )
    flight_file = write_csv(tmp_path / "f.csv", FLIGHT_FEED, [make_flight()] * 2)
    weather_file = write_csv(
        tmp_path / "w.csv", WEATHER_FEED, [make_observation("2021-01-05 06:00")]
    )

    common_args = [warehouse.location, "--author", "5"]
    input_args = [
        "--flights",
        flight_file,
        "--weather",
        weather_file,
        "--time-formats",
        "iso",
    ]
    main(["load", *common_args, "--airports", old_path, *input_args], spark)
    assert collect_sorted(
        warehouse.read(schema.FACT_DEPARTURE), "airport_origin_dk", "author"
    ) == [(7, "5")]
    main(["rebuild", *common_args, "--airports", new_path], spark)
    assert collect_sorted(
        warehouse.read(schema.FACT_DEPARTURE), "airport_origin_dk", "author"
    ) == [(9, "5")]
    main(["load", *common_args, "--airports", old_path, "--full-refresh"], spark)
    main(["trace", *common_args, "--airports", old_path], spark)
    assert collect_sorted(
        warehouse.read(FACT_LINEAGE), "airport_origin_dk", "flight_line", "weather_line"
    ) == [(7, 2, 2)]
    assert collect_sorted(warehouse.read(DAILY_SUMMARY), "airport_origin_dk") == [(7,)]
    main(["register", *common_args, "--members", "équipe cinq"], spark)
    assert collect_sorted(warehouse.read(schema.CONTRIBUTORS)) == [(5, "équipe cinq")]
    main(["compact", *common_args, "--before", "2999-01-01"], spark)
    assert warehouse.read(schema.SRC_FLIGHTS).count() == 1
    main(["status", warehouse.location], spark)
    assert "fact_departure" in capsys.readouterr().out
