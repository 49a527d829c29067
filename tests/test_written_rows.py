"""Check that incremental runs rewrite only changed partitions by counting the rows in their output files."""

import pytest

from aerostrata import schema
from aerostrata.jobs import mart, runner
from aerostrata.plans.departures import departures
from aerostrata.sources import tables
from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED
from tests.builders import (
    make_flight,
    make_observation,
    collect_sorted,
    rows_written,
    write_csv,
)

DERIVED_TABLES = (
    schema.ID_FLIGHTS,
    schema.ID_WEATHER,
    schema.FLIGHTS,
    schema.AIRPORT_WEATHER,
    schema.FACT_DEPARTURE,
)
DAYS = (4, 5, 6)
FLIGHTS = [
    make_flight(
        flight_date=f"1/{day}/2021", crs_dep_time=dep_time, origin=origin, dest="DEN"
    )
    for day in DAYS
    for origin in ("LNK", "ORD")
    for dep_time in ("0800", "2000")
]
WEATHER = [
    make_observation(f"2021-01-0{day} 06:00", icao_code=station)
    for day in DAYS
    for station in ("LNK", "KORD")
]


@pytest.fixture
def run(warehouse, airports, flight_log, weather_log, clock):
    """Seed the warehouse and return a function that runs all jobs and counts rows written downstream of staging."""

    def run_and_count_writes(flights, weather):
        with rows_written(
            *map(warehouse.table, (*DERIVED_TABLES, mart.DAILY_SUMMARY))
        ) as written:
            runner.refresh_all(
                warehouse,
                flight_log(*flights),
                weather_log(*weather),
                airports,
                clock(),
            )
            mart.refresh_daily_summary(warehouse)
        return written

    run_and_count_writes(FLIGHTS, WEATHER)
    return run_and_count_writes


@pytest.mark.parametrize(
    "bulk_bytes", [tables._BULK_KEY_BYTES, 0], ids=["few keys", "in bulk"]
)
def test_rerun_writes_nothing_and_correction_rewrites_only_its_partition(
    warehouse, run, monkeypatch, bulk_bytes
):
    monkeypatch.setattr(tables, "_BULK_KEY_BYTES", bulk_bytes)
    assert run(FLIGHTS, WEATHER) == {}
    corrected = FLIGHTS[4] | {"dep_delay_minutes": 30, "loaded_ts": "2021-02-02"}
    redelivered = FLIGHTS[5] | {"loaded_ts": "2021-02-02"}
    expected = {
        "flights": {20210105: 4},
        "fact_departure": {20210105: 4},
        "daily_summary": {20210105: 2},
    }
    assert run([*FLIGHTS, corrected, redelivered], WEATHER) == expected
    counts_df = warehouse.read(schema.FACT_DEPARTURE).groupBy("written_ts").count()
    assert [fact_count for _, fact_count in collect_sorted(counts_df)] == [11, 1]


def test_late_observation_rejoins_only_flights_in_its_validity_interval(
    run, monkeypatch
):
    joined_flights = []

    def spy_on_departures(flights_df, *args):
        joined_flights.extend(
            collect_sorted(
                flights_df.selectExpr(
                    "origin_code", "CAST(flight_dep_scheduled_ts AS STRING)"
                )
            )
        )
        return departures(flights_df, *args)

    monkeypatch.setattr(mart, "departures", spy_on_departures)
    late_row = make_observation("2021-01-04 12:00", -9, loaded_ts="2021-02-02")
    assert run(FLIGHTS, [*WEATHER, late_row])["fact_departure"] == {20210104: 4}
    assert joined_flights == [("LNK", "2021-01-04 20:00:00")]
    # The newest observation has an open-ended validity interval, but the same conditions as the previous one.
    newest_row = make_observation(
        "2021-01-06 12:00", icao_code="KORD", loaded_ts="2021-02-03"
    )
    assert run(FLIGHTS, [*WEATHER, late_row, newest_row]) == {
        "id_weather": {20210106: 1},
        "airport_weather": {20210106: 3},
    }
    assert joined_flights[1:] == [("ORD", "2021-01-06 20:00:00")]


def test_rerun_without_new_files_writes_to_no_layer(
    spark, warehouse, airports, tmp_path, clock
):
    flight_files = [write_csv(tmp_path / "f.csv", FLIGHT_FEED, FLIGHTS)]
    weather_files = [
        write_csv(
            tmp_path / "w.csv", WEATHER_FEED, [make_observation("01.01.2021 00:00")]
        )
    ]
    for expected_table_count in (len(schema.LOADED_TABLES), 0):
        with rows_written(*map(warehouse.table, schema.LOADED_TABLES)) as written:
            runner.run_warehouse(
                spark,
                warehouse.location,
                airports,
                flight_files,
                weather_files,
                now=clock(),
            )
        assert len(written) == expected_table_count
