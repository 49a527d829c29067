"""Tests for rollback, backfill, close and reopen: their effect on the stored layers and their idempotency."""

import pytest

from aerostrata import cli, schema
from aerostrata.jobs.mart import DAILY_SUMMARY
from aerostrata.jobs.runner import refresh_all, run_warehouse
from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED
from tests.builders import (
    parse_ts,
    make_flight,
    make_observation,
    collect_sorted,
    write_csv,
)

KEY_MAPS = (schema.ID_FLIGHTS, schema.ID_WEATHER)


@pytest.fixture
def all_tables(warehouse):
    return [
        warehouse.table(spec)
        for spec in (*schema.LOADED_TABLES, *schema.QUARANTINE_TABLES)
    ]


def test_cli_close_reopen_and_file_rollback(spark, warehouse, airports, tmp_path):
    airports.write.parquet(airports_path := str(tmp_path / "airports"))
    flight_files = [
        write_csv(
            tmp_path / f"{number}.csv", FLIGHT_FEED, [make_flight(flight_number=number)]
        )
        for number in (1, 2)
    ]
    weather_file = write_csv(
        tmp_path / "weather.csv", WEATHER_FEED, [make_observation("2021-01-05 06:00")]
    )

    def run_and_collect_facts(command, *options):
        cli.main(
            [command, warehouse.location, "--airports", airports_path, *options], spark
        )
        return collect_sorted(warehouse.read(schema.FACT_DEPARTURE), "flight_number")

    assert run_and_collect_facts(
        "load",
        "--flights",
        *flight_files,
        "--weather",
        weather_file,
        "--time-formats",
        "iso",
    ) == [("1",), ("2",)]
    assert run_and_collect_facts("close", "--before", "2021-02-01") == []
    assert run_and_collect_facts("reopen") == [("1",), ("2",)]
    file_name = (
        warehouse.read(schema.SRC_FLIGHTS).filter("flight_number = 2").first().file_name
    )
    assert run_and_collect_facts(
        "rollback", "--feed", FLIGHT_FEED.name, "--file", file_name
    ) == [("1",)]
    assert collect_sorted(warehouse.read(DAILY_SUMMARY), "departures") == [(1,)]


def test_rollback_requires_load_timestamp_or_file(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "rollback",
                "warehouse",
                "--airports",
                "airports.parquet",
                "--feed",
                FLIGHT_FEED.name,
            ]
        )
    assert "needs --loaded-at or --file" in capsys.readouterr().err
