"""Maintenance jobs must be idempotent and must preserve other authors' data."""

import pytest
from pyspark.sql.functions import col

from aerostrata import schema
from aerostrata.jobs.compaction import compact_log
from aerostrata.jobs.mart import delete_withdrawn_facts, upsert_facts
from aerostrata.jobs.runner import refresh_flights, run_warehouse
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED
from tests.builders import (
    RAW_FLIGHT_FIELDS,
    RAW_OBSERVATION_FIELDS,
    SHARED_FACT_FIELDS,
    parse_ts,
    make_fact,
    make_flight,
    make_df,
    make_observation,
    collect_sorted,
    rows_written,
    write_csv,
)

NOW = parse_ts("2022-01-01")
LATER = parse_ts("2022-01-02")
AUTHORS = [None, "02", "2", "3"]


@pytest.fixture
def mart(spark, warehouse):
    table = warehouse.table(schema.FACT_DEPARTURE)
    table.append(
        make_df(
            spark,
            SHARED_FACT_FIELDS,
            [make_fact(flight_number=str(n), author=a) for n, a in enumerate(AUTHORS)],
        )
    )
    return table


def test_deletes_only_own_facts_withdrawn_in_staging(spark, warehouse, mart, airports):
    mart.append(
        make_df(
            spark,
            SHARED_FACT_FIELDS,
            [
                make_fact(),
                make_fact(flight_scheduled_ts="2021-03-01", flight_number="unstaged"),
            ],
        )
    )
    withdrawn = [
        make_flight(flight_number=number, tail_number=None) for number in range(4)
    ]
    key_variants = [
        make_flight(),
        make_flight(flight_date="1/5/2021", tail_number=None),
    ]
    refresh_flights(
        warehouse,
        make_df(spark, RAW_FLIGHT_FIELDS, withdrawn + key_variants),
        airports,
        NOW,
    )
    for expected in ({"fact_departure": {20210105: 4}}, {}):
        with rows_written(mart) as written:
            delete_withdrawn_facts(warehouse, airports)
        assert written == expected
    remaining = [("0", None), ("1", "02"), ("101", "2"), ("3", "3"), ("unstaged", "2")]
    assert collect_sorted(mart.read(), "flight_number", "author") == remaining
    assert set(collect_sorted(mart.read(), "loaded_ts")) == {(parse_ts("2021-02-01"),)}


def test_upserting_unchanged_fact_updates_loaded_ts_but_not_written_ts(spark, mart):
    own_facts = [make_fact(flight_number="2"), make_fact(flight_number="3")]
    upsert_facts(mart, make_df(spark, SHARED_FACT_FIELDS, own_facts), NOW)
    assert collect_sorted(mart.read(), "flight_number", "loaded_ts", "written_ts")[
        2:
    ] == [("2", NOW, None), ("3", NOW, NOW)]


def test_two_warehouses_write_sequentially_to_external_mart(
    spark, airports, tmp_path, clock
):
    shared_locations = {
        "mart_location": str(tmp_path / "mart"),
        "register_location": str(tmp_path / "register"),
    }
    weather_files = [
        write_csv(
            tmp_path / "w.csv", WEATHER_FEED, [make_observation("01.01.2021 00:00")]
        )
    ]

    def load_as_author(author, day, number, **locations):
        flight_files = [
            write_csv(
                tmp_path / f"{number}.csv",
                FLIGHT_FEED,
                [make_flight(flight_date=day, flight_number=number)],
            )
        ]
        options = {
            "now": clock(),
            "author": author,
            "members": f"team {author}",
            **locations,
        }
        return run_warehouse(
            spark,
            str(tmp_path / str(author)),
            airports,
            flight_files,
            weather_files,
            **options,
        )

    load_as_author(2, "1/5/2021", 1, **shared_locations)
    other_warehouse = load_as_author(7, "2/5/2021", 2, **shared_locations)
    own_warehouse = load_as_author(2, "2/5/2021", 3)
    spark.sql(f"DROP DATABASE {other_warehouse.database} CASCADE")
    mart = own_warehouse.table(schema.FACT_DEPARTURE)
    assert collect_sorted(spark.table(mart.name), "flight_number", "author") == [
        ("1", "2"),
        ("2", "7"),
        ("3", "2"),
    ]
    assert collect_sorted(own_warehouse.read(schema.CONTRIBUTORS)) == [
        (2, "team 2"),
        (7, "team 7"),
    ]
    mart.delete_where(col("author") == "2")
    assert collect_sorted(mart.read(), "author") == [("7",)]
    with pytest.raises(ValueError, match="keeps fact_departure in"):
        Warehouse(
            spark, own_warehouse.location, mart_location=str(tmp_path / "elsewhere")
        )


def test_compaction_drops_emptied_partition_and_is_idempotent(spark, warehouse):
    log = warehouse.table(schema.SRC_WEATHER)
    loads = [
        ("2021-01-01", "2021-01-02"),
        *[("2021-01-01", "2021-03-20"), ("2021-02-01", "2021-03-02")] * 2,
    ]
    log.append(
        make_df(
            spark,
            RAW_OBSERVATION_FIELDS,
            [make_observation(time, loaded_ts=loaded_ts) for time, loaded_ts in loads],
        )
    )
    for _ in range(2):
        compact_log(log, schema.STAGING_WEATHER, parse_ts("2021-03-10"))
        assert [
            loaded_ts.day for (loaded_ts,) in collect_sorted(log.read(), "loaded_ts")
        ] == [2, 20, 20]
        assert log.days() == [20210302, 20210320]
