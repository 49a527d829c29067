"""Tests that maintenance of large tables does not shuffle unaffected rows."""

import re

import pytest

from aerostrata import schema
from aerostrata.functions.times import HOUR, MINUTE
from aerostrata.jobs import detail, keys, mart, runner, staging
from aerostrata.operators import joins, repeats, temporal
from aerostrata.plans import departures
from aerostrata.reports import operations
from aerostrata.scratch import materialize
from aerostrata.sources import tables
from tests.builders import (
    SHARED_FACT_FIELDS,
    parse_ts,
    make_fact,
    make_flight,
    make_df,
    make_observation,
    collect_sorted,
)


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch):
    monkeypatch.setattr(repeats, "WORTH_SIFTING_BYTES", 0)


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a module function, recording ``capture(*args)`` for each call."""

    def spy(module, name, capture):
        original, calls = getattr(module, name), []

        def wrapper(*args):
            calls.append(capture(*args))
            return original(*args)

        monkeypatch.setattr(module, name, wrapper)
        return calls

    return spy


@pytest.mark.parametrize("last_key", [20_000, 40_000], ids=["few keys", "many keys"])
def test_join_is_prefiltered_to_candidate_matches(spark, last_key):
    df = materialize(spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id"))
    keys_df = materialize(
        spark.range(19_899, last_key).selectExpr("int(nullif(id, 19899)) AS key")
    )
    left_candidates_df, right_candidates_df, _ = repeats.split_join_candidates(
        df, keys_df, ["key"]
    )
    assert left_candidates_df.count() < 200 and right_candidates_df.count() < 200
    assert collect_sorted(repeats.sifted_join(df, keys_df, "left_semi"), "id") == [
        (n,) for n in range(19_900, 20_000)
    ]
    assert collect_sorted(repeats.sifted_join(df, keys_df, "left_anti"), "id") == [
        (n,) for n in range(19_900)
    ]


def test_bulk_id_assignment_is_gapless_idempotent_and_avoids_shuffle(
    spark, warehouse, clock, calls_of
):
    dense_id_calls = calls_of(keys, "with_dense_ids", lambda *_: True)
    key_maps = []
    for size in (300, 500, 500):
        stations_df = spark.range(size).selectExpr(
            "string(id) AS icao_code", "TIMESTAMP_NTZ '2021-01-05' local_datetime"
        )
        keys.assign_weather_ids(warehouse, stations_df, clock())
        key_maps.append(
            collect_sorted(warehouse.read(schema.ID_WEATHER), "dwh_id", "icao_code")
        )
    assert [dwh_id for dwh_id, _ in key_maps[2]] == list(range(1, 501))
    assert {code for _, code in key_maps[2]} == set(map(str, range(500)))
    assert key_maps[0] == key_maps[1][:300] and key_maps[1] == key_maps[2]
    assert not dense_id_calls


def test_route_code_lookup_avoids_shuffle(spark, capsys):
    routes = [
        (7, 2, "LNK", "ORD"),
        (7, 2, "LNK", "ORD"),
        (7, 3, "LNK", "DEN"),
        (7, None, "LNK", "XXX"),
    ]
    schema_ddl = "airport_origin_dk bigint, airport_dest_dk bigint, origin_code string, dest_code string"
    flights_df = make_df(spark, schema_ddl, routes)
    enriched_df = departures.with_route_codes(
        make_df(
            spark,
            SHARED_FACT_FIELDS,
            [make_fact(), make_fact(airport_destination_dk=3)],
        ),
        flights_df,
    )
    assert collect_sorted(enriched_df, "origin_code", "dest_code") == [
        ("LNK", "DEN"),
        ("LNK", "ORD"),
    ]
    enriched_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_delete_prefilters_table_when_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch, calls_of
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 64)
    join_types = calls_of(tables, "sifted_join", lambda df, keys_df, how: how)
    table = warehouse.table(schema.FACT_DEPARTURE)
    table.append(
        make_df(
            spark,
            SHARED_FACT_FIELDS,
            [make_fact(flight_number=str(number)) for number in range(100, 200)],
        )
    )
    table.delete(
        table.matching(
            materialize(
                table.read().filter("flight_number < '130'").select(*schema.FACT_KEY)
            )
        )
    )
    assert collect_sorted(table.read(), "flight_number") == [
        (str(number),) for number in range(130, 200)
    ]
    assert join_types == ["left_semi", "left_anti"]


@pytest.fixture(scope="module")
def marts(spark):
    """Return a 500-row mart before and after a run (one delete, one update, one insert), plus the run timestamp."""
    initial_rows = [
        make_fact(
            flight_number=str(number), written_ts="2021-02-01" if number % 2 else None
        )
        for number in range(500)
    ]
    upserted_rows = [
        make_fact(flight_number=number, t=-3, written_ts="2021-03-01")
        for number in ("1", "500")
    ]
    snapshots = (
        make_df(spark, schema.FACT_DEPARTURE.fields, rows)
        for rows in (initial_rows, initial_rows[2:] + upserted_rows)
    )
    return *map(materialize, snapshots), parse_ts("2021-03-01")


def test_cleanup_looks_up_only_invalid_flights_in_detail_layer(
    spark, warehouse, airports, flight_log, calls_of
):
    reformatted = make_flight(flight_date="1/5/2021", tail_number=None)
    withdrawn = make_flight(flight_number=102, tail_number=None)
    runner.refresh_flights(
        warehouse,
        flight_log(make_flight(), reformatted, withdrawn),
        airports,
        parse_ts("2022-01-01"),
    )
    warehouse.table(schema.FACT_DEPARTURE).append(
        make_df(
            spark, SHARED_FACT_FIELDS, [make_fact(), make_fact(flight_number="102")]
        )
    )
    join_input_counts = calls_of(mart, "sifted_join", lambda df, *_: df.count())
    mart.delete_withdrawn_facts(warehouse, airports)
    assert collect_sorted(warehouse.read(schema.FACT_DEPARTURE), "flight_number") == [
        ("101",)
    ]
    assert join_input_counts == [2, 0]


def test_weather_join_does_not_shuffle_duplicate_timestamp_columns(spark, capsys):
    points_df = make_df(
        spark,
        "origin bigint, time timestamp_ntz",
        [(7, f"2021-01-05 09:0{minute}") for minute in range(3)],
    )
    observations = [
        (7, f"2021-01-05 {start_time}", t)
        for t, start_time in enumerate(("08:59:30", "09:00", "09:01:10", "09:01:20"))
    ]
    observations_df = make_df(
        spark, "airport_dk bigint, date_start timestamp_ntz, t int", observations
    )
    joined_df = departures.with_weather(
        points_df, observations_df, {"weather": ("origin", "time")}, "t"
    )
    assert collect_sorted(joined_df, "weather.t") == [(1,), (1,), (3,)]
    joined_df.explain()
    assert not re.search(r"\b(_at|_from)#", capsys.readouterr().out)


def test_incremental_weather_merge_avoids_joining_all_observations(
    warehouse, airports, weather_log, calls_of
):
    lookup_calls = calls_of(detail, "observations_at", lambda *_: True)
    first_batch = [
        make_observation("2021-01-05 06:00", 1),
        make_observation("2021-01-05 08:00", 2),
    ]
    second_batch = [
        make_observation(
            f"2021-01-05 0{hour}:00", hour, icao_code="KLNK", loaded_ts="2021-03-01"
        )
        for hour in (7, 8)
    ]
    first_run_ts = parse_ts("2022-01-01")
    second_run_ts = parse_ts("2022-01-02")
    runner.refresh_weather(warehouse, weather_log(*first_batch), airports, first_run_ts)
    runner.refresh_weather(
        warehouse, weather_log(*first_batch, *second_batch), airports, second_run_ts
    )
    history_df = warehouse.read(schema.AIRPORT_WEATHER).selectExpr(
        "t", "hour(date_end) AS until", "loaded_ts"
    )
    assert collect_sorted(history_df) == [
        (1, 7, first_run_ts),
        (7, 8, second_run_ts),
        (8, 0, second_run_ts),
    ]
    assert not lookup_calls


def test_rebuild_looks_up_only_potentially_unmapped_keys(
    warehouse, airports, flight_log, clock, calls_of
):
    runner.refresh_flights(warehouse, flight_log(make_flight()), airports, clock())
    staging.stage_flights(
        warehouse,
        flight_log(
            make_flight(), make_flight(flight_number=102, loaded_ts="2021-03-01")
        ),
        clock(),
    )
    lookup_keys = calls_of(
        detail,
        "assign_flight_ids",
        lambda _, staged_df, *args: collect_sorted(staged_df, "flight_number"),
    )
    detail.rebuild_detail_layer(warehouse, airports, clock())
    assert lookup_keys == [[(102,)]]
    assert collect_sorted(
        warehouse.read(schema.ID_FLIGHTS), "flight_number", "dwh_id"
    ) == [(101, 1), (102, 2)]
    assert warehouse.read(schema.FLIGHTS).count() == 2


def test_released_observations_are_deduplicated_without_shuffling_unrelated_rows(
    airports, weather_log, calls_of
):
    join_types = calls_of(detail, "sifted_join", lambda df, keys_df, how: how)
    now = parse_ts("2022-01-01")
    newer_duplicate = make_observation(
        "2021-01-05", 2, icao_code="KLNK", loaded_ts="2021-03-01"
    )
    staged_df = staging.add_staging_timestamps(
        weather_log(
            make_observation("2021-01-05", 1),
            newer_duplicate,
            make_observation("2021-01-06", 3),
        ),
        now,
    )
    released_df = detail.observations_at(
        staged_df, staged_df.filter("t_air_temperature = 1"), airports, now
    )
    assert collect_sorted(released_df, "airport_dk", "t") == [(7, 2)]
    assert join_types == ["left_semi"]


def test_bitemporal_asof_join_prunes_versions_that_cannot_match(spark, calls_of):
    materialized_counts = calls_of(temporal, "materialize", lambda df: df.count())
    start = parse_ts("2021-01-01")
    schema_ddl = "key bigint, time timestamp_ntz, known timestamp_ntz"
    late_hours = {*range(1, 1000, 2), *range(400, 600), *range(900, 1000)}
    versions = [
        (1, start + hour * HOUR, "2021-04-01" if hour in late_hours else "2021-03-01")
        for hour in range(1000)
    ]
    points = [(1, start + hour * HOUR, "2021-03-15") for hour in (-1, 101, 550, 999)]
    join_inputs = (
        materialize(make_df(spark, schema_ddl, rows)) for rows in (points, versions)
    )
    joined_df = temporal.bitemporal_asof_join(
        *join_inputs, "key", "time", "known", "found", MINUTE
    )
    assert collect_sorted(joined_df, "found.time") == [
        (None,),
        *[(start + hour * HOUR,) for hour in (100, 398, 898)],
    ]
    assert materialized_counts[:2] == [4, 2] and materialized_counts[2] < 200


def test_backlog_only_congestion_materializes_only_scheduled_and_actual_minutes(
    spark, calls_of
):
    materialized_counts = calls_of(operations, "materialize", lambda df: df.count())
    schema_ddl = "origin_code string, flight_dep_scheduled_ts timestamp_ntz, flight_dep_actual_ts timestamp_ntz"
    rows = [
        ("LNK", "2021-01-05 10:00", "2021-01-05 10:20"),
        ("LNK", "2021-01-05 10:10", "2021-01-05 10:10"),
    ]
    flights_df = make_df(spark, schema_ddl, rows)
    assert collect_sorted(
        operations.with_congestion(flights_df, flights_df, reach=None), "backlog"
    ) == [(0,), (1,)]
    assert materialized_counts == [3]


def test_tables_and_materialized_copies_use_zstd(spark, warehouse):
    facts_df = materialize(make_df(spark, SHARED_FACT_FIELDS, [make_fact()]))
    warehouse.table(schema.FACT_DEPARTURE).append(facts_df)
    for df in (facts_df, warehouse.read(schema.FACT_DEPARTURE)):
        assert {file.split(".")[-2] for file in df.inputFiles()} == {"zstd"}


def test_day_partitioned_input_is_not_rebalanced_on_write(
    warehouse, airports, flight_log, clock, calls_of, capsys
):
    def capture_rebalance(table, df, _):
        df.explain()
        return table.spec.name, "REBALANCE_PARTITIONS_BY_COL" in capsys.readouterr().out

    writes = calls_of(tables.ManagedTable, "_write", capture_rebalance)
    flights_df = flight_log(
        *[make_flight(flight_date=f"1/{day}/2021") for day in range(1, 15)]
    )
    runner.refresh_flights(warehouse, flights_df, airports, clock())
    assert {
        ("staging_flights", True),
        ("flights", False),
        ("id_flights", False),
    } <= set(writes)
    assert [
        warehouse.read(spec).count() for spec in (schema.FLIGHTS, schema.ID_FLIGHTS)
    ] == [14, 14]
