"""Tests for queries with multiple valid results: approximate aggregates, surrogate IDs and arbitrary row selection."""

from bisect import bisect_left, bisect_right

import pytest

from aerostrata.audits import queries as audits
from aerostrata.audits import volumes
from aerostrata.jobs import queries as jobs
from aerostrata.plans.sql import FLIGHT_KEY, STAGED_FLIGHTS, FACTS_WITH_KNOWN_DELAY
from aerostrata.reports import queries as reports
from tests.builders import RAW_FLIGHT_FIELDS, make_flight, make_df, collect_sorted
from tests.comparison import connect


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql):
    return connect(data_dir).execute(sql).fetchall()


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_aircraft_estimates_are_within_tolerance(spark, folder):
    exact_counts = run_reference_query(
        folder,
        """SELECT origin, reporting_airline, count(*), count(DISTINCT tail_number) FROM src_flights
           WHERE tail_number IS NOT NULL GROUP BY origin, ROLLUP (reporting_airline) ORDER BY 1, 2 NULLS FIRST""",
    )
    assert collect_sorted(audits.approx_aircraft_per_airport(spark, folder)) == [
        (*row[:3], about(row[3])) for row in exact_counts
    ]


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    fleet_df = spark.range(60_000, numPartitions=1).selectExpr(
        "'LNK' AS origin",
        "'Q1' AS reporting_airline",
        "CAST(id AS STRING) AS tail_number",
    )
    without_duplicates, with_duplicates = (
        collect_sorted(volumes.estimate_aircraft_per_airport(df), "aircraft")
        for df in (fleet_df, fleet_df.union(fleet_df).repartition(5))
    )
    assert without_duplicates == with_duplicates == [(about(60_000),)] * 2


def test_frequent_routes_are_exactly_those_meeting_min_support(spark, folder):
    frequent_routes_sql = """SELECT origin, dest, count(*) FROM src_flights GROUP BY ALL
                  HAVING count(*) >= 0.0015 * (SELECT count(*) FROM src_flights) ORDER BY ALL"""
    assert collect_sorted(
        audits.approx_frequent_routes(spark, folder)
    ) == run_reference_query(folder, frequent_routes_sql)


def test_key_growth_estimates_are_within_tolerance(spark, folder):
    exact_counts = run_reference_query(
        folder,
        f"""SELECT loaded_ts, count(*), count(DISTINCT row({FLIGHT_KEY})),
                   (SELECT count(DISTINCT row({FLIGHT_KEY})) FROM src_flights WHERE loaded_ts <= load.loaded_ts)
            FROM src_flights load GROUP BY loaded_ts ORDER BY loaded_ts""",
    )
    assert collect_sorted(audits.approx_key_growth(spark, folder)) == [
        (*row[:2], *map(about, row[2:])) for row in exact_counts
    ]


def test_key_growth_does_not_rescan_previous_loads(spark, warehouse):
    sketch_table = warehouse.table(volumes.KEY_SKETCHES)
    for loaded_ts, flight_numbers in (
        ("2021-01-01", range(10)),
        ("2021-06-01", range(5, 20)),
    ):
        rows = [
            make_flight(flight_number=number, loaded_ts=loaded_ts)
            for number in flight_numbers
        ]
        volumes.sketch_new_loads(sketch_table, make_df(spark, RAW_FLIGHT_FIELDS, rows))
    assert collect_sorted(
        volumes.estimate_key_growth(sketch_table.read()), "load_keys", "total_keys"
    ) == [(10, 10), (15, 20)]


def test_delay_quantiles_are_within_rank_error_bound(spark, folder):
    groups = run_reference_query(
        folder,
        f"""SELECT airport_origin_dk, weather_type_dk, list(dep_delay_min ORDER BY dep_delay_min)
            FROM ({FACTS_WITH_KNOWN_DELAY}) GROUP BY ALL ORDER BY 1, 2""",
    )
    for (*group_key, delays), row in zip(
        groups,
        collect_sorted(reports.approx_delay_quantiles(spark, folder)),
        strict=True,
    ):
        assert row[:3] == (*group_key, len(delays))
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - quantile * len(delays)) <= 0.005 * len(delays) + 1
                for rank in ranks
            )


def test_any_observation_returns_one_intact_raw_row_per_key(spark, folder):
    raw_rows = set(run_reference_query(folder, "FROM src_weather"))
    selected_rows = collect_sorted(jobs.any_observation_per_key(spark, folder))
    assert set(selected_rows) <= raw_rows
    assert [row[:2] for row in selected_rows] == sorted({row[:2] for row in raw_rows})


def test_new_flight_ids_start_after_max_id_across_all_systems(spark, folder):
    expected = run_reference_query(
        folder,
        f"""SELECT {FLIGHT_KEY}, min(dwh_id) FILTER (system_n = 'flights')
            FROM ({STAGED_FLIGHTS}) LEFT JOIN flight_key_map USING ({FLIGHT_KEY}) GROUP BY ALL ORDER BY ALL""",
    )
    ((max_id,),) = run_reference_query(folder, "SELECT max(dwh_id) FROM flight_key_map")
    key_map_rows = collect_sorted(jobs.flight_surrogate_keys(spark, folder))
    assert [
        (*key, None if is_new else dwh_id) for *key, dwh_id, _, is_new in key_map_rows
    ] == expected
    new_ids = sorted(dwh_id for *_, dwh_id, _, is_new in key_map_rows if is_new)
    assert new_ids == list(range(max_id + 1, max_id + 1 + len(new_ids)))


def test_weather_ids_are_consecutive_across_runs(spark, folder):
    keys = run_reference_query(
        folder,
        "SELECT icao_code, local_datetime, min(loaded_ts) FROM src_weather GROUP BY ALL ORDER BY ALL",
    )
    expected = [
        (*key, jobs.FIRST_RUN if loaded_ts < jobs.FIRST_RUN else jobs.SECOND_RUN)
        for *key, loaded_ts in keys
    ]
    key_map_df = jobs.weather_surrogate_keys(spark, folder)
    assert (
        collect_sorted(key_map_df, "icao_code", "local_time", "loaded_ts") == expected
    )
    assert [
        dwh_id for _, dwh_id in collect_sorted(key_map_df, "loaded_ts", "dwh_id")
    ] == list(range(1, len(keys) + 1))
