"""Tests for physical plan and scratch storage properties that matter on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from aerostrata.audits import queries as audits
from aerostrata.jobs.load_window import LoadWindow
from aerostrata.jobs.staging import stage_weather
from aerostrata.operators import dedup, joins
from aerostrata.operators.merge import upsert
from aerostrata.plans.airports import with_airport_key
from aerostrata.plans.departures import with_weather
from aerostrata.plans.flights import staged_flights, typed_flights
from aerostrata.plans.layers import Layers
from aerostrata.reports import queries as reports
from aerostrata.schema import STAGING_WEATHER
from aerostrata.scratch import discard, materialize, materialized, create_scratch_dir
from aerostrata.sources import files
from tests.builders import (
    parse_ts,
    make_flight,
    make_df,
    make_observation,
    collect_sorted,
)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def nothing_fits_in_memory(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(dedup, "SMALL_INPUT_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.usefixtures("nothing_fits_in_memory")
@pytest.mark.parametrize(
    "query",
    [
        reports.delay_by_weather_type,
        reports.weather_along_flight,
        reports.weather_spells,
        reports.aircraft_turnarounds,
        reports.departure_congestion,
        audits.observation_gaps,
        audits.raw_to_mart_reconciliation,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python_operators(
    spark, awkward_tables, plan_of, query
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python",
        plan_of(query(spark, awkward_tables)),
    )


@pytest.mark.usefixtures("nothing_fits_in_memory")
def test_weather_join_partitions_by_airport_and_time_slot(
    spark, awkward_tables, plan_of
):
    plan = plan_of(Layers(spark, awkward_tables).facts)
    assert re.search(r"Left keys \[2\]: \[airport_origin_dk#\w+, _point_slot#", plan)


@pytest.fixture
def kilobytes_are_large(spark):
    conf_keys = (
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    for conf_key in conf_keys:
        spark.conf.set(conf_key, "2k")
    yield
    for conf_key in conf_keys:
        spark.conf.unset(conf_key)


@pytest.mark.usefixtures("nothing_fits_in_memory", "kilobytes_are_large")
def test_skewed_partitions_are_split_in_airport_and_weather_joins(
    spark, airports, plan_of
):
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id",
        "IF(id < 0, 'ORD', 'LNK') AS origin",
        "TIMESTAMP_NTZ '2021-01-05' + make_dt_interval(id DIV 19000) AS time",
    )
    observations_df = make_df(
        spark, "airport_dk bigint, date_start timestamp_ntz", [(7, "2021-01-01")]
    )
    keyed_df = with_airport_key(
        skewed_df, airports, "iata_code", col("origin"), "origin_dk"
    )
    joined_df = with_weather(
        keyed_df, observations_df, {"weather": ("origin_dk", "time")}
    )
    assert [row.weather.date_start for row in joined_df.collect()] == [
        parse_ts("2021-01-01")
    ] * 20_000
    skew_join_keys = re.findall(
        r"skew=true\).*\nLeft keys.*?(origin|_point_slot)#", plan_of(joined_df)
    )
    assert set(skew_join_keys) == {"origin", "_point_slot"}


def test_small_input_shuffles_once_and_large_input_deduplicates_before_each_shuffle(
    flight_log, plan_of, monkeypatch
):
    distinct_flights = [make_flight(flight_number=number) for number in range(1000)]
    small_df = typed_flights(staged_flights(flight_log(*distinct_flights)))
    monkeypatch.setattr(dedup, "SMALL_INPUT_BYTES", 0)
    large_df = typed_flights(
        staged_flights(flight_log(*distinct_flights, *[make_flight()] * 500))
    )
    assert len(re.findall(r"\) Exchange", plan_of(small_df))) == 1
    assert plan_of(large_df).count("row_number(), 1, Partial") == 2
    assert collect_sorted(small_df) == collect_sorted(large_df)


def test_load_window_uses_predicate_pushdown_and_partition_pruning(
    warehouse, weather_log, plan_of
):
    stage_weather(
        warehouse,
        weather_log(make_observation("2021-01-05"), make_observation("2021-01-06")),
        parse_ts("2021-02-01"),
    )
    window = LoadWindow(
        parse_ts("2021-02-01"), parse_ts("2021-02-02"), {20210105: 20210105}
    )
    df = (
        warehouse.table(STAGING_WEATHER)
        .read(window.days)
        .filter(window.holds())
        .select("icao_code")
    )
    assert [file.split("/")[-2] for file in df.inputFiles()] == ["part_day=20210105"]
    assert "GreaterThanOrEqual(loaded_ts,2021-02-01T00:00)" in plan_of(df)
    assert "ReadSchema: struct<icao_code:string,loaded_ts:timestamp_ntz>" in plan_of(df)


def test_small_upsert_shuffles_only_rows_with_matching_keys(spark, plan_of):
    target_df, source_df = (
        materialize(spark.range(size).withColumn("size", lit(size)))
        for size in (100_000, 3)
    )
    merged_df = upsert(target_df, source_df, ["id"])
    assert re.search(
        "BroadcastHashJoin LeftSemi.*BroadcastHashJoin LeftAnti",
        plan_of(merged_df),
        re.DOTALL,
    )
    assert collect_sorted(merged_df.groupBy("size").count()) == [
        (3, 3),
        (100_000, 99_997),
    ]


def test_cleanup_deletes_replaced_copy_and_rejects_non_scratch_paths(spark, tmp_path):
    original_df = materialize(spark.range(3))
    path = original_df.inputFiles()[0]
    assert (
        materialize(original_df.union(original_df), replacing=original_df).count() == 6
    )
    assert not files.exists(spark, path)
    for non_scratch_path in (
        files.qualify_path(spark, str(tmp_path)),
        f"{create_scratch_dir(spark, 'rows')}/..",
    ):
        with pytest.raises(ValueError, match="not scratch space"):
            discard(spark, non_scratch_path)


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        path = materialized_df.inputFiles()[0]
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert files.qualify_path(spark, path).startswith(
            files.qualify_path(spark, checkpoint_dir)
        )
    assert not files.exists(spark, path)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "rows")
