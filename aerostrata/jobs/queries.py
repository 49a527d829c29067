"""Queries that run the jobs on a folder of input tables, each in its own temporary warehouse.

The raw logs record each row's load time, so history can be replayed: a run at :data:`FIRST_RUN` reads the rows
loaded before then, and a run at :data:`SECOND_RUN` reads all rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from aerostrata import schema
from aerostrata.functions.times import DAY, timestamp_literal
from aerostrata.jobs import keys, mart, runner, staging
from aerostrata.jobs.compaction import compact_log
from aerostrata.jobs.detail import rebuild_detail_layer
from aerostrata.jobs.load_window import compute_backlog, filter_loaded_before
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.plans.departures import OWN_AUTHOR
from aerostrata.plans.flights import (
    FLIGHT_NATURAL_KEY,
    usable_flights,
    valid_flights,
    with_schedule,
)
from aerostrata.plans.layers import Layers
from aerostrata.plans.weather import (
    default_station_observations,
    format_history_for_export,
    weather_history,
)
from aerostrata.scratch import materialize, create_scratch_dir
from aerostrata.session import run_concurrently
from aerostrata.sources import files
from aerostrata.sources.csv import (
    FEEDS,
    FLIGHT_FEED,
    WEATHER_FEED,
    Delivery,
    Feed,
    parse_lines,
)
from aerostrata.sources.inputs import read_archived_lines, read_input
from aerostrata.sources.tables import Table, TableSpec

# Timestamps of the replayed runs. The interim run is used only when replaying delivered files.
FIRST_RUN = datetime(2024, 2, 15)
INTERIM_RUN = datetime(2024, 4, 15)
SECOND_RUN = datetime(2024, 6, 1)
THIRD_RUN = SECOND_RUN + DAY
# Compaction retains every raw row loaded at or after this time.
RETENTION_CUTOFF = datetime(2024, 4, 1)
# Our entry in the contributor registry.
OWN_GROUP = "Группа № 2, équipe deux"
DEFAULT_STATION_VIEW = "default_station_weather"


def _import_table(
    spark: SparkSession, folder: str, name: str, spec: TableSpec
) -> Table:
    table = Warehouse.temporary(spark, folder).table(spec)
    table.append(read_input(spark, folder, name))
    return table


def _first_run_inputs(layers: Layers) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        filter_loaded_before(layers.raw_flights, FIRST_RUN),
        filter_loaded_before(layers.raw_weather, FIRST_RUN),
        layers.airports,
    )


def _full_inputs(layers: Layers) -> tuple[DataFrame, DataFrame, DataFrame]:
    return layers.raw_flights, layers.raw_weather, layers.airports


def job_staging_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged flights after both runs."""
    warehouse = Warehouse.temporary(spark, folder)
    raw_flights = Layers(spark, folder).raw_flights
    staging.stage_flights(
        warehouse, filter_loaded_before(raw_flights, FIRST_RUN), FIRST_RUN
    )
    staging.stage_flights(warehouse, raw_flights, SECOND_RUN)
    return warehouse.read(schema.STAGING_FLIGHTS).select(
        *schema.FLIGHT_COLUMNS, "loaded_ts"
    )


def job_staging_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged observations after both runs."""
    warehouse = Warehouse.temporary(spark, folder)
    raw_weather = Layers(spark, folder).raw_weather
    staging.stage_weather(
        warehouse, filter_loaded_before(raw_weather, FIRST_RUN), FIRST_RUN
    )
    staging.stage_weather(warehouse, raw_weather, SECOND_RUN)
    return warehouse.read(schema.STAGING_WEATHER).select(
        *schema.WEATHER_COLUMNS, "loaded_ts"
    )


def strict_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each flight load, where a single violation rejects the whole load."""
    warehouse = Warehouse.temporary(spark, folder)
    staging.stage_flights_strictly(
        warehouse, Layers(spark, folder).raw_flights, SECOND_RUN
    )
    return warehouse.read(staging.LOAD_VALIDATION_RESULTS)


def increment_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flights pending after the first run, with the merge action staging would apply to each."""
    warehouse = Warehouse.temporary(spark, folder)
    raw_flights = Layers(spark, folder).raw_flights
    staging.stage_flights(
        warehouse, filter_loaded_before(raw_flights, FIRST_RUN), FIRST_RUN
    )
    staging.snapshot_flight_increment(warehouse, raw_flights)
    return warehouse.read(staging.FLIGHT_INCREMENT)


def load_window_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load window and backlog across both raw logs for unset, midway, caught-up and future watermarks."""
    layers = Layers(spark, folder)
    watermarks = {
        "none": None,
        "mid": FIRST_RUN,
        "last_flights": layers.raw_flights.agg(F.max("loaded_ts")).first()[0],
        "future": datetime(2100, 1, 1),
    }
    return compute_backlog(
        {"flight_rows": layers.raw_flights, "weather_rows": layers.raw_weather},
        watermarks,
    )


def any_observation_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw observations by station and time, keeping an arbitrary whole row per key."""
    return Layers(spark, folder).raw_weather.dropDuplicates(
        ["local_datetime", "icao_code"]
    )


def flight_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the existing key map and return each valid flight's surrogate key with an ``is_new`` flag."""
    warehouse = Warehouse.temporary(spark, folder)
    existing_key_map = read_input(spark, folder, "flight_key_map")
    distinct_keys = (
        valid_flights(Layers(spark, folder).raw_flights)
        .select(*schema.FLIGHT_KEY)
        .distinct()
    )
    flight_keys, _ = run_concurrently(
        spark,
        lambda: materialize(with_schedule(distinct_keys)),
        lambda: warehouse.table(schema.ID_FLIGHTS).append(
            with_schedule(existing_key_map)
        ),
    )
    is_new = col("dwh_id") > keys.get_max_id(warehouse.table(schema.ID_FLIGHTS))
    keys.assign_flight_ids(warehouse, flight_keys, SECOND_RUN)
    return (
        keys.get_flight_ids(warehouse)
        .join(flight_keys, list(schema.FLIGHT_KEY), "left_semi")
        .withColumns({"system_n": lit(keys.FLIGHT_SYSTEM), "is_new": is_new})
    )


def weather_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key map for observations after both runs."""
    warehouse = Warehouse.temporary(spark, folder)
    raw_weather = Layers(spark, folder).raw_weather
    for observations, now in (
        (filter_loaded_before(raw_weather, FIRST_RUN), FIRST_RUN),
        (raw_weather, SECOND_RUN),
    ):
        keys.assign_weather_ids(
            warehouse, observations.select(*schema.WEATHER_KEY).distinct(), now
        )
    return warehouse.read(schema.ID_WEATHER)


def job_dds_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detail flights after a single load of the full raw log."""
    warehouse = Warehouse.temporary(spark, folder)
    layers = Layers(spark, folder)
    runner.refresh_flights(warehouse, layers.raw_flights, layers.airports, SECOND_RUN)
    return warehouse.read(schema.FLIGHTS).select(*schema.DETAIL_COLUMNS)


def job_dds_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather history after a single load of the full raw log."""
    warehouse = Warehouse.temporary(spark, folder)
    layers = Layers(spark, folder)
    runner.refresh_weather(warehouse, layers.raw_weather, layers.airports, SECOND_RUN)
    return format_history_for_export(warehouse.read(schema.AIRPORT_WEATHER))


def single_station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default station's history, leaving its observations registered as a temporary view."""
    layers = Layers(spark, folder)
    default_station_observations(
        layers.raw_weather, layers.airports
    ).createOrReplaceTempView(DEFAULT_STATION_VIEW)
    history = format_history_for_export(
        weather_history(spark.table(DEFAULT_STATION_VIEW))
    )
    return history.select(
        "airport_dk", *schema.WEATHER_CONDITION_COLUMNS, "date_start", "date_end"
    )


def detail_layer_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per airport for both detail tables, before and after rebuilding them from staging."""
    warehouse = Warehouse.temporary(spark, folder)
    layers = Layers(spark, folder)

    def count_rows_per_airport(name: str) -> DataFrame:
        flights = warehouse.read(schema.FLIGHTS).select(
            lit(schema.FLIGHTS.name), "airport_origin_dk"
        )
        weather = warehouse.read(schema.AIRPORT_WEATHER).select(
            lit(schema.AIRPORT_WEATHER.name), "airport_dk"
        )
        detail_rows = flights.union(weather).toDF("table_name", "airport_dk")
        return detail_rows.groupBy("table_name", "airport_dk").agg(
            count("*").alias(name)
        )

    runner.refresh_detail(warehouse, *_first_run_inputs(layers), FIRST_RUN)
    runner.refresh_detail(warehouse, *_full_inputs(layers), SECOND_RUN)
    counts_before = materialize(count_rows_per_airport("rows_before"))
    rebuild_detail_layer(warehouse, layers.airports, THIRD_RUN)
    return (
        counts_before.unionByName(
            count_rows_per_airport("rows_after"), allowMissingColumns=True
        )
        .groupBy("table_name", "airport_dk")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_before", "rows_after")
            ]
        )
    )


def job_fact_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departure facts, with origin weather, after a single load of both raw logs."""
    warehouse = Warehouse.temporary(spark, folder)
    runner.refresh_all(warehouse, *_full_inputs(Layers(spark, folder)), SECOND_RUN)
    return warehouse.read(schema.FACT_DEPARTURE).select(*schema.FACT_COLUMNS)


def daily_summary_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily summary per airport, refreshed from the mart after each of the two runs."""
    warehouse = Warehouse.temporary(spark, folder)
    layers = Layers(spark, folder)
    for inputs, now in (
        (_first_run_inputs(layers), FIRST_RUN),
        (_full_inputs(layers), SECOND_RUN),
    ):
        runner.refresh_all(warehouse, *inputs, now)
        mart.refresh_daily_summary(warehouse)
    return warehouse.read(mart.DAILY_SUMMARY)


def _import_shared_mart(spark: SparkSession, folder: str) -> Table:
    return _import_table(spark, folder, "shared_departures", schema.FACT_DEPARTURE)


def shared_mart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared mart after upserting our facts, whose ``loaded_ts`` is one day before the run."""
    shared_mart = _import_shared_mart(spark, folder)
    mart.upsert_facts(
        shared_mart,
        Layers(spark, folder).facts.withColumn(
            "loaded_ts", timestamp_literal(SECOND_RUN - DAY)
        ),
        SECOND_RUN,
    )
    return shared_mart.read().drop("written_ts")


def raw_weather_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw weather log after removing superseded rows loaded before the retention cutoff."""
    raw_log = _import_table(spark, folder, "src_weather", schema.SRC_WEATHER)
    compact_log(raw_log, schema.STAGING_WEATHER, RETENTION_CUTOFF)
    return raw_log.read().select(*schema.WEATHER_COLUMNS, "loaded_ts")


def raw_flight_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw flight log after removing rows loaded before the retention cutoff that staging would discard."""
    raw_log = _import_table(spark, folder, "src_flights", schema.SRC_FLIGHTS)
    compact_log(raw_log, schema.STAGING_FLIGHTS, RETENTION_CUTOFF)
    return raw_log.read().select(*schema.FLIGHT_COLUMNS, "loaded_ts")
