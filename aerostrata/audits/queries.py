"""Entry points that run each audit on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.audits import flights, integrity, volumes, weather
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.plans.layers import Layers
from aerostrata.schema import UNMATCHED_DEPARTURES
from aerostrata.sources.inputs import read_input


def duplicate_flight_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate raw flight keys, distinguishing exact duplicates from conflicting rows."""
    return flights.find_duplicate_keys(Layers(spark, folder).raw_flights)


def flight_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change history of the raw flights by load time."""
    return flights.build_version_history(Layers(spark, folder).raw_flights)


def flight_date_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct flight date string with its parsed timestamp and time of day."""
    return flights.profile_date_formats(Layers(spark, folder).raw_flights)


def key_spelling_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return flights staged more than once under different date or time formats."""
    return flights.find_key_format_collisions(Layers(spark, folder).staged_flights)


def reported_calendar_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights whose reported calendar fields do not match their date, per airline and month."""
    return flights.count_calendar_mismatches(Layers(spark, folder).typed_flights)


def carrier_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return flight keys where one airline's flight overwrote another's."""
    return flights.find_carrier_conflicts(Layers(spark, folder).raw_flights)


def reported_departure_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged flights whose reported departure time is inconsistent with their delay."""
    return flights.find_departure_mismatches(Layers(spark, folder).staged_flights)


def flight_key_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count ambiguous and orphaned keys in the legacy flight key map, per source system."""
    return flights.audit_key_map(
        read_input(spark, folder, "flight_key_map"), Layers(spark, folder).raw_flights
    )


def weather_load_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fresh, late-arriving and redelivered rows in each weather load."""
    return weather.audit_load_lateness(Layers(spark, folder).raw_weather)


def weather_station_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each station's numeric measures."""
    return weather.profile_stations(Layers(spark, folder).raw_weather)


def weather_phrase_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which weather phrases match a flag keyword."""
    return weather.audit_phrase_coverage(Layers(spark, folder).staged_weather)


def temperature_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return isolated sensor spikes in the staged temperatures."""
    return weather.find_temperature_spikes(Layers(spark, folder).staged_weather)


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return station outages with the number of departures joined to stale weather during each."""
    layers = Layers(spark, folder)
    return weather.find_observation_gaps(layers.paired(), layers.observations)


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows that violate each constraint."""
    layers = Layers(spark, folder)
    return integrity.count_constraint_violations(
        layers.raw_flights, layers.raw_weather, layers.airports
    )


def airport_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each raw airport and station code resolves against the airports table."""
    layers = Layers(spark, folder)
    return integrity.audit_code_resolution(
        layers.raw_flights, layers.raw_weather, layers.airports
    )


def unmatched_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Write detail flights missing from the mart to their reject table and return its contents."""
    layers = Layers(spark, folder)
    reject_table = Warehouse.temporary(spark, folder).table(UNMATCHED_DEPARTURES)
    reject_table.overwrite(
        integrity.find_unmatched_departures(layers.flights, layers.observations)
    )
    return reject_table.read()


def raw_to_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile flight row counts from the raw layer to the mart, per load."""
    layers = Layers(spark, folder)
    return integrity.reconcile_row_counts(
        layers.raw_flights, layers.staged_flights, layers.flights, layers.observations
    )


def shared_mart_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared mart facts with invalid keys or inconsistent columns, per contributor."""
    tables = (
        read_input(spark, folder, name)
        for name in ("shared_departures", "airports", "contributors")
    )
    return integrity.audit_mart_integrity(*tables)


def approx_aircraft_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct aircraft at each origin, per airline and overall."""
    return volumes.estimate_aircraft_per_airport(Layers(spark, folder).raw_flights)


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent routes in the raw flights."""
    return volumes.find_frequent_routes(Layers(spark, folder).raw_flights)


def approx_key_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the growth in distinct flight keys across loads."""
    sketch_table = Warehouse.temporary(spark, folder).table(volumes.KEY_SKETCHES)
    volumes.sketch_new_loads(sketch_table, Layers(spark, folder).raw_flights)
    return volumes.estimate_key_growth(sketch_table.read())
