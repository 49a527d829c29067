"""Table definitions for each warehouse layer: raw, staging, key maps, detail and mart."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from aerostrata.functions.conditions import DEFAULT_STATION, FLAGS
from aerostrata.operators.temporal import OPEN_END
from aerostrata.sources.tables import Field, TableSpec


def field_names(fields: Iterable[Field]) -> tuple[str, ...]:
    """Return the field names in order."""
    return tuple(field.name for field in fields)


def _to_table_fields(fields: Iterable[Field]) -> tuple[Field, ...]:
    """Convert source fields to table fields by dropping their width limits, which are validated once on file read."""
    return tuple(replace(field, width=None) for field in fields)


# Audit timestamps: when the row was last written, when its values last changed, and when its raw row was ingested.
LOADED_TS = Field("loaded_ts", "timestamp_ntz", required=True, stamp=True)
CHANGED_TS = Field("changed_ts", "timestamp_ntz", required=True, stamp=True)
RAW_LOADED_TS = Field("raw_loaded_ts", "timestamp_ntz", required=True)
_REASON = Field("reason", "string", required=True)
# Raw row lineage: the source file, the fingerprint of its version, the chunk's first line, and the line number.
_SOURCE_FILE_FIELDS = (
    Field("file_name", "string", default="NULL"),
    Field("fingerprint", "string", default="NULL"),
    Field("first_line", "bigint", default="NULL"),
    Field("line_no", "bigint", default="NULL"),
)

FLIGHT_FIELDS = (
    Field("year", "int", required=True),
    Field("quarter", "int", required=True),
    Field("month", "int", required=True),
    Field("flight_date", "string", required=True, width=50),
    Field("reporting_airline", "string", required=True, width=10),
    Field("tail_number", "string", width=15),
    Field("flight_number", "bigint", required=True),
    Field("origin", "string", required=True, width=3),
    Field("dest", "string", required=True, width=3),
    Field("dep_delay_minutes", "decimal(6,2)"),
    Field("cancelled", "decimal(3,2)", required=True),
    Field("cancellation_code", "string", width=1),
    Field("dep_time", "string", width=10),
    Field("air_time", "decimal(5,2)"),
    Field("crs_dep_time", "string", required=True, width=10),
    Field("distance", "decimal(6,2)", required=True),
    Field("weather_delay", "decimal(6,2)"),
)
FLIGHT_COLUMNS = field_names(FLIGHT_FIELDS)
FLIGHT_KEY = ("flight_date", "flight_number", "origin", "dest", "crs_dep_time")
FLIGHT_VALUE_COLUMNS = tuple(name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY)
# Check constraints for staged flights. Cancellation codes: A carrier, B weather, C air traffic, D security.
FLIGHT_CHECKS = {
    "month_range": "month BETWEEN 1 AND 12",
    "quarter_domain": "quarter IN (1, 2, 3, 4)",
    "cancellation_code_domain": "cancellation_code IN ('A', 'B', 'C', 'D')",
}

WEATHER_FIELDS = (
    Field("icao_code", "string", required=True, default=f"'{DEFAULT_STATION}'"),
    Field("local_datetime", "timestamp_ntz", required=True),
    Field("t_air_temperature", "decimal(3,1)", required=True),
    Field("p0_sea_lvl", "decimal(4,1)"),
    Field("p_station_lvl", "decimal(4,1)"),
    Field("u_humidity", "int"),
    Field("dd_wind_direction", "string", width=100),
    Field("ff_wind_speed", "int"),
    Field("ff10_max_gust_value", "int"),
    Field("ww_present", "string", width=100),
    Field("ww_recent", "string", width=50),
    Field("c_total_clouds", "string", width=200),
    Field("vv_horizontal_visibility", "decimal(3,1)"),
    Field("td_temperature_dewpoint", "decimal(3,1)"),
)
WEATHER_COLUMNS = field_names(WEATHER_FIELDS)
WEATHER_KEY = ("icao_code", "local_datetime")

SRC_FLIGHTS = TableSpec(
    "raw",
    "src_flights",
    (*_to_table_fields(FLIGHT_FIELDS), LOADED_TS, *_SOURCE_FILE_FIELDS),
    time_column="loaded_ts",
)
SRC_WEATHER = TableSpec(
    "raw",
    "src_weather",
    (
        *_to_table_fields(WEATHER_FIELDS),
        LOADED_TS,
        *_SOURCE_FILE_FIELDS,
        Field("time_form", "string", default="NULL"),
    ),
    time_column="loaded_ts",
)

STAGING_FLIGHTS = TableSpec(
    "staging",
    "staging_flights",
    (
        *_to_table_fields(FLIGHT_FIELDS),
        LOADED_TS,
        CHANGED_TS,
        RAW_LOADED_TS,
        Field("scheduled_date", "date"),
        Field("scheduled_minute", "int"),
        Field("scheduled_ts", "timestamp_ntz"),
    ),
    key=FLIGHT_KEY,
    time_column="scheduled_ts",
    checks=FLIGHT_CHECKS,
)
STAGING_WEATHER = TableSpec(
    "staging",
    "staging_weather",
    (*_to_table_fields(WEATHER_FIELDS), LOADED_TS, CHANGED_TS, RAW_LOADED_TS),
    key=WEATHER_KEY,
    time_column="local_datetime",
)

_ID_FIELDS = (
    Field("dwh_id", "bigint"),
    Field("system_n", "string", required=True),
    LOADED_TS,
)
ID_FLIGHTS = TableSpec(
    "keys",
    "id_flights",
    (
        *STAGING_FLIGHTS.pick(*FLIGHT_KEY),
        *_ID_FIELDS,
        *STAGING_FLIGHTS.pick("scheduled_ts"),
    ),
    key=("dwh_id",),
    time_column="scheduled_ts",
)
ID_WEATHER = TableSpec(
    "keys",
    "id_weather",
    (
        Field("icao_code", "string", required=True),
        Field("local_time", "timestamp_ntz", required=True),
        *_ID_FIELDS,
    ),
    key=("dwh_id",),
    time_column="local_time",
)

TAIL_NUMBER_WIDTH = 10
DETAIL_FIELDS = (
    Field("year", "int"),
    Field("quarter", "int"),
    Field("month", "int"),
    Field("flight_scheduled_date", "date"),
    Field("flight_actual_date", "date"),
    Field("flight_dep_scheduled_ts", "timestamp_ntz"),
    Field("flight_dep_actual_ts", "timestamp_ntz"),
    Field("report_airline", "string", required=True),
    Field("tail_number", "string", required=True, width=TAIL_NUMBER_WIDTH),
    Field("flight_number_reporting_airline", "string"),
    Field("airport_origin_dk", "bigint"),
    Field("origin_code", "string"),
    Field("airport_dest_dk", "bigint"),
    Field("dest_code", "string"),
    Field("dep_delay_minutes", "double"),
    Field("cancelled", "int", required=True),
    Field("cancellation_code", "string"),
    Field("weather_delay", "double"),
    Field("air_time", "double"),
    Field("distance", "double"),
)
DETAIL_COLUMNS = field_names(DETAIL_FIELDS)
DETAIL_KEY = (
    "flight_dep_scheduled_ts",
    "flight_number_reporting_airline",
    "origin_code",
    "dest_code",
)
FLIGHTS = TableSpec(
    "detail",
    "flights",
    (*DETAIL_FIELDS, LOADED_TS, RAW_LOADED_TS),
    DETAIL_KEY,
    time_column="flight_dep_scheduled_ts",
)

# Weather columns included in the mart.
WEATHER_CONDITION_COLUMNS = ("weather_type_dk", "t", "max_gws", "w_speed")
HISTORY_FIELDS = (
    Field("airport_dk", "bigint"),
    Field("weather_type_dk", "string", required=True),
    *[Field(flag, "smallint", default="0") for flag in FLAGS],
    Field("t", "int"),
    Field("max_gws", "int"),
    Field("w_speed", "int"),
    Field("date_start", "timestamp_ntz"),
    Field("date_end", "timestamp_ntz", required=True, default=f"'{OPEN_END}'"),
)
HISTORY_COLUMNS = field_names(HISTORY_FIELDS)
HISTORY_KEY = ("airport_dk", "date_start")
AIRPORT_WEATHER = TableSpec(
    "detail",
    "airport_weather",
    (*HISTORY_FIELDS, LOADED_TS),
    HISTORY_KEY,
    time_column="date_start",
)

FACT_FIELDS = (
    Field("airport_origin_dk", "bigint"),
    Field("airport_destination_dk", "bigint"),
    Field("weather_type_dk", "string"),
    Field("flight_scheduled_ts", "timestamp_ntz"),
    Field("flight_actual_time", "timestamp_ntz"),
    Field("flight_number", "string"),
    Field("distance", "double"),
    Field("tail_number", "string"),
    Field("airline", "string"),
    Field("dep_delay_min", "double"),
    Field("cancelled", "int"),
    Field("cancellation_code", "string"),
    Field("t", "int"),
    Field("max_gws", "int"),
    Field("w_speed", "int"),
    Field("air_time", "double"),
    Field("author", "string"),
)
FACT_COLUMNS = field_names(FACT_FIELDS)
FACT_KEY = (
    "flight_scheduled_ts",
    "flight_number",
    "airport_origin_dk",
    "airport_destination_dk",
)
# A new fact inherits its flight's ``loaded_ts``, which may be old, so incremental readers use ``written_ts``.
FACT_DEPARTURE = TableSpec(
    "mart",
    "fact_departure",
    (
        *FACT_FIELDS,
        Field("loaded_ts", "timestamp_ntz", stamp=True),
        Field("written_ts", "timestamp_ntz", default="NULL", stamp=True),
    ),
    key=FACT_KEY,
    time_column="flight_scheduled_ts",
)
ARCHIVED_FACTS = replace(FACT_DEPARTURE, layer="archive", name="archived_facts")
CONTRIBUTORS = TableSpec(
    "mart",
    "contributors",
    (Field("author", "bigint"), Field("group_members", "string")),
)

# Tables populated from the raw layer by a full run.
LOADED_TABLES = (
    STAGING_FLIGHTS,
    STAGING_WEATHER,
    ID_FLIGHTS,
    ID_WEATHER,
    FLIGHTS,
    AIRPORT_WEATHER,
    FACT_DEPARTURE,
)

# Quarantine tables for rejected rows. ``batch`` identifies the micro-batch for rows ingested by streaming.
INVALID_FLIGHTS = TableSpec(
    "quarantine",
    "invalid_flights",
    (
        *_to_table_fields(FLIGHT_FIELDS),
        LOADED_TS,
        _REASON,
        Field("batch", "string", default="NULL"),
    ),
    time_column="loaded_ts",
)
UNUSABLE_FLIGHTS = TableSpec(
    "quarantine",
    "unusable_flights",
    (*STAGING_FLIGHTS.fields, _REASON),
    FLIGHT_KEY,
    time_column="scheduled_ts",
)
UNKNOWN_STATIONS = TableSpec(
    "quarantine",
    "unknown_stations",
    (*STAGING_WEATHER.fields, _REASON),
    WEATHER_KEY,
    time_column="local_datetime",
)
UNKNOWN_DESTINATIONS = TableSpec(
    "quarantine",
    "unknown_destinations",
    (*FLIGHTS.fields, _REASON),
    DETAIL_KEY,
    time_column=FLIGHTS.time_column,
)
QUARANTINE_TABLES = (
    INVALID_FLIGHTS,
    UNUSABLE_FLIGHTS,
    UNKNOWN_STATIONS,
    UNKNOWN_DESTINATIONS,
)

# Detail flights with no matching fact row, populated on demand by an audit.
UNMATCHED_DEPARTURES = TableSpec(
    "quarantine",
    "unmatched_departures",
    (*FLIGHTS.pick(*DETAIL_KEY), *FLIGHTS.pick("report_airline"), _REASON),
    key=DETAIL_KEY,
    time_column="flight_dep_scheduled_ts",
)
