"""Join flights to point-in-time weather observations and build the departure facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from aerostrata.functions.schedule import leading_date
from aerostrata.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    interval_literal,
    timestamp_literal,
)
from aerostrata.operators.joins import prepare_lookup
from aerostrata.operators.temporal import OPEN_END, asof_join
from aerostrata.plans.airports import with_airport_key
from aerostrata.schema import (
    WEATHER_CONDITION_COLUMNS,
    FACT_DEPARTURE,
    FACT_KEY,
    FLIGHTS,
    HISTORY_KEY,
)
from aerostrata.scratch import materialize

# The contributor ID this warehouse uses when writing to the shared mart.
OWN_AUTHOR = 2
# Minimum delay for a departure to count as late.
LATE_MINUTES = 15
ORIGIN_LOOKUP = ("airport_origin_dk", "flight_dep_scheduled_ts")

# Long enough that most slots contain an observation, and short enough to limit a flight to 180 join candidates.
_SLOT = 3 * HOUR
# Maps detail column names to their mart names.
FACT_COLUMN_RENAMES = {
    "airport_dest_dk": "airport_destination_dk",
    "flight_dep_scheduled_ts": "flight_scheduled_ts",
    "flight_dep_actual_ts": "flight_actual_time",
    "flight_number_reporting_airline": "flight_number",
    "report_airline": "airline",
    "dep_delay_minutes": "dep_delay_min",
}
# Detail columns retained in the fact table.
FACT_SOURCE_COLUMNS = tuple(
    name
    for name in FLIGHTS.columns
    if FACT_COLUMN_RENAMES.get(name, name) in FACT_DEPARTURE.columns
)


def with_weather(
    flights: DataFrame,
    observations: DataFrame,
    lookups: Mapping[str, tuple[str, str]],
    *columns: str,
    cover: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Add a struct per lookup with ``date_start`` and ``columns`` of the observation valid at that time, or null.

    ``lookups`` maps each output column to an airport key column and a minute-aligned timestamp column. An airport's
    validity intervals are contiguous, so its latest observation as of any time before ``OPEN_END`` is the valid one.
    """
    readings = observations.select(*HISTORY_KEY, *columns)
    joined = asof_join(
        flights,
        readings,
        "airport_dk",
        "date_start",
        lookups,
        slot=_SLOT,
        tick=MINUTE,
        cover=cover,
        packed=packed,
    )
    return joined.withColumns(
        {
            name: when(col(time) < timestamp_literal(OPEN_END), col(name))
            for name, (_, time) in lookups.items()
        }
    )


def departure_slots(raw_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build a cheap ``cover`` for the as-of join: every time slot for each origin and date in the raw flight log."""
    midnight = leading_date("flight_date").cast("timestamp_ntz")
    slots = explode(
        array(*[interval_literal(_SLOT * slot) for slot in range(DAY // _SLOT + 1)])
    )
    origin_days = (
        raw_flights.select("origin", "flight_date")
        .distinct()
        .select("origin", midnight.alias("midnight"))
    )
    keyed_days = with_airport_key(
        origin_days, airports, "iata_code", col("origin"), "airport_origin_dk"
    )
    return (
        keyed_days.withColumn("slot", slots)
        .selectExpr("airport_origin_dk", "midnight + slot")
        .toDF(*ORIGIN_LOOKUP)
    )


def departures(
    flights: DataFrame,
    observations: DataFrame,
    *columns: str,
    cover: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return the flights eligible for the fact table, with mart column names and an origin ``weather`` struct."""
    with_destination = flights.filter("airport_dest_dk IS NOT NULL")
    enriched = with_weather(
        with_destination,
        observations,
        {"weather": ORIGIN_LOOKUP},
        *columns,
        cover=cover,
        packed=packed,
    )
    return enriched.filter("weather IS NOT NULL").withColumnsRenamed(
        FACT_COLUMN_RENAMES
    )


def mart_keys(flights: DataFrame) -> DataFrame:
    """Return the mart key of each detail flight. The key contains a null if an airport is not in the directory."""
    return flights.withColumnsRenamed(FACT_COLUMN_RENAMES).select(*FACT_KEY)


def with_route_codes(facts: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``origin_code`` and ``dest_code`` from the detail flights to the facts.

    Each airport key maps to one code, so a lookup of distinct routes avoids joining to individual flights.
    """
    route_key = ["airport_origin_dk", "airport_destination_dk"]
    codes = (
        flights.withColumnsRenamed(FACT_COLUMN_RENAMES)
        .select(*route_key, "origin_code", "dest_code")
        .distinct()
    )
    return facts.join(prepare_lookup(materialize(codes)), route_key, "left")


def weather_history_starts(observations: DataFrame) -> DataFrame:
    """Return the start of each airport's weather history. It has no gaps, so every later flight has weather data."""
    return (
        observations.groupBy("airport_dk")
        .agg(F.min("date_start"))
        .toDF("airport_origin_dk", "history_start")
    )


def with_mart_rejection_reason(
    flights: DataFrame, history_starts: DataFrame
) -> DataFrame:
    """Add the ``reason`` each detail flight is excluded from the mart, or null if it is eligible.

    ``history_starts`` is the materialised result of :func:`weather_history_starts`.
    """
    scheduled = col("flight_dep_scheduled_ts")
    reason = (
        when(isnull("airport_origin_dk"), "unknown_origin")
        .when(isnull("history_start"), "no_weather")
        .when(
            (scheduled < col("history_start"))
            | (scheduled >= timestamp_literal(OPEN_END)),
            "outside_history",
        )
        .when(isnull("airport_dest_dk"), "unknown_destination")
    )
    joined = flights.join(prepare_lookup(history_starts), "airport_origin_dk", "left")
    return joined.withColumn("reason", reason).drop("history_start")


def to_facts(enriched: DataFrame, author: int = OWN_AUTHOR) -> DataFrame:
    """Flatten the ``weather`` struct from :func:`departures` and add the ``author`` column.

    The struct must include the mart's weather columns.
    """
    conditions = {name: col(f"weather.{name}") for name in WEATHER_CONDITION_COLUMNS}
    return enriched.withColumns({**conditions, "author": lit(str(author))}).drop(
        "weather"
    )


def filter_known_delays(
    flights: DataFrame, delay_col: str = "dep_delay_min"
) -> DataFrame:
    """Return the non-cancelled flights with a non-null delay."""
    return flights.filter(f"cancelled = 0 AND {delay_col} IS NOT NULL")
