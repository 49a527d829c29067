"""Lazy views of each layer over the raw logs, for queries that do not need a persisted warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aerostrata.plans import departures, flights, weather
from aerostrata.schema import WEATHER_CONDITION_COLUMNS, FACT_COLUMNS
from aerostrata.sources.inputs import read_input


class Layers:
    """The layers that a single load of a folder's ``src_flights``, ``src_weather`` and ``airports`` would produce."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self._spark = spark
        self._folder = input_dir

    @cached_property
    def raw_flights(self) -> DataFrame:
        """Raw flight records, including every ingested version."""
        return read_input(self._spark, self._folder, "src_flights")

    @cached_property
    def raw_weather(self) -> DataFrame:
        """Raw weather observations, including every ingested version."""
        return read_input(self._spark, self._folder, "src_weather")

    @cached_property
    def airports(self) -> DataFrame:
        """The airport lookup table."""
        return read_input(self._spark, self._folder, "airports")

    @cached_property
    def staged_flights(self) -> DataFrame:
        """Valid flights deduplicated by flight key."""
        return flights.staged_flights(self.raw_flights)

    @cached_property
    def staged_weather(self) -> DataFrame:
        """Observations deduplicated by station and time."""
        return weather.staged_weather(self.raw_weather)

    @cached_property
    def typed_flights(self) -> DataFrame:
        """Detail flights without airport keys."""
        return flights.typed_raw_flights(self.raw_flights)

    @cached_property
    def flights(self) -> DataFrame:
        """Detail flights with airport keys."""
        return flights.with_airports(self.typed_flights, self.airports)

    @cached_property
    def observations(self) -> DataFrame:
        """One classified observation per airport and time, with its raw readings."""
        versions = self.raw_weather.withColumnRenamed("loaded_ts", "raw_loaded_ts")
        return weather.stored_airport_observations(versions, self.airports)

    def paired(self, *weather_cols: str) -> DataFrame:
        """Return the mart's flights with ``weather_cols`` from the origin's observation in the ``weather`` struct."""
        slots = departures.departure_slots(self.raw_flights, self.airports)
        return departures.departures(
            self.flights, self.observations, *weather_cols, cover=slots
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The departure mart."""
        return departures.to_facts(self.paired(*WEATHER_CONDITION_COLUMNS)).select(
            *FACT_COLUMNS
        )
