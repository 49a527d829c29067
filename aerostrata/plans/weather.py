"""Transform raw station observations into a classified weather history per airport."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aerostrata.functions.conditions import (
    DEFAULT_STATION,
    DEFAULT_STATION_ICAO,
    FLAGS,
    normalize_station_code,
    weather_flags,
)
from aerostrata.functions.times import format_timestamp
from aerostrata.operators.dedup import key_window, latest_per_key
from aerostrata.operators.repeats import resolve_duplicates
from aerostrata.operators.temporal import with_validity_end
from aerostrata.plans.airports import with_airport_key
from aerostrata.schema import HISTORY_COLUMNS, WEATHER_COLUMNS, WEATHER_KEY

# Keep the latest load. Break ties by column values so the result does not depend on row order.
OBSERVATION_DEDUP_ORDER = ("raw_loaded_ts", *WEATHER_COLUMNS)
_AIRPORT_TIME_KEY = ("local_datetime", "airport_dk")


def staged_weather(raw: DataFrame) -> DataFrame:
    """Return the latest row per station and time."""
    return latest_per_key(
        raw.withColumnRenamed("loaded_ts", "raw_loaded_ts"),
        WEATHER_KEY,
        OBSERVATION_DEDUP_ORDER,
    )


def with_station_airport(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the ``airport_dk`` of each observation's station, or null for an unmatched station."""
    return with_airport_key(
        observations, airports, "icao_code", normalize_station_code(), "airport_dk"
    )


def classify_observations(observations: DataFrame) -> DataFrame:
    """Add the weather history columns, except ``airport_dk`` and ``date_end``.

    ``cold`` uses the exact temperature while ``t`` is rounded, so -0.4 is flagged as cold with a ``t`` of 0.
    """
    return observations.withColumns(weather_flags()).selectExpr(
        "*",
        f"concat({', '.join(f'CAST({flag} AS STRING)' for flag in FLAGS)}) AS weather_type_dk",
        "CAST(round(t_air_temperature) AS INT) AS t",
        "ff10_max_gust_value AS max_gws",
        "ff_wind_speed AS w_speed",
        "local_datetime AS date_start",
    )


def airport_observations(
    versions: DataFrame, airports: DataFrame, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest classified observation per airport and time, regardless of the station code used.

    ``versions`` may hold staged rows or all ingested rows, since staging deduplicates in the same order.
    Remaining ties are broken by the ``tiebreakers`` columns, keeping the lowest values.
    """
    matched = with_station_airport(versions, airports).where("airport_dk IS NOT NULL")
    return classify_observations(
        latest_per_key(matched, _AIRPORT_TIME_KEY, OBSERVATION_DEDUP_ORDER, tiebreakers)
    )


def stored_airport_observations(versions: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute :func:`airport_observations` from stored rows. For large inputs, only duplicate keys are shuffled."""
    matched = with_station_airport(versions, airports).where("airport_dk IS NOT NULL")
    deduped = resolve_duplicates(
        matched,
        _AIRPORT_TIME_KEY,
        lambda df: latest_per_key(df, _AIRPORT_TIME_KEY, OBSERVATION_DEDUP_ORDER),
        versions,
    )
    return classify_observations(deduped)


def changed_airport_observations(
    staged: DataFrame, airports: DataFrame, is_changed: Column
) -> DataFrame:
    """Compute :func:`stored_airport_observations` for airport/time keys where any staged row matches ``is_changed``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        any_changed = F.max("_changed").over(key_window(df, _AIRPORT_TIME_KEY))
        return latest_per_key(
            df.withColumn("_changed", any_changed),
            _AIRPORT_TIME_KEY,
            OBSERVATION_DEDUP_ORDER,
        )

    matched = with_station_airport(
        staged.withColumn("_changed", is_changed), airports
    ).where("airport_dk IS NOT NULL")
    return classify_observations(
        resolve_duplicates(matched, _AIRPORT_TIME_KEY, deduplicate, staged).where(
            "_changed"
        )
    )


def default_station_observations(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Classify the observations ingested without a station and assign them to the default station's airport."""
    airport_key = (
        airports.where(col("icao_code") == DEFAULT_STATION_ICAO)
        .agg(F.max("airport_dk"))
        .scalar()
    )
    staged = staged_weather(raw.where(col("icao_code") == DEFAULT_STATION))
    return classify_observations(staged).withColumn("airport_dk", airport_key)


def weather_history(observations: DataFrame) -> DataFrame:
    """Build validity intervals from classified observations, each ending at the airport's next observation.

    Consecutive intervals with identical values are not merged.
    """
    return with_validity_end(observations, ["airport_dk"], "date_start", "date_end")


def format_history_for_export(history: DataFrame) -> DataFrame:
    """Select the history columns with ``date_end`` as a string: the open-end sentinel overflows a pandas timestamp."""
    return history.select(*HISTORY_COLUMNS).withColumn(
        "date_end", format_timestamp(col("date_end"))
    )
