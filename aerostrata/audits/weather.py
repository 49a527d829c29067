"""Data quality audits for the weather feed."""

from __future__ import annotations

import string
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    explode,
    expr,
    isnull,
    split,
    translate,
    trim,
    when,
    zeroifnull,
)

from aerostrata.functions.conditions import FLAG_WORDS
from aerostrata.functions.times import (
    HOUR,
    micros_to_minutes,
    interval_literal,
    micros_between,
)
from aerostrata.operators.sequences import (
    max_of,
    with_running_aggregates,
    with_lag_lead,
)
from aerostrata.schema import HISTORY_KEY, WEATHER_FIELDS, WEATHER_KEY

MEASURES = tuple(
    field.name for field in WEATHER_FIELDS if field.type.startswith(("decimal", "int"))
)


def audit_load_lateness(raw_weather: DataFrame) -> DataFrame:
    """Count the ``redelivered``, ``late`` and ``fresh`` rows in each load.

    A new reading is late if it is older than its station's watermark, the latest reading time in earlier loads.
    """
    readings = (
        raw_weather.groupBy(*WEATHER_KEY, "loaded_ts")
        .agg(count("*").alias("copies"))
        .withColumn(
            "is_known",
            col("loaded_ts")
            > F.min("loaded_ts").over(Window.partitionBy(*WEATHER_KEY)),
        )
    )
    station_loads = raw_weather.groupBy("icao_code", "loaded_ts").agg(
        F.max("local_datetime").alias("newest")
    )
    watermarks = with_running_aggregates(
        station_loads,
        ["icao_code"],
        ["loaded_ts"],
        {"frontier": max_of("newest")},
        inclusive=False,
    )
    arrival_status_sql = "CASE WHEN is_known THEN 'redelivered' WHEN local_datetime < frontier THEN 'late' ELSE 'fresh' END"
    return (
        readings.join(watermarks, ["icao_code", "loaded_ts"])
        .withColumn("kind", expr(arrival_status_sql))
        .groupBy("loaded_ts")
        .agg(
            *[
                expr(f"sum(IF(kind = '{name}', copies, 0)) AS {name}")
                for name in ("redelivered", "late", "fresh")
            ],
            expr("count_if(local_datetime = newest) AS stations"),
            (
                micros_to_minutes(F.max(micros_between("local_datetime", "loaded_ts")))
                / 60
            ).alias("max_lag_hours"),
        )
    )


def profile_stations(raw_weather: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and range of each numeric measure per station."""
    measurements = raw_weather.selectExpr(
        "icao_code", *[f"CAST({name} AS DOUBLE) AS {name}" for name in MEASURES]
    )
    return (
        measurements.unpivot("icao_code", list(MEASURES), "measure", "value")
        .groupBy("icao_code", "measure", "value")
        .agg(count("*").alias("readings"))
        .groupBy("icao_code", "measure")
        .agg(
            F.sum("readings").alias("raw_rows"),
            expr("sum(IF(value IS NULL, readings, 0)) AS null_rows"),
            count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def audit_phrase_coverage(staged_weather: DataFrame) -> DataFrame:
    """Classify each reported phrase by flag keyword match: whole ``word``, substring only (``inside``) or ``none``."""
    keyword_pattern = "|".join(
        word for flag_words in FLAG_WORDS.values() for word in flag_words
    )
    phrase = col("phrase")
    coverage = (
        when(phrase.rlike(f"(?<![a-z])(?:{keyword_pattern})(?![a-z])"), "word")
        .when(phrase.rlike(keyword_pattern), "inside")
        .otherwise("none")
    )
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return (
        staged_weather.unpivot(
            "icao_code", ["ww_present", "ww_recent"], "source", "text"
        )
        .groupBy("icao_code", "source", "text")
        .agg(count("*").alias("uses"))
        .withColumn("phrase", explode(split(lowercase_text, ",")))
        .withColumn("phrase", trim(phrase))
        .filter(phrase != "")
        .groupBy("phrase")
        .agg(
            expr("sum(IF(source = 'ww_present', uses, 0)) AS present_count"),
            expr("sum(IF(source = 'ww_recent', uses, 0)) AS recent_count"),
            countDistinct("icao_code").alias("stations"),
        )
        .withColumn("coverage", coverage)
    )


def find_temperature_spikes(
    staged_weather: DataFrame, threshold_degrees: int = 15
) -> DataFrame:
    """Return readings more than ``threshold_degrees`` above both the previous and next reading, or below both."""
    readings = with_lag_lead(
        staged_weather.select(*WEATHER_KEY, "t_air_temperature"),
        ["icao_code"],
        ["local_datetime"],
        previous={"previous_t": "t_air_temperature"},
        following={"next_t": "t_air_temperature"},
    )
    diff_previous = expr("t_air_temperature - previous_t")
    diff_next = expr("t_air_temperature - next_t")
    is_peak = (diff_previous > threshold_degrees) & (diff_next > threshold_degrees)
    is_dip = (diff_previous < -threshold_degrees) & (diff_next < -threshold_degrees)
    return readings.filter(is_peak | is_dip)


def find_observation_gaps(
    departures: DataFrame, observations: DataFrame, stale_after: timedelta = 3 * HOUR
) -> DataFrame:
    """Return station outages longer than ``stale_after``, counting the departures joined to stale weather in each.

    An airport's last interval is open-ended and is included only if it has such a departure. ``departures`` must
    contain the matched observation in the ``weather`` struct column.
    """
    stale_counts = (
        departures.filter(
            col("flight_scheduled_ts")
            > col("weather.date_start") + interval_literal(stale_after)
        )
        .groupBy(col("airport_origin_dk").alias("airport_dk"), "weather.date_start")
        .agg(count("*").alias("stale_departures"))
    )
    intervals = with_lag_lead(
        observations.select(*HISTORY_KEY),
        ["airport_dk"],
        ["date_start"],
        following={"gap_end": "date_start"},
    )
    return (
        intervals.filter(
            isnull("gap_end")
            | (col("gap_end") > col("date_start") + interval_literal(stale_after))
        )
        .join(stale_counts, list(HISTORY_KEY), "left")
        .filter("gap_end IS NOT NULL OR stale_departures IS NOT NULL")
        .select(
            "airport_dk",
            col("date_start").alias("gap_start"),
            "gap_end",
            micros_to_minutes(micros_between("date_start", "gap_end")).alias(
                "gap_minutes"
            ),
            zeroifnull("stale_departures").alias("stale_departures"),
        )
    )
