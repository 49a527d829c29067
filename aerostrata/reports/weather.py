"""Reports derived from the weather history: spells, daily exposure and an hourly grid."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    countDistinct,
    explode,
    expr,
    least,
    lit,
    nullif,
    sequence,
    when,
)

from aerostrata.functions.conditions import FLAGS
from aerostrata.functions.times import (
    DAY,
    HOUR,
    micros_to_minutes,
    interval_literal,
    micros_between,
    time_bucket_ceil,
    time_bucket,
    time_bucket_start,
)
from aerostrata.operators.sequences import (
    collapse_runs,
    max_of,
    min_of,
    sum_of,
    with_lag_lead,
)
from aerostrata.schema import WEATHER_CONDITION_COLUMNS, HISTORY_KEY


def _with_next_start(observations: DataFrame, *columns: str) -> DataFrame:
    readings = observations.select(*HISTORY_KEY, *columns)
    return with_lag_lead(
        readings, ["airport_dk"], ["date_start"], following={"next_start": "date_start"}
    )


def type_dimension(observations: DataFrame) -> DataFrame:
    """Build the ``weather_type_dk`` dimension: one row per observed type with its flags, name and usage statistics."""
    weather_name = concat_ws(
        ", ", *[when(col(flag) == 1, flag.replace("_", " or ")) for flag in FLAGS]
    )
    return observations.groupBy("weather_type_dk", *FLAGS).agg(
        coalesce(nullif(weather_name, lit("")), lit("clear")).alias("weather_name"),
        count("*").alias("observations"),
        countDistinct("airport_dk").alias("airports"),
        F.min("date_start").alias("first_observed_ts"),
        F.max("date_start").alias("last_observed_ts"),
    )


def collapse_weather_spells(observations: DataFrame) -> DataFrame:
    """Collapse each run of the same weather type into a spell. An airport's last spell has a null ``spell_end``."""
    aggregates = {
        "observations": sum_of("1L"),
        "min_t": min_of("t"),
        "max_t": max_of("t"),
        "peak_gust": max_of("max_gws"),
    }
    return collapse_runs(
        observations, ["airport_dk"], "date_start", "weather_type_dk", aggregates
    ).selectExpr(
        "airport_dk",
        "run_start AS spell_start",
        "run_end AS spell_end",
        "weather_type_dk",
        *aggregates,
    )


def daily_exposure(observations: DataFrame) -> DataFrame:
    """Sum the observed minutes per airport and day, in total and per flag, excluding open-ended intervals."""
    days = sequence(
        time_bucket("date_start", DAY), time_bucket_ceil("next_start", DAY) - 1
    )
    overlap_micros = micros_between(
        "greatest(date_start, midnight)",
        "least(next_start, midnight + INTERVAL '1' DAY)",
    )
    return (
        _with_next_start(observations, *FLAGS)
        .withColumn("day", explode(days))
        .withColumn("midnight", time_bucket_start("day", DAY))
        .withColumn("covered", overlap_micros)
        .groupBy("airport_dk", col("midnight").cast("date").alias("weather_day"))
        .agg(
            micros_to_minutes(F.sum("covered")).alias("covered_minutes"),
            *[
                micros_to_minutes(expr(f"sum(covered * {flag})")).alias(
                    f"{flag}_minutes"
                )
                for flag in FLAGS
            ],
        )
    )


def hourly_grid(observations: DataFrame, max_age: timedelta = DAY) -> DataFrame:
    """Resample each airport's weather to whole hours, forward-filling observations less than ``max_age`` old."""
    expiry = least("next_start", col("date_start") + interval_literal(max_age))
    return (
        _with_next_start(observations, *WEATHER_CONDITION_COLUMNS)
        .withColumn("expiry", expiry)
        .withColumns(
            {
                "first_hour": time_bucket_ceil("date_start", HOUR),
                "last_hour": time_bucket_ceil("expiry", HOUR) - 1,
            }
        )
        .filter("first_hour <= last_hour")
        .withColumn("hour", explode(sequence("first_hour", "last_hour")))
        .withColumn("hour_ts", time_bucket_start("hour", HOUR))
        .selectExpr(
            "airport_dk",
            "hour_ts",
            "date_start AS observed_ts",
            *WEATHER_CONDITION_COLUMNS,
        )
    )
