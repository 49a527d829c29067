"""Reports that join flights to weather data not held in the mart: other timestamps, measures and versions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    posexplode,
    when,
    zeroifnull,
)

from aerostrata.functions.conditions import is_bad_weather
from aerostrata.functions.times import (
    MINUTE,
    micros_to_minutes,
    interval_literal,
    micros_between,
    timestamp_literal,
)
from aerostrata.operators.dedup import latest_per_key
from aerostrata.operators.repeats import resolve_duplicates
from aerostrata.operators.sequences import (
    collapse_runs,
    max_of,
    with_running_aggregates,
    min_of,
    sum_of,
    with_trailing_aggregates,
)
from aerostrata.operators.temporal import OPEN_END, bitemporal_asof_join
from aerostrata.plans.departures import (
    ORIGIN_LOOKUP,
    FACT_COLUMN_RENAMES,
    LATE_MINUTES,
    departures,
    weather_history_starts,
    filter_known_delays,
    with_mart_rejection_reason,
    with_weather,
)
from aerostrata.plans.flights import arrival_time
from aerostrata.plans.weather import (
    classify_observations,
    weather_history,
    with_station_airport,
)
from aerostrata.schema import DETAIL_KEY, FACT_KEY, HISTORY_KEY, WEATHER_COLUMNS
from aerostrata.scratch import materialize
from aerostrata.session import run_concurrently

CORRELATED_MEASURES = (
    "t_air_temperature",
    "ff_wind_speed",
    "u_humidity",
    "p0_sea_lvl",
    "vv_horizontal_visibility",
)
_FACT_KEY_IN_DETAIL = (
    *ORIGIN_LOOKUP,
    "flight_number_reporting_airline",
    "airport_dest_dk",
)
_STORM_FLAGS = ("snow", "thunderstorm")
_SIX_HOURS = timedelta(hours=6)


def delay_correlation(departures_with_weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of delay with each raw measure per origin, or null if either is constant.

    ``departures_with_weather`` must have :data:`CORRELATED_MEASURES` in its ``weather`` struct.
    """
    measures = [
        f"CAST(weather.{name} AS DOUBLE) AS {name}" for name in CORRELATED_MEASURES
    ]
    correlation = (
        "try_divide(covar_pop(value, delay), stddev_pop(value) * stddev_pop(delay))"
    )
    return (
        filter_known_delays(departures_with_weather)
        .selectExpr("airport_origin_dk", "dep_delay_min", *measures)
        .unpivot(
            ["airport_origin_dk", "dep_delay_min"],
            list(CORRELATED_MEASURES),
            "measure",
            "value",
        )
        .withColumn("delay", expr("IF(value IS NULL, NULL, dep_delay_min)"))
        .groupBy("airport_origin_dk", "measure")
        .agg(
            count("value").alias("pairs"),
            expr(
                f"IF(min(value) < max(value) AND min(delay) < max(delay), {correlation}, NULL) AS correlation"
            ),
        )
    )


def delay_claims(flights: DataFrame, observations: DataFrame) -> DataFrame:
    """Sum each airline's reported weather delay minutes by where bad weather was observed at scheduled departure."""
    lookups = {
        "at_origin": ORIGIN_LOOKUP,
        "at_destination": ("airport_dest_dk", "flight_dep_scheduled_ts"),
    }
    evidence = (
        when(is_bad_weather("at_origin.weather_type_dk"), "origin")
        .when(is_bad_weather("at_destination.weather_type_dk"), "destination")
        .when(isnull("at_origin") | isnull("at_destination"), "unknown")
        .otherwise("none")
    )
    airline_total = F.sum("claimed_minutes").over(Window.partitionBy("report_airline"))
    claims = flights.filter("weather_delay > 0").select(
        *ORIGIN_LOOKUP, "airport_dest_dk", "report_airline", "weather_delay"
    )
    return (
        with_weather(materialize(claims), observations, lookups, "weather_type_dk")
        .groupBy("report_airline", evidence.alias("evidence"))
        .agg(
            count("*").alias("flights"), F.sum("weather_delay").alias("claimed_minutes")
        )
        .withColumn("airline_share", col("claimed_minutes") / airline_total)
    )


def weather_along_flight(flights: DataFrame, observations: DataFrame) -> DataFrame:
    """Look up the weather type at each detail flight's scheduled departure, actual departure and arrival."""
    flight_cols = (
        *DETAIL_KEY,
        "airport_origin_dk",
        "airport_dest_dk",
        "flight_dep_actual_ts",
    )
    # To avoid skew on null timestamps, fall back to the scheduled time for the lookup and null the result afterwards.
    with_lookup_times = materialize(
        flights.select(*flight_cols, arrival_time().alias("arrival_ts"))
    ).withColumns(
        {
            "leaves": coalesce("flight_dep_actual_ts", "flight_dep_scheduled_ts"),
            "lands": coalesce("arrival_ts", "flight_dep_scheduled_ts"),
        }
    )
    lookups = {
        "scheduled": ORIGIN_LOOKUP,
        "actual": ("airport_origin_dk", "leaves"),
        "arrival": ("airport_dest_dk", "lands"),
    }
    return with_weather(
        with_lookup_times, observations, lookups, "weather_type_dk"
    ).selectExpr(
        *DETAIL_KEY,
        "arrival_ts",
        "scheduled.weather_type_dk AS scheduled_type",
        "IF(flight_dep_actual_ts IS NULL, NULL, actual.weather_type_dk) AS actual_type",
        "IF(arrival_ts IS NULL, NULL, arrival.weather_type_dk) AS arrival_type",
    )


def weather_lookback(
    flights: DataFrame, observations: DataFrame, lookback: timedelta = _SIX_HOURS
) -> DataFrame:
    """Summarize each fact's origin weather over the ``lookback`` window before its scheduled departure.

    The window includes the interval valid at its start and the intervals that start within it. Both are computed
    once per origin and minute, regardless of the number of flights or the observation frequency.
    """
    weather_cols = ("date_end", "t", "max_gws", *_STORM_FLAGS)
    intervals, flight_keys = run_concurrently(
        flights.sparkSession,
        lambda: materialize(
            weather_history(observations).select(*HISTORY_KEY, *weather_cols)
        ),
        lambda: materialize(flights.select(*_FACT_KEY_IN_DETAIL)),
    )
    mart_flights = with_mart_rejection_reason(
        flight_keys, materialize(weather_history_starts(intervals))
    ).filter("reason IS NULL")
    facts = mart_flights.withColumnsRenamed(FACT_COLUMN_RENAMES).select(*FACT_KEY)
    join_keys = ["airport_origin_dk", "flight_scheduled_ts"]
    windows = (
        facts.select(*join_keys)
        .distinct()
        .withColumn("opens", col("flight_scheduled_ts") - interval_literal(lookback))
    )
    windows = with_weather(
        windows, intervals, {"opening": ("airport_origin_dk", "opens")}, *weather_cols
    )

    aggregates = {
        "started": sum_of("1L"),
        "least_t": min_of("t"),
        "gust": max_of("max_gws"),
    }
    duration_cols = []
    for flag in _STORM_FLAGS:
        aggregates[f"{flag}_time"] = sum_of(
            micros_between("flight_scheduled_ts", "date_end") * col(flag)
        )
        aggregates[f"{flag}_end"] = max_of(f"IF({flag} = 1, date_end, NULL)")
        initial_micros = micros_between(
            "opens", "least(opening.date_end, flight_scheduled_ts)"
        ) * col(f"opening.{flag}")
        excess_micros = micros_between(
            "flight_scheduled_ts", f"greatest({flag}_end, flight_scheduled_ts)"
        )
        duration_cols.append(
            micros_to_minutes(
                zeroifnull(initial_micros) + col(f"{flag}_time") - excess_micros
            ).alias(f"{flag}_minutes")
        )

    interval_starts = intervals.withColumnsRenamed(
        dict(zip(HISTORY_KEY, join_keys, strict=True))
    )
    summaries = with_trailing_aggregates(
        windows,
        interval_starts,
        ["airport_origin_dk"],
        "flight_scheduled_ts",
        lookback,
        aggregates,
        MINUTE,
    ).select(
        *join_keys,
        expr("started + IF(opening IS NULL, 0, 1) AS intervals"),
        *duration_cols,
        least("least_t", "opening.t").alias("min_t"),
        greatest("gust", "opening.max_gws").alias("peak_gust"),
    )
    return facts.join(summaries, join_keys).select(
        *FACT_KEY, *summaries.columns[len(join_keys) :]
    )


def weather_as_known(
    flights: DataFrame, raw_weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each fact's weather as of its flight's load time, and whether it was later revised.

    For most facts, the final observation was already loaded and is used directly. Only the rest need a
    bitemporal as-of join.
    """
    matched = with_station_airport(raw_weather, airports).filter(
        "airport_dk IS NOT NULL"
    )
    version_key = ("local_datetime", "airport_dk", "loaded_ts")
    deduped = resolve_duplicates(
        matched,
        version_key,
        lambda df: latest_per_key(df, version_key, WEATHER_COLUMNS),
        raw_weather,
    )
    classified = classify_observations(deduped)
    versions, flights = run_concurrently(
        flights.sparkSession,
        lambda: materialize(
            classified.selectExpr(
                *HISTORY_KEY, "loaded_ts AS known_ts", "weather_type_dk", "t"
            )
        ),
        lambda: materialize(flights.select(*_FACT_KEY_IN_DETAIL, "raw_loaded_ts")),
    )
    latest_versions = latest_per_key(versions, HISTORY_KEY, ["known_ts"])
    departures_with_weather = departures(
        flights, latest_versions, "known_ts", "weather_type_dk", "t"
    )
    facts = materialize(
        departures_with_weather.withColumnRenamed("raw_loaded_ts", "known_ts")
    )

    asof_joined = bitemporal_asof_join(
        facts.filter("weather.known_ts > known_ts"),
        versions.withColumnsRenamed(
            {"airport_dk": "airport_origin_dk", "date_start": "flight_scheduled_ts"}
        ),
        key="airport_origin_dk",
        time="flight_scheduled_ts",
        known="known_ts",
        name="known",
        tick=MINUTE,
    )

    def compare_to_latest(df: DataFrame, known_col: str, time_field: str) -> DataFrame:
        return df.selectExpr(
            *FACT_KEY,
            "known_ts",
            f"{known_col}.{time_field} AS known_observed_ts",
            f"{known_col}.weather_type_dk AS known_type",
            f"{known_col}.t AS known_t",
            f"NOT ({known_col}.weather_type_dk <=> weather.weather_type_dk AND {known_col}.t <=> weather.t) AS revised",
        )

    up_to_date = compare_to_latest(
        facts.filter("weather.known_ts <= known_ts"), "weather", "date_start"
    )
    return up_to_date.unionByName(
        compare_to_latest(asof_joined, "known", "flight_scheduled_ts")
    )


def storm_recovery(
    flights: DataFrame, observations: DataFrame, recovery_period: timedelta = _SIX_HOURS
) -> DataFrame:
    """Count total and disrupted departures during each snowstorm or thunderstorm and the ``recovery_period`` after it.

    Counts are differences between per-airport running totals at the storm start, storm end and recovery end.
    Storms fall within the weather history, so any flight in these periods with a known destination is in the mart.
    """
    flagged = observations.withColumn("is_storm", greatest(*_STORM_FLAGS) == 1)
    end = coalesce("storm_end", timestamp_literal(OPEN_END))
    boundaries = (
        collapse_runs(flagged, ["airport_dk"], "date_start", "is_storm", {})
        .filter("is_storm")
        .selectExpr("airport_dk", "run_start AS storm_start", "run_end AS storm_end")
        .select(
            "*",
            posexplode(
                array("storm_start", end, end + interval_literal(recovery_period))
            ).alias("mark", "time"),
        )
    )
    departure_counts = (
        flights.dropna(subset=["airport_origin_dk", "airport_dest_dk"])
        .filter(col("flight_dep_scheduled_ts") < timestamp_literal(OPEN_END))
        .groupBy(*ORIGIN_LOOKUP)
        .agg(
            count("*"),
            expr(f"count_if(cancelled <> 0 OR dep_delay_minutes >= {LATE_MINUTES})"),
        )
        .toDF("airport_dk", "time", "scheduled", "troubled")
    )
    timeline = materialize(
        boundaries.unionByName(departure_counts, allowMissingColumns=True)
    )
    aggregates = {"flights": sum_of("scheduled"), "disrupted": sum_of("troubled")}
    # Boundary rows have a null count, so they sort before flights with the same timestamp.
    running_totals = with_running_aggregates(
        timeline, ["airport_dk"], ["time", "scheduled"], aggregates
    ).filter("mark IS NOT NULL")
    return running_totals.groupBy("airport_dk", "storm_start", "storm_end").agg(
        *[
            expr(
                f"sum(CASE mark WHEN {index} THEN -{name} WHEN {index + 1} THEN {name} END) AS {name}_{phase}"
            )
            for index, phase in enumerate(("during", "after"))
            for name in aggregates
        ]
    )
