"""Delay and cancellation reports by weather, carrier, airport and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    grouping_id,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    rank,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from aerostrata.functions.conditions import (
    CLEAR_WEATHER,
    FLAGS,
    has_flag,
    is_bad_weather,
)
from aerostrata.plans.departures import LATE_MINUTES, filter_known_delays


def _late_counts(facts: DataFrame, *group_cols: str) -> DataFrame:
    counts = (
        count("*").alias("flights"),
        F.expr(f"count_if(dep_delay_min >= {LATE_MINUTES}) AS late"),
    )
    return filter_known_delays(facts).groupBy(*group_cols).agg(*counts)


def _sum_exprs(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def delay_stats_by_weather_type(facts: DataFrame) -> DataFrame:
    """Compute cancellation counts and delay statistics per weather type.

    The median is exact. It is computed from a histogram of delays, whose cardinality is limited by the column type.
    """
    histogram = facts.groupBy(
        "weather_type_dk", F.expr("IF(cancelled = 0, dep_delay_min, NULL) AS delay")
    ).agg(
        count("*").alias("departures"),
        F.expr("count_if(cancelled <> 0) AS cancellations"),
    )
    return histogram.groupBy("weather_type_dk").agg(
        *_sum_exprs("departures", "cancellations"),
        F.expr("sum(IF(delay IS NULL, 0, departures)) AS timed"),
        F.expr(f"sum(IF(delay >= {LATE_MINUTES}, departures, 0)) AS late"),
        F.expr(
            "try_divide(sum(delay * departures), sum(IF(delay IS NULL, 0, departures))) AS mean_delay"
        ),
        F.expr("percentile(delay, 0.5, departures) AS median_delay"),
        F.max("delay").alias("max_delay"),
    )


def delay_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 delays per origin and weather type, with at most 0.1% rank error."""
    return (
        filter_known_delays(facts)
        .groupBy("airport_origin_dk", "weather_type_dk")
        .agg(
            count("*").alias("flights"),
            percentile_approx("dep_delay_min", [0.5, 0.9, 0.99], 1000).alias("q"),
        )
        .selectExpr(
            "airport_origin_dk",
            "weather_type_dk",
            "flights",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def flag_impact(facts: DataFrame) -> DataFrame:
    """Compare late departure rates with and without each weather flag, per origin."""
    flags = array(
        *[
            struct(lit(flag).alias("flag"), has_flag(flag).alias("is_set"))
            for flag in FLAGS
        ]
    )
    return (
        _late_counts(facts, "airport_origin_dk", "weather_type_dk")
        .select("*", inline(flags))
        .groupBy("airport_origin_dk", "flag")
        .agg(
            F.expr("sum(IF(is_set, flights, 0)) AS flights_with"),
            F.expr("sum(IF(is_set, 0, flights)) AS flights_without"),
            F.expr(
                "try_divide(sum(IF(is_set, late, 0)), sum(IF(is_set, flights, 0))) AS late_rate_with"
            ),
            F.expr(
                "try_divide(sum(IF(is_set, 0, late)), sum(IF(is_set, 0, flights))) AS late_rate_without"
            ),
        )
        .withColumn("risk_ratio", try_divide("late_rate_with", "late_rate_without"))
    )


def adjusted_airline_score(facts: DataFrame) -> DataFrame:
    """Compare each airline's late departures with the number expected for its mix of origins and weather types."""
    peer_window = Window.partitionBy("airport_origin_dk", "weather_type_dk")
    return (
        _late_counts(facts, "airport_origin_dk", "weather_type_dk", "airline")
        .withColumn(
            "expected_late",
            col("flights")
            * (F.sum("late").over(peer_window) / F.sum("flights").over(peer_window)),
        )
        .groupBy("airline")
        .agg(*_sum_exprs("flights", "late", "expected_late"))
        .withColumn("late_ratio", try_divide("late", "expected_late"))
    )


def monthly_punctuality(flights: DataFrame) -> DataFrame:
    """Rank airlines by monthly on-time rate and include their rate for the previous calendar month."""
    has_known_delay = "cancelled = 0 AND dep_delay_minutes IS NOT NULL"
    monthly = flights.groupBy(
        "report_airline", trunc("flight_scheduled_date", "month").alias("month_start")
    ).agg(
        count("*").alias("flights"),
        F.expr(f"count_if({has_known_delay}) AS timed"),
        F.expr(
            f"count_if({has_known_delay} AND dep_delay_minutes < {LATE_MINUTES}) AS on_time"
        ),
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc_nulls_last("on_time_rate")
    )
    airline_window = Window.partitionBy("report_airline").orderBy("month_start")
    has_previous_month = lag("month_start").over(airline_window) == add_months(
        "month_start", -1
    )
    return (
        monthly.withColumn("on_time_rate", try_divide("on_time", "timed"))
        .withColumn(
            "month_rank", when(isnotnull("on_time_rate"), rank().over(rank_window))
        )
        .withColumn(
            "previous_rate",
            when(has_previous_month, lag("on_time_rate").over(airline_window)),
        )
        .drop("on_time")
    )


def cancellation_causes(facts: DataFrame) -> DataFrame:
    """Count cancellations by cause per origin and month, plus weather cancellations reported in clear weather."""
    month_start = F.expr(
        "trunc(CAST(flight_scheduled_ts AS DATE), 'month') AS month_start"
    )
    causes = {
        f"code_{code.lower()}": f"cancellation_code = '{code}'" for code in "ABCD"
    }
    causes["no_code"] = "cancellation_code IS NULL"
    causes["weather_unsupported"] = (
        f"cancellation_code = 'B' AND weather_type_dk = '{CLEAR_WEATHER}'"
    )
    return facts.groupBy("airport_origin_dk", month_start).agg(
        count("*").alias("departures"),
        *[
            F.expr(f"count_if(cancelled <> 0 AND {condition}) AS {name}")
            for name, condition in causes.items()
        ],
    )


def temperature_wind_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of departures, cancellations and mean delay by airline, temperature band and wind band."""
    temperature = col("t")
    wind = coalesce("max_gws", "w_speed")
    temperature_band = (
        when(temperature < -10, "severe")
        .when(temperature < 0, "freezing")
        .when(temperature < 15, "cool")
        .otherwise("warm")
    )
    wind_band = (
        when(wind.isNull(), "unknown")
        .when(wind < 6, "light")
        .when(wind < 12, "moderate")
        .otherwise("strong")
    )
    dimensions = ("airline", "temperature_band", "wind_band")
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    preaggregated = facts.groupBy(
        "airline",
        temperature_band.alias("temperature_band"),
        wind_band.alias("wind_band"),
    ).agg(
        count("*").alias("departures"),
        F.expr("count_if(cancelled <> 0) AS cancellations"),
        F.expr("sum(dep_delay_min) FILTER (WHERE cancelled = 0) AS delay"),
        F.expr("count(dep_delay_min) FILTER (WHERE cancelled = 0) AS timed"),
    )
    cube = preaggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        *_sum_exprs("departures", "cancellations"),
        F.expr("try_divide(sum(delay), sum(timed)) AS mean_delay"),
    )
    return cube.select(
        "grouping_level", *dimensions, "departures", "cancellations", "mean_delay"
    )


def worst_weather_routes(
    facts: DataFrame, airports: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` routes per origin by total delay minutes in bad weather."""
    rank_window = Window.partitionBy("airport_origin_dk").orderBy(
        desc("lost_minutes"), "airport_destination_dk"
    )
    aggregates = {
        "flights": "count(*)",
        "lost_minutes": "sum(CAST(round(dep_delay_min) AS BIGINT))",
    }
    airport_codes = airports.select("airport_dk", "iata_code")
    return (
        facts.filter(F.expr("cancelled = 0 AND dep_delay_min > 0") & is_bad_weather())
        .groupBy("airport_origin_dk", "airport_destination_dk")
        .agg(*[F.expr(expr).alias(name) for name, expr in aggregates.items()])
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
        .join(
            airport_codes.toDF("airport_origin_dk", "origin_code"),
            "airport_origin_dk",
            "left",
        )
        .join(
            airport_codes.toDF("airport_destination_dk", "dest_code"),
            "airport_destination_dk",
            "left",
        )
        .select(
            "airport_origin_dk",
            "route_rank",
            "airport_destination_dk",
            "origin_code",
            "dest_code",
            *aggregates,
        )
    )


def rolling_airport_delay(flights: DataFrame) -> DataFrame:
    """Compute each origin's daily mean delay and rolling 7-day metrics (that day and the previous six).

    Each aircraft's daily aggregate is exploded into the seven windows that contain it. An aircraft is counted
    only for its latest visit in each window, so the exact distinct count can be computed as a sum.
    """
    aircraft_window = Window.partitionBy("origin_code", "tail_number").orderBy("day")
    return (
        filter_known_delays(flights, "dep_delay_minutes")
        .groupBy(
            "origin_code", "tail_number", col("flight_scheduled_date").alias("day")
        )
        .agg(
            count("*").alias("legs"),
            F.sum("dep_delay_minutes").alias("delay"),
            F.expr(f"count_if(dep_delay_minutes >= {LATE_MINUTES}) AS late"),
        )
        .withColumn("next_visit", datediff(lead("day").over(aircraft_window), "day"))
        .withColumn("age", F.expr("explode(sequence(0, 6))"))
        .groupBy("origin_code", date_add("day", "age").alias("flight_scheduled_date"))
        .agg(
            F.expr("sum(legs) FILTER (WHERE age = 0) AS flights"),
            F.expr(
                "sum(delay) FILTER (WHERE age = 0) / sum(legs) FILTER (WHERE age = 0) AS mean_delay"
            ),
            F.expr("sum(legs) AS flights_7d"),
            F.expr("sum(delay) / sum(legs) AS mean_delay_7d"),
            F.expr("sum(late) / sum(legs) AS late_rate_7d"),
            F.expr("count_if(next_visit IS NULL OR age < next_visit) AS aircraft_7d"),
        )
        .filter("flights IS NOT NULL")
    )
