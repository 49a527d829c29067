"""Delay attribution: the minutes each weather condition adds, and a breakdown of each late departure by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    when,
)

from aerostrata.functions.conditions import CLEAR_WEATHER, FLAGS, has_flag
from aerostrata.functions.times import micros_to_minutes, micros_between
from aerostrata.operators.joins import prepare_lookup
from aerostrata.operators.regression import fit_ridge_per_group
from aerostrata.plans.departures import (
    ORIGIN_LOOKUP,
    LATE_MINUTES,
    filter_known_delays,
    with_weather,
)
from aerostrata.plans.flights import arrival_time
from aerostrata.reports.operations import (
    is_known_aircraft,
    with_congestion,
    with_previous_leg,
)
from aerostrata.schema import DETAIL_KEY
from aerostrata.scratch import materialize

CAUSES = ("weather", "previous_leg", "congestion", "carrier")
_EPSILON = 1e-6


def fit_weather_effects(facts: DataFrame, l2_penalty: float = 10.0) -> DataFrame:
    """Fit a ridge regression per origin to estimate the delay minutes added by each weather flag and m/s of wind."""
    features = {**{flag: has_flag(flag) for flag in FLAGS}, "w_speed": col("w_speed")}
    examples = filter_known_delays(facts).filter("w_speed IS NOT NULL")
    return fit_ridge_per_group(
        examples, ["airport_origin_dk"], features, "dep_delay_min", l2_penalty
    ).selectExpr(
        "airport_origin_dk",
        "term",
        f"IF(abs(coefficient) < {_EPSILON}, 0, coefficient) AS coefficient",
        "examples AS flights",
    )


def _with_delay_factors(
    flights: DataFrame, observations: DataFrame, turnaround_minutes: int
) -> DataFrame:
    """Return flights with a known delay, adding weather, origin backlog and delay propagated from the previous leg."""
    operated = flights.filter("cancelled = 0").select(
        *DETAIL_KEY,
        "report_airline",
        "tail_number",
        "cancelled",
        "airport_origin_dk",
        "flight_dep_actual_ts",
        "dep_delay_minutes",
        arrival_time().alias("arrival_ts"),
    )
    legs = with_previous_leg(
        operated,
        previous_delay="dep_delay_minutes",
        came_to="dest_code",
        landed="arrival_ts",
    )
    legs = legs.unionByName(
        operated.filter(~is_known_aircraft()), allowMissingColumns=True
    )

    minutes_until_ready = (
        micros_to_minutes(micros_between("flight_dep_scheduled_ts", "landed"))
        + turnaround_minutes
    )
    has_inbound_leg = expr("came_to = origin_code AND landed IS NOT NULL")
    propagated_delay = greatest(
        lit(0.0),
        when(
            has_inbound_leg,
            least(minutes_until_ready, "previous_delay", "dep_delay_minutes"),
        ),
    )
    # Reduce the aircraft rotation to a single value here to keep its columns out of the two joins below.
    rotation_cols = ("tail_number", "arrival_ts", "previous_delay", "came_to", "landed")
    legs = materialize(
        legs.withColumn("previous_leg_minutes", propagated_delay).drop(*rotation_cols)
    )
    legs_with_weather = with_weather(
        legs, observations, {"weather": ORIGIN_LOOKUP}, "weather_type_dk"
    )
    return filter_known_delays(
        with_congestion(legs_with_weather, legs, reach=None), "dep_delay_minutes"
    ).select(
        *DETAIL_KEY,
        "report_airline",
        "dep_delay_minutes",
        "backlog",
        coalesce("weather.weather_type_dk", lit(CLEAR_WEATHER)).alias("weather_type"),
        "previous_leg_minutes",
        expr("dep_delay_minutes - previous_leg_minutes AS own_delay"),
    )


def _baseline_delay_minutes(delay_factors: DataFrame) -> DataFrame:
    """Estimate the baseline carrier, weather and per-overdue-flight delay for each airline and weather type."""
    group_stats = materialize(
        delay_factors.groupBy("report_airline", "weather_type").agg(
            count("*").alias("flights"),
            F.sum("own_delay").alias("delay"),
            F.sum("backlog").alias("overdue"),
            regr_sxy("own_delay", "backlog").alias("covariation"),
            regr_sxx("own_delay", "backlog").alias("variation"),
        )
    )
    backlog_slope = group_stats.selectExpr(
        "greatest(try_divide(sum(covariation), sum(variation)), 0)"
    ).first()[0]
    residual = col("delay") - backlog_slope * col("overdue")
    n_flights = col("flights")
    is_clear = col("weather_type") == CLEAR_WEATHER
    by_airline = Window.partitionBy("report_airline")
    by_weather = Window.partitionBy("weather_type")
    clear_weather_delay = F.sum(when(is_clear, residual)).over(by_airline) / F.sum(
        when(is_clear, n_flights)
    ).over(by_airline)
    excess_delay = F.sum(residual - n_flights * col("carrier")).over(
        by_weather
    ) / F.sum(n_flights).over(by_weather)
    return (
        group_stats.withColumn("carrier", greatest(clear_weather_delay, lit(_EPSILON)))
        .withColumn(
            "weather", when(is_clear, 0.0).otherwise(greatest(excess_delay, lit(0.0)))
        )
        .select(
            "report_airline",
            "weather_type",
            "carrier",
            "weather",
            lit(backlog_slope).alias("per_overdue"),
        )
    )


def attribute_delays(
    flights: DataFrame, observations: DataFrame, turnaround_minutes: int = 45
) -> DataFrame:
    """Split each late departure's delay across :data:`CAUSES`. The components are non-negative and sum to the total.

    The previous-leg component is measured as the time from scheduled departure until the aircraft was ready, capped at
    that leg's delay. The remainder is allocated in proportion to the baselines for origin weather, the origin's backlog
    at that moment, and the carrier in clear weather, estimated from all flights with a known delay. Missing weather
    is treated as clear. These are statistical associations and do not prove causation.
    """
    delay_factors = materialize(
        _with_delay_factors(flights, observations, turnaround_minutes)
    )
    late_flights = (
        delay_factors.filter(col("dep_delay_minutes") >= LATE_MINUTES)
        .join(
            prepare_lookup(materialize(_baseline_delay_minutes(delay_factors))),
            ["report_airline", "weather_type"],
        )
        .withColumn("congestion", col("per_overdue") * col("backlog"))
    )
    allocated_minutes = {
        f"{cause}_minutes": expr(
            f"own_delay * {cause} / (weather + congestion + carrier)"
        )
        for cause in ("weather", "congestion", "carrier")
    }
    main_cause = greatest(
        *[
            expr(f"struct({cause}_minutes AS minutes, '{cause}' AS cause)")
            for cause in CAUSES
        ]
    )
    return late_flights.withColumns(allocated_minutes).select(
        *DETAIL_KEY,
        "report_airline",
        "dep_delay_minutes",
        *[f"{cause}_minutes" for cause in CAUSES],
        main_cause["cause"].alias("main_cause"),
    )
