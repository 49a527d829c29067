"""Reports on aircraft rotations, airport congestion and delay propagation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, stack, struct, when

from aerostrata.functions.times import DAY, MINUTE, interval_literal, time_bucket
from aerostrata.operators.sequences import (
    max_of,
    with_running_aggregates,
    sum_of,
    with_lag_lead,
)
from aerostrata.plans.departures import ORIGIN_LOOKUP, LATE_MINUTES, with_weather
from aerostrata.plans.flights import arrival_time
from aerostrata.schema import DETAIL_KEY
from aerostrata.scratch import materialize

# Placeholder values for a missing tail number.
_PLACEHOLDER_TAILS = ("", "UNKNOWN")
# The first and last leg of each bucket are shuffled twice, so a bucket should span many legs per aircraft.
_ROTATION_BUCKET = 7 * DAY


def is_known_aircraft() -> Column:
    """Return a predicate matching detail flights whose tail number is not a placeholder."""
    return ~col("tail_number").isin(*_PLACEHOLDER_TAILS)


def with_previous_leg(flights: DataFrame, **previous: str) -> DataFrame:
    """Return non-cancelled legs of known aircraft with previous-leg columns, specified as ``new_name="column"``."""
    legs = flights.filter((col("cancelled") == 0) & is_known_aircraft())
    return with_lag_lead(
        legs, ["tail_number"], DETAIL_KEY, previous=previous, bucket=_ROTATION_BUCKET
    )


def turnarounds(flights: DataFrame) -> DataFrame:
    """Return the previous delay, route continuity and ground time for each leg after an aircraft's first."""
    legs = with_previous_leg(
        flights.withColumn("arrival_ts", arrival_time()),
        previous_delay="dep_delay_minutes",
        came_to="dest_code",
        landed="arrival_ts",
    )
    return legs.filter("came_to IS NOT NULL").select(
        *DETAIL_KEY,
        "tail_number",
        "previous_delay",
        expr("came_to = origin_code AS connected"),
        (
            time_bucket("flight_dep_actual_ts", MINUTE) - time_bucket("landed", MINUTE)
        ).alias("ground_minutes"),
    )


def with_congestion(
    flights: DataFrame,
    departed: DataFrame,
    reach: timedelta | None = timedelta(minutes=30),
) -> DataFrame:
    """Add per-origin ``nearby`` and ``backlog`` counts to ``flights``, which must be a subset of ``departed``.

    To avoid a self-join, each flight increments and later decrements two running counters on its origin's timeline,
    which has at most one row per minute. If ``reach`` is None, only ``backlog`` is added, which halves the events.
    """
    join_keys = ["origin_code", "flight_dep_scheduled_ts"]
    scheduled = col("flight_dep_scheduled_ts")
    actual = col("flight_dep_actual_ts")
    overdue = when(actual > scheduled, 1).otherwise(0)
    count_columns = ("departures", "falls_due", "nearby_change", "backlog_change")
    events = [
        (scheduled, 1, overdue, 0, overdue),
        (greatest(actual, scheduled), 0, 0, 0, -overdue),
    ]
    if reach is not None:
        events += [
            (scheduled - interval_literal(reach), 0, 0, 1, 0),
            (scheduled + interval_literal(reach + MINUTE), 0, 0, -1, 0),
        ]
    stacked = stack(
        lit(len(events)), *[lit(value) for event in events for value in event]
    )
    timeline = materialize(
        departed.select(
            "origin_code", stacked.alias("flight_dep_scheduled_ts", *count_columns)
        )
        .groupBy(*join_keys)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    counters = {"nearby": sum_of("nearby_change"), "backlog": sum_of("backlog_change")}
    running_counts = with_running_aggregates(
        timeline, join_keys[:1], join_keys[1:], counters
    ).filter("departures > 0")
    # Exclude the flight itself from nearby. Flights scheduled for the same minute are not overdue yet.
    nearby_exprs = [] if reach is None else ["nearby - 1 AS nearby"]
    return flights.join(
        running_counts.selectExpr(
            *join_keys, *nearby_exprs, "backlog - falls_due AS backlog"
        ),
        join_keys,
    )


def congestion(flights: DataFrame) -> DataFrame:
    """Count the nearby and overdue departures at each non-cancelled flight's origin and scheduled time."""
    departed = materialize(
        flights.filter("cancelled = 0").select(*DETAIL_KEY, "flight_dep_actual_ts")
    )
    return with_congestion(departed, departed).select(*DETAIL_KEY, "nearby", "backlog")


def air_time_outliers(
    flights: DataFrame, threshold_minutes: int = 30, threshold_mads: int = 6
) -> DataFrame:
    """Return flights whose air time deviates from the route median by more than both thresholds.

    The median and the median absolute deviation (MAD) are exact, computed from a count per distinct air time. Air
    times are integer hundredths of a minute so that floating-point error cannot flag a flight at the threshold.
    """
    route_keys = ["origin_code", "dest_code"]
    departed = materialize(
        flights.filter("cancelled = 0 AND air_time IS NOT NULL").selectExpr(
            *DETAIL_KEY, "air_time", "CAST(rint(air_time * 100) AS INT) AS hundredths"
        )
    )
    route_window = Window.partitionBy(*route_keys)
    outliers = (
        departed.groupBy(*route_keys, "hundredths")
        .agg(count("*").alias("flights"))
        .withColumn(
            "median", expr("percentile(hundredths, 0.5, flights)").over(route_window)
        )
        .withColumn("deviation", expr("abs(hundredths - median)"))
        .withColumn(
            "mad", expr("percentile(deviation, 0.5, flights)").over(route_window)
        )
        .filter(
            f"deviation > {threshold_minutes * 100} AND deviation > {threshold_mads} * mad"
        )
    )
    return departed.join(outliers, [*route_keys, "hundredths"]).selectExpr(
        *DETAIL_KEY,
        "air_time",
        "median / 100 AS route_median",
        "mad / 100 AS route_mad",
    )


def delay_chains(
    flights: DataFrame,
    observations: DataFrame,
    max_gap: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Trace each late departure through its aircraft's legs to the root flight of the delay and its weather.

    A late leg inherits its delay if the previous leg was late, arrived at this airport and was scheduled at most
    ``max_gap`` earlier. A chain is therefore a run of consecutive late legs, so each leg's root is the aircraft's
    most recent root and no iteration is needed.
    """
    legs = with_previous_leg(
        flights,
        previous_delay="dep_delay_minutes",
        came_to="dest_code",
        previous_ts="flight_dep_scheduled_ts",
    )
    inherits_delay = expr(
        f"previous_delay >= {LATE_MINUTES} AND came_to = origin_code"
    ) & (
        col("flight_dep_scheduled_ts") <= col("previous_ts") + interval_literal(max_gap)
    )
    late_legs = materialize(
        legs.filter(col("dep_delay_minutes") >= LATE_MINUTES).select(
            *DETAIL_KEY,
            "tail_number",
            "airport_origin_dk",
            inherits_delay.eqNullSafe(True).alias("inherits"),
        )
    )
    late_legs = with_weather(
        late_legs, observations, {"weather": ORIGIN_LOOKUP}, "weather_type_dk"
    )
    numbered_legs = materialize(
        with_running_aggregates(
            late_legs, ["tail_number"], DETAIL_KEY, {"position": sum_of("1L")}
        )
    )
    leg_struct = struct(
        "position", "flight_dep_scheduled_ts", "origin_code", "weather.weather_type_dk"
    )
    latest_root = max_of(when(~col("inherits"), leg_struct))
    return with_running_aggregates(
        numbered_legs, ["tail_number"], DETAIL_KEY, {"root": latest_root}
    ).selectExpr(
        *DETAIL_KEY,
        "tail_number",
        "CAST(position - root.position AS INT) AS depth",
        "root.flight_dep_scheduled_ts AS root_scheduled_ts",
        "root.origin_code AS root_origin",
        "root.weather_type_dk AS root_weather_type",
    )
