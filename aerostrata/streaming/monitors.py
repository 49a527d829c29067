"""Streaming monitors over the raw feeds: hourly departures, disruptions, wind alerts and current weather."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from aerostrata.functions.conditions import normalize_station_code
from aerostrata.functions.times import (
    HOUR,
    date_key,
    date_key_to_timestamp,
    interval_literal,
    time_bucket,
    time_bucket_start,
)
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.operators.joins import prepare_lookup
from aerostrata.plans.flights import FLIGHT_NATURAL_KEY, with_schedule
from aerostrata.plans.weather import classify_observations
from aerostrata.schema import (
    AIRPORT_WEATHER,
    WEATHER_CONDITION_COLUMNS,
    STAGING_FLIGHTS,
    WEATHER_COLUMNS,
)
from aerostrata.scratch import materialized
from aerostrata.sources.tables import Days, Field, Table, TableSpec
from aerostrata.streaming.sinks import start_merging

SCHEDULED_FLIGHTS = TableSpec(
    "live",
    "scheduled_flights",
    STAGING_FLIGHTS.pick(*FLIGHT_NATURAL_KEY),
    FLIGHT_NATURAL_KEY,
    time_column="scheduled_ts",
)
HOURLY_DEPARTURES = TableSpec(
    "live",
    "hourly_departures",
    (
        Field("origin", "string"),
        Field("window_start", "timestamp_ntz"),
        Field("departures", "bigint"),
    ),
    key=("origin", "window_start"),
    time_column="window_start",
)

DISRUPTED_FLIGHTS = replace(SCHEDULED_FLIGHTS, name="disrupted_flights")
DISRUPTION_SESSIONS = TableSpec(
    "live",
    "disruption_sessions",
    (
        Field("origin", "string"),
        Field("session_start", "timestamp_ntz"),
        Field("session_last", "timestamp_ntz"),
        Field("disrupted", "bigint"),
    ),
    key=("origin", "session_start"),
    time_column="session_start",
)
DAILY_DISRUPTIONS = replace(DISRUPTION_SESSIONS, name="daily_disruptions")

WIND_WINDOWS = TableSpec(
    "live",
    "wind_windows",
    (
        Field("icao_code", "string"),
        Field("window_start", "timestamp_ntz"),
        Field("peak_wind", "int"),
        Field("peak_gust", "int"),
        Field("min_temperature", "decimal(3,1)"),
    ),
    key=("icao_code", "window_start"),
    time_column="window_start",
)
WIND_ALERTS = replace(WIND_WINDOWS, name="wind_alerts")

CURRENT_WEATHER = TableSpec(
    "live",
    "current_weather",
    (
        Field("station", "string"),
        Field("observed_ts", "timestamp_ntz"),
        *AIRPORT_WEATHER.pick(*WEATHER_CONDITION_COLUMNS),
    ),
    key=("station",),
)


@contextmanager
def _register_flights(
    seen_table: Table, raw_df: DataFrame
) -> Iterator[tuple[DataFrame, Days]]:
    """Append unseen flights with a valid schedule, then yield all distinct valid flights and their day partitions."""
    with materialized(
        seen_table.spec.conform(
            with_schedule(raw_df).filter("scheduled_ts IS NOT NULL")
        ).distinct()
    ) as incoming_df:
        days = seen_table.days_of(incoming_df)
        seen_table.append(
            incoming_df.join(
                seen_table.matching(incoming_df, days), incoming_df.columns, "left_anti"
            ),
            days,
        )
        yield incoming_df, days


def count_hourly_departures(
    warehouse: Warehouse, flights_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`HOURLY_DEPARTURES`: flight counts per origin and hour, ignoring duplicate deliveries."""
    seen_table = warehouse.table(SCHEDULED_FLIGHTS)
    counts_table = warehouse.table(HOURLY_DEPARTURES)

    def select_hour_keys(df: DataFrame) -> DataFrame:
        return df.select("origin", time_bucket("scheduled_ts", HOUR).alias("hour"))

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with _register_flights(seen_table, batch_df) as (incoming_df, days):
            affected_keys_df = prepare_lookup(select_hour_keys(incoming_df).distinct())
            affected_df = select_hour_keys(seen_table.read(days)).join(
                affected_keys_df, ["origin", "hour"], "left_semi"
            )
            counts_df = affected_df.groupBy("origin", "hour").agg(
                count("*").alias("departures")
            )
            counts_table.upsert(
                counts_df.withColumn("window_start", time_bucket_start("hour", HOUR)),
                days,
                deduplicated=True,
            )

    return start_merging(
        warehouse, HOURLY_DEPARTURES.name, flights_df, merge_batch, trigger_interval
    )


def _merge_sessions(
    sessions_df: DataFrame, partition_cols: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge non-overlapping sessions that are at most ``gap`` apart."""
    window = Window.partitionBy(*partition_cols).orderBy("session_start")
    is_continuation = col("session_start") <= lag("session_last").over(
        window
    ) + interval_literal(gap)
    return (
        sessions_df.withColumn("opens", ~is_continuation.eqNullSafe(True))
        .withColumn("session", count_if("opens").over(window))
        .groupBy(*partition_cols, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_last").alias("session_last"),
            F.sum("disrupted").alias("disrupted"),
        )
    )


def _recompute_daily_sessions(
    daily_table: Table,
    flights_df: DataFrame,
    incoming_df: DataFrame,
    days: Days,
    gap: timedelta,
) -> None:
    """Recompute the daily sessions for each origin and day with incoming flights."""
    day = col("session_start").cast("date")
    join_keys = ["origin", "day"]
    affected_keys_df = prepare_lookup(
        incoming_df.selectExpr("origin", "CAST(scheduled_ts AS DATE) AS day").distinct()
    )
    minute_counts_df = (
        flights_df.withColumnRenamed("scheduled_ts", "session_start")
        .withColumn("day", day)
        .join(affected_keys_df, join_keys, "left_semi")
        .groupBy(*join_keys, "session_start")
        .agg(count("*").alias("disrupted"), col("session_start").alias("session_last"))
    )
    unaffected_df = (
        daily_table.read(days)
        .withColumn("day", day)
        .join(affected_keys_df, join_keys, "left_anti")
    )
    daily_table.overwrite(
        unaffected_df.unionByName(
            _merge_sessions(minute_counts_df, join_keys, gap).drop("session")
        ),
        days,
    )


def _day_range(spans_df: DataFrame) -> range:
    first_day, last_day = spans_df.agg(
        date_key("min(since)"), date_key("max(until)")
    ).first()
    return range(first_day, last_day + 1)


def _recompute_sessions(
    sessions_table: Table, daily_table: Table, incoming_df: DataFrame, gap: timedelta
) -> None:
    """Merge daily sessions across midnight over each origin's incoming time range, extended to cover affected sessions."""
    spans_df = incoming_df.groupBy("origin").agg(
        F.min("scheduled_ts").alias("since"), F.max("scheduled_ts").alias("until")
    )
    padded_spans_df = spans_df.withColumns(
        {
            "since": col("since") - interval_literal(gap),
            "until": col("until") + interval_literal(gap),
        }
    )
    padded_days = _day_range(padded_spans_df)
    affected_df = (
        sessions_table.read(
            [day for day in sessions_table.days() if day < padded_days.stop]
        )
        .filter(col("session_last") >= date_key_to_timestamp(padded_days.start))
        .join(prepare_lookup(padded_spans_df), "origin")
        .filter("session_last >= since AND session_start <= until")
        .select("origin", "session_start", "session_last")
    )
    extended_spans_df = (
        spans_df.union(affected_df)
        .groupBy("origin")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    with materialized(extended_spans_df) as bounds_df:
        affected_days = _day_range(bounds_df)

        def read_within_bounds(table: Table) -> DataFrame:
            df = table.read([day for day in table.days() if day in affected_days])
            return df.join(prepare_lookup(bounds_df), "origin").filter(
                "session_start BETWEEN since AND until"
            )

        sessions_table.reconcile(
            read_within_bounds(sessions_table),
            _merge_sessions(read_within_bounds(daily_table), ["origin"], gap),
            deletable=lit(True),
        )


def track_disruption_sessions(
    warehouse: Warehouse,
    flights_df: DataFrame,
    trigger_interval: str | None = None,
    gap: timedelta = timedelta(minutes=120),
    min_delay_minutes: int = 60,
) -> StreamingQuery:
    """Maintain :data:`DISRUPTION_SESSIONS`: sessions of cancellations and long delays per origin.

    Flights are first sessionized within each day, which yields only a few rows per origin and day regardless of
    traffic volume. These daily sessions are then merged across midnight.
    """
    seen_table, daily_table, sessions_table = map(
        warehouse.table, (DISRUPTED_FLIGHTS, DAILY_DISRUPTIONS, DISRUPTION_SESSIONS)
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with _register_flights(seen_table, batch_df) as (incoming_df, days):
            if days:
                _recompute_daily_sessions(
                    daily_table, seen_table.read(days), incoming_df, days, gap
                )
                _recompute_sessions(sessions_table, daily_table, incoming_df, gap)

    disrupted_df = flights_df.filter(
        f"cancelled >= 0.5 OR dep_delay_minutes >= {min_delay_minutes}"
    )
    return start_merging(
        warehouse, DISRUPTION_SESSIONS.name, disrupted_df, merge_batch, trigger_interval
    )


def raise_wind_alerts(
    warehouse: Warehouse,
    weather_df: DataFrame,
    trigger_interval: str | None = None,
    wind_threshold: int = 10,
    gust_threshold: int = 15,
    window_hours: int = 3,
) -> StreamingQuery:
    """Maintain :data:`WIND_ALERTS`: sliding windows of ``window_hours`` where a station's wind or gust met its threshold.

    Windows below the thresholds are also stored, in :data:`WIND_WINDOWS`, because late data can turn one into an alert.
    """
    windows_table = warehouse.table(WIND_WINDOWS)
    alerts_table = warehouse.table(WIND_ALERTS)

    def aggregate_windows(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*WIND_WINDOWS.key).agg(
            F.max("peak_wind"), F.max("peak_gust"), F.min("min_temperature")
        )
        return aggregated_df.toDF(*WIND_WINDOWS.columns)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(aggregate_windows(batch_df)) as incoming_df:
            keys_df = incoming_df.select(*WIND_WINDOWS.key)
            days = windows_table.days_of(incoming_df)
            windows_table.upsert(
                aggregate_windows(
                    windows_table.matching(keys_df, days).unionByName(incoming_df)
                ),
                days,
                deduplicated=True,
            )
            alerts_df = windows_table.matching(keys_df, days).filter(
                f"peak_wind >= {wind_threshold} OR peak_gust >= {gust_threshold}"
            )
            alerts_table.upsert(alerts_df, days, deduplicated=True)

    hour = time_bucket("local_datetime", HOUR)
    readings_df = (
        weather_df.withColumn(
            "hour", explode(sequence(hour - (window_hours - 1), hour))
        )
        .select(
            "icao_code",
            time_bucket_start("hour", HOUR),
            "ff_wind_speed",
            "ff10_max_gust_value",
            "t_air_temperature",
        )
        .toDF(*WIND_WINDOWS.columns)
    )
    return start_merging(
        warehouse, WIND_ALERTS.name, readings_df, merge_batch, trigger_interval
    )


def track_current_weather(
    warehouse: Warehouse, weather_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`CURRENT_WEATHER`: the latest observation per station, never overwritten by older late data.

    State is one row per station and stays bounded without a watermark, so it is kept in Spark's state store.
    """
    current_table = warehouse.table(CURRENT_WEATHER)
    observation = struct(
        "local_datetime",
        "loaded_ts",
        *[name for name in WEATHER_COLUMNS if name != "local_datetime"],
    )
    latest_df = weather_df.groupBy(normalize_station_code().alias("station")).agg(
        F.max(observation).alias("latest")
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        current_table.upsert(
            classify_observations(
                batch_df.select("station", "latest.*")
            ).withColumnRenamed("date_start", "observed_ts")
        )

    return start_merging(
        warehouse, CURRENT_WEATHER.name, latest_df, merge_batch, trigger_interval
    )
