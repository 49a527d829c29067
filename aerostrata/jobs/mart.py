"""Load the mart from the detail layer: departure facts joined to origin weather, and their daily summary."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    month,
    sequence,
    when,
    year,
)

from aerostrata.functions.conditions import is_bad_weather
from aerostrata.functions.times import (
    DAY,
    date_key,
    date_key_to_timestamp,
    interval_literal,
    timestamp_literal,
)
from aerostrata.jobs.load_window import (
    get_day_ranges,
    compute_load_window,
    loaded_after,
    get_pending_window,
)
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.operators.joins import prepare_lookup
from aerostrata.operators.merge import differs
from aerostrata.operators.repeats import (
    matches_large_fraction,
    should_prefilter,
    sifted_join,
)
from aerostrata.plans.departures import (
    FACT_SOURCE_COLUMNS,
    LATE_MINUTES,
    OWN_AUTHOR,
    to_facts,
    departures,
    weather_history_starts,
    mart_keys,
    with_mart_rejection_reason,
)
from aerostrata.plans.flights import detail_keys, unusable_flights, with_airports
from aerostrata.schema import (
    AIRPORT_WEATHER,
    ARCHIVED_FACTS,
    WEATHER_CONDITION_COLUMNS,
    DETAIL_KEY,
    FACT_DEPARTURE,
    FLIGHTS,
    STAGING_FLIGHTS,
    UNKNOWN_DESTINATIONS,
)
from aerostrata.scratch import materialized
from aerostrata.session import run_concurrently
from aerostrata.sources.tables import Days, Field, Table, TableSpec

DAILY_SUMMARY = TableSpec(
    "mart",
    "daily_summary",
    (
        Field("airport_origin_dk", "bigint"),
        Field("flight_day", "date"),
        Field("departures", "bigint"),
        Field("cancellations", "bigint"),
        Field("late", "bigint"),
        Field("bad_weather", "bigint"),
        Field("max_delay", "double"),
    ),
    key=("airport_origin_dk", "flight_day"),
    time_column="flight_day",
)


def written_by(author: int) -> Column:
    """Return a predicate matching facts written by ``author``."""
    return col("author").eqNullSafe(str(author))


def upsert_facts(mart: Table, facts: DataFrame, now: datetime) -> None:
    """Upsert facts by key, regardless of the existing row's author. Duplicate keys are rejected.

    Inserted facts keep their incoming ``loaded_ts``, and updated facts get ``now``. ``written_ts``
    is set only for new or changed facts.
    """
    written_ts = when(differs(mart.spec.values), timestamp_literal(now)).otherwise(
        col("old.written_ts")
    )
    timestamp_updates = {"loaded_ts": timestamp_literal(now), "written_ts": written_ts}
    mart.upsert(
        facts.withColumn("written_ts", timestamp_literal(now)),
        on_update=timestamp_updates,
    )


def _get_overlapping_intervals(history: Table, days: Days) -> DataFrame:
    """Return the intervals that start on one of ``days`` or extend into them from another day."""
    other_days = [
        day for day in set(history.days()).difference(days) if day < max(days)
    ]
    overlaps = (col("date_end") > date_key_to_timestamp(min(days))) & (
        date_key("date_end") > date_key("date_start")
    )
    return history.read(days).unionByName(history.read(other_days).filter(overlaps))


@contextmanager
def flights_under(
    detail: Table, days: Days, intervals: DataFrame, or_else: Column | None = None
) -> Iterator[DataFrame]:
    """Yield a materialized copy of the flights on ``days`` scheduled within one of their origin's ``intervals``.

    Flights matching ``or_else`` are also included. Intervals are merged into one span per airport and start day, then
    joined on airport and month, so each flight is compared with about thirty spans regardless of interval density or
    length. If ``or_else`` matches a large fraction of the flights, those are read directly from ``detail`` instead of
    being copied, so ``detail`` must not change inside the ``with`` block.
    """

    def month_index(column: str) -> Column:
        return year(column) * 12 + month(column)

    spans = intervals.groupBy("airport_dk", date_key("date_start")).agg(
        F.min("date_start").alias("since"),
        least(
            F.max("date_end"), date_key_to_timestamp(max(days)) + interval_literal(DAY)
        ).alias("until"),
    )
    months = explode(sequence(month_index("since"), month_index("until"))).alias(
        "span_month"
    )
    scheduled_col = "flight_dep_scheduled_ts"
    in_span = expr(
        f"airport_origin_dk = airport_dk AND {scheduled_col} >= since AND {scheduled_col} < until"
    )
    flights = detail.read(days)
    always_include = lit(False if or_else is None else or_else)
    with materialized(
        spans.filter("since < until").select("airport_dk", "since", "until", months)
    ) as monthly_spans:
        join_condition = in_span & (month_index(scheduled_col) == col("span_month"))
        matched_flights = flights.filter(~always_include).join(
            prepare_lookup(monthly_spans), join_condition, "left_semi"
        )
        read_in_place = lit(
            or_else is not None and matches_large_fraction(flights, always_include)
        )
        with materialized(
            flights.filter(always_include & ~read_in_place).unionByName(matched_flights)
        ) as copied_flights:
            yield flights.filter(always_include & read_in_place).unionByName(
                copied_flights
            )


def _write_facts(
    warehouse: Warehouse,
    flights: DataFrame,
    weather: DataFrame,
    days: Days,
    now: datetime,
    author: int,
    withdraw: bool,
) -> None:
    def merge_facts() -> None:
        mart = warehouse.table(FACT_DEPARTURE)
        if is_large_batch := should_prefilter(flights):
            joined = departures(
                flights.select(*FACT_SOURCE_COLUMNS),
                weather,
                *WEATHER_CONDITION_COLUMNS,
                packed=True,
            )
        else:
            joined = departures(flights, weather, *WEATHER_CONDITION_COLUMNS)
        facts = to_facts(joined, author).withColumn(
            "written_ts", timestamp_literal(now)
        )
        deletable = written_by(author) if withdraw else None
        timestamp_updates = {"loaded_ts": timestamp_literal(now)}
        mart.rework(
            mart_keys(flights),
            facts,
            days,
            on_update=timestamp_updates,
            deletable=deletable,
            clustered=is_large_batch,
        )

    def quarantine_unknown_destinations() -> None:
        quarantine = warehouse.table(UNKNOWN_DESTINATIONS)
        unmatched_flights = with_mart_rejection_reason(
            flights.filter("airport_dest_dk IS NULL"), weather_history_starts(weather)
        )
        retained_rows = sifted_join(
            quarantine.read(days), flights.select(*DETAIL_KEY), "left_anti"
        )
        quarantined_rows = retained_rows.unionByName(
            unmatched_flights.filter("reason = 'unknown_destination'")
        )
        quarantine.overwrite(quarantined_rows.hint("rebalance"), days)

    run_concurrently(warehouse.spark, merge_facts, quarantine_unknown_destinations)


def reprocess_facts(
    warehouse: Warehouse,
    flights: DataFrame,
    now: datetime,
    author: int,
    withdraw: bool = False,
) -> None:
    """Join the given detail flights to their weather and upsert the new or changed facts.

    With ``withdraw``, also delete the author's facts for any of these flights that no longer have matching weather.
    """
    if days := warehouse.table(FLIGHTS).days_of(flights):
        weather = _get_overlapping_intervals(warehouse.table(AIRPORT_WEATHER), days)
        if should_prefilter(weather):
            with materialized(
                flights.selectExpr("airport_origin_dk AS airport_dk").distinct()
            ) as origins:
                origin_weather = weather.join(
                    prepare_lookup(origins), "airport_dk", "left_semi"
                )
                _write_facts(
                    warehouse, flights, origin_weather, days, now, author, withdraw
                )
        else:
            _write_facts(warehouse, flights, weather, days, now, author, withdraw)


def load_mart(
    warehouse: Warehouse,
    now: datetime,
    author: int = OWN_AUTHOR,
    full_refresh: bool = False,
) -> None:
    """Upsert facts for flights whose detail row or origin weather changed since the watermark.

    Flights are filtered before the weather join, and no facts are deleted. Flights with weather but an unknown
    destination have no mart key and are quarantined. ``full_refresh`` republishes every flight, overwriting other
    authors' facts with the same key, and deletes this author's facts for flights that no longer have matching weather.
    """
    detail = warehouse.table(FLIGHTS)
    history = warehouse.table(AIRPORT_WEATHER)
    watermark = warehouse.begin(FACT_DEPARTURE, now, reader=DAILY_SUMMARY)
    since = None if full_refresh else watermark
    new_weather = history.read().filter(loaded_after(since))
    window = compute_load_window(
        get_day_ranges(
            detail.read().filter(loaded_after(since)), "flight_dep_scheduled_ts"
        ),
        get_day_ranges(new_weather, "date_start", "date_end"),
    )
    if window is None:
        return
    days = [day for day in detail.days() if window.reaches(day)]
    if days and since:
        with flights_under(
            detail, days, new_weather, or_else=window.holds()
        ) as flights:
            reprocess_facts(warehouse, flights, now, author)
    elif days:
        _write_facts(
            warehouse,
            detail.read(),
            history.read(),
            days,
            now,
            author,
            withdraw=full_refresh,
        )
    warehouse.advance_marker(FACT_DEPARTURE, window.last)


def delete_facts_for_flights(
    warehouse: Warehouse, flights: DataFrame, author: int
) -> None:
    """Delete the author's facts for ``flights``, which must include airport keys. Reads only the affected days."""
    mart = warehouse.table(FACT_DEPARTURE)
    with materialized(mart_keys(flights)) as keys:
        mart.delete(mart.matching(keys, mart.days_of(keys)).filter(written_by(author)))


def delete_withdrawn_facts(
    warehouse: Warehouse, airports: DataFrame, author: int = OWN_AUTHOR
) -> None:
    """Delete the author's facts for flights that are in staging but missing from the rebuilt detail layer.

    Facts written by other authors or not loaded through this staging table are left unchanged.
    """
    unusable_keys = detail_keys(unusable_flights(warehouse.read(STAGING_FLIGHTS)))
    existing_keys = warehouse.read(FLIGHTS).select(*DETAIL_KEY)
    with materialized(unusable_keys) as candidates:
        delete_facts_for_flights(
            warehouse,
            with_airports(
                sifted_join(candidates, existing_keys, "left_anti"), airports
            ),
            author,
        )
    quarantine = warehouse.table(UNKNOWN_DESTINATIONS)
    quarantine.delete(sifted_join(quarantine.read(), existing_keys, "left_anti"))


def daily_summary(facts: DataFrame) -> DataFrame:
    """Aggregate departure, cancellation, late and bad-weather counts and the maximum delay by origin and day."""
    return facts.groupBy(
        "airport_origin_dk", expr("CAST(flight_scheduled_ts AS DATE) AS flight_day")
    ).agg(
        count("*").alias("departures"),
        expr("count_if(cancelled <> 0) AS cancellations"),
        expr(f"count_if(cancelled = 0 AND dep_delay_min >= {LATE_MINUTES}) AS late"),
        count_if(is_bad_weather()).alias("bad_weather"),
        expr("max(dep_delay_min) FILTER (WHERE cancelled = 0) AS max_delay"),
    )


def refresh_daily_summary(warehouse: Warehouse, full_refresh: bool = False) -> None:
    """Recompute the summary for each airport and day with facts written since the watermark.

    A correction can lower a maximum, so each day is recomputed from all its facts, including archived ones.
    An incremental refresh cannot detect deleted facts or facts that other authors wrote with an earlier timestamp;
    ``full_refresh`` accounts for them by recomputing everything.
    """
    mart = warehouse.table(FACT_DEPARTURE)
    summary = warehouse.table(DAILY_SUMMARY)
    watermark = None if full_refresh else warehouse.marker(DAILY_SUMMARY)
    window = get_pending_window(mart, watermark, "written_ts")

    def read_facts(days: Days | None) -> DataFrame:
        all_facts = mart.read(days).unionByName(
            warehouse.table(ARCHIVED_FACTS).read(days)
        )
        return all_facts.withColumn(
            "flight_day", col("flight_scheduled_ts").cast("date")
        )

    if watermark is None:
        summary.reconcile(
            summary.read(), daily_summary(read_facts(None)), deletable=lit(True)
        )
    elif window:
        changed_facts = read_facts(window.days).filter(window.holds("written_ts"))
        with materialized(
            changed_facts.select(*DAILY_SUMMARY.key).distinct()
        ) as changed_keys:
            aggregates = daily_summary(
                read_facts(window.days).join(
                    prepare_lookup(changed_keys), changed_keys.columns, "left_semi"
                )
            )
            summary.reconcile(summary.matching(changed_keys, window.days), aggregates)
    if window:
        warehouse.advance_marker(DAILY_SUMMARY, window.last)
