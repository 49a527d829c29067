"""Load the detail layer from staging: typed flights, and per-airport weather history with validity intervals."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aerostrata.functions.conditions import normalize_station_code
from aerostrata.functions.times import (
    date_key,
    date_key_to_timestamp,
    timestamp_literal,
)
from aerostrata.jobs.keys import assign_flight_ids, assign_weather_ids
from aerostrata.jobs.load_window import loaded_after, get_pending_window
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.operators.dedup import repartition_if_small
from aerostrata.operators.joins import should_split_by_keys, prepare_lookup
from aerostrata.operators.merge import upsert, upsert_stored
from aerostrata.operators.repeats import (
    matches_large_fraction,
    should_prefilter,
    sifted_join,
)
from aerostrata.plans.flights import (
    FLIGHT_NATURAL_KEY,
    detail_keys,
    typed_changed_flights,
    typed_flights,
    typed_stored_flights,
    unusable_flights,
    with_airports,
)
from aerostrata.plans.weather import (
    airport_observations,
    changed_airport_observations,
    stored_airport_observations,
    weather_history,
    with_station_airport,
)
from aerostrata.schema import (
    AIRPORT_WEATHER,
    FACT_DEPARTURE,
    FLIGHTS,
    HISTORY_KEY,
    STAGING_FLIGHTS,
    STAGING_WEATHER,
    UNKNOWN_STATIONS,
    UNUSABLE_FLIGHTS,
)
from aerostrata.scratch import materialized
from aerostrata.session import run_concurrently
from aerostrata.sources.tables import Days, Table


def reprocess_flights(
    warehouse: Warehouse,
    airports: DataFrame,
    changed_rows: DataFrame,
    days: Days,
    now: datetime,
    withdraw: bool = False,
    is_touched: Column | None = None,
) -> None:
    """Recompute the flights for the staged keys in ``changed_rows``, all within ``days``, and write any that differ.

    All staged variants of an affected flight are deduplicated again, since a correction can give an older variant
    precedence. A flight with no usable variant keeps its last valid row unless ``withdraw`` is set. If ``changed_rows``
    is staging filtered by a predicate, pass that predicate as ``is_touched`` so large batches can skip the join with
    their variants.
    """
    staging = warehouse.table(STAGING_FLIGHTS)
    detail = warehouse.table(FLIGHTS)
    staged = staging.read(days)
    maybe_materialized = (
        nullcontext
        if is_touched is not None and matches_large_fraction(staged, is_touched)
        else materialized
    )
    with maybe_materialized(changed_rows.select(*FLIGHT_NATURAL_KEY)) as natural_keys:
        if (
            is_touched is not None
            and should_prefilter(staged)
            and not should_split_by_keys(natural_keys, staged)
        ):
            typed = typed_changed_flights(staged, is_touched)
        else:
            typed = typed_flights(
                repartition_if_small(
                    staging.matching(natural_keys, days), FLIGHT_NATURAL_KEY
                )
            )
        flights = with_airports(typed, airports).withColumn(
            "loaded_ts", timestamp_literal(now)
        )
        detail.rework(
            detail_keys(natural_keys),
            flights,
            days,
            deletable=lit(True) if withdraw else None,
        )


def quarantine_unusable_flights(warehouse: Warehouse, days: Days) -> None:
    """Overwrite the quarantine for ``days`` with the staged flights that the detail layer cannot use."""
    unusable = unusable_flights(warehouse.table(STAGING_FLIGHTS).read(days))
    warehouse.table(UNUSABLE_FLIGHTS).overwrite(unusable.hint("rebalance"), days)


def load_detail_flights(
    warehouse: Warehouse,
    airports: DataFrame,
    now: datetime,
    full_refresh: bool = False,
    mapped: datetime | None = None,
) -> None:
    """Upsert flights that changed in staging since the watermark, assign ids and quarantine unusable rows.

    Nothing is deleted. ``full_refresh`` ignores the watermark and upserts every staged flight. Rows that changed
    at or before ``mapped`` are assumed to have surrogate ids already.
    """
    staging = warehouse.table(STAGING_FLIGHTS)
    detail = warehouse.table(FLIGHTS)
    watermark = warehouse.begin(FLIGHTS, now, reader=FACT_DEPARTURE)
    since = None if full_refresh else watermark
    window = get_pending_window(staging, since, "changed_ts")
    if window is None:
        return
    pending = (
        staging.read(window.days).filter(window.holds("changed_ts"))
        if since
        else staging.read()
    )
    unmapped = pending.filter(loaded_after(mapped, "changed_ts"))

    def merge_flights() -> None:
        if since:
            reprocess_flights(
                warehouse,
                airports,
                pending,
                window.days,
                now,
                is_touched=window.holds("changed_ts"),
            )
        else:
            flights = with_airports(typed_stored_flights(pending), airports).withColumn(
                "loaded_ts", timestamp_literal(now)
            )
            if should_prefilter(pending) and not detail.holds_any(window.days):
                detail.overwrite(flights, window.days, clustered=True)
            else:
                detail.reload(flights, window.days)

    run_concurrently(
        warehouse.spark,
        merge_flights,
        lambda: assign_flight_ids(warehouse, unmapped, now, window.days),
        lambda: quarantine_unusable_flights(warehouse, window.days),
    )
    warehouse.advance_marker(FLIGHTS, window.last)


def get_daily_first_starts(observations: DataFrame) -> DataFrame:
    """Return the earliest ``date_start`` per airport and day."""
    by_day = observations.groupBy("airport_dk", date_key("date_start"))
    return by_day.agg(F.min("date_start").alias("date_start")).select(*HISTORY_KEY)


def _find_days_with_affected_intervals(
    history: Table, changes: DataFrame, days: Days, inclusive: bool
) -> list[int]:
    """Find the days outside ``days`` whose last interval spans a ``date_start`` in ``changes``.

    All ``changes`` fall within ``days``. If ``inclusive`` is set, an interval ending exactly at a change also counts.
    """
    earlier_days = set(history.days()).difference(days)
    earlier_days = [day for day in earlier_days if day < max(days)]
    if not earlier_days:
        return []
    candidates = history.read(earlier_days).filter(
        col("date_end") >= date_key_to_timestamp(min(days))
    )
    multi_day_intervals = candidates.filter(
        date_key("date_end") > date_key("date_start")
    )
    first_starts = get_daily_first_starts(changes).toDF("airport_dk", "arrival")
    in_interval = (
        f"arrival > date_start AND arrival {'<=' if inclusive else '<'} date_end"
    )
    return history.days_of(
        multi_day_intervals.join(first_starts, "airport_dk").filter(in_interval)
    )


def merge_history(
    history: Table,
    observations: DataFrame,
    days: Days,
    delete_keys: DataFrame | None = None,
) -> None:
    """Upsert classified observations that fall within ``days``, closing or splitting the surrounding intervals.

    Rows matching ``delete_keys``, an optional superset of the observations' history keys, are deleted first. All
    changes are applied in one write, so each airport's intervals are always contiguous with one open-ended interval.
    Rows whose end changes keep their load time. Only ``days`` and days with a changed interval end are rewritten;
    later days are read only for their first start per airport.
    """
    changes = observations if delete_keys is None else delete_keys
    affected_days = {
        *days,
        *_find_days_with_affected_intervals(
            history, changes, days, inclusive=delete_keys is not None
        ),
    }
    later_days = [
        day for day in set(history.days()) - affected_days if day > min(affected_days)
    ]
    merged = history.spec.conform(observations)
    if history.holds_any(affected_days):
        existing = history.read(affected_days)
        if delete_keys is not None:
            existing = existing.join(
                prepare_lookup(delete_keys), list(HISTORY_KEY), "left_anti"
            )
        if should_prefilter(existing):
            merged = upsert_stored(existing, merged, HISTORY_KEY, time="date_start")
        else:
            merged = upsert(existing, merged, HISTORY_KEY)
    timeline = merged.unionByName(
        get_daily_first_starts(history.read(later_days)), allowMissingColumns=True
    )
    history.overwrite(
        weather_history(timeline).filter("loaded_ts IS NOT NULL"), affected_days
    )


def observations_at(
    staged: DataFrame, changed_rows: DataFrame, airports: DataFrame, now: datetime
) -> DataFrame:
    """Return classified observations for the stations and timestamps in ``changed_rows``.

    Observations are deduplicated across all aliases of a station code.
    """
    keys = changed_rows.select(
        "local_datetime", normalize_station_code().alias("station")
    )
    candidates = sifted_join(
        staged.withColumn("station", normalize_station_code()), keys, "left_semi"
    )
    return airport_observations(candidates, airports).withColumn(
        "loaded_ts", timestamp_literal(now)
    )


def quarantine_unknown_stations(
    warehouse: Warehouse, airports: DataFrame, days: Days | None = None
) -> None:
    """Overwrite the quarantine for ``days`` (default: all) with the staged observations from unknown stations."""
    unmatched = with_station_airport(
        warehouse.table(STAGING_WEATHER).read(days), airports
    ).filter("airport_dk IS NULL")
    unmatched = unmatched.withColumn("reason", lit("station_known"))
    warehouse.table(UNKNOWN_STATIONS).overwrite(unmatched.hint("rebalance"), days)


def load_detail_weather(
    warehouse: Warehouse,
    airports: DataFrame,
    now: datetime,
    mapped: datetime | None = None,
) -> None:
    """Merge observations that changed in staging into the history, assign ids and quarantine unknown stations.

    See :func:`load_detail_flights` for ``mapped``.
    """
    staging = warehouse.table(STAGING_WEATHER)
    history = warehouse.table(AIRPORT_WEATHER)
    since = warehouse.begin(AIRPORT_WEATHER, now, reader=FACT_DEPARTURE)
    window = get_pending_window(staging, since, "changed_ts")
    if window is None:
        return
    staged = staging.read(window.days if since else None)
    pending = staged.filter(window.holds("changed_ts")) if since else staged
    unmapped = pending.filter(loaded_after(mapped, "changed_ts"))

    def merge_observations() -> None:
        if since or history.holds_any():
            changed = changed_airport_observations(
                staged, airports, window.holds("changed_ts")
            )
            with materialized(
                history.spec.conform(
                    changed.withColumn("loaded_ts", timestamp_literal(now))
                )
            ) as observations:
                merge_history(history, observations, window.days)
        else:
            observations = stored_airport_observations(staged, airports).withColumn(
                "loaded_ts", timestamp_literal(now)
            )
            merge_history(history, observations, window.days)

    run_concurrently(
        warehouse.spark,
        merge_observations,
        lambda: assign_weather_ids(warehouse, unmapped, now, window.days),
        lambda: quarantine_unknown_stations(warehouse, airports, window.days),
    )
    warehouse.advance_marker(AIRPORT_WEATHER, window.last)


def rebuild_detail_layer(
    warehouse: Warehouse, airports: DataFrame, now: datetime
) -> None:
    """Drop both detail tables and reload them from staging, which removes flights withdrawn from staging.

    The watermarks are reset first, so the next regular run completes an interrupted rebuild. A watermark advances only
    after its rows have ids, so only rows after the previous watermarks are looked up in the key maps.
    """
    flights_watermark, weather_watermark = map(
        warehouse.marker, (FLIGHTS, AIRPORT_WEATHER)
    )
    for spec in (FLIGHTS, AIRPORT_WEATHER):
        warehouse.rewind_marker(spec)
        warehouse.table(spec).recreate()
    run_concurrently(
        warehouse.spark,
        lambda: load_detail_flights(warehouse, airports, now, mapped=flights_watermark),
        lambda: load_detail_weather(warehouse, airports, now, mapped=weather_watermark),
    )
