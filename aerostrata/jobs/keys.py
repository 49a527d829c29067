"""Append-only mappings from natural keys to surrogate ids. An assigned id never changes."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aerostrata.functions.times import timestamp_literal
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.operators.numbering import with_dense_ids, with_row_numbers
from aerostrata.operators.repeats import (
    should_prefilter,
    sifted_join,
    find_unmatched_rows,
)
from aerostrata.schema import FLIGHT_KEY, ID_FLIGHTS, ID_WEATHER
from aerostrata.scratch import materialized
from aerostrata.sources.tables import Days, Table

# The source systems under which this warehouse registers its keys. Other systems share the id sequence.
FLIGHT_SYSTEM = "flights"
WEATHER_SYSTEM = "weather"
_RECENT_DAYS = 31


def get_max_id(key_map: Table) -> int:
    """Return the maximum id across all source systems, or 0 if the key map is empty.

    Recent days are scanned first to get a lower bound, so predicate pushdown skips nearly all other files after
    reading only their footers.
    """
    days, max_id = key_map.days(), 0
    for scan_days in (days[-_RECENT_DAYS:], days[:-_RECENT_DAYS]):
        if scan_days:
            max_id = (
                key_map.read(scan_days)
                .filter(f"dwh_id > {max_id}")
                .agg(F.max("dwh_id"))
                .first()[0]
                or max_id
            )
    return max_id


def _extend(
    key_map: Table,
    keys: DataFrame,
    key: Sequence[str],
    source_system: str,
    now: datetime,
    days: Days | None,
) -> None:
    existing = key_map.read(days).filter(col("system_n") == source_system)
    is_large = should_prefilter(keys)
    time_col = key_map.spec.time_column
    if is_large and days is not None and key_map.holds_any(days):
        unmapped = find_unmatched_rows(
            keys, existing.select(*keys.columns), key, time_col
        )
    else:
        unmapped = sifted_join(keys, existing.select(*key), "left_anti")
    mapping_cols = {
        "dwh_id": get_max_id(key_map) + col("dwh_id"),
        "system_n": lit(source_system),
        "loaded_ts": timestamp_literal(now),
    }
    # Row numbering reads its input twice, so materialize it to avoid recomputing the join.
    with (
        materialized(unmapped)
        if is_large or key_map.holds_any(days)
        else nullcontext(keys)
    ) as new_keys:
        numbered = (
            with_row_numbers(new_keys, "dwh_id")
            if is_large
            else with_dense_ids(new_keys, key, "dwh_id")
        )
        key_map.append(
            numbered.withColumns(mapping_cols),
            days,
            clustered=is_large and days is not None,
        )


def assign_flight_ids(
    warehouse: Warehouse, staged: DataFrame, now: datetime, days: Days | None = None
) -> None:
    """Assign the next available ids to unmapped flight keys.

    ``staged`` must contain distinct flight keys and their ``scheduled_ts``. If the keys were read from specific
    ``days`` of staging, only those days of the key map are scanned.
    """
    keys = staged.select(*FLIGHT_KEY, "scheduled_ts")
    _extend(warehouse.table(ID_FLIGHTS), keys, FLIGHT_KEY, FLIGHT_SYSTEM, now, days)


def assign_weather_ids(
    warehouse: Warehouse, staged: DataFrame, now: datetime, days: Days | None = None
) -> None:
    """Assign the next available ids to unmapped (station, timestamp) pairs. The input pairs must be distinct."""
    keys = staged.selectExpr("icao_code", "local_datetime AS local_time")
    _extend(warehouse.table(ID_WEATHER), keys, keys.columns, WEATHER_SYSTEM, now, days)


def get_flight_ids(warehouse: Warehouse) -> DataFrame:
    """Return the ``dwh_id`` of each ``FLIGHT_SYSTEM`` key, taking the smallest if an inherited map has duplicates."""
    mappings = warehouse.read(ID_FLIGHTS).filter(col("system_n") == FLIGHT_SYSTEM)
    return mappings.groupBy(*FLIGHT_KEY).agg(F.min("dwh_id").alias("dwh_id"))
