"""Validity intervals and point-in-time joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    last,
    lead,
    lit,
    struct,
    zeroifnull,
)

from aerostrata.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    timestamp_literal,
    time_bucket_ceil,
    time_bucket,
)
from aerostrata.operators.packed import (
    CELL,
    cell_id,
    choose_lane_count,
    with_latest_reading,
)
from aerostrata.operators.repeats import split_join_candidates
from aerostrata.operators.sequences import (
    max_of,
    with_running_aggregates,
    with_lag_lead,
)
from aerostrata.scratch import materialize

# Sentinel end timestamp for open-ended validity intervals.
OPEN_END = datetime(3000, 1, 1)
# Number of preceding versions to check for a point before falling back to the full search.
_RECENT_VERSIONS = 4


def with_validity_end(
    readings: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Set ``end`` to the key's next ``start``, or to :data:`OPEN_END` for its last reading."""
    with_next_start = with_lag_lead(
        readings.drop(end), key, [start], following={end: start}
    )
    return with_next_start.withColumn(end, coalesce(end, timestamp_literal(OPEN_END)))


def _assign_time_slots(
    readings: DataFrame, key: str, start: str, slot: timedelta
) -> DataFrame:
    return readings.select(
        col(key).alias("_key"),
        time_bucket(start, slot).alias("_slot"),
        struct(
            start, *[name for name in readings.columns if name not in (key, start)]
        ).alias("_reading"),
    ).filter("_key IS NOT NULL AND _slot IS NOT NULL")


def _latest_before_slot(own: DataFrame, required_slots: DataFrame) -> DataFrame:
    """For each required key and slot, return the latest reading in ``own`` from any earlier slot."""
    earlier_slots_window = (
        Window.partitionBy("_key")
        .orderBy("_slot")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        own.groupBy("_key", "_slot")
        .agg(F.max("_reading").alias("_closing"))
        .unionByName(required_slots, allowMissingColumns=True)
        .withColumn(
            "_reading", last("_closing", ignorenulls=True).over(earlier_slots_window)
        )
        .filter("_closing IS NULL AND _reading IS NOT NULL")
        .drop("_closing")
    )


def _slot_candidates(
    readings: DataFrame,
    key: str,
    start: str,
    required_slots: DataFrame,
    slot: timedelta,
    tick: timedelta,
) -> DataFrame:
    """Per key and slot, return the readings valid at any of its ticks, with the next start time as ``_until``."""
    slot_readings = _assign_time_slots(readings, key, start, slot)
    carried_forward = _latest_before_slot(slot_readings, required_slots)
    if tick > MICROSECOND:
        # Only the last reading per tick can match, which bounds the rows per slot regardless of reading frequency.
        by_tick = slot_readings.groupBy(
            "_key", "_slot", time_bucket_ceil(f"_reading.{start}", tick).alias("_from")
        )
        slot_readings = by_tick.agg(F.max("_reading").alias("_reading")).drop("_from")
    # Spark splits a skewed partition only if both sides of the join come directly from a shuffle. Partitioning by
    # a struct prevents the join from reusing this window's partitioning.
    slot_window = Window.partitionBy(struct("_key", "_slot")).orderBy(
        f"_reading.{start}"
    )
    return slot_readings.unionByName(carried_forward).withColumn(
        "_until", lead(f"_reading.{start}").over(slot_window)
    )


def _packed_asof_join(
    points: DataFrame,
    readings: DataFrame,
    key: str,
    start: str,
    name: str,
    point_key: str,
    time: str,
) -> DataFrame:
    slot_readings = _assign_time_slots(readings, key, start, DAY)
    required_slots = points.select(
        col(point_key).alias("_key"), time_bucket(time, DAY).alias("_slot")
    ).distinct()
    lane_count = choose_lane_count(points.select(time), readings.select(start))
    candidates = slot_readings.unionByName(
        _latest_before_slot(slot_readings, required_slots)
    ).withColumn(CELL, cell_id(col("_slot"), ["_key"], lane_count))
    points_with_cell = points.withColumn(
        CELL, cell_id(time_bucket(time, DAY), [point_key], lane_count)
    )
    return with_latest_reading(
        points_with_cell,
        candidates.select("_key", "_reading.*", CELL),
        point_key,
        time,
        name,
    )


def asof_join(
    points: DataFrame,
    readings: DataFrame,
    key: str,
    start: str,
    lookups: Mapping[str, tuple[str, str]],
    *,
    slot: timedelta = HOUR,
    tick: timedelta = MICROSECOND,
    cover: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Join each point to the latest reading for its key that starts at or before the point's time.

    ``lookups`` maps each output column to the point's key and time columns. The output column is a struct of the
    reading, or null if none matches; no point is dropped or duplicated. Readings must be unique by key and start.
    The points' times must be multiples of ``tick``.

    Joining on key and time slot distributes a hot key across its slots. Each point is compared with the readings
    in its own slot, at most one per tick, and one reading carried forward from earlier slots. Readings are carried
    forward only into slots that contain a point, so long outages and open-ended intervals cause no row explosion.

    Finding those slots requires a second pass over the points. If they are expensive to compute, pass ``cover``
    to scan instead: any DataFrame with the lookup columns that includes every point's key and slot.

    ``packed`` returns the same rows and is intended for large, materialized point sets whose key type matches the
    readings'. Both sides are shuffled once, as compressed blocks, and a hot key is partitioned by day.
    """
    if packed:
        for name, lookup in lookups.items():
            points = _packed_asof_join(points, readings, key, start, name, *lookup)
        return points
    lookup_slots = [
        struct(col(point_key).alias("_key"), time_bucket(time, slot).alias("_slot"))
        for point_key, time in lookups.values()
    ]
    required_slots = (
        (points if cover is None else cover)
        .select(inline(array(*lookup_slots)))
        .distinct()
    )
    candidates = _slot_candidates(readings, key, start, required_slots, slot, tick)
    for name, (point_key, time) in lookups.items():
        validity_condition = (
            f"{time} >= {name}.{start} AND (_until IS NULL OR {time} < _until)"
        )
        join_condition = (
            f"{point_key} = _key AND _point_slot = _slot AND {validity_condition}"
        )
        points = (
            points.withColumn("_point_slot", time_bucket(time, slot))
            .join(
                candidates.withColumnRenamed("_reading", name),
                expr(join_condition),
                "left",
            )
            .drop("_point_slot", "_key", "_slot", "_until")
        )
    return points


def _resolve_from_recent_versions(
    queries: DataFrame, versions: DataFrame, key: str, time: str, known: str
) -> DataFrame:
    """Set ``_answer`` if a query's match is among the few preceding versions or is the latest known at the time."""
    combined = versions.unionByName(queries, allowMissingColumns=True).withColumn(
        "_day", time_bucket(time, DAY)
    )
    day_window = f"PARTITION BY {key}, _day ORDER BY {time}, _version IS NULL, {known}"
    lag_exprs = [
        f"lag(_version, {offset + 1}) IGNORE NULLS OVER ({day_window})"
        for offset in range(_RECENT_VERSIONS)
    ]
    recent_matches = (
        combined.withColumn("_earlier", array(*map(expr, lag_exprs)))
        .filter("_version IS NULL")
        .selectExpr(
            key,
            time,
            known,
            f"get(filter(_earlier, version -> version.{known} <= {known}), 0) AS _recent",
        )
    )
    max_by_known_time = combined.groupBy(key, known).agg(
        F.max("_version").alias("_version")
    )
    latest_known = with_running_aggregates(
        max_by_known_time, [key], [known], {"_latest": max_of("_version")}
    )
    match_expr = (
        f"coalesce(_recent, IF(_latest.{time} <= {time}, _latest, NULL)) AS _answer"
    )
    return recent_matches.join(latest_known, [key, known]).selectExpr(
        key, time, known, match_expr
    )


def bitemporal_asof_join(
    points: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    known: str,
    name: str,
    tick: timedelta,
) -> DataFrame:
    """Join each point to the latest version as of its valid time (``time``) and knowledge time (``known``).

    Both inputs must have non-null ``key``, ``time`` and ``known`` columns, which together uniquely identify a
    version. Among the key's versions with both timestamps at or before the point's, the latest by ``time`` and
    then by ``known`` becomes the struct column ``name``. The points' times must be multiples of ``tick``. Both
    inputs are read several times.

    Most points are resolved from nearby versions; only the rest need the full search.

    The search recursively bisects the time axis. A version precedes a point if and only if some split puts the
    version in the left half and the point in the right, so within a split only ``known`` needs comparing.
    That reduces to a running maximum, giving O(rows * log(time span)) work. Most small intervals contain
    only versions or only points, and for large inputs these are excluded from the shuffles.
    """
    tick_index = time_bucket(time, tick)
    min_tick, max_tick = points.agg(
        zeroifnull(F.min(tick_index)), zeroifnull(F.max(tick_index))
    ).first()
    level_count = (max_tick - min_tick + 1).bit_length()

    def explode_bisection_levels(df: DataFrame, side: int) -> DataFrame:
        return (
            df.withColumn("_level", expr(f"explode(sequence(0, {level_count - 1}))"))
            .filter(f"getbit(_place, _level) = {side}")
            .withColumn("_half", expr("shiftright(_place, _level + 1)"))
        )

    interval_keys = [key, "_level", "_half"]
    version_struct = struct(
        time,
        known,
        *[column for column in versions.columns if column not in (key, time, known)],
    )
    versions = versions.select(key, time, known, version_struct.alias("_version"))
    queries = materialize(
        _resolve_from_recent_versions(
            points.select(key, time, known).distinct(), versions, key, time, known
        )
    )
    unresolved = materialize(queries.filter("_answer IS NULL").drop("_answer"))
    indexed_versions = versions.select(
        key,
        known,
        "_version",
        greatest(time_bucket_ceil(time, tick) - min_tick, lit(0)).alias("_place"),
    ).filter(f"_place <= {max_tick - min_tick}")
    query_intervals = explode_bisection_levels(
        unresolved.withColumn("_place", tick_index - min_tick + 1), side=1
    )
    query_intervals, version_intervals, _ = split_join_candidates(
        query_intervals,
        explode_bisection_levels(indexed_versions, side=0),
        interval_keys,
    )
    grouped = version_intervals.unionByName(
        query_intervals, allowMissingColumns=True
    ).groupBy(*interval_keys, known)
    timeline = materialize(grouped.agg(F.max("_version").alias("_version")))
    latest_in_interval = with_running_aggregates(
        timeline, interval_keys, [known], {name: max_of("_version")}
    )
    search_matches = (
        query_intervals.join(latest_in_interval, [*interval_keys, known])
        .groupBy(key, time, known)
        .agg(F.max(name).alias(name))
    )
    fast_path_matches = queries.filter("_answer IS NOT NULL").withColumnRenamed(
        "_answer", name
    )
    return points.join(
        fast_path_matches.unionByName(search_matches), [key, time, known], "left"
    )
