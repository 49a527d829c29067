"""Low-cost volume, cardinality and skew metrics for the raw flights."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from aerostrata.functions.times import DAY
from aerostrata.jobs.load_window import loaded_at_or_after
from aerostrata.operators.sequences import PartialAggregate, with_running_aggregates
from aerostrata.schema import FLIGHT_KEY, LOADED_TS
from aerostrata.sources.tables import Field, Table, TableSpec

# HyperLogLog sketches with 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14

KEY_SKETCHES = TableSpec(
    "control",
    "key_sketches",
    (LOADED_TS, Field("raw_rows", "bigint"), Field("sketch", "binary")),
    key=("loaded_ts",),
)


def _build_sketch(*columns: str) -> Column:
    """Build an HLL sketch of ``columns``, hashed first because a sketch takes one column and ignores empty strings."""
    return hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS)


def _estimate_cardinality(sketch_column: str) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The self-union makes the estimate use only the sketch's registers, which do not depend on row order.
    """
    return hll_sketch_estimate(hll_union(sketch_column, sketch_column))


def estimate_aircraft_per_airport(raw_flights: DataFrame) -> DataFrame:
    """Estimate distinct aircraft counts per origin and airline. Rows with a null airline are per-origin totals."""
    return (
        raw_flights.filter("tail_number IS NOT NULL")
        .groupBy("origin", "reporting_airline")
        .agg(count("*").alias("raw_rows"), _build_sketch("tail_number").alias("sketch"))
        .groupingSets(
            [["origin", "reporting_airline"], ["origin"]], "origin", "reporting_airline"
        )
        .agg(
            F.sum("raw_rows").alias("raw_rows"), hll_union_agg("sketch").alias("sketch")
        )
        .select(
            "origin",
            "reporting_airline",
            "raw_rows",
            _estimate_cardinality("sketch").alias("aircraft"),
        )
    )


def find_frequent_routes(
    raw_flights: DataFrame, min_fraction: float = 0.0015
) -> DataFrame:
    """Return routes that account for at least ``min_fraction`` of the raw rows.

    Each task shuffles one partial count per route and route cardinality is low, so exact counts are as cheap
    as a sketch.
    """
    route_counts = raw_flights.groupBy("origin", "dest").agg(
        count("*").alias("estimated_rows")
    )
    return route_counts.filter(
        col("estimated_rows")
        >= route_counts.agg(F.sum("estimated_rows")).scalar() * min_fraction
    )


def sketch_new_loads(sketch_table: Table, raw_flights: DataFrame) -> None:
    """Upsert an HLL sketch of the flight keys for each load at or after the latest one in ``sketch_table``."""
    watermark: datetime | None = sketch_table.read().agg(F.max("loaded_ts")).first()[0]
    loads = raw_flights.filter(loaded_at_or_after(watermark)).groupBy("loaded_ts")
    sketch_table.upsert(
        loads.agg(
            count("*").alias("raw_rows"), _build_sketch(*FLIGHT_KEY).alias("sketch")
        )
    )


def estimate_key_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct flight key counts using only the sketches."""

    def merge_sketches(acc: Column, sketch: Column) -> Column:
        # A union over no rows returns an empty sketch with the default precision, which cannot be merged with ours.
        return when(hll_sketch_estimate(acc) > 0, hll_union(acc, sketch)).otherwise(
            sketch
        )

    sketch_union = PartialAggregate(col("sketch"), hll_union_agg, merge_sketches)
    return with_running_aggregates(
        sketches, [], ["loaded_ts"], {"so_far": sketch_union}, bucket=30 * DAY
    ).select(
        "loaded_ts",
        "raw_rows",
        _estimate_cardinality("sketch").alias("load_keys"),
        _estimate_cardinality("so_far").alias("total_keys"),
    )
