"""Per-key window operations that stay parallel under key skew.

A plain window over ``partitionBy(key)`` sends all rows of a hot key to a single task. Each operator here first
works within time buckets, then combines a fixed number of rows per bucket across the key's timeline, so the
second stage scales with the time range rather than the row count.

Keys must be non-null, and the first ``order_by`` column must be a ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    max_by,
    when,
    zeroifnull,
)

from aerostrata.functions.times import DAY, MICROSECOND, time_bucket


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate of ``value`` that can be computed per partition and then merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _to_column(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value


def sum_of(value: Column | str) -> PartialAggregate:
    """Build a sum aggregate that yields 0 when there are no non-null values."""
    return PartialAggregate(
        _to_column(value),
        F.sum,
        lambda left, right: zeroifnull(left) + zeroifnull(right),
    )


def max_of(value: Column | str) -> PartialAggregate:
    """Build a max aggregate that ignores nulls."""
    return PartialAggregate(_to_column(value), F.max, greatest)


def min_of(value: Column | str) -> PartialAggregate:
    """Build a min aggregate that ignores nulls."""
    return PartialAggregate(_to_column(value), F.min, least)


def _aggregate_exprs(aggs: Mapping[str, PartialAggregate]) -> list[Column]:
    return [agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]


def with_lag_lead(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    bucket: timedelta = DAY,
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns. ``previous`` and ``following`` map output columns to source columns.

    Only the first and last rows of a bucket have neighbours in other buckets, so the cross-bucket window
    processes just those boundary rows.
    """
    shifts = [
        (name, lag(source), "_first") for name, source in (previous or {}).items()
    ]
    shifts += [
        (name, lead(source), "_last") for name, source in (following or {}).items()
    ]
    bucket_window = Window.partitionBy(*key, "_bucket").orderBy(*order_by)
    key_window = Window.partitionBy(*key).orderBy(*order_by)

    flagged = df.withColumn("_bucket", time_bucket(order_by[0], bucket)).withColumns(
        {
            "_first": lag(order_by[0]).over(bucket_window).isNull(),
            "_last": lead(order_by[0]).over(bucket_window).isNull(),
            **{name: shift.over(bucket_window) for name, shift, _ in shifts},
        }
    )
    boundary_rows = flagged.filter("_first OR _last").withColumns(
        {
            name: when(col(flag), shift.over(key_window)).otherwise(col(name))
            for name, shift, flag in shifts
        }
    )
    return (
        flagged.filter("NOT (_first OR _last)")
        .unionByName(boundary_rows)
        .drop("_bucket", "_first", "_last")
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, PartialAggregate],
    *,
    inclusive: bool = True,
    bucket: timedelta = DAY,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, including the current row if ``inclusive``.

    ``df`` is scanned twice, so materialise it first if it is expensive to compute.
    """
    bucketed = df.withColumn("_bucket", time_bucket(order_by[0], bucket))
    earlier_buckets = (
        Window.partitionBy(*key)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        bucketed.groupBy(*key, "_bucket")
        .agg(*_aggregate_exprs(aggs))
        .select(
            *key,
            "_bucket",
            *[
                agg.aggregate(col(name)).over(earlier_buckets).alias(f"_{name}")
                for name, agg in aggs.items()
            ],
        )
    )
    bucket_window = Window.partitionBy(*key, "_bucket").orderBy(*order_by)
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    return (
        bucketed.withColumns(
            {
                name: agg.aggregate(agg.value).over(bucket_window)
                for name, agg in aggs.items()
            }
        )
        .join(prefix_aggs, [*key, "_bucket"])
        .withColumns(
            {
                name: agg.combine(col(f"_{name}"), col(name))
                for name, agg in aggs.items()
            }
        )
        .drop("_bucket", *[f"_{name}" for name in aggs])
    )


def with_trailing_aggregates(
    points: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    lookback: timedelta,
    aggs: Mapping[str, PartialAggregate],
    tick: timedelta = MICROSECOND,
) -> DataFrame:
    """For each point, aggregate its key's events in the open interval ``(time - lookback, time)``.

    Time is split into blocks of length ``lookback``, so each window covers the tail of one block and the head of the
    next. One forward and one backward running aggregate compute both parts without joining events to points.

    Point timestamps and ``lookback`` must be multiples of ``tick``. Events between consecutive ticks are
    pre-aggregated into one row, which bounds the rows per block regardless of event density.
    """
    position_cols = {
        "_block": time_bucket(time, lookback),
        "_offset": time_bucket(time, MICROSECOND) % (lookback // MICROSECOND),
    }
    bucketed_events = (
        events.withColumns(position_cols)
        .withColumn(
            "_offset",
            expr(f"_offset - greatest(_offset % {tick // MICROSECOND} - 1, 0)"),
        )
        .groupBy(*key, *position_cols)
        .agg(*_aggregate_exprs({f"_{name}": agg for name, agg in aggs.items()}))
        .withColumn("_blocks_back", expr("explode(array(0, 1))"))
        .withColumn("_block", expr("_block + _blocks_back"))
    )
    block_window = Window.partitionBy(*key, "_block")
    head_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    partials = {}
    for name, agg in aggs.items():
        partials[f"_head_{name}"] = agg.aggregate(
            expr(f"IF(_blocks_back = 0, _{name}, NULL)")
        ).over(head_window)
        partials[f"_tail_{name}"] = agg.aggregate(
            expr(f"IF(_blocks_back = 1, _{name}, NULL)")
        ).over(tail_window)
    return (
        points.withColumns(position_cols)
        .unionByName(bucketed_events, allowMissingColumns=True)
        .withColumns(partials)
        .filter("_blocks_back IS NULL")
        .select(
            *points.columns,
            *[
                agg.combine(col(f"_head_{name}"), col(f"_tail_{name}")).alias(name)
                for name, agg in aggs.items()
            ],
        )
    )


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    aggs: Mapping[str, PartialAggregate],
    bucket: timedelta = DAY,
) -> DataFrame:
    """Collapse each run of consecutive rows with the same ``value`` into one row (gaps and islands).

    ``value`` must be non-null. Returns the key, the value, the aggregates, ``run_start`` and ``run_end`` (the next
    run's start, or null for the last run).
    """
    bucket_window = Window.partitionBy(*key, "_bucket").orderBy(time)
    partial_runs = (
        df.withColumn("_bucket", time_bucket(time, bucket))
        .withColumn("_continues", lag(value).over(bucket_window).eqNullSafe(col(value)))
        .withColumn("_piece", expr("count_if(NOT _continues)").over(bucket_window))
        .groupBy(*key, "_bucket", "_piece", value)
        .agg(F.min(time).alias(time), *_aggregate_exprs(aggs))
        .withColumn("_end", lead(time).over(bucket_window))
    )
    # Only a bucket's first and last runs can cross a bucket boundary. The rest stay partitioned by bucket.
    merge_window = Window.partitionBy(*key, "_scope").orderBy(time)
    return (
        partial_runs.withColumn(
            "_scope", expr("IF(_piece > 1 AND _end IS NOT NULL, _bucket, NULL)")
        )
        .withColumns(
            {
                "_continues": expr("_piece = 1")
                & lag(value).over(merge_window).eqNullSafe(col(value)),
                "_end": coalesce("_end", lead(time).over(merge_window)),
            }
        )
        .withColumn("_run", expr("count_if(NOT _continues)").over(merge_window))
        .groupBy(*key, "_scope", "_run", value)
        .agg(
            F.min(time).alias("run_start"),
            max_by("_end", time).alias("run_end"),
            *[agg.aggregate(col(name)).alias(name) for name, agg in aggs.items()],
        )
        .drop("_scope", "_run")
    )
