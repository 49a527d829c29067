"""Watermark filters and load windows for incremental jobs.

Watermarks track load time rather than event time, so late-arriving records are never missed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from aerostrata.functions.times import day_number_sql, timestamp_literal
from aerostrata.sources.tables import Table


def loaded_at_or_after(watermark: datetime | None) -> Column:
    """Check whether a raw row is pending. The load at the watermark is reread, as more of its rows may have arrived."""
    return col("loaded_ts") >= timestamp_literal(watermark) if watermark else lit(True)


def loaded_after(watermark: datetime | None, stamp: str = "loaded_ts") -> Column:
    """Check whether a row written by a job is pending. A run's rows share one timestamp, so none needs rereading."""
    return col(stamp) > timestamp_literal(watermark) if watermark else lit(True)


def filter_loaded_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows of a raw log that were loaded before ``cutoff``."""
    return raw.filter(col("loaded_ts") < timestamp_literal(cutoff))


@dataclass(frozen=True)
class LoadWindow:
    """The first and last load time of the pending rows, and a mapping from each start day to its latest end day."""

    first: datetime
    last: datetime
    reach: Mapping[int, int]

    @property
    def days(self) -> list[int]:
        """The sorted start days of the pending rows."""
        return sorted(self.reach)

    def reaches(self, day: int) -> bool:
        """Check whether the date range of any pending row covers ``day``."""
        return day in self.reach or any(
            start <= day <= end for start, end in self.reach.items()
        )

    def holds(self, stamp: str = "loaded_ts") -> Column:
        """Check whether a row is in the window. Literal bounds allow predicate pushdown to the Parquet scan."""
        return col(stamp).between(
            timestamp_literal(self.first), timestamp_literal(self.last)
        )


def get_day_ranges(
    pending: DataFrame, start: str, end: str | None = None, stamp: str = "loaded_ts"
) -> DataFrame:
    """Return each pending row's ``stamp`` and the date keys of its ``start`` and ``end``."""
    date_key_exprs = map(day_number_sql, (start, end or start))
    return pending.selectExpr(f"CAST({stamp} AS TIMESTAMP_NTZ)", *date_key_exprs).toDF(
        "stamp", "start", "end"
    )


def compute_load_window(*day_ranges: DataFrame) -> LoadWindow | None:
    """Return one window covering the pending rows of all sources, or ``None`` if there are none."""
    daily_stats = (
        reduce(DataFrame.unionByName, day_ranges)
        .groupBy("start")
        .agg(
            F.max("end").alias("end"),
            F.min("stamp").alias("first"),
            F.max("stamp").alias("last"),
        )
        .collect()
    )
    if not daily_stats:
        return None
    end_by_start = {row.start: row.end for row in daily_stats}
    return LoadWindow(
        min(row.first for row in daily_stats),
        max(row.last for row in daily_stats),
        end_by_start,
    )


def get_pending_window(
    table: Table, watermark: datetime | None, stamp: str
) -> LoadWindow | None:
    """Return the load window of the table's rows whose ``stamp`` is after the watermark."""
    pending = table.read().filter(
        col(stamp).isNotNull() & loaded_after(watermark, stamp)
    )
    return compute_load_window(
        get_day_ranges(pending, table.spec.time_column, stamp=stamp)
    )


def compute_backlog(
    sources: Mapping[str, DataFrame], watermarks: Mapping[str, datetime | None]
) -> DataFrame:
    """Return the overall load window (``ts1`` to ``ts2``) and per-source pending row counts for each named watermark.

    ``sources`` maps each count column name to a raw log. The logs are scanned once for all watermarks.
    """
    tagged = [
        df.select("loaded_ts", lit(name).alias("source"))
        for name, df in sources.items()
    ]
    loads = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("source", "loaded_ts")
        .agg(count("*").alias("load_rows"))
    )

    def build_backlog_struct(label: str, watermark: datetime | None) -> Column:
        is_pending = loaded_at_or_after(watermark)
        counts = [
            zeroifnull(
                F.sum(when(is_pending & (col("source") == name), col("load_rows")))
            ).alias(name)
            for name in sources
        ]
        return struct(
            lit(label).alias("marker_case"),
            timestamp_literal(watermark).alias("marker"),
            F.min(when(is_pending, col("loaded_ts"))).alias("ts1"),
            F.max(when(is_pending, col("loaded_ts"))).alias("ts2"),
            *counts,
        )

    backlogs = array(
        *[
            build_backlog_struct(label, watermark)
            for label, watermark in watermarks.items()
        ]
    )
    return loads.agg(backlogs.alias("outlooks")).select(inline("outlooks"))
