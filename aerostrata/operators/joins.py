"""Helpers for joining a large table to a lookup table on potentially skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_LIMIT_BYTES = 8 << 20
_MIN_SPLIT_RATIO = 4


def size_bound(rows: DataFrame) -> int:
    """Estimate the input file size in bytes, scaled to the selected columns. Ignores filters and runs no Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the plan's largest source. Unlike :func:`size_bound`, it is not inflated by joins."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's size is known to be within the broadcast limit."""
    return size_bound(rows) <= BROADCAST_LIMIT_BYTES


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare the lookup side of a join, broadcasting it if its size is known to be within the limit.

    Lookups that are larger or of unknown size are rebalanced. Without that separate shuffle, Spark cannot split
    skewed partitions on the other side of the join.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("rebalance")


def should_split_by_keys(keys: DataFrame, rows: DataFrame) -> bool:
    """Return whether ``keys`` is small enough to broadcast and to let most of ``rows`` skip a shuffle."""
    keys_bytes = size_bound(keys)
    return (
        keys_bytes <= BROADCAST_LIMIT_BYTES
        and keys_bytes * _MIN_SPLIT_RATIO <= size_bound(rows.select(*keys.columns))
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates that may match ``keys`` and rows that cannot, without a shuffle.

    If the key set is too large, all rows are returned as candidates.
    """
    if not should_split_by_keys(keys, rows):
        return rows, rows.limit(0)
    return tuple(
        rows.join(broadcast(keys), keys.columns, how)
        for how in ("left_semi", "left_anti")
    )
