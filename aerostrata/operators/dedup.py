"""Deduplication helpers that keep one entire row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import desc_nulls_last, row_number

from aerostrata.operators.joins import size_bound

# Inputs up to this size are small enough to sort in a single task.
SMALL_INPUT_BYTES = 32 << 20


def key_window(rows: DataFrame, key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``key``. String columns go last because they are the slowest to sort."""
    dtypes = dict(rows.dtypes)
    return Window.partitionBy(*sorted(key, key=lambda name: dtypes[name] == "string"))


def latest_first_window(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> WindowSpec:
    """Return a window partitioned by ``key`` and sorted by ``order_by`` descending, with nulls last.

    Ties are broken by the ``tiebreakers`` columns in ascending order.
    """
    return key_window(rows, key).orderBy(
        *[desc_nulls_last(name) for name in order_by if name not in key], *tiebreakers
    )


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row for each key, as ordered by :func:`latest_first_window`.

    Spark applies the window group limit before and after the shuffle, so even a hot key shuffles one row per task.
    """
    rank = row_number().over(latest_first_window(rows, key, order_by, tiebreakers))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def repartition_if_small(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` if the input files are small enough that key skew cannot overload a task.

    Downstream deduplications whose keys include these columns reuse this shuffle, and the few scan tasks skip
    sorting. Larger inputs are returned unchanged, so each deduplication drops duplicates before its own shuffle.
    """
    return rows.repartition(*columns) if size_bound(rows) <= SMALL_INPUT_BYTES else rows
