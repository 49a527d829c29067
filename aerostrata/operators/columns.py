"""Helpers for controlling where Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if they are filtered on later.

    Catalyst inlines projected expressions into each pushed-down filter, but does not inline generator expressions.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(values)))
