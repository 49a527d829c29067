"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, unhex, when


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def text_digest() -> Column:
    """Return a 16-byte hash of ``text`` for use as a shuffle or join key."""
    return substring(unhex(sha2(text_bytes(), 256)), 1, 16)


def unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Prefix ``names`` with underscores so they do not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def bucket_index(value: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    if not bounds:
        return lit(offset)
    middle = len(bounds) // 2
    left = bucket_index(value, bounds[:middle], offset)
    right = bucket_index(value, bounds[middle + 1 :], offset + middle + 1)
    return when(value < bounds[middle], left).otherwise(right)
