"""Upserts and change detection between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from aerostrata.operators.constraints import UNIQUE_KEY, enforce_rules
from aerostrata.operators.dedup import key_window
from aerostrata.operators.joins import split_by_keys
from aerostrata.operators.repeats import Increment, resolve_duplicates


def _apply_updates(
    rows: DataFrame, on_update: Mapping[str, Column] | None, update_condition: str
) -> DataFrame:
    is_update = expr(update_condition)
    updates = {
        name: when(is_update, value).otherwise(col(name))
        for name, value in (on_update or {}).items()
    }
    return rows.withColumns(updates)


def _union_with_incoming_flag(target: DataFrame, source: DataFrame) -> DataFrame:
    return target.withColumn("_incoming", lit(False)).unionByName(
        source.withColumn("_incoming", lit(True))
    )


def _merged(
    combined: DataFrame, key: Sequence[str], on_update: Mapping[str, Column] | None
) -> DataFrame:
    columns = [name for name in combined.columns if name != "_incoming"]
    version_window = key_window(combined, key).orderBy(desc("_incoming"))
    ranked = combined.withColumns(
        {
            "_rank": row_number().over(version_window),
            "_rival_incoming": lead("_incoming").over(version_window),
            "old": expr(f"lead(struct({', '.join(columns)}))").over(version_window),
        }
    )
    latest = ranked.filter(
        enforce_rules(expr("_rank = 1"), {UNIQUE_KEY: "_rival_incoming <> _incoming"})
    )
    return _apply_updates(latest, on_update, "_rival_incoming IS NOT NULL").selectExpr(
        *columns
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    on_update: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``, inserting new keys and fully overwriting matched rows, even with nulls.

    ``on_update`` overrides columns of updated rows, and its expressions can read the previous row from the ``old``
    struct. Duplicate source keys fail the job. The merge and the uniqueness check share one shuffle. If the source
    is small, target rows without a matching key skip that shuffle.
    """
    candidates, unmatched = split_by_keys(target, source.select(*key))
    return _merged(
        _union_with_incoming_flag(candidates, source), key, on_update
    ).unionByName(unmatched)


def upsert_stored(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    on_update: Mapping[str, Column] | None = None,
    time: str | None = None,
    deduplicated: bool = False,
) -> DataFrame:
    """Run an :func:`upsert` from a materialised source. For large inputs, only rows with duplicate keys are shuffled.

    Finding duplicates is cheaper if the key determines ``time``, and cheaper still if the source is ``deduplicated``.
    """
    candidates, unmatched = split_by_keys(target, source.select(*key))
    combined = _union_with_incoming_flag(candidates, source)
    increment = Increment("_incoming", time, deduplicated) if time else None
    merged = resolve_duplicates(
        combined,
        key,
        lambda duplicates: _merged(duplicates, key, on_update),
        increment=increment,
    )
    return merged.unionByName(unmatched)


def compute_changes(
    current: DataFrame,
    desired: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    on_update: Mapping[str, Column] | None = None,
    deletable: Column | None = None,
) -> DataFrame:
    """Compute the inserts, updates and deletes that turn ``current`` into ``desired``. Both must be unique by key.

    Returns the desired rows that are new or differ in ``value_cols``, plus the ``deletable`` current rows that are
    missing from ``desired``, flagged as ``_deleted``.
    """
    old = struct(
        *value_cols, lit(False if deletable is None else deletable).alias("_deletable")
    )
    joined = desired.withColumn("_deleted", lit(False)).join(
        current.select(*key, old.alias("old")),
        list(key),
        "left" if deletable is None else "full",
    )
    is_changed = when(isnull("_deleted"), col("old._deletable")).otherwise(
        isnull("old") | differs(value_cols)
    )
    changes = _apply_updates(
        joined.filter(is_changed), on_update, "old IS NOT NULL"
    ).fillna(True, "_deleted")
    return changes.selectExpr(
        *[
            (
                f"IF(_deleted, old.{name}, {name}) AS {name}"
                if name in value_cols
                else name
            )
            for name in desired.columns
        ],
        "_deleted",
    )


def with_previous_version(
    current: DataFrame, previous: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``old`` struct with the non-key columns of the matching row in ``previous``, or null for a new key."""
    old_values = struct(*[name for name in previous.columns if name not in key])
    return current.join(
        previous.select(*key, old_values.alias("old")), list(key), "left"
    )


def differs(columns: Sequence[str], old: str = "old") -> Column:
    """Return whether any column differs from the matching field of the ``old`` struct, using null-safe comparison."""
    return expr(
        " OR ".join(f"{name} IS DISTINCT FROM {old}.{name}" for name in columns)
    )
