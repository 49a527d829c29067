"""Compaction of append-only raw logs."""

from __future__ import annotations

from datetime import datetime

from aerostrata.jobs.load_window import filter_loaded_before, loaded_at_or_after
from aerostrata.operators.constraints import first_violated_rule
from aerostrata.operators.dedup import latest_per_key
from aerostrata.sources.tables import Table, TableSpec


def compact_log(raw_log: Table, staging_spec: TableSpec, cutoff: datetime) -> None:
    """Delete rows loaded before ``cutoff`` that are superseded by another row with the same staging key.

    Each key retains its latest valid row, or its latest row if none is valid, so reloading staging gives the same
    result. Partitions after the cutoff are not rewritten.
    """
    days = raw_log.days(until=cutoff)
    validated = raw_log.read().withColumn(
        "is_valid", first_violated_rule(staging_spec.checks).isNull()
    )
    latest = latest_per_key(
        validated, staging_spec.key, ("is_valid", "loaded_ts", *raw_log.spec.columns)
    ).drop("is_valid")
    raw_log.overwrite(
        filter_loaded_before(latest, cutoff).unionByName(
            raw_log.read(days).filter(loaded_at_or_after(cutoff))
        ),
        days,
    )
