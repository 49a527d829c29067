"""Date-partitioned Parquet tables with declared schemas.

A row's day is derived from a column determined by its key, so rows never move between partitions and a change rewrites
only the affected days. A small table may use monthly partitions instead, which does not affect results.

Partitions are discovered from the file system rather than the catalog, so writes by other applications are visible.
Writes use Spark's dynamic partition overwrite: output is staged and swapped in after every task has succeeded, so a
failed job leaves the table unchanged. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from aerostrata.functions.times import (
    day_number_sql,
    datetime_to_date_key,
    date_keys_in_month,
    date_filter_sql,
)
from aerostrata.operators import merge, packed
from aerostrata.operators.constraints import Rules, enforce_rules, reporting_violations
from aerostrata.operators.joins import (
    should_split_by_keys,
    fits_broadcast,
    prepare_lookup,
    size_bound,
    source_bytes,
)
from aerostrata.operators.repeats import (
    should_prefilter,
    classify_incoming_days,
    sifted_join,
    find_unmatched_rows,
)
from aerostrata.scratch import COMPRESSION, discard, materialized
from aerostrata.session import writing_unsorted
from aerostrata.sources import files

BY_DAY, BY_MONTH = "part_day", "part_month"
# Each task writes one file per table partition it holds. Above this many partitions, rebalancing first is cheaper.
_REPARTITION_THRESHOLD = 12
# Rows are shuffled as compressed blocks when their source data exceeds this size.
BYTES_WORTH_PACKING = 32 << 20
# An increment whose keys exceed this size is assumed to change every day that it covers.
_BULK_KEY_BYTES = 128 << 10

Days = Collection[int]


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length in characters; ``default`` is SQL for an omitted column.

    ``stamp`` marks an audit timestamp, which records when the row was written and is ignored by change detection.
    """

    name: str
    type: str
    required: bool = False
    width: int | None = None
    default: str | None = None
    stamp: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. A table without a ``time_column`` has a single partition."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    checks: Rules = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The column names in table order."""
        return [column.name for column in self.fields]

    @property
    def values(self) -> list[str]:
        """The columns compared for change detection: all except key columns and audit timestamps."""
        return [
            column.name
            for column in self.fields
            if column.name not in self.key and not column.stamp
        ]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def day(self) -> str:
        """The SQL expression for a row's date key: ``yyyymmdd``, or 0 if it has no time value."""
        return day_number_sql(self.time_column) if self.time_column else "0"

    @property
    def rules(self) -> Rules:
        """All constraints that a stored row must satisfy. Key columns are always non-nullable."""
        rules = {}
        for column in self.fields:
            if column.required or column.name in self.key:
                rules[f"{column.name}_not_null"] = f"{column.name} IS NOT NULL"
            if column.width:
                rules[f"{column.name}_width"] = (
                    f"length({column.name}) <= {column.width}"
                )
        return {**rules, **self.checks}

    def on_days(self, days: Days) -> str:
        """Build a SQL predicate that matches rows on the given days."""
        return date_filter_sql(self.time_column or "NULL", days)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in table order, for reuse in another table definition."""
        return tuple(column for column in self.fields if column.name in names)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the schema. Defaults fill omitted columns, never explicit nulls."""
        input_cols = set(rows.columns)
        cast_exprs = []
        for column in self.fields:
            if column.name not in input_cols and column.default is None:
                raise ValueError(f"{self.name} needs the column {column.name}")
            value_expr = column.name if column.name in input_cols else column.default
            cast_exprs.append(f"CAST({value_expr} AS {column.type}) AS {column.name}")
        return rows.selectExpr(*cast_exprs)


def sql_text(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _filter_by_keys(existing_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join without shuffling most of a large table, even if the keys are too large to broadcast."""
    if not fits_broadcast(keys_df) and should_prefilter(existing_df):
        return sifted_join(existing_df, keys_df, how)
    return existing_df.join(prepare_lookup(keys_df), keys_df.columns, how)


class Table(ABC):
    """A table stored in a directory. A new table is partitioned by ``grain``; an existing one keeps its partitioning."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, name: str, location: str, grain: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = location
        self._grain = grain

    def create(self) -> None:
        """Create the table if it does not exist. Raise if its directory contains anything other than partitions."""
        if entries := files.list_dir(self.spark, self.location):
            self._grain = BY_DAY if entries[0].startswith(BY_DAY) else BY_MONTH
            self._partitions()
        self._require_no_torn_swap()
        files.ensure_dir(self.spark, self.location)

    def recreate(self) -> None:
        """Drop the table and its data, then recreate it from its spec."""
        self._drop()
        self.create()

    def days(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> list[int]:
        """Return the days covered by existing partitions, optionally within a time range. No rows are read."""
        first_day = datetime_to_date_key(since) if since else 0
        last_day = datetime_to_date_key(until) if until else math.inf
        return [
            day
            for day in self._days_in(self._partitions())
            if first_day <= day <= last_day
        ]

    def holds_any(self, days: Days | None = None) -> bool:
        """Return whether a partition exists for any of ``days``, or for any day at all if ``days`` is ``None``."""
        return bool(self._partitions(days))

    def days_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted distinct days in ``rows``."""
        return sorted(
            day for (day,) in rows.selectExpr(self.spec.day).distinct().collect()
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current rows, optionally only for ``days``. Files in other partitions are not listed."""
        partitions = self._partitions(days)
        rows = self._scan(partitions)
        reads_full_partitions = days is None or set(days).issuperset(
            self._days_in(partitions)
        )
        return rows if reads_full_partitions else rows.filter(self.spec.on_days(days))

    def matching(self, keys_df: DataFrame, days: Days | None = None) -> DataFrame:
        """Return the existing rows that match a row of ``keys_df`` on all of its columns."""
        return _filter_by_keys(self.read(days), keys_df, "left_semi")

    def append(
        self, rows: DataFrame, days: Days | None = None, *, clustered: bool = False
    ) -> None:
        """Append rows. ``days`` lists the days they cover, if known. The caller must ensure their keys are new.

        Set ``clustered`` to skip rebalancing when nearly all rows come directly from files that each span few days.
        """
        self._insert(
            self._placed(rows, self.spec.rules),
            days,
            overwrite=False,
            clustered=clustered,
        )

    def overwrite(
        self, rows: DataFrame, days: Days | None = None, *, clustered: bool = False
    ) -> None:
        """Overwrite the given days, or the whole table, with ``rows``, which may derive from the table itself.

        Rows for any other existing day are rejected, since they would overwrite data that the caller has not read.
        See :meth:`append` for ``clustered``.
        """
        target_partitions = self._partitions(days)
        old_files = {
            partition: files.find_data_file(self.spark, self._folder(partition))
            for partition in target_partitions
        }
        retained_days = set() if days is None else set(self.days()).difference(days)
        output_df = self._placed(
            rows,
            {
                **self.spec.rules,
                "within_given_days": f"NOT {self.spec.on_days(retained_days)}",
            },
        )
        if carryover_days := retained_days.intersection(
            self._days_in(target_partitions)
        ):
            output_df = output_df.unionByName(
                self._placed(self.read(carryover_days), {})
            )
        self._insert(output_df, days, overwrite=True, clustered=clustered)
        # Dynamic overwrite skips partitions that receive no rows, so drop those explicitly.
        for partition, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self._drop_partition(partition)

    def upsert(
        self,
        source: DataFrame,
        days: Days | None = None,
        *,
        on_update: Mapping[str, Column] | None = None,
        deduplicated: bool = False,
    ) -> None:
        """Insert rows with new keys and update rows with existing keys. A source with duplicate keys is rejected.

        ``days`` must cover the source. If omitted, the source is materialized first to determine its days. A source
        that is already ``deduplicated`` is written to empty days without a shuffle.
        """
        source = self.spec.conform(source)
        key_cols = self.spec.key
        time_col = self.spec.time_column
        if days is None and time_col:
            with materialized(source) as materialized_df:
                days = self.days_of(materialized_df)
                can_skip_merge = deduplicated and not self.holds_any(days)
                self.overwrite(
                    (
                        materialized_df
                        if can_skip_merge
                        else merge.upsert_stored(
                            self.read(days), materialized_df, key_cols, on_update
                        )
                    ),
                    days,
                )
        elif deduplicated and not self.holds_any(days):
            self.overwrite(source, days)
        elif should_prefilter(existing_df := self.read(days)):
            with materialized(source) as materialized_df:
                self.overwrite(
                    merge.upsert_stored(
                        existing_df,
                        materialized_df,
                        key_cols,
                        on_update,
                        time_col,
                        deduplicated,
                    ),
                    days,
                )
        else:
            self.overwrite(merge.upsert(existing_df, source, key_cols, on_update), days)

    def add_missing(self, rows: DataFrame) -> None:
        """Insert another table's rows whose keys are missing here. Rebalancing is skipped if their days are empty."""
        days = self.days_of(rows)
        if self.holds_any(days):
            self.upsert(
                sifted_join(rows, self.read(days).select(*self.spec.key), "left_anti"),
                deduplicated=True,
            )
        elif days:
            self.overwrite(rows, days, clustered=True)

    def reload(self, source: DataFrame, days: Days) -> None:
        """:meth:`upsert` a source that is unique by key and contains nearly all existing keys in ``days``.

        For large tables, only the keys are shuffled to find the few existing rows to retain. The source is read twice.
        """
        existing_df = self.read(days)
        key_cols = list(self.spec.key)
        if should_prefilter(existing_df):
            source = self.spec.conform(source)
            with materialized(
                existing_df.select(*key_cols).join(source, key_cols, "left_anti")
            ) as retained_keys_df:
                self.overwrite(
                    source.unionByName(self.matching(retained_keys_df, days)), days
                )
        else:
            self.upsert(source, days, deduplicated=True)

    def reconcile(
        self,
        current_df: DataFrame,
        desired_df: DataFrame,
        *,
        on_update: Mapping[str, Column] | None = None,
        deletable: Column | None = None,
    ) -> None:
        """Apply the differences between ``current_df`` and ``desired_df``, rewriting only the days that change.

        ``desired_df`` must be unique by key, and ``current_df`` must include every existing row with one of its keys.
        Rows that differ only in audit timestamps are left unchanged. Current rows missing from ``desired_df`` are
        deleted if they satisfy ``deletable``.
        """
        spec = self.spec
        diff_df = merge.compute_changes(
            current_df,
            spec.conform(desired_df),
            spec.key,
            spec.values,
            on_update,
            deletable,
        )
        with materialized(diff_df) as changes_df:
            if days := self.days_of(changes_df):
                unchanged_df = _filter_by_keys(
                    self.read(days), changes_df.select(*spec.key), "left_anti"
                )
                self.overwrite(
                    unchanged_df.unionByName(
                        changes_df.filter("NOT _deleted").drop("_deleted")
                    ),
                    days,
                )

    def rework(
        self,
        keys_df: DataFrame,
        desired_df: DataFrame,
        days: Days,
        *,
        on_update: Mapping[str, Column] | None = None,
        deletable: Column | None = None,
        clustered: bool = False,
    ) -> None:
        """:meth:`reconcile` the rows for the given keys, all in ``days``. ``on_update`` may only set audit timestamps.

        A large key set is merged in a single pass instead, since finding the changed days would shuffle it twice.
        See :meth:`append` for ``clustered``.
        """
        is_bulk = size_bound(keys_df) > _BULK_KEY_BYTES and not should_split_by_keys(
            keys_df, self.read(days)
        )
        if not self.holds_any(days):
            self.overwrite(desired_df, days, clustered=clustered)
        elif is_bulk and deletable is None:
            audit_exprs = {
                column.name: col(column.name)
                for column in self.spec.fields
                if column.stamp
            } | dict(on_update or {})
            is_changed = merge.differs(self.spec.values)
            update_exprs = {
                name: when(is_changed, expr).otherwise(col("old")[name])
                for name, expr in audit_exprs.items()
            }
            if self.spec.time_column and (
                should_prefilter(keys_df) or should_prefilter(self.read(days))
            ):
                self._merge_differing(desired_df, days, update_exprs)
            else:
                self.upsert(desired_df, days, on_update=update_exprs)
        else:
            self.reconcile(
                self.matching(keys_df, days),
                desired_df,
                on_update=on_update,
                deletable=deletable,
            )

    def delete(self, rows: DataFrame) -> None:
        """Delete the given existing rows from a keyed table. Only the affected days are rewritten."""
        self.reconcile(rows, self.read(()), deletable=lit(True))

    def replace_where(
        self, condition: Column, rows: DataFrame, days: Days | None = None
    ) -> None:
        """Delete the rows matching ``condition`` and insert ``rows`` in a single write."""
        retained_df = self.read(days).filter(~condition.eqNullSafe(True))
        self.overwrite(retained_df.unionByName(self.spec.conform(rows)), days)

    def delete_where(self, condition: Column, days: Days | None = None) -> None:
        """Delete the rows matching ``condition``, optionally only within ``days``."""
        if affected_days := self.days_of(self.read(days).filter(condition)):
            self.replace_where(condition, self.read(()), affected_days)

    def _merge_differing(
        self, desired_df: DataFrame, days: Days, on_update: Mapping[str, Column]
    ) -> None:
        """Upsert rows that are unique by key, excluding unchanged rows from the merge shuffle."""
        spec, existing_df = self.spec, self.read(days)
        with materialized(spec.conform(desired_df)) as materialized_df:
            _, mostly_new_days, _ = classify_incoming_days(
                materialized_df, existing_df, spec.time_column
            )
            is_mostly_new_day = F.expr(spec.on_days(mostly_new_days))
            dfs_to_compare = materialized_df.filter(
                ~is_mostly_new_day
            ), existing_df.filter(~is_mostly_new_day)
            with materialized(
                find_unmatched_rows(
                    *dfs_to_compare, [*spec.key, *spec.values], spec.time_column
                )
            ) as changes_df:
                source = materialized_df.filter(is_mostly_new_day).unionByName(
                    changes_df
                )
                merged_df = merge.upsert_stored(
                    existing_df,
                    source,
                    spec.key,
                    on_update,
                    spec.time_column,
                    deduplicated=True,
                )
                self.overwrite(merged_df, days)

    def _folder(self, partition: int) -> str:
        return f"{self.location}/{self._grain}={partition}"

    def _partitions_of(self, days: Days) -> set[int]:
        return set(days) if self._grain == BY_DAY else {day // 100 for day in days}

    def _days_in(self, partitions: list[int]) -> list[int]:
        return (
            partitions
            if self._grain == BY_DAY
            else [day for month in partitions for day in date_keys_in_month(month)]
        )

    def _partitions(self, days: Days | None = None) -> list[int]:
        entries = [
            name.partition("=") for name in files.list_dir(self.spark, self.location)
        ]
        if any(column != self._grain for column, _, _ in entries):
            raise ValueError(
                f"{self.location} holds files that are not part of the table {self.spec.name}"
            )
        existing_partitions = {int(value) for _, _, value in entries}
        return sorted(
            existing_partitions
            if days is None
            else existing_partitions & self._partitions_of(days)
        )

    def _scan(self, partitions: list[int]) -> DataFrame:
        if not partitions:
            return self.spark.sql(self._no_rows())
        return self.spark.read.schema(self.spec.ddl).parquet(
            *[files.escape_glob(self._folder(p)) for p in partitions]
        )

    def _no_rows(self) -> str:
        return f"SELECT {', '.join(f'CAST(NULL AS {f.type}) AS {f.name}' for f in self.spec.fields)} WHERE false"

    def _require_no_torn_swap(self) -> None:
        """Raise if Spark was interrupted between deleting a partition and renaming its staged replacement."""
        for staged_path in files.glob_paths(
            self.spark, self.location, ".spark-staging-*/part_*=*"
        ):
            staging_dir, _, partition = staged_path.rpartition("/")
            is_complete = files.exists(self.spark, f"{staging_dir}/_SUCCESS")
            if is_complete and not files.exists(
                self.spark, f"{self.location}/{partition}"
            ):
                raise RuntimeError(
                    f"a write was interrupted: move {staged_path} into {self.location} and run again"
                )

    def _placed(self, rows: DataFrame, rules: Rules) -> DataFrame:
        partition_expr = (
            self.spec.day
            if self._grain == BY_DAY
            else f"CAST({self.spec.day} DIV 100 AS INT)"
        )
        return self.spec.conform(rows).withColumn(
            self._grain, enforce_rules(F.expr(partition_expr), rules)
        )

    def _insert(
        self, rows: DataFrame, days: Days | None, overwrite: bool, clustered: bool
    ) -> None:
        spans_many_partitions = (
            self._grain == BY_DAY
            if days is None
            else len(self._partitions_of(days)) > _REPARTITION_THRESHOLD
        )
        if spans_many_partitions and not clustered:
            should_pack = source_bytes(rows) > BYTES_WORTH_PACKING
            rows = (
                packed.rebalance(rows, self._grain)
                if should_pack
                else rows.hint("rebalance", self._grain)
            )
        with writing_unsorted(
            rows.sparkSession, _REPARTITION_THRESHOLD
        ), reporting_violations(self.spec.name):
            self._write(rows, overwrite)

    @abstractmethod
    def _write(self, rows: DataFrame, overwrite: bool) -> None: ...

    @abstractmethod
    def _drop_partition(self, partition: int) -> None: ...

    @abstractmethod
    def _drop(self) -> None: ...


class ManagedTable(Table):
    """A managed table in Spark's catalog. It can be queried with SQL, and Spark owns its files."""

    def create(self) -> None:
        """Create the table and register it in the catalog, along with any existing partitions."""
        is_registered = self.spark.catalog.tableExists(self.name)
        if is_registered:
            self._require_own_location()
            self._grain = self.spark.table(self.name).columns[-1]
        super().create()
        if not is_registered:
            self._register(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.ddl}, {self._grain} INT) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}') "
                f"PARTITIONED BY ({self._grain})"
            )
        self._registered: set[int] = set()
        self._register_partitions()

    def _register(self, create_table_sql: str) -> None:
        """Register the table, setting its location in a separate statement so that it remains managed."""
        self.spark.sql(create_table_sql)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_text(self.location)}"
        )

    def _require_own_location(self) -> None:
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        if self.location not in (
            files.qualify_path(self.spark, decode(details["Location"]))
            for decode in (str, unquote)
        ):
            raise ValueError(
                f"the table {self.name} belongs to {details['Location']}, not to {self.location}"
            )

    def _register_partitions(self) -> None:
        """Update the catalog with partitions added by other applications."""
        if not self._registered.issuperset(existing_partitions := self._partitions()):
            self.spark.catalog.recoverPartitions(self.name)
            self._registered = set(existing_partitions)

    def _write(self, rows: DataFrame, overwrite: bool) -> None:
        self._register_partitions()
        rows.write.insertInto(self.name, overwrite=overwrite)
        self._registered = set(self._partitions())
        # A micro-batch writes through its own session, which leaves this session's cached file listing stale.
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)

    def _drop_partition(self, partition: int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP PARTITION ({self._grain} = {partition})"
        )
        self._registered.discard(partition)

    def _drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


class SharedTable(ManagedTable):
    """A table shared with other writers. It is external, so dropping the database does not delete its data."""

    def _register(self, create_table_sql: str) -> None:
        self.spark.sql(f"{create_table_sql} LOCATION {sql_text(self.location)}")

    def _drop_partition(self, partition: int) -> None:
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({self._grain} = {partition}) {self._no_rows()}"
        )

    def _drop(self) -> None:
        raise ValueError(f"{self.name} is shared and cannot be dropped")


class ScratchTable(Table):
    """A table in this run's scratch space. It lasts only as long as the application, so it is not in the metastore."""

    def _write(self, rows: DataFrame, overwrite: bool) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            self._grain
        )
        writer.parquet(
            self.location,
            mode="overwrite" if overwrite else "append",
            compression=COMPRESSION,
        )

    def _drop_partition(self, partition: int) -> None:
        discard(self.spark, self._folder(partition))

    def _drop(self) -> None:
        discard(self.spark, self.location)
