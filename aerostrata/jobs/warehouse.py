"""Warehouse table management, and the watermarks (load markers) that incremental jobs resume from."""

from __future__ import annotations

import hashlib
import threading
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aerostrata.functions.times import MICROSECOND, timestamp_literal
from aerostrata.schema import CONTRIBUTORS, FACT_DEPARTURE
from aerostrata.scratch import is_scratch_path, create_scratch_dir
from aerostrata.sources import files
from aerostrata.sources.inputs import warehouse_input_bytes
from aerostrata.sources.tables import (
    BY_DAY,
    BY_MONTH,
    Field,
    ManagedTable,
    ScratchTable,
    SharedTable,
    Table,
    TableSpec,
    sql_text,
)

# These layers hold a small fraction of the rows, too few to justify daily partitions.
_MONTHLY_LAYERS = ("control", "quarantine")
# Below this input size, the small-file overhead of daily partitions exceeds the cost of rewriting a monthly partition.
DAILY_PARTITION_THRESHOLD_BYTES = 1 << 30
_SHARED_LOCATIONS = TableSpec(
    "control",
    "shared_locations",
    (Field("name", "string"), Field("location", "string")),
)


class Warehouse:
    """A set of tables under one root location, registered in one catalog database and created on first use.

    All state is persisted in the tables, so a new instance for the same location resumes where the last one stopped.

    ``mart_location`` and ``register_location`` are external directories for the two tables shared between contributors.
    They are persisted, so they only need to be passed the first time. ``by_day`` partitions new large tables by day
    rather than by month. A warehouse in scratch space has no database unless one is specified.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        *,
        mart_location: str | None = None,
        register_location: str | None = None,
        by_day: bool = True,
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.by_day = by_day
        self.database = database
        self._tables: dict[str, Table] = {}
        self._shared: dict[str, str] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._markers_by_file: dict[str, datetime | None] = {}
        if database or not is_scratch_path(self.location):
            self._create_database()
        if self._has_rows(_SHARED_LOCATIONS):
            self._shared.update(self.read(_SHARED_LOCATIONS).collect())
        for spec, shared_location in (
            (FACT_DEPARTURE, mart_location),
            (CONTRIBUTORS, register_location),
        ):
            if shared_location:
                self._share(spec, files.qualify_path(spark, shared_location))

    @classmethod
    def temporary(
        cls, spark: SparkSession, input_dir: str, **shared_locations: str
    ) -> Warehouse:
        """Create an empty, application-scoped warehouse, partitioned to suit the size of the tables in ``input_dir``."""
        by_day = (
            warehouse_input_bytes(spark, input_dir) >= DAILY_PARTITION_THRESHOLD_BYTES
        )
        return cls(
            spark,
            create_scratch_dir(spark, "warehouse"),
            by_day=by_day,
            **shared_locations,
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, creating it if it does not exist."""
        with self._lock(f"create {spec.name}"):
            if spec.name not in self._tables:
                table_cls = SharedTable if spec.name in self._shared else ManagedTable
                location = (
                    self._shared[spec.name]
                    if table_cls is SharedTable
                    else self._home(spec)
                )
                grain = (
                    BY_DAY
                    if self.by_day
                    and spec.time_column
                    and spec.layer not in _MONTHLY_LAYERS
                    else BY_MONTH
                )
                if self.database:
                    table = table_cls(
                        self.spark,
                        spec,
                        f"{self.database}.{spec.name}",
                        location,
                        grain,
                    )
                else:
                    table = ScratchTable(self.spark, spec, location, location, grain)
                table.create()
                self._tables[spec.name] = table
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""
        return self.table(spec).read()

    def marker(self, target: TableSpec) -> datetime | None:
        """Return the watermark for ``target``: the latest source load time its job has processed, if it has run.

        Every write produces a new file name, so watermarks can safely be cached by file path.
        """
        file_path = self._marker_file(target)
        if file_path and file_path not in self._markers_by_file:
            self._markers_by_file[file_path] = (
                self.read(_marker_spec(target)).collect()[0].marker
            )
        return self._markers_by_file.get(file_path)

    def begin(
        self, target: TableSpec, now: datetime, reader: TableSpec
    ) -> datetime | None:
        """Return the watermark of a job that is about to write rows to ``target`` with the timestamp ``now``.

        The downstream job that loads ``reader`` selects rows by that timestamp. If its watermark has already reached
        ``now``, as after a retry with the same timestamp, it is rewound so that no rows are skipped.
        """
        self.rewind_marker(reader, now - MICROSECOND)
        return self.marker(target)

    def advance_marker(self, target: TableSpec, watermark: datetime) -> None:
        """Commit the watermark of a completed run. Jobs call this last, so an interrupted run is simply reprocessed."""
        if watermark != self.marker(target):
            self._store_marker(target, watermark)

    def rewind_marker(
        self, target: TableSpec, watermark: datetime | None = None
    ) -> None:
        """Make the next load of ``target`` start no later than ``watermark``, or from the beginning if it is None."""
        # Both detail jobs may rewind the mart's watermark concurrently.
        with self._lock(f"rewind {target.name}"):
            current = self.marker(target)
            if current and (watermark is None or watermark < current):
                self._store_marker(target, watermark)

    def _create_database(self) -> None:
        explicit_name = self.database
        db_location = f"{self.location}/catalog"
        self.database = (
            explicit_name
            or f"aerostrata_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_text(db_location)}"
        )
        if explicit_name:
            registered_location = unquote(
                dict(self.spark.sql(f"DESCRIBE DATABASE {explicit_name}").collect())[
                    "Location"
                ]
            )
            if registered_location != db_location:
                raise ValueError(
                    f"the database {explicit_name} belongs to {registered_location}, not to {self.location}"
                )

    def _share(self, spec: TableSpec, location: str) -> None:
        """Register a shared table's location. Reject moves, which would leave the watermarks ahead of the data."""
        current_location = self._shared.get(spec.name) or (
            self._home(spec) if self._has_rows(spec) else location
        )
        if current_location != location:
            raise ValueError(
                f"this warehouse keeps {spec.name} in {current_location}, not in {location}"
            )
        if not self.database and not is_scratch_path(location):
            self._create_database()
        if spec.name not in self._shared:
            location_df = self.spark.range(1, numPartitions=1).select(
                lit(spec.name), lit(location)
            )
            self.table(_SHARED_LOCATIONS).append(
                location_df.toDF(*_SHARED_LOCATIONS.columns)
            )
            self._shared[spec.name] = location

    def _home(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.layer}/{spec.name}"

    def _has_rows(self, spec: TableSpec) -> bool:
        return bool(files.list_dir(self.spark, self._home(spec)))

    def _lock(self, name: str) -> threading.Lock:
        return self._locks.setdefault(name, threading.Lock())

    def _marker_file(self, target: TableSpec) -> str | None:
        return files.find_data_file(
            self.spark, f"{self.table(_marker_spec(target)).location}/{BY_MONTH}=0"
        )

    def _store_marker(self, target: TableSpec, watermark: datetime | None) -> None:
        watermark_df = self.spark.range(1, numPartitions=1).select(
            timestamp_literal(watermark).alias("marker")
        )
        self.table(_marker_spec(target)).overwrite(watermark_df)
        self._markers_by_file[self._marker_file(target)] = watermark


def _marker_spec(target: TableSpec) -> TableSpec:
    return TableSpec(
        "control", f"marker_{target.name}", (Field("marker", "timestamp_ntz"),)
    )
