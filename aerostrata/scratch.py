"""Working folders under ``spark.checkpoint.dir``, where intermediate results outlive a lost executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from aerostrata.sources.files import get_fs_and_path

# Tables and intermediate results are rewritten often, so file size matters more than compression time.
COMPRESSION = "zstd"

_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_DIRS: set[str] = set()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerostrata-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{_get_scratch_root(spark).rstrip('/')}/aerostrata-{purpose}-{uuid.uuid4().hex}"
    file_system, path = get_fs_and_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _SCRATCH_DIRS.add(scratch_dir := file_system.makeQualified(path).toString())
    return scratch_dir


def is_scratch_path(path: str) -> bool:
    """Return whether a fully qualified path is within a directory that :func:`create_scratch_dir` made in this run."""
    parts = path.split("/")
    return ".." not in parts and any(
        "/".join(parts[:depth]) in _SCRATCH_DIRS for depth in range(1, len(parts) + 1)
    )


def discard(spark: SparkSession, scratch_dir: str) -> None:
    """Delete a scratch directory or subdirectory from this run. Raise ``ValueError`` for any other path."""
    if not is_scratch_path(scratch_dir):
        raise ValueError(f"{scratch_dir} is not scratch space of this run")
    _SCRATCH_DIRS.discard(scratch_dir)
    file_system, path = get_fs_and_path(spark, scratch_dir)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate lineage, then release ``replacing`` if given.

    Parquet is used rather than ``checkpoint()`` so that downstream steps can prune columns and Spark has
    accurate size statistics when choosing a join strategy.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "rows")
    try:
        rows.write.mode("append").parquet(scratch_dir, compression=COMPRESSION)
    except Exception:
        discard(spark, scratch_dir)
        raise
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _MATERIALIZED_DIRS[materialized_df] = scratch_dir
    if replacing is not None:
        release(replacing)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _MATERIALIZED_DIRS.pop(df, None):
            discard(df.sparkSession, scratch_dir)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize` and release it on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)
