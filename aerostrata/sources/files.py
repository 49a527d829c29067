"""File system helpers missing from Spark's Python API. They work on any Hadoop-compatible store."""

from __future__ import annotations

import re
from functools import cache

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession


@cache
def _get_jvm_member(jvm: JVMView, name: str) -> JavaObject:
    """Look up a JVM class or static method. Cached because each lookup costs several Py4J round trips."""
    parent, _, member = name.rpartition(".")
    return getattr(getattr(jvm, parent), member)


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _get_jvm_member(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute path, including its scheme."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = get_fs_and_path(spark, location)
    return file_system.exists(path)


def ensure_dir(spark: SparkSession, location: str) -> None:
    """Create the directory if it does not exist."""
    file_system, path = get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, path = get_fs_and_path(spark, source)
    if not file_system.rename(path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def escape_glob(location: str) -> str:
    """Escape the glob characters in a location."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob pattern."""
    file_system, path = get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
    file_system, path = get_fs_and_path(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one data file in a directory, or ``None`` if there is none."""
    return next((f"{directory}/{name}" for name in list_dir(spark, directory)), None)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the names in a directory, excluding those Spark treats as hidden. Return ``[]`` if it does not exist."""
    file_system, path = get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    paths = _get_jvm_member(spark._jvm, "org.apache.hadoop.fs.FileUtil.stat2Paths")(
        file_system.listStatus(path)
    )
    # Fetch all paths from the JVM as one string, "{first,second}", to avoid three Py4J calls per path.
    listing = (
        ","
        + _get_jvm_member(spark._jvm, "org.apache.commons.lang3.ArrayUtils.toString")(
            paths
        )[1:-1]
    )
    names = (
        listing.split(f",{paths[0].getParent().toString().rstrip('/')}/")
        if listing != ","
        else []
    )
    return [name for name in names if name and not name.startswith(("_", "."))]
