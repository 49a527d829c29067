"""Running this package's Python code on executors, a bounded slice of rows at a time."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from aerostrata.scratch import create_scratch_dir
from aerostrata.sources.files import get_fs_and_path

SLICE_BYTES = 2 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library to the executors, once per application, so that it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(__file__).resolve().parents[1]
        if package.is_dir():
            content = io.BytesIO()
            with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
                for module in package.rglob("*.py"):
                    archive.write(module, module.relative_to(package.parent))
            location = f"{create_scratch_dir(spark, 'code')}/{package.name}-{uuid.uuid4().hex}.zip"
            file_system, path = get_fs_and_path(spark, location)
            stream = file_system.create(path)
            stream.write(content.getvalue())
            stream.close()
            spark.sparkContext.addPyFile(location)
        _shipped_contexts.add(spark.sparkContext)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to ``limit`` at most. A larger row is a run of its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of about ``SLICE_BYTES`` of text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def release_unused_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would hold it through later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    function: Callable[..., Sequence | pa.Array], returns: str
) -> Callable[..., Column]:
    """Make a column function of one that maps lists of values, the first of them texts, to a list of results.

    Only a slice of an Arrow batch becomes Python objects at a time, so memory follows the longest text and not
    the batch size. The texts must not be null.
    """
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def on_batch(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow_type)]
        for rows in text_slices(columns[0]):
            parts.append(
                pa.array(
                    function(*(column[rows].to_pylist() for column in columns)),
                    arrow_type,
                )
            )
        release_unused_memory()
        return pa.concat_arrays(parts)

    on_batch.__name__ = function.__name__
    return arrow_udf(on_batch, spark_type)
