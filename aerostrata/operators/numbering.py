"""Consecutive ID generation without a global sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from aerostrata.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 1 << 16


def with_dense_ids(rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Assign consecutive IDs starting at 1 to rows that are unique by ``key``.

    Keys are hashed into buckets that are numbered in parallel, each offset by the total size of the preceding
    buckets. Only the bucket sizes are collected to the driver. IDs are deterministic for a given set of keys, so
    task retries produce the same IDs. ``rows`` is evaluated twice.
    """
    num_buckets = min(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), _MAX_BUCKETS
    )
    bucketed = rows.withColumn(
        "_bucket", pmod(xxhash64(*key), lit(num_buckets)).cast("int")
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    if not bucket_sizes:
        return rows.filter(lit(False)).withColumn(name, lit(None).cast("bigint"))
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets - 1)), initial=0
    )
    offset = expr(f"array({', '.join(f'{start}L' for start in offsets)})[_bucket]")
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(xxhash64(*key), *key)
    )
    # Repartition first to keep the incompressible hash used as the sort key out of the shuffle.
    return (
        bucketed.repartition("_bucket")
        .withColumn(name, offset + row_number)
        .drop("_bucket")
    )


def with_row_numbers(rows: DataFrame, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1 to a materialised DataFrame, without shuffling its rows.

    Each file is offset by the total row count of the preceding files, and only the per-file counts are collected to
    the driver. A row's index within its file is stable, so task retries produce the same numbers.
    """
    indexed = rows.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    row_counts = dict(sorted(indexed.groupBy("_file").count().collect()))
    if not row_counts:
        return rows.withColumn(name, lit(None).cast("bigint"))
    offsets = pa.table(
        {
            "_file": list(row_counts),
            "_first": list(accumulate(row_counts.values(), initial=1))[:-1],
        }
    )
    with_offsets = indexed.join(
        broadcast(rows.sparkSession.createDataFrame(offsets)), "_file"
    )
    return with_offsets.selectExpr(*rows.columns, f"_first + _row AS {name}")
