"""Shuffle large datasets as compressed Parquet blocks.

Spark's row-based shuffle takes about five times as much space as the same rows in Parquet. Here each task serializes
the rows of each cell (a logical shuffle partition) into a Parquet block, Spark shuffles the blocks, and the receiving
task deserializes them one chunk at a time. Every column is serialized, so callers should prune columns first.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from aerostrata.functions.times import DAY, time_bucket
from aerostrata.scratch import COMPRESSION

CELL = "_cell"
# A task holds a cell's entire lookup side and one chunk of its probe side in memory.
_CELL_ROWS = 1 << 18
_CHUNK_BYTES = 16 << 20
_BLOCK_SCHEMA = f"{CELL} bigint, _block binary"

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_chunks(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.concat_tables(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if any(map(len, buffer)):
        yield pa.concat_tables(buffer).combine_chunks()


def _serialize_by_cell(
    rows: pa.Table, cell_ids: np.ndarray, **encoding: object
) -> Iterator[pa.RecordBatch]:
    options = {
        "compression": COMPRESSION,
        "write_statistics": False,
        "store_schema": False,
        **encoding,
    }
    order = np.argsort(cell_ids, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(cell_ids[order])) + 1):
        block = pa.BufferOutputStream()
        pq.write_table(rows.take(indices), block, **options)
        yield pa.record_batch(
            {CELL: cell_ids[indices[:1]], "_block": [block.getvalue().to_pybytes()]}
        )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(map(pa.table, batches)):
        yield from _serialize_by_cell(chunk.drop_columns(CELL), chunk[CELL].to_numpy())


def _unpack(block: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(use_threads=False)


def _pack_rows(rows: DataFrame) -> DataFrame:
    return rows.mapInArrow(_pack, _BLOCK_SCHEMA)


def _nullable_schema(rows: DataFrame) -> StructType:
    return rows.drop(CELL).schema.toNullable()


def rebalance(rows: DataFrame, column: str) -> DataFrame:
    """Apply the ``rebalance`` hint using a packed shuffle on a low-cardinality, non-null integer column."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(
            _unpack(block) for batch in batches for block in batch["_block"]
        ):
            yield from chunk.to_batches()

    blocks = _pack_rows(rows.withColumn(CELL, col(column).cast("bigint")))
    return blocks.hint("rebalance", CELL).mapInArrow(unpack, _nullable_schema(rows))


def find_duplicate_hashes(hashes: DataFrame, cell_width: int) -> DataFrame:
    """Return the duplicates in a column of uniformly distributed integers. Each cell spans ``cell_width`` values."""

    def pack_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(map(pa.table, batches)):
            values, counts = np.unique(chunk[0].to_numpy(), return_counts=True)
            # Two copies are enough to detect a duplicate, and the cap keeps a hot value from skewing its cell.
            values = np.repeat(values, np.minimum(counts, 2))
            ordered = pa.table([values], chunk.column_names)
            yield from _serialize_by_cell(
                ordered,
                values // cell_width,
                use_dictionary=False,
                column_encoding="DELTA_BINARY_PACKED",
            )

    def find_duplicates(blocks: pa.Table) -> pa.Table:
        cell_hashes = pa.concat_tables(map(_unpack, blocks["_block"]))
        values, counts = np.unique(cell_hashes[0].to_numpy(), return_counts=True)
        return pa.table([values[counts > 1]], cell_hashes.column_names)

    return (
        hashes.mapInArrow(pack_hashes, _BLOCK_SCHEMA)
        .groupBy(CELL)
        .applyInArrow(find_duplicates, _nullable_schema(hashes))
    )


def choose_lane_count(*time_dfs: DataFrame) -> int:
    """Return the number of cells per day, sized for the day with the most rows, given each side's time column."""
    combined = reduce(DataFrame.union, time_dfs).toDF("_time")
    (max_daily_rows,) = (
        combined.groupBy(time_bucket("_time", DAY)).count().agg(F.max("count")).first()
    )
    return math.ceil((max_daily_rows or 1) / _CELL_ROWS)


def cell_id(day: Column, key: Sequence[str], num_lanes: int) -> Column:
    """Compute the cell ID from a day number and a key. Equal keys share a cell only if their types match."""
    return coalesce(day, lit(-1)) * num_lanes + pmod(xxhash64(*key), lit(num_lanes))


def _lookup_by_cell(
    rows: DataFrame,
    lookup: DataFrame,
    join_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: StructType,
) -> DataFrame:
    """Call ``join_fn`` with each chunk of ``rows`` and all ``lookup`` rows in the same :data:`CELL`."""
    lookup_schema = to_arrow_schema(_nullable_schema(lookup))

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            entry
            for batch in batches
            for entry in zip(batch[CELL], batch["_asks"], batch["_block"])
        )
        for _, cell_blocks in groupby(blocks, itemgetter(0)):
            lookup_table = lookup_schema.empty_table()
            for is_probe, side_blocks in groupby(cell_blocks, itemgetter(1)):
                tables = (_unpack(block) for _, _, block in side_blocks)
                if is_probe.as_py():
                    for chunk in _iter_chunks(tables):
                        yield from join_fn(chunk, lookup_table).to_batches()
                else:
                    lookup_table = pa.concat_tables(tables)

    combined = (
        _pack_rows(lookup)
        .withColumn("_asks", lit(False))
        .union(_pack_rows(rows).withColumn("_asks", lit(True)))
    )
    return (
        combined.repartition(CELL)
        .sortWithinPartitions(CELL, "_asks")
        .mapInArrow(join_partition, output_schema)
    )


def _latest(
    points: pa.Table, readings: pa.Table, key: str, time: str, name: str
) -> pa.Table:
    keys = pc.unique(readings[0])
    starts = np.unique(readings[1].to_numpy())

    def encode_positions(
        key_values: pa.ChunkedArray, times: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's key offset and position in a flattened (key, time) index."""
        offsets = pc.index_in(key_values, keys).fill_null(-1).to_numpy().astype(
            np.int64
        ) * (len(starts) + 1)
        return offsets, offsets + np.searchsorted(starts, times.to_numpy(), "right")

    _, positions = encode_positions(readings[0], readings[1])
    order = np.argsort(positions)
    lower, upper = (
        np.searchsorted(positions[order], bound, "right")
        for bound in encode_positions(points[key], points[time])
    )
    missing = (upper == lower) | points[time].is_null().to_numpy()
    matches = (
        readings.remove_column(0).take(order).take(pa.array(upper - 1, mask=missing))
    )
    columns = [column.combine_chunks() for column in matches.columns]
    return points.append_column(
        name,
        pa.StructArray.from_arrays(
            columns, matches.column_names, mask=pa.array(missing)
        ),
    )


def with_latest_reading(
    points: DataFrame, readings: DataFrame, key: str, time: str, name: str
) -> DataFrame:
    """Add a struct ``name`` with the latest reading for each point's :data:`CELL` and ``key``, as of its ``time``.

    The first two columns of ``readings`` must be the key and start time, both non-null. The struct excludes the key.
    """
    output_schema = StructType(
        [*_nullable_schema(points), StructField(name, _nullable_schema(readings)[1:])]
    )
    return _lookup_by_cell(
        points, readings, partial(_latest, key=key, time=time, name=name), output_schema
    )


def _arrow_anti_join(rows: pa.Table, others: pa.Table) -> pa.Table:
    indexed = rows.select(others.column_names).append_column(
        "_row", pa.array(np.arange(len(rows)))
    )
    combined = pa.concat_tables([indexed, others], promote_options="default")
    # Unlike a join, group_by treats nulls as equal.
    grouped = combined.group_by(others.column_names, use_threads=False)
    groups = grouped.aggregate(
        [("_row", "list"), ("_row", "count", pc.CountOptions("only_null"))]
    )
    unmatched_indices = pc.list_flatten(
        groups["_row_list"].filter(pc.equal(groups["_row_count"], 0))
    )
    return rows.take(np.sort(unmatched_indices.to_numpy()))


def packed_anti_join(
    rows: DataFrame,
    others: DataFrame,
    columns: Sequence[str],
    time: str,
    num_lanes: int,
) -> DataFrame:
    """Anti-join ``rows`` against ``others`` on ``columns`` and the day of ``time``, using null-safe equality.

    Column types must match on both sides. Use :func:`choose_lane_count` to compute ``num_lanes``.
    """
    cell = cell_id(time_bucket(time, DAY), columns, num_lanes).alias(CELL)
    return _lookup_by_cell(
        rows.select("*", cell),
        others.select(*columns, cell),
        _arrow_anti_join,
        _nullable_schema(rows),
    )
