"""Keeping the rows whose key occurs only once out of a shuffle.

Only a short hash of each key is shuffled. The hashes that repeat are marked in a bitmap of bounded size, with which
every task sifts its own rows. A bit that is set by chance only lets another row into the shuffle, so the result is
exact however full the bitmap gets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from aerostrata.functions.times import date_key, date_filter_sql
from aerostrata.operators import joins, packed

# Up to this size, shuffling whole rows costs less than the passes that sift them.
WORTH_SIFTING_BYTES = 32 << 20
_HASH_BITS = 40
_BLOCK_WORDS = 16
_BLOCK_BITS = 64 * _BLOCK_WORDS
_STORED_BYTES_PER_BIT = 2
_STORED_BYTES_PER_CELL = 8 << 20
_MAX_CELLS = 1 << 14
# The broadcast limit counts bytes of Parquet, which take several times as many in memory.
_MEMORY_PER_STORED_BYTE = 4
# A side that is this many times smaller marks all its keys, which spares the other the shuffle of its hashes.
_IMBALANCE_RATIO = 4


@dataclass(frozen=True)
class Increment:
    """Tells the new rows, by the SQL condition ``is_new``, from old ones that need no settling among themselves.

    The key determines the day of ``time``. ``unique`` says that no key repeats among the new rows either.
    """

    is_new: str
    time: str
    unique: bool = False


def _bitmap_block_count(*stored: DataFrame) -> int:
    """The size of the bitmap, or 0 if the rows are too few or nothing may be broadcast."""
    size = sum(map(joins.size_bound, stored))
    most = 8 * _MEMORY_PER_STORED_BYTE * joins.BROADCAST_LIMIT_BYTES // _BLOCK_BITS
    return (
        min(size // _STORED_BYTES_PER_BIT // _BLOCK_BITS + 1, most)
        if size > WORTH_SIFTING_BYTES
        else 0
    )


def should_prefilter(stored: DataFrame) -> bool:
    """Whether there are enough rows to pay for passes that keep most of them out of a shuffle."""
    return _bitmap_block_count(stored) > 0


def matches_large_fraction(stored: DataFrame, condition: Column) -> bool:
    """Whether a condition holds for so large a share of many rows that a copy of that share would not pay."""
    if not should_prefilter(stored):
        return False
    chosen, total = stored.agg(count_if(condition), count("*")).first()
    return chosen * _IMBALANCE_RATIO > total


def _with_key_hash(rows: DataFrame, key: Sequence[str | Column]) -> DataFrame:
    return rows.withColumn("_hash", shiftrightunsigned(xxhash64(*key), 64 - _HASH_BITS))


def _split_by_bitmap(
    hashed: DataFrame, marks: DataFrame, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``_hash`` may be among those of ``marks``, and the others."""
    block = f"_hash DIV {_BLOCK_BITS} % {blocks}"
    bit = f"int(_hash % {_BLOCK_BITS})"
    words = [
        f"bit_or(IF(_bit DIV 64 = {word}, shiftleft(1L, _bit % 64), 0L))"
        for word in range(_BLOCK_WORDS)
    ]
    bitmap = (
        # With keys that cannot be null, both joins below get the same plan for the bitmap and share it.
        marks.selectExpr(f"coalesce({block}, 0) AS _block", f"{bit} AS _bit")
        .repartition("_block")
        .groupBy("_block")
        .agg(expr(f"array({', '.join(words)}) AS _words"))
    )
    is_marked = expr(
        f"{block} = _block AND getbit(_words[int({bit} DIV 64)], {bit} % 64) = 1"
    )
    return tuple(
        hashed.join(broadcast(bitmap), is_marked, how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )


def classify_increment_days(
    rows: DataFrame, increment: Increment
) -> tuple[list[int], list[int], list[int]]:
    """The days on which few of the rows are new, those on which few are old, and the others."""
    counts = rows.groupBy(date_key(increment.time)).agg(
        count_if(expr(increment.is_new)), count("*")
    )
    few_new, few_old, mixed = [], [], []
    for day, new, total in counts.collect():
        old = total - new
        (
            few_new
            if new * _IMBALANCE_RATIO <= old
            else few_old if old * _IMBALANCE_RATIO <= new else mixed
        ).append(day)
    return few_new, few_old, mixed


def _hash_weight(rows: DataFrame, increment: Increment) -> Column:
    """How often a row's hash counts. Where one side is small, it counts twice and the other is not shuffled at all."""
    few_new, few_old, _ = classify_increment_days(rows, increment)
    return expr(
        f"CASE WHEN {date_filter_sql(increment.time, few_new)} THEN IF({increment.is_new}, 2, 0) "
        f"WHEN {date_filter_sql(increment.time, few_old if increment.unique else ())} THEN IF({increment.is_new}, 0, 2) "
        "ELSE 1 END"
    )


def resolve_duplicates(
    rows: DataFrame,
    key: Sequence[str],
    settle: Callable[[DataFrame], DataFrame],
    stored: DataFrame | None = None,
    increment: Increment | None = None,
) -> DataFrame:
    """``settle(rows)``, for a step that works key by key and changes no value of a row whose key occurs only once.

    Many rows are read three times, so they should come from files without a shuffle. If a join hides their size,
    ``stored`` names the rows from which they derive. Nulls in a key equal each other. An ``increment`` costs a fourth
    pass, and spares most hashes their shuffle on the days that are nearly all old or nearly all new.
    """
    stored = rows if stored is None else stored
    blocks = _bitmap_block_count(stored)
    if not blocks:
        return settle(rows)
    hashed = _with_key_hash(rows, key)
    counted = (
        explode(array_repeat("_hash", _hash_weight(rows, increment)))
        if increment
        else col("_hash")
    )
    cells = min(joins.size_bound(stored) // _STORED_BYTES_PER_CELL + 1, _MAX_CELLS)
    marks = packed.find_duplicate_hashes(
        hashed.select(counted.alias("_hash")), (1 << _HASH_BITS) // cells + 1
    )
    repeated, single = _split_by_bitmap(hashed, marks, blocks)
    settled = settle(repeated)
    return settled.unionByName(single.select(*settled.columns))


def split_join_candidates(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of each side whose key may occur on the other, and then the left rows whose key surely does not.

    Many rows are read several times, so they should come from files without a shuffle. Few are not split at all.
    """
    blocks = _bitmap_block_count(left, right)
    if not blocks:
        return left, right, left.limit(0)
    fewer, more = sorted((left.select(*key), right.select(*key)), key=joins.size_bound)
    # Equal values hash alike only if they have the same type.
    typed = [
        col(column.name).cast(column.dataType) for column in fewer.union(more).schema
    ]
    if joins.size_bound(fewer) * _IMBALANCE_RATIO <= joins.size_bound(more):
        marks = _with_key_hash(fewer, typed).select("_hash").distinct()
    else:
        sides = _with_key_hash(
            fewer.withColumn("_side", lit(1)).union(more.withColumn("_side", lit(2))),
            typed,
        )
        marks = (
            sides.groupBy("_hash")
            .agg(bit_or("_side").alias("_sides"))
            .filter("_sides = 3")
        )
    (contested, alone), (rivals, _) = (
        _split_by_bitmap(_with_key_hash(side, typed), marks, blocks)
        for side in (left, right)
    )
    return contested, rivals, alone


def sifted_join(
    rows: DataFrame, keys: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """The rows that have one of the keys, or those that have none. Rows that surely have none are not shuffled."""
    contested, rivals, alone = split_join_candidates(rows, keys, keys.columns)
    joined = contested.join(rivals, keys.columns, how)
    return joined.unionByName(alone) if how == "left_anti" else joined


def classify_incoming_days(
    rows: DataFrame, stored: DataFrame, time: str
) -> tuple[list[int], list[int], list[int]]:
    """:func:`days_by_share` for new ``rows`` beside the ``stored`` ones."""
    both = rows.selectExpr(time, "true AS _new").union(stored.selectExpr(time, "false"))
    return classify_increment_days(both, Increment("_new", time))


def find_unmatched_rows(
    rows: DataFrame, stored: DataFrame, columns: Sequence[str], time: str
) -> DataFrame:
    """The rows for which no stored row has the very same ``columns``, which determine the day of ``time``.

    On a day on which one side is small, it sifts the other. What is left is compared in compressed blocks. Both sides
    are read several times, and their columns have the same types.
    """
    few_new, few_old, mixed = (
        expr(date_filter_sql(time, days))
        for days in classify_incoming_days(rows, stored, time)
    )
    lanes = packed.choose_lane_count(rows.select(time), stored.select(time))
    blocks = _bitmap_block_count(rows, stored) or 1
    marks = _with_key_hash(
        rows.filter(few_new)
        .select(*columns)
        .union(stored.filter(few_old).select(*columns)),
        columns,
    )
    (contested, alone), (rivals, _) = (
        _split_by_bitmap(_with_key_hash(side.filter(~mixed), columns), marks, blocks)
        for side in (rows, stored)
    )
    contested = contested.unionByName(rows.filter(mixed))
    rivals = rivals.unionByName(stored.filter(mixed))
    return packed.packed_anti_join(contested, rivals, columns, time, lanes).unionByName(
        alone
    )


def split_by_change(
    before: DataFrame, after: DataFrame, key: Sequence[str], is_kept: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of two versions of a keyed table that must be compared, and then the other rows of ``after``.

    ``is_kept`` is never null, and holds only for rows that were in ``before`` too. Where these balance the earlier rows
    of a hash, no key was rewritten or deleted, so each of the other rows is either kept or has a new key.
    """
    blocks = _bitmap_block_count(before, after)
    if not blocks:
        return before, after, after.limit(0)
    old = _with_key_hash(before, key)
    new = _with_key_hash(after, key)
    entries = old.selectExpr("_hash", "1 AS _rows").union(
        new.filter(is_kept).selectExpr("_hash", "-1")
    )
    marks = (
        entries.groupBy("_hash").agg(F.sum("_rows").alias("_rows")).filter("_rows <> 0")
    )
    return _split_by_bitmap(old, marks, blocks)[0], *_split_by_bitmap(
        new, marks, blocks
    )
