"""Near-duplicate detection using SimHash fingerprints, matched by :mod:`aerostrata.llm.gray_index`."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from aerostrata.llm.columns import unused_column_names, text_bytes
from aerostrata.llm.gray_index import find_hamming_edges
from aerostrata.llm.workers import make_text_udf
from aerostrata.operators.graphs import connected_components
from aerostrata.operators.joins import prepare_lookup
from aerostrata.scratch import materialize, materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted. A text
    shorter than ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprints(texts: list[bytes]) -> list[int]:
        return [_simhash(text, shingle_words) for text in texts]

    return make_text_udf(fingerprints, "bigint")(text_bytes())


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component`` (the group's minimum fingerprint) and ``component_id``, searching each fingerprint once."""
    with materialized(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    ) as distinct:
        components = connected_components(
            find_hamming_edges(distinct, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        members = materialize(
            distinct.join(components, "fingerprint", "left").withColumn(
                "component", coalesce("component", "fingerprint")
            )
        )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = members.join(prepare_lookup(component_ids), "component").drop(
        "first_id"
    )
    return fingerprints.join(
        prepare_lookup(materialize(component_lookup, replacing=members)), "fingerprint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is the
    minimum id in the connected component. Null, empty and blank texts form one group. Links depend only on the text:
    rows with null or duplicate ids are linked as usual, and a group with only null ids has a null ``component_id``.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    return _with_components(fingerprints, max_distance).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the minimum ``doc_id`` is kept; a null id is kept only if the group has no other. Ties are broken by
    hashes of the row values, and identical rows are deduplicated. The texts are shuffled once.
    """
    row_key = concat_ws("/", "doc_id", xxhash64(text_bytes()))
    fingerprints = materialize(
        docs.select(
            "doc_id", row_key.alias("row"), simhash(shingle_words).alias("fingerprint")
        )
    )
    key_col, tiebreaker_col, rank_col = unused_column_names(docs, "row", "tie", "rank")
    canonical_rows = _with_components(fingerprints, max_distance).filter(
        "doc_id <=> component_id"
    )
    canonical_keys = materialize(
        canonical_rows.groupBy("component")
        .agg(F.min("row").alias(key_col))
        .select(key_col),
        replacing=fingerprints,
    )
    return (
        docs.withColumns(
            {
                key_col: row_key,
                tiebreaker_col: xxhash64(struct("*").dropFields("text").cast("string")),
            }
        )
        .withColumn(
            rank_col,
            row_number().over(
                Window.partitionBy(key_col).orderBy(tiebreaker_col, isnull("text"))
            ),
        )
        .filter(col(rank_col) == 1)
        # An inner join stays above the window and reuses its shuffle, whereas a semi join would be pushed below it.
        .join(canonical_keys, key_col)
        .drop(key_col, tiebreaker_col, rank_col)
    )
