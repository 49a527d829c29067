"""Word vectors trained over a whole corpus with random indexing (Sahlgren, 2005).

Every word has a fixed, sparse index vector with a few +1 and -1 entries. Its word vector is the sum of its neighbours'
index vectors over all occurrences. Words are hashed into a fixed-size embedding table, so the vectors can be sent to
every task regardless of vocabulary size. A second table does the same for word shapes such as ``Aaaa,``, which gives
rare words a meaningful vector too.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from xxhash import xxh32_intdigest

from aerostrata.llm.columns import text_bytes
from aerostrata.llm.workers import release_unused_memory, ship_library, text_slices

DIMENSIONS = 48
WORD_ROWS = 28_672
SHAPE_ROWS = 4096
_ROWS = WORD_ROWS + SHAPE_ROWS
_NONZEROS = 2
_SEED = 20050816

_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 0x40),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def embedding_indices(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of the text's whitespace-separated words and of their shapes."""

    def hash_words(content: bytes) -> np.ndarray:
        return np.fromiter(map(xxh32_intdigest, content.split()), np.int64)

    return (
        hash_words(text) % WORD_ROWS,
        WORD_ROWS
        + hash_words(text.translate(_SHAPES, _CONTINUATION_BYTES)) % SHAPE_ROWS,
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    """Compute one partition's partial context sums, using separate index vectors for left and right neighbours."""
    rng = np.random.default_rng(_SEED)
    positions = rng.integers(DIMENSIONS, size=(2, _NONZEROS, _ROWS))
    signs = rng.choice([-1, 1], size=(2, _NONZEROS, _ROWS))
    sums = np.zeros(_ROWS * DIMENSIONS, np.int64)
    for batch in batches:
        for row_slice in text_slices(batch[0]):
            sequences = [
                sequence
                for text in batch[0][row_slice].to_pylist()
                for sequence in embedding_indices(text)
            ]
            left = np.concatenate([sequence[:-1] for sequence in sequences])
            right = np.concatenate([sequence[1:] for sequence in sequences])
            for side, (word, neighbour) in enumerate([(right, left), (left, right)]):
                for position, sign in zip(positions[side], signs[side]):
                    np.add.at(
                        sums, word * DIMENSIONS + position[neighbour], sign[neighbour]
                    )
    sums = sums.reshape(_ROWS, DIMENSIONS)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    offsets = np.arange(len(nonzero_rows) + 1) * DIMENSIONS
    return pa.record_batch(
        {
            "row": nonzero_rows,
            "sums": pa.ListArray.from_arrays(offsets, sums[nonzero_rows].ravel()),
        }
    )


def _context_sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _sum_context_vectors(batches)
    release_unused_memory()


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train word and shape vectors on the full text of all documents, mean-centred per table and L2-normalised.

    Each task computes partial sums, which Spark then aggregates. The sums are integers, so the result does not depend
    on aggregation order.
    """
    ship_library(docs.sparkSession)
    partial_sums = (
        docs.select(text_bytes())
        .toDF("text")
        .mapInArrow(_context_sum_batches, "row bigint, sums array<bigint>")
    )
    elementwise_sum = array(
        *[F.sum(col("sums")[dimension]) for dimension in range(DIMENSIONS)]
    )
    totals = partial_sums.groupBy("row").agg(elementwise_sum.alias("sums")).toArrow()
    sums = np.zeros((_ROWS, DIMENSIONS))
    sums[totals["row"].to_numpy()] = (
        totals["sums"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    )
    embedding_tables = np.split(_l2_normalize(sums), [WORD_ROWS])
    return np.vstack(
        [_l2_normalize(vectors - vectors.mean(axis=0)) for vectors in embedding_tables]
    ).astype(np.float32)
