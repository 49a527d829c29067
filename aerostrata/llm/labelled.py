"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from aerostrata.llm.columns import text_bytes, text_or_empty
from aerostrata.operators.joins import prepare_lookup
from aerostrata.scratch import materialize, materialized


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` is in ``fold``, using the CRC-32 of its string form. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize a sample of at most ``max_rows`` distinct texts with their ``label`` and a pseudo-random ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id, a label other than 0 or 1, or no matching document are
    ignored, and conflicting labels resolve to 1. Sampling is hash-based, so it is deterministic for the same inputs.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    with materialized(sampled_labels) as label_lookup:
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            prepare_lookup(label_lookup), "doc_id"
        )
        deduplicated_docs = texts.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
        sample = deduplicated_docs.groupBy("text").agg(F.max("label").alias("label"))
        return materialize(sample.withColumn("draw", xxhash64(text_bytes())))
