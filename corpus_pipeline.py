"""Corpus pipeline: remove low-quality documents, boilerplate, near-duplicates and benchmark leaks, then tokenize.

Each stage takes the Spark session, the previous stage's output, and the input directory, from which it reads
``labels`` or ``benchmark``. Its result is checkpointed as Parquet in ``spark.checkpoint.dir`` and read back, so
losing an executor only reruns tasks from one stage.

All stages except the last preserve their input columns. Null text is treated as empty, nulls in other columns are
preserved, duplicate rows are retained until near-duplicate removal, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from aerostrata.llm import bpe, decontamination, line_templates, quality, simhash
from aerostrata.llm.queries import WORD_TOKENIZER, load_training_labels
from aerostrata.llm.vocabulary import resolve_tokenizer_path
from aerostrata.scratch import materialize
from aerostrata.sources.inputs import read_input


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the documents and drop those it rejects. Keep all documents if there are no labels."""
    model = quality.fit_quality_model(
        docs, load_training_labels(spark, sf_dir, "quality")
    )
    return quality.filter_by_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, duplicate long lines, and documents with no lines left."""
    return _update_char_counts(line_templates.drop_boilerplate(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (SimHash over 3-word shingles, Hamming distance at most 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages, and strip those passages from the rest."""
    return _update_char_counts(
        decontamination.decontaminate(docs, read_input(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per document, with digests of the token IDs and decoded text."""
    return bpe.round_trip(docs, resolve_tokenizer_path(WORD_TOKENIZER), keep_ids=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token IDs of the remaining documents."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs
