"""Queries that run the corpus operators with production settings on a folder of Parquet input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from aerostrata.llm import (
    bpe,
    decontamination,
    line_templates,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
)
from aerostrata.llm.columns import text_bytes, text_digest
from aerostrata.llm.labelled import in_fold
from aerostrata.llm.pii_patterns import BASE_KINDS
from aerostrata.llm.vocabulary import resolve_tokenizer_path
from aerostrata.scratch import materialized
from aerostrata.sources.inputs import read_input

WORD_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40
# Maps each label to (fold held out from training, number of folds).
HOLDOUT_FOLDS = {"quality": (2, 4), "toxic": (0, 5)}


def load_training_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load column ``name`` of the labels table as ``label``, excluding its holdout fold."""
    labels = read_input(spark, folder, "labels").filter(~in_fold(*HOLDOUT_FOLDS[name]))
    return labels.select("doc_id", col(name).alias("label"))


def _score_documents(
    docs: DataFrame, name: str, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*HOLDOUT_FOLDS[name]).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID among its near-duplicates."""
    return simhash.near_duplicate_groups(read_input(spark, folder, "documents"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus, and report the lines removed from each document."""
    return line_templates.boilerplate_report(read_input(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_spans = pii.find_personal_data(read_input(spark, folder, "documents"))
    return pii_spans.withColumn(
        "base", expr("filter(spans, s -> s.by_pattern)")
    ).selectExpr(
        "doc_id",
        *[
            f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in BASE_KINDS
        ],
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return bpe.round_trip(
        read_input(spark, folder, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    docs = read_input(spark, folder, "documents")
    model = quality.fit_quality_model(
        docs, load_training_labels(spark, folder, "quality")
    )
    return _score_documents(docs, "quality", model.score(), quality.QUALITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and digest of the matched items."""
    docs, benchmark = (
        read_input(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label and holdout flag."""
    docs = read_input(spark, folder, "documents")
    model = toxicity.fit_toxicity_model(
        docs, load_training_labels(spark, folder, "toxic")
    )
    return _score_documents(docs, "toxic", model.score(), toxicity.TOXICITY_THRESHOLD)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, balancing row counts and co-locating exact duplicates.

    ``size`` is the UTF-8 byte length of the text plus a 16-byte record header.
    """
    records = read_input(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + 16).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    with materialized(records) as materialized_records:
        duplicate_edges = sharding.exact_duplicate_edges(
            materialized_records, col("digest")
        )
        assignments = sharding.assign_shards(
            materialized_records.drop("digest"), duplicate_edges, SHARDS
        )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
