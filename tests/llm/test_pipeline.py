"""Corpus pipeline tests on synthetic documents with spam, boilerplate, duplicates and benchmark contamination."""

from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aerostrata.llm.queries import WORD_TOKENIZER
from aerostrata.scratch import materialize
from tests.builders import make_arrow_table
from tests.llm.corpus import collect_by_id, prose

pytestmark = pytest.mark.usefixtures("tokenizer_folder")


def write_inputs(input_dir, texts, labels, benchmark_items):
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)]
    tables = {
        "documents": make_arrow_table(
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            rows,
        ),
        "labels": make_arrow_table("doc_id bigint, quality int", enumerate(labels)),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", enumerate(benchmark_items)
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def run_stages(spark, docs, input_dir):
    return [
        docs := materialize(stage(spark, docs, input_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_only_its_target_content(spark, tmp_path, tokenizer_folder):
    rng = Random(1)
    clean_texts = [prose(rng, 12) for _ in range(60)]
    benchmark_item = prose(rng, 1)
    texts = [
        f"{text}\nPrinted on day {day} by the press."
        for day, text in enumerate(clean_texts[:9])
    ] + clean_texts[9:]
    texts += [prose(rng).upper().replace(" ", "!! ") for _ in range(30)]
    texts += [
        clean_texts[20],
        clean_texts[21].replace(" ", "  ", 1),
        f"{prose(rng)} {benchmark_item}",
    ]
    input_dir = write_inputs(tmp_path, texts, [1] * 60 + [0] * 30, [benchmark_item])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    *filtered_dfs, encoded_df = run_stages(spark, docs, input_dir)
    extra_ids = [[90, 91, 92], [90, 91, 92], [92], []]
    assert [[row.doc_id for row in collect_by_id(df)] for df in filtered_dfs] == [
        [*range(60), *ids] for ids in extra_ids
    ]
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert [(row.text, row.n_chars) for row in collect_by_id(filtered_dfs[-1])] == [
        (text, len(text)) for text in clean_texts
    ]
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{WORD_TOKENIZER}")
    assert [row.token_ids for row in collect_by_id(encoded_df)] == [
        tokenizer.encode(text).ids for text in clean_texts
    ]


def test_every_stage_handles_edge_case_rows(spark, tmp_path, odd_documents):
    *filtered_dfs, encoded_df = run_stages(
        spark, odd_documents, write_inputs(tmp_path, [], [], [])
    )
    assert [(df.count(), df.dtypes) for df in filtered_dfs] == [
        (n, odd_documents.dtypes) for n in (12, 12, 8, 8)
    ]
    assert [row.doc_id for row in collect_by_id(encoded_df)] == [
        None,
        0,
        3,
        4,
        5,
        6,
        20,
        20,
    ]


def test_empty_input_returns_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_inputs(tmp_path, [], [], []))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result.isEmpty()
