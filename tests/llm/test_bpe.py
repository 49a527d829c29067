"""Test byte-pair encoding against a naive reference implementation and the ``tokenizers`` library."""

import json
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerostrata.llm import bpe, queries
from aerostrata.llm.merge_tree import TOMBSTONE, MergeTable
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents

FRAGMENTS = [
    *"ab AB 's 'S 'll ' 12 ½ ! ?! <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |> é ß İ Σ ǅ 霧 😀 한".split(),
    *(" ", " ", "  ", "\n", "\t", "\r\n", "\x00", "\x1c", "\x85", "\xa0"),
    *map(
        chr,
        (
            0x301,
            0x338,
            0x1680,
            0x180E,
            0x2000,
            0x200B,
            0x2028,
            0x212B,
            0x3000,
            0x1100,
            0x1161,
            0xFEFF,
        ),
    ),
]


def reference_bpe_merge(symbols, merges):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]:
        (_, merged), index = min(candidates)
        symbols = [*symbols[:index], merged, *symbols[index + 2 :]]
    return symbols


@pytest.mark.parametrize("count", [12, 1500], ids=["word by word", "in lockstep"])
def test_merges_leftmost_lowest_rank_pair_first(count):
    rng = Random(count)
    pairs = dict.fromkeys(
        [
            (0, 0),
            *(
                (rng.randrange(3 + n // 4), rng.randrange(3 + n // 4))
                for n in range(60)
            ),
        ]
    )
    merges = [(*pair, 3 + index) for index, pair in enumerate(pairs)]
    rng.shuffle(merges)
    words = [rng.choices(range(3), k=rng.randint(0, 33)) for _ in range(count)] + [
        [0] * 7
    ]
    symbols = np.array(list(chain(*words)))
    MergeTable(merges).merge(symbols, np.array([len(word) for word in words]))
    assert symbols[symbols != TOMBSTONE].tolist() == [
        symbol for word in words for symbol in reference_bpe_merge(word, merges)
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.CHAT_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, tokenizer_folder, name):
    rng = Random(1)
    path = f"{tokenizer_folder}/{name}"
    unicode_chars = [
        chr(code)
        for code in rng.sample(range(0x20000), 6000)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(pool, k=12))
            for pool in [FRAGMENTS] * 2000 + [unicode_chars] * 500
        ),
    ]
    reference = Tokenizer.from_file(path)
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded_df = bpe.encode_documents(make_documents(spark, texts).coalesce(1), path)
    assert [(row.token_ids, row.n_tokens) for row in collect_by_id(encoded_df)] == [
        (ids, len(ids)) for ids in expected
    ]
    decoded = [
        row.text for row in collect_by_id(bpe.decode_documents(encoded_df, path))
    ]
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]
    assert name == queries.WORD_TOKENIZER or decoded == [text or "" for text in texts]


def test_round_trip_digests_match_reference_tokenizer(
    spark, sample_tables, tokenizer_folder
):
    reference = Tokenizer.from_file(f"{tokenizer_folder}/{queries.WORD_TOKENIZER}")
    expected = []
    for row in collect_by_id(spark.read.parquet(f"{sample_tables}/documents.parquet")):
        ids = reference.encode(row.text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_by_id(queries.token_round_trip(spark, sample_tables)) == expected


def test_handles_edge_case_rows_invalid_token_ids_and_empty_input(
    spark, odd_documents, no_documents, tokenizer_folder
):
    path = f"{tokenizer_folder}/{queries.WORD_TOKENIZER}"
    digests = collect_by_id(bpe.round_trip(odd_documents, path))
    assert [row.doc_id for row in digests] == [
        row.doc_id for row in collect_by_id(odd_documents)
    ]
    assert [row.doc_id for row in digests if row.n_tokens == 0] == [0, 1, 2]
    token_ids_df = spark.sql(
        "VALUES (1, NULL), (2, array()), (3, array(64, NULL, -1, 999999, 65)) AS t (doc_id, token_ids)"
    )
    assert [
        row.text for row in collect_by_id(bpe.decode_documents(token_ids_df, path))
    ] == ["", "", "a b"]
    assert (
        bpe.decode_documents(bpe.encode_documents(no_documents, path), path).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(no_documents, tokenizer_folder, tmp_path):
    config = json.loads(
        Path(tokenizer_folder, queries.CHAT_TOKENIZER).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        bpe.encode_documents(no_documents, str(tmp_path / "other.json"))
