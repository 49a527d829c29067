"""Round-trip tests for chat formatting. All turns are synthetic, and some deliberately contain injected markers."""

from hashlib import sha256
from itertools import compress
from random import Random

import numpy as np
import pytest

from aerostrata.llm import chat, offsets, queries
from aerostrata.llm.vocabulary import read_tokenizer_definition
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *chat.MARKERS,
    "<|endoftext|>",
    "<\\/turn>",
    "\\",
    "\\\\",
    "<",
    "/turn>",
    "\n",
    " ",
    "ok",
    "é",
    "😀",
]


@pytest.fixture(scope="module")
def path(tokenizer_folder):
    return f"{tokenizer_folder}/{queries.CHAT_TOKENIZER}"


@pytest.fixture(scope="module")
def tokenizer(path):
    return chat.build_chat_tokenizer(read_tokenizer_definition(path))


def decode_loss_tokens(tokenizer, row):
    return tokenizer.decode(
        list(compress(row.token_ids, row.loss_mask)), skip_special_tokens=False
    )


def test_loss_mask_matches_brute_force_overlap_check():
    rng = Random(1)
    for _ in range(300):
        boundaries = sorted(rng.sample(range(40), 12))
        token_offsets, spans = list(zip(boundaries, boundaries[1:])), np.sort(
            rng.choices(range(40), k=6)
        ).reshape(-1, 2)
        expected = [
            any(max(start, low) < min(end, high) for low, high in spans)
            for start, end in token_offsets
        ]
        assert chat.loss_mask(np.array(token_offsets), spans).tolist() == expected


def test_byte_offset_encoder_matches_library_offsets(tokenizer):
    byte_encoder = offsets.create_offset_encoder(tokenizer)
    reference_encoder = offsets.OffsetEncoder(tokenizer)
    assert isinstance(byte_encoder, offsets.ByteOffsetEncoder)
    rng = Random(3)
    fragments = [
        *FRAGMENTS,
        "'s",
        "12",
        "\t",
        "\r",
        "\x00",
        "\x1c",
        "\xa0",
        "\u0301",
        "漢字",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(2000)]
    texts += [
        f"a{' ' * n_spaces}{suffix}"
        for n_spaces in (1023, 1024, 1025, 2048, 2049)
        for suffix in ("", "b", "<turn>")
    ]
    for text in (*texts, " " * 1_100_000 + "a", "ab" * 100_000):
        (ids, spans), (expected_ids, expected_spans) = byte_encoder.encode(
            text
        ), reference_encoder.encode(text)
        assert np.array_equal(ids, expected_ids) and np.array_equal(
            spans, expected_spans
        )
        assert byte_encoder.decode(ids.tolist()) == text


def test_loss_mask_aligns_with_normalizing_tokenizer(spark, tokenizer_folder):
    path = f"{tokenizer_folder}/{queries.WORD_TOKENIZER}"
    turns = make_df(
        spark,
        TURN_SCHEMA,
        [(1, 0, "user", "Any   NEWS?"), (1, 1, "assistant", "Good    DAY")],
    )
    (row,) = chat.format_conversations(turns, path).collect()
    tokens = map(
        chat.build_chat_tokenizer(read_tokenizer_definition(path)).id_to_token,
        compress(row.token_ids, row.loss_mask),
    )
    assert list(tokens) == ["good</w>", "day</w>"]


def test_injected_markers_are_escaped_and_loss_covers_only_assistant_text(
    spark, path, tokenizer
):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) for _ in range(600)),
    ]
    rows = [
        (n % 100, n, rng.choice(["user", "assistant", "assistant<text>"]), text)
        for n, text in enumerate(texts)
    ]
    formatted = chat.format_conversations(
        make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))), path
    ).collect()
    assert len(formatted) == 100
    for row in formatted:
        turns = [
            (role, text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert chat.parse_turns(row.formatted) == turns
        assert chat.unescape(decode_loss_tokens(tokenizer, row)) == "".join(
            t for role, t in turns if role == "assistant"
        )
        assert decode_loss_tokens(tokenizer, row) == "".join(
            row.formatted[start:end] for start, end in row.loss_spans
        )
        special_ids = [
            token_id
            for token_id in row.token_ids
            if token_id in tokenizer.get_added_tokens_decoder()
        ]
        assert (
            special_ids
            == [tokenizer.token_to_id(marker) for marker in chat.MARKERS] * row.n_turns
        )


def test_split_conversation_matches_unsplit_output(spark, path):
    turns = make_df(
        spark,
        TURN_SCHEMA,
        [(1, n, ["user", "assistant"][n % 2], f" {n}\n") for n in range(10)],
    )
    unsplit_df, split_df = (
        chat.format_conversations(turns, path, turns_per_part=size) for size in (100, 3)
    )
    parts = split_df.orderBy("part").collect()
    assert [part.n_rows for part in (*parts, unsplit_df.first())] == [4, 4, 4, 4, 1]
    for column in ("token_ids", "loss_mask"):
        assert [
            value for part in parts for value in part[column]
        ] == unsplit_df.first()[column]
    (audit,) = chat.audit_formatted_conversations(split_df, path).collect()
    assert [audit] == chat.audit_formatted_conversations(unsplit_df, path).collect()
    assert (audit.n_turns, audit.loss_sha256) == (
        10,
        sha256(b" 1\n 3\n 5\n 7\n 9\n").hexdigest(),
    )


def test_part_size_is_bounded_with_many_tied_null_and_duplicate_turns(spark, path):
    tied_turns = [
        (1, turn, "assistant", f"{n % 7} ") for turn in (0, 1, None) for n in range(30)
    ]
    turns = make_df(
        spark,
        TURN_SCHEMA,
        [
            *tied_turns,
            *[(1, 1, "user", "again")] * 50,
            (1, 9, "user", "late"),
            (2, 0, "user", ""),
        ],
    )
    baseline_df, split_df = (
        chat.format_conversations(turns, path, turns_per_part=size)
        for size in (1000, 4)
    )
    sizes = [row.n_turns for row in split_df.select("n_turns").collect()]
    assert (max(sizes), sum(sizes)) == (4, 142)
    assert sorted(
        chat.audit_formatted_conversations(split_df, path).collect()
    ) == sorted(chat.audit_formatted_conversations(baseline_df, path).collect())


def test_handles_nulls_ties_and_duplicate_rows(spark, path, tokenizer):
    turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        *[(1, "assistant", "a")] * 2,
        (0, None, None),
    ]
    rows = [(None, *turn) for turn in turns]
    formatted = chat.format_conversations(
        with_conflicting_columns(make_df(spark, TURN_SCHEMA, rows)),
        path,
        train_on_turn_end=True,
    )
    last, first = formatted.orderBy("part").collect()
    expected = [
        ("", ""),
        ("assistant", "a"),
        ("assistant", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert chat.parse_turns(first.formatted + last.formatted) == expected
    assert (decode_loss_tokens(tokenizer, first), any(last.loss_mask)) == (
        "a</turn>" * 2,
        False,
    )
    digest = sha256(
        "".join(f"{role}\n{text}\n" for role, text in expected).encode()
    ).hexdigest()
    assert chat.audit_formatted_conversations(formatted, path).select(
        "conv_id", "turns_sha256"
    ).collect() == [(None, digest)]


def test_empty_input_returns_no_conversations(spark, path):
    assert (
        chat.audit_formatted_conversations(
            chat.format_conversations(make_df(spark, TURN_SCHEMA, []), path), path
        ).collect()
        == []
    )
