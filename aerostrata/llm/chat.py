"""Tokenise chat transcripts and build loss masks from token offsets.

Each turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. The three markers are appended to the
tokenizer's vocabulary as special tokens, so no token crosses a text boundary. Within roles and texts, backslashes are
doubled, and markers and special tokens are escaped with a backslash after their first character. This prevents a text
from injecting a turn, and removing the escape backslashes restores the original.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat,
    count_distinct,
    expr,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from aerostrata.llm.columns import text_or_empty
from aerostrata.llm.offsets import (
    ByteOffsetEncoder,
    OffsetEncoder,
    create_offset_encoder,
)
from aerostrata.llm.vocabulary import read_tokenizer_definition
from aerostrata.llm.workers import ship_library, make_text_udf, text_slices
from aerostrata.operators.joins import prepare_lookup
from aerostrata.scratch import materialize, materialized, release

TURN_START, TEXT_START, TURN_END = MARKERS = ("<turn>", "<text>", "</turn>")
TURNS_PER_PART = 4096
_CHUNK_KEY = ("conv_id", "part", "piece")
_TURN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}\n", re.DOTALL)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


def build_chat_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer with the chat template markers as special tokens, and truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(list(MARKERS))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> OffsetEncoder | ByteOffsetEncoder:
    return create_offset_encoder(build_chat_tokenizer(definition))


def unescape(text: str) -> str:
    """Undo the chat template's escaping."""
    return _ESCAPE.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into one (role, text) pair per turn."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _escape_column(name: str, special_tokens: Sequence[str]) -> Column:
    text = replace(make_valid_utf8(text_or_empty(name)), lit("\\"), lit("\\\\"))
    for token in special_tokens:
        text = replace(text, lit(token), lit(f"{token[0]}\\{token[1:]}"))
    return text


def loss_mask(token_spans: np.ndarray, loss_spans: np.ndarray) -> np.ndarray:
    """Flag tokens that overlap a loss span, using two binary searches per span. Inputs are sorted (start, end) rows."""
    loss_spans = loss_spans[loss_spans[:, 0] < loss_spans[:, 1]]
    start_indices = np.searchsorted(token_spans[:, 1], loss_spans[:, 0], "right")
    end_indices = np.searchsorted(token_spans[:, 0], loss_spans[:, 1], "left")
    size = len(token_spans) + 1
    return (
        np.cumsum(
            np.bincount(start_indices, minlength=size)
            - np.bincount(end_indices, minlength=size)
        )[:-1]
        > 0
    )


def _compute_loss_spans(layout: list[list[int]]) -> np.ndarray:
    """Compute (start, end) loss spans from ``layout``, which holds [turn length, loss offset, loss length] per turn."""
    turn_lengths, offsets, loss_lengths = np.array(layout).T
    starts = np.cumsum(turn_lengths) - turn_lengths + offsets
    return np.stack([starts, starts + loss_lengths], axis=1)[loss_lengths > 0]


def _encode(
    definition: str, texts: list[str], layouts: list[list[list[int]]]
) -> pa.StructArray:
    encoder = _get_encoder(definition)
    loss_spans = list(map(_compute_loss_spans, layouts))
    ids = []
    masks = []
    for text, row_loss_spans in zip(texts, loss_spans):
        token_ids, token_spans = encoder.encode(text)
        ids.append(token_ids)
        masks.append(loss_mask(token_spans, row_loss_spans))
    token_ends, span_ends = (
        np.cumsum([0, *map(len, arrays)]) for arrays in (ids, loss_spans)
    )
    spans = pa.StructArray.from_arrays(
        list(np.concatenate(loss_spans).T), ["start", "end"]
    )
    columns = [
        (token_ends, np.concatenate(ids)),
        (token_ends, np.concatenate(masks)),
        (span_ends, spans),
    ]
    list_arrays = [pa.ListArray.from_arrays(*column) for column in columns]
    return pa.StructArray.from_arrays(
        list_arrays, ["token_ids", "loss_mask", "loss_spans"]
    )


def _split_oversized_parts(turns_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a ``piece`` column, which is 0 unless duplicate or null turn numbers make a part exceed ``max_rows``.

    Oversized parts, including exact duplicate rows, are range-partitioned, sorted and split into increasing pieces.
    """
    keyed_df = turns_df.withColumns(
        {"key": struct("conv_id", "part"), "piece": lit(0).cast("bigint")}
    )
    oversized_keys_df = materialize(
        keyed_df.groupBy("key").count().where(col("count") > max_rows)
    )
    if oversized_keys_df.isEmpty():
        release(oversized_keys_df)
        return keyed_df.drop("key")
    oversized_df, regular_df = (
        keyed_df.join(prepare_lookup(oversized_keys_df), "key", how).drop("key")
        for how in ("left_semi", "left_anti")
    )
    sort_columns = ["conv_id", "part", "turn", "role", "text", "copy"]
    # Both generated ids depend on partitioning, so materialize them to disk before they are used downstream.
    with materialized(
        oversized_df.withColumn("copy", monotonically_increasing_id())
    ) as numbered_df:
        sorted_df = (
            numbered_df.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .drop("copy")
        )
        split_df = materialize(
            sorted_df.withColumn(
                "piece", expr(f"monotonically_increasing_id() DIV {max_rows}")
            )
        )
    return regular_df.unionByName(split_df)


def _with_row_counts(chunks_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Add ``n_rows``, the chunks per conversation. No text is read, and only the rare counts above one are joined."""
    key = struct("conv_id").alias("key")
    n_rows = count_distinct(struct("part", "piece")).alias("n_rows")
    counts_df = materialize(turns_df.groupBy(key).agg(n_rows).where("n_rows > 1"))
    return (
        chunks_df.select("*", key)
        .join(prepare_lookup(counts_df), "key", "left")
        .fillna(1, "n_rows")
    )


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    trained_roles: Collection[str] = ("assistant",),
    train_on_turn_end: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation and encode the result once.

    Returns ``conv_id``, ``part``, ``piece``, ``n_rows``, ``n_turns``, ``formatted``, ``token_ids``, ``loss_mask`` and
    ``loss_spans`` (code point offsets into ``formatted``). The loss covers the text of ``trained_roles``, plus the end
    marker if ``train_on_turn_end`` is set.

    A conversation normally produces one row. To bound task memory, a new part starts every ``turns_per_part`` turn
    numbers, and a part with more turns than that is split into pieces. Concatenating a conversation's ``n_rows`` rows
    in (part, piece) order gives its full text, ids and mask.

    Null roles and texts are treated as empty. Null turns sort last, in a null part. Rows with duplicate turn numbers
    are all kept, ordered by role and text. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    added_tokens = build_chat_tokenizer(definition).get_added_tokens_decoder().values()
    special_tokens = [token.content for token in added_tokens if token.special]
    escaped_df = turns_df.select(
        "conv_id",
        expr(f"turn DIV {turns_per_part}").alias("part"),
        "turn",
        _escape_column("role", special_tokens).alias("role"),
        _escape_column("text", special_tokens).alias("text"),
        text_or_empty("role").isin(*trained_roles).alias("trained"),
    )
    split_df = _split_oversized_parts(escaped_df, turns_per_part)
    chunks_df = split_df.groupBy(*_CHUNK_KEY).agg(
        expr("sort_array(collect_list(struct(turn, role, text, trained))) AS turns")
    )

    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START),
            turn["role"],
            lit(TEXT_START),
            turn["text"],
            lit(f"{TURN_END}\n"),
        )

    def compute_layout(turn: Column) -> Column:
        offset = length(turn["role"]) + len(TURN_START + TEXT_START)
        loss_length = length(turn["text"]) + len(TURN_END) * train_on_turn_end
        return array(
            length(render_turn(turn)),
            offset,
            when(turn["trained"], loss_length).otherwise(0),
        )

    def encode_chats(
        texts: list[str], layouts: list[list[list[int]]]
    ) -> pa.StructArray:
        return _encode(definition, texts, layouts)

    return_type = "token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start: int, end: int>>"
    return (
        _with_row_counts(chunks_df, split_df)
        .withColumn("formatted", array_join(transform("turns", render_turn), ""))
        .withColumn(
            "tokens",
            make_text_udf(encode_chats, return_type)(
                "formatted", transform("turns", compute_layout)
            ),
        )
        .selectExpr(
            *_CHUNK_KEY,
            "n_rows",
            "CAST(size(turns) AS BIGINT) AS n_turns",
            "formatted",
            "tokens.*",
        )
    )


def _iter_masked_parts(rows: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over each row's ``conv_id``, rendered text, token count and the token ids selected by its loss mask."""
    ids, mask = (
        rows[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("token_ids", "loss_mask")
    )
    token_counts = rows["token_ids"].value_lengths().to_numpy()
    row_slices = map(
        slice, np.cumsum(token_counts) - token_counts, np.cumsum(token_counts)
    )
    loss_ids = (ids[row_slice][mask[row_slice]].tolist() for row_slice in row_slices)
    return zip(
        rows["conv_id"].to_pylist(),
        rows["formatted"].to_pylist(),
        token_counts.tolist(),
        loss_ids,
    )


def _compute_digests(
    decode: Callable[[list[int]], str], parts: Iterable[tuple]
) -> tuple:
    turns_digest, loss_digest = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for _, formatted, token_count, loss_ids in parts:
        turns = parse_turns(formatted)
        loss_text = unescape(decode(loss_ids))
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_tokens += token_count
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
        n_tokens,
    )


def audit_formatted_conversations(
    formatted_df: DataFrame, tokenizer_path: str
) -> DataFrame:
    """Audit the output of :func:`format_conversations` by summarising each conversation's training input.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline) come from parsing the rendered text.
    ``loss_chars`` and ``loss_sha256`` come from decoding the ids selected by the loss mask. Single-row conversations
    need no shuffle. Multi-row conversations are shuffled and hashed incrementally in order, so memory use does not
    depend on conversation length.
    """
    ship_library(formatted_df.sparkSession)
    definition = read_tokenizer_definition(tokenizer_path)
    schema = DataType.fromDDL(
        f"conv_id {dict(formatted_df.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint, n_tokens bigint"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _get_encoder(definition).decode
        slices = (
            batch[rows] for batch in batches for rows in text_slices(batch["formatted"])
        )
        parts = chain.from_iterable(map(_iter_masked_parts, slices))
        results = (
            (conv_id, *_compute_digests(decode, conv_parts))
            for conv_id, conv_parts in groupby(parts, itemgetter(0))
        )
        for rows in batched(results, 1024):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    columns = ["conv_id", "formatted", "token_ids", "loss_mask"]
    multi_row_df = formatted_df.where("n_rows > 1").repartition("conv_id")
    sorted_df = multi_row_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("part"), "piece"
    ).select(columns)
    single_row_df = formatted_df.where("n_rows = 1").select(columns)
    return single_row_df.mapInArrow(audit, schema).unionByName(
        sorted_df.mapInArrow(audit, schema)
    )
