"""Byte-pair encoding (BPE) and decoding that match the output of the ``tokenizers`` library.

That library is used only for normalisation and pre-tokenisation; :mod:`aerostrata.llm.merge_tree` applies the merges.
Each Python worker encodes a word once and keeps the result in a bounded cache. No shuffle is required.
"""

from __future__ import annotations

import json
import re
import sys
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size
from tokenizers import Tokenizer

from aerostrata.llm.columns import text_bytes
from aerostrata.llm.merge_tree import TOMBSTONE, MergeTable
from aerostrata.llm.vocabulary import (
    byte_alphabet,
    parse_bpe_merges,
    read_tokenizer_definition,
)
from aerostrata.llm.workers import ship_library, make_text_udf

# Characters with the Unicode White_Space property.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Tokens never span a word and its trailing whitespace, so each word and its leading whitespace encode independently.
_WORD = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 64
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_SUPPORTED_STEPS = {"Sequence", "NFC", "Lowercase", "Replace", "Split", "ByteLevel"}


def _load_validated_definition(path: str) -> str:
    """Load a tokenizer definition, rejecting options that would produce different ids than ``tokenizers``."""
    definition = read_tokenizer_definition(path)
    spec = json.loads(definition)
    stages = [spec[name] for name in ("normalizer", "pre_tokenizer") if spec[name]]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    if (
        spec["model"]["type"] != "BPE"
        or any(spec["model"].get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(
            step["type"] not in _SUPPORTED_STEPS or step.get("add_prefix_space")
            for step in steps
        )
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or (
            spec["normalizer"]
            and any(token["normalized"] for token in spec["added_tokens"])
        )
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(f"{path} is not a plain byte-level or word-end BPE tokenizer")
    return definition


class _Codec:
    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = MergeTable(
            [
                (vocabulary[a], vocabulary[b], vocabulary[a + b])
                for a, b in parse_bpe_merges(model)
            ]
        )

        self._inner_ids, self._final_ids = np.full(
            (2, sys.maxunicode + 1), TOMBSTONE, np.int32
        )
        for token, token_id in vocabulary.items():
            if len(token) == 1:
                self._inner_ids[ord(token)] = token_id
            if token[1:] == (model["end_of_word_suffix"] or ""):
                self._final_ids[ord(token[0])] = token_id

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._known = {
            token: token_id.to_bytes(4, "little")
            for token, token_id in added_tokens.items()
        }

        alphabet = byte_alphabet()
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocabulary | added_tokens).items()
        }
        if spec["decoder"]:
            id_to_bytes |= {
                token_id: token.translate(alphabet).encode("latin-1")
                for token, token_id in vocabulary.items()
            }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._separator = b"" if spec["decoder"] else b" "

    def _words(self, text: bytes) -> list[str]:
        words = []
        for index, part in enumerate(self._added.split(text.decode(errors="replace"))):
            words += [part] if index % 2 else _WORD.findall(part)
        return words

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pieces, word_ends = [], [0]
        for word in words:
            pieces += [piece for piece, _ in self._split(self._normalize(word))]
            word_ends.append(len(pieces))
        piece_ends = np.cumsum([0, *map(len, pieces)])
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        symbols[piece_ends[1:] - 1] = self._final_ids[code_points[piece_ends[1:] - 1]]
        symbols, piece_ends = _compact_symbols(symbols, piece_ends)
        self._merges.merge(symbols, np.diff(piece_ends))
        symbols, piece_ends = _compact_symbols(symbols, piece_ends)
        packed = symbols.astype("<u4").tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((4 * piece_ends[word_ends]).tolist())
        ]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text to token ids packed as little-endian 32-bit integers."""
        if len(self._known) > _WORD_CACHE_SIZE:
            # Keep the oldest cache entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        documents = [self._words(text) for text in texts]
        uncached_words = list(
            set(chain.from_iterable(documents)).difference(self._known)
        )
        self._known.update(zip(uncached_words, self._encode_words(uncached_words)))
        encoded = [b"".join(map(self._known.__getitem__, words)) for words in documents]
        for word in uncached_words:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del self._known[word]
        return encoded

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        offsets = np.searchsorted(np.flatnonzero(tokens.is_valid()), offsets)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _compact_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    valid_indices = np.flatnonzero(symbols != TOMBSTONE)
    return symbols[valid_indices], np.searchsorted(valid_indices, offsets)


def _to_id_lists(encoded: list[bytes]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, encoded)]) // 4, np.frombuffer(b"".join(encoded), "<i4")
    )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    return _Codec(definition)


def encode_documents(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row, without extra tokens, padding or truncation.

    Null or empty text produces no ids. A special token that appears literally in the text is encoded as that token.
    """
    definition = _load_validated_definition(tokenizer_path)

    def bpe_encode(texts: list[bytes]) -> pa.ListArray:
        return _to_id_lists(_get_codec(definition).encode(texts))

    encoded_df = docs_df.select(
        "doc_id",
        make_text_udf(bpe_encode, "array<int>")(text_bytes()).alias("token_ids"),
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    A byte-level tokenizer restores the original text. A tokenizer without a decoder returns space-separated tokens.
    Null and unknown ids are skipped, and a null list is treated as empty.
    """
    definition = _load_validated_definition(tokenizer_path)
    ship_library(encoded_df.sparkSession)

    @arrow_udf("string")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return pa.array(_get_codec(definition).decode(ids), pa.string())

    return encoded_df.select("doc_id", bpe_decode("token_ids").alias("text"))


def round_trip(
    docs_df: DataFrame, tokenizer_path: str, keep_ids: bool = False
) -> DataFrame:
    """Encode and decode each row in one pass, computing digests for comparing two tokenisations of a corpus.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` over the ids as little-endian 32-bit integers, ``decoded_sha256``
    over the decoded text and, if ``keep_ids`` is set, ``token_ids``. Null text is treated as empty.
    """
    definition = _load_validated_definition(tokenizer_path)

    def bpe_round_trip(texts: list[bytes]) -> list[tuple]:
        codec, rows = _get_codec(definition), []
        encoded = codec.encode(texts)
        for ids, text in zip(encoded, codec.decode(_to_id_lists(encoded))):
            summary = (
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
            rows.append((*summary, np.frombuffer(ids, "<i4")) if keep_ids else summary)
        return rows

    return_type = (
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        + ", token_ids array<int>" * keep_ids
    )
    result_col = make_text_udf(bpe_round_trip, return_type)(text_bytes())
    return docs_df.select("doc_id", result_col.alias("result")).select(
        "doc_id", "result.*"
    )
