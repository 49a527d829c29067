"""Encoders that convert text into token ids and character offsets."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from aerostrata.llm.vocabulary import byte_alphabet, parse_bpe_merges

# The pre-tokenization regex for byte-level BPE. Consuming whitespace in blocks first does not change the matches, and
# keeps a run of millions of whitespace characters from overflowing the regex engine's stack.
_BYTE_LEVEL_WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1024})*\s+(?!\S)|\s+"


class OffsetEncoder:
    """An encoder that wraps any ``tokenizers`` tokenizer and uses its built-in offset tracking."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their (start, end) code point offsets. A partial character is spanned in full."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        spans = np.fromiter(
            chain.from_iterable(encoding.offsets), np.int64, 2 * len(encoding)
        )
        return np.array(encoding.ids, np.int32), spans.reshape(-1, 2)

    def decode(self, ids: list[int]) -> str:
        """Decode token ids into text, including special tokens."""
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class ByteOffsetEncoder:
    """An encoder for plain byte-level BPE that is several times faster than :class:`OffsetEncoder`.

    Tokens cover the text without gaps or overlaps, so offsets are computed from token lengths.
    """

    def __init__(self, spec: dict) -> None:
        alphabet = byte_alphabet()
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        base_vocab = (
            (token, token_id)
            for token, token_id in spec["model"]["vocab"].items()
            if token not in added_tokens
        )
        ranks = {
            token.translate(alphabet).encode("latin-1"): token_id
            for token, token_id in base_vocab
        }
        self._bpe = tiktoken.Encoding(
            "offsets",
            pat_str=_BYTE_LEVEL_WORD,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self._lengths = np.zeros(self._bpe.n_vocab, np.int64)
        self._lengths[[*ranks.values(), *added_tokens.values()]] = [
            *map(len, chain(ranks, map(str.encode, added_tokens)))
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`OffsetEncoder.encode`."""
        ids = self._bpe.encode_to_numpy(text, allowed_special="all").view(np.int32)
        byte_lengths = self._lengths[ids]
        byte_ends = np.cumsum(byte_lengths)
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
        )
        return ids, np.stack(
            [
                cumulative_chars[byte_ends - byte_lengths] - 1,
                cumulative_chars[byte_ends - 1],
            ],
            axis=1,
        )

    def decode(self, ids: list[int]) -> str:
        """See :meth:`OffsetEncoder.decode`."""
        return self._bpe.decode(ids)


def _is_plain_byte_level(spec: dict) -> bool:
    """Check for byte-level BPE that uses the standard regex, leaves text unmodified and assigns ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"] or {}
    if (
        (model["type"], pre_tokenizer.get("type"), decoder.get("type"))
        != ("BPE", "ByteLevel", "ByteLevel")
        or any(
            (
                spec["normalizer"],
                spec["post_processor"],
                pre_tokenizer["add_prefix_space"],
                not pre_tokenizer["use_regex"],
            )
        )
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or not all(token["special"] for token in spec["added_tokens"])
    ):
        return False
    merged_tokens = [left + right for left, right in parse_bpe_merges(model)]
    base_vocab = model["vocab"].keys() - {
        token["content"] for token in spec["added_tokens"]
    }
    return base_vocab == {
        *map(chr, byte_alphabet()),
        *merged_tokens,
    } and merged_tokens == sorted(merged_tokens, key=model["vocab"].get)


def create_offset_encoder(tokenizer: Tokenizer) -> OffsetEncoder | ByteOffsetEncoder:
    """Return the fastest encoder that reproduces this tokenizer's ids and offsets."""
    spec = json.loads(tokenizer.to_str())
    return (
        ByteOffsetEncoder(spec)
        if _is_plain_byte_level(spec)
        else OffsetEncoder(tokenizer)
    )
