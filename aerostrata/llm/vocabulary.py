"""Helpers for tokenizer files in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. The content is serialized with the tasks, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def byte_alphabet() -> dict[int, int]:
    """Map a byte-level vocabulary's code points to bytes. Space and non-printable bytes are encoded from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def parse_bpe_merges(model: dict) -> list[list[str]]:
    """Return a BPE model's merges as token pairs in rank order. Older files store them as space-separated strings."""
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
