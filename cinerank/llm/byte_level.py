"""Byte-level tokenizer files, and places where a text can be cut without changing its tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

# A single space between two visible characters. Words start there in every byte-level tokenizer, and pieces too.
WORD_START = re.compile(r"(?<=\S) (?=\S)")


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 ones for themselves."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """Bytes of each id of a byte-level vocabulary."""
    byte_of = byte_characters()
    return {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items()}


def slices(text: str, size: int) -> Iterator[str]:
    """The text in slices of at least ``size`` characters, each but the first starting at a word start."""
    start = 0
    while len(text) - start > size and (cut := WORD_START.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
