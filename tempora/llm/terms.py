"""Terms of a text: runs of characters that are not separators, A-Z lower-cased.

All separators are ASCII characters, so the bytes of a text are mapped once
and split; letters beyond ASCII are kept as they are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa

LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = LETTERS + string.digits


def term_table(kept: str) -> bytes:
    """Byte table that blanks every ASCII character but ``kept`` and lower-cases A-Z."""
    return bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in kept else 32 for b in range(256))


def batch_terms(texts: pa.Array, table: bytes) -> Iterator[list[bytes]]:
    """The terms of each whole text in order, repeats included; none for a null text."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").translate(table).split()
