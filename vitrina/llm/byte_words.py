"""Words of UTF-8 texts, cut by one table of 256 bytes.

The table puts A-Z in lower case and blanks every ASCII character that is not
part of a word; bytes of other characters stay as they are.  Translating a text
and splitting it at blanks then gives its words without any decoding.
"""

from __future__ import annotations

import string
from collections.abc import Iterator


def word_table(characters: str) -> bytes:
    """A table whose words consist of ``characters`` and of all non-ASCII ones."""
    kept = {ord(c): ord(c.lower()) for c in characters}
    return bytes(kept.get(b, b if b > 127 else 32) for b in range(256))


LETTERS = word_table(string.ascii_letters)
LETTERS_AND_DIGITS = word_table(string.ascii_letters + string.digits)


def word_blocks(text: bytes | None, table: bytes, most_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in order, those of about ``most_bytes`` at a time; null has none."""
    text = (text or b"").translate(table)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + most_bytes)
        end = end if end >= 0 else len(text)
        yield text[at:end].split()
        at = end
