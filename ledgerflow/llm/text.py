"""Byte-level text helpers shared by the operators.

Working on UTF-8 bytes keeps positions aligned while letters are lower-cased
or separators blanked, and is several times faster than working on ``str``.
"""

from __future__ import annotations

import pyarrow as pa

ASCII_LOWER = bytes(range(256)).lower()
# ASCII letters in lower case and digits stay, other ASCII becomes a space;
# every byte of a non-ASCII character stays.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in ASCII_LOWER)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null reads as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def code_points(text: bytes) -> int:
    """Number of characters in UTF-8 ``text``."""
    return len(text.decode("utf-8", "replace"))
