"""Splitting texts into words of letters and digits, as UTF-8 bytes.

One 256-byte table lower-cases A-Z and turns every other ASCII character that is
no letter or digit into a blank. Bytes from 128 on stay, so words in any script
survive without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

WORD_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                   for b in range(256))
# Bytes of text that are split at once.
PIECE_BYTES = 2**20


def word_pieces(text: bytes | None, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size; none for a missing text."""
    data, at = (text or b"").translate(WORD_TABLE), 0
    while at < len(data):
        stop = data.find(b" ", at + size)
        stop = len(data) if stop < 0 else stop
        yield data[at:stop].split()
        at = stop
