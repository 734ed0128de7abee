"""Splitting whole texts into words as bytes.

A text is read in parts, so that a very long one needs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

PART = 1 << 22      # bytes split at a time


def separators(gaps: Iterable[int], stops: Iterable[int] = ()) -> bytes:
    """A table for ``words``: lower-cases A-Z, and turns the bytes ``gaps`` into spaces and
    ``stops`` into full stops."""
    table = bytearray(bytes(range(256)).lower())
    for mark, places in ((b" ", gaps), (b".", stops)):
        for i in places:
            table[i] = mark[0]
    return bytes(table)


def words(text: str | None, table: bytes, stops: bool = False) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, a list for each part; with ``stops`` each full stop is a word of
    its own.  Null has none."""
    data, at = (text or "").encode().translate(table), 0
    while at < len(data):
        end = data.find(b" ", at + PART) + 1 or len(data)
        part, at = data[at:end], end
        yield (part.replace(b".", b" . ") if stops else part).split()
