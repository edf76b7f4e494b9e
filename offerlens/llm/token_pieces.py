"""Encoding texts piece by piece inside Arrow functions.

The split patterns of byte-level BPE never join characters across a blank
that a visible character follows, so a text may be cut before each such blank
and the pieces encoded apart, with the same tokens as the whole.  Long texts
thus need no long encodings, and since few distinct pieces make up most of any
text, each is encoded once and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized

#: Pieces remembered by one worker; beyond that it starts afresh.
MOST_KEPT = 600_000
#: Characters of the texts, or unknown pieces, that are encoded in one batch.
BATCH_CHARS = 1_000_000

_ODD_SPACING = re.compile(r" \s")
_SAFE_BLANK = re.compile(r" (?=\S)")


def cut(text: str) -> list[str]:
    """The text cut at its safe blanks: pieces after the first lost their leading blank."""
    return _SAFE_BLANK.split(text) if text[-1:] == " " or _ODD_SPACING.search(text) else text.split(" ")


def batches(values: Iterable[Sized], most: int = BATCH_CHARS) -> Iterator[list]:
    """The values in lists of about equal total length; one longer value gets a list of its own."""
    batch: list = []
    size = 0
    for value in values:
        if batch and size + len(value) > most:
            yield batch
            batch, size = [], 0
        batch.append(value)
        size += len(value) + 1
    if batch:
        yield batch


class _Pieces(dict):
    """A place for what is known of each piece; new pieces get an empty one and are listed in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> list:
        self.new.append(piece)
        place = self[piece] = []
        return place


class PieceEncoder:
    """Looks up what ``encode_batch`` makes of each piece, encoding the unknown ones of many texts together.

    ``encode_batch`` returns a sequence of values per piece.
    """

    def __init__(self, encode_batch: Callable[[list[str]], Iterable[Sequence]], most_kept: int = MOST_KEPT):
        self.encode_batch, self.most_kept = encode_batch, most_kept
        self.first, self.rest = _Pieces(), _Pieces()

    def __call__(self, texts: list[str]) -> list[list[Sequence]]:
        """Per text the values of its pieces in order."""
        if len(self.first) + len(self.rest) > self.most_kept:
            self.first, self.rest = _Pieces(), _Pieces()
        found = []
        for text in texts:
            first, *rest = cut(text)
            found.append([self.first[first], *map(self.rest.__getitem__, rest)])
        for pieces, lead in ((self.first, ""), (self.rest, " ")):
            for batch in batches(pieces.new):
                for piece, values in zip(batch, self.encode_batch([lead + p for p in batch]), strict=True):
                    pieces[piece].extend(values)
            pieces.new = []
        return found
