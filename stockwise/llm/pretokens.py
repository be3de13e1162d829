"""Splitting texts into the pieces that byte-level BPE encodes one by one.

The split equals that of this pattern, found without running a pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import numpy as np

from stockwise.llm.text_arrays import LETTER, SPACE, character_classes

_QUOTE = ord("'")


def pretoken_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece starts, in order; a piece ends where the next one starts.

    A piece is a stretch of one class (letters, numbers, white space, the
    rest).  The last white-space character before anything else stands apart,
    and if it is a plain space it opens the piece that follows.  An English
    contraction right behind a piece stands apart too.
    """
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kind = character_classes()[points]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    blank = kind == SPACE
    follows = np.zeros(n, dtype=bool)  # a white-space character with another kind right behind it
    follows[:-1] = blank[:-1] & ~blank[1:] & ~first[1:n]
    start |= follows
    opens = follows & (points == 32)
    start[1:] &= ~opens[:-1]
    quotes = np.flatnonzero((points == _QUOTE) & start)
    if len(quotes):
        _contractions(points, kind, first, start, quotes)
    return np.flatnonzero(start)


def _contractions(points, kind, first, start, quotes) -> None:
    """Split off 's 't 'm 'd 're 've 'll where a quote starts a piece of its own."""
    n = len(points)
    padded = np.concatenate((points, np.zeros(2, dtype=points.dtype)))
    one, two = padded[quotes + 1], padded[quotes + 2]
    within = ~first[np.minimum(quotes + 1, n)]
    single = within & np.isin(one, [ord(c) for c in "stmd"])
    double = np.zeros(len(quotes), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        double |= (one == ord(a)) & (two == ord(b))
    double &= within & ~first[np.minimum(quotes + 2, n)]
    for found, length in ((single, 2), (double, 3)):
        at = quotes[found]
        start[at + 1] = False
        rest = at + length
        rest = rest[rest < n]
        # What is left of the letters behind a contraction is a piece of its own.
        start[rest[(kind[rest] == LETTER)]] = True
