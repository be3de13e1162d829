"""Texts as flat numpy arrays: character classes, tokens and their hashes.

Operators that run Python on executors get their rows through ``map_texts``,
which hands over slices of a bounded number of characters, so a task's memory
does not depend on how many rows its partition or Arrow batch holds.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
SLICE_CHARS = 1_500_000

_BASE = 0x9E3779B97F4A7C15 | 1


def workers_import_package(df: DataFrame) -> None:
    """Let Python workers find this package where it is not installed but only on the driver's path."""
    folder = str(Path(__file__).resolve().parents[2])
    environment = df.sparkSession.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if folder not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, (known, folder)))


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch, list[str]], pa.RecordBatch],
              schema: str | StructType, text: str = "text", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """``work(rows, texts)`` over slices of ``docs``; null texts arrive as empty strings.

    A slice ends once it holds ``slice_chars`` characters; one text is never cut.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            start, held = 0, 0
            for i, t in enumerate(texts):
                held += len(t)
                if held >= slice_chars or i == len(texts) - 1:
                    yield work(batch.slice(start, i + 1 - start), texts[start:i + 1])
                    start, held = i + 1, 0

    workers_import_package(docs)
    return docs.mapInArrow(run, schema)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points in one array, and the n + 1 offsets where each text starts."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return points, offsets


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point."""
    import regex

    table = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for match in regex.finditer(pattern, every):
            first, last = ord(every[match.start()]), ord(every[match.end() - 1])
            table[first:last + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


_POWERS: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each; longer ones replace those kept."""
    if not _POWERS or len(_POWERS[0]) < size:
        size = max(1 << 21, 1 << size.bit_length())
        _POWERS.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``points[start:end]``; equal spans have equal hashes anywhere.

    One running polynomial sum over the whole array gives every span's hash
    by a subtraction.
    """
    power, inverse = _powers(len(points) + 1)
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    spread = (points.astype(np.uint64) + np.uint64(0x1F123BB5)) * np.uint64(0xA24BAED4963EE407)
    spread ^= spread >> np.uint64(29)
    spread *= power[:len(points)]
    np.cumsum(spread, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def runs(flags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true flags; a stretch never crosses a text's end."""
    edge = np.zeros(len(flags) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], flags))
    after = np.concatenate((flags, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends


def words(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the words: stretches without space, tab, line feed, vertical tab, form feed, return."""
    blank = (points == 32) | ((points >= 9) & (points <= 13))
    return runs(~blank, offsets)


def cut_long(starts: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The spans, those longer than ``most`` cut into parts of that length."""
    if not len(starts) or (ends - starts).max() <= most:
        return starts, ends
    parts = -(-(ends - starts) // most)
    cut = np.repeat(starts, parts) + most * ragged_take(np.zeros_like(parts), parts)
    return cut, np.minimum(cut + most, np.repeat(ends, parts))


def per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For spans in order of start: n + 1 positions, text i owning spans ``out[i]:out[i + 1]``."""
    return np.searchsorted(starts, offsets)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i; 0 where that is empty."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other characters unchanged."""
    return points + ((points >= 65) & (points <= 90)).astype(np.uint32) * np.uint32(32)


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every span, one span after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    firsts = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - firsts, lengths)
