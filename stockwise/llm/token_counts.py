"""Token counts of a byte-level BPE tokenizer file, by rank-synchronous merging of ragged arrays."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwise.llm.pretokens import pretoken_starts
from stockwise.llm.text_arrays import (SLICE_CHARS, code_points, map_texts, per_text, ragged_take,
                                       segment_sums, span_hashes)

NO_RANK = np.int32(2**31 - 1)
#: Distinct pieces whose counts a task remembers before it starts afresh.
REMEMBERED = 400_000
#: A worker's counter for each tokenizer file, kept from one task to the next.
_COUNTERS: dict[str, PieceCounter] = {}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@dataclass(frozen=True)
class Merges:
    """A tokenizer's merge table: sorted pair keys, with each pair's rank and merged symbol."""

    first: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: tuple[str, ...]

    @staticmethod
    def read(path: str) -> Merges:
        """From a ``tokenizers`` JSON file holding a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int32)
        order = np.argsort(pairs)
        return Merges(np.array([vocab[c] for c in byte_characters()], dtype=np.int32), pairs[order],
                      order.astype(np.int32), merged[order],
                      tuple(t["content"] for t in spec.get("added_tokens", []) if t.get("special")))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NO_RANK where the pair never merges."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_RANK)


def count_symbols(data: np.ndarray, lengths: np.ndarray, merges: Merges) -> np.ndarray:
    """Tokens of each byte sequence, all sequences merged in step.

    ``data`` holds the sequences one after another, none of them empty.  In
    each round every unfinished sequence applies its own lowest-ranked pair
    wherever that pair stands; only neighbours of a merge are ranked anew.
    """
    by_rank = np.empty(len(merges.ranks), dtype=np.int32)
    by_rank[merges.ranks] = merges.merged
    counts = lengths.astype(np.int64).copy()
    symbols = merges.first[data]
    owner = np.repeat(np.arange(len(lengths)), lengths)
    rank = np.full(len(symbols), NO_RANK, dtype=np.int32)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inner] = merges.look_up(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        sizes = np.diff(np.append(starts, len(symbols)))
        lowest = np.minimum.reduceat(rank, starts)
        going = lowest != NO_RANK
        if not going.all():
            kept = np.repeat(going, sizes)
            counts[owner[starts[~going]]] = sizes[~going]
            symbols, owner, rank = symbols[kept], owner[kept], rank[kept]
            sizes, lowest = sizes[going], lowest[going]
            if not len(symbols):
                break
        hit = rank == np.repeat(lowest, sizes)
        at = np.flatnonzero(hit)
        # In a stretch like "aaa" the pairs overlap: every other one merges, from the left.
        fresh = np.concatenate(([True], at[1:] != at[:-1] + 1))
        at = at[(np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]) % 2 == 0]
        symbols[at] = by_rank[rank[at]]
        gone = np.zeros(len(symbols), dtype=bool)
        gone[at + 1] = True
        stays = ~gone
        moved = at - np.arange(len(at))  # positions once the right-hand symbols are gone
        symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
        changed = np.zeros(len(symbols) + 1, dtype=bool)
        changed[moved] = changed[moved - 1] = True  # position -1 is the spare last one
        again = np.flatnonzero(changed[:-1])
        last = again == len(symbols) - 1
        rank[again[last]] = NO_RANK
        again = again[~last]
        same = owner[again] == owner[again + 1]
        rank[again[~same]] = NO_RANK
        again = again[same]
        rank[again] = merges.look_up(symbols[again], symbols[again + 1])
    return counts


class PieceCounter:
    """Counts tokens of pieces by hash, remembering a bounded number of them between slices."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int64)

    def count(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, example, where = np.unique(span_hashes(points, starts, ends), return_index=True,
                                           return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        old = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), dtype=bool)
        counts = np.zeros(len(hashes), dtype=np.int64)
        counts[old] = self.counts[at[old]]
        if not old.all():
            new = example[~old]
            lengths = ends[new] - starts[new]
            text = points[ragged_take(starts[new], lengths)]
            data = np.frombuffer(text.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)
            width = 1 + (text > 0x7F) + (text > 0x7FF) + (text > 0xFFFF)
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            counts[~old] = count_symbols(data, segment_sums(width, bounds), self.merges)
            if len(self.known) > REMEMBERED:
                self.known, self.counts = hashes, counts
            else:
                known = np.concatenate((self.known, hashes[~old]))
                order = np.argsort(known, kind="stable")
                self.known = known[order]
                self.counts = np.concatenate((self.counts, counts[~old]))[order]
        return counts[where]


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text: str = "text",
                 limit: int = 512, slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of the ``tokenizers`` library for the same file, whole
    texts, no tokens added.  A special token's string inside a text counts as
    that one token.  Null and empty texts have 0 tokens.  Repeated rows are
    counted each, and other columns are left out.
    """
    merges = Merges.read(tokenizer_file)
    special = re.compile("|".join(map(re.escape, merges.special))) if merges.special else None

    def work(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        counter = _COUNTERS.setdefault(tokenizer_file, PieceCounter(merges))
        cut = [special.split(t) for t in texts] if special else [[t] for t in texts]
        parts = [p for ps in cut for p in ps]
        owned = np.concatenate(([0], np.cumsum([len(ps) for ps in cut])))
        points, offsets = code_points(parts)
        starts = pretoken_starts(points, offsets)
        counts = counter.count(points, starts, np.append(starts[1:], len(points))) if len(starts) else starts
        # Each cut between two parts of a text is a special token.
        n = segment_sums(segment_sums(counts, per_text(starts, offsets)), owned) + np.diff(owned) - 1
        return pa.RecordBatch.from_arrays(
            [rows.column(id_col), pa.array([len(t.encode()) for t in texts], pa.int64()),
             pa.array(n, pa.int64()), pa.array(n > limit)],
            names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(id_col, text), work,
                     f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean", text, slice_chars)
