"""Byte-level BPE encoding and decoding by rank file, with a segment tree over byte positions.

Each piece of text has a segment tree whose leaves are its byte positions.  A
leaf holds the rank of the pair that starts there, and every inner node the
leftmost minimum below it, so the root names the next merge.  A merge changes
three leaves, each with a logarithmic number of updates.  Pieces of similar
length are worked on together: their trees are the rows of one array.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwise.llm.pretokens import pretoken_starts
from stockwise.llm.text_arrays import (SLICE_CHARS, code_points, map_texts, per_text, ragged_take,
                                       segment_sums, span_hashes)

NEVER = np.int64(2**62)
#: Tokens of distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 1_500_000
#: First bits of a hash that say where an encoder remembers its piece.
PLACE_BITS = 22
#: A worker's encoder for each rank file, kept from one task to the next.
_ENCODERS: dict[str, PieceEncoder] = {}
#: Array cells that one group of segment trees may take.
TREE_CELLS = 4_000_000


@dataclass(frozen=True)
class Ranks:
    """A rank file as arrays: the id of each byte, and the id that each mergeable pair of ids becomes."""

    single: np.ndarray
    pairs: np.ndarray
    ids: np.ndarray
    tokens: tuple[bytes, ...]

    @staticmethod
    def read(path: str) -> Ranks:
        with open(path, "rb") as f:
            rank = {base64.b64decode(t): int(r) for t, r in (line.split() for line in f if line.strip())}
        # Any two tokens whose joined bytes are a token may merge, whichever way they were built.
        pairs = {rank[t[:i]] << 32 | rank[t[i:]]: r for t, r in rank.items()
                 for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank}
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        order = np.argsort(keys)
        tokens = [b""] * (max(rank.values()) + 1)
        for t, r in rank.items():
            tokens[r] = t
        return Ranks(np.array([rank[bytes([b])] for b in range(256)], dtype=np.int64), keys[order],
                     np.fromiter(pairs.values(), np.int64, len(pairs))[order], tuple(tokens))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ids[at], NEVER)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def merge_rows(data: np.ndarray, lengths: np.ndarray, width: int, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of byte sequences of 2 to ``width`` bytes (a power of two), and how many each has.

    One segment tree a row: node 1 is the root, nodes ``width`` onwards are
    the leaves.  A key is rank times ``width`` plus position, so equal ranks
    go by position and the minimum is the leftmost one.
    """
    n = len(lengths)
    at = np.arange(width)
    live = at < lengths[:, None]
    symbol = np.zeros((n, width + 1), dtype=np.int64)
    symbol[:, :-1][live] = ranks.single[data]
    after = np.tile(np.arange(1, width + 2), (n, 1))
    before = np.tile(np.arange(-1, width), (n, 1))
    tree = np.full((n, 2 * width), NEVER, dtype=np.int64)
    paired = at < lengths[:, None] - 1
    rank = ranks.look_up(symbol[:, :-1][paired], symbol[:, 1:][paired])
    tree[:, width:][paired] = np.where(rank == NEVER, NEVER, rank * width + np.broadcast_to(at, (n, width))[paired])
    for level in range(width.bit_length() - 2, -1, -1):
        low = 1 << level
        tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])

    def put(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray | np.int64) -> None:
        node = leaf + width
        tree[rows, node] = value
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def rank_pair(rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        found = ranks.look_up(symbol[rows, left], symbol[rows, right])
        found[right >= lengths[rows]] = NEVER
        put(rows, left, np.where(found == NEVER, NEVER, found * width + left))

    rows = np.flatnonzero(tree[:, 1] != NEVER)
    while len(rows):
        best = tree[rows, 1]
        left = best % width
        right = after[rows, left]
        follower = after[rows, right]
        symbol[rows, left] = best // width
        live[rows, right] = False
        after[rows, left] = follower
        before[rows, np.minimum(follower, width)] = left
        put(rows, right, NEVER)
        rank_pair(rows, left, follower.clip(max=width))
        previous = before[rows, left]
        has = previous >= 0
        if has.any():
            rank_pair(rows[has], previous[has], left[has])
        rows = rows[tree[rows, 1] != NEVER]
    return symbol[:, :-1][live], live.sum(axis=1)


def encode_pieces(data: np.ndarray, lengths: np.ndarray, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each byte sequence, one after another, and how many each has."""
    starts = np.cumsum(lengths) - lengths
    counts = np.ones(len(lengths), dtype=np.int64)
    width_of = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    found = [(np.flatnonzero(width_of == 1), ranks.single[data[starts[width_of == 1]]])]
    for width in np.unique(width_of[width_of > 1]).tolist():
        members = np.flatnonzero(width_of == width)
        step = max(1, TREE_CELLS // (6 * width))
        for i in range(0, len(members), step):
            some = members[i:i + step]
            ids, counts[some] = merge_rows(data[ragged_take(starts[some], lengths[some])], lengths[some], width, ranks)
            found.append((some, ids))
    out = np.empty(int(counts.sum()), dtype=np.int64)
    first = np.cumsum(counts) - counts
    for some, ids in found:
        out[ragged_take(first[some], counts[some])] = ids
    return out, counts


class PieceEncoder:
    """Encodes pieces by hash, remembering a bounded number of tokens between slices.

    Each hash has one place in a table, given by its first bits, where a newer
    piece takes over from an older one.  So looking up and remembering take no
    longer the more pieces are known.
    """

    remembered = REMEMBERED

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(1 << PLACE_BITS, dtype=np.uint64)
        self.first = np.zeros(1 << PLACE_BITS, dtype=np.int32)
        self.counts = np.zeros(1 << PLACE_BITS, dtype=np.int32)
        self.ids, self.size = np.zeros(0, dtype=np.int32), 0

    def encode(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every piece in order, and how many each piece has."""
        if self.size > self.remembered:
            self.forget()
        hashes = span_hashes(points, starts, ends)
        place = (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
        first, counts = self.first[place], self.counts[place]
        missed = np.flatnonzero(self.known[place] != hashes)
        if len(missed):
            _, example, where = np.unique(hashes[missed], return_index=True, return_inverse=True)
            new = missed[example]
            lengths = ends[new] - starts[new]
            ids, own = self.encode_new(points[ragged_take(starts[new], lengths)], lengths)
            begin = self.remember(ids) + np.cumsum(own) - own
            first[missed], counts[missed] = begin[where], own[where]
            at = place[new]
            self.known[at], self.first[at], self.counts[at] = hashes[new], begin, own
        return self.ids[ragged_take(first, counts)], counts

    def remember(self, ids: np.ndarray) -> int:
        """Keep token ids behind those already kept; returns where they begin."""
        begin, self.size = self.size, self.size + len(ids)
        if self.size > len(self.ids):
            self.ids = np.concatenate((self.ids[:begin], np.empty(2 * self.size - begin, dtype=np.int32)))
        self.ids[begin:self.size] = ids
        return begin

    def encode_new(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces met for the first time, given as code points one after another, and how many each has."""
        data = np.frombuffer(text.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)
        width = 1 + (text > 0x7F) + (text > 0x7FF) + (text > 0xFFFF)
        return encode_pieces(data, segment_sums(width, np.concatenate(([0], np.cumsum(lengths)))), self.ranks)


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text: str = "text",
           slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Per document: id, and ``token_ids`` (array of int), the whole text encoded.

    Ids equal those of the ``tiktoken`` library with the same rank file and no
    special tokens.  Null and empty texts give an empty array.  Repeated rows
    are encoded each, and other columns are left out.
    """
    ranks = Ranks.read(rank_file)

    def work(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        encoder = _ENCODERS.setdefault(rank_file, PieceEncoder(ranks))
        points, offsets = code_points(texts)
        starts = pretoken_starts(points, offsets)
        ids, counts = (encoder.encode(points, starts, np.append(starts[1:], len(points))) if len(starts)
                       else (np.zeros(0, dtype=np.int32), starts))
        bounds = np.concatenate(([0], np.cumsum(segment_sums(counts, per_text(starts, offsets)))))
        return pa.RecordBatch.from_arrays(
            [rows.column(id_col), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))],
            names=[id_col, "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(id_col, text), work, f"`{id_col}` {kind}, token_ids array<int>", text, slice_chars)


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Per row: id, and ``data`` (binary), the bytes that the token ids stand for; null ids give no bytes.

    Bytes, not text: any ids can be decoded, also those that end inside a character.
    """
    tokens = Ranks.read(rank_file).tokens
    sizes = np.array([len(t) for t in tokens], dtype=np.int64)
    firsts = np.cumsum(sizes) - sizes
    joined = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.column(ids):
                own = row.values.to_numpy(zero_copy_only=False).astype(np.int64) if row.is_valid else sizes[:0]
                out.append(joined[ragged_take(firsts[own], sizes[own])].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(out, pa.binary())], names=[id_col, "data"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids).mapInArrow(work, f"`{id_col}` {kind}, data binary")


def round_trip_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``n_tokens``, and SHA-256 of its ids (decimal, joined by commas) and of its decoded bytes."""
    ranks = Ranks.read(rank_file)
    names = np.array([str(i) for i in range(len(ranks.tokens))], dtype=object)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows = [r.values.to_numpy(zero_copy_only=False) for r in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array([len(r) for r in rows], pa.int64()),
                 pa.array([hashlib.sha256(",".join(names[r].tolist()).encode()).hexdigest() for r in rows]),
                 pa.array([hashlib.sha256(ranks.decode(r.tolist())).hexdigest() for r in rows])],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return encode(docs, rank_file, id_col, text).mapInArrow(
        work, f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
