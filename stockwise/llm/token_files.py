"""Token ids in compressed files that can be searched: one wavelet matrix per shard.

A wavelet matrix keeps one plane of bits for each binary digit of the ids.  The
ids are sorted stably by each digit in turn, so counting bits leads from a
position in one plane to the same token's position in the next.  The planes take
no more room than the digits themselves and still answer which token stands at a
position, how often a token occurs before one, and where its n-th occurrence is.

Files are Parquet with a row for each shard, so they can lie in any store that
Spark writes to, and an interrupted job leaves no half-written shard behind.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.stats import running_total
from stockwise.llm.bpe_codec import PieceEncoder
from stockwise.llm.components import stored
from stockwise.llm.text_arrays import code_points, per_text, ragged_take, runs, segment_sums, workers_import_package

#: Tokens after which a shard ends with its document.
SHARD_TOKENS = 4_000_000
#: Bytes of a plane between two stored counts of its one bits.
BLOCK = 64
#: Tokens of distinct words that a worker remembers before it starts afresh.
REMEMBERED = 5_000_000
#: New words that the tokenizer gets as one text.
TOGETHER = 100
#: Letters of the Latin, Greek and Cyrillic scripts that are still one letter in lower case and when composed.
LETTERS = np.array([c.isalpha() and c.lower().isalpha() and len(c.lower()) == 1 and normalize("NFC", c) == c
                    for c in map(chr, range(0x530))] + [False])
#: How far each of these letters is from its lower case; 0 for other characters.
TO_LOWER = np.array([ord(chr(i).lower()) - i if letter else 0 for i, letter in enumerate(LETTERS)]).astype(np.uint32)
#: Characters encoded at a time: few enough for a processor's cache.
PART_CHARS = 150_000
SCHEMA = ("shard bigint, doc_ids array<bigint>, ends array<bigint>, size bigint, zeros array<bigint>, "
          "planes array<binary>, counts array<binary>")


class WaveletMatrix:
    """A sequence of non-negative integers as bit planes with counts of their one bits."""

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray], counts: list[np.ndarray]):
        self.size, self.zeros, self.planes, self.counts = size, zeros, planes, counts

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        rest = ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32)
        zeros, planes, counts = [], [], []
        for digit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            one = (rest >> digit & 1).astype(bool)
            packed = np.packbits(one)
            blocks = np.pad(np.bitwise_count(packed), (0, -len(packed) % BLOCK)).reshape(-1, BLOCK)
            planes.append(packed)
            counts.append(np.concatenate(([0], np.cumsum(blocks.sum(axis=1, dtype=np.int64)))).astype(np.uint32))
            low = np.flatnonzero(~one)  # unlike masks, positions take no longer where bits alternate
            zeros.append(len(low))
            rest = np.concatenate((rest[low], rest[np.flatnonzero(one)]))
        return cls(len(ids), zeros, planes, counts)

    def ids(self) -> np.ndarray:
        """The whole sequence, found by undoing the sorts from the last plane to the first."""
        values = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(values)
            values[zeros:] |= values.dtype.type(1 << digit)
            before[np.flatnonzero(~one)], before[np.flatnonzero(one)] = values[:zeros], values[zeros:]
            values = before
        return values.astype(np.uint32)

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """One bits of a plane before each position."""
        plane, block = self.planes[level], at // (8 * BLOCK)
        total = self.counts[level][block].astype(np.int64)
        byte = at // 8
        lengths = byte - block * BLOCK
        bits = np.bitwise_count(plane[ragged_take(block * BLOCK, lengths)])
        sums = np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))
        ends = np.cumsum(lengths)
        total += sums[ends] - sums[ends - lengths]
        last = np.append(plane, np.uint8(0))[byte]
        return total + np.bitwise_count(last >> (8 - at % 8).astype(np.uint8) & np.where(at % 8, 0xFF, 0).astype(np.uint8))

    def _bits(self) -> Iterator[tuple[int, int]]:
        return enumerate(reversed(range(len(self.planes))))

    def get(self, at: np.ndarray) -> np.ndarray:
        """The ids at these positions."""
        at, found = np.asarray(at, dtype=np.int64), np.zeros(len(at), dtype=np.uint32)
        for level, digit in self._bits():
            before = self._ones(level, at)
            one = (self.planes[level][at // 8] >> (7 - at % 8).astype(np.uint8) & 1).astype(bool)
            found |= one.astype(np.uint32) << np.uint32(digit)
            at = np.where(one, self.zeros[level] + before, at - before)
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token between two positions stand behind the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level, digit in self._bits():
            before = self._ones(level, np.array([start, end])).tolist()
            start, end = ((self.zeros[level] + before[0], self.zeros[level] + before[1]) if token >> digit & 1
                          else (start - before[0], end - before[1]))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token between two positions."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """All positions of a token between two positions, in order."""
        at = np.arange(*self._range(token, start, self.size if end is None else end))
        for level, digit in reversed(list(self._bits())):
            one = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            wanted = one if token >> digit & 1 else ~one
            at = np.flatnonzero(wanted)[at - (self.zeros[level] if token >> digit & 1 else 0)]
        return at


class WordEncoder(PieceEncoder):
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that drop white space and never join characters on
    both sides of it, nor a letter with an ASCII digit or mark beside it,
    quotes apart.  Words are cut there too, since far fewer are distinct
    without what surrounds them.

    Where the tokenizer puts letters in lower case and keeps them together,
    words of letters only are lower-cased before they are looked up, and go
    to its model without the steps that would leave them as they are.
    """

    remembered = REMEMBERED

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        whole = {c for content in added for c in content}
        self.marks = np.array([33 <= i < 127 and not chr(i).isalpha() and chr(i) not in whole | {"'"} for i in range(128)])
        self.for_letters = None if any(map(str.isalpha, added)) else self._letter_tokenizer()
        self.forget()

    def _letter_tokenizer(self):
        """The tokenizer's model for lower-case words of letters, or None if the tokenizer treats these otherwise."""
        from tokenizers import Tokenizer, pre_tokenizers

        letters = np.flatnonzero(LETTERS)
        word, lower = "".join(map(chr, letters)), "".join(map(chr, (letters + TO_LOWER[letters].astype(np.int32))))
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        if (not normalizer or not splitter or normalizer.normalize_str(word) != lower
                or splitter.pre_tokenize_str(lower) != as_bytes.pre_tokenize_str(lower)):
            return None
        simple = Tokenizer(self.tokenizer.model)
        simple.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        return simple

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of each text's own."""
        points, offsets = code_points(texts)
        letter, mark = LETTERS.take(points, mode="clip"), self.marks.take(points, mode="clip")
        cuts = 1 + np.flatnonzero(letter[:-1] & mark[1:] | mark[:-1] & letter[1:])
        starts, ends = runs((points != 32) & (points != 10), np.concatenate((offsets, cuts)))
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        if self.for_letters:
            mixed = np.flatnonzero(~_all_true(letter, starts, ends))
            kept = ragged_take(starts[mixed], ends[mixed] - starts[mixed])
            lower = points + TO_LOWER.take(points, mode="clip")
            lower[kept] = points[kept]
            points = lower
        ids, counts = self.encode(points, starts, ends)
        return ids, segment_sums(counts, per_text(starts, offsets))

    def encode_new(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(lengths)
        starts, counts = ends - lengths, np.zeros(len(lengths), dtype=np.int64)
        letters = _all_true(LETTERS.take(text, mode="clip"), starts, ends) & bool(self.for_letters)
        found = []
        for some, simple in ((np.flatnonzero(letters), True), (np.flatnonzero(~letters), False)):
            if len(some):
                ids, counts[some] = self._ask(text[ragged_take(starts[some], lengths[some])], lengths[some], simple)
                found.append((some, ids))
        out = np.empty(int(counts.sum()), dtype=np.int32)
        first = np.cumsum(counts) - counts
        for some, ids in found:
            out[ragged_take(first[some], counts[some])] = ids
        return out, counts

    def _ask(self, text: np.ndarray, lengths: np.ndarray, simple: bool) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of words given one after another, and how many each has."""
        ends = np.cumsum(lengths + 1)
        spaced = np.insert(text, np.cumsum(lengths), 32).tobytes().decode("utf-32-le")
        bounds = np.concatenate(([0], ends[TOGETHER - 1:-1:TOGETHER], ends[-1:])).tolist()
        parts = [spaced[a:b] for a, b in zip(bounds, bounds[1:])]
        if simple:
            found = self.for_letters.encode_batch(parts, add_special_tokens=False)
            word = np.array([w for f in found for w in f.word_ids], dtype=np.int64)
            word += np.repeat(np.arange(len(found)) * TOGETHER, [len(f) for f in found])
        else:
            found = self.tokenizer.encode_batch(parts, add_special_tokens=False)
            at = np.concatenate([np.array(f.offsets, dtype=np.int64).reshape(-1, 2)[:, 0] + a for f, a in zip(found, bounds)])
            word = np.searchsorted(ends, at, side="right")
        return np.array([i for f in found for i in f.ids], dtype=np.int32), np.bincount(word, minlength=len(lengths))


def _all_true(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether every flag of a span is true, for each span."""
    true = np.concatenate(([0], np.cumsum(flags, dtype=np.int32)))
    return true[ends] - true[starts] == ends - starts


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """A worker's encoder, kept with the words it knows from one task to the next."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1, id_col: str = "doc_id",
                      text: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode documents in ascending order of id into files under ``path``, each document closed by ``end_id``.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library whose
    tokenizer drops white space.  Null texts count as empty and hold only the
    end id.  Rows without an id come first; rows that share an id follow each
    other.  A shard ends with the document that brings it to ``shard_tokens``.
    An existing folder is not overwritten.
    """
    definition = Path(tokenizer_file).read_text()
    names = [f.split(" ")[0] for f in SCHEMA.split(", ")]

    def shard(rows: list[int], numbers: list[int | None], ids: list[np.ndarray], lengths: list[int]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(ids))
        columns = [rows[0], numbers, np.cumsum(lengths).tolist(), matrix.size, matrix.zeros,
                   [p.tobytes() for p in matrix.planes], [c.tobytes() for c in matrix.counts]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()),
                 pa.list_(pa.binary()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], names=names)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        rows, numbers, ids, lengths, held = [], [], [], [], 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            of_row, of_doc = batch.column("row").to_pylist(), batch.column("id").to_pylist()
            start, chars = 0, 0
            for i, t in enumerate(texts):
                chars += len(t)
                if chars < PART_CHARS and i < len(texts) - 1:
                    continue
                flat, own = encoder.encode_texts(texts[start:i + 1])
                flat = np.insert(flat, np.cumsum(own), end_id)
                rows += of_row[start:i + 1]
                numbers += of_doc[start:i + 1]
                lengths += (own + 1).tolist()
                ids.append(flat)
                held, start, chars = held + len(flat), i + 1, 0
                if held >= shard_tokens:
                    yield shard(rows, numbers, ids, lengths)
                    rows, numbers, ids, lengths, held = [], [], [], [], 0
        if rows:
            yield shard(rows, numbers, ids, lengths)

    workers_import_package(docs)
    numbered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
    (numbered.repartitionByRange("id", "row").sortWithinPartitions("id", "row").mapInArrow(work, SCHEMA)
     .write.option("parquet.block.size.row.check.min", 1).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the document's ids, the end id included, as little-endian
    unsigned 32-bit integers.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    order = [F.col("doc_ids")[0], F.col("shard")]
    sizes = running_total(shards.select("shard", "size", order[0].alias("first"), F.lit(0).alias("all")), ["all"],
                          [F.col("first"), F.col("shard")], F.col("size"))
    starts = stored(sizes.select("shard", (F.col("_run") - F.col("size")).cast("bigint").alias("start")))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = _matrix(row).ids().astype("<u4")
                ends = row.column("ends").values.slice(*_span(row.column("ends"))).to_numpy()
                docs = row.column("doc_ids").values.slice(*_span(row.column("doc_ids")))
                starts = np.concatenate(([0], ends[:-1]))
                first = row.column("start")[0].as_py()
                for at in range(0, len(ends), 5000):  # bounded batches of ids
                    a, b = starts[at:at + 5000], ends[at:at + 5000]
                    own = ids[a[0]:b[-1]].tobytes()
                    offsets = np.concatenate((a[:1], b)) * 4 - a[0] * 4
                    yield pa.RecordBatch.from_arrays(
                        [docs.slice(at, 5000), pa.array(a + first), pa.array(b - a),
                         pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(a), [
                             None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(own)]).cast(pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    workers_import_package(shards)
    return (shards.join(starts, "shard")
            .mapInArrow(work, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def _span(column: pa.ListArray) -> tuple[int, int]:
    offsets = column.offsets.to_pylist()
    return offsets[0], offsets[1] - offsets[0]


def _matrix(row: pa.RecordBatch) -> WaveletMatrix:
    value = {c: row.column(c)[0].as_py() for c in ("size", "zeros", "planes", "counts")}
    return WaveletMatrix(value["size"], value["zeros"], [np.frombuffer(p, np.uint8) for p in value["planes"]],
                         [np.frombuffer(c, np.uint32) for c in value["counts"]])


def find_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """Every occurrence of the given ids: ``token``, ``doc_id`` and ``position`` in the document, from 0.

    Only the planes are searched; no text is decoded.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                matrix, ends = _matrix(row), np.array(row.column("ends")[0].as_py())
                docs = pa.array(row.column("doc_ids")[0].as_py(), pa.int64())
                for token in tokens:
                    at = matrix.find(token)
                    which = np.searchsorted(ends, at, side="right")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), token)), docs.take(pa.array(which)),
                         pa.array(at - np.concatenate(([0], ends))[which])], names=["token", "doc_id", "position"])

    shards = spark.read.schema(SCHEMA).parquet(path)
    workers_import_package(shards)
    return shards.mapInArrow(work, "token bigint, doc_id bigint, position bigint")
