"""Document fingerprints from Lempel-Ziv phrases.

Parsing a text the way a dictionary compressor does yields its phrases: each
is the shortest run of words not seen before.  Texts that compress well together
share phrases, so the resemblance of their phrase sets, estimated from
minimum-hash signatures, says how alike they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.text_arrays import (code_points, cut_long, mix, per_text, span_hashes, words,
                                       workers_import_package)

#: Positions of a signature; each holds 16 bits of the least hash dealt to it.
PLACES = 128
EMPTY = 0xFFFF
#: Characters parsed before their phrases are hashed together.
TOGETHER = 1_000_000
#: Longer words are parsed in parts of this length, so that text without spaces has phrases too.
WORD_CHARS = 16
_MASK = (1 << 61) - 1


def word_hashes(texts: list[str]) -> list[list[int]]:
    """A hash for each word of each text."""
    points, offsets = code_points(texts)
    starts, ends = cut_long(*words(points, offsets), WORD_CHARS)
    bounds = per_text(starts, offsets).tolist()
    hashes = (span_hashes(points, starts, ends) >> np.uint64(3)).tolist() if len(starts) else []
    return [hashes[a:b] for a, b in zip(bounds, bounds[1:])]


def add_phrases(hashes: list[int], phrases: set[int], begun: int = 0) -> int:
    """Parse words on from an unfinished phrase; new phrases are added by hash, the unfinished one is returned."""
    phrase = begun
    for word in hashes:
        phrase = (phrase * 1_000_003 + word) & _MASK
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = 0
    return phrase


def signatures(phrases: list[set[int]]) -> np.ndarray:
    """Minimum-hash signature of each phrase set."""
    sizes = [len(p) for p in phrases]
    owner = np.repeat(np.arange(len(phrases)), sizes)
    hashes = mix(np.concatenate([np.zeros(0, np.uint64), *(np.fromiter(p, np.uint64, len(p)) for p in phrases)]))
    least = np.full((len(phrases), PLACES), np.iinfo(np.uint64).max, dtype=np.uint64)
    place = (hashes % np.uint64(PLACES)).astype(np.int64)
    np.minimum.at(least.reshape(-1), owner * PLACES + place, hashes >> np.uint64(7))
    short = (mix(least) % np.uint64(EMPTY)).astype(np.uint16)
    short[least == np.iinfo(np.uint64).max] = EMPTY
    return short


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated resemblance (0 to 1) of the phrase sets behind two signatures, row by row; 1 for two empty ones."""
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    same = ((a == b) & (a != EMPTY)).sum(axis=1)
    return np.where(used > 0, same / np.maximum(used, 1), 1.0)


def fingerprint(texts: list[str]) -> np.ndarray:
    """Signature of each text."""
    found: list[set[int]] = []
    for own in word_hashes(texts):
        found.append(set())
        add_phrases(own, found[-1])
    return signatures(found)


def compare_in_order(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """For all texts but the last: the edited text, and the signatures of all texts and of the edited ones.

    The part before the edit is parsed once for both.
    """
    cuts = [len(t) - len(t) // 4 for t in texts]
    heads = [t[:c] for t, c in zip(texts, cuts)]
    news = [after[:len(t) - c] for t, c, after in zip(texts, cuts, texts[1:])]
    edited = [h + n for h, n in zip(heads, news)]
    own_words, edited_words = word_hashes(texts), word_hashes(edited)
    own, other = [], []
    for i, hashes in enumerate(own_words):
        phrases: set[int] = set()
        if i < len(edited):
            # Words agree up to the one that the cut may run through.
            shared = max(0, len(hashes) - len(hashes) // 2)
            while shared and hashes[:shared] != edited_words[i][:shared]:
                shared //= 2
            begun = add_phrases(hashes[:shared], phrases)
            other.append(phrases.copy())
            add_phrases(edited_words[i][shared:], other[-1], begun)
            add_phrases(hashes[shared:], phrases, begun)
        else:
            add_phrases(hashes, phrases)
        own.append(phrases)
    return edited, signatures(own), signatures(other)


def _in_order(docs: DataFrame, id_col: str, text: str, stretches: int) -> DataFrame:
    """Documents dealt into stretches of consecutive ids, each ending with a copy of the document behind it.

    Adds ``stretch`` and ``extra`` (the copy).  The last stretch is followed by
    the first document.  Only the bounds, a set number, reach the driver.
    """
    ids = docs.select(id_col)
    shares = [i / stretches for i in range(1, stretches)]
    cuts = sorted(set(ids.approxQuantile(id_col, shares, 0.25 / stretches))) if shares else []
    stretch = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>"),
                              lambda c: c <= F.col(id_col))) if cuts else F.lit(0)
    firsts = sorted(tuple(r) for r in ids.groupBy(stretch.alias("s")).agg(F.min(id_col)).collect())
    behind = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    copies = docs.sparkSession.createDataFrame(behind, f"`{id_col}` bigint, before int")
    own = F.struct(stretch.alias("stretch"), F.lit(False).alias("extra"))
    copy = F.struct(F.col("before").alias("stretch"), F.lit(True).alias("extra"))
    return (docs.join(F.broadcast(copies), id_col, "left")
            .withColumn("to", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))))
            .select(id_col, text, "to.*"))


def fingerprint_neighbours(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                           stretch: int = 4000, most: int = 10_000) -> DataFrame:
    """Fingerprints of each document and of an edited one, and how alike they and the next document's are.

    The edited text has the document's last quarter (rounded down) replaced by
    as many characters from the start of the next document in order of id; the
    first document follows the last.  Per document: id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.  Null texts count as empty; rows without an id have no
    place in the order and are left out; rows that share an id follow each
    other in order of text.

    Tasks work on ``stretch`` consecutive documents each, or on more where
    that would take more than ``most`` tasks.
    """
    workers_import_package(docs)
    rows = docs.select(id_col, F.coalesce(F.col(text), F.lit("")).alias(text)).where(F.col(id_col).isNotNull())
    stretches = min(most, rows.select(id_col).count() // stretch + 1)
    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = docs.schema[id_col].dataType

    def finish(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        edited, own, other = compare_in_order(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
             pa.array([m.tobytes().hex() for m in own[:-1]]), pa.array([m.tobytes().hex() for m in other]),
             pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))], names=names)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, stretch, chars, over = [], [], None, 0, False
        for batch in batches:
            for number, body, where, extra in zip(*(batch.column(c).to_pylist() for c in (id_col, text, "stretch", "extra"))):
                if where != stretch:
                    ids, texts, stretch, chars, over = [], [], where, 0, False
                if over:
                    continue  # one copy of the next document is enough
                ids.append(number)
                texts.append(body)
                chars += len(body)
                over = extra
                if len(texts) > 1 and (over or chars >= TOGETHER):
                    yield finish(ids, texts)
                    ids, texts, chars = ids[-1:], texts[-1:], len(body)

    return (_in_order(rows, id_col, text, stretches).repartition(stretches, "stretch")
            .sortWithinPartitions("stretch", "extra", id_col, text)
            .mapInArrow(work, f"`{id_col}` {kind.simpleString()}, n_chars bigint, edited_sha256 string, "
                              "fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
