"""Documents whose word n-gram sets overlap, by vertical partitioning.

N-grams have a global order, that of their hashes.  Cutting it into fragments
splits every document's set the same way.  Two sets that differ in few n-grams
agree entirely on some fragment once there are more fragments than
differences, so documents that share a whole fragment are the only ones to
compare.  With half as many fragments again, each document can leave out those
that most others have: a passage that many documents share brings none together.  Their overlap is counted fragment by fragment and summed per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.components import connect, stored
from stockwise.llm.text_arrays import (code_points, lower_ascii, map_texts, mix, per_text, ragged_take, span_hashes,
                                       words)
from stockwise.session import materialise

#: 64-bit words of a set's parity sketch.
SKETCH = 16
#: Coarse fragments over which the overlap of a pair is counted.
PARTS = 4
#: Members of a fragment up to which comparing all of them takes less than connecting them in turns.
LARGE = 64


def ngram_sets(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes in ascending order, and the bounds of each text's own.

    Letters A-Z count as lower case.  A text with fewer words than ``length``
    has its whole word sequence as one n-gram; one without words has none.
    """
    points, offsets = code_points(texts)
    starts, ends = words(points, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    own = span_hashes(lower_ascii(points), starts, ends)
    bounds = per_text(starts, offsets)
    count = np.diff(bounds)
    grams = own.copy()
    for i in range(1, min(length, len(own))):
        grams[:len(own) - i] = mix(grams[:len(own) - i] * np.uint64(3) + own[i:])
    last = np.repeat(bounds[1:], count) - np.arange(len(own))  # words from here to the text's end
    whole = last >= length
    for i in np.flatnonzero((count > 0) & (count < length)).tolist():
        a, b = bounds[i], bounds[i + 1]
        value = np.uint64(b - a)
        for h in own[a:b]:
            value = mix(np.array([value]) * np.uint64(5) + h)[0]
        grams[a], whole[a] = value, True
    sizes = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    grams = grams[whole]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        grams[a:b].sort()
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = grams[1:] != grams[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(grams)]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return grams[fresh], kept[bounds]


def set_digests(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 63-bit number for each set; equal sets have equal numbers."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)))
    total = sums[bounds[1:]] - sums[bounds[:-1]]
    return (mix(total + np.diff(bounds).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def parity_sketches(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, which of its hash ranges hold an odd number of n-grams: two sets differ in as many at least."""
    bits = 64 * SKETCH
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = owner * bits + (grams >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
    odd = (np.bincount(place, minlength=(len(bounds) - 1) * bits) % 2).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(-1, SKETCH)


def fine_sketches(grams: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Parity sketches with about a bit for each n-gram, for sets too large for the common size; else empty."""
    out = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        bits = 1 << (b - a).bit_length() if b - a > 32 * SKETCH else 0
        odd = np.bincount((grams[a:b] % np.uint64(max(bits, 1))).astype(np.int64), minlength=bits)[:bits] % 2
        out.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return out


@dataclass(frozen=True)
class Overlap:
    """Pairs link when ``parts * |intersection| >= wanted * |union|``."""

    length: int
    wanted: int
    parts: int

    def differences(self, total: int | np.ndarray | Column) -> int | np.ndarray | Column:
        """At most so many n-grams differ between two linked sets with ``total`` n-grams together (rounded down)."""
        return total * (self.parts - self.wanted) // (self.parts + self.wanted)

    def signatures(self, grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A number for each fragment of each set, the set it belongs to, the way it was cut, and the fragments to spare.

        Sets of similar size are cut alike.  A set that may link with larger
        ones of the next size class is cut their way too.  Any linked pair
        agrees on more than ``spare`` fragments, so each set can do without
        ``spare`` of them, less those without n-grams, if all sets leave out
        the ones that most sets have.  Where the fragments agreed on may all be
        without n-grams, the first n-grams of a set have numbers too, one more
        than may differ: the first that a linked pair has in common is there.
        """
        size = np.diff(bounds)
        lows = [1]
        while lows[-1] <= size.max(initial=0):
            lows.append(max(lows[-1] + 1, lows[-1] * 3 // 2))
        lows = np.array([*lows, max(lows[-1] + 1, lows[-1] * 3 // 2)])
        own = np.searchsorted(lows, size, side="right") - 1
        found = []
        for step in (0, 1):
            level = own + step
            used = size > 0
            if step:
                used &= size * self.parts >= lows[np.minimum(level, len(lows) - 1)] * self.wanted
            most = self.differences(2 * (lows[np.minimum(level + 1, len(lows) - 1)] - 1))
            used &= most > 0  # without room for differences only equal sets link
            spare = most // 2  # a passage that many documents share fills no more of their fragments
            cuts = most + spare + 1
            owner = np.repeat(np.arange(len(size)), np.where(used, size, 0))
            if not len(owner):
                continue
            mine = grams[np.repeat(used, size)]
            fragment = ((mine >> np.uint64(32)) * cuts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1]))))
            sums = np.add.reduceat(mix(mine), first)
            whose, which = owner[first], fragment[first]
            empty = cuts - np.bincount(whose, minlength=len(size))
            ahead = np.where(used & (empty > spare), np.minimum(size, most + 1), 0)
            sums = np.append(sums, mix(grams[ragged_take(bounds[:-1], ahead)]))
            whose, which = np.append(whose, np.repeat(np.arange(len(size)), ahead)), np.append(which, np.repeat(cuts, ahead))
            number = mix(sums + mix((level[whose] * 1_000_003 + which).astype(np.uint64))).astype(np.int64)
            found.append((number, whose, np.full(len(whose), step), np.maximum(spare - empty, 0)[whose]))
        if not found:
            return (np.zeros(0, np.int64),) * 4
        return tuple(map(np.concatenate, zip(*found)))


def _compare(pairs: DataFrame, sets: DataFrame, rule: Overlap) -> DataFrame:
    """The rows of ``pairs`` (a, b and others) that sizes and parity sketches do not rule out."""
    sides = [sets.select(F.col("digest").alias(c), F.col("size").alias(f"{c}_size"), F.col("sketch").alias(f"{c}_sketch"))
             for c in "ab"]
    return (pairs.join(sides[0], "a").join(sides[1], "b").where(_possible(rule))
            .select(*pairs.columns, "a_size", "b_size", _apart().alias("apart")))


def _apart() -> Column:
    """Hash ranges in which one of two sets has an odd and the other an even number of n-grams."""
    return sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH)), F.lit(0))


def _possible(rule: Overlap) -> Column:
    total = F.col("a_size") + F.col("b_size")
    return ((F.least("a_size", "b_size") * rule.parts >= F.greatest("a_size", "b_size") * rule.wanted)
            & (_apart() * (rule.parts + rule.wanted) <= total * (rule.parts - rule.wanted)))


def _verify(pairs: DataFrame, docs: DataFrame, sets: DataFrame, rule: Overlap, text: str, repeats: bool) -> DataFrame:
    """The pairs that link: overlaps counted per fragment of the n-gram order, then summed per pair.

    ``repeats`` tells whether several rows of ``docs`` have the same id.
    """
    fine = [sets.select(F.col("digest").alias(c), F.col("fine").alias(f"{c}_fine")) for c in "ab"]
    short = F.least(F.size("a_fine"), F.size("b_fine"))
    folded = [F.when((short > 0) & (F.size(c) == 2 * short), F.zip_with(
        F.slice(c, 1, short), F.slice(c, short + 1, short), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(c))
        for c in ("a_fine", "b_fine")]  # a sketch twice as long becomes as long as the other
    apart = F.aggregate(F.zip_with("a_fine", "b_fine", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                        lambda total, x: total + x)
    sketched = pairs.join(fine[0], "a").join(fine[1], "b")
    pairs = stored(sketched.withColumns({"a_fine": folded[0], "b_fine": folded[1]}).where(
        (F.size("a_fine") != F.size("b_fine"))
        | (apart * (rule.parts + rule.wanted) <= (F.col("a_size") + F.col("b_size")) * (rule.parts - rule.wanted)))
        .drop("a_fine", "b_fine"))
    asked = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    wanted = stored(sets.join(asked, "digest").select("unit", "digest"))  # its size is known, so few ids reach the texts by broadcast

    def cut(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        grams, bounds = ngram_sets(texts, rule.length)
        part = (grams >> np.uint64(62)).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        counts = np.bincount(owner * PARTS + part, minlength=len(texts) * PARTS)
        ends = np.concatenate(([0], np.cumsum(counts)))
        digest = np.repeat(rows.column("digest").to_numpy(zero_copy_only=False), PARTS)
        own = np.repeat(set_digests(grams, bounds), PARTS) == digest  # not another text under the same id
        return pa.RecordBatch.from_arrays(
            [pa.array(digest), pa.array(np.tile(np.arange(PARTS, dtype=np.int32), len(texts))),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))],
            names=["digest", "part", "grams"]).filter(pa.array(own))

    parts = map_texts(docs.join(wanted, "unit").select("digest", text), cut, "digest bigint, part int, grams array<bigint>", text)
    parts = materialise(parts.dropDuplicates(["digest", "part"]) if repeats else parts)
    left = parts.select(F.col("digest").alias("a"), "part", F.col("grams").alias("a_grams"))
    right = parts.select(F.col("digest").alias("b"), "part", F.col("grams").alias("b_grams"))
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    every = F.explode(F.array(*[F.lit(i) for i in range(PARTS)]))
    return (pairs.withColumn("part", every).join(left, ["a", "part"]).join(right, ["b", "part"])
            .groupBy("a", "b", "a_size", "b_size").agg(F.sum(shared).alias("shared"))
            .where(F.col("shared") * (rule.parts + rule.wanted) >= (F.col("a_size") + F.col("b_size")) * rule.wanted)
            .select("a", "b"))


def shared_fragments(fragments: DataFrame) -> DataFrame:
    """The rows whose fragment belongs to different sets, with its number of rows as ``spread``.

    A window, not a join with totals: fragments are by far the largest table here, and so are dealt out only once.
    """
    same = Window.partitionBy("fragment")
    return (fragments.select("*", F.count("*").over(same).alias("spread"), F.min("digest").over(same).alias("_low"),
                             F.max("digest").over(same).alias("_high"))
            .where("_low < _high").drop("_low", "_high"))


def _unconnected(members: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """The members of fragments whose members are not all connected, with their component.

    Adds what holds for the fragment: its number of members ``n``, its
    ``largest`` component with ``most`` of them, and one of these to ``meet``,
    another one each turn.
    """
    placed = stored(members.select("fragment", "digest").join(groups.withColumnRenamed("node", "digest"), "digest"))
    order = F.xxhash64("digest", F.lit(turn))
    parts = placed.groupBy("fragment", "component").agg(F.count("digest").alias("count"), F.min(F.struct(
        order.alias("order"), "digest")).alias("first"))
    top = F.max(F.struct("count", "first", "component")).alias("top")
    split = parts.groupBy("fragment").agg(F.sum("count").alias("n"), top).where("n > top.count").select(
        "fragment", "n", F.col("top.count").alias("most"), F.col("top.component").alias("largest"),
        F.col("top.first.digest").alias("meet"))
    return stored(placed.join(split, "fragment"))


def near_duplicates(docs: DataFrame, length: int = 5, wanted: int = 80, parts: int = 100, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles`` (size of its set) and ``component_id``.

    Documents link when ``parts * |intersection| >= wanted * |union|`` for
    their sets of distinct n-grams of ``length`` words; the component id is the
    smallest document id that links lead to, the document's own included.
    Documents without words, null texts included, link with nothing.  Rows
    that repeat an id count as one document each, under the same id.

    Equal sets are one node.  In turns, nodes are compared with one member of
    the largest component of each fragment they share, in large fragments until
    a turn adds few links.  So a large group of near copies is connected by
    about as many comparisons as it has members; only nodes that share a
    fragment and are still unconnected afterwards are compared with each other,
    all of them.
    """
    rule = Overlap(length, wanted, parts)
    docs = docs.select(F.col(id_col).cast("bigint").alias("unit"), text)

    def describe(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        grams, bounds = ngram_sets(texts, length)
        sketches = parity_sketches(grams, bounds)
        return pa.RecordBatch.from_arrays(
            [rows.column("unit"), pa.array(np.diff(bounds)), pa.array(set_digests(grams, bounds)),
             pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * SKETCH, pa.int32()),
                                      pa.array(sketches.reshape(-1))),
             pa.array(fine_sketches(grams, bounds), pa.list_(pa.int64()))],
            names=["unit", "size", "digest", "sketch", "fine"])

    described = materialise(map_texts(docs, describe, "unit bigint, size bigint, digest bigint, sketch array<bigint>, "
                                      "fine array<bigint>", text))
    sets = stored(described.where("size > 0").groupBy("digest")
                  .agg(F.min("unit").alias("unit"), F.first("size").alias("size"), F.first("sketch").alias("sketch"),
                       F.first("fine").alias("fine")))
    repeats = not described.groupBy("unit").count().where("count > 1").isEmpty()

    def signed(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        grams, bounds = ngram_sets(texts, length)
        digests, size = set_digests(grams, bounds), np.diff(bounds)
        first = np.zeros(len(texts), dtype=bool)  # of equal sets in a slice one is enough
        first[np.unique(digests, return_index=True)[1]] = True
        number, owner, cut, room = rule.signatures(grams[np.repeat(first, size)],
                                                   np.concatenate(([0], np.cumsum(np.where(first, size, 0)))))
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array(digests[owner]), pa.array(cut, pa.int8()),
                                           pa.array(room, pa.int32())], names=["fragment", "digest", "cut", "room"])

    fragments = map_texts(docs, signed, "fragment bigint, digest bigint, cut tinyint, room int", text)
    commonest = Window.partitionBy("digest", "cut").orderBy(F.desc("spread"), "fragment")
    members = stored(shared_fragments(fragments).distinct()
                     .withColumn("place", F.row_number().over(commonest)).where("place > room")
                     .select("fragment", "digest"))
    groups = stored(members.select(F.col("digest").alias("node"), F.col("digest").alias("component")).distinct())

    def counted(pairs: DataFrame) -> DataFrame:
        return stored(_verify(pairs, docs, sets, rule, text, repeats))

    def turn(members: DataFrame, first: bool = False) -> DataFrame:
        """The links found where members outside a fragment's largest component meet one inside."""
        nonlocal tried
        offers = stored(members.where("component != largest")
                        .select(F.least("digest", "meet").alias("a"), F.greatest("digest", "meet").alias("b"),
                                F.col("digest").alias("own")).distinct().join(tried, ["a", "b"], "left_anti"))
        pairs = _compare(offers, sets, rule)
        if first:  # most sets have only one other to link with
            pairs = pairs.groupBy("own").agg(F.min_by(F.struct("a", "b", "a_size", "b_size"), F.struct("apart", "a", "b"))
                                             .alias("best")).select("best.*")
        pairs = stored(pairs.select("a", "b", "a_size", "b_size").distinct())
        tried = tried.union(pairs.select("a", "b"))
        return counted(pairs)

    tried = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    members = _unconnected(members, groups, 0)
    links = turn(members, first=True)
    groups, found = connect(groups, links), [links.count()]
    members = _unconnected(members, groups, 1)
    large = members.where(F.col("n") > LARGE)
    while found[-1] * 10 > max(found) and not large.isEmpty():
        links = turn(large)
        found.append(links.count())
        groups = connect(groups, links)
        large = _unconnected(large, groups, len(found)).where(F.col("n") > LARGE)
    members = _unconnected(members, groups, 0) if len(found) > 1 else members

    # What is still apart is compared pair by pair.  One of a pair is outside its fragment's largest component.
    rest = members.join(sets.drop("unit", "fine"), "digest")
    sides = [rest.select("fragment", "largest", *[F.col(c).alias(n) for c, n in (
        ("digest", x), ("component", f"{x}_component"), ("size", f"{x}_size"), ("sketch", f"{x}_sketch"))]) for x in "ab"]
    swap = F.col("a") > F.col("b")
    more = (sides[0].where("a_component != largest").drop("largest").join(sides[1].drop("largest"), "fragment")
            .where((F.col("a_component") != F.col("b_component")) & _possible(rule))
            .select(*[F.when(swap, F.col(y)).otherwise(F.col(x)).alias(x) for x, y in (
                ("a", "b"), ("b", "a"), ("a_size", "b_size"), ("b_size", "a_size"))]).distinct())
    more = stored(more.join(tried, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        groups = connect(groups, counted(more))

    labelled = described.join(groups.withColumnRenamed("node", "digest"), "digest", "left").select(
        "unit", "size", F.when(F.col("size") > 0, F.coalesce("component", "digest")).alias("group"))
    lowest = labelled.where("group is not null").groupBy("group").agg(F.min("unit").alias("lowest"))
    return labelled.join(lowest, "group", "left").select(
        F.col("unit").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("lowest", "unit").alias("component_id"))
