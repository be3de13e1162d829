"""Spelling variants: words of a corpus that are one edit apart, grouped under their most common form.

The vocabulary is a finite-state acceptor.  Composed with a transducer that
makes exactly one edit, and with the acceptor again, it accepts the pairs of
words one edit apart.  Pairs are enumerated from one initial state at a time:
the state behind the letters that both words share, at their start or, for an
edit there, at their end.  So a task holds only the words of a few such states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.components import stored
from stockwise.llm.text_arrays import workers_import_package

#: What counts as a word in a text: Latin letters, those with accents included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class State:
    """A state of an acceptor: whether a word may end here, and where each letter leads."""

    __slots__ = ("final", "next")

    def __init__(self) -> None:
        self.final, self.next = False, {}


def acceptor(words: list[str]) -> State:
    """The smallest acceptor of these words, which are distinct and in ascending order."""
    root, known, before = State(), {}, ""
    path = [root]

    def settle(depth: int) -> None:
        """Replace the states of the last word beyond ``depth`` by equal ones that exist already."""
        while len(path) > depth + 1:
            state = path.pop()
            same = (state.final, tuple((c, id(s)) for c, s in state.next.items()))
            path[-1].next[before[len(path) - 1]] = known.setdefault(same, state)

    for word in words:
        settle(sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(before, word))))
        for letter in word[len(path) - 1:]:
            state = State()
            path[-1].next[letter] = state
            path.append(state)
        path[-1].final, before = True, word
    settle(0)
    return root


def one_edit_pairs(root: State) -> Iterator[tuple[str, str]]:
    """All pairs of accepted words that one replaced or inserted letter turns into each other, each pair once.

    Before the edit both words are in the same state.  Behind it, the endings
    that both states accept complete the pairs; equal pairs of states have
    equal endings, which are found once.
    """
    endings: dict[tuple[int, int], list[str]] = {}

    def shared(one: State, other: State) -> list[str]:
        key = (id(one), id(other)) if id(one) < id(other) else (id(other), id(one))
        if key not in endings:
            found, ahead = [], [(one, other, "")]
            while ahead:
                x, y, read = ahead.pop()
                if x.final and y.final:
                    found.append(read)
                ahead += [(s, y.next[c], read + c) for c, s in x.next.items() if c in y.next]
            endings[key] = found
        return endings[key]

    ahead = [(root, "")]
    while ahead:
        state, read = ahead.pop()
        for (a, x), (b, y) in combinations(state.next.items(), 2):
            for rest in shared(x, y):
                yield read + a + rest, read + b + rest
        for a, x in state.next.items():
            for rest in shared(x, state):
                if not rest.startswith(a):  # in a run of equal letters the last one counts as inserted
                    yield read + a + rest, read + rest
            ahead.append((x, read + a))


def word_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word of every text, repeated ones too: ``doc_id`` and ``word``, with A-Z in lower case."""
    found = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("run"))
    lower = F.when(F.lower("run") == F.col("run"), F.col("run")).otherwise(F.translate("run", _UPPER, _UPPER.lower()))
    return found.select("doc_id", lower.alias("word"))


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, both ways round: ``word``, ``near`` and ``near_n``, from ``word`` and ``n``.

    Two words, the shorter of length c, share their first c // 2 letters or,
    where the first difference lies within those, the last c - c // 2.
    """
    length = F.length("word")
    places = F.explode(F.array(length, length - 1)).alias("shorter")
    half = F.floor(F.col("shorter") / 2).cast("int")
    states = F.explode(F.array(
        F.struct(F.lit(True).alias("front"), F.substr("word", F.lit(1), half).alias("letters")),
        F.struct(F.lit(False).alias("front"), F.substr("word", length - F.col("shorter") + half + 1).alias("letters"))))
    starts = (counts.select("word", "n", places).where("shorter > 0").select("word", "n", "shorter", states.alias("state"))
              .select("word", "n", "shorter", "state.*"))
    key = ("shorter", "front", "letters")

    def pairs(shorter: int, front: bool, members: list[tuple[str, int]]) -> Iterator[tuple[str, str, int]]:
        n = dict(members)
        step = 1 if front else -1
        for a, b in one_edit_pairs(acceptor(sorted(w[::step] for w in n))):
            a, b = a[::step], b[::step]
            if min(len(a), len(b)) == shorter and (front or a[:shorter // 2] != b[:shorter // 2]):
                yield a, b, n[b]
                yield b, a, n[a]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(batch.column(c).to_pylist() for c in (*key, "word", "n"))))
        out: list[tuple[str, str, int]] = []
        for (shorter, front, _), members in groupby(rows, key=lambda r: r[:3]):
            members = [r[3:] for r in members]
            if len(members) > 1:
                out += pairs(shorter, front, members)
            if len(out) > 50_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    def batch_of(out: list[tuple[str, str, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], kind) for i, kind in enumerate(
            (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])

    workers_import_package(counts)
    return (starts.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(work, "word string, near string, near_n bigint"))


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Group the words of ``words`` (a row for each occurrence, column ``word``) under their usual spelling.

    Words with fewer letters than ``min_length`` or occurrences than
    ``min_count`` are left out, as are nulls.  Per word: ``n`` (occurrences),
    ``n_near`` (words one inserted, deleted or replaced letter away), ``form``
    (the most common of these, the first in code-point order on ties, if it
    occurs at least ``times`` as often; else null), ``form_n`` (its
    occurrences) and ``root`` (where forms of forms lead; the word itself
    without a form).  ``times`` is above 1, so forms never lead in a circle.
    """
    counts = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("word").alias("n"))
                    .where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("near").alias("n_near"), best)
    usual = -F.col("best.order") >= times * F.col("n")
    found = stored(counts.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")))
    # Each turn a word takes over where its target leads, so distances double.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
