"""Mixing sources to target weights by balanced sampling with the cube method.

A source's target in words over its size gives every one of its documents the
same expected number of copies.  The whole part of that number is taken as it
is; the fraction is an inclusion probability.  The flight phase moves
probabilities along directions that leave the expected word and document
totals unchanged, until all but two of a block and a few held back are 0 or 1.  What
the blocks leave over flies again together, in ever fewer blocks, until one
block per source is left.  Its last documents are taken or left so that the
words come closest to the target (the landing); the ones held back make up
there for a large one among them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.text_arrays import workers_import_package
from stockwise.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one flight handles together, about.
BLOCK = 2000
#: Documents that a flight leaves undecided for the landing, besides the last two; the landing tries all their subsets.
HELD_BACK = 12
NEAR = 1e-9


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds ``target``: ``share`` of all sizes dealt by weight, no source above ``most`` times its own size.

    ``sources`` has one row for each ``source``, with its ``source_size``.
    Weights repeat over the sources in code-point order, null last.  What a
    capped source cannot take is dealt anew among the others.  In order of cap
    per weight the capped sources come first, and the words per weight that
    the rest get are highest at the first one that is not capped, so a maximum
    finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    every = Window.partitionBy()
    earlier = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("level", (share * F.sum("source_size").over(every) - earlier) / later)
            .withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
            .drop("place", "weight", "cap", "level"))


def fly(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Inclusion probabilities after the flight: all but ``HELD_BACK`` and two more at most are 0 or 1.

    Three undecided documents at a time move along the direction that changes
    neither their expected number nor their expected words, as far as one of
    them allows; which way is drawn so that expectations stay.
    """
    p, s = chance.tolist(), size.tolist()
    waiting = [i for i in range(len(p) - 1, -1, -1) if NEAR < p[i] < 1 - NEAR][HELD_BACK:]
    draws = iter(random.random(3 * len(p) + 3).tolist())
    trio: list[int] = []
    while True:
        while len(trio) < 3 and waiting:
            trio.append(waiting.pop())
        if len(trio) < 3:
            break
        a, b, c = trio
        way = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if way == (0, 0, 0):
            way = (1, -1, 0)
        up = min((1 - p[i]) / w if w > 0 else p[i] / -w for i, w in zip(trio, way) if w)
        down = min(p[i] / w if w > 0 else (1 - p[i]) / -w for i, w in zip(trio, way) if w)
        step = up if next(draws) * (up + down) < down else -down
        for i, w in zip(trio, way):
            p[i] += step * w
        trio = [i for i in trio if NEAR < p[i] < 1 - NEAR]
    return np.round(np.array(p), 12)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The last undecided documents taken or left so that the words stay closest to what was expected."""
    out = chance.copy()
    open_ = np.flatnonzero((out > NEAR) & (out < 1 - NEAR))
    if len(open_):
        choices = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
        miss = np.abs((choices - out[open_]) @ size[open_]) + 1e-6 * np.abs((choices - out[open_]).sum(axis=1))
        out[open_] = choices[miss.argmin()]
    return np.round(out)


def _flight(columns: list[str], last: bool, number: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The work on one block: a flight, and in the last round the landing."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "size"], kind="stable")
        seed = zlib.crc32(f"{number} {rows['order'].iloc[0]}".encode())
        size = rows["size"].to_numpy(dtype=float)
        chance = fly(rows["chance"].to_numpy(), size, np.random.default_rng(seed))
        return rows.assign(chance=land(chance, size) if last else chance)[columns]

    return work


def balanced_sample(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Decide ``chance`` (0 to 1) to 0 or 1 for each row, keeping word and row totals of each source.

    ``units`` has ``unit`` (an id), ``source``, ``size``, ``chance`` and
    ``source_docs`` (rows of the source); further columns stay.  Blocks are
    dealt by a hash of the id, so a large source is spread over many tasks
    and reruns agree.
    """
    workers_import_package(units)
    schema = units.schema
    done = []
    docs = units.agg(F.max("source_docs")).first()[0] or 0
    blocks, number = F.ceil(F.col("source_docs") / block), 0
    while True:
        last = docs <= block

        dealt = (units.withColumn("order", F.xxhash64("unit"))
                 .withColumn("block", F.pmod(F.col("order"), F.lit(1) if last else blocks)))
        flown = dealt.groupBy("source", "block").applyInPandas(_flight(schema.names, last, number), schema)
        if last:
            done.append(flown)
            break
        flown = materialise(flown)
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(flown.where(~undecided))
        units = flown.where(undecided)
        docs, number = (HELD_BACK + 2) * -(-docs // block), number + 1
        blocks = F.ceil(F.lit(docs) / block)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", source: str = "source", text: str = "text", block: int = BLOCK) -> DataFrame:
    """Per document: id, ``source``, ``size`` (words), ``source_size``, ``target`` (words) and ``copies`` to take.

    Copies times size, summed over a source, come near its target.  Null texts
    have size 0; documents without a source form a source of their own.
    Sources without words have target 0 and give no copies.  Repeated rows
    count as documents each; an empty table gives an empty result.
    """
    sized = materialise(docs.select(F.col(id_col).alias("unit"), F.col(source).cast("string").alias("source"),
                                    word_count(F.col(text)).alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                         F.count("*").alias("source_docs")),
                             weights, share, most)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("unit", "d.source", "size", "source_size", "source_docs", "target", expected.alias("expected"))
             .withColumn("whole", F.floor(F.col("expected") + NEAR))
             .withColumn("chance", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole"))))
    return balanced_sample(units, block).select(
        F.col("unit").alias(id_col), "source", "size", "source_size", "target",
        (F.col("whole") + F.col("chance")).cast("bigint").alias("copies"))
