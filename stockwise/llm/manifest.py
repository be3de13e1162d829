"""A manifest that proves which documents a dataset holds: Merkle trees of record digests.

Each group of records has a tree, and the roots of these are the leaves of the
tree of the whole dataset.  A record's proof lists the siblings on its way to the
root; with them anyone can recompute the root from the record alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.stats import running_total
from stockwise.llm.components import stored

#: Levels of a tree that are built in one pass, from up to 2 ** LEVELS neighbouring nodes.
LEVELS = 8
LEFT, RIGHT = "00", "01"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and its text; nulls as a dash."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _digits(sibling: Column) -> Column:
    return F.lower(F.hex(F.substring(sibling, 2, 32)))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and the siblings of its proof lead to."""
    def up(node: Column, sibling: Column) -> Column:
        other = _digits(sibling)
        return F.sha2(F.when(F.length(sibling) == 0, node)
                      .when(F.hex(F.substring(sibling, 1, 1)) == LEFT, F.concat(other, node))
                      .otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(F.filter(proof, lambda s: F.length(s) > 0), _digits), ""), 256)


def _parents(row: Column) -> Column:
    """The nodes above a row of neighbours."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(row) - 1) / 2).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(row, 2 * i + 1, 2), ""), 256))


def _siblings(row: Column, level: int, first: Column) -> Column:
    """Level, index and sibling of each node of a row that begins at index ``first``."""
    def beside(x: Column, i: Column) -> Column:
        sibling = F.when(i % 2 == 1, F.concat(F.lit(LEFT), F.get(row, i - 1))).otherwise(
            F.coalesce(F.concat(F.lit(RIGHT), F.get(row, i + 1)), F.lit("")))
        return F.struct(F.lit(level).alias("level"), (first + i).alias("index"), F.unhex(sibling).alias("sibling"))

    return F.transform(row, beside)


def _build(nodes: DataFrame, base: int) -> DataFrame:
    """One pass: the levels above ``nodes`` (tree, height, index, digest), which are at level ``base``.

    Returns for each block of neighbouring nodes the ``siblings`` of all nodes
    in it and the node that stands above them all, ``top``.
    """
    own = F.array_sort(F.collect_list(F.struct("index", "digest")))
    blocks = (nodes.groupBy("tree", "height", F.shiftright("index", LEVELS).alias("block")).agg(own.alias("own"))
              .select("tree", "height", "block", F.transform("own", lambda x: x["digest"]).alias("l0")))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"l{k + 1}", F.when(F.col("height") > base + k, _parents(F.col(f"l{k}")))
                                   .otherwise(F.array().cast("array<string>")))
    listed = [F.when(F.col("height") > base + k, _siblings(F.col(f"l{k}"), base + k, F.shiftleft("block", LEVELS - k)))
              for k in range(LEVELS)]
    last = F.least(F.col("height") - base, F.lit(LEVELS))
    return blocks.select("tree", "height", "block", F.flatten(F.array_compact(F.array(*listed))).alias("siblings"),
                         F.get(F.get(F.array(*[F.col(f"l{k}") for k in range(LEVELS + 1)]), last), F.lit(0)).alias("top"))


def merkle_proofs(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Proofs of ``leaves`` (columns ``tree``, ``leaf`` and what is ``kept`` beside it) and the ``root`` of each ``tree``.

    A tree's leaves ascend by ``order``.  While a tree has several nodes, every
    two neighbours become the digest of both, an odd last one its own digest;
    a single leaf is its own root.  Returns the leaves with their ``proof``
    within the tree, and (tree, root).

    Nodes first hold the sibling on the way to their parent.  Self-joins then
    append what the node at the end of the way holds, which doubles the way,
    until that of every leaf ends at the root.
    """
    placed = stored(running_total(leaves, ["tree"], [F.col(c).asc() for c in order], F.lit(1))
                    .withColumn("index", F.col("_run").cast("bigint") - 1).drop("_run"))
    heights = stored(placed.groupBy("tree").agg(F.max("index").alias("last")).select(
        "tree", F.when(F.col("last") > 0, F.length(F.bin("last"))).otherwise(0).alias("height")))
    highest = heights.agg(F.max("height")).first()[0] or 0
    nodes = placed.join(heights, "tree").select("tree", "height", "index", F.col("leaf").alias("digest"))
    roots, siblings = [nodes.where("height = 0").select("tree", F.col("digest").alias("root"))], []
    for base in range(0, highest, LEVELS):
        built = stored(_build(nodes.where(F.col("height") > base), base))
        siblings.append(built.select("tree", F.inline("siblings")))
        roots.append(built.where(F.col("height") <= base + LEVELS).select("tree", F.col("top").alias("root")))
        nodes = built.select("tree", "height", F.col("block").alias("index"), F.col("top").alias("digest"))

    if siblings:
        ways = reduce(DataFrame.union, siblings).withColumn("way", F.array("sibling")).drop("sibling")
        first = placed.select("tree", "index", "kept").join(
            ways.where("level = 0").drop("level"), ["tree", "index"], "left").withColumn("level", F.lit(0))
        ways = stored(first.unionByName(ways.where("level > 0"), allowMissingColumns=True))
    else:
        ways = placed.select("tree", "index", "kept", F.lit(0).alias("level"),
                             F.array().cast("array<binary>").alias("way"))
    length = 1
    while length < highest:
        ahead = ways.where(F.col("level") % length == 0).select(
            "tree", F.col("level").alias("end"), F.col("index").alias("at"), F.col("way").alias("further"))
        ways = (ways.where(F.col("level") % (2 * length) == 0)
                .withColumns({"end": F.col("level") + length, "at": F.shiftright("index", min(length, 63))})
                .join(ahead, ["tree", "end", "at"], "left")
                .select("tree", "index", "kept", "level", F.when(F.col("further").isNull(), F.col("way"))
                        .otherwise(F.concat("way", "further")).alias("way")))
        length *= 2
        ways = stored(ways) if length < highest else ways
    empty = F.array().cast("array<binary>")
    return (ways.where("level = 0").select("tree", "kept", F.coalesce("way", empty).alias("proof")),
            stored(reduce(DataFrame.union, roots)))


def dataset_manifest(records: DataFrame, group: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``records`` with ``subroot`` (of their group's tree), ``root`` (of the dataset) and ``proof``.

    ``records`` has an id, a group and the record's digest, ``leaf``; further
    columns are kept, but for earlier ones of these three names.  Groups are ordered by their UTF-8 bytes, null first, and
    records within them by id, rows without an id first.  Rows that repeat an
    id are leaves of their own, in order of digest.  An empty table has an
    empty manifest.
    """
    records = records.drop("subroot", "root", "proof")
    leaves = records.select(F.coalesce(F.concat(F.lit("1"), F.col(group)), F.lit("0")).alias("tree"), "leaf",
                            F.struct(*records.columns).alias("kept"))
    proofs, subroots = merkle_proofs(leaves, [f"kept.{id_col}", "leaf"])
    upper, root = merkle_proofs(subroots.select(F.lit("").alias("tree"), F.col("root").alias("leaf"), F.struct(
        F.col("tree").alias("part"), F.col("root").alias("subroot")).alias("kept")), ["kept.part"])
    top = stored(upper.join(root, "tree").select(F.col("kept.part").alias("tree"), "kept.subroot", "root",
                                                 F.col("proof").alias("above")))
    return proofs.join(top, "tree").select("kept.*", "subroot", "root", F.concat("proof", "above").alias("proof"))
