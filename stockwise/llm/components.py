"""Connected components of links between ids."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table beside the session's checkpoints and read back.

    Like a checkpoint, but columns are compressed, which counts where a table
    has many rows for each document, and the plan keeps nothing of what was
    known about ``df``, which in loops would double from turn to turn.  Its
    size is known, too: a small table is read in few tasks and joined by
    broadcast, whatever the number of partitions.
    """
    path = f"{work_dir(df.sparkSession)}/sets-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links lead to) for every id in ``links`` (columns a, b).

    Each round a node takes the smallest label among its neighbours' and then
    its label's own label, so distances halve.  Labels are stored between
    rounds, and the driver only learns whether any changed.  It also keeps a
    record of every task, so a round over few links has to take few.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = stored(labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next")))
        above = lower.select(F.col("node").alias("next"), F.col("next").alias("top"))
        moved = stored(lower.join(above, "next").select("node", F.col("top").alias("component"),
                                                        (F.col("top") < F.col("component")).alias("changed")))
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return labels


def connect(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after more links (a, b) between its nodes; components keep their smallest node.

    Only components that a link joins to another take part, so the work grows
    with the new links, not with the nodes already connected.
    """
    first = groups.select(F.col("node").alias("a"), F.col("component").alias("x"))
    second = groups.select(F.col("node").alias("b"), F.col("component").alias("y"))
    between = links.join(first, "a").join(second, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b"))
    merged = components(between).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return stored(groups.join(merged, "component", "left")
                  .select("node", F.coalesce("joined", "component").alias("component")))
