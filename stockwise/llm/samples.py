"""Labelled training rows: a bounded, repeatable sample, balanced by label."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(id_col: str, seed: int) -> Column:
    """A number in [0, 1) for each id, the same in every run."""
    return (F.xxhash64(F.lit(seed), F.col(id_col)) % 1_000_003 + 1_000_003) % 1_000_003 / 1_000_003


def balanced_sample(labelled: DataFrame, texts: DataFrame, label: str, per_label: int,
                    id_col: str = "doc_id", text: str = "text", seed: int = 17) -> pa.Table:
    """About ``per_label`` texts of each label (all of them where there are fewer), with columns text and label.

    ``labelled`` holds ids and labels, ``texts`` ids and texts.  Rows are
    picked by a hash of the id, so reruns pick the same ones; rows with a null
    label or text are left out.  Each text is whole.  Only the picked ids are
    joined with the texts, and only the picked texts reach the driver: their
    number is bounded by ``per_label`` times the number of labels.
    """
    known = labelled.where(F.col(label).isNotNull()).select(id_col, F.col(label).alias("label"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.string())})
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, per_label / n))])
    picked = known.where(hash_share(id_col, seed) < share[F.col("label")])
    rows = (texts.where(F.col(text).isNotNull()).select(id_col, F.col(text).alias("text"))
            .join(F.broadcast(picked), id_col).toArrow())
    return rows.sort_by(id_col).select(["text", "label"])
