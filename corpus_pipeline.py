"""Raw documents to training tokens: clean, distinct, anonymous, mixed and encoded.

``STAGES`` lists the steps.  Each takes a session, the documents that the step
before it kept and the input folder, and returns a DataFrame, which is written
as Parquet before the next step reads it.  All but the last keep the columns of
the ``documents`` table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import bpe_codec, jaccard_join, mixing, surrogates, toxicity
from stockwise.llm.queries import BPE_RANKS, SURROGATE_KEY, read, tokenizer_path
from stockwise.session import materialise, work_dir


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and a column that tells its rows apart: the id, or a row number where ids repeat or are missing."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    key = f"row_{uuid.uuid4().hex}"
    return materialise(docs.withColumn(key, F.monotonically_increasing_id())), key


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labelled ones, does not reject."""
    return toxicity.keep_clean(docs, toxicity.train_toxicity(docs, read(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles.

    Rows count one by one, also where they share an id or have none.
    """
    rows, key = keyed(docs)
    groups = jaccard_join.near_duplicates(rows, length=5, wanted=80, id_col=key)
    later = groups.where(F.col(key) != F.col("component_id")).select(key)
    return rows.join(later, key, "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The same documents with surrogates for personal data and secrets, and their new length."""
    replaced = surrogates.replace_entities(docs, SURROGATE_KEY, count=None)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """As many rows of each document as the mix takes copies of it: none, one or two.

    Rows count one by one, also where they share an id or have none.
    """
    rows, key = keyed(docs)
    times = f"times_{uuid.uuid4().hex}"
    taken = mixing.mix_sources(rows, id_col=key).where("copies > 0").select(key, F.col("copies").cast("int").alias(times))
    return (rows.join(taken, key).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col(times))).alias(times))
            .drop(times))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every row."""
    return (bpe_codec.encode(docs, tokenizer_path(BPE_RANKS))
            .select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` in ``root``; each stage's output is kept in the session's shared folder."""
    docs, folder = read(spark, root, "documents"), f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
