"""The corpus jobs as functions of a session and an input folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import (bpe_codec, embedding_links, fingerprints, jaccard_join, language_id, mixing, quality,
                           surrogates, token_counts, token_files, toxicity)
from stockwise.session import work_dir

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
BPE_MODEL = "byte_bpe_50k.json"
WORD_MODEL = "word_bpe_49k.json"
#: Keys the surrogates of these jobs; set SURROGATE_KEY to a secret of your own for texts that are published.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "corpus")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs, test = read(spark, root, "documents"), held_out(3, 1)
    model = toxicity.train_toxicity(docs, read(spark, root, "labels").where(~test))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", test.alias("held_out"), "score", "predicted"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of embeddings that share a label."""
    return embedding_links.near_embeddings(read(spark, root, "embeddings"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return bpe_codec.round_trip_digests(read(spark, root, "documents"), tokenizer_path(BPE_RANKS))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs, test = read(spark, root, "documents"), held_out(5, 0)
    model = quality.train_quality(docs, read(spark, root, "labels").where(~test))
    return quality.score_quality(docs, model).select("doc_id", test.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Phrase fingerprints of every document and of a partly replaced version of it, compared."""
    return fingerprints.fingerprint_neighbours(read(spark, root, "documents"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(read(spark, root, "documents"), length=3, wanted=90)


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data and secrets replaced by consistent surrogates."""
    return surrogates.replace_entities(read(spark, root, "documents").select("doc_id", "text"), SURROGATE_KEY)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.token_counts(read(spark, root, "documents"), tokenizer_path(BPE_MODEL))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name one."""
    docs, test = read(spark, root, "documents"), held_out(3, 1)
    model = language_id.train_language_model(docs.where(~test), tokenizer_path(BPE_RANKS))
    return (language_id.identify_language(docs, model)
            .select("doc_id", test.alias("held_out"), "lang_pred", "score"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a training mix of one and a half times the corpus takes."""
    mixed = mixing.mix_sources(read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, written and read back: where each document's ids begin, their number and checksum."""
    path = f"{work_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read(spark, root, "documents"), tokenizer_path(WORD_MODEL), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
