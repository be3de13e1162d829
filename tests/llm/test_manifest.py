"""Merkle manifests against a plain recomputation; the records are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stockwise.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root and, per leaf, the siblings on the way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            if p ^ 1 < len(nodes):
                proofs[i].append(nodes[p ^ 1])
            at[i] = p // 2
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 2}, {"x": 700, "Ä": 256, None: 257, "e": 1, "B": 6}])
def test_manifest_equals_plain_recomputation(spark, sizes):
    rows = [(i * 10 + g, lang, f"text {i} é") for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows = [(d, lang, None if d % 9 == 4 else t) for d, lang, t in rows]
    docs = spark.createDataFrame(rows[::-1], "doc_id bigint, lang string, text string")
    records = docs.select("*", manifest.record_digest("doc_id", "lang", "text").alias("leaf"), F.lit(3).alias("height"))
    listed = manifest.dataset_manifest(records)
    found = {r.doc_id: r for r in listed.select(
        "*", manifest.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
        manifest.folded_root(F.sha2(F.lit("other"), 256), F.col("proof")).alias("wrong"),
        manifest.proof_digest(F.col("proof")).alias("digest")).collect()}
    assert len(found) == len(rows)

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    langs = sorted(sizes, key=lambda v: (v is not None, (v or "").encode()))
    parts = {v: sorted((d, sha(field(d) + field(v) + field(t))) for d, own, t in rows if own == v) for v in langs}
    built = {v: tree([leaf for _, leaf in own]) for v, own in parts.items()}
    root, above = tree([built[v][0] for v in langs])
    for v, ahead in zip(langs, above):
        for (d, leaf), proof in zip(parts[v], built[v][1]):
            r = found[d]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, built[v][0], root, root)
            assert r.digest == sha("".join(proof + ahead)) and r.wrong != root


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", None)], "doc_id bigint, lang string, text string")
    records = docs.withColumn("leaf", manifest.record_digest("doc_id", "lang", "text"))
    listed = manifest.dataset_manifest(records)
    assert listed.where(manifest.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4
    assert manifest.dataset_manifest(records.limit(0)).isEmpty()
