"""Quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.samples import balanced_sample
from stockwise.llm.text_arrays import (SLICE_CHARS, SPACE, character_classes, code_points, map_texts, mix, per_text,
                                       segment_sums, span_hashes)

BITS = 20


def ngram_features(texts: list[str], bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every text, one after another, and the n + 1 bounds of each text's own.

    Words are stretches of letters, of digits or of other signs, so that
    "word!!" is a word and a sign; their single and paired hashes are the
    features, each as often as it occurs.
    """
    points, offsets = code_points(texts)
    if not len(points):
        return np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    kind = character_classes()[points]
    start = np.concatenate(([True], kind[1:] != kind[:-1]))
    start[offsets[:-1][offsets[:-1] < len(points)]] = True
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(points))
    word = kind[starts] != SPACE
    starts, ends = starts[word], ends[word]
    hashes = span_hashes(points, starts, ends)
    bounds = per_text(starts, offsets)
    before = np.zeros(len(hashes), dtype=np.uint64)
    before[1:] = hashes[:-1]
    before[bounds[:-1][bounds[:-1] < len(hashes)]] = 1  # the first word of a text follows a mark
    pairs = mix(before * np.uint64(3) + hashes)
    # A word said again right away, or behind one sign, is the same feature whichever word it is.
    again = before == hashes
    again[2:] |= hashes[2:] == hashes[:-2]
    pairs[again] = np.uint64(0x5851F42D4C957F2D)
    both = np.stack((hashes, pairs), axis=1).reshape(-1)
    return (both >> np.uint64(64 - bits)).astype(np.int64), 2 * bounds


@dataclass(frozen=True)
class QualityModel:
    """Weights by hashed feature; a text's margin is ``bias`` plus its mean feature weight times ``scale``."""

    weights: np.ndarray
    bias: float
    bits: int = BITS
    scale: float = 30.0

    def score(self, texts: list[str]) -> np.ndarray:
        features, bounds = ngram_features(texts, self.bits)
        total = segment_sums(self.weights[features].astype(np.float64), bounds)
        return 1 / (1 + np.exp(-(self.bias + self.scale * total / np.maximum(np.diff(bounds), 1))))


def fit_quality(texts: list[str], labels: np.ndarray, positive_share: float = 0.5, epochs: int = 3,
                alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4,
                bits: int = BITS, scale: float = 30.0) -> QualityModel:
    """Train by FTRL-proximal updates, one text at a time, in a fixed shuffled order.

    ``positive_share`` is the share of label 1 that scores should reflect
    where the given texts were balanced.  Without texts every score is 0.5.
    """
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = []
    for t in texts:
        features, _ = ngram_features([t], bits)
        found, counts = np.unique(features, return_counts=True)
        rows.append((np.append(found, size), np.append(scale * counts / max(len(features), 1), 1.0)))
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - labels[i]) * x
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(slice(None))
    seen = float(np.mean(labels)) if len(labels) else 0.5
    shift = 0.0
    if 0 < seen < 1 and 0 < positive_share < 1:
        shift = np.log(positive_share / (1 - positive_share)) - np.log(seen / (1 - seen))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1] + shift), bits, scale)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 1500) -> QualityModel:
    """Fit on at most about ``per_label`` labelled texts of each class; ``labels`` holds doc_id and the label."""
    rows = balanced_sample(labels, docs, label, per_label)
    return fit_quality(rows["text"].to_pylist(), np.array(rows["label"].to_pylist(), dtype=np.float64))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, id_col: str = "doc_id",
                  text: str = "text", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Per document: id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without features.  Repeated
    rows are scored each, and other columns are left out.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(held.value.score(texts))],
                                          names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = map_texts(docs.select(id_col, text), work, f"`{id_col}` {kind}, score double", text, slice_chars)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
