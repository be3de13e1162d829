"""Language identification: unigram models over a fixed vocabulary, summed over all segmentations.

Each language has a probability for every piece of a public vocabulary.  A
word's likelihood is the sum over all ways to cut it into pieces, found by a
forward pass; a text's likelihood is the product over its words.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwise.llm.samples import balanced_sample
from stockwise.llm.text_arrays import (LETTER, SLICE_CHARS, character_classes, code_points, cut_long, map_texts, per_text,
                                       ragged_take, runs, span_hashes)

UNKNOWN = "und"
#: Longer stretches of letters are cut into words of this length.
WORD_CHARS = 32
#: Distinct words whose likelihoods a worker remembers before it starts afresh.
REMEMBERED = 600_000


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    table = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x1E944):
        low = chr(i).lower()
        if len(low) == 1:
            table[i] = ord(low)
    return table


def vocabulary_pieces(rank_file: str) -> list[str]:
    """The letter pieces of a rank file, lower-cased and sorted."""
    found = set()
    with open(rank_file, "rb") as f:
        for line in f:
            piece = base64.b64decode(line.split()[0]).decode("utf-8", "ignore").strip().lower()
            if piece.isalpha():
                found.add(piece)
    return sorted(found)


@dataclass
class Lattice:
    """The pieces that match at each place of distinct words.

    ``steps`` lists, in order of place, which words have a piece of one size
    at one place, and which piece.
    """

    lengths: np.ndarray
    starts: np.ndarray
    steps: list[tuple[int, int, np.ndarray, np.ndarray]]


class LanguageModel:
    """Piece probabilities by language; the last row stands for any other single character."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        points, offsets = code_points(pieces)
        self.keys = np.unique(span_hashes(points, offsets[:-1], offsets[1:])) if pieces else np.zeros(1, np.uint64)
        self.sizes = sorted({1, *np.diff(offsets).tolist()})
        self.other = len(self.keys)
        self.chance = np.full((self.other + 1, len(languages)), 1 / (self.other + 1))
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.logs = np.zeros((0, len(self.languages)), dtype=np.float32)

    def lattice(self, points: np.ndarray, lengths: np.ndarray) -> Lattice:
        starts = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(points)) - starts[word]
        found = []
        for size in self.sizes:
            at = np.flatnonzero(lengths[word] - place >= size)
            key = span_hashes(points, at, at + size)
            piece = np.minimum(np.searchsorted(self.keys, key), self.other - 1)
            fits = self.keys[piece] == key
            if size == 1:
                piece[~fits], fits = self.other, np.ones(len(at), dtype=bool)
            found.append((at[fits], np.full(int(fits.sum()), size), piece[fits]))
        at, size, piece = (np.concatenate(x) for x in zip(*found))
        step = place[at] * (self.sizes[-1] + 1) + size
        order = np.argsort(step, kind="stable")
        at, size, piece, step = at[order], size[order], piece[order], step[order]
        cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        return Lattice(lengths, starts, [(int(place[at[i]]), int(size[i]), word[at[i:j]], piece[i:j])
                                         for i, j in zip(cuts.tolist(), cuts[1:].tolist())])

    def forward(self, lat: Lattice) -> np.ndarray:
        """Likelihood of reaching each place: rows ``start + word + place`` for places 0 to length."""
        base = lat.starts + np.arange(len(lat.starts))
        reach = np.zeros((int(lat.lengths.sum()) + len(lat.lengths), len(self.languages)))
        reach[base] = 1.0
        for place, size, words, piece in lat.steps:
            reach[base[words] + place + size] += reach[base[words] + place] * self.chance[piece]
        return reach

    def fit(self, points: np.ndarray, lengths: np.ndarray, counts: np.ndarray, rounds: int = 3) -> None:
        """Expectation-maximisation over all segmentations; ``counts`` holds each word's count by language."""
        lat = self.lattice(points, lengths)
        base = lat.starts + np.arange(len(lat.starts))
        for _ in range(rounds):
            reach = self.forward(lat)
            total = reach[base + lengths]
            rest = np.zeros_like(reach)
            rest[base + lengths] = counts / total
            seen = np.full(self.chance.shape, 0.05)
            for place, size, words, piece in reversed(lat.steps):
                onward = self.chance[piece] * rest[base[words] + place + size]
                rest[base[words] + place] += onward
                share = onward * reach[base[words] + place]
                for k in range(share.shape[1]):
                    seen[:, k] += np.bincount(piece, share[:, k], len(seen))
            self.chance = seen / seen.sum(axis=0)
        self.forget()

    def text_logs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text by language, and how many words it has."""
        points, starts, ends, bounds = letter_words(texts)
        if not len(starts):
            return np.zeros((len(texts), len(self.languages))), np.diff(bounds)
        if len(self.known) > REMEMBERED:
            self.forget()
        hashes, example, where = np.unique(span_hashes(points, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            first = starts[example[new]]
            lengths = ends[example[new]] - first
            lat = self.lattice(points[ragged_take(first, lengths)], lengths)
            logs = np.log(self.forward(lat)[lat.starts + np.arange(len(first)) + lengths])
            known = np.concatenate((self.known, hashes[new]))
            order = np.argsort(known, kind="stable")
            self.known, self.logs = known[order], np.concatenate((self.logs, logs.astype(np.float32)))[order]
            at = np.searchsorted(self.known, hashes)
        total = np.zeros((len(starts) + 1, len(self.languages)))
        np.cumsum(self.logs[at[where]], axis=0, dtype=np.float64, out=total[1:])
        return total[bounds[1:]] - total[bounds[:-1]], np.diff(bounds)


def letter_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased code points, the spans of words of letters in them, and each text's bounds among the words."""
    points, offsets = code_points(texts)
    starts, ends = runs(character_classes()[points] == LETTER, offsets)
    starts, ends = cut_long(starts, ends, WORD_CHARS)
    return _lower()[points], starts, ends, per_text(starts, offsets)


def fit_language_model(texts: list[str], languages: list[str], pieces: list[str]) -> LanguageModel:
    """Learn each language's piece probabilities from texts with known language."""
    names = sorted(set(languages))
    model = LanguageModel(pieces, names)
    points, starts, ends, bounds = letter_words(texts)
    if len(starts):
        _, example, where = np.unique(span_hashes(points, starts, ends), return_index=True, return_inverse=True)
        column = np.repeat(np.searchsorted(names, languages), np.diff(bounds))
        counts = np.bincount(where * len(names) + column, minlength=len(example) * len(names))
        lengths = ends[example] - starts[example]
        model.fit(points[ragged_take(starts[example], lengths)], lengths, counts.reshape(-1, len(names)).astype(float))
    return model


def train_language_model(docs: DataFrame, rank_file: str, per_language: int = 250, lang: str = "lang",
                         id_col: str = "doc_id") -> LanguageModel:
    """Fit on at most about ``per_language`` texts of each non-null language."""
    rows = balanced_sample(docs.select(id_col, lang), docs, lang, per_language, id_col)
    return fit_language_model(rows["text"].to_pylist(), rows["label"].to_pylist(), vocabulary_pieces(rank_file))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text: str = "text",
                      slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Per document: id, ``lang_pred`` and ``score``, the language's share of the text's total likelihood.

    Texts that are null or have no letter, and all texts if no language was
    learned, get ``und`` with score 0.  Ties go to the language first in
    order.  Repeated rows are scored each, and other columns are left out.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def work(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        logs, words = held.value.text_logs(texts)
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        if len(names) > 1:
            heard = words > 0
            best[heard] = logs[heard].argmax(axis=1)
            share = np.exp(logs - logs.max(axis=1, keepdims=True))
            score[heard] = (1 / share.sum(axis=1))[heard]
        return pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(names[best], pa.string()), pa.array(score)],
                                          names=[id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(id_col, text), work, f"`{id_col}` {kind}, lang_pred string, score double",
                     text, slice_chars)
