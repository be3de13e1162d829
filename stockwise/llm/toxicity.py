"""Toxicity: a subsequence string-kernel support vector machine over Nyström landmarks.

Two words are alike by the three-letter subsequences they share; letters may
stand apart, at a discount for each gap, so "i.d.i.o.t" or "idxiot" still
resembles "idiot".  Signs, digits and spaces inside a word are skipped.  A sentence scores as its most insulting word and a text as
its most insulting sentence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.samples import balanced_sample
from stockwise.llm.text_arrays import (SLICE_CHARS, code_points, cut_long, map_texts, mix, per_text, ragged_take, runs,
                                       span_hashes, words)

#: Distances from the first to the second and from the second to the third letter of a subsequence.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
GAP_DISCOUNT = 0.6
LETTERS = 64
#: Longer stretches without white space are cut into words of this length.
WORD_CHARS = 48
#: Distinct words whose margins a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def letter_codes(points: np.ndarray) -> np.ndarray:
    """A small code for each letter, case and accents of Latin letters apart ignored; 0 for signs, digits and space."""
    low = points | np.uint32(32)
    plain = (low >= 97) & (low <= 122) & (points < 128)
    code = np.where(plain, low - 96, 0)
    wide = points > 191
    # Letters beyond a-z share the remaining codes.
    code[wide] = 27 + (mix(low[wide].astype(np.uint64)) % np.uint64(LETTERS - 29)).astype(np.uint32)
    return code.astype(np.int64)


def text_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points, spans of words, and each text's bounds among the words.

    Letters spelled out one by one, as in "i d i o t", make one word.
    """
    points, offsets = code_points(texts)
    starts, ends = words(points, offsets)
    if len(starts) > 1:
        lone = ends - starts == 1
        joined = lone[:-1] & lone[1:] & (starts[1:] == ends[:-1] + 1)
        joined &= ~np.isin(starts[1:], offsets)
        if joined.any():
            solid = np.zeros(len(points), dtype=bool)
            solid[ragged_take(starts, ends - starts)] = True
            solid[ends[:-1][joined]] = True
            starts, ends = runs(solid, offsets)
    starts, ends = cut_long(starts, ends, WORD_CHARS)
    return points, starts, ends, per_text(starts, offsets)


def subsequences(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weighted three-letter subsequences of words: word, subsequence and unit-length weight, each pair once.

    Other characters than letters are skipped.  A mark before each word and
    one behind it count as letters.
    """
    letters = codes > 0
    kept = np.concatenate(([0], np.cumsum(letters)))
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    codes, lengths = codes[letters], np.diff(kept[bounds])
    ends = np.cumsum(lengths)
    codes = np.insert(codes, np.concatenate((ends, ends - lengths)), np.repeat((LETTERS - 1, LETTERS - 2), len(ends)))
    lengths = lengths + 2
    n = len(codes)
    word = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(n)
    keys, weights = [], []
    for a, b in STEPS:
        at = np.flatnonzero(left > a + b)
        keys.append(((word[at] * LETTERS + codes[at]) * LETTERS + codes[at + a]) * LETTERS + codes[at + a + b])
        weights.append(np.full(len(at), GAP_DISCOUNT ** (a + b - 2)))
    key, weight = np.concatenate(keys), np.concatenate(weights)
    order = np.argsort(key)
    key, weight = key[order], weight[order]
    if not len(key):
        return key, key, weight
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    weight = np.add.reduceat(weight, first)
    word, gram = key[first] // LETTERS ** 3, key[first] % LETTERS ** 3
    norm = np.sqrt(np.bincount(word, weight * weight, len(lengths)))
    return word, gram, weight / norm[word]


class ToxicityModel:
    """A word's margin is ``bias`` plus the sum of ``table`` over its weighted subsequences."""

    def __init__(self, table: np.ndarray, bias: float, steepness: float = 4.0):
        self.table, self.bias, self.steepness = table, bias, steepness
        self.forget()

    def forget(self) -> None:
        self.known, self.margins = np.zeros(0, dtype=np.uint64), np.zeros(0)

    def word_margins(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        word, gram, weight = subsequences(codes, lengths)
        return self.bias + np.bincount(word, weight * self.table[gram], len(lengths))

    def score(self, texts: list[str]) -> np.ndarray:
        """0 to 1 for each text; texts without words score as an ordinary word's absence of evidence."""
        points, starts, ends, bounds = text_words(texts)
        best = np.full(len(texts), min(self.bias, -1.0))
        if len(starts):
            if len(self.known) > REMEMBERED:
                self.forget()
            hashes, example, where = np.unique(span_hashes(points, starts, ends), return_index=True,
                                               return_inverse=True)
            at = np.searchsorted(self.known, hashes)
            new = np.ones(len(hashes), dtype=bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != hashes[inside]
            if new.any():
                fresh = starts[example[new]]
                lengths = ends[example[new]] - fresh
                margins = self.word_margins(letter_codes(points[ragged_take(fresh, lengths)]), lengths)
                known = np.concatenate((self.known, hashes[new]))
                order = np.argsort(known, kind="stable")
                self.known, self.margins = known[order], np.concatenate((self.margins, margins))[order]
                at = np.searchsorted(self.known, hashes)
            full = bounds[1:] > bounds[:-1]
            best[full] = np.maximum(best[full], np.maximum.reduceat(self.margins[at[where]], bounds[:-1][full]))
        return 1 / (1 + np.exp(-self.steepness * best))


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; the last is the bias."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) * penalty
    for _ in range(rounds):
        inside = y * (x @ w) < 1
        some = x[inside] * weight[inside, None]
        new = np.linalg.solve(ridge + some.T @ x[inside], some.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _with_inserted_letter(codes: np.ndarray, lengths: np.ndarray,
                          random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The words with one random letter put inside each."""
    place = np.cumsum(lengths) - lengths + random.integers(1, np.maximum(lengths, 2))
    return np.insert(codes, np.minimum(place, len(codes)), random.integers(1, 27, len(lengths))), lengths + 1


def _labelled_words(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes and lengths of the distinct words, and behind how many different words each stands.

    The last has a row for clean and one for toxic texts.  Texts are taken a
    slice at a time, so memory follows the number of distinct words.
    """
    hashes, codes, lengths, pairs = [], [], [], []
    bounds = np.searchsorted(np.cumsum([len(t) for t in texts]) // SLICE_CHARS, np.arange(
        1 + sum(map(len, texts)) // SLICE_CHARS)).tolist() + [len(texts)]
    for a, b in zip(bounds, bounds[1:]):
        points, starts, ends, own = text_words(texts[a:b])
        if not len(starts):
            continue
        code = letter_codes(points)
        word = span_hashes(code.astype(np.uint32), starts, ends)
        before = np.concatenate((np.zeros(1, np.uint64), word[:-1]))
        label = np.repeat(toxic[a:b], np.diff(own))
        _, first = np.unique(mix(before * np.uint64(3) + word) + label.astype(np.uint64), return_index=True)
        pairs.append(np.stack((word[first], before[first], label[first].astype(np.uint64))))
        found, example = np.unique(word, return_index=True)
        hashes.append(found)
        lengths.append((ends - starts)[example])
        codes.append(code[ragged_take(starts[example], lengths[-1])].astype(np.uint8))
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((2, 0))
    size, code = np.concatenate(lengths), np.concatenate(codes)
    known, example = np.unique(np.concatenate(hashes), return_index=True)
    starts = (np.cumsum(size) - size)[example]
    word, before, label = np.concatenate(pairs, axis=1)
    _, first = np.unique(mix(before * np.uint64(3) + word) + label, return_index=True)
    at, label = np.searchsorted(known, word[first]), label[first]
    behind = np.stack([np.bincount(at[label == k], minlength=len(known)) for k in (0, 1)])
    return code[ragged_take(starts, size[example])].astype(np.int64), size[example], behind


def fit_toxicity(texts: list[str], toxic: np.ndarray, landmarks: int = 400, mined_rounds: int = 3,
                 seed: int = 11) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0.

    A sentence of a toxic text is taken as toxic for the words that turn up
    behind many different words in toxic texts and hardly ever in clean ones;
    counting what stands before them keeps copies of one text from counting
    twice.  Each such word is also trained on with a letter inserted.  The landmarks are the commonest words of both kinds.  Clean words
    that score highest are added to the training set round by round.  Without
    such words every text scores low.
    """
    blank = ToxicityModel(np.zeros(LETTERS ** 3, dtype=np.float32), -1.0)
    toxic = np.asarray(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        return blank
    codes, lengths, behind = _labelled_words(texts, toxic)
    starts = np.cumsum(lengths) - lengths
    share = behind / np.array([[(~toxic).sum()], [toxic.sum()]])
    insult = (behind[1] >= max(3, 0.004 * toxic.sum())) & (share[1] > 20 * share[0])
    if not insult.any():
        return blank
    clean = np.flatnonzero((behind[0] > 0) & ~insult)
    common = clean[np.argsort(-behind[0][clean], kind="stable")]
    bad = np.flatnonzero(insult)
    bad = bad[np.argsort(-behind[1][bad], kind="stable")]
    marks = np.concatenate((bad[:landmarks // 2], common[lengths[common] > 4][:landmarks // 2]))

    def own_codes(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return codes[ragged_take(starts[some], lengths[some])], lengths[some]

    at, gram, weight = subsequences(*own_codes(marks))
    held, row = np.unique(gram, return_inverse=True)
    place = np.full(LETTERS ** 3, len(held))  # the row of each subsequence in the landmarks' table
    place[held] = np.arange(len(held))
    mark_table = np.zeros((len(held) + 1, len(marks)))
    mark_table[row, at] = weight

    def kernel(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        own, gram, weight = subsequences(codes, lengths)
        out = np.zeros((len(lengths), len(marks)))
        cuts = np.searchsorted(own, np.arange(0, len(lengths) + 400, 400))  # some words at a time bound the memory
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                first = np.flatnonzero(np.concatenate(([True], own[a + 1:b] != own[a:b - 1])))
                out[own[a:b][first]] = np.add.reduceat(weight[a:b, None] * mark_table[place[gram[a:b]]], first)
        return out

    value, vector = np.linalg.eigh(kernel(*own_codes(marks)))
    kept = value > 1e-3 * value.max()
    root = vector[:, kept] / np.sqrt(value[kept])  # maps kernel rows to Nyström coordinates
    random = np.random.default_rng(seed)
    chosen = np.unique(np.concatenate((common[:2000], random.permutation(clean)[:2000])))
    insults = np.concatenate((kernel(*own_codes(bad)), kernel(*_with_inserted_letter(*own_codes(bad), random)))) @ root
    # The commonest words weigh most: a text may hold just one insult, and most texts hold the common clean words.
    heavy = np.tile(3 + 30 * behind[1][bad] / behind[1][bad].max(), 2)
    model = blank
    for _ in range(mined_rounds):
        y = np.repeat((1.0, -1.0), (len(insults), len(chosen)))
        w = _svm(np.concatenate((insults, kernel(*own_codes(chosen)) @ root)), y,
                 np.concatenate((heavy, 1 + 30 * behind[0][chosen] / behind[0][chosen].max())))
        model = ToxicityModel((mark_table @ (root @ w[:-1]))[place].astype(np.float32), float(w[-1]))
        margins = np.concatenate([model.word_margins(*own_codes(c))
                                  for c in np.array_split(clean, 1 + len(clean) // 20_000)])
        chosen = np.unique(np.concatenate((chosen, clean[np.argsort(-margins, kind="stable")[:1500]])))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = 1500) -> ToxicityModel:
    """Fit on at most about ``per_label`` labelled texts of each class; ``labels`` holds doc_id and the label."""
    rows = balanced_sample(labels, docs, label, per_label)
    return fit_toxicity(rows["text"].to_pylist(), np.array(rows["label"].to_pylist(), dtype=float) == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_col: str = "doc_id",
                   text: str = "text", slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Per document: id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the lowest score.  Repeated rows are scored each,
    and other columns are left out.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(held.value.score(texts))],
                                          names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = map_texts(docs.select(id_col, text), work, f"`{id_col}` {kind}, score double", text, slice_chars)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns; null texts stay."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return rows.filter(pa.array(held.value.score(texts) < threshold))

    return map_texts(docs, work, docs.schema, text)
