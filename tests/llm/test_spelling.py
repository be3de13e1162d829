"""Spelling variants against comparing all pairs; the words are made up."""

import random

import pytest

from stockwise.llm.spelling import acceptor, one_edit_pairs, spelling_variants, word_runs


def near(a, b):
    """Whether exactly one inserted, deleted or replaced letter turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("seed", range(4))
def test_composition_accepts_the_pairs_one_edit_apart(seed):
    rng = random.Random(seed)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(150)})
    found = [tuple(sorted(p)) for p in one_edit_pairs(acceptor(words))]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if a < b and near(a, b)}


def test_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(7)
    counts = {"".join(rng.choices("abcÀ", k=rng.randint(4, 8))): rng.choice((1, 2, 3, 3, 4, 6, 9, 20, 50)) for _ in range(1500)}
    counts["z" * 4000] = counts["z" * 3999 + "y"] = 5
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert set(found) == set(kept)
    forms = {}
    for w, n in kept.items():
        own = sorted((-kept[o], o) for o in kept if abs(len(o) - len(w)) < 2 and near(w, o))
        forms[w] = own[0][1] if own and -own[0][0] >= 2 * n else None
        assert (found[w].n, found[w].n_near, found[w].form) == (n, len(own), forms[w])
        assert found[w].form_n == (kept[forms[w]] if forms[w] else None)
    for w in kept:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, Élan×b 3x", 0), (2, None, 0), (3, "", 0)], "doc_id bigint, text string, word int")
    assert sorted(r.word for r in word_runs(docs).collect()) == sorted(["don", "t", "stop", "Élan×b", "x"])
    assert spelling_variants(word_runs(docs.limit(0))).isEmpty()
