"""Tokens, classifiers, fingerprints and surrogates on small texts made up for the tests."""

import os

import numpy as np
import pytest

from stockwise.llm import bpe_codec, fingerprints, language_id, quality, surrogates, token_counts, toxicity
from stockwise.llm.text_arrays import code_points, span_hashes

FOLDER = os.environ["TOKENIZER_DIR"]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "\n\n", "it's  'twas ''s don't've\n x's\t'redo  ", "a" * 3001, "é" * 77, "日本語 12½ ٣٤ 🙂",
         "<|endoftext|>x<|endoftext|>", "same", "same", "word " * 5000 + "end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string").repartition(3)


def test_encoding_equals_the_library_and_decodes_back(docs):
    import tiktoken

    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    tokens = bpe_codec.Ranks.read(path).tokens
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = bpe_codec.encode(docs, path, slice_chars=2000)
    found = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert all(found[i] == library.encode_ordinary(t or "") for i, t in enumerate(TEXTS))
    back = {r.doc_id: bytes(r.data).decode() for r in bpe_codec.decode(encoded, path).collect()}
    assert all(back[i] == (t or "") for i, t in enumerate(TEXTS))
    assert bpe_codec.encode(docs.limit(0), path).count() == 0


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts.token_counts(docs, path, slice_chars=2000).collect()}
    for i, t in enumerate(TEXTS):
        assert found[i].n_tokens == len(library.encode(t or "", add_special_tokens=False).ids)
        assert found[i].n_bytes == len((t or "").encode())


def _sentences(words, n, seed):
    random = np.random.default_rng(seed)
    return [" ".join(random.choice(words, 30)) for _ in range(n)]


def test_toxicity_tolerates_inserted_characters(spark):
    clean = [a + b for a in ("ba", "re", "mi", "so", "tu") for b in ("lan", "der", "gus", "pel", "ton", "vik")]
    texts = _sentences(clean, 200, 1)
    toxic = [t.replace(" ", f" {('idiot', 'scumbag')[i % 2]} ", 3) for i, t in enumerate(_sentences(clean, 200, 2))]
    model = toxicity.fit_toxicity(texts + toxic, np.repeat([0, 1], 200))
    bad = [f"{texts[0]} {w} {texts[1]}" for w in ("idiot", "i.d.i.o.t", "i d i o t", "IDIOT!", "scummbag")]
    assert (model.score(bad) >= 0.7).all()
    assert (model.score(_sentences(clean, 50, 3)) < 0.7).all()
    rows = spark.createDataFrame([(1, None), (2, ""), (3, bad[0]), (3, bad[0])], "doc_id int, text string")
    assert [r.predicted for r in toxicity.score_toxicity(rows, model).orderBy("doc_id").collect()] == [0, 0, 1, 1]
    assert toxicity.keep_clean(rows, model).count() == 2
    assert (toxicity.fit_toxicity([], np.zeros(0)).score(["x", ""]) < 0.7).all()


def test_quality_separates_held_out_junk():
    words = [a + b for a in ("ba", "re", "mi", "so") for b in ("lan", "der", "gus", "pel")]
    good, junk = _sentences(words, 120, 1), [t.replace(" ", "!! ").upper() for t in _sentences(words, 120, 2)]
    model = quality.fit_quality(good[:100] + junk[:100], np.repeat([1.0, 0.0], 100))
    assert (model.score(good[100:]) > 0.7).all() and (model.score(junk[100:]) < 0.3).all()
    assert np.isfinite(model.score(["", " "])).all()


def test_language_and_texts_without_letters(spark):
    texts = {"en": "the quick thing with that other thing and there", "de": "und die schnelle sache mit der anderen sache ist"}
    pieces = language_id.vocabulary_pieces(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    model = language_id.fit_language_model(list(texts.values()) * 3, list(texts) * 3, pieces)
    rows = spark.createDataFrame([(1, "die andere ist und"), (2, "that is the thing"), (3, None), (4, "12 !"), (5, "x" * 5000)],
                                 "doc_id int, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(rows, model).collect()}
    assert (found[1], found[2], found[3], found[4]) == ("de", "en", "und", "und") and found[5] in texts


def test_forward_sum_equals_listing_all_segmentations():
    model = language_id.LanguageModel(["a", "b", "ab", "ba", "aba"], ["x"])
    model.chance = np.arange(1, 7, dtype=float)[:, None] / 21
    pieces = ["a", "b", "ab", "ba", "aba"]
    points, offsets = code_points(pieces)
    keys = span_hashes(points, offsets[:-1], offsets[1:])
    chance = dict(zip(pieces, model.chance[np.searchsorted(model.keys, keys), 0]))

    def every(word):
        return 1.0 if not word else sum(chance[p] * every(word[len(p):]) for p in chance if word.startswith(p))

    logs, _ = model.text_logs(["ababa"])
    assert np.isclose(np.exp(logs[0, 0]), every("ababa"))


def test_fingerprints_follow_the_order_of_ids(spark):
    texts = ["", "one two three four five six seven eight", None, "x" * 900, "one two three four five six seven eight"]
    rows = spark.createDataFrame([(10 * i, t, "c") for i, t in enumerate(texts)] + [(None, "lost", "c")],
                                 "doc_id bigint, text string, stretch string")
    found = fingerprints.fingerprint_neighbours(rows, stretch=2).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [0, 10, 20, 30, 40]
    assert found[1].fingerprint == found[4].fingerprint and found[0].fingerprint == found[2].fingerprint
    assert found[4].near_next == 0.0 and 0.3 < found[1].near_edited <= 1.0
    assert fingerprints.fingerprint_neighbours(rows.limit(0)).count() == 0


def test_surrogates_are_consistent_distinct_and_of_the_same_kind(spark):
    # Names, numbers and addresses are invented.
    texts = ["Mr. John Smith and Mrs. Smith, a.b-c@x.org", "A.B-C@x.org +1 (988) 555-2485", "+1 988 555 2485 at 10.1.2.3",
             None, "", "plain 4.0. text", "4041894974608795 4041-8949-7460-8795"]
    rows = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id int, text string, kind string")
    found = {r.doc_id: r for r in surrogates.replace_entities(rows, "key").collect()}
    assert [found[i].n_entities for i in range(7)] == [3, 2, 2, 0, 0, 0, 2]
    assert found[3].text is None and found[5].text == texts[5] and found[0].kind == "k"
    first = found[0].text.split()
    assert first[2].strip(",") == first[5].strip(",") != "Smith"
    assert first[-1].lower() == found[1].text.split()[0].lower()
    digits = ["".join(c for c in t if c.isdigit()) for t in (found[1].text, found[2].text.split(" at ")[0], *found[6].text.split())]
    assert digits[0] == digits[1] and digits[2] == digits[3] != "4041894974608795"
    luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits[2])))
    assert luhn % 10 == 0


def test_surrogates_for_letters_of_every_script(spark):
    # The secrets are made up for the test.
    texts = ["token:请在此处输入您的令牌", "password: كلمةالمرور", "token=ⴰⴱⴳⴷⴹⴻ", "secret: ******"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_entities(rows, "key").collect()}
    for i in range(3):
        assert len(found[i]) == len(texts[i]) and not set(found[i][-4:]) <= set(texts[i][-8:])
        assert found[i][:5] == texts[i][:5]
    assert all("\u4e00" <= c <= "\u9fff" for c in found[0][6:]) and found[3] == texts[3]


def test_distinct_entities_get_distinct_surrogates(spark):
    # Names and addresses are invented.
    names = [a + b + "m" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"] + ["Li", "Wu", "Xu", "Lee"]
    texts = [f"Mr. {n}" for n in names] + [f"info@acme.{e}" for e in ("com", "de", "fr", "org", "co.uk")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r.text for r in surrogates.replace_entities(rows, "key").collect()]
    assert len({t.lower() for t in found}) == len(texts) and not set(found) & set(texts)


def test_later_mentions_and_more_number_formats_are_replaced(spark):
    # Names and numbers are invented or published for testing.
    private = ["+33 1 42 68 53 00", "01 42 68 53 00", "555.123.4567", "2223 0031 2200 3222", "3782 822463 10005"]
    texts = ["Mr. John Smith left. Smith's car and John stay, Smithson too.", *private, "4111 1111 1111 1112"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in surrogates.replace_entities(rows, "key").collect()}
    words = found[0].text.split()
    assert words[2] == words[4][:-2] and words[1] == words[7] and words[4].endswith("'s")
    assert "Smithson" in words and not {"John", "Smith", "Smith's"} & set(words)
    assert [found[i].n_entities for i in range(7)] == [3, 1, 1, 1, 1, 1, 0]
    assert all(found[i].text != texts[i] for i in range(6)) and found[6].text == texts[6]
