"""Wavelet matrices against plain arrays, and token files against the tokenizers library; texts are made up."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest

from stockwise.llm import bpe_codec
from stockwise.llm.token_files import WaveletMatrix, WordEncoder, find_tokens, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize(("size", "top"), [(0, 1), (1, 1), (7, 2), (1000, 3), (5000, 49_408), (3000, 200_000)])
def test_matrix_answers_as_the_array_does(size, top):
    ids = np.random.default_rng(size).integers(0, top, size)
    matrix = WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    at = np.random.default_rng(1).integers(0, size, 300) if size else np.zeros(0, np.int64)
    assert (matrix.get(at) == ids[at]).all()
    for token in [*ids[:5].tolist(), top + 5, 1 << 20]:
        assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, size // 3, size - size // 4) == (ids[size // 3:size - size // 4] == token).sum()


ODD = [None, "", " ", "plain words", "Tab\tand\x1cseparator here　wide", "é ́ ΣΟΣ Σ", "it's we'll 123",
       "<|endoftext|> inside<|startoftext|>text", "x" * 5000, "你好 \U0001f642\U0001f642", "line\nline\r\n\n  end ", "a b\x85c"]


def test_each_word_reaches_the_tokenizer_once_whatever_marks_surround_it():
    encoder, seen = WordEncoder(Path(TOKENIZER).read_text()), []
    library, encode_new = encoder.tokenizer, encoder.encode_new

    def recorded(text, lengths):
        seen.extend(np.split(text, np.cumsum(lengths)[:-1]))
        return encode_new(text, lengths)

    encoder.encode_new = recorded
    texts = ["word, (word) word. 7word word;word", "", "word! İ.İ it's <|endoftext|>word word'll", "Σίσυφος. слово, слово", "\u0301word.\u0301 e\u0301."]
    for _ in range(2):
        ids, counts = encoder.encode_texts(texts)
        assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == [
            library.encode(t, add_special_tokens=False).ids for t in texts]
    words = ["".join(map(chr, w)) for w in seen]
    assert words.count("word") == 1 and words.count("слово") == 1 and len(words) == len(set(words))


CASES = ["Word WORD word wOrd. Слово СЛОВО", "<|ENDOFTEXT|> <|endoftext|>WORD WORD<|EndOfText|>", "H\u0331 T\u0308E I\u0307 İ İSTANBUL ŉ ǅ",
         "\u212Aelvin ΣΟΣ ΣΟς \u0374α WORD'S Word'Ll 1St X2Y", "ÉTÉ été E\u0301TE\u0301 ß ẞ ǰ J\u030C"]


def test_words_that_differ_in_case_only_reach_the_tokenizer_once():
    encoder, seen = WordEncoder(Path(TOKENIZER).read_text()), []
    library, encode_new = encoder.tokenizer, encoder.encode_new

    def recorded(text, lengths):
        seen.extend("".join(map(chr, w)) for w in np.split(text, np.cumsum(lengths)[:-1]))
        return encode_new(text, lengths)

    encoder.encode_new = recorded
    ids, counts = encoder.encode_texts(CASES)
    assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == [
        library.encode(t, add_special_tokens=False).ids for t in CASES]
    assert [w for w in seen if w.lower() in ("word", "слово")] in (["word", "слово"], ["слово", "word"])


def test_words_that_take_over_from_each_other_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(bpe_codec, "PLACE_BITS", 2)
    encoder = WordEncoder(Path(TOKENIZER).read_text())
    encoder.remembered = 40
    for text in ["one two three four five six seven eight nine ten", "ten, nine; eight: seven one One ten 10", *CASES] * 2:
        ids, counts = encoder.encode_texts([text, "", text])
        alone = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == alone * 2 and counts.tolist() == [len(alone), 0, len(alone)]


def test_files_hold_what_the_library_encodes(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [ODD[i % len(ODD)] if i % 3 else f"number {i} of many" for i in range(200)]
    rows = spark.createDataFrame([(i * 7 % 211, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    write_token_files(rows, TOKENIZER, str(tmp_path / "files"), shard_tokens=500)
    found = read_token_files(spark, str(tmp_path / "files")).collect()
    begun, expected = 0, {}
    for number, text in sorted((i * 7 % 211, t) for i, t in enumerate(texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[number] = (begun, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        begun += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found} == expected
    ends = find_tokens(spark, str(tmp_path / "files"), [1]).collect()
    last = {}
    for r in ends:
        last[r.doc_id] = max(last.get(r.doc_id, 0), r.position)
    assert last == {d: n - 1 for d, (_, n, _) in expected.items()}


def test_empty_table_and_repeated_or_missing_ids(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    write_token_files(none, TOKENIZER, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()
    rows = spark.createDataFrame([(2, "b"), (2, "b"), (None, "a"), (2, None)], "doc_id bigint, text string")
    write_token_files(rows, TOKENIZER, str(tmp_path / "some"))
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(spark, str(tmp_path / "some")).collect())
    assert [f[0] for f in found] == [0, *np.cumsum([f[2] for f in found])[:-1]]
    assert found[0][1] is None and sorted(f[2] for f in found) == [1, 2, 2, 2]
