"""The pipeline's stages on odd rows, which are made up for the tests."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, copies int, copy int, n_entities int, component_id int"
LONG = " ".join(f"w{i}" for i in range(60))


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated and missing ids, null and empty texts, and columns named as the stages name their own."""
    texts = [(1, LONG), (1, LONG), (1, "another text under the same id"), (None, "a text without an id"),
             (None, LONG + " end"), (2, None), (3, ""), (4, "Write to ann@mail.org today")]
    rows = [(i, ["a", None][n % 2], "en", len(t or ""), t, 7, 8, 9, 10) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_keep_one_row_of_each_group(spark, odd):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, "")
    assert kept.columns == odd.columns
    texts = sorted(r.text or "" for r in kept.collect())
    assert sum(t.startswith(LONG) for t in texts) == 1 and len(texts) == 6


def test_personal_data_leaves_other_columns(spark, odd):
    replaced = corpus_pipeline.replace_personal_data(spark, odd, "")
    assert replaced.schema.names == odd.columns and replaced.count() == odd.count()
    rows = replaced.collect()
    assert {(r.copies, r.copy, r.n_entities, r.component_id) for r in rows} == {(7, 8, 9, 10)}
    assert not any("ann@mail.org" in (r.text or "") for r in rows)
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)


def test_mixing_counts_rows_one_by_one(spark, odd):
    mixed = corpus_pipeline.mix_sources(spark, odd, "")
    assert mixed.columns == odd.columns
    rows = mixed.collect()
    assert {(r.copies, r.copy) for r in rows} == {(7, 8)}
    size = lambda found: sum(len((r.text or "").split()) for r in found)
    assert abs(size(rows) - 1.5 * size(odd.collect())) <= 60
    assert max(sum(r.text == t for r in rows) for t in {r.text for r in rows if r.text != LONG}) <= 2


def test_stages_take_an_empty_table(spark, odd):
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.replace_personal_data, corpus_pipeline.mix_sources):
        assert stage(spark, odd.limit(0), "").isEmpty()
