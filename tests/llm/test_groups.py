"""Near-duplicate joins, embedding links and mixing against brute force, on rows made up for the tests."""

import numpy as np
import pytest

from stockwise.llm.components import components
from stockwise.llm.embedding_links import near_embeddings
from stockwise.llm.jaccard_join import Overlap, near_duplicates, shared_fragments
from stockwise.llm.mixing import mix_sources


def _roots(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize(("length", "wanted"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_comparing_all_pairs(spark, length, wanted):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", " \t", "Two words", "two WORDS", "three small words"]
    for size in (12, 40, 150, 400, 1027):
        base = list(random.choice(words, size))
        texts.append(" ".join(base + [f"end{i}" for i in range(9)]))
        for edits in (0, 0, 1, 1, 2, 4, 8):
            own = base.copy()
            for at in random.integers(0, size, edits):
                own[at] = f"new{random.integers(1000)}"
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + length]) for i in range(len(w) - length + 1)} or ({tuple(w)} if w else set()))
    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= wanted * len(sets[i] | sets[j])]
    expected = _roots(range(len(texts)), linked)
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, size int")
    found = {r.doc_id: r for r in near_duplicates(rows, length, wanted).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(found[i].n_shingles == len(s) for i, s in enumerate(sets))


def test_repeated_rows_do_not_link_what_is_too_far_apart(spark):
    base = [f"w{i}" for i in range(504)]
    far = base[:-61] + [f"x{i}" for i in range(61)]  # 439 of 561 n-grams in common
    near = base[:-20] + [f"y{i}" for i in range(20)]
    texts = [(1, base), (1, base), (2, far), (2, far), (3, near), (3, ["another", "text"]), (3, near)]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(rows, 5, 80).collect())
    assert found == [(1, 500, 1)] * 2 + [(2, 500, 2)] * 2 + [(3, 1, 3)] + [(3, 500, 1)] * 2


@pytest.mark.parametrize("wanted", [80, 90])
def test_sets_meet_where_they_may_link_and_unrelated_ones_do_not(wanted):
    random = np.random.default_rng(5)
    rule, sets = Overlap(5, wanted, 100), []
    for size in random.integers(10, 60, 1500):
        one = random.integers(0, 2**64, size, dtype=np.uint64)
        gone = random.integers(0, 1 + size * (100 - wanted) // 100)
        sets += [np.sort(one), np.sort(one[gone:])]
    keys, owner, _, _ = rule.signatures(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))))
    own = [set() for _ in sets]
    for k, i in zip(keys.tolist(), owner.tolist()):
        own[i].add(k)
    assert all(own[i] & own[i + 1] for i in range(0, len(sets), 2) if len(sets[i]) > len(sets[i + 1]))
    met = {}
    for k, i in zip(keys.tolist(), owner.tolist()):
        met.setdefault(k, set()).add(i // 2)
    assert max(map(len, met.values())) == 1


def test_embedding_links_equal_brute_force_over_several_shards(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 16))
    vectors = [c + random.normal(size=16) * 0.12 for c in centres for _ in range(12)]
    vectors += [vectors[0]] * 5
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    unit = np.array([r[1] for r in rows[:len(vectors)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    linked = [(a, b) for a, b in zip(*np.nonzero(near)) if a < b and rows[a][2] == rows[b][2]]
    expected = _roots([r[0] for r in rows], linked)
    found = near_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"),
                            shard_size=30).collect()
    assert {r.vec_id: r.component_id for r in found} == expected
    assert sum(r.n_links for r in found) == 2 * len(linked)


def test_mix_meets_its_targets_and_repeats(spark):
    random = np.random.default_rng(1)
    rows = [(i, ["a", "b", "c", None][min(3, i % 5)], "x " * int(random.integers(1, 40))) for i in range(3000)]
    rows += [(9000, "empty", None), (9001, "empty", " "), (9002, "a", "x " * 300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    found = mix_sources(docs, block=100).toPandas()
    assert found.copies.max() <= 2 and len(found) == len(rows)
    found["taken"] = found.copies * found["size"]
    by = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 1).all()
    assert abs(by.target.sum() - 1.5 * found["size"].sum()) < 1
    again = mix_sources(docs.repartition(7), block=100).toPandas()
    assert dict(zip(found.doc_id, found.copies)) == dict(zip(again.doc_id, again.copies))
    assert mix_sources(docs.limit(0)).count() == 0


def test_one_large_group_of_near_copies_equals_comparing_all_pairs(spark):
    """More members than are compared with each other at once; neighbours link, the ends of the chain do not."""
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:i] + [f"x{i}"] + base[i + 1:] if i % 3 else base[i // 9:] + [f"y{i}"] * (i // 9)) for i in range(150)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(rows).collect()} == _roots(range(len(texts)), linked)
    assert near_duplicates(rows.limit(0)).isEmpty()


def test_fingerprints_of_few_documents(spark):
    from stockwise.llm.fingerprints import compare_in_order, fingerprint_neighbours

    texts = ["one two three four five", "", None, "six " * 40, "seven eight nine"]
    for n in (0, 1, 2, 5):
        rows = spark.createDataFrame(list(enumerate(texts[:n])), "doc_id bigint, text string")
        found = sorted(tuple(r) for r in fingerprint_neighbours(rows).collect())
        own = [t or "" for t in texts[:n]]
        _, prints, edited = compare_in_order([*own, *own[:1]]) if n else ([], [], [])
        assert [(f[0], f[1], f[3], f[4]) for f in found] == [
            (i, len(t), prints[i].tobytes().hex(), edited[i].tobytes().hex()) for i, t in enumerate(own)]


def test_fragments_are_dealt_out_once(spark):
    rows = [(1, 10, 0, 2), (1, 11, 0, 3), (1, 11, 1, 3), (2, 10, 0, 2), (2, 10, 0, 2), (3, 12, 0, 1)]
    found = shared_fragments(spark.createDataFrame(rows, "fragment bigint, digest bigint, cut int, room int"))
    assert sorted(map(tuple, found.collect())) == [(*row, 3) for row in rows[:3]]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1


def test_connecting_few_links_takes_few_tasks(spark):
    """The driver keeps a record of every task, so their number must not be that of all shuffles times the partitions."""
    context, parts = spark.sparkContext, 40
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51)], "a bigint, b bigint")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        context.setJobGroup("few-links", "connects few links")
        found = {r.node: r.component for r in components(links).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {i: 0 for i in range(31)} | {50: 50, 51: 50}
    status = context.statusTracker()
    stages = {s for j in status.getJobIdsForGroup("few-links") for s in status.getJobInfo(j).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(status.getStageInfo, stages) if info)
    assert tasks <= 25 * parts
