"""Near-duplicate embeddings by hierarchical navigable small-world graphs, one per shard.

Vectors only link within their label.  A label's vectors are dealt over shards
of bounded size; each shard gets a graph, and every block of vectors queries
every shard of its label.  Before a graph is used, an audit compares it with
brute force and widens its search beam until enough links are found.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.components import components
from stockwise.llm.text_arrays import workers_import_package
from stockwise.session import materialise

#: Links of a vector in the lowest layer, and half as many above.
DEGREE = 24
#: Share of the links found by brute force that an audited graph must find.
RECALL = 0.995
AUDITED = 128


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
           beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` most similar vectors that a best-first walk finds for each query, and their similarities.

    All queries walk in step.  In each step a query looks at the links of its
    most similar vectors that it has not looked at yet; it stops when all in
    its beam have been.  Free places hold -1 with similarity -2.
    """
    n, q = len(vectors), len(queries)
    ids = np.full((q, beam), -1)
    near = np.full((q, beam), -2.0, dtype=np.float32)
    done = np.ones((q, beam), dtype=bool)
    seen = np.zeros((q, n + 1), dtype=bool)
    seen[:, n] = True  # where missing links point
    every = np.arange(q)
    ids[:, 0], near[:, 0], done[:, 0] = entry, np.einsum("ij,ij->i", queries, vectors[entry]), False
    seen[every, entry] = True
    live = every
    while len(live):
        open_ = np.where(done[live], np.float32(-3), near[live])
        picks = np.argsort(-open_, axis=1)[:, :4]
        valid = np.take_along_axis(open_, picks, axis=1) > -3
        going = valid.any(axis=1)
        live, picks, valid = live[going], picks[going], valid[going]
        if not len(live):
            break
        done[live[:, None], picks] = True
        found = links[ids[live[:, None], picks]]
        found[~valid] = n
        found = np.sort(found.reshape(len(live), -1), axis=1)
        fresh = ~seen[live[:, None], found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        row, column = np.nonzero(fresh)
        target = found[row, column]
        seen[live[row], target] = True
        similar = np.full(found.shape, -2.0, dtype=np.float32)
        similar[row, column] = np.einsum("ij,ij->i", queries[live[row]], vectors[target])
        all_near = np.concatenate((near[live], similar), axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[live] = np.take_along_axis(all_near, best, axis=1)
        ids[live] = np.take_along_axis(np.concatenate((ids[live], np.where(fresh, found, -1)), axis=1), best, axis=1)
        done[live] = np.take_along_axis(np.concatenate((done[live], ~fresh), axis=1), best, axis=1)
    return ids, near


def spread_links(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """For each row, up to ``degree`` candidates, best first, that are not closer to one already chosen.

    Places left over go to the best of the others, so that dense clusters stay reachable.
    """
    n = len(vectors)
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(near, order, axis=1)
    chosen = np.zeros(candidates.shape, dtype=bool)
    closest = np.full(candidates.shape, -2.0, dtype=np.float32)
    for j in range(candidates.shape[1]):
        pick = (candidates[:, j] >= 0) & (near[:, j] > closest[:, j]) & (chosen.sum(axis=1) < degree * 2 // 3)
        chosen[pick, j] = True
        rows = np.flatnonzero(pick)
        if len(rows):
            among = vectors[np.maximum(candidates[rows], 0)]
            closest[rows] = np.maximum(closest[rows], np.einsum("ijk,ik->ij", among, vectors[candidates[rows, j]]))
    rank = np.where(candidates < 0, 3, np.where(chosen, 0, 1))
    order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    out = np.full((len(candidates), degree), n)
    found = np.take_along_axis(candidates, order, axis=1)
    out[:, :found.shape[1]] = np.where(found < 0, n, found)
    return out


class Graph:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, build_beam: int = 48, seed: int = 3):
        self.vectors = vectors
        self.beam = build_beam
        random = np.random.default_rng(seed)
        level = np.floor(-np.log(1 - random.random(len(vectors))) / np.log(degree)).astype(int)
        self.order = np.argsort(-level, kind="stable")  # vectors of higher layers come first in all below
        sizes = [int((level >= k).sum()) for k in range(level.max(initial=0) + 1)]
        self.vectors = vectors[self.order]
        self.layers: list[np.ndarray] = []
        for k in range(len(sizes) - 1, -1, -1):
            self.layers.append(self._layer(sizes[k], degree if k == 0 else degree // 2, build_beam))

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        """Where to enter the next layer: the walk through the layers above."""
        entry = np.zeros(len(queries), dtype=np.int64)
        for links in self.layers:
            entry = search(self.vectors[:len(links)], links, queries, entry, 4)[0][:, 0]
        return entry

    def _layer(self, size: int, degree: int, beam: int) -> np.ndarray:
        """Insert the first ``size`` vectors batch by batch, each batch searching what is there already."""
        links = np.full((size, degree), size)
        vectors, done = self.vectors[:size], 0
        while done < size:
            new = np.arange(done, min(size, done + max(degree, min(done, 512))))
            own = vectors[new] @ vectors[new].T
            np.fill_diagonal(own, -2)
            most = min(beam, len(new))
            peers = np.argsort(-own, axis=1)[:, :most]
            near = np.take_along_axis(own, peers, axis=1)
            ids = np.where(near > -2, new[peers], -1)
            if done:
                entry = np.minimum(self._entries(vectors[new]), done - 1)
                there = np.where(links[:done] >= done, done, links[:done])
                old, old_near = search(vectors[:done], there, vectors[new], entry, beam)
                ids, near = np.concatenate((ids, old), axis=1), np.concatenate((near, old_near), axis=1)
            links[new] = spread_links(vectors, ids, near, degree)
            self._link_back(vectors, links, new, degree)
            done = int(new[-1]) + 1
        return links

    @staticmethod
    def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, degree: int) -> None:
        """Give every vector that the new ones link to a link back; too many are thinned out."""
        size = len(links)
        source, target = np.repeat(new, links.shape[1]), links[new].reshape(-1)
        source, target = source[target < size], target[target < size]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        whom, first, count = np.unique(target, return_index=True, return_counts=True)
        for a in range(0, len(whom), 512):
            some = slice(a, a + 512)
            extra = np.full((len(whom[some]), int(count[some].max())), -1)
            place = np.arange(count[some].sum()) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
            extra[np.repeat(np.arange(len(extra)), count[some]), place] = source[first[some][0]:first[some][0] + len(place)]
            old = links[whom[some]]
            extra[(extra[:, :, None] == old[:, None, :]).any(axis=2)] = -1
            both = np.concatenate((np.where(old < size, old, -1), extra), axis=1)
            near = np.einsum("ijk,ik->ij", vectors[np.maximum(both, 0)], vectors[whom[some]])
            links[whom[some]] = spread_links(vectors, both, np.where(both < 0, np.float32(-2), near), degree)

    def query(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the vectors found for each query in the order given at building, with similarities.

        A beam as wide as the graph takes in every vector.
        """
        if beam >= len(self.vectors):
            return np.broadcast_to(self.order, (len(queries), len(self.order))), queries @ self.vectors.T
        entry = np.zeros(len(queries), dtype=np.int64)
        for links in self.layers[:-1]:
            entry = search(self.vectors[:len(links)], links, queries, entry, 4)[0][:, 0]
        ids, near = search(self.vectors, self.layers[-1], queries, entry, beam)
        return np.where(ids >= 0, self.order[ids], -1), near

    def links_above(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Query and vector position of all found pairs at ``least`` or above; full beams are widened."""
        rows, found = [], []
        waiting, beam = np.arange(len(queries)), min(self.beam, len(self.vectors))
        while len(waiting):
            ids, near = self.query(queries[waiting], beam)
            full = (near[:, -1] >= least) if beam < len(self.vectors) else np.zeros(len(near), dtype=bool)
            hit = (near >= least) & (ids >= 0) & ~full[:, None]
            rows.append(np.repeat(waiting, hit.sum(axis=1)))
            found.append(ids[hit])
            waiting, beam = waiting[full], min(2 * beam, len(self.vectors))
        return (np.concatenate(rows), np.concatenate(found)) if rows else (np.zeros(0, int), np.zeros(0, int))

    def audit(self, least: float, recall: float = RECALL, audited: int = AUDITED) -> float:
        """Widen the beam until a sample of the graph's own vectors finds ``recall`` of its links; the share found."""
        sample = self.vectors[np.linspace(0, len(self.vectors) - 1, min(audited, len(self.vectors))).astype(int)]
        true = int((sample @ self.vectors.T >= least).sum())
        while True:
            share = len(self.links_above(sample, least)[0]) / max(true, 1)
            if share >= recall or self.beam >= len(self.vectors):
                return share
            self.beam = min(2 * self.beam, len(self.vectors))


def _unit(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double and in single precision."""
    exact = np.stack(rows.to_numpy()).astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    return exact, exact.astype(np.float32)


def _build(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        exact, single = _unit(rows["vector"])
        graph = Graph(single)
        graph.audit(least)
        return pd.DataFrame({"label": rows["label"].iloc[:1], "shard": rows["shard"].iloc[:1],
                             "graph": [pickle.dumps((graph, exact, rows["node"].to_numpy(), rows["copies"].to_numpy()))]})
    return work


def _local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest position that links lead to, for positions 0 to ``size`` - 1."""
    root = np.arange(size)
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = np.minimum(low, low[low])
        if (low == root).all():
            return root
        root = low


def _ask(least: float, slack: float = 1e-4) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """One block of vectors asks one shard: links per vector, and one link to each local group's first member."""
    def work(_: tuple, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"node": [], "linked": [], "near": []})
        graph, exact, nodes, copies = pickle.loads(shard["graph"].iloc[0])
        own, single = _unit(queries["vector"])
        who = queries["node"].to_numpy()
        row, found = graph.links_above(single, least - slack)
        kept = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", own[row[i:i + 100_000]],
                                                             exact[found[i:i + 100_000]]) >= least
                                                    for i in range(0, len(row), 100_000))])
        kept &= who[row] != nodes[found]
        row, found = row[kept], found[kept]
        linked = np.bincount(row, copies[found], len(who)).astype(np.int64)
        every, at = np.unique(np.concatenate((who, nodes)), return_inverse=True)
        root = _local_roots(at[:len(who)][row], at[len(who):][found], len(every))
        return pd.DataFrame({"node": np.concatenate((who, nodes)),
                             "linked": np.concatenate((linked, np.zeros(len(nodes), np.int64))),
                             "near": every[root[at]]})
    return work


def near_embeddings(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector: str = "embedding",
                    label: str = "label", shard_size: int = 2000) -> DataFrame:
    """Per vector: id, ``n_links``, ``component_id`` and ``kept`` (it is its component's first).

    Vectors of the same non-null label link from a cosine of ``least`` on,
    computed in double precision.  Vectors that are null, empty, zero, or hold
    null or non-finite numbers link with nothing, nor do vectors of different
    lengths.  Equal vectors enter a graph once and count as often as they occur.
    """
    workers_import_package(vectors)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = (F.col(label).isNotNull() & F.coalesce(F.size(vector) > 0, F.lit(False)) & ~F.coalesce(bad, F.lit(True))
             & F.exists(vector, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"),
                          F.when(sound, F.concat_ws("|", F.col(label).cast("string"), F.size(vector))).alias("label"),
                          F.when(sound, F.transform(vector, lambda x: x.cast("double") + 0.0)).alias("vector"))
    nodes = materialise(rows.where("label is not null").groupBy("label", "vector")
                        .agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    shards = nodes.groupBy("label").agg(F.ceil(F.count("*") / shard_size).alias("shards"))
    dealt = materialise(nodes.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("node"), "shards")))
    graphs = materialise(dealt.groupBy("label", "shard").applyInPandas(
        _build(least), "label string, shard bigint, graph binary"))
    asks = dealt.select("label", F.col("shard").alias("block"), "node", "vector",
                        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    asked = graphs.join(shards, "label").select("label", "shard", "graph", F.explode(
        F.sequence(F.lit(0), F.col("shards") - 1)).alias("block"))
    keys = ["label", "block", "shard"]
    found = materialise(asks.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        _ask(least), "node bigint, linked bigint, near bigint"))
    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = components(found.where("near < node").select(F.col("near").alias("a"), F.col("node").alias("b")).distinct())
    known = (nodes.join(counts, "node", "left").join(groups, "node", "left")
             .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    return (rows.join(known, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
