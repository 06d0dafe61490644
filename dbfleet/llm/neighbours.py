"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

One more component makes all vectors equally long, so that the largest inner product is the
smallest distance.  The tree is fitted on at most ``SAMPLE`` vectors; every vector is then put
into a leaf.  A query takes the tree's nodes from a priority queue, nearest first, which gives
the order in which it visits leaves.  How many it visits is calibrated: ``PROBES`` queries are
compared with all vectors, and visits widen until ``RECALL`` of their true neighbours
lie in visited leaves.  A query whose leaves hold fewer vectors than it asks for visits further ones.

Leaves are searched in blocks of about ``BLOCK`` rows, so a leaf full of equal vectors is shared by many
tasks.  Vectors that are null, zero, of another length than most, or hold a null or non-finite
component take no part; of rows with one id, one takes part.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.llm.tables import stored

SAMPLE = 20_000
BRANCHES = 8
LEAVES = 20  # a part of the sample is a leaf from this share on: one in 20
PROBES = 200
RECALL = 0.95
BLOCK = 20_000
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Centres of all nodes; a node's children are consecutive, a leaf has none."""

    centres: np.ndarray
    first: np.ndarray
    count: np.ndarray
    longest: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        gap = np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0)
        return np.concatenate([vectors, np.sqrt(gap)[:, None]], 1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into, going down by the nearest centre."""
        x, node = self.lifted(vectors), np.zeros(len(vectors), np.int64)
        while True:
            inner = np.flatnonzero(self.count[node])
            if not len(inner):
                return node
            for parent in np.unique(node[inner]):
                at = inner[node[inner] == parent]
                a, n = self.first[parent], self.count[parent]
                node[at] = a + np.argmin(((x[at][:, None] - self.centres[a:a + n]) ** 2).sum(2) if len(at) < 64 else _distances(x[at], self.centres[a:a + n]), 1)

    def visits(self, query: np.ndarray, leaves: int, rows: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves for a query, taken best bin first from a priority queue.

        With the number of ``rows`` in each node's leaf, visits go on until there are ``least`` of them.
        """
        x = np.append(query, 0.0)
        queue, out, held = [(0.0, 0)], [], 0
        while queue and (len(out) < leaves or (rows is not None and held < least)):
            _, node = heapq.heappop(queue)
            if not self.count[node]:
                out.append(node)
                held += 0 if rows is None else int(rows[node])
                continue
            a, n = int(self.first[node]), int(self.count[node])
            for k, d in enumerate(((self.centres[a:a + n] - x) ** 2).sum(1).tolist()):
                heapq.heappush(queue, (d, a + k))
        return out


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * x @ centres.T


def fit(sample: np.ndarray, longest: float, seed: int = 3) -> Tree:
    """Split the sample by k-means, and its parts again, until leaves are small."""
    rng = np.random.default_rng(seed)
    tree = Tree(np.zeros((1, sample.shape[1] + 1)), np.zeros(1, np.int64), np.zeros(1, np.int64), longest)
    x = tree.lifted(sample)
    centres, first, count, parts = [np.zeros(x.shape[1])], [0], [0], [np.arange(len(x))]
    leaf = max(50, len(sample) // LEAVES)
    node = 0
    while node < len(parts):
        rows = x[parts[node]]
        start = np.unique(rows, axis=0) if len(rows) > leaf else rows[:0]
        if len(start) > 1:
            c = rng.permutation(start)[:BRANCHES]
            for _ in range(12):
                near = np.argmin(_distances(rows, c), 1)
                size = np.bincount(near, minlength=len(c))
                c = c[size > 0] if (size == 0).any() else np.stack([np.bincount(near, column, len(c)) for column in rows.T], 1) / size[:, None]
            near = np.argmin(_distances(rows, c), 1)
            used = np.unique(near)
            if len(used) > 1:
                first[node], count[node] = len(parts), len(used)
                for k in used:
                    centres.append(c[k])
                    first.append(0)
                    count.append(0)
                    parts.append(parts[node][near == k])
        node += 1
    return Tree(np.stack(centres), np.array(first), np.array(count), longest)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` largest inner products among ``vectors``, ties to the smaller id."""
    out = []
    for begin in range(0, len(queries), 256):
        rough = queries[begin:begin + 256] @ vectors.T
        rough[query_ids[begin:begin + 256][:, None] == ids] = -np.inf
        edge = np.partition(rough, -min(k, len(ids)), 1)[:, -min(k, len(ids))]
        for row, (scores, low) in enumerate(zip(rough, edge), begin):
            # Summed in one way for all, so that equal vectors have equal scores.
            at = np.flatnonzero((scores >= low - 1e-9 * (1 + abs(low))) & (scores > -np.inf)) if low > -np.inf else np.flatnonzero(scores > -np.inf)
            exact = (vectors[at] * queries[row]).sum(1)
            top = np.lexsort((ids[at], -exact))[:k]
            out.append((np.full(len(top), query_ids[row]), ids[at][top], exact[top]))
    q, v, s = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pd.DataFrame({"query_id": q, "vec_id": v, "score": s})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Merge the blocks' results: the ``k`` best of each query with their ranks."""
    best_first = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best_first.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors with the largest inner products.

    ``queries`` are rows like those of ``vectors``; a query never finds its own id.
    """
    spark = vectors.sparkSession
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    good = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    clean = lambda df: df.where(good & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("vec_id"), v.alias("v")).dropDuplicates(["vec_id"])
    rows = clean(vectors)
    length = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("long"))
    usual = length.orderBy(F.desc("rows"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("v") == usual["n"]
    pick = rows.where(same).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    tree = spark.sparkContext.broadcast(fit(np.stack(pick["v"]), float(np.sqrt(usual["long"]))))

    def into_leaves(batches):
        for b in batches:
            yield b.assign(leaf=tree.value.leaf_of(np.stack(b["v"])) if len(b) else np.zeros(0, np.int64))

    placed = stored(rows.where(same).mapInPandas(into_leaves, "vec_id long, v array<double>, leaf long"), "leaves")
    asked = clean(queries).where(same)
    visits = _calibrate(placed, asked, tree, k)
    filled = placed.groupBy("leaf").count().toPandas()
    held = spark.sparkContext.broadcast(np.bincount(filled["leaf"], filled["count"], len(tree.value.count)).astype(np.int64))

    def routes(batches):
        for b in batches:
            for begin in range(0, len(b), 64):
                part = b.iloc[begin:begin + 64]
                leaves = [tree.value.visits(x, visits, held.value, k + 1) for x in part["v"]]  # one may be the query itself
                yield pd.DataFrame({"leaf": np.concatenate(leaves), "vec_id": np.repeat(part["vec_id"].to_numpy(), [len(x) for x in leaves]),
                                    "v": [x for x, n in zip(part["v"], leaves) for _ in n]})

    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    cut = placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    routed = (asked.mapInPandas(routes, "leaf long, vec_id long, v array<double>").join(blocks, "leaf")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(x):
            return best(np.zeros((0, 1)), np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0, np.int64), k)
        return best(np.stack(q["v"]), q["vec_id"].to_numpy(), np.stack(x["v"]), x["vec_id"].to_numpy(), k)

    return _ranked(routed.groupBy("leaf", "block").cogroup(cut.groupBy("leaf", "block")).applyInPandas(search, FOUND), k)


def _calibrate(placed: DataFrame, asked: DataFrame, tree, k: int) -> int:
    """Leaves to visit so that ``RECALL`` of the true neighbours of ``PROBES`` queries are met."""
    probes = asked.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(PROBES).toPandas()
    if not len(probes):
        return 1
    ids, x = probes["vec_id"].to_numpy(), np.stack(probes["v"])
    leaves = int((tree.value.count == 0).sum())

    def scan(batches):
        for b in batches:
            if len(b):
                yield best(x, ids, np.stack(b["v"]), b["vec_id"].to_numpy(), k)

    true = _ranked(placed.select("vec_id", "v").mapInPandas(scan, FOUND), k)
    true = true.join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    if not len(true):
        return 1
    order = {q: {leaf: n for n, leaf in enumerate(tree.value.visits(v, leaves), 1)} for q, v in zip(ids, x)}
    needed = np.sort([order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(RECALL * len(needed))) - 1)])
