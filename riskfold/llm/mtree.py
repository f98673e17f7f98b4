"""Exact top-k search by inner product with M-trees.

A vector x gets one more coordinate, sqrt(M^2 - |x|^2), where M is the largest
norm in its tree; queries get 0 there.  Euclidean distance then falls as the
inner product rises, and the triangle inequality bounds scores.  Every tree
holds a bounded share of the vectors in pages, each with its covering radius
and every entry's distance to the page's pivot.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 16


@dataclass
class Node:
    """A page: a leaf holds rows of vectors, an inner page holds child pages; ``apart`` is each one's distance to the pivot."""

    pivot: np.ndarray
    rows: np.ndarray
    apart: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


class MTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = 128):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.page = ids[order], vectors[order], page
        norms = np.einsum("ij,ij->i", self.vectors.astype(float), self.vectors)
        self.most = norms.max()
        self.points = np.column_stack([self.vectors, np.sqrt(self.most - norms)])
        self.random = np.random.Generator(np.random.PCG64(len(ids)))
        self.root = self._node(np.arange(len(ids)), self.points[0])

    def _node(self, rows: np.ndarray, pivot: np.ndarray) -> Node:
        apart = np.linalg.norm(self.points[rows] - pivot, axis=1)
        if len(rows) <= self.page:
            return Node(pivot, rows, apart, apart.max())
        pivots = self.points[self.random.choice(rows, FANOUT, replace=False)]
        near = np.argmin(np.stack([np.linalg.norm(self.points[rows] - p, axis=1) for p in pivots]), axis=0)
        parts = [(rows[near == k], pivots[k]) for k in range(FANOUT) if (near == k).any()]
        if len(parts) == 1:  # equal vectors: cut anywhere
            parts = [(part, pivots[0]) for part in np.array_split(rows, FANOUT)]
        children = [self._node(*part) for part in parts]
        return Node(pivot, rows[:0], np.array([np.linalg.norm(c.pivot - pivot) for c in children]), apart.max(), children)

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), ties to the smaller id; vectors with the query's own id are left out."""
        point = np.append(query, 0).astype(float)
        reach = float(point @ point) + self.most
        slack = 1e-6 * (1 + reach)  # keeps rounding from hiding a tie
        best: list[tuple[int, int]] = []  # a heap of (score, -id)

        def hopeless(distance: np.ndarray | float) -> np.ndarray | bool:
            return len(best) == k and (reach - np.maximum(distance, 0) ** 2) / 2 < best[0][0] - slack

        first = float(np.linalg.norm(point - self.root.pivot))
        queue = [(max(0.0, first - self.root.radius), 0, first, self.root)]
        pushed = 0
        while queue:
            bound, _, away, node = heapq.heappop(queue)
            if hopeless(bound):
                break
            for child, apart in zip(node.children, node.apart):
                if hopeless(abs(away - apart) - child.radius):  # no distance computed
                    continue
                distance = float(np.linalg.norm(point - child.pivot))
                if not hopeless(distance - child.radius):
                    pushed += 1
                    heapq.heappush(queue, (max(0.0, distance - child.radius), pushed, distance, child))
            if len(node.rows):
                rows = node.rows[~np.broadcast_to(hopeless(np.abs(away - node.apart)), len(node.rows))]
                rows = rows[self.ids[rows] != query_id]
                scores = self.vectors[rows] @ query
                top = np.lexsort((self.ids[rows], -scores))[:k]
                for score, other in zip(scores[top].tolist(), self.ids[rows[top]].tolist()):
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -other))
        return [(score, -other) for score, other in best]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, tree_rows: int = 16_384, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    ``vector_col`` holds arrays of whole numbers whose inner products fit 63
    bits.  Each tree holds about ``tree_rows`` vectors, and every query visits
    every tree.  Rows with a null id or vector, or a null component, take no
    part; only vectors of the query's length are compared.  Exact repeats of a
    row count once, and rows with the query's id are not its candidates.
    """
    def clean(rows: DataFrame) -> DataFrame:
        row = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        return row.where("id is not null and vector is not null and forall(vector, x -> x is not null)").distinct().withColumn("size", F.size("vector"))

    members, asked = clean(vectors), clean(queries)
    trees = members.groupBy("size").agg(F.ceil(F.count("*") / tree_rows).cast("long").alias("trees"))
    stored = members.join(trees, "size").select("size", F.pmod(F.xxhash64("id"), "trees").alias("tree"), F.lit(False).alias("asks"), "id", "vector")
    visits = asked.join(trees, "size").select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("tree"), F.lit(True).alias("asks"), "id", "vector")

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come tree by tree, members before queries."""
        key, held, tree = None, [], None
        for batch in batches:
            out = []
            for size, number, asks, own, vector in zip(*(batch.column(c) for c in range(3)), batch.column("id").to_pylist(), batch.column("vector")):
                if (size, number) != key:
                    key, held, tree = (size, number), [], None
                vector = vector.values.to_numpy()
                if not asks.as_py():
                    held.append((own, vector))
                elif held:
                    tree = tree or MTree(np.array([i for i, _ in held]), np.stack([v for _, v in held]))
                    out += [(own, other, score) for score, other in tree.search(own, vector, k)]
            yield pa.record_batch({n: pa.array([r[c] for r in out], pa.int64()) for c, n in enumerate(("query_id", "vec_id", "score"))})

    found = (stored.union(visits).repartition("size", "tree").sortWithinPartitions("size", "tree", "asks")
             .mapInArrow(answered, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
