"""Near duplicates by SimHash fingerprints, found in vantage-point trees.

The 64 bits are dealt to a few trees.  Two fingerprints that differ in few bits
differ in at most ``gap`` of them in at least one tree.  A fork of a tree puts
fingerprints with up to ``reach`` differing bits from its vantage point on one
side and the rest on the other.  By the triangle inequality the partner of one
beyond ``reach`` lies beyond ``reach - gap``, so only those in that narrow band
go to both sides, and any two partners meet in a shard, where the whole
fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.hashing import WordHasher, small_batches, xxh64
from riskfold.llm.storage import stored

#: Fingerprints that vantage points are chosen from; the trees hold all of them.
SAMPLE = 1 << 16
#: Fingerprints of a shard that are compared without another fork, and those that one task compares at most.
LEAF, MOST = 1 << 10, 1 << 20
#: Points tried as the vantage point of a fork.
VANTAGES = 8


def simhash(texts: pa.Array, shingle: int = 4) -> np.ndarray:
    """Fingerprint of each text: a bit is set if it is in over half the hashes of its runs of ``shingle`` words.

    Repeated runs count each time, A-Z is taken in lower case, and fewer words
    are one run.  A null text or one without words has fingerprint zero.
    """
    first, starts, ends, data = WordHasher().spans(texts)
    sizes = ends - starts + 1
    at = np.cumsum(sizes) - sizes
    one_space = np.append(data, np.uint8(32))[np.repeat(starts - at, sizes) + np.arange(sizes.sum())]
    one_space[at + sizes - 1] = 32
    one_space[(one_space >= 65) & (one_space <= 90)] += 32
    words = np.diff(first)
    stop, number = np.repeat(first[1:], words), np.arange(len(starts))
    run = np.flatnonzero((number + shingle <= stop) | (number == np.repeat(first[:-1], words)))
    last = np.minimum(run + shingle, stop[run]) - 1
    hashes = xxh64(one_space, at[run], (at + sizes - 1)[last])
    out = np.zeros(len(texts), np.uint64)
    for n, (a, b) in enumerate(zip(*(np.searchsorted(run, x).tolist() for x in (first[:-1], first[1:])))):
        counts = sum(np.unpackbits(hashes[c:min(c + (1 << 16), b)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64) for c in range(a, b, 1 << 16))
        if b > a:
            out[n] = np.packbits(2 * counts > b - a, bitorder="little").view(np.uint64)[0]
    return out


@dataclass
class Fork:
    vantage: np.uint64
    reach: int
    inner: Fork | int
    outer: Fork | int


@dataclass
class Tree:
    """A vantage-point tree over the bits of ``mask``; its leaves are shards numbered from ``start``."""

    mask: np.uint64
    gap: int
    root: Fork | int = 0
    shards: int = 0

    def apart(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)

    def grow(self, points: np.ndarray, leaf: int) -> Tree:
        """Fork until a shard has at most ``leaf`` points, or a fork would send most of them to one side anyway."""
        def sides(own: np.ndarray, vantage: np.uint64) -> tuple[int, int]:
            """(size of the larger side, reach) of the most even fork by a vantage point."""
            upto = np.cumsum(np.bincount(self.apart(own, vantage), minlength=65))
            before = np.concatenate([np.zeros(self.gap, int), upto[:len(upto) - self.gap]])  # how many go to the inner side only
            larger = np.maximum(upto, len(own) - before)
            return int(larger.min()), int(larger.argmin())

        def fork(own: np.ndarray) -> Fork | int:
            if len(own) > leaf:
                (larger, reach), vantage = min((sides(own, v), v) for v in own[::len(own) // VANTAGES])
                if larger <= 0.9 * len(own):
                    apart = self.apart(own, vantage)
                    return Fork(vantage, reach, fork(own[apart <= reach]), fork(own[apart > reach - self.gap]))
            self.shards += 1
            return self.shards - 1

        self.root = fork(points)
        return self

    def place(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(shard, places in ``points``) for all shards that have any; a point can be in several."""
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            if isinstance(node, int):
                yield node, own
                continue
            apart = self.apart(points[own], node.vantage).astype(int)
            for side, keep in ((node.inner, apart <= node.reach), (node.outer, apart > node.reach - self.gap)):
                if keep.any():
                    todo.append((side, own[keep]))


def spanning_links(points: np.ndarray, differ: int) -> list[tuple[int, int]]:
    """Links between places of ``points`` that connect whatever chains of pairs with at most ``differ`` differing bits connect."""
    links: list[tuple[int, int]] = []
    reached: list[int] = []
    left, rest = np.arange(len(points)), points  # places not reached yet, and their fingerprints
    while len(left):
        if not reached:
            reached, left, rest = [int(left[-1])], left[:-1], rest[:-1]
        own = reached.pop()
        near = np.bitwise_count(rest ^ points[own]) <= differ
        if near.any():
            links += [(own, other) for other in left[near].tolist()]
            reached += left[near].tolist()
            left, rest = left[~near], rest[~near]
    return links


def link_fingerprints(prints: DataFrame, differ: int = 4, trees: int = 3) -> DataFrame:
    """Links (a, b) that connect all of the distinct longs ``fingerprint`` that chains of near pairs connect."""
    total = prints.count()
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(total // SAMPLE + 1)) == 0).orderBy(F.xxhash64("fingerprint")).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    masks = [np.uint64(sum(1 << bit for bit in range(t, 64, trees))) for t in range(trees)]
    forest = [Tree(mask, differ // trees).grow(sample, max(16, LEAF * len(sample) // max(total, 1))) for mask in masks]
    start = np.cumsum([0, *(tree.shards for tree in forest)]).tolist()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for number, tree in enumerate(forest):
                for shard, own in tree.place(points):
                    yield pa.record_batch({"shard": np.full(len(own), start[number] + shard), "fingerprint": points[own].view(np.int64)})

    def linked(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.concatenate([b.column("fingerprint").to_numpy() for b in batches]).view(np.uint64)
        number = int(np.searchsorted(start, key[0].as_py(), side="right")) - 1
        tree = Tree(masks[number], differ // trees).grow(points, 4 * LEAF)  # forks anew where the sample was too coarse
        for _, own in tree.place(points):
            a, b = np.array(spanning_links(points[own], differ), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": points[own[a]].view(np.int64), "b": points[own[b]].view(np.int64)})

    shards = stored(prints.select("fingerprint").mapInArrow(placed, "shard long, fingerprint long"), "shards")
    # a shard beyond MOST is cut into blocks, and each task compares two of them; there are few shards, whatever the input
    blocks = shards.groupBy("shard").agg(F.ceil(2 * F.count("*") / MOST).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    cells = shards.join(F.broadcast(blocks), "shard").select("shard", F.explode(pairs).alias("pair"), "fingerprint")
    return cells.groupBy("shard", "pair").applyInArrow(linked, "a long, b long")


def simhash_duplicates(docs: DataFrame, differ: int = 4, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (a long) and ``component_id`` of every row: the smallest id reachable over links.

    Documents link when their fingerprints differ in at most ``differ`` bits.
    Null texts and texts without words all have fingerprint zero and link like
    any others.  Rows with the same id keep their own fingerprints; a row
    without an id gets the component of its fingerprint.  An empty table gives no rows.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": simhash(batch.column("text"), shingle).view(np.int64)})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInArrow(described, "id long, fingerprint long"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "prints")
    components = connected_components(link_fingerprints(prints, differ)).withColumnRenamed("id", "fingerprint")
    placed = prints.join(components, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    owner = placed.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(owner, "fingerprint").select("id", "fingerprint", "component_id")
