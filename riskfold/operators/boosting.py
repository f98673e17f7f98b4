"""Gradient-boosted trees on binned features.

Features are binned once.  A tree is grown from sums of gradient and curvature
for each node, feature and bin, and each split learns on which side missing
values do better.  Trees grow level by level, or leaf by leaf: then the leaf
with the most gain is always split next.  Several models, such as those of the
folds, grow side by side, and one pass serves all of them.

Gradients are summed as whole numbers, so the trees depend neither on the order
of the rows nor on where the sums are made.  With a table of at most
``IN_ONE_TASK`` values each model is therefore trained in a task of its own; a
larger one is summed in all tasks by one job for every level, with the same trees.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.metrics import auc_ks
from riskfold.operators.woe import values_of
from riskfold.sources.store import fixed_table, read_stored, write_atomic

#: Values (rows times features), of a byte each, up to which a model is trained in one task.
IN_ONE_TASK = 1 << 25
#: Rows of a larger table that a task takes into memory at once.
BLOCK_ROWS = 1 << 17
#: Values, of eight bytes each, that a task holds while it looks for thresholds.
BLOCK_VALUES = 1 << 23
#: Most distinct values that such a block keeps of a feature.
QUANTILE_POINTS = 10_000
#: Gradients are counted in steps of one over this.
STEPS = 1 << 30
#: Trees after which a job no longer adds up the margins of earlier ones.
KEEP_MARGINS = 10
NODES = ("tree int, node long, feature string, threshold double, missing_left boolean, gain double, hessian double, "
         "weight double, n_rows long, base double, loss string")


@dataclass(frozen=True)
class Settings:
    rounds: int = 10
    depth: int = 4
    leaves: int | None = None  # grow leaf by leaf up to so many
    rate: float = 0.06
    rows: float = 0.8
    features: float = 0.8
    redraw: int = 1  # rounds that share a draw of rows
    loss: str = "logistic"
    bins: int = 255
    ridge: float = 1.0
    least_hessian: float = 1.0
    seed: int = 0

    @property
    def base(self) -> float:
        """Margin before the first tree: a chance of one half."""
        return 0.0 if self.loss == "logistic" else 0.5

    def chance(self, margin: np.ndarray) -> np.ndarray:
        return 0.5 * (1 + np.tanh(margin / 2)) if self.loss == "logistic" else margin

    def features_of(self, tree: int, width: int) -> np.ndarray:
        pick = np.random.Generator(np.random.PCG64([self.seed, tree]))
        return np.sort(pick.choice(width, max(1, int(self.features * width)), replace=False))

    def draws(self, trees: range, keys: Sequence[bytes]) -> np.ndarray:
        """Which rows each tree (from 1) learns from, by a hash of their keys: a bit for each tree, by row."""
        drawn: dict[int, np.ndarray] = {}
        for first in (starts := [(tree - 1) // self.redraw * self.redraw + 1 for tree in trees]):
            if first not in drawn:
                name = f"rows:{first}:".encode()
                drawn[first] = np.frombuffer(b"".join([hashlib.md5(name + k).digest()[:4] for k in keys]), ">u4") < self.rows * 2**32
        return np.packbits(np.stack([drawn[first] for first in starts], axis=1), axis=1)


@dataclass
class Node:
    gradient: float
    hessian: float
    n_rows: int
    feature: int = -1  # -1 for a leaf
    cut: int = 0  # bins up to this one go left
    missing_left: bool = False
    gain: float = 0.0


Tree = dict[int, Node]


def node_of(sums: Sequence[int]) -> Node:
    """A leaf with these sums of gradient, hessian and rows."""
    return Node(int(sums[0]) / STEPS, int(sums[1]) / STEPS, int(sums[2]))


def best_split(sums: np.ndarray, allowed: np.ndarray, s: Settings) -> tuple[Node, Node, Node] | None:
    """The split with the most gain and its two sides, from ``sums`` by (gradient, hessian, rows), allowed feature and bin; bin 0 is missing."""
    total = sums[:, 0].sum(axis=1)
    if total[1] < 2 * s.least_hessian * STEPS:
        return None
    worth = lambda g, h: (g / STEPS) ** 2 / (h / STEPS + s.ridge)
    f, cut = np.nonzero(sums[2, :, 1:-1])  # behind an empty bin the sides are those behind the bin before it
    upto = np.cumsum(filled := sums[:, f, cut + 1], axis=1)
    start = np.searchsorted(f, f)  # the first filled bin of the same feature
    upto -= upto[:, start] - filled[:, start]
    left = np.stack([upto, upto + sums[:, f, 0]], axis=2)  # missing values right, then left
    right = total[:, None, None] - left
    gain = worth(left[0], left[1]) + worth(right[0], right[1]) - worth(total[0], total[1])
    gain[(np.minimum(left[1], right[1]) < s.least_hessian * STEPS) | (np.minimum(left[2], right[2]) == 0)] = 0
    if not gain.size or gain.max() <= 1e-12:
        return None
    at, side = (int(k) for k in np.unravel_index(gain.argmax(), gain.shape))
    node = node_of(total)
    node.feature, node.cut, node.missing_left, node.gain = int(allowed[f[at]]), int(cut[at]) + 1, bool(side), float(gain[at, side])
    return node, node_of(left[:, at, side]), node_of(right[:, at, side])


def sides(node: Node, codes: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a split node that go left, and those that go right; ``codes`` are by feature and row."""
    code = codes[node.feature][own]
    left = (code <= node.cut) & ((code > 0) | node.missing_left)
    return own[left], own[~left]


def leaf_of(tree: Tree, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, its rows) of a finished tree."""
    todo = [(1, np.arange(codes.shape[1]))]
    while todo:
        number, own = todo.pop()
        if tree[number].feature < 0:
            yield number, own
        else:
            todo += zip((2 * number, 2 * number + 1), sides(tree[number], codes, own))


def output(tree: Tree, codes: np.ndarray, s: Settings) -> np.ndarray:
    out = np.zeros(codes.shape[1])
    for number, own in leaf_of(tree, codes):
        out[own] = -s.rate * tree[number].gradient / (tree[number].hessian + s.ridge)
    return out


def ranking_auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    """Area under the ROC curve, ties counted half; None without both classes."""
    values, place, times = np.unique(scores, return_inverse=True, return_counts=True)
    rank = (np.cumsum(times) - (times - 1) / 2)[place]
    bad, n = int((labels == 1).sum()), len(labels)
    return float((rank[labels == 1].sum() - bad * (bad + 1) / 2) / (bad * (n - bad))) if 0 < bad < n else None


@dataclass
class Block:
    """Rows in memory, with a margin for each model; model k leaves out the rows of ``folds[k]``.

    ``draws`` has a bit for each tree.
    """

    draws: np.ndarray
    codes: np.ndarray
    labels: np.ndarray
    fold: np.ndarray
    margins: np.ndarray
    folds: Sequence[int]
    placed: tuple[int, dict | None] = (0, None)  # a tree and the rows of its leaves
    searched: tuple[int, dict | None] = (0, None)  # a tree and the sums of its nodes

    def drawn(self, number: int) -> np.ndarray:
        byte, bit = divmod(number - 1, 8)
        return (self.draws[:, byte] >> (7 - bit)) & 1

    def rows_of(self, model: int, tree: Tree, node: int, number: int) -> np.ndarray:
        """The rows that a leaf of the growing tree learns from; those of a split node are handed to its sides once."""
        if self.placed[0] != number:
            self.placed = number, {}
        known = self.placed[1]
        if (model, node) not in known:
            if node == 1:
                known[model, 1] = np.flatnonzero(self.fold != self.folds[model])
            else:
                own = self.rows_of(model, tree, node // 2, number)
                known[model, node & ~1], known[model, node | 1] = sides(tree[node // 2], self.codes, own)
                del known[model, node // 2]
        return known[model, node]

    def sums(self, trees: Sequence[Tree], wanted: Sequence[Sequence[int]], number: int, s: Settings) -> Iterator[tuple[int, int, np.ndarray]]:
        """(model, node, sums) for the wanted leaves of the growing trees."""
        allowed, size, chosen = s.features_of(number, len(self.codes)), s.bins + 1, self.drawn(number)
        for model, nodes in enumerate(wanted):
            parts = [(leaf, self.rows_of(model, trees[model], leaf, number)) for leaf in nodes]
            if not parts:
                continue
            rows = np.concatenate([own for _, own in parts])
            start = np.repeat(np.arange(len(parts)) * size, [len(own) for _, own in parts])
            p, drawn = s.chance(self.margins[model][rows]), chosen[rows]
            slope = np.rint((p - self.labels[rows]) * STEPS) * drawn
            bend = (np.rint(p * (1 - p) * STEPS) if s.loss == "logistic" else float(STEPS)) * drawn
            sums = np.empty((3, len(allowed), len(parts) * size), np.int64)
            for k, feature in enumerate(allowed):
                at = start + self.codes[feature][rows]
                for j, weights in enumerate((slope, bend, None)):
                    sums[j, k] = np.bincount(at, weights, len(parts) * size)
            for k, (leaf, _) in enumerate(parts):
                yield model, leaf, sums[:, :, k * size:(k + 1) * size]

    def best(self, trees: Sequence[Tree], wanted: Sequence[Sequence[int]], number: int, s: Settings) -> dict:
        allowed = s.features_of(number, len(self.codes))
        if self.searched[0] != number:
            self.searched = number, {}
        known = self.searched[1]
        # of two sides of a split only the smaller is summed; the other is what it leaves of their parent
        smaller = [[n for n in nodes if (model, n // 2) not in known or (tree[n].n_rows, n) < (tree[n ^ 1].n_rows, n ^ 1)]
                   for model, (tree, nodes) in enumerate(zip(trees, wanted))]
        known.update({(model, node): sums for model, node, sums in self.sums(trees, smaller, number, s)})
        asked = [(model, node) for model, nodes in enumerate(wanted) for node in nodes]
        known.update({(m, n): known[m, n // 2] - known[m, n ^ 1] for m, n in asked if (m, n) not in known})
        return {place: (best_split(known[place], allowed, s), known[place][:, 0].sum(axis=1)) for place in asked}

    def add(self, trees: Sequence[Tree], s: Settings) -> None:
        self.margins = np.stack([m + output(tree, self.codes, s) for m, tree in zip(self.margins, trees)])

    def measured(self, s: Settings) -> list[tuple[float | None, float | None]]:
        """AUC and mean squared error of each model on the rows that it leaves out."""
        out = []
        for fold, margin in zip(self.folds, self.margins):
            held = self.fold == fold
            y, p = self.labels[held], s.chance(margin[held])
            out.append((ranking_auc(y, p), float(((p - y) ** 2).mean()) if len(y) else None))
        return out


def shape(found: dict, s: Settings) -> tuple[Tree, list[int]]:
    """A tree as far as the best splits of its nodes are ``found``, and the leaves to search next; none once it is final.

    Growing leaf by leaf, leaves that are likely to be split are searched ahead, which leaves the tree as it is.
    """
    tree, final = {1: node_of(found[1][1] if found else (0, 0, 0))}, True
    while True:
        ends = [n for n in tree if tree[n].feature < 0]
        ready = sorted((n for n in ends if found.get(n, (None,))[0]), key=lambda n: (-found[n][0][0].gain, n))
        unknown = [n for n in ends if n not in found and (s.leaves or n.bit_length() <= s.depth)]
        if s.leaves and len(ends) >= s.leaves:
            ready = []
        elif unknown:
            final = False
        if not ready:
            return tree, [] if final else unknown
        for n in ready[:1] if s.leaves else ready:
            tree[n], tree[2 * n], tree[2 * n + 1] = found[n][0]


def grow(source: Block | Spread, models: int, number: int, s: Settings) -> list[Tree]:
    """The next tree of every model; ``number`` counts from 1."""
    found: list[dict] = [{} for _ in range(models)]
    while True:
        trees, wanted = zip(*(shape(own, s) for own in found))
        if not any(wanted):
            return list(trees)
        best = source.best(trees, wanted, number, s)
        for model, nodes in enumerate(wanted):
            for node in nodes:  # a model without rows has no sums
                found[model][node] = best.get((model, node), (None, (0, 0, 0)))


@dataclass
class Boosted:
    """Trees of each model, and after each round the AUC and the mean squared error of each on its held-out rows."""

    trees: list[list[Tree]]
    curve: list[list[tuple[float | None, float | None]]]


def mean_auc(scores: Sequence[tuple[float | None, float | None]]) -> float | None:
    known = [auc for auc, _ in scores if auc is not None]
    return sum(known) / len(known) if known else None


def first_best(values: Sequence[float | None], least: bool = False) -> int:
    """Place of the first best value."""
    return max(range(len(values)), key=lambda k: (values[k] is not None, (-values[k] if least else values[k]) if values[k] is not None else 0, -k))


def last_round(curve: Sequence, s: Settings, patience: int | None, watch: Sequence[str]) -> int:
    """The round that ends the training unless a later one than those of ``curve`` is a new best."""
    if patience is None:
        return s.rounds
    series = {"auc": ([mean_auc(x) for x in curve], False), "l2": ([x[0][1] for x in curve], True)}
    return min(s.rounds, *(patience + 1 + (first_best(*series[w]) if curve else 0) for w in watch))


def boost(source: Tasks | Spread, models: int, s: Settings, patience: int | None = None, watch: Sequence[str] = ("auc",)) -> Boosted:
    """Train up to ``s.rounds`` rounds; stop once a watched metric has gone ``patience`` rounds without a new best."""
    out = Boosted([[] for _ in range(models)], [])
    while (done := len(out.trees[0])) < (last := last_round(out.curve, s, patience, watch)):
        trees, curve = source.rounds(out.trees, range(done + 1, last + 1), s, patience is not None)
        out = Boosted([own + more for own, more in zip(out.trees, trees)], out.curve + curve)
    return out


class Tasks:
    """Trains each model in a task of its own."""

    def __init__(self, rows: DataFrame, folds: Sequence[int]):
        self.folds = list(folds)
        models = F.explode(F.array(*[F.lit(k) for k in range(len(self.folds))]))
        self.rows = rows.drop("key").withColumn("model", models).repartitionById(len(self.folds), "model")

    def rounds(self, before: list[list[Tree]], numbers: range, s: Settings, measured: bool) -> tuple[list[list[Tree]], list]:
        """The trees of each model in these rounds and, if ``measured``, the metrics after every round."""
        folds = self.folds

        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            rows = pa.Table.from_batches(held) if held else None
            for model in pc.unique(rows["model"]).to_pylist() if rows else []:
                block = block_of(rows.filter(pc.equal(rows["model"], model)), [folds[model]], s.base)
                for tree in before[model]:
                    block.add([tree], s)
                trees, scores = [], []
                for number in numbers:
                    trees += grow(block, 1, number, s)
                    block.add(trees[-1:], s)
                    scores += block.measured(s) if measured else []
                yield pa.record_batch({"model": pa.array([model], pa.int32()), "trained": [pickle.dumps((trees, scores))]})

        found = {r["model"]: pickle.loads(r["trained"]) for r in self.rows.mapInArrow(trained, "model int, trained binary").collect()}
        nothing = [{1: node_of((0, 0, 0))} for _ in numbers], [(None, None)] * len(numbers) * measured
        trees, scores = zip(*(found.get(k, nothing) for k in range(len(folds))))
        return list(trees), [list(x) for x in zip(*scores)]


class Spread:
    """Rows that stay on the cluster; every level of the trees is one job."""

    def __init__(self, rows: DataFrame, folds: Sequence[int], s: Settings, width: int):
        self.folds, self.pending, self.width = list(folds), [], width
        self.rows = fixed_table(rows.drop("key").withColumn("margins", F.array_repeat(F.lit(s.base), len(folds))))

    def rounds(self, before: list[list[Tree]], numbers: range, s: Settings, measured: bool) -> tuple[list[list[Tree]], list]:
        """As :meth:`Tasks.rounds`; the metrics of all these rounds come from one pass."""
        rows, pending, grown = self.rows, self.pending, []
        for number in numbers:
            grown.append(grow(self, len(self.folds), number, s))
            self.add(grown[-1], s)
        return [list(own) for own in zip(*grown)], self.measured(rows, pending, grown, s) if measured else []

    def best(self, trees: Sequence[Tree], wanted: Sequence[Sequence[int]], number: int, s: Settings) -> dict:
        folds, pending, allowed = self.folds, self.pending, s.features_of(number, self.width)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[tuple[int, int], np.ndarray] = {}
            for _, block in blocks_of(batches, folds, pending, s):
                for model, node, sums in block.sums(trees, wanted, number, s):
                    held[model, node] = held.get((model, node), 0) + sums
            for (model, node), sums in held.items():
                at = np.flatnonzero(sums[2])  # most bins of a small node are empty
                yield pa.record_batch({"model": pa.array([model], pa.int32()), "node": [node], "at": [at.astype(np.int32).tobytes()], "sums": [sums.reshape(3, -1)[:, at].tobytes()]})

        def merged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((3, len(allowed) * (s.bins + 1)), np.int64)
            for batch in batches:
                for at, sums in zip(batch.column("at").to_pylist(), batch.column("sums").to_pylist()):
                    total[:, np.frombuffer(at, np.int32)] += np.frombuffer(sums, np.int64).reshape(3, -1)
            total = total.reshape(3, len(allowed), -1)
            split = best_split(total, allowed, s)
            numbers = [[n.gradient, n.hessian, n.n_rows, n.feature, n.cut, n.missing_left, n.gain] for n in split or ()]
            yield pa.record_batch({"model": pa.array([key[0].as_py()], pa.int32()), "node": [key[1].as_py()], "split": pa.array([np.array(numbers, float).ravel()], pa.list_(pa.float64())),
                                   "total": pa.array([total[:, 0].sum(axis=1)], pa.list_(pa.int64()))})

        parts = self.rows.mapInArrow(partial, "model int, node long, at binary, sums binary")
        found = parts.groupBy("model", "node").applyInArrow(merged, "model int, node long, split array<double>, total array<long>").collect()
        node = lambda x: Node(x[0], x[1], int(x[2]), int(x[3]), int(x[4]), bool(x[5]), x[6])
        return {(r["model"], r["node"]): (tuple(node(r["split"][k:k + 7]) for k in (0, 7, 14)) if r["split"] else None, r["total"]) for r in found}

    def add(self, trees: Sequence[Tree], s: Settings) -> None:
        self.pending = [*self.pending, trees]
        if len(self.pending) == KEEP_MARGINS:
            self.rows, self.pending = fixed_table(self._with_margins(s)), []

    def _with_margins(self, s: Settings) -> DataFrame:
        folds, pending = self.folds, self.pending

        def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, block in blocks_of(batches, folds, pending, s):
                yield batch.set_column(batch.schema.get_field_index("margins"), "margins", pa.array(list(block.margins.T), pa.list_(pa.float64())))

        return self.rows.mapInArrow(moved, self.rows.schema)

    def measured(self, rows: DataFrame, pending: Sequence, grown: Sequence[Sequence[Tree]], s: Settings) -> list[list[tuple[float | None, float | None]]]:
        """Metrics after each round of ``grown``, from ``rows`` as they were before it."""
        folds = self.folds

        def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, block in blocks_of(batches, folds, pending, s):
                for number, trees in enumerate(grown):
                    block.add(trees, s)
                    for model, fold in enumerate(folds):
                        held = block.fold == fold
                        n = int(held.sum())
                        yield pa.record_batch({"round": np.full(n, number, np.int32), "model": np.full(n, model, np.int32), "label": block.labels[held], "score": block.margins[model][held]})

        held = fixed_table(rows.mapInArrow(followed, "round int, model int, label int, score double"))
        chance, by = 1 / (1 + F.exp(-F.col("score"))) if s.loss == "logistic" else F.col("score"), ["round", "model"]
        errors = {(r["round"], r["model"]): r["l2"] for r in held.groupBy(*by).agg(F.avg((chance - F.col("label")) ** 2).alias("l2")).collect()}
        aucs = {(r["round"], r["model"]): r["auc"] for r in auc_ks(held, by, places=None).collect()}
        return [[(aucs.get((number, k)), errors.get((number, k))) for k in range(len(folds))] for number in range(len(grown))]


def with_draws(rows: DataFrame, s: Settings) -> DataFrame:
    """``rows`` with the column ``drawn``, the bits of :meth:`Settings.draws` for all trees."""
    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = s.draws(range(1, s.rounds + 1), batch.column("key").cast(pa.binary()).to_pylist())
                yield batch.append_column("drawn", pa.array([row.tobytes() for row in bits], pa.binary()))

    return rows.mapInArrow(drawn, rows.withColumn("drawn", F.lit(b"")).schema)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The bytes of a column of binary values of one length, by row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def block_of(rows: pa.RecordBatch | pa.Table, folds: Sequence[int], base: float | None = None) -> Block:
    codes = matrix(rows.column("codes")).T.copy()
    margins = np.full((len(folds), rows.num_rows), base) if base is not None else np.array(rows.column("margins").to_pylist()).T
    return Block(matrix(rows.column("drawn")), codes, rows.column("label").to_numpy(), rows.column("fold").to_numpy(), margins, folds)


def blocks_of(batches: Iterator[pa.RecordBatch], folds: Sequence[int], pending: Sequence[Sequence[Tree]], s: Settings) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """The rows of a task, their margins brought up to date with the ``pending`` trees."""
    def block(held: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, Block]:
        rows = pa.concat_batches(held)
        own = block_of(rows, folds)
        for trees in pending:
            own.add(trees, s)
        return rows, own

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield block(held)
            held = []
    if held:
        yield block(held)


@dataclass
class BoostedTrees:
    """A trained model: thresholds instead of bins, so that it scores raw values."""

    features: list[str]
    cuts: list[np.ndarray]
    trees: list[Tree]
    settings: Settings
    curve: list = field(default_factory=list)
    leaves: list[int] = field(init=False)  # of each tree trained, also of those cut off later

    def __post_init__(self) -> None:
        self.leaves = [sum(n.feature < 0 for n in tree.values()) for tree in self.trees]

    def threshold(self, node: Node) -> float:
        """Values below it go left; infinite where a split only parts missing values from the rest."""
        return float(np.append(self.cuts[node.feature], np.inf)[node.cut - 1])

    def nodes(self, spark: SparkSession) -> DataFrame:
        """One row for each split and leaf; a node n has the children 2n (below the threshold) and 2n + 1."""
        rows = []
        for number, tree in enumerate(self.trees, 1):
            for n, node in sorted(tree.items()):
                split = node.feature >= 0
                weight = None if split else -self.settings.rate * node.gradient / (node.hessian + self.settings.ridge)
                rows.append((number, n, self.features[node.feature] if split else None, self.threshold(node) if split else None,
                             node.missing_left if split else None, node.gain if split else None, node.hessian, weight, node.n_rows, self.settings.base, self.settings.loss))
        return spark.createDataFrame(rows, NODES)

    def save(self, spark: SparkSession, path: str) -> str:
        return write_atomic(self.nodes(spark).coalesce(1), path)


def load_nodes(spark: SparkSession, path: str) -> list:
    return read_stored(spark, path).collect()


def score_nodes(rows: DataFrame, nodes: Sequence, keep: Sequence[str], score: str = "score") -> DataFrame:
    """``keep`` and the score of every row, from a model's nodes alone."""
    features = sorted({n["feature"] for n in nodes if n["feature"]})
    place = {f: k for k, f in enumerate(features)}
    trees: dict[int, dict] = {}
    for n in nodes:
        trees.setdefault(n["tree"], {})[n["node"]] = (place.get(n["feature"], -1), n["threshold"], n["missing_left"], n["weight"])
    base, loss = nodes[0]["base"], nodes[0]["loss"]
    inputs = rows.select(F.struct(*[F.col(k) for k in keep]).alias("row"), values_of(features).alias("x"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(features))
            margin = np.full(len(x), base)
            for _, tree in sorted(trees.items()):
                todo = [(1, np.arange(len(x)))]
                while todo:
                    number, own = todo.pop()
                    feature, threshold, missing_left, weight = tree[number]
                    if feature < 0:
                        margin[own] += weight
                        continue
                    value = x[own, feature]
                    left = (value < threshold) | (np.isnan(value) & missing_left)
                    todo += [(2 * number, own[left]), (2 * number + 1, own[~left])]
            yield pa.record_batch({"row": batch.column("row"), "score": pa.array(Settings(loss=loss).chance(margin))})

    schema = inputs.select("row", F.lit(0.0).alias("score")).schema
    return inputs.mapInArrow(scored, schema).select("row.*", F.col("score").alias(score))


def thinned(values: np.ndarray, weights: np.ndarray, most: int = QUANTILE_POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order with their weights added up; of more than ``most``, those at even ranks stand for the ones before them."""
    values, place = np.unique(values, return_inverse=True)
    upto = np.cumsum(np.bincount(place, weights, len(values)))
    if len(values) > most:
        at = np.unique(np.searchsorted(upto, np.ceil(np.arange(1, most + 1) * (upto[-1] / most)).clip(max=upto[-1])))
        values, upto = values[at], upto[at]
    return values, np.diff(upto, prepend=0)


def thresholds(inputs: DataFrame, width: int, bins: int) -> list[np.ndarray]:
    """Up to ``bins`` - 1 quantiles of each of the ``width`` values in ``x``, without those at its least value, which would send nothing left.

    Tasks pass on a short summary of each feature, whose ranks are right to one in ``QUANTILE_POINTS``.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summary() -> Iterator[pa.RecordBatch]:
            x = np.concatenate(held).reshape(-1, width)
            for k in range(width):
                known = x[~np.isnan(x[:, k]), k]
                if len(known):
                    values, weights = thinned(known, np.ones(len(known)))
                    yield pa.record_batch({"feature": pa.array([k], pa.int32()), "least": [float(known.min())], "points": [np.stack([values, weights]).tobytes()]})

        held: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column("x").flatten().to_numpy())
            if sum(map(len, held)) >= BLOCK_VALUES:
                yield from summary()
                held = []
        if held:
            yield from summary()

    def merged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, least = np.zeros((2, 0)), np.inf
        for batch in batches:
            for low, more in zip(batch.column("least").to_pylist(), batch.column("points").to_pylist()):
                points, least = np.hstack([points, np.frombuffer(more).reshape(2, -1)]), min(least, low)
                if points.shape[1] > 100 * QUANTILE_POINTS:
                    points = np.stack(thinned(*points, 10 * QUANTILE_POINTS))
        values, weights = thinned(*points, 100 * QUANTILE_POINTS)
        upto = np.cumsum(weights)
        found = np.unique(values[np.searchsorted(upto, np.ceil(np.arange(1, bins) / bins * upto[-1]))])
        yield pa.record_batch({"feature": pa.array([key[0].as_py()], pa.int32()), "cuts": pa.array([found[found > least]], pa.list_(pa.float64()))})

    parts = inputs.select("x").mapInArrow(summed, "feature int, least double, points binary")
    cuts = {r["feature"]: r["cuts"] for r in parts.groupBy("feature").applyInArrow(merged, "feature int, cuts array<double>").collect()}
    return [np.array(cuts.get(k, ()), float) for k in range(width)]


def bin_features(rows: DataFrame, features: Sequence[str], key: str, fold: str | None, s: Settings) -> tuple[DataFrame, list[np.ndarray]]:
    """``key``, ``label``, ``fold`` and the bin of every feature as one byte each, and the features' thresholds."""
    inputs = rows.select(F.col(key).cast("string").alias("key"), F.col("label").cast("int").alias("label"), (F.col(fold).cast("int") if fold else F.lit(0)).alias("fold"), values_of(features).alias("x"))
    cuts = thresholds(inputs, len(features), s.bins)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(cuts))
            codes = np.column_stack([np.where(np.isnan(x[:, k]), 0, 1 + np.searchsorted(c, x[:, k], side="right")) for k, c in enumerate(cuts)]).astype(np.uint8)
            yield pa.record_batch({"key": batch.column("key"), "label": batch.column("label"), "fold": batch.column("fold"), "codes": pa.array([c.tobytes() for c in codes], pa.binary())})

    return inputs.mapInArrow(binned, "key string, label int, fold int, codes binary"), cuts


@dataclass
class Binned:
    """Stored rows with binned features, by (rows, redraw) of the settings that they are drawn for."""

    tables: dict[tuple[float, int], DataFrame]
    cuts: list[np.ndarray]
    n_rows: int


def store_binned(rows: DataFrame, features: Sequence[str], variants: Sequence[Settings], key: str = "entity", fold: str | None = None) -> Binned:
    """Bin ``rows`` once and draw them once for all models, and for all variants that draw alike."""
    binned, cuts = bin_features(rows, features, key, fold, variants[0])
    binned = fixed_table(binned)
    spread = binned.repartition(max(binned.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism))
    longest = {(s.rows, s.redraw): s for s in sorted(variants, key=lambda s: s.rounds)}
    return Binned({alike: fixed_table(with_draws(spread, s)) for alike, s in longest.items()}, cuts, binned.count())


def train(rows: DataFrame | Binned, features: Sequence[str], variants: Sequence[Settings], folds: Sequence[int] = (-1,), key: str = "entity", fold: str | None = None,
          patience: int | None = None, watch: Sequence[str] = ("auc",), in_one_task: int = IN_ONE_TASK) -> list[list[BoostedTrees]]:
    """For each variant of the settings, a model for each of ``folds``, trained on the rows outside it; -1 leaves none out.

    ``rows`` have ``key``, ``label`` (0 or 1), the raw features and a ``fold``
    column.  Missing values are allowed.  All models of a variant stop together.
    Rows that :func:`store_binned` kept for these settings can be trained on again.
    """
    data = rows if isinstance(rows, Binned) else store_binned(rows, features, variants, key, fold)
    large = data.n_rows * len(features) > in_one_task

    def trained(s: Settings) -> Boosted:
        rows = data.tables[s.rows, s.redraw]
        return boost(Spread(rows, folds, s, len(features)) if large else Tasks(rows, folds), len(folds), s, patience, watch)

    with ThreadPoolExecutor(len(variants)) as pool:  # the jobs of all variants run side by side
        results = list(pool.map(trained, variants))
    return [[BoostedTrees(list(features), data.cuts, trees, s, found.curve) for trees in found.trees] for s, found in zip(variants, results)]
