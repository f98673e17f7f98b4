"""Packing of documents into training sequences by fitted length patterns.

The histogram of piece lengths decides the plan, so planning takes the same
time for any number of documents.  Patterns of a few lengths that fill a
sequence are enumerated on a coarse grid; non-negative least squares finds how
often each should repeat to use up the histogram; the whole part of each count
is laid out, and what remains is placed by best fit, longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.llm.bpe import load_transducer
from riskfold.llm.hashing import small_batches
from riskfold.session import fresh_dir

GRID = 128


def patterns(units: int, most: int) -> np.ndarray:
    """One column per multiset of up to ``most`` lengths that adds up to ``units``; rows count each length."""
    rest = [()] + [c for n in range(1, most) for c in combinations_with_replacement(range(1, units), n)]
    found = [(*c, units - sum(c)) for c in rest if units - sum(c) >= (c[-1] if c else 1)]
    out = np.zeros((units + 1, len(found)))
    for column, lengths in enumerate(found):
        np.add.at(out[:, column], list(lengths), 1)
    return out


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 1_000) -> np.ndarray:
    """The x >= 0 that minimizes ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * (1 + np.abs(b).max(initial=0)) * len(b)
    for _ in range(rounds):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= tolerance:
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            fit = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            low = fit <= 0
            if not low.any():
                x[:] = 0
                x[at] = fit
                break
            step = np.min(x[at][low] / (x[at][low] - fit[low]))
            x[at] += step * (fit - x[at])
            active[at[low & (x[at] <= tolerance * 1e-3)]] = False
            x[~active] = 0
    return x


class Plan:
    """Where the n-th piece of each length goes; grows with the number of lengths, not of pieces."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts) - 1
        self.left = [int(c) for c in counts]
        self.used = [0] * len(counts)
        self.lengths = sum(1 << n for n, c in enumerate(self.left) if c and n)
        self.open: list[list[tuple[int, int]]] = [[] for _ in counts]  # by room left: (first sequence, how many)
        self.rooms = 0
        self.sequences = 0
        self.segments: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset

    def new(self, times: int) -> tuple[int, int]:
        self.sequences += times
        return self.sequences - times, times

    def put(self, length: int, first: int, times: int, room: int) -> int:
        """Place the next ``times`` pieces of a length, one in each sequence from ``first`` on."""
        self.segments.append((length, self.used[length], first, self.size - room))
        self.used[length] += times
        self.left[length] -= times
        if not self.left[length]:
            self.lengths &= ~(1 << length)
        return room - length

    def leave(self, first: int, times: int, room: int) -> None:
        if room and times:
            self.open[room].append((first, times))
            self.rooms |= 1 << room

    def longest(self, room: int) -> int:
        """The longest remaining length of at most ``room``, or 0."""
        return max(0, (self.lengths & ((2 << room) - 1)).bit_length() - 1)

    def lay_out(self, tops: list[int], times: int) -> None:
        """Repeat a pattern of coarse lengths, longest first; the last piece is the best exact fit."""
        while times:
            room, chosen = self.size, []
            for k, top in enumerate(tops):
                length = self.longest(room if k == len(tops) - 1 else min(room, top))
                if not length:
                    break
                chosen.append(length)
                room -= length
            if not chosen:
                return
            n = min(times, *(self.left[c] // chosen.count(c) for c in chosen))
            if not n:  # fewer left than the pattern wants of one length
                return
            first, room = self.new(n)[0], self.size
            for length in chosen:
                room = self.put(length, first, n, room)
            self.leave(first, n, room)
            times -= n

    def best_fit(self) -> None:
        """Place all remaining pieces, longest first, each where the least room stays."""
        for length in range(self.size, 0, -1):
            while self.left[length]:
                fits = self.rooms >> length
                if fits:
                    room = length + (fits & -fits).bit_length() - 1
                    first, times = self.open[room].pop()
                    if not self.open[room]:
                        self.rooms &= ~(1 << room)
                else:
                    room = self.size
                    first, times = self.new(-(-self.left[length] // (self.size // length)))
                n = min(times, self.left[length])
                self.leave(first + n, times - n, room)
                self.leave(first, n, self.put(length, first, n, room))


def plan_sequences(counts: np.ndarray, most: int = 3) -> Plan:
    """Plan for ``counts[n]`` pieces of each length n up to the sequence size ``len(counts) - 1``."""
    plan = Plan(counts)
    size = plan.size
    units = min(GRID, size)
    tops = np.arange(units + 1) * size // units
    coarse = np.bincount(np.searchsorted(tops, np.arange(size + 1)), counts, units + 1)
    table = patterns(units, most)
    repeats = np.floor(nonnegative_least_squares(table, coarse) + 1e-6).astype(int)
    for column in sorted(np.flatnonzero(repeats), key=lambda c: -int(np.flatnonzero(table[:, c])[-1])):
        lengths = np.repeat(np.arange(units + 1), table[:, column].astype(int))[::-1]
        plan.lay_out([int(tops[n]) for n in lengths], int(repeats[column]))
    plan.best_fit()
    return plan


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1, keep_ids: bool = True,
                 text_col: str = "text") -> DataFrame:
    """One row per piece of at most ``size`` tokens: ``doc`` (the input row without its text), ``piece``, ``start``, ``length``, ``ids_crc32``.

    Each document's ids end with ``end_id``, so null and empty texts give one
    piece of one token.  ``token_ids`` holds the little-endian ids if
    ``keep_ids``, else null.
    """
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc"), F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = load_transducer(tokenizer_path), end_id.to_bytes(4, "little")
        for batch in small_batches(batches, "text"):
            row, start, part = [], [], []
            for n, text in enumerate(batch.column("text").to_pylist()):
                ids = coder.encode(text or "") + end
                for at in range(0, len(ids), 4 * size):
                    row.append(n)
                    start.append(at // 4)
                    part.append(ids[at:at + 4 * size])
            yield pa.record_batch({
                "doc": batch.column("doc").take(pa.array(row)), "piece": pa.array([s // size for s in start], pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array([len(p) // 4 for p in part], pa.int64()),
                "ids_crc32": pa.array(map(zlib.crc32, part), pa.int64()),
                "token_ids": pa.array(part if keep_ids else [None] * len(part), pa.binary())})

    rest = T._parse_datatype_string("piece int, start long, length long, ids_crc32 long, token_ids binary").fields
    return held.mapInArrow(cut, T.StructType([held.schema["doc"], *rest]))


def pack(pieces: DataFrame, size: int = 4096, length_col: str = "length") -> DataFrame:
    """All rows and columns of ``pieces`` plus ``sequence_id`` and ``offset``: its place in a sequence of ``size`` tokens.

    Pieces of a length are interchangeable: each is numbered within its task,
    and the plan says where the n-th goes.  The numbered rows are stored
    first, so a lost task cannot number them differently later.  Lengths must
    lie between 1 and ``size``.  Input columns with the added names are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    held = pieces.select(F.struct("*").alias("row"), F.col(length_col).cast("int").alias("length"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            run = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            rank = np.empty(len(length), np.int64)
            rank[order] = seen[length[order]] + run
            seen += np.bincount(length, minlength=size + 1)
            yield pa.record_batch({"row": batch.column("row"), "length": batch.column("length"),
                                   "task": np.full(len(length), task, np.int32), "rank": rank})

    path = fresh_dir(spark, "pieces")
    held.mapInArrow(numbered, T.StructType([*held.schema.fields, *T._parse_datatype_string("task int, rank long").fields])).write.parquet(path)
    stored = spark.read.parquet(path)
    by_task = stored.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = by_task.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    counts = np.zeros(size + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r["length"]] = r["n"]
    plan = plan_sequences(counts)
    segments = np.array(sorted(plan.segments), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(segments)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_of, rank_of, sequence, offset = shared.value.T
        starts = np.searchsorted(length_of, np.arange(size + 2))
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                at[own] = starts[n] + np.searchsorted(rank_of[starts[n]:starts[n + 1]], rank[own], side="right") - 1
            yield pa.record_batch({"row": batch.column("row"), "sequence_id": sequence[at] + rank - rank_of[at], "offset": offset[at]})

    ranked = stored.join(before, ["length", "task"]).select("row", "length", (F.col("rank") + F.col("before")).alias("rank"))
    schema = T.StructType([held.schema["row"], *T._parse_datatype_string("sequence_id long, offset long").fields])
    return ranked.mapInArrow(placed, schema).select("row.*", "sequence_id", "offset")
