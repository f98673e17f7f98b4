"""Count-min sketches over hashes computed from a text or binary column.

Each task counts its own hashes; the partial counts are merged cell by cell.
Estimates never fall below the true count, so what occurs twice is always seen
as repeated.  A finished sketch has a fixed size whatever the corpus: a bit per
cell and row, at most 128 MB at :data:`MOST_CELLS`.  With more than a quarter
as many hashes it lets more unrepeated ones pass, which costs shuffle volume,
never results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.hashing import small_batches
from riskfold.llm.storage import write_and_release
from riskfold.session import discard_dir, fresh_dir

LEAST_CELLS, MOST_CELLS = 1 << 20, 1 << 29
_SLICE = 1 << 20
_FLUSH = 1 << 21


def _cells(hashes: np.ndarray, row: int, cells: int) -> np.ndarray:
    return ((hashes >> np.uint64(32 * row)) & np.uint64(cells - 1)).astype(np.uint32)


class CountMin:
    """Merged counts, kept in full or as "at least two" bits."""

    def __init__(self, cells: int, rows: list[np.ndarray]):
        self.cells, self.rows = cells, rows

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may have been counted at least twice; for a sketch of bits."""
        keep = np.ones(len(hashes), bool)
        for row, bits in enumerate(self.rows):
            at = _cells(hashes, row, self.cells)
            keep &= (bits[at >> np.uint32(3)] >> (at & np.uint32(7)).astype(np.uint8)) & np.uint8(1) == 1
        return keep

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        """Upper bounds of the counts; for a sketch of full counts."""
        return np.minimum.reduce([counts[_cells(hashes, row, self.cells)] for row, counts in enumerate(self.rows)])


def cells_for(docs: DataFrame, column: str, bytes_per_hash: float) -> int:
    """A power of two of at least four cells for each hash that the column will yield."""
    size = docs.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
    return min(MOST_CELLS, max(LEAST_CELLS, 1 << int(4 * size / bytes_per_hash).bit_length()))


def count_hashes(docs: DataFrame, column: str, hashes: Callable[[pa.Array], np.ndarray], cells: int, rows: int = 2, full: bool = False) -> CountMin:
    """Sketch ``hashes(values)`` over the whole column; one pass and a shuffle of the touched cells."""
    # one job for all slices; together they are as small as the finished sketch
    slices = ((r["slice"], r["cells"]) for r in _slices(docs, column, hashes, cells, rows, full).collect())
    return _assembled(slices, cells, rows, full)


def _assembled(slices: Iterable[tuple[int, bytes]], cells: int, rows: int, full: bool) -> CountMin:
    kind, width = (np.uint32, _SLICE) if full else (np.uint8, _SLICE // 8)
    out = [np.zeros(cells // _SLICE * width, kind) for _ in range(rows)]
    for place, held in slices:
        row, s = divmod(place, cells // _SLICE)
        out[row][s * width:(s + 1) * width] = np.frombuffer(held, kind)
    return CountMin(cells, out)


class StoredSketch:
    """A sketch whose slices lie in the shared work folder; tasks read it there and the driver never holds it."""

    _read: dict[str, CountMin] = {}

    def __init__(self, docs: DataFrame, column: str, hashes: Callable[[pa.Array], np.ndarray], cells: int, rows: int = 2, full: bool = False):
        self.path, self.shape = fresh_dir(docs.sparkSession, "sketch"), (cells, rows, full)
        write_and_release(_slices(docs, column, hashes, cells, rows, full), self.path)

    @property
    def value(self) -> CountMin:
        """The sketch, read once by each worker process, which keeps only the last one it used."""
        if self.path not in StoredSketch._read:
            StoredSketch._read.clear()
            StoredSketch._read[self.path] = _assembled(self._stored_slices(), *self.shape)
        return StoredSketch._read[self.path]

    def _stored_slices(self) -> Iterator[tuple[int, bytes]]:
        system, name = fs.FileSystem.from_uri(self.path)
        for file in system.get_file_info(fs.FileSelector(name)):
            if file.path.endswith(".parquet"):
                with system.open_input_file(file.path) as source:
                    for batch in pq.ParquetFile(source).iter_batches(16):
                        yield from zip(batch["slice"].to_pylist(), batch["cells"].to_pylist())

    def discard(self, spark: SparkSession) -> None:
        discard_dir(spark, self.path)


def _slices(docs: DataFrame, column: str, hashes: Callable[[pa.Array], np.ndarray], cells: int, rows: int, full: bool) -> DataFrame:
    """(slice, cells): the merged counts of every touched slice of each row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in small_batches(batches, column):
            held.append(hashes(batch.column(column)))
            n += len(held[-1])
            if n >= _FLUSH:
                yield from counted(np.concatenate(held))
                held, n = [], 0
        if n:
            yield from counted(np.concatenate(held))

    def counted(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for row in range(rows):
            at, times = np.unique(_cells(found, row, cells), return_counts=True)
            cuts = np.searchsorted(at, np.arange(0, cells + 1, _SLICE))
            slices = [s for s in range(len(cuts) - 1) if cuts[s] < cuts[s + 1]]
            blocks = [np.concatenate([np.diff(at[cuts[s]:cuts[s + 1]].astype(np.int64), prepend=s * _SLICE), times[cuts[s]:cuts[s + 1]]]).astype(np.uint32) for s in slices]
            yield pa.record_batch({
                "slice": pa.array([row * (cells // _SLICE) + s for s in slices], pa.int32()),
                "size": pa.array([len(b) for b in blocks], pa.int32()),
                # byte planes one after another: small numbers then take little over a byte
                "block": pa.array([codec.compress(b.view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True) for b in blocks], pa.binary())})

    def merged(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(_SLICE, np.uint64)
        for batch in batches:
            for size, block in zip(batch["size"].to_pylist(), batch["block"].to_pylist()):
                planes = np.frombuffer(pa.Codec("zstd").decompress(block, 4 * size, asbytes=True), np.uint8).reshape(4, size)
                steps, times = np.ascontiguousarray(planes.T).view(np.uint32).ravel().reshape(2, -1)
                count[np.cumsum(steps)] += times
        out = np.minimum(count, 2**32 - 1).astype(np.uint32) if full else np.packbits(count > 1, bitorder="little")
        yield pa.record_batch({"slice": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([out.tobytes()], pa.binary())})

    blocks = docs.select(column).mapInArrow(partial, "slice int, size int, block binary")
    return blocks.groupBy("slice").applyInArrow(merged, "slice int, cells binary")
