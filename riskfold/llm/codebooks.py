"""Product codes of vectors, learned by Lloyd's algorithm with active entries.

Vectors are cut into parts, and each part position has a codebook of a few
entries.  Every row carries its assigned entries and its exact squared
distances to them from round to round.  Where the assigned entry did not move,
all other entries that stayed are still no nearer, so only the moved ones are
compared; where it moved, the part looks at the whole codebook again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from riskfold.llm.storage import Versions, sum_of_arrays

#: Components are held within this, so that squared distances fit 64 bits.
LARGEST = 2**25


def nearest_entries(points: np.ndarray, entry: np.ndarray, apart: np.ndarray, book: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest row of ``book`` and its squared distance, the lower row on a tie.

    ``entry`` and ``apart`` are those of the round before, -1 for none yet;
    ``moved`` tells which rows of the book have changed since.
    """
    astray = (entry < 0) | moved[entry]
    best = np.where(astray, len(book), entry)
    least = np.where(astray, np.iinfo(np.int64).max, apart)
    for k, centre in enumerate(book):
        who = np.arange(len(points)) if moved[k] else np.flatnonzero(astray)
        distance = ((points[who] - centre) ** 2).sum(axis=1)
        nearer = (distance < least[who]) | ((distance == least[who]) & (k < best[who]))
        best[who[nearer]], least[who[nearer]] = k, distance[nearer]
    return best, least


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     id_col: str = "vec_id", vector_col: str = "vector") -> tuple[DataFrame, list[np.ndarray]]:
    """The rows with their ``code`` and ``error``, and the codebook of each part position.

    ``vector_col`` holds arrays of whole numbers; beyond +-2**25 they count as
    that bound.  The codebooks start as the parts of the ``entries`` rows with
    the smallest ids.  Each round assigns every part to its nearest entry and
    moves the entry to the floor of its parts' mean; an entry without parts
    stays.  ``code`` holds an entry's index for each part, ``error`` the sum of
    the squared distances.  They replace columns of those names and the vector;
    all other columns stay.

    Rows whose vector is null, holds a null or differs in length from the first
    row's take no part.  Repeated rows count as often as they occur, rows
    without an id come last in the order of ids, and an empty table gives no rows.
    """
    kept = vectors.drop("code", "error", vector_col)
    bound = lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    table = vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull())).select(
        F.struct(*[F.col(c) for c in kept.columns]).alias("row"), F.transform(vector_col, bound).alias("vector"))
    in_order = [F.col(f"row.{id_col}").asc_nulls_last(), F.col("vector")]
    width = len(first["vector"]) if (first := table.orderBy(*in_order).first()) else 0
    table = table.where(F.size("vector") == width)
    seeds = np.array([r["vector"] for r in table.orderBy(*in_order).limit(entries).collect()], np.int64)
    seeds = seeds.reshape(len(seeds), width)
    cuts = [width * p // parts for p in range(parts + 1)]
    books = [seeds[:, a:b] for a, b in zip(cuts, cuts[1:])]
    moved = [np.ones(len(seeds), bool) for _ in books]

    schema = (StructType().add("row", table.schema["row"].dataType).add("vector", ArrayType(IntegerType())).add("entry", ArrayType(IntegerType()))
              .add("apart", ArrayType(LongType())).add("totals", ArrayType(LongType())))
    table = table.select("*", *[F.lit(None).cast(schema[c].dataType).alias(c) for c in ("entry", "apart", "totals")])
    versions = Versions("codes")
    for last in [False] * rounds + [True]:
        table = versions.store(table.where("vector is not null").mapInArrow(_assigner(books, moved, cuts, with_totals=not last), schema))
        if last or not len(seeds):
            break
        totals = sum_of_arrays(table, "totals", len(seeds) * (width + parts))
        sums, counts = totals[:len(seeds) * width].reshape(-1, width), totals[len(seeds) * width:].reshape(-1, parts)
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            book = np.where(counts[:, p:p + 1] > 0, sums[:, a:b] // np.maximum(counts[:, p:p + 1], 1), books[p])
            books[p], moved[p] = book, (book != books[p]).any(axis=1)
    error = F.aggregate("apart", F.lit(0).cast("long"), lambda total, x: total + x)
    return table.select("row.*", F.col("entry").alias("code"), error.alias("error")), books


def _assigner(books: list[np.ndarray], moved: list[np.ndarray], cuts: list[int], with_totals: bool):
    """Assigns the rows of a task; its last row holds, for each entry, the sums and counts of the parts assigned to it."""
    width, parts, entries = cuts[-1], len(books), len(books[0])
    offsets = lambda n: pa.array(np.arange(n + 1, dtype=np.int32) * parts)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((entries, width), np.int64), np.zeros((entries, parts), np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(n, width)
            known = batch.column("entry").null_count == 0
            entry = batch.column("entry").flatten().to_numpy().reshape(n, parts) if known else np.full((n, parts), -1)
            apart = batch.column("apart").flatten().to_numpy().reshape(n, parts) if known else np.zeros((n, parts), np.int64)
            found = [nearest_entries(points[:, a:b], entry[:, p], apart[:, p], books[p], moved[p]) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            entry, apart = np.stack([e for e, _ in found], axis=1), np.stack([d for _, d in found], axis=1)
            for k in range(entries) if with_totals else ():
                for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = points[entry[:, p] == k, a:b]
                    sums[k, a:b] += own.sum(axis=0)
                    counts[k, p] += len(own)
            yield pa.record_batch({
                "row": batch.column("row"), "vector": batch.column("vector"),
                "entry": pa.ListArray.from_arrays(offsets(n), pa.array(entry.ravel(), pa.int32())),
                "apart": pa.ListArray.from_arrays(offsets(n), pa.array(apart.ravel(), pa.int64())), "totals": pa.nulls(n, pa.list_(pa.int64()))})
            shape = batch.schema
        if with_totals and counts.any():
            yield pa.record_batch({
                "row": pa.nulls(1, shape.field("row").type), "vector": pa.nulls(1, shape.field("vector").type), "entry": pa.nulls(1, pa.list_(pa.int32())),
                "apart": pa.nulls(1, pa.list_(pa.int64())), "totals": pa.array([np.concatenate([sums.ravel(), counts.ravel()])], pa.list_(pa.int64()))})

    return assigned
