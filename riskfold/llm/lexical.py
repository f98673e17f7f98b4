"""Ranked lexical search turned around: documents stream past an index of the items.

The items are few and known, the documents are many.  So the inverted index is
built over the items' terms and broadcast; each task runs the term counts of its
documents through it and keeps one bounded heap an item.  The heaps are merged
at the end, and no posting list of the documents is ever made.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.hashing import NOT_ALPHANUMERIC, WordHasher, small_batches
from riskfold.llm.storage import stored, sum_of_arrays

#: Pairs of a document's term and an item that are added up at once.
_AT_ONCE = 1 << 20


@dataclass
class ItemIndex:
    """``items[first[t]:first[t + 1]]`` are the numbers of the items that hold the term with hash ``terms[t]``."""

    ids: list[int | None]
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, postings: list[tuple[int | None, int]]) -> ItemIndex:
        ids = list(dict.fromkeys(item for item, _ in postings))
        number = {item: n for n, item in enumerate(ids)}
        terms, place = np.unique(np.array([term for _, term in postings], np.int64).view(np.uint64), return_inverse=True)
        order = np.argsort(place, kind="stable")
        items = np.array([number[item] for item, _ in postings])[order]
        return cls(ids, terms, np.searchsorted(place[order], np.arange(len(terms) + 1)), items)

    def weights(self, holding: np.ndarray, documents: int) -> np.ndarray:
        """How much each term tells, from the number of documents that hold it."""
        return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
                   text_col: str = "text", postings_at_once: int = 1 << 16) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case, compared by 64-bit hashes.  An item's terms count once each, a rare
    term more than a common one; a document gains by repeating a term, ever
    less each time, and a long document gains less than a short one.  Scores are
    whole numbers, only those above 0 count, and ties go to the smaller id.

    Items with the same id are one item; one without terms, like a null text,
    finds nothing.  A document without an id counts in the statistics but is
    never listed, and a repeated row can be listed once for each time it occurs.
    Empty tables give no rows.

    Items are taken in blocks of about ``postings_at_once`` pairs of item and
    term, which bounds what is broadcast; each block reads all documents.
    """
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True, separators=NOT_ALPHANUMERIC)
        for batch in small_batches(batches, "text"):
            first, terms = hasher(batch.column("text"))
            yield pa.record_batch({"item": batch.column("item").take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(first)))), "term": terms.view(np.int64)})

    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    postings = stored(asked.mapInArrow(held, "item long, term long").distinct(), "postings")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = math.ceil(postings.count() / postings_at_once)
    rows = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        if own := postings.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            rows = rows.union(_best_of_block(texts, ItemIndex.of([tuple(r) for r in own]), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _best_of_block(texts: DataFrame, index: ItemIndex, k: int) -> DataFrame:
    """Each task's best ``k`` documents for every item of the index."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(index)
    size = len(index.terms)
    counts = stored(texts.mapInArrow(lambda batches: _count_terms(batches, shared.value), "id long, length long, terms array<int>, times array<int>, totals array<long>"), "counts")
    *holding, documents, length = sum_of_arrays(counts, "totals", size + 2).tolist()
    weighted = spark.sparkContext.broadcast((index, index.weights(np.array(holding, np.int64), documents), documents, length))
    return counts.where("id is not null and size(terms) > 0").select("id", "length", "terms", "times").mapInArrow(
        lambda batches: _keep_best(batches, *weighted.value, k), "item_id long, doc_id long, score long")


def _count_terms(batches: Iterator[pa.RecordBatch], index: ItemIndex) -> Iterator[pa.RecordBatch]:
    """The counts of the items' terms in each document; the task's last row holds its part of the corpus statistics."""
    hasher, size = WordHasher(lower=True, separators=NOT_ALPHANUMERIC), len(index.terms)
    totals = np.zeros(size + 2, np.int64)  # documents holding each term, documents with terms, all their terms
    for batch in small_batches(batches, "text"):
        first, terms = hasher(batch.column("text"))
        lengths = np.diff(first)
        at = np.minimum(np.searchsorted(index.terms, terms), max(size - 1, 0))
        known = index.terms[at] == terms
        pairs, times = np.unique(np.repeat(np.arange(len(lengths)), lengths)[known] * size + at[known], return_counts=True)
        totals[:size] += np.bincount(pairs % size, minlength=size)
        totals[size:] += np.count_nonzero(lengths), lengths.sum()
        offsets = pa.array(np.searchsorted(pairs, np.arange(len(lengths) + 1) * size), pa.int32())
        yield pa.record_batch({
            "id": batch.column("id"), "length": pa.array(lengths, pa.int64()), "terms": pa.ListArray.from_arrays(offsets, pa.array(pairs % size, pa.int32())),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())), "totals": pa.nulls(len(lengths), pa.list_(pa.int64()))})
    empty = {c: pa.nulls(1, t) for c, t in (("id", pa.int64()), ("length", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())))}
    yield pa.record_batch(empty | {"totals": pa.array([totals], pa.list_(pa.int64()))})


def _keep_best(batches: Iterator[pa.RecordBatch], index: ItemIndex, weights: np.ndarray, documents: int, length: int, k: int) -> Iterator[pa.RecordBatch]:
    """Stream documents through the index into one heap of ``k`` an item."""
    heaps: list[list[tuple[int, int]]] = [[] for _ in index.ids]  # of (score, -id), worst first
    bar = np.ones(len(heaps), np.int64)  # the least score that can still enter
    fanout = np.diff(index.first)
    for batch in batches:
        ids = batch.column("id").to_numpy()
        bounds = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())])
        terms, times = batch.column("terms").flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        damping = np.array([8 * (10 + 90 * n * documents // length) for n in batch.column("length").to_pylist()], np.int64)
        worth = weights[terms] * (1_000_000_000 * times // (1000 * times + np.repeat(damping, np.diff(bounds))))
        work = np.cumsum(np.concatenate([[0], fanout[terms]]))[bounds]  # postings up to each document
        at = 0
        while at < len(ids):
            upto = max(at + 1, min(int(np.searchsorted(work, work[at] + _AT_ONCE, side="right")) - 1, at + max(1, _AT_ONCE // len(heaps))))
            own = slice(bounds[at], bounds[upto])
            many = fanout[terms[own]]
            posting = np.repeat(index.first[terms[own]] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            row = np.repeat(np.repeat(np.arange(upto - at), np.diff(bounds[at:upto + 1])), many)
            scores = np.zeros((upto - at, len(heaps)), np.int64)
            np.add.at(scores.ravel(), row * len(heaps) + index.items[posting], np.repeat(worth[own], many))
            least = bar if upto - at <= k else np.maximum(bar, np.partition(scores, -k, axis=0)[-k])
            for doc, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                heap, entry = heaps[item], (int(scores[doc, item]), -int(ids[at + doc]))
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == k:
                    bar[item] = heap[0][0]
            at = upto
    out = [(item, -other, score) for item, heap in zip(index.ids, heaps) for score, other in heap]
    yield pa.record_batch({c: pa.array([r[n] for r in out], pa.int64()) for n, c in enumerate(("item_id", "doc_id", "score"))})
