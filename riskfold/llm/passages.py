"""Removal of passages that an earlier document already holds.

A window is a run of ``window`` consecutive words.  A first pass over all texts
feeds a count-min sketch with one anchor per window: the smallest hash among
the window's inner word runs, which equal windows share.  Merged over all
tasks, the sketch never underestimates, so the second pass groups exactly only
the windows whose anchor may occur twice, and loses none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.llm.hashing import WordHasher, grams, small_batches
from riskfold.llm.sketch import cells_for, count_hashes
from riskfold.llm.storage import stored

WINDOW = "hash long, id long, place long"
ADDED = ("kept_text", "n_words", "n_removed")


class Windows:
    """Every window of every text: the text's index, the first word's position, the anchor."""

    def __init__(self, texts: pa.Array, window: int):
        first, self.words = WordHasher()(texts)
        self.window = window
        text_of = np.repeat(np.arange(len(texts)), np.diff(first))
        n = max(0, len(self.words) - window + 1)
        self.start = np.flatnonzero(text_of[:n] == text_of[window - 1:])
        self.text = text_of[self.start]
        self.position = self.start - first[self.text]
        run = (window + 1) // 2
        inner = grams(self.words, run)
        anchor = inner[:n].copy()
        for k in range(1, window - run + 1):
            np.minimum(anchor, inner[k:k + n], out=anchor)
        self.anchor = anchor[self.start]

    def anchors(self) -> np.ndarray:
        """Each anchor once for the run of neighbouring windows that share it."""
        new = np.ones(len(self.anchor), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (self.text[1:] != self.text[:-1])
        return self.anchor[new]

    def hashes(self) -> np.ndarray:
        return grams(self.words, self.window)[self.start]


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` plus ``kept_text``, ``n_words`` and ``n_removed``.

    A word goes when it is covered by a window whose word sequence also starts
    in a document with a smaller id, judged on the input.  Words are runs of
    characters other than ASCII white space; kept words are joined by one
    space.  Null and empty texts have no words and an empty ``kept_text``.
    Rows with the same id are never earlier than each other; a row without an
    id loses nothing and makes no other row lose words.  Input columns named
    like an added one are replaced.
    """
    docs = docs.drop(*ADDED)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text <> ''")
    copied = context.broadcast(count_hashes(texts, "text", text_hashes, cells_for(texts, "text", 100)))
    # neighbouring windows share anchors: about one for each (window + 3) / 4 words of six bytes
    cells = cells_for(texts, "text", 6 * (window + 3) / 4)
    sketch = context.broadcast(count_hashes(texts, "text", lambda column: Windows(column, window).anchors(), cells))

    def only(repeated: bool) -> DataFrame:
        """Texts that may have a copy, or those that have none."""
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                yield batch.filter(pa.array(copied.value.repeated(text_hashes(batch.column("text"))) == repeated))
        return texts.mapInArrow(lambda batches: kept(batches) if repeated else candidates(kept(batches)), "id long, text string" if repeated else WINDOW)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = Windows(batch.column("text"), window)
            keep = sketch.value.repeated(found.anchor)
            text = found.text[keep]
            yield pa.record_batch({"hash": found.hashes()[keep].view(np.int64), "id": batch.column("id").to_numpy()[text],
                                   "place": _text_keys(batch.column("text"))[text] << 32 | found.position[keep]})

    # of equal texts only the first is compared window by window: the others go whole
    copies = only(True)
    windows = only(False).union(copies.groupBy("text").agg(F.min("id").alias("id")).select("id", "text").mapInArrow(candidates, WINDOW))
    earliest = windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    repeats = (windows.join(earliest, "hash").where("id > first").groupBy("id", F.shiftright("place", 32).alias("text_key"))
               .agg(F.collect_list(F.col("place").bitwiseAND(F.lit(2**32 - 1))).alias("positions")))
    keys = copies.select("id", F.sha2(F.col("text").cast("binary"), 256).alias("sha"), _text_key("text"))
    later = (keys.join(keys.groupBy("sha").agg(F.min("id").alias("first")), "sha").where("id > first").select("id", "text_key").distinct()
             .withColumn("positions", F.array(F.lit(-1).cast("long"))))
    removals = stored(repeats.union(later), "removals")
    copied.destroy()
    sketch.destroy()
    held = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), _text_key(text_col))
    joined = held.join(removals, ["id", "text_key"], "left").select("row", F.col(f"row.`{text_col}`").alias("text"), "positions")
    schema = T.StructType([T.StructField("row", held.schema["row"].dataType), *T._parse_datatype_string("kept_text string, n_words long, n_removed long").fields])
    return joined.mapInArrow(lambda batches: _removed(batches, window), schema).select("row.*", *ADDED)


def text_hashes(texts: pa.Array) -> np.ndarray:
    """One hash per non-empty text."""
    return WordHasher(separators=np.zeros(256, bool))(texts)[1]


def _text_key(column: str) -> Column:
    """31 bits that tell apart different texts under one id."""
    return F.shiftright(F.crc32(F.col(column).cast("binary")), 1).alias("text_key")


def _text_keys(texts: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(t.encode()) >> 1 for t in texts.to_pylist()], np.int64)


def _removed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        kept, n_words, n_removed = [], [], []
        for text, positions in zip(batch.column("text"), batch.column("positions")):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if positions.is_valid and positions.values[0].as_py() < 0:  # a later copy of a whole text
                words = words if len(words) < window else []
            elif positions.is_valid:
                step = np.zeros(len(words) + 1, np.int64)
                at = np.unique(positions.values.to_numpy())
                step[at] += 1
                step[at + window] -= 1
                stays = np.cumsum(step[:-1]) == 0
                words = [w for w, s in zip(words, stays.tolist()) if s]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch({"row": batch.column("row"), "kept_text": pa.array(kept, pa.string()),
                               "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})
