"""Exact Jaccard self-join of documents by their word shingles, through a token-group matrix.

Similar documents are first partitioned into groups that are known to hang
together.  Each group, cut into blocks, stores the union of its tokens.  How
much of a document's set lies in a block's union bounds its overlap with every
member, so only blocks that pass the bound are opened and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.components import connected_components
from riskfold.llm.hashing import WordHasher, grams, mix, small_batches
from riskfold.llm.sketch import StoredSketch, cells_for
from riskfold.llm.storage import Scratch, stored

#: Members of a block; a group of any size is compared block by block.
BLOCK = 64
#: Bytes from which on a set is not packed into one row with others of its block.
_LONG_SET = 1 << 18
#: Bytes of pivots that a task remembers while it looks for the first links.
_PIVOT_BYTES = 24 << 20


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words count as one shingle."""
    first, words = WordHasher(lower=True)(texts)
    runs, out = grams(words, shingle), []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= shingle:
            out.append(np.unique(runs[a:b - shingle + 1]))
        else:
            out.append(mix(grams(words[a:b], b - a) + np.uint64(b - a)) if b > a else words[:0])
    return out


def _needed(size: int, percent: int) -> int:
    """The least overlap of a set of ``size`` with any similar set."""
    return -(-percent * size // 100)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    at = np.searchsorted(a, b)
    return int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = _overlap(a, b)
    return 100 * both >= percent * (len(a) + len(b) - both)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row: the smallest id reachable over links.

    Two documents link when their sets of ``shingle``-word runs, A-Z in lower
    case, have a Jaccard similarity of at least ``percent`` / 100.  Null texts
    and texts without words have no shingles and no links.  Rows with the same
    id count as one document in every link; a row without an id has no component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # a shingle starts at nearly every word, of six bytes on average
    seen = StoredSketch(texts.where("text <> ''"), "text", lambda column: np.concatenate(shingle_sets(column, shingle)), cells_for(texts, "text", 12), rows=1)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle)
            # a similar pair shares most of both sets, so a document with too many unrepeated shingles has no link
            tokens = [s if len(s) and np.count_nonzero(seen.value.repeated(s)) >= _needed(len(s), percent) else None for s in sets]
            sums = [(0, 0) if s is None else (int(mix(s).sum()), int(np.bitwise_xor.reduce(mix(s + np.uint64(1))))) for s in tokens]
            yield pa.record_batch({
                "id": batch.column("id"), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "sum": np.array([s for s, _ in sums], np.uint64).view(np.int64), "xor": np.array([x for _, x in sums], np.uint64).view(np.int64),
                "tokens": pa.array([None if s is None else s.tobytes() for s in tokens], pa.binary())})

    # the sets are larger than the texts, so each table of them goes as soon as the next is complete
    all_sets, distinct_sets = Scratch(spark), Scratch(spark)
    described_docs = all_sets.store(texts.mapInArrow(described, "id long, n_shingles long, sum long, xor long, tokens binary"), "shingles")
    seen.discard(spark)
    same_set = ["n_shingles", "sum", "xor"]
    linked = described_docs.where("tokens is not null and id is not null")
    sets = distinct_sets.store(linked.groupBy(*same_set).agg(F.min("id").alias("id"), F.first("tokens").alias("tokens")).select("id", "tokens"), "sets")
    described_docs = stored(described_docs.select("id", *same_set, F.col("tokens").isNotNull().alias("may_link")), "sizes")
    all_sets.discard()
    linked = described_docs.where("may_link and id is not null")
    copies = linked.select("id", *same_set).join(linked.groupBy(*same_set).agg(F.min("id").alias("first")), same_set).select(F.col("id").alias("a"), F.col("first").alias("b"))
    grouped = stored(first_links(sets, percent), "links")
    counts = StoredSketch(sets, "tokens", _tokens, 1 << 22, full=True)
    # what the first pass left of a large group soon finds it; then every remaining pair of groups is settled
    found = stored(grouped.union(group_links(sets, pivot_groups(grouped), counts, percent, largest_only=True)), "links")
    found = found.union(group_links(sets, connected_components(found), counts, percent))
    counts.discard(spark)
    distinct_sets.discard()
    components = connected_components(found.union(copies))
    return described_docs.select("id", "n_shingles").join(components, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def first_links(sets: DataFrame, percent: int, keys: int = 1) -> DataFrame:
    """Links (a, b) between sets and the first similar set met with the same smallest hash.

    Tasks link what they can among their own rows and pass on only the pivots,
    so a huge group of copies shrinks before it is shuffled.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "tokens"):
            rows = [np.frombuffer(t, np.uint64) for t in batch.column("tokens").to_pylist()]
            for k in range(keys):
                key = np.array([mix(r + np.uint64(k)).min() for r in rows], np.uint64).view(np.int64)
                yield pa.record_batch({"key": key, "a": batch.column("id"), "b": pa.nulls(len(rows), pa.int64()), "tokens": batch.column("tokens")})

    def starred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots: dict[int, tuple[int, np.ndarray]] = {}
        held = 0
        for batch in batches:
            b, tokens = [], []
            for key, own, other, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if packed is not None:
                    row = np.frombuffer(packed, np.uint64)
                    if key not in pivots:
                        held += len(packed)
                        if held > _PIVOT_BYTES:
                            pivots, held = {}, len(packed)
                        pivots[key] = own, row
                    elif similar(pivots[key][1], row, percent):
                        other, packed = pivots[key][0], None
                b.append(other)
                tokens.append(packed)
            yield pa.record_batch({"key": batch.column("key"), "a": batch.column("a"), "b": pa.array(b, pa.int64()), "tokens": pa.array(tokens, pa.binary())})

    schema = "key long, a long, b long, tokens binary"
    local = sets.mapInArrow(lambda batches: starred(keyed(batches)), schema)
    # links already found travel under keys of their own
    spread = local.withColumn("key", F.when(F.col("b").isNull(), F.col("key")).otherwise(F.xxhash64("a", "b")))
    return spread.repartition("key").sortWithinPartitions("key", "a").mapInArrow(starred, schema).where("b is not null").select("a", "b")


def pivot_groups(links: DataFrame) -> DataFrame:
    """(id, component) of every linked set: the pivot of its pivot, so members of a group hang together."""
    above = links.join(links.toDF("b", "top"), "b", "left").select(F.col("a").alias("id"), F.coalesce("top", "b").alias("component"))
    tops = links.select("b").distinct().join(links.select(F.col("a").alias("b")), "b", "left_anti")
    return above.union(tops.select("b", "b"))


def group_links(sets: DataFrame, components: DataFrame, counts: StoredSketch, percent: int, largest_only: bool = False) -> DataFrame:
    """At least one link (a, b) between any two groups that have one; the smaller group asks.

    ``counts`` is a sketch of how many sets hold a token.  With
    ``largest_only`` each set asks just one block of the largest group that may
    hold a similar one.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rarest tokens of each set, one more than two similar sets can both miss."""
        for batch in small_batches(batches, "tokens"):
            for own, packed in zip(batch.column("id").to_pylist(), batch.column("tokens").to_pylist()):
                row = np.frombuffer(packed, np.uint64)
                order = np.lexsort((row, counts.value.estimate(row)))[:len(row) - _needed(len(row), percent) + 1]
                yield pa.record_batch({"id": np.full(len(order), own), "token": row[order].view(np.int64)})

    scratch = Scratch(sets.sparkSession)
    group = components.groupBy("component").agg(F.count("*").alias("members"))
    member = (sets.select("id").join(components.join(group, "component"), "id", "left")
              .select("id", F.coalesce("component", "id").alias("component"), F.coalesce("members", F.lit(1)).alias("members"))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK).cast("long"))))
    member = scratch.store(member, "groups")
    tokens = sets.mapInArrow(rarest, "id long, token long").join(member, "id")
    matrix = tokens.select("token", F.struct("members", "component").alias("other"), F.col("block").alias("other_block")).distinct()
    if largest_only:  # one row a token, so a common token doesn't multiply those who ask
        top = F.max(F.struct("other", F.xxhash64("token", "other_block"), "other_block"))
        matrix = matrix.groupBy("token").agg(top.alias("top")).select("token", "top.other", "top.other_block")
    asked = (tokens.select("token", "id", F.struct("members", "component").alias("own")).join(matrix, "token").where("own < other")
             .select("id", "other", "other_block").distinct())
    if largest_only:
        asked = asked.groupBy("id").agg(F.max(F.struct("other", F.xxhash64("id", "other_block"), "other_block")).alias("one")).select("id", "one.other", "one.other_block")
    asked = scratch.store(asked.select("id", F.col("other.component").alias("component"), F.col("other.members").alias("members"), F.col("other_block").alias("block")), "asked")
    place = ["component", "block"]
    answering = member.join(asked.select(place).distinct(), place, "left_semi").select("id", "members", *place)
    involved = scratch.store(sets.join(asked.select("id").union(answering.select("id")).distinct(), "id"), "involved")

    # a group of one is its own union; of the others only the union is read until it passes the bound
    unions = scratch.store(answering.where("members > 1").join(involved, "id").select(*place, "tokens").groupBy(*place)
                           .applyInArrow(_union, "component long, block long, all_tokens binary"), "unions")

    def within_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "all_tokens"):
            rows = zip(_sets(batch.column("tokens")), _sets(batch.column("all_tokens")))
            opens = [_overlap(union, row) >= _needed(len(row), percent) for row, union in rows]
            yield batch.select(["id", *place]).filter(pa.array(opens, pa.bool_()))

    bounded = asked.where("members > 1").join(involved, "id").join(unions, place).select("id", *place, "tokens", "all_tokens")
    opened = asked.where("members = 1").select("id", *place).union(bounded.mapInArrow(within_bound, "id long, component long, block long"))
    # very long members travel alone, so no row grows with the length of a block's texts
    alone = F.when(F.octet_length("tokens") > _LONG_SET, F.col("id")).alias("alone")
    members = answering.join(involved, "id").groupBy(*place, alone).agg(F.collect_list(F.struct("id", "tokens")).alias("members"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for own, row, others in zip(batch.column("id").to_pylist(), _sets(batch.column("tokens")), batch.column("members")):
                found = zip(others.values.field("id"), _sets(others.values.field("tokens")))
                links += next(([(own, other.as_py())] for other, tokens in found if similar(tokens, row, percent)), [])
            yield pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    both = opened.join(involved, "id").join(members, place).select("id", "tokens", "members")
    links = stored(both.mapInArrow(compared, "a long, b long"), "links")
    scratch.discard()
    return links


def _union(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All tokens of a block's members, taken in one after another."""
    union = np.zeros(0, np.uint64)
    for batch in batches:
        for row in _sets(batch.column("tokens")):
            union = np.union1d(union, row)
    yield pa.record_batch({"component": pa.array([key[0].as_py()], pa.int64()), "block": pa.array([key[1].as_py()], pa.int64()), "all_tokens": pa.array([union.tobytes()], pa.binary())})


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(packed.as_buffer(), np.uint64) for packed in column)


def _tokens(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.frombuffer(t, np.uint64) for t in column.to_pylist()])
