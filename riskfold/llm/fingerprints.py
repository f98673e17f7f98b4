"""Document fingerprints from closed syncmers of words.

A run of words is an anchor when its smallest inner hash lies at an edge of the
run.  That depends on the run alone, so an edit changes only the anchors it
touches.  A fingerprint holds all anchors with their positions, and two texts
are alike where equal anchors stand at about the same distance.  Everything
here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.storage import stored

#: Inner windows in a run: a run has two more words than an inner one.
SPREAD = 3
#: How many words an anchor may stray from the usual distance between two texts.
BAND = 64


def word_hashes(text: Column) -> Column:
    """Hashes of the runs of characters other than ASCII white space; none for a null text."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda w: F.hash(w))


def closed_syncmers(hashes: Column) -> Column:
    """All anchors among runs of three words, in text order; a shorter text is one anchor, an empty one has none.

    An anchor is its hash times 2**32 plus twice the position of its first word.
    """
    at = F.sequence(F.lit(0), F.size(hashes) - SPREAD)
    anchors = F.filter(at, lambda i: F.least(F.get(hashes, i), F.get(hashes, i + 2)) <= F.get(hashes, i + 1))
    placed = lambda run, i: F.shiftleft(run.cast("long"), 32) + i * 2
    runs = F.transform(anchors, lambda i: placed(F.hash(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)), i))
    return F.when(F.size(hashes) >= SPREAD, runs).when(F.size(hashes) > 0, F.array(placed(F.hash(hashes), F.lit(0)))).otherwise(F.array().cast("array<long>"))


def with_anchors(rows: DataFrame, text_col: str, anchors_col: str) -> DataFrame:
    """Add the anchors of ``text_col``."""
    hashed = rows.withColumn("_words", word_hashes(F.col(text_col)))
    return hashed.withColumn(anchors_col, closed_syncmers(F.col("_words"))).drop("_words")


def with_likeness(rows: DataFrame, a: str, b: str, likeness_col: str) -> DataFrame:
    """Add the share of both texts' anchors that match in consistent positions, 0 to 1; two empty texts are alike.

    Sorted together, equal anchors of both texts are neighbours.  The median of
    their distances is how far one text is shifted against the other; matches
    within :data:`BAND` words of it count.
    """
    def distance(i: Column) -> Column:
        """From the anchor in ``a`` to its equal in ``b``; null for other neighbours."""
        x, y = F.get("_both", i), F.get("_both", i + 1)
        apart = F.shiftright(y, 1) - F.shiftright(x, 1)
        equal = (F.shiftright(x, 32) == F.shiftright(y, 32)) & (x.bitwiseXOR(y).bitwiseAND(F.lit(1)) == 1)
        return F.when(equal, F.when(x.bitwiseAND(F.lit(1)) == 0, apart).otherwise(-apart))

    size = F.size("_both")
    merged = rows.withColumn("_both", F.sort_array(F.concat(F.col(a), F.transform(b, lambda x: x + 1))))
    spaced = merged.withColumn("_apart", F.when(size > 1, F.transform(F.sequence(F.lit(0), size - 2), distance)).otherwise(F.array().cast("array<long>")))
    shifts = spaced.withColumn("_shifts", F.sort_array(F.array_compact("_apart")))
    shifted = shifts.withColumn("_shift", F.get("_shifts", F.floor(F.size("_shifts") / 2).cast("int")))
    fits = lambda i: F.coalesce(F.abs(F.get("_apart", i) - F.col("_shift")) <= BAND, F.lit(False))
    matched = F.size(F.filter(F.sequence(F.lit(0), size - 1), lambda i: fits(i - 1) | fits(i)))
    return shifted.withColumn(likeness_col, F.when(size == 0, 1.0).otherwise(matched / size)).drop("_both", "_apart", "_shifts", "_shift")


def as_text(anchors: Column) -> Column:
    return F.array_join(anchors.cast("array<string>"), " ")


def next_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """(id, next_id) of every distinct id in ascending order; the first follows the last.

    Ids are dealt into ranges; only the ranges' first ids are looked at together.
    """
    ranged = stored(rows.select(F.col(id_col).alias("id")).where("id is not null").distinct().repartitionByRange("id").withColumn("part", F.spark_partition_id()), "ids")
    firsts = ranged.groupBy("part").agg(F.min("id").alias("first"))
    order = Window.orderBy("part")
    after = firsts.select("part", F.coalesce(F.lead("first").over(order), F.first("first").over(order)).alias("after"))
    return (ranged.withColumn("next_id", F.lead("id").over(Window.partitionBy("part").orderBy("id"))).join(F.broadcast(after), "part")
            .select("id", F.coalesce("next_id", "after").alias("next_id")))


def compare_with_edits(docs: DataFrame, share: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited one that ends with the start of the next document.

    The last ``1 / share`` of the characters give way to as many from the start
    of the document with the next id.  Returns the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.  Null texts count as empty.  Rows that share an id have the same
    next document, and where that id repeats its smallest text is taken; rows
    without an id are left out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    following = next_ids(docs, id_col).select(F.col("id").alias("for_id"), F.col("next_id").alias("id"))
    heads = texts.join(following, "id").groupBy(F.col("for_id").alias("id")).agg(F.min("text").alias("next_text"))
    joined = texts.join(heads, "id").withColumn("n_chars", F.char_length("text").cast("long")).withColumn("take", F.floor(F.col("n_chars") / share).cast("int"))
    rows = joined.withColumn("edited", F.expr("concat(substring(text, 1, cast(n_chars - take as int)), substring(next_text, 1, take))"))
    for text, anchors in (("text", "own"), ("edited", "changed"), ("next_text", "next")):
        rows = with_anchors(rows, text, anchors)
    rows = with_likeness(with_likeness(rows, "own", "changed", "near_edited"), "own", "next", "near_next")
    return rows.select(F.col("id").alias(id_col), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"), "near_edited", "near_next")
