"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id in links ``a``, ``b``.

    Each round moves every id onto the first of itself and its neighbours and
    keeps only links between different ids.  Two rounds by id settle any star;
    every third one orders by a new hash, so that a constant share of the ids is
    expected to vanish in any graph, long chains included.
    Rounds are stored in the shared work folder, which also keeps the plans short.
    """
    links = stored(_between(links, "a", "b"), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        def place(name: str) -> Column:
            order = F.xxhash64(F.lit(len(moves)), name) if len(moves) % 3 == 2 else F.col(name)
            return F.struct(order.alias("order"), F.col(name).alias("id"))

        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        move = stored(first.select(F.col("a").alias("id"), F.least("first", place("a"))["id"].alias("component")), "moves")
        moved = links.join(move.toDF("a", "x"), "a").join(move.toDF("b", "y"), "b")
        links = stored(_between(moved, "x", "y"), "links")
        moves.append(move)
    if not moves:
        return links.toDF("id", "component")
    last = moves.pop()
    while moves:  # from the smallest table back to the one with every id
        last = (moves.pop().join(last.toDF("component", "last"), "component", "left")
                .select("id", F.coalesce("last", "component").alias("component")))
    smallest = last.groupBy("component").agg(F.min("id").alias("smallest"))
    return last.join(smallest, "component").select("id", F.col("smallest").alias("component"))


def _between(links: DataFrame, a: str, b: str) -> DataFrame:
    """The distinct links between different ids, greater id first."""
    return links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
