"""Exact, repeatable sampling and splitting by seeded hashes.

``rand`` and ``randomSplit`` depend on partitioning; here every row gets the
hash ``h(seed, key)`` of its key, and "the k smallest hashes" picks the rows.
To find them without sorting a whole class in one task, rows are first counted
per 16-bit hash prefix (at most 65,536 rows per group); the prefix where the
running count passes k is found on that small table, rows below it are kept
outright and only the rows of that one prefix are ranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.hashing import seeded_hash
from riskfold.operators.ordered import global_row_number


def smallest_by_hash(df: DataFrame, key: str, seed, k, group: Sequence[str] = (),
                     flag: str | None = None) -> DataFrame:
    """Rows with the ``k`` smallest (h(seed, key), key) per group.

    ``k`` is an int or a DataFrame of (group..., ``__k``) limits.  With ``flag``
    every row is returned with a boolean column saying whether it is chosen;
    otherwise only chosen rows are returned.
    """
    group = list(group)
    g = group if group else ["__grp"]
    base = df.withColumn("__h", seeded_hash(seed, key)).withColumn("__p", F.shiftright("__h", 16))
    if not group:
        base = base.withColumn("__grp", F.lit(0))
    if isinstance(k, DataFrame):
        limits = k if group else k.withColumn("__grp", F.lit(0))
    else:
        limits = base.select(*g).distinct().withColumn("__k", F.lit(int(k)).cast("long"))
    hist = base.groupBy(*g, "__p").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*g).orderBy("__p").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("__cum", F.sum("__c").over(w)).withColumn("__before", F.col("__cum") - F.col("__c"))
    cum = cum.join(limits, g, "inner")
    # Prefixes fully inside the k smallest, and the single boundary prefix.
    marks = cum.select(
        *g, "__p",
        F.when(F.col("__cum") <= F.col("__k"), F.lit("all"))
        .when(F.col("__before") < F.col("__k"), F.lit("part")).alias("__mode"),
        (F.col("__k") - F.col("__before")).alias("__rest"))
    marks = marks.where(F.col("__mode").isNotNull())
    tagged = base.join(F.broadcast(marks), [*g, "__p"], "left")
    wr = Window.partitionBy(*g, "__p").orderBy("__h", key)
    in_part = F.when(F.col("__mode") == "part", F.row_number().over(wr))
    chosen = (F.col("__mode") == "all") | ((F.col("__mode") == "part") & (in_part <= F.col("__rest")))
    if flag is None:
        part_rows = tagged.where(F.col("__mode") == "part").withColumn(
            "__r", F.row_number().over(wr)).where(F.col("__r") <= F.col("__rest")).drop("__r")
        out = tagged.where(F.col("__mode") == "all").unionByName(part_rows)
    else:
        out = tagged.withColumn(flag, F.coalesce(chosen, F.lit(False)))
    drop = ["__h", "__p", "__mode", "__rest"] + ([] if group else ["__grp"])
    return out.drop(*drop)


def sample_per_class(df: DataFrame, n: int, seed=0, key: str = "entity", label: str = "label",
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Exactly ``n`` rows of each class without replacement; error if a class is short."""
    labelled = df.where(F.col(label).isin(*classes))
    sizes = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    short = {c: sizes.get(c, 0) for c in classes if sizes.get(c, 0) < n}
    if short:
        raise ValueError(f"classes with fewer than {n} rows: {short}")
    return smallest_by_hash(labelled, key, seed, n, [label])


def balance_classes(df: DataFrame, seed=0, key: str = "entity", label: str = "label",
                    good: int = 0, bad: int = 1) -> DataFrame:
    """All bad rows and as many good rows, the goods with the smallest hashes."""
    labelled = df.where(F.col(label).isin(good, bad))
    n_bad = labelled.where(F.col(label) == bad).select(F.count(F.lit(1)).alias("__k"))
    goods = smallest_by_hash(labelled.where(F.col(label) == good), key, seed, n_bad)
    return labelled.where(F.col(label) == bad).unionByName(goods)


def train_test_split(df: DataFrame, seed="split:0", test_share: float = 0.2, key: str = "entity",
                     split_col: str = "split") -> DataFrame:
    """Unstratified split: the ``ceil(test_share * n)`` smallest hashes are test, the rest train."""
    n_test = df.select(F.ceil(F.count(F.lit(1)) * F.lit(test_share)).cast("long").alias("__k"))
    flagged = smallest_by_hash(df, key, seed, n_test, flag="__test")
    return flagged.withColumn(split_col, F.when(F.col("__test"), F.lit("test")).otherwise(F.lit("train"))).drop("__test")


def cap_per_class(df: DataFrame, n: int = 2700, offset: int = 0, key: str = "entity",
                  label: str = "label", classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows k+1 .. k+n of each class in key order; no class is sorted in one task."""
    ranked = global_row_number(df.where(F.col(label).isin(*classes)), [F.col(key).asc()], "__r", [label])
    return ranked.where((F.col("__r") > offset) & (F.col("__r") <= offset + n)).drop("__r")


def assign_folds(df: DataFrame, k: int = 5, seed="fold:0", key: str = "entity",
                 label: str | None = None, fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 per row; with ``label``, stratified: rank by hash within class, deal round-robin.

    The within-class rank is computed by the same two-level hash-prefix
    method, so no class is sorted in one task.
    """
    base = df.withColumn("__h", seeded_hash(seed, key))
    if label is None:
        return base.withColumn(fold_col, F.pmod(F.col("__h"), F.lit(k)).cast("int")).drop("__h")
    base = base.withColumn("__p", F.shiftright("__h", 16))
    hist = base.groupBy(label, "__p").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(label).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offs = hist.withColumn("__off", F.coalesce(F.sum("__c").over(w), F.lit(0))).drop("__c")
    ranked = base.join(F.broadcast(offs), [label, "__p"], "inner").withColumn(
        "__r", F.col("__off") + F.row_number().over(Window.partitionBy(label, "__p").orderBy("__h", key)))
    return ranked.withColumn(fold_col, F.pmod(F.col("__r") - 1, F.lit(k)).cast("int")).drop(
        "__h", "__p", "__off", "__r")


def test_size(n: int, share: float = 0.2) -> int:
    return int(math.ceil(share * n))
