"""Classification metrics and score stability, grouped by any columns.

All metrics work on a scored table (label, score) with optional group
columns, so they apply equally to a model's own scores and to a production
score log.  Score-ordered quantities (ROC, AUC, KS) are computed from a
per-(group, score) histogram with distributed running totals, never with a
window over all rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.numeric import nan_to_null, round_half_even
from riskfold.operators.ordered import running_totals

# Ten equal buckets on [0, 1]: the edges are i * 0.1 computed in binary
# floating point, so the fourth edge is 0.30000000000000004.
TEN_BUCKET_EDGES = [i * 0.1 for i in range(11)]


def valid_scores(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows with a known label and a score that is neither NULL nor NaN."""
    return df.where(F.col(label).isNotNull() & nan_to_null(score).isNotNull())


def confusion_counts(df: DataFrame, group: Sequence[str] = (), label: str = "label",
                     score: str = "score", threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn and n per group; class 1 when the score is above ``threshold``."""
    pred = F.col(score) > threshold
    y = F.col(label) == 1
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))


def confusion_matrix(df: DataFrame, group: Sequence[str] = (), label: str = "label",
                     score: str = "score", threshold: float = 0.5) -> DataFrame:
    """One row per (group, label, prediction), all four combinations, n possibly 0."""
    c = confusion_counts(df, group, label, score, threshold)
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(pr).alias("prediction"), F.col(name).alias("n"))
                      for lab, pr, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(*group, F.explode(cells).alias("c")).select(
        *group, F.col("c.label").cast("int").alias("label"), F.col("c.prediction").cast("int").alias("prediction"),
        F.col("c.n").cast("long").alias("n"))


def classification_metrics(df: DataFrame, group: Sequence[str] = (), label: str = "label",
                           score: str = "score", threshold: float = 0.5, places: int = 4) -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1 (0 when undefined), rounded."""
    c = confusion_counts(df, group, label, score, threshold)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    p = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    r = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * p * r, p + r), F.lit(0.0))
    acc = F.try_divide(tp + tn, F.col("n").cast("double"))
    return c.select(*group, F.col("n").cast("long").alias("n"),
                    round_half_even(acc, places).alias("accuracy"),
                    round_half_even(p, places).alias("precision"),
                    round_half_even(r, places).alias("recall"),
                    round_half_even(f1, places).alias("f1"))


def roc_curve(df: DataFrame, group: Sequence[str] = (), label: str = "label",
              score: str = "score") -> DataFrame:
    """(group, threshold, tp, fp, tpr, fpr) at every distinct score, descending; the scored rows are read once."""
    if not group:
        return roc_curve(df.withColumn("__all", F.lit(0)), ["__all"], label, score).drop("__all")
    group = list(group)
    hist = df.groupBy(*group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = running_totals(hist, group, "threshold", ["pos", "neg"], descending=True)
    totals = cum.groupBy(*group).agg(F.max("pos_cum").alias("__P"), F.max("neg_cum").alias("__N"))
    j = cum.join(totals, group, "inner")
    return j.select(
        *group, "threshold", F.col("pos_cum").cast("long").alias("tp"), F.col("neg_cum").cast("long").alias("fp"),
        F.try_divide(F.col("pos_cum").cast("double"), F.col("__P").cast("double")).alias("tpr"),
        F.try_divide(F.col("neg_cum").cast("double"), F.col("__N").cast("double")).alias("fpr"),
        F.col("pos"), F.col("neg"), F.col("__P").alias("positives"), F.col("__N").alias("negatives"))


def auc_ks(df: DataFrame, group: Sequence[str] = (), label: str = "label", score: str = "score",
           places: int | None = 4) -> DataFrame:
    """ROC AUC (ties count half) and KS = max(tpr - fpr, 0) per group; NULL without both classes.

    AUC is the trapezoid area, computed exactly as
    ``sum_s neg_s * (tp_s - pos_s / 2) / (P * N)`` over distinct scores.
    """
    roc = roc_curve(df, group, label, score)
    area = F.col("neg").cast("double") * (F.col("tp").cast("double") - F.col("pos").cast("double") / 2.0)
    agg = roc.groupBy(*group).agg(
        F.sum(area).alias("__area"), F.max(F.col("tpr") - F.col("fpr")).alias("__ks"),
        F.first("positives").alias("__P"), F.first("negatives").alias("__N"))
    both = (F.col("__P") > 0) & (F.col("__N") > 0)
    auc = F.when(both, F.col("__area") / (F.col("__P").cast("double") * F.col("__N").cast("double")))
    ks = F.when(both, F.greatest(F.col("__ks"), F.lit(0.0)))
    if places is not None:
        auc, ks = round_half_even(auc, places), round_half_even(ks, places)
    return agg.select(*group, auc.alias("auc"), ks.alias("ks"))


def bucket_of(score: Column, edges: Sequence[float], closed: str = "left") -> Column:
    """Bucket index of a score between consecutive edges; NULL outside all buckets."""
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = F.lit(float(edges[i])), F.lit(float(edges[i + 1]))
        cond = (score >= lo) & (score < hi) if closed == "left" else (score > lo) & (score <= hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def psi_buckets(expected: DataFrame, actual: DataFrame, group: Sequence[str] = (), score: str = "score",
                edges: Sequence[float] = TEN_BUCKET_EDGES, closed: str = "left") -> DataFrame:
    """Per (group, bucket): edges, expected and actual shares and the PSI contribution.

    Shares are over all scored rows of a side, so rows in no bucket still count
    in the denominator.  The contribution is NULL when either share is 0.
    """
    user_group = list(group)
    group = user_group or ["__all"]
    def tag(df, side):
        d = df if user_group else df.withColumn("__all", F.lit(0))
        return d.select(*group, F.col(score).alias("__s"), F.lit(side).alias("__side"))
    both = tag(expected, "e").unionByName(tag(actual, "a"))
    both = both.where(nan_to_null("__s").isNotNull()).withColumn("__bk", bucket_of(F.col("__s"), edges, closed))
    per = both.groupBy(*group).agg(
        F.count_if(F.col("__side") == "e").alias("n_expected"),
        F.count_if(F.col("__side") == "a").alias("n_actual"),
        *[F.count_if((F.col("__side") == "e") & (F.col("__bk") == i)).alias(f"__e{i}") for i in range(len(edges) - 1)],
        *[F.count_if((F.col("__side") == "a") & (F.col("__bk") == i)).alias(f"__a{i}") for i in range(len(edges) - 1)])
    cells = F.array(*[F.struct(F.lit(i).alias("bucket"), F.lit(float(edges[i])).alias("lower"),
                               F.lit(float(edges[i + 1])).alias("upper"), F.col(f"__e{i}").alias("ce"),
                               F.col(f"__a{i}").alias("ca")) for i in range(len(edges) - 1)])
    long = per.select(*group, "n_expected", "n_actual", F.explode(cells).alias("c"))
    es = F.coalesce(F.try_divide(F.col("c.ce").cast("double"), F.col("n_expected").cast("double")), F.lit(0.0))
    as_ = F.coalesce(F.try_divide(F.col("c.ca").cast("double"), F.col("n_actual").cast("double")), F.lit(0.0))
    out = long.select(*group, F.col("c.bucket").alias("bucket"), F.col("c.lower").alias("lower"),
                      F.col("c.upper").alias("upper"), es.alias("expected_share"), as_.alias("actual_share"),
                      "n_expected", "n_actual")
    contrib = F.when((F.col("expected_share") > 0) & (F.col("actual_share") > 0),
                     (F.col("actual_share") - F.col("expected_share"))
                     * F.log(F.col("actual_share") / F.col("expected_share")))
    out = out.withColumn("contribution", contrib)
    return out if user_group else out.drop("__all")


def psi(expected: DataFrame, actual: DataFrame, group: Sequence[str] = (), score: str = "score",
        edges: Sequence[float] = TEN_BUCKET_EDGES, closed: str = "left", one_sided_empty: str = "skip",
        places: int | None = 5) -> DataFrame:
    """Population stability index per group.

    Buckets empty on both sides are skipped; with ``one_sided_empty='inf'`` a
    bucket empty on exactly one side makes the index +Infinity, otherwise such
    buckets are skipped too.  NULL when either side has no scored rows.
    """
    b = psi_buckets(expected, actual, group, score, edges, closed)
    one_sided = ((F.col("expected_share") > 0) != (F.col("actual_share") > 0))
    agg = b.groupBy(*group).agg(
        F.sum("contribution").alias("__psi"), F.max(F.when(one_sided, 1).otherwise(0)).alias("__one"),
        F.max("n_expected").alias("__ne"), F.max("n_actual").alias("__na"))
    val = F.coalesce(F.col("__psi"), F.lit(0.0))
    if places is not None:
        val = round_half_even(val, places)
    if one_sided_empty == "inf":
        val = F.when(F.col("__one") == 1, F.lit(float("inf"))).otherwise(val)
    val = F.when((F.coalesce(F.col("__ne"), F.lit(0)) > 0) & (F.coalesce(F.col("__na"), F.lit(0)) > 0), val)
    return agg.select(*group, val.alias("psi"))


def drift_against_first(df: DataFrame, group: Sequence[str], period: str, score: str = "score",
                        edges: Sequence[float] = TEN_BUCKET_EDGES, closed: str = "left",
                        places: int | None = 5) -> DataFrame:
    """Rows and PSI of every (group, period) against the group's earliest period.

    One aggregate gives the bucket counts of every (group, period); the
    earliest period's counts are joined back per group, so the index of every
    period is computed side by side without another pass over the scores.
    """
    group = list(group)
    nb = len(edges) - 1
    s = nan_to_null(score)
    scored = df.where(s.isNotNull()).withColumn("__bk", bucket_of(F.col(score), edges, closed))
    counts = scored.groupBy(*group, period).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("__bk") == i).alias(f"__c{i}") for i in range(nb)])
    first = counts.groupBy(*group).agg(F.min(period).alias("__base"))
    base = counts.join(first, group).where(F.col(period) == F.col("__base")).select(
        *group, F.col("n").alias("__bn"), *[F.col(f"__c{i}").alias(f"__b{i}") for i in range(nb)])
    j = counts.join(base, group)
    parts = []
    for i in range(nb):
        a = F.col(f"__c{i}") / F.col("n")
        e = F.col(f"__b{i}") / F.col("__bn")
        parts.append(F.when((a > 0) & (e > 0), (a - e) * F.log(a / e)).otherwise(F.lit(0.0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    if places is not None:
        total = round_half_even(total, places)
    return j.select(*group, period, F.col("n").cast("long").alias("n"), total.alias("psi"))


def psi_of_bins(binned: DataFrame, side: str, expected, actual, group: Sequence[str] = ("feature",),
                bin_col: str = "bin", places: int | None = 5) -> DataFrame:
    """Stability of a binned distribution between two sides of ``side``, per group.

    ``binned`` has one row per observation: its group, bin and side.  Shares
    are over each side's rows of the group; bins empty on either side are
    skipped.  Columns: group..., bins, n_expected, n_actual, psi.
    """
    group = list(group)
    s = F.col(side)
    counts = binned.where(s.isin(expected, actual)).groupBy(*group, bin_col).agg(
        F.count_if(s == F.lit(expected)).alias("__e"), F.count_if(s == F.lit(actual)).alias("__a"))
    w = Window.partitionBy(*group)
    shares = counts.select(
        *group, "__e", "__a", F.sum("__e").over(w).alias("__ne"), F.sum("__a").over(w).alias("__na"))
    es = F.try_divide(F.col("__e").cast("double"), F.col("__ne").cast("double"))
    as_ = F.try_divide(F.col("__a").cast("double"), F.col("__na").cast("double"))
    part = F.when((F.col("__e") > 0) & (F.col("__a") > 0), (as_ - es) * F.log(as_ / es))
    agg = shares.groupBy(*group).agg(
        F.count(F.lit(1)).cast("int").alias("bins"), F.first("__ne").cast("long").alias("n_expected"),
        F.first("__na").cast("long").alias("n_actual"), F.sum(part).alias("__psi"))
    val = F.coalesce(F.col("__psi"), F.lit(0.0))
    if places is not None:
        val = round_half_even(val, places)
    val = F.when((F.col("n_expected") > 0) & (F.col("n_actual") > 0), val)
    return agg.select(*group, "bins", "n_expected", "n_actual", val.alias("psi"))
