"""Weight of evidence, information value and the typed bin table.

Counts come from ``binning.bin_counts`` (continuous) or
``binning.category_bins`` (discrete).  Per feature, G and B are all its
labelled goods and bads, missing and special rows included.  A zero count
becomes 0.001 in the shares only; ``woe = ln(bad_share / good_share)`` (so a
positive WOE is riskier) and ``iv_part = (bad_share - good_share) * woe``.

The bin table is the contract between binning, encoding and selection::

    feature string, position int, discrete boolean, bin int, kind string,
    value double, lower double, upper double,   -- NULL bound = unbounded
    good bigint, bad bigint, woe double, iv_part double, iv double
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators import binning
from riskfold.operators.profile import value_label_crosstab
from riskfold.sources.store import fixed_table

ZERO_COUNT = 0.001
BIN_TABLE_COLUMNS = ["feature", "position", "discrete", "bin", "kind", "value", "lower", "upper",
                     "good", "bad", "woe", "iv_part", "iv"]


def add_woe(bins: DataFrame, group: str = "feature") -> DataFrame:
    """Add ``woe`` and ``iv_part`` to a table of (group, ..., good, bad) bins."""
    w = Window.partitionBy(group)
    g_tot = F.sum("good").over(w).cast("double")
    b_tot = F.sum("bad").over(w).cast("double")
    with_tot = bins.withColumn("__G", g_tot).withColumn("__B", b_tot)
    adj = lambda c: F.when(F.col(c) == 0, F.lit(ZERO_COUNT)).otherwise(F.col(c).cast("double"))
    gs = F.try_divide(adj("good"), F.col("__G"))
    bs = F.try_divide(adj("bad"), F.col("__B"))
    woe = F.log(F.try_divide(bs, gs))
    out = with_tot.withColumn("woe", woe).withColumn("iv_part", (bs - gs) * F.col("woe"))
    return out.drop("__G", "__B")


def add_iv(bins: DataFrame, group: str = "feature") -> DataFrame:
    return bins.withColumn("iv", F.sum("iv_part").over(Window.partitionBy(group)))


def information_value(woe_bins: DataFrame) -> DataFrame:
    """(feature, iv, n_bins): the sum of the bins' parts and the number of bins."""
    return woe_bins.groupBy("feature").agg(F.sum("iv_part").alias("iv"),
                                           F.count(F.lit(1)).cast("int").alias("n_bins"))


def continuous_bins(hist: DataFrame, bin_num: int = 4, special=binning.negative_is_special) -> DataFrame:
    """Missing, special and best-KS interval bins with WOE for every feature of ``hist``."""
    cuts = binning.best_ks_bins(hist, bin_num, special)
    return add_woe(binning.bin_counts(hist, cuts, special))


def fit_bin_table(df: DataFrame, features: Sequence[str], label: str = "label", bin_num: int = 4,
                  max_distinct: int = 5, declared_discrete: Sequence[str] = (),
                  special=binning.negative_is_special) -> DataFrame:
    """Fit the typed bin table on ``df`` (training rows): discrete or best-KS bins, WOE and IV.

    A feature is discrete when declared so or when it has at most
    ``max_distinct`` distinct values.  One histogram pass over the rows serves
    typing, binning and counting.
    """
    spark = df.sparkSession
    hist = fixed_table(value_label_crosstab(df, features, label))
    # one row per feature, so bounded by the feature count
    distinct = {r["feature"]: r["n"] for r in hist.groupBy("feature").agg(F.count("value").alias("n")).collect()}
    discrete = [f for f in features if f in declared_discrete or distinct.get(f, 0) <= max_distinct]
    typed = spark.createDataFrame(
        [(f, i, f in discrete) for i, f in enumerate(features, 1)],
        "feature string, position int, discrete boolean")
    typed = F.broadcast(typed)
    disc_hist = hist.where(F.col("feature").isin(*discrete))
    cont_hist = hist.where(~F.col("feature").isin(*discrete))
    disc = add_woe(binning.category_bins(disc_hist))
    cuts = binning.best_ks_bins(cont_hist, bin_num, special)
    continuous = spark.createDataFrame([(f,) for f in features if f not in discrete], "feature string")
    cont = add_woe(binning.bin_counts(cont_hist, cuts, special, features=continuous))
    table = add_iv(disc.unionByName(cont)).join(typed, "feature", "inner")
    return table.select(*BIN_TABLE_COLUMNS)


def woe_expressions(bin_rows: list, unseen: float = 0.0, special=binning.negative_is_special,
                    closed: str = "right", field: str = "woe") -> dict[str, Column]:
    """Column expression per feature that replaces a value by its bin's WOE.

    With ``field="bin"`` the expression gives the bin number instead (a
    feature with a single bin then gives that bin).

    ``bin_rows`` are collected bin-table rows (per-feature metadata whose size
    is bounded by features x bins, never by data).  NULL and NaN take the
    missing bin's WOE; special and discrete values match exactly; regular
    values take the interval that holds them; anything else is ``unseen``.
    A feature with a single bin encodes as 0.
    """
    by_feature: dict[str, list] = {}
    for r in bin_rows:
        by_feature.setdefault(r["feature"], []).append(r)
    out = {}
    for feat, rows in by_feature.items():
        rows = sorted(rows, key=lambda r: r["bin"])
        x = F.nanvl(F.col(f"`{feat}`").cast("double"), F.lit(None).cast("double"))
        if len(rows) == 1:
            out[feat] = F.lit(0.0) if field == "woe" else F.lit(float(rows[0][field]))
            continue
        expr = None

        def add(cond, val):
            nonlocal expr
            v = F.lit(float(val)) if val is not None else F.lit(None).cast("double")
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)

        missing = [r for r in rows if r["kind"] == "missing"]
        add(x.isNull(), missing[0][field] if missing else unseen)
        for r in rows:
            if r["kind"] in ("special", "category"):
                add(x == F.lit(float(r["value"])), r[field])
        if any(r["kind"] == "interval" for r in rows):
            add(special(x), unseen)
            for r in rows:
                if r["kind"] != "interval":
                    continue
                lo, hi = r["lower"], r["upper"]
                if closed == "right":
                    cond = ((F.lit(True) if lo is None else x > F.lit(float(lo)))
                            & (F.lit(True) if hi is None else x <= F.lit(float(hi))))
                else:
                    cond = ((F.lit(True) if lo is None else x >= F.lit(float(lo)))
                            & (F.lit(True) if hi is None else x < F.lit(float(hi))))
                add(cond, r[field])
        out[feat] = expr.otherwise(F.lit(float(unseen)))
    return out


def collect_bins(bin_table: DataFrame, features: Sequence[str] | None = None) -> list:
    """The bin table's rows on the driver: a few for each feature, whatever the data."""
    t = bin_table if features is None else bin_table.where(F.col("feature").isin(*features))
    return t.select("feature", "bin", "kind", "value", "lower", "upper", "woe").collect()


class BinLookup:
    """The bins of one feature as sorted arrays, searched by halves.

    The rules are those of :func:`woe_expressions`: missing values take the
    missing bin's WOE, special codes and discrete values match exactly, regular
    values take the interval ``(lower, upper]`` that holds them, anything else
    and any value of a feature with a single bin gives ``unseen`` or 0.
    """

    def __init__(self, bins: Sequence, unseen: float = 0.0):
        self.unseen = unseen
        of = lambda *kinds: [r for r in bins if r["kind"] in kinds]
        self.single = len(bins) == 1
        self.missing = next((r["woe"] for r in of("missing")), unseen)
        exact = sorted(of("special", "category"), key=lambda r: r["value"])
        self.values, self.value_woe = (np.array([r[c] for r in exact], float) for c in ("value", "woe"))
        intervals = sorted(of("interval"), key=lambda r: (r["upper"] is None, r["upper"]))
        self.uppers = np.array([r["upper"] for r in intervals if r["upper"] is not None], float)
        self.interval_woe = np.array([r["woe"] for r in intervals], float)

    def woe(self, x: np.ndarray) -> np.ndarray:
        """WOE of every value; NaN is missing."""
        if self.single:
            return np.zeros(len(x))
        out = np.full(len(x), self.unseen, float)
        if len(self.interval_woe):
            regular = x >= 0
            place = np.searchsorted(self.uppers, x[regular])
            out[regular] = np.append(self.interval_woe, self.unseen)[place]
        if len(self.values):
            at = np.minimum(np.searchsorted(self.values, x), len(self.values) - 1)
            out = np.where(self.values[at] == x, self.value_woe[at], out)
        return np.where(np.isnan(x), self.missing, out)


def bin_lookups(bin_rows: Sequence, features: Sequence[str], unseen: float = 0.0) -> list[BinLookup]:
    """A lookup for each of ``features``; one without bins gives ``unseen`` for every value."""
    by_feature: dict[str, list] = {f: [] for f in features}
    for r in bin_rows:
        if r["feature"] in by_feature:
            by_feature[r["feature"]].append(r)
    return [BinLookup(by_feature[f], unseen) for f in features]


def values_of(features: Sequence[str]) -> Column:
    """The features as one array of doubles, NaN where missing."""
    return F.array(*[F.coalesce(F.col(f"`{f}`").cast("double"), F.lit(float("nan"))) for f in features]).cast("array<double>")


def woe_vectors(df: DataFrame, lookups: Sequence[BinLookup], features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``x``, the array of the features' WOE, in one pass without a shuffle."""
    rows = df.select(F.struct(*[F.col(k) for k in keep]).alias("row"), values_of(features).alias("x"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, len(lookups))
            out = np.column_stack([b.woe(x[:, k]) for k, b in enumerate(lookups)]) if lookups else x
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(lookups))
            yield pa.record_batch({"row": batch.column("row"), "x": pa.ListArray.from_arrays(offsets, pa.array(out.ravel(), pa.float64()))})

    return rows.mapInArrow(encoded, rows.schema).select("row.*", "x")


def woe_transform_wide(df: DataFrame, bin_table: DataFrame, features: Sequence[str] | None = None,
                       keep: Sequence[str] = ("entity",), unseen: float = 0.0) -> DataFrame:
    """Replace each feature by its WOE (no shuffle)."""
    bins = collect_bins(bin_table, features)
    names = list(features) if features is not None else sorted({r["feature"] for r in bins})
    coded = woe_vectors(df, bin_lookups(bins, names, unseen), names, keep)
    return coded.select(*keep, *[F.col("x")[k].alias(f) for k, f in enumerate(names)])


def woe_transform_long(df: DataFrame, bin_table: DataFrame, features: Sequence[str] | None = None,
                       keep: Sequence[str] = ("entity",), unseen: float = 0.0) -> DataFrame:
    """(keep..., feature, woe) rows: one per input row and feature."""
    wide = woe_transform_wide(df, bin_table, features, keep, unseen)
    names = [c for c in wide.columns if c not in keep]
    return wide.unpivot(list(keep), names, "feature", "woe")


def monotonic_woe(woe_bins: DataFrame) -> DataFrame:
    """Per feature: whether interval WOE is monotonic with good share moving the other way.

    Columns: feature, n_intervals, monotonic.
    """
    # good share is taken over all bins of the feature, as the WOE is.
    tot = woe_bins.groupBy("feature").agg(F.sum("good").cast("double").alias("__G"))
    iv = woe_bins.where(F.col("kind") == "interval").join(tot, "feature").withColumn(
        "__gs", F.try_divide(F.when(F.col("good") == 0, F.lit(ZERO_COUNT)).otherwise(F.col("good").cast("double")),
                             F.col("__G")))
    o = Window.partitionBy("feature").orderBy("bin")
    d_woe = F.col("woe") - F.lag("woe").over(o)
    d_gs = F.col("__gs") - F.lag("__gs").over(o)
    steps = iv.select("feature", d_woe.alias("dw"), d_gs.alias("dg"))
    agg = steps.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_intervals"),
        F.coalesce(F.bool_and(F.coalesce(F.col("dw") >= 0, F.lit(True))), F.lit(True)).alias("__up"),
        F.coalesce(F.bool_and(F.coalesce(F.col("dw") <= 0, F.lit(True))), F.lit(True)).alias("__down"),
        F.coalesce(F.bool_and(F.coalesce(~(((F.col("dw") > 0) & (F.col("dg") > 0))
                                           | ((F.col("dw") < 0) & (F.col("dg") < 0))), F.lit(True))),
                   F.lit(True)).alias("__opp"))
    return agg.select("feature", "n_intervals",
                      ((F.col("__up") | F.col("__down")) & F.col("__opp")).alias("monotonic"))
