"""Supervised best-KS binning of many features at once.

Everything runs on the long value histogram ``(feature, value, good, bad)``
(see ``profile.value_label_crosstab``), never on the raw rows, and all
features are binned together, so the number of Spark jobs depends on the
number of rounds (bins - 1), not on the number of features.

Rules:

* NULL values and special codes (by default, values below 0) are set aside;
  the remaining rows are *regular*.
* ``min_rows`` is a tenth of a feature's non-NULL rows, special codes
  included, and is the same in every round.
* A zone is an interval of regular values between the cuts found so far,
  ``(-inf, c1], (c1, c2], ..., (ck, +inf)``.  Each round takes the zone with
  the most rows (the lowest on a tie) and stops if it lacks a class.
* In a zone with ``g`` goods and ``b`` bads,
  ``ks(v) = |cum_bad(v) / b - cum_good(v) / g|`` with cumulative counts of
  ``x <= v``.  The cut is the ``v`` with the highest ks that leaves at least
  ``min_rows`` zone rows on each side, the smallest ``v`` on a tie; candidates
  are compared on the exact integer ``|cum_bad * g - cum_good * b|``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.ordered import running_totals
from riskfold.sources.store import fixed_table

SpecialRule = Callable[[Column], Column]


def negative_is_special(v: Column) -> Column:
    return v < 0


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def regular_rows(hist: DataFrame, special: SpecialRule = negative_is_special) -> DataFrame:
    v = F.col("value")
    return hist.where(v.isNotNull() & ~special(v))


def ks_curve(hist: DataFrame, special: SpecialRule = negative_is_special) -> DataFrame:
    """Cumulative good and bad counts and KS gap at every regular value, per feature."""
    reg = regular_rows(hist, special).select("feature", "value", "good", "bad")
    cum = running_totals(reg, ["feature"], "value", ["good", "bad"])
    totals = reg.groupBy("feature").agg(F.sum("good").alias("__g"), F.sum("bad").alias("__b"))
    j = cum.join(totals, "feature")
    ks = F.when((F.col("__g") > 0) & (F.col("__b") > 0),
                F.abs(F.col("bad_cum") / F.col("__b") - F.col("good_cum") / F.col("__g")))
    return j.select("feature", "value", F.col("good_cum").cast("long").alias("cum_good"),
                    F.col("bad_cum").cast("long").alias("cum_bad"), ks.alias("ks"))


def _zone_of(cuts: Column, v: Column) -> Column:
    return F.size(F.filter(cuts, lambda c: c < v))


def _best_cuts(cum: DataFrame, zones: DataFrame) -> DataFrame:
    """The best valid cut of each feature's zone, with the zone's goods and bads up to it.

    ``cum`` holds the running totals of whole features; taking off what lies
    below the zone gives the totals within it, so nothing is summed again.
    """
    v = F.col("value")
    good, bad = F.col("good_cum") - F.col("good_below"), F.col("bad_cum") - F.col("bad_below")
    rest = F.col("zone_good") + F.col("zone_bad") - good - bad
    inside = (F.col("lower").isNull() | (v > F.col("lower"))) & (F.col("upper").isNull() | (v <= F.col("upper")))
    gap = F.abs(_exact(bad) * _exact(F.col("zone_good")) - _exact(good) * _exact(F.col("zone_bad")))
    valid = cum.join(F.broadcast(zones), "feature").where(
        inside & (good + bad >= F.col("min_rows")) & (rest >= F.col("min_rows")))
    best = F.max(F.struct(gap.alias("gap"), (-v).alias("neg_value"), good.alias("good"), bad.alias("bad")))
    return valid.groupBy("feature").agg(best.alias("best")).select(
        "feature", (-F.col("best.neg_value")).alias("cut"), "best.gap", "best.good", "best.bad")


def best_ks_bins(hist: DataFrame, bin_num: int = 4, special: SpecialRule = negative_is_special,
                 min_share: float = 0.1) -> DataFrame:
    """Cuts per feature: (feature, round, cut, ks) for up to ``bin_num - 1`` rounds.

    Running totals over every feature are computed once and stored.  A round
    then filters them to one zone per feature and takes the best cut: one job
    that shuffles a row per feature and task.  Zones and their counts follow
    from the cuts found so far and stay on the driver, at most ``bin_num`` for
    each feature.
    """
    spark = hist.sparkSession
    v = F.col("value")
    regular = v.isNotNull() & ~special(v)
    sizes = hist.groupBy("feature").agg(
        F.sum(F.when(v.isNotNull(), F.col("good") + F.col("bad"))).alias("rows"),
        F.sum(F.when(regular, F.col("good"))).alias("good"), F.sum(F.when(regular, F.col("bad"))).alias("bad")).collect()
    min_rows = {r["feature"]: float(r["rows"] or 0) * min_share for r in sizes}
    # per feature, from low to high: lower, upper, goods and bads below, goods and bads inside
    zones = {r["feature"]: [(None, None, 0, 0, int(r["good"] or 0), int(r["bad"] or 0))] for r in sizes}
    cum = fixed_table(running_totals(regular_rows(hist, special).select("feature", "value", "good", "bad"),
                                     ["feature"], "value", ["good", "bad"]))
    found: list[tuple] = []
    for rnd in range(1, bin_num):
        largest = {f: max(parts, key=lambda z: z[4] + z[5]) for f, parts in zones.items()}
        open_zones = [(f, *z, min_rows[f]) for f, z in largest.items() if z[4] and z[5]]
        if not open_zones:
            break
        cut_rows = _best_cuts(cum, spark.createDataFrame(
            open_zones, "feature string, lower double, upper double, good_below long, bad_below long, "
                        "zone_good long, zone_bad long, min_rows double")).collect()
        split = {}
        for r in cut_rows:
            lower, upper, good_below, bad_below, good, bad = zone = largest[r["feature"]]
            left_good, left_bad = int(r["good"]), int(r["bad"])
            parts = zones[r["feature"]]
            at = parts.index(zone)
            split[r["feature"]] = parts[:at] + [
                (lower, r["cut"], good_below, bad_below, left_good, left_bad),
                (r["cut"], upper, good_below + left_good, bad_below + left_bad, good - left_good, bad - left_bad),
            ] + parts[at + 1:]
            found.append((r["feature"], rnd, r["cut"], float(r["gap"]) / float(good * bad)))
        zones = split
    return spark.createDataFrame(found, "feature string, round int, cut double, ks double")


def best_ks_split(hist: DataFrame, special: SpecialRule = negative_is_special,
                  min_share: float = 0.1) -> DataFrame:
    """The single best cut per feature over all regular rows: (feature, cut, ks)."""
    return best_ks_bins(hist, 2, special, min_share).select("feature", "cut", "ks")


def next_split_zone(hist: DataFrame, first_cuts: DataFrame,
                    special: SpecialRule = negative_is_special) -> DataFrame:
    """After the first cut, the zone with more rows (the lower on a tie) per feature."""
    reg = regular_rows(hist, special)
    j = reg.join(first_cuts.select("feature", "cut"), "feature", "inner")
    side = F.when(F.col("value") <= F.col("cut"), F.lit(0)).otherwise(F.lit(1))
    zs = j.groupBy("feature", "cut", side.alias("zone")).agg(
        (F.sum("good") + F.sum("bad")).alias("n_rows"), F.sum("good").alias("good"),
        F.sum("bad").alias("bad"))
    best = zs.groupBy("feature", "cut").agg(
        F.max(F.struct("n_rows", (-F.col("zone")).alias("neg_zone"), "good", "bad")).alias("z"))
    zone = -F.col("z.neg_zone")
    return best.select(
        "feature",
        F.when(zone == 1, F.col("cut")).alias("lower"),
        F.when(zone == 0, F.col("cut")).alias("upper"),
        F.col("z.n_rows").cast("long").alias("n_rows"), F.col("z.good").cast("long").alias("good"),
        F.col("z.bad").cast("long").alias("bad"),
        ((F.col("z.good") > 0) & (F.col("z.bad") > 0)).alias("splittable"))


def bin_counts(hist: DataFrame, cuts: DataFrame, special: SpecialRule = negative_is_special,
               features: DataFrame | None = None) -> DataFrame:
    """Bins and their good/bad counts for continuous features.

    Bin 0 is missing (if any NULL occurs), then one special bin per distinct
    special value ascending, then the intervals ``(-inf, c1], ..., (ck, +inf)``
    (all listed, empty ones with zero counts).  Columns: feature, bin, kind,
    value, lower, upper, good, bad.
    """
    v = F.col("value")
    names = features if features is not None else hist.select("feature").distinct()
    arrays = cuts.groupBy("feature").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    arrays = names.join(arrays, "feature", "left").select(
        "feature", F.coalesce("cuts", F.array().cast("array<double>")).alias("cuts"))
    h = hist.join(F.broadcast(arrays), "feature", "inner")
    kind = F.when(v.isNull(), F.lit("missing")).when(special(v), F.lit("special")).otherwise(F.lit("interval"))
    h = h.withColumn("kind", kind).withColumn(
        "__idx", F.when(F.col("kind") == "interval", _zone_of(F.col("cuts"), v)))
    missing = h.where(F.col("kind") == "missing").groupBy("feature").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    specials = h.where(F.col("kind") == "special").groupBy("feature", "value").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    intervals = h.where(F.col("kind") == "interval").groupBy("feature", "__idx").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    spec_ranked = specials.withColumn("__sr", F.row_number().over(Window.partitionBy("feature").orderBy("value")))
    n_spec = specials.groupBy("feature").agg(F.count(F.lit(1)).alias("__ns"))
    all_intervals = arrays.select("feature", "cuts", F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("__idx"))
    iv = (all_intervals.join(intervals, ["feature", "__idx"], "left")
          .join(n_spec, "feature", "left"))
    idx = F.col("__idx")
    iv = iv.select(
        "feature", (F.lit(1) + F.coalesce("__ns", F.lit(0)) + idx).cast("int").alias("bin"),
        F.lit("interval").alias("kind"), F.lit(None).cast("double").alias("value"),
        F.when(idx > 0, F.element_at("cuts", idx)).alias("lower"),
        F.when(idx < F.size("cuts"), F.element_at("cuts", idx + 1)).alias("upper"),
        F.coalesce("good", F.lit(0)).cast("long").alias("good"),
        F.coalesce("bad", F.lit(0)).cast("long").alias("bad"))
    ms = missing.select("feature", F.lit(0).alias("bin"), F.lit("missing").alias("kind"),
                        F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("lower"),
                        F.lit(None).cast("double").alias("upper"), F.col("good").cast("long"),
                        F.col("bad").cast("long"))
    sp = spec_ranked.select("feature", F.col("__sr").cast("int").alias("bin"), F.lit("special").alias("kind"),
                            "value", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.col("good").cast("long"),
                            F.col("bad").cast("long"))
    return ms.unionByName(sp).unionByName(iv)


def category_bins(hist: DataFrame) -> DataFrame:
    """Bins of discrete features: missing (bin 0) if NULL occurs, then one per value ascending."""
    v = F.col("value")
    cats = hist.where(v.isNotNull()).withColumn(
        "bin", F.row_number().over(Window.partitionBy("feature").orderBy("value")).cast("int"))
    cats = cats.select("feature", "bin", F.lit("category").alias("kind"), "value",
                       F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                       F.col("good").cast("long"), F.col("bad").cast("long"))
    miss = hist.where(v.isNull()).select(
        "feature", F.lit(0).alias("bin"), F.lit("missing").alias("kind"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.col("good").cast("long"), F.col("bad").cast("long"))
    return miss.unionByName(cats)
