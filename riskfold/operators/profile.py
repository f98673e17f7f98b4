"""Class balance, value histograms and per-feature profiles, in long form.

The long ``(feature, value)`` histogram is the shared input of binning and
weight of evidence: it is computed once with a map-side partial aggregate, so
a value that holds a large share of the rows collapses to one row per map
task before the shuffle, and the number of jobs does not grow with the number
of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.numeric import nan_to_null


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label value, NULL included."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def to_long(df: DataFrame, features: Sequence[str], keys: Sequence[str] = (),
            feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Unpivot ``features`` into (keys, feature, value) rows; values as double, NaN as NULL."""
    keys = list(keys)
    wide = df.select(*keys, *[nan_to_null(c).alias(c) for c in features])
    return wide.unpivot(keys, list(features), feature_col, value_col)


def value_label_crosstab(df: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Good (label 0) and bad (label 1) counts per (feature, value), NULL as its own value.

    Rows with a NULL label are left out.
    """
    labelled = df.where(F.col(label).isNotNull())
    long = to_long(labelled, features, [label])
    return long.groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 0).alias("good"),
        F.count_if(F.col(label) == 1).alias("bad"))


def feature_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: all rows, non-missing count, distinct count, minimum and maximum.

    Distinct values are counted exactly from a (feature, value) pre-aggregate,
    so no per-feature set is held in memory.
    """
    n_rows = df.select(F.count(F.lit(1)).alias("n_rows"))
    long = to_long(df, features)
    per_value = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("feature").agg(
        F.sum("n").cast("long").alias("non_null"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    names = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features, 1)],
                                            "feature string, position int")
    out = (names.withColumn("__k", F.lit(1)).join(stats, "feature", "left")
           .join(n_rows.withColumn("__k", F.lit(1)), "__k", "left"))
    return out.select(
        "feature", "position", F.col("n_rows").cast("long"),
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "min", "max")


def coverage(df: DataFrame, features: Sequence[str], threshold: float = 0.10) -> DataFrame:
    """Share of rows with a value (neither NULL nor NaN) per feature, and whether it is kept.

    One aggregate over the table; the result has one row per feature.
    """
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count(nan_to_null(c)).alias(f"__c{i}") for i, c in enumerate(features)]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                              F.col(f"__c{i}").alias("cnt")) for i, c in enumerate(features)])
    long = counts.select(F.col("__n"), F.explode(rows).alias("r"))
    cov = F.try_divide(F.col("r.cnt").cast("double"), F.col("__n").cast("double"))
    return long.select(
        F.col("r.feature").alias("feature"), F.col("r.position").alias("position"),
        cov.alias("coverage"), (F.coalesce(cov, F.lit(0.0)) >= F.lit(threshold)).alias("kept"))


def coverage_filter(df: DataFrame, features: Sequence[str], threshold: float = 0.10,
                    keep: Sequence[str] = ("entity", "obs_month", "label")) -> tuple[DataFrame, list[str]]:
    """The table with only well-covered features, and the list of those kept.

    The coverage table is one row per feature, so collecting it is metadata.
    """
    kept = [r["feature"] for r in coverage(df, features, threshold).where("kept")
            .orderBy("position").collect()]
    return df.select(*[c for c in keep if c in df.columns], *kept), kept


def classify_features(profile: DataFrame, declared_discrete: Sequence[str] = (),
                      max_distinct: int = 5) -> DataFrame:
    """A feature is discrete when declared so or when it has at most ``max_distinct`` values."""
    return profile.select(
        "feature", "n_distinct",
        (F.col("feature").isin(*declared_discrete) | (F.col("n_distinct") <= max_distinct)).alias("discrete"))
