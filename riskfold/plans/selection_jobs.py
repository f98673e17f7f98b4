"""Scorecard selection jobs over the delinquency counters.

The bin table is fitted on the training side of the seeded 80/20 split
(rows with a label), then features pass the information-value filter and the
greedy correlation pruning on their WOE-encoded training values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import sampling, selection, woe
from riskfold.plans.common import OD_FEATURES, delinquency
from riskfold.session import fresh_dir
from riskfold.sources.store import fixed_table, read_stored, write_atomic

SPLIT_SEED = "split:0"


@dataclass
class Selection:
    """Intermediate results of fitting and selecting on one table."""

    rows: DataFrame          # every input row with its split side
    train: DataFrame         # labelled training rows
    bin_table: DataFrame
    iv_table: DataFrame
    kept: list[str]          # survivors of the IV filter, in position order
    corr: DataFrame
    groups: DataFrame
    selected: DataFrame      # (rank, feature, iv)


def split_rows(df: DataFrame, seed=SPLIT_SEED, key: str = "entity") -> DataFrame:
    """Every row with its side of the seeded split (NULL labels included in the count)."""
    sides = sampling.train_test_split(df.select(key), seed=seed, key=key)
    return df.join(sides, key, "inner")


def fit_on_training(rows: DataFrame, features: list[str], label: str = "label", bin_num: int = 4) -> DataFrame:
    train = rows.where((F.col("split") == "train") & F.col(label).isNotNull())
    return woe.fit_bin_table(train, features, label, bin_num)


def select_features(rows: DataFrame, features: list[str], key: str = "entity", label: str = "label",
                    bin_num: int = 4, threshold: float = 0.2) -> Selection:
    """Fit bins on training rows, filter by IV, prune correlated features."""
    spark = rows.sparkSession
    rows = fixed_table(rows)
    train = rows.where((F.col("split") == "train") & F.col(label).isNotNull())
    # The bin table feeds filtering, encoding and reports: store it once.
    bt = fixed_table(woe.fit_bin_table(train, features, label, bin_num))
    ivt = selection.iv_filter(bt)
    kept = [r["feature"] for r in ivt.where("kept").orderBy("position").collect()]
    encoded = woe.woe_vectors(train, woe.bin_lookups(woe.collect_bins(bt, kept), kept), kept, keep=[key])
    corr = selection.vector_correlation(encoded, kept)
    groups = selection.correlated_groups(corr, kept, threshold)
    pruned = selection.correlation_prune(spark, groups, ivt.select("feature", "iv"), kept)
    return Selection(rows, train, bt, ivt, kept, corr, groups, pruned)


def delinquency_selection(spark: SparkSession, root: str) -> Selection:
    return select_features(split_rows(delinquency(spark, root)), OD_FEATURES)


def fit_bin_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed bin table of the 30 counters, fitted on training rows and stored."""
    rows = split_rows(delinquency(spark, root))
    bt = fit_on_training(rows, OD_FEATURES)
    path = write_atomic(bt, fresh_dir(spark, "bin_table"))
    return read_stored(spark, path)


def bin_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The fitted bin table written to a fresh folder and read back with types and NULL bounds kept."""
    rows = split_rows(delinquency(spark, root))
    bt = fit_on_training(rows, OD_FEATURES)
    path = write_atomic(bt, fresh_dir(spark, "bin_table_roundtrip"))
    return read_stored(spark, path, schema=bt.schema)


def woe_transform(spark: SparkSession, root: str) -> DataFrame:
    """Every delinquency row and counter replaced by the WOE of its training bin."""
    ds = delinquency(spark, root)
    rows = split_rows(ds)
    # Encoding inlines the collected bins, so the fitted table is computed once.
    bt = fit_on_training(rows, OD_FEATURES)
    return woe.woe_transform_long(ds, bt, OD_FEATURES, keep=["entity"])


def iv_filter(spark: SparkSession, root: str) -> DataFrame:
    """IV, bin-list entries and whether each counter passes the IV filter."""
    rows = split_rows(delinquency(spark, root))
    return selection.iv_filter(fit_on_training(rows, OD_FEATURES)).drop("position")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of the ten lifetime counters."""
    from riskfold.plans.common import OD_LIFE_FEATURES
    return selection.correlation_matrix(delinquency(spark, root), OD_LIFE_FEATURES)


def correlated_groups(spark: SparkSession, root: str) -> DataFrame:
    """For each IV-kept counter, the earlier ones whose WOE correlation exceeds 0.2."""
    return delinquency_selection(spark, root).groups.select("feature", "group")


def correlation_prune(spark: SparkSession, root: str) -> DataFrame:
    """The pruned feature list with ranks and IV."""
    return delinquency_selection(spark, root).selected


def select_and_encode(spark: SparkSession, root: str) -> DataFrame:
    """(entity, split, label, feature, woe) for the selected counters on every labelled row."""
    sel = delinquency_selection(spark, root)
    names = [r["feature"] for r in sel.selected.orderBy("rank").collect()]
    labelled = sel.rows.where(F.col("label").isNotNull())
    return woe.woe_transform_long(labelled, sel.bin_table, names, keep=["entity", "split", "label"])


def selection_report(spark: SparkSession, root: str) -> DataFrame:
    """The bin-table rows of the selected counters."""
    sel = delinquency_selection(spark, root)
    return sel.bin_table.join(sel.selected.select("feature"), "feature", "left_semi")


def write_feature_list(selected: DataFrame, path: str) -> str:
    """Store (position, feature) of a selection atomically."""
    return write_atomic(selected.select(F.col("rank").cast("int").alias("position"), "feature"), path)


def read_feature_list(spark: SparkSession, path: str) -> list[str]:
    """Names of a stored feature list in position order (a list of feature names)."""
    return [r["feature"] for r in read_stored(spark, path).orderBy("position").collect()]


def feature_list_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The selected feature list written to a fresh folder and read back; the table projects on it."""
    sel = delinquency_selection(spark, root)
    path = write_feature_list(sel.selected, fresh_dir(spark, "feature_list"))
    names = read_feature_list(spark, path)
    projected = delinquency(spark, root).select(*names)
    if projected.columns != names:
        raise AssertionError("projection does not follow the stored list")
    return read_stored(spark, path)


# A fixed logistic model over three WOE-encoded counters.
FIXED_INTERCEPT = -1.0
FIXED_WEIGHTS = {"od_cnt_life": 1.0, "od_m1_life": 1.0, "od_score_life": 1.0}


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Probability of bad and predicted class from the fixed model on WOE values."""
    ds = delinquency(spark, root)
    rows = split_rows(ds)
    bt = fit_on_training(rows, OD_FEATURES)
    enc = woe.woe_transform_wide(ds, bt, list(FIXED_WEIGHTS), keep=["entity"])
    z = F.lit(FIXED_INTERCEPT)
    for f, w in FIXED_WEIGHTS.items():
        z = z + F.lit(w) * F.col(f)
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return enc.select("entity", score.alias("score")).withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1).otherwise(0).cast("int"))
