"""Monitoring jobs: how far the features of a later observation month drift from the base month.

A feature whose distribution shifts between the month a scorecard was fitted
on and a later month is a warning before scores or bad rates move.  The bins
are fitted once on the base month's labelled rows, every row of both months
is put into those bins, and the population stability index of each feature's
bin shares compares the later month with the base month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import metrics, woe
from riskfold.plans.panel_jobs import SNAPSHOT_KEYS, stored_snapshot_matrix
from riskfold.sources.store import fixed_table

BASE_MONTH = 201812
LATER_MONTH = 201905
UNSEEN_BIN = -1


def feature_stability(spark: SparkSession, root: str, base_month: int = BASE_MONTH,
                      later_month: int = LATER_MONTH) -> DataFrame:
    """Per snapshot feature: bins fitted on the base month and the PSI of the later month's bin shares."""
    wide = stored_snapshot_matrix(spark, root).where(F.col("obs_month").isin(base_month, later_month))
    feats = sorted(c for c in wide.columns if c not in [*SNAPSHOT_KEYS, "grade"])
    grade = F.col("grade")
    base = wide.where((F.col("obs_month") == base_month) & ((grade == 0) | (grade >= 2))).withColumn(
        "label", F.when(grade >= 2, 1).otherwise(0).cast("int"))
    bins = fixed_table(woe.fit_bin_table(base, feats))
    exprs = woe.woe_expressions(woe.collect_bins(bins, feats), unseen=float(UNSEEN_BIN), field="bin")
    binned = wide.select("obs_month", *[exprs[f].cast("int").alias(f) if f in exprs
                                        else F.lit(UNSEEN_BIN).alias(f) for f in feats])
    long_bins = binned.unpivot(["obs_month"], feats, "feature", "bin")
    return metrics.psi_of_bins(long_bins, "obs_month", base_month, later_month)
