"""Binning and weight-of-evidence jobs over the delinquency counters.

The 30 ``od_*`` counters of ``delinquency_summary`` are the features; rows
without a label are left out, NaN counts as NULL, and negative values are
special codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import binning, woe
from riskfold.operators.profile import value_label_crosstab
from riskfold.plans.common import OD_FEATURES, delinquency
from riskfold.sources.store import fixed_table


def _hist(spark: SparkSession, root: str) -> DataFrame:
    return fixed_table(value_label_crosstab(delinquency(spark, root), OD_FEATURES, "label"))


def delinquency_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Good and bad counts per (feature, value) of the 30 counters, NULL as its own value."""
    h = _hist(spark, root)
    return h.select("feature", "value", F.col("good").cast("long"), F.col("bad").cast("long"))


def delinquency_ks_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative good/bad counts and KS gap at every regular value of each counter."""
    return binning.ks_curve(_hist(spark, root))


def delinquency_best_split(spark: SparkSession, root: str) -> DataFrame:
    """The single best-KS cut per counter."""
    return binning.best_ks_split(_hist(spark, root))


def delinquency_best_bins(spark: SparkSession, root: str) -> DataFrame:
    """Up to three best-KS cuts per counter (four bins), one row per round."""
    return binning.best_ks_bins(_hist(spark, root), bin_num=4)


def delinquency_next_zone(spark: SparkSession, root: str) -> DataFrame:
    """After each counter's first cut, the zone to split next."""
    h = _hist(spark, root)
    return binning.next_split_zone(h, binning.best_ks_split(h))


def _bins(spark: SparkSession, root: str) -> DataFrame:
    h = _hist(spark, root)
    cuts = binning.best_ks_bins(h, bin_num=4)
    return binning.bin_counts(h, cuts)


def delinquency_bin_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing, special and interval bins of each counter with their good/bad counts."""
    return _bins(spark, root)


def delinquency_woe(spark: SparkSession, root: str) -> DataFrame:
    """WOE and IV part of every bin of each counter, all treated as continuous."""
    return woe.add_woe(_bins(spark, root))


def delinquency_information_value(spark: SparkSession, root: str) -> DataFrame:
    """Information value and bin count per counter."""
    return woe.information_value(woe.add_woe(_bins(spark, root)))


def delinquency_monotonic_woe(spark: SparkSession, root: str) -> DataFrame:
    """Whether each counter's interval WOE is monotonic, with its IV."""
    wb = fixed_table(woe.add_woe(_bins(spark, root)))
    mono = woe.monotonic_woe(wb)
    iv = woe.information_value(wb)
    return mono.join(iv.select("feature", "iv"), "feature").select(
        "feature", "n_intervals", "monotonic", "iv", F.col("monotonic").alias("accepted"))
