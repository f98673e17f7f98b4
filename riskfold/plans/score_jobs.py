"""Evaluation and stability jobs over the production score log (``score_log``).

Metrics are computed per model version; rows need a known label and a score
that is neither NULL nor NaN.  Stability compares score distributions over
ten equal buckets of [0, 1].  Days and months are taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions import dates as D
from riskfold.functions.numeric import nan_to_null, round_half_even
from riskfold.operators import metrics
from riskfold.plans.common import table

VERSION = ["model_version"]
# Expected and actual windows of the stability jobs: the first half year of
# the boosted model against its last quarter.
EXPECTED_DAYS = ("2018-06-01", "2018-11-30")
ACTUAL_DAYS = ("2019-03-01", "2019-05-31")
STABILITY_VERSION = "gbt_v1"
LATE_FROM = "2019-01-01"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "score_log")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return metrics.valid_scores(_log(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (label, prediction) per model version, class 1 above 0.5."""
    return metrics.confusion_matrix(_valid(spark, root), VERSION)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 per model version."""
    return metrics.classification_metrics(_valid(spark, root), VERSION)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """True and false positive rates at every distinct score per model version."""
    r = metrics.roc_curve(_valid(spark, root), VERSION)
    return r.select("model_version", "threshold", "tp", "fp", "tpr", "fpr")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve per model version."""
    return metrics.auc_ks(_valid(spark, root), VERSION).select("model_version", "auc")


def ks_statistic(spark: SparkSession, root: str) -> DataFrame:
    """Largest gap of true over false positive rate per model version."""
    return metrics.auc_ks(_valid(spark, root), VERSION).select("model_version", "ks")


def _stability_samples(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    log = _log(spark, root).where(F.col("model_version") == STABILITY_VERSION)
    log = log.where(nan_to_null("score").isNotNull())
    expected = log.where(D.scored_between("scored_at", *EXPECTED_DAYS))
    actual = log.where(D.scored_between("scored_at", *ACTUAL_DAYS))
    return expected, actual


def psi(spark: SparkSession, root: str) -> DataFrame:
    """Stability of the boosted model's scores, last quarter against the first half year."""
    e, a = _stability_samples(spark, root)
    return metrics.psi(e, a)


def psi_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Edges, shares and contribution of each bucket, with the total."""
    e, a = _stability_samples(spark, root)
    b = metrics.psi_buckets(e, a)
    # Ten bucket rows: the total is a window over this small table.
    b = b.withColumn("total", round_half_even(F.sum("contribution").over(Window.partitionBy()), 7))
    return b.select(
        F.col("bucket").cast("int"), "lower", "upper", "expected_share", "actual_share", "contribution", "total")


def psi_right_closed(spark: SparkSession, root: str) -> DataFrame:
    """Stability over right-closed buckets; infinite when a bucket is empty on one side only."""
    e, a = _stability_samples(spark, root)
    return metrics.psi(e, a, closed="right", one_sided_empty="inf", places=None)


def evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model version and period: rows, confusion metrics, AUC, KS and early-to-late PSI.

    Stability compares all usable scores, also those whose outcome is not known yet.
    """
    late = F.unix_micros(F.col("scored_at")) >= F.lit(D.utc_micros(LATE_FROM))
    scored = _log(spark, root).where(nan_to_null("score").isNotNull()).withColumn("period", F.when(late, "late").otherwise("early"))
    valid = metrics.valid_scores(scored)
    group = ["model_version", "period"]
    cm = metrics.classification_metrics(valid, group)
    ak = metrics.auc_ks(valid, group)
    stab = metrics.psi(scored.where(F.col("period") == "early"), scored.where(F.col("period") == "late"), VERSION)
    return (cm.join(ak, group).join(stab, VERSION, "left")
            .select("model_version", "period", F.col("n").alias("n_rows"), "accuracy", "precision", "recall",
                    "f1", "auc", "ks", "psi"))


def score_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows and PSI of every month's scores against the model version's first month."""
    log = _log(spark, root).withColumn("month", D.utc_month("scored_at"))
    return metrics.drift_against_first(log, VERSION, "month")
