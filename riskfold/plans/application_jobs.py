"""Jobs over the flat application table (``applications``).

Each row is one submission with aggregates over 30, 90, 180 and 365 days.
Derived features are row-wise projections: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import dates as D
from riskfold.functions.numeric import nan_to_null, safe_divide
from riskfold.operators import prepare
from riskfold.operators import profile
from riskfold.plans.common import table
from riskfold.session import fresh_dir
from riskfold.sources.store import write_atomic, read_stored
from riskfold.sources.tables import APPLICATION_DATE_COLUMNS, HORIZONS

APPLICATION_AS_OF = "2019-06-01"
NON_FEATURES = ("entity", "obs_month", "label")

# Horizon pairs (longer, shorter) whose difference is an increment feature.
HORIZON_PAIRS = [(90, 30), (180, 90), (365, 180)]
DELTA_MEASURES = ["pay_try", "pay_ok", "wd_try", "wd_ok", "pay_cnt", "pay_amt"]


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "applications")


def application_features(apps: DataFrame) -> list[str]:
    return [c for c in apps.columns if c not in NON_FEATURES]


def rate_columns(measures=(("pay_rate", "pay_ok", "pay_try"), ("wd_rate", "wd_ok", "wd_try"),
                           ("pay_avg", "pay_amt", "pay_cnt"))) -> list[Column]:
    """Per horizon: successes over attempts and amount per payment."""
    return [safe_divide(f"{num}_{h}d", f"{den}_{h}d").alias(f"{name}_{h}d")
            for name, num, den in measures for h in HORIZONS]


def delta_columns(measures=DELTA_MEASURES, pairs=HORIZON_PAIRS) -> list[Column]:
    """Longer horizon minus shorter one; NULL if either is missing; negatives kept."""
    return [(nan_to_null(f"{m}_{lng}d") - nan_to_null(f"{m}_{sht}d")).alias(f"{m}_{lng}d_minus_{sht}d")
            for m in measures for lng, sht in pairs]


def derive_application_features(apps: DataFrame, as_of: str = APPLICATION_AS_OF) -> DataFrame:
    """Date recencies, rates, amounts per payment, card shares and horizon increments."""
    return apps.select(
        "entity", "obs_month",
        *[D.days_since_month(c, as_of).alias(f"{c}_days") for c in APPLICATION_DATE_COLUMNS],
        *rate_columns(),
        safe_divide("debit_card_cnt", "card_cnt").alias("debit_share"),
        safe_divide("credit_card_cnt", "card_cnt").alias("credit_share"),
        *delta_columns(),
        "label")


def application_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Derived application features, written as a feature table and read back."""
    feats = derive_application_features(_apps(spark, root))
    path = write_atomic(feats, fresh_dir(spark, "application_features"))
    return read_stored(spark, path)


def adjacent_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Payment success rate and amount per payment for each horizon."""
    cols = rate_columns((("pay_rate", "pay_ok", "pay_try"),)) + rate_columns((("pay_avg", "pay_amt", "pay_cnt"),))
    return _apps(spark, root).select("entity", "obs_month", *cols)


def horizon_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Increments of payment attempts and amounts between nested horizons."""
    return _apps(spark, root).select("entity", "obs_month", *delta_columns(["pay_try", "pay_amt"]))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label value, NULL included."""
    return profile.class_counts(_apps(spark, root)).select("label", F.col("n").cast("long"))


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-missing and distinct counts, minimum and maximum per application feature."""
    apps = _apps(spark, root)
    return profile.feature_profile(apps, application_features(apps)).drop("position")


def coverage_filter(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of each application feature and whether it reaches 10%."""
    apps = _apps(spark, root)
    return profile.coverage(apps, application_features(apps), 0.10).drop("position")


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Every feature as double with NaN as NULL, label as int."""
    return prepare.coerce_types(_apps(spark, root), keep=("entity", "obs_month"))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Every column except entity, obs_month and label, in table order."""
    return prepare.select_features(_apps(spark, root), exclude=NON_FEATURES)


def combine_feature_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency counts and application payment attempts side by side per account.

    A full outer join on the account, so an account present in only one
    source keeps its row with the other block missing.
    """
    from riskfold.operators.joins import combine_feature_blocks as combine

    od = table(spark, root, "delinquency_summary").select("entity", "od_cnt_life", "od_cnt_y1", "od_cnt_h1",
                                                          "label")
    apps = _apps(spark, root).select("entity", "obs_month", "pay_try_30d", "pay_ok_30d")
    out = combine(od, apps)
    return out.select("entity", "od_cnt_life", "od_cnt_y1", "od_cnt_h1", "obs_month", "pay_try_30d",
                      "pay_ok_30d", "label")
