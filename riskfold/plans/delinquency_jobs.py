"""Jobs over the delinquency counters, outcome labels and cohort ID lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import codes as C
from riskfold.functions import dates as D
from riskfold.functions.numeric import safe_divide
from riskfold.operators import joins, prepare, sampling
from riskfold.plans.common import delinquency, table
from riskfold.session import fresh_dir
from riskfold.sources.store import read_stored, write_atomic
from riskfold.sources.tables import DELINQUENCY_PERIODS

DELINQUENCY_AS_OF = "2019-07-22"
# Parts of the overdue count, and the measures compared with their lifetime value.
OVERDUE_PARTS = ["m1", "m2", "m3", "m4", "m5p", "small", "large"]
RECENT_MEASURES = [("score", "od_score"), ("cnt", "od_cnt"), ("m1", "od_m1"), ("m2", "od_m2"),
                   ("m3", "od_m3"), ("m4", "od_m4"), ("cards_max", "od_cards_max")]
DATE_COLUMNS = [("snap_date", "snap_days"), ("first_od_date", "first_od_days"), ("last_od_date", "last_od_days")]

# Cohort lists and the label each gives: approved and rejected applicants
# responded (1), applicants without a status did not (0).
COHORT_LABELS = {"approved": 1, "rejected": 1, "no_status": 0}


def _date_cols(as_of: str = DELINQUENCY_AS_OF):
    return [D.days_since_date(src, as_of).alias(dst) for src, dst in DATE_COLUMNS]


def derive_delinquency_features(ds: DataFrame, as_of: str = DELINQUENCY_AS_OF) -> DataFrame:
    """Recency days, part-of-total shares and recent-to-lifetime ratios per account."""
    shares = [safe_divide(f"od_{part}_{p}", f"od_cnt_{p}").alias(f"{part}_share_{p}")
              for p in DELINQUENCY_PERIODS for part in OVERDUE_PARTS]
    recent = [safe_divide(f"{col}_{p}", f"{col}_life").alias(f"{name}_{p}_to_life")
              for p in ("y1", "h1") for name, col in RECENT_MEASURES]
    return ds.select("entity", *_date_cols(as_of), *shares, *recent, "label")


def delinquency_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """Derived delinquency features, written as a feature table and read back."""
    feats = derive_delinquency_features(delinquency(spark, root))
    path = write_atomic(feats, fresh_dir(spark, "delinquency_features"))
    return read_stored(spark, path)


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime M1-M4 overdue parts over the lifetime overdue count."""
    return delinquency(spark, root).select(
        "entity", *[safe_divide(f"od_{p}_life", "od_cnt_life").alias(f"{p}_share") for p in ["m1", "m2", "m3", "m4"]])


def days_since_date(spark: SparkSession, root: str) -> DataFrame:
    """Days from the snapshot and overdue dates to 2019-07-22."""
    return delinquency(spark, root).select("entity", *_date_cols())


def prefix_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every column but entity renamed with the ``ds_`` prefix."""
    return prepare.prefix_columns(delinquency(spark, root), "ds_", keep=("entity",))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency rows joined to every outcome label of their entity."""
    return joins.attach_labels(delinquency(spark, root), table(spark, root, "outcome_labels"))


def recode_values(spark: SparkSession, root: str) -> DataFrame:
    """Outcome labels flipped, with missing as class 2."""
    ol = table(spark, root, "outcome_labels")
    return ol.select("entity", "month", C.recode_label("label").alias("label_code"))


def clean_id_lists(cohort_ids: DataFrame) -> DataFrame:
    """(cohort, line_no, id): list lines without a byte-order mark and outer white space.

    Lines that are empty after trimming are dropped; repeats are kept.
    """
    raw = F.regexp_replace(F.col("raw_id"), "^﻿", "")
    cleaned = F.regexp_replace(raw, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return cohort_ids.select("cohort", "line_no", cleaned.alias("id")).where(F.length("id") > 0)


def cohort_id_lists(spark: SparkSession, root: str) -> DataFrame:
    """Clean one-ID-per-row lists of the approved, rejected and no-status cohorts."""
    return clean_id_lists(table(spark, root, "cohort_ids"))


def union_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """All cleaned list lines stacked, labelled 1 for approved and rejected, 0 for no status."""
    ids = cohort_id_lists(spark, root)
    label = F.create_map(*[x for k, v in COHORT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return ids.select("cohort", "line_no", "id", label[F.col("cohort")].cast("int").alias("label"))


def label_by_membership(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency rows of entities on each cohort list, once per list, with the list's label."""
    ds = delinquency(spark, root).drop("is_train")
    out = joins.label_by_membership(ds, cohort_id_lists(spark, root), COHORT_LABELS)
    return out


def cap_per_class(spark: SparkSession, root: str) -> DataFrame:
    """The first 2,700 rows of each class by entity."""
    ds = delinquency(spark, root)
    return sampling.cap_per_class(ds, 2700, 0).select("entity", "label")


def sample_per_class(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 10,000 rows per class by seeded hash; fails when a class is short."""
    return sampling.sample_per_class(delinquency(spark, root), 10_000, seed=0).select("entity", "label")


def balance_classes(spark: SparkSession, root: str) -> DataFrame:
    """All bad rows and as many good rows with the smallest seeded hashes."""
    return sampling.balance_classes(delinquency(spark, root), seed=0).select("entity", "label")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every delinquency row with its side of a seeded 80/20 split."""
    return sampling.train_test_split(delinquency(spark, root).select("entity"), seed="split:0")


def write_features(spark: SparkSession, root: str) -> DataFrame:
    """The derived delinquency features written to a fresh folder and read back."""
    feats = derive_delinquency_features(delinquency(spark, root))
    path = write_atomic(feats, fresh_dir(spark, "written_features"))
    return read_stored(spark, path, schema=feats.schema)


def write_features_text(spark: SparkSession, root: str) -> DataFrame:
    """The same round trip through delimited text with a header."""
    feats = derive_delinquency_features(delinquency(spark, root))
    path = write_atomic(feats, fresh_dir(spark, "written_features_csv"), fmt="csv", options={"header": "true"})
    return read_stored(spark, path, fmt="csv", schema=feats.schema, options={"header": "true"})


def age_from_id(spark: SparkSession, root: str) -> DataFrame:
    """Age of every captured identity, from the birth year in its national ID (0 when there is none)."""
    return table(spark, root, "identity_records").select("entity", "captured_on", C.age_from_id(F.trim("national_id")).alias("age"))
