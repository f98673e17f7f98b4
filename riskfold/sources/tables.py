"""Declared schemas of the credit-risk source tables and a reader for them.

Tables are stored as Parquet, one folder or file per table below a root
folder: ``{root}/{name}.parquet``.  Reading with a declared schema keeps the
column types fixed whatever the files say, and lets Spark prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

_S, _I, _D, _L, _T, _B = StringType(), IntegerType(), DoubleType(), LongType(), TimestampType(), BooleanType()


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ACCOUNT_MONTHS = _schema(
    ("entity", _S), ("month", _I), ("loaded_at", _T),
    ("spend_amt", _D), ("spend_cnt", _D), ("repay_amt", _D), ("repay_cnt", _D),
    ("cash_amt", _D), ("cash_cnt", _D), ("transfer_amt", _D), ("transfer_cnt", _D),
    ("fee_amt", _D), ("inquiry_cnt", _D), ("reward_pts", _D),
    ("max_balance", _D), ("max_single_spend", _D), ("utilization_peak", _D),
    ("open_month", _I), ("last_repay_month", _I), ("card_level", _D), ("city_tier", _D),
    ("repay_status", _S), ("overdue_flag", _I), ("cash_overdue_flag", _I),
    ("balance_now", _D), ("label", _I),
)

PANEL_SNAPSHOTS = _schema(
    ("entity", _S), ("obs_month", _I), ("month", _I), ("grade", _I),
    ("spend_amt", _D), ("spend_cnt", _D), ("repay_amt", _D), ("repay_cnt", _D),
    ("max_balance", _D), ("open_month", _I), ("repay_status", _S), ("overdue_flag", _I),
)

APPLICATION_DATE_COLUMNS = [
    "apply_month", "first_txn_month", "last_txn_month", "card_open_month",
    "last_decline_month", "last_limit_change_month",
]
HORIZONS = [30, 90, 180, 365]
HORIZON_MEASURES = ["pay_try", "pay_ok", "wd_try", "wd_ok", "pay_cnt", "pay_amt"]

APPLICATIONS = _schema(
    ("entity", _S), ("obs_month", _I),
    *[(c, _I) for c in APPLICATION_DATE_COLUMNS],
    *[(f"{m}_{h}d", _D) for h in HORIZONS for m in HORIZON_MEASURES],
    ("card_cnt", _D), ("debit_card_cnt", _D), ("credit_card_cnt", _D), ("label", _I),
)

DELINQUENCY_PERIODS = ["life", "y1", "h1"]
DELINQUENCY_MEASURES = ["score", "cnt", "m1", "m2", "m3", "m4", "m5p", "small", "large", "cards_max"]
DELINQUENCY_FEATURES = [f"od_{m}_{p}" for p in DELINQUENCY_PERIODS for m in DELINQUENCY_MEASURES]

DELINQUENCY_SUMMARY = _schema(
    ("entity", _S), ("snap_date", _I), ("first_od_date", _I), ("last_od_date", _I),
    *[(c, _D) for c in DELINQUENCY_FEATURES],
    ("label", _I), ("is_train", _I),
)

OUTCOME_LABELS = _schema(("entity", _S), ("month", _I), ("label", _I))
COHORT_IDS = _schema(("raw_id", _S), ("cohort", _S), ("line_no", _L))
SCORE_LOG = _schema(
    ("score_id", _L), ("entity", _S), ("scored_at", _T), ("model_version", _S),
    ("channel", _S), ("score", _D), ("label", _I),
)
VARIABLE_CATALOG = _schema(
    ("variable", _S), ("source_table", _S), ("family", _S), ("kind", _S),
    ("discrete", _B), ("position", _I),
)

SCHEMAS: dict[str, StructType] = {
    "account_months": ACCOUNT_MONTHS,
    "panel_snapshots": PANEL_SNAPSHOTS,
    "applications": APPLICATIONS,
    "delinquency_summary": DELINQUENCY_SUMMARY,
    "outcome_labels": OUTCOME_LABELS,
    "cohort_ids": COHORT_IDS,
    "score_log": SCORE_LOG,
    "variable_catalog": VARIABLE_CATALOG,
}

# The placeholder that stands for a missing entity ID in the account panel.
PLACEHOLDER_ENTITY = "00000000000"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema, if it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
