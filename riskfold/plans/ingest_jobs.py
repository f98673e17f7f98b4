"""Ingest and merge jobs for the monthly panel deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators.upsert import merge_panel, validate_panel
from riskfold.plans.common import table
from riskfold.session import fresh_dir
from riskfold.sources.store import read_stored, write_atomic
from riskfold.sources.tables import ACCOUNT_MONTHS
from riskfold.streaming.merge import read_table

UPSERT_COLUMNS = ["entity", "month", "loaded_at", "spend_amt", "repay_amt", "balance_now", "spend_cnt",
                  "max_balance", "repay_status", "overdue_flag", "label"]


def panel_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw panel rows, quarantine bad ones with a reason, write and return the clean table."""
    clean, quarantine = validate_panel(table(spark, root, "account_months"))
    base = fresh_dir(spark, "panel_ingest")
    write_atomic(quarantine, f"{base}/quarantine")
    path = write_atomic(clean, f"{base}/panel")
    return read_stored(spark, path, schema=ACCOUNT_MONTHS)


def merge_into_panel(spark: SparkSession, deliveries: DataFrame, base: str) -> DataFrame:
    merge_panel(deliveries, f"{base}/panel", f"{base}/quarantine")
    return read_table(spark, f"{base}/panel", ACCOUNT_MONTHS, UPSERT_COLUMNS)


def panel_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current panel after merging all deliveries: latest loaded row per (entity, month)."""
    return merge_into_panel(spark, table(spark, root, "account_months"), fresh_dir(spark, "current_panel"))


def panel_export_schema():
    """Positional schema of a headerless panel export: key, month, v1..v22, label.

    The numbered variables are the panel's columns between ``loaded_at`` and
    ``label``, in table order and with their table types.
    """
    from riskfold.sources.text import positional_schema

    fields = ACCOUNT_MONTHS.fields
    names = ACCOUNT_MONTHS.fieldNames()
    variables = [f.dataType for f in fields[names.index("loaded_at") + 1:names.index("label")]]
    return positional_schema([("entity", fields[0].dataType), ("month", fields[1].dataType)], variables,
                             [("label", fields[names.index("label")].dataType)])


def read_positional_panel(spark: SparkSession, path: str, quarantine: str, sep: str = "\t") -> DataFrame:
    """The rows of a headerless tab-separated panel export; malformed lines go to the new folder ``quarantine``."""
    from riskfold.sources.text import read_delimited

    rows, malformed = read_delimited(spark, path, panel_export_schema(), sep)
    write_atomic(malformed, quarantine)
    return rows
