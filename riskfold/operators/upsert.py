"""Batch ingest and merge of monthly panel deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.prepare import nan_to_null_all
from riskfold.streaming.merge import upsert_partitions
from riskfold.streaming.panel_stream import PANEL_KEYS, usable_key


def validate_panel(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``).

    A row is bad when its month is not a valid yyyyMM (years 1900-2099) or its
    label is neither NULL, 0 nor 1.  Clean rows keep every column, NaN as NULL.
    """
    m = F.col("month")
    bad_month = m.isNotNull() & ~(F.floor(m / 100).between(1900, 2099) & (m % 100).between(1, 12))
    bad_label = F.col("label").isNotNull() & ~F.col("label").isin(0, 1)
    reason = F.when(bad_month, F.lit("invalid month")).when(bad_label, F.lit("invalid label"))
    tagged = nan_to_null_all(df).withColumn("__reason", reason)
    clean = tagged.where(F.col("__reason").isNull()).drop("__reason")
    quarantine = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return clean, quarantine


def merge_panel(deliveries: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Quarantine keyless rows, then upsert the rest by (entity, month), latest delivery winning."""
    rows = nan_to_null_all(deliveries).persist()
    ok = usable_key()
    rows.where(~ok).write.mode("overwrite").parquet(quarantine_dir)
    upsert_partitions(rows.where(ok), table_dir, PANEL_KEYS, "loaded_at", "month")
    rows.unpersist()
