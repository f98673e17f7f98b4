"""Continuously merged current panel from a stream of monthly deliveries.

Files of ``account_months`` rows arrive in a folder in any order.  Each
micro-batch quarantines rows without a usable key (the placeholder entity or
a missing month) and upserts the rest into the current panel, keeping per
(entity, month) the row with the greatest ``loaded_at``.  No watermark drops
late rows: a delivery 200 days late still replaces an older value.  Replays
after a restart are idempotent (quarantine files are keyed by batch id and
the upsert is keyed), so nothing is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfold.operators.prepare import nan_to_null_all
from riskfold.sources.tables import ACCOUNT_MONTHS, PLACEHOLDER_ENTITY
from riskfold.streaming.merge import read_table, upsert_partitions

PANEL_KEYS = ["entity", "month"]


def usable_key(entity: str = "entity", month: str = "month"):
    return (F.col(entity) != F.lit(PLACEHOLDER_ENTITY)) & F.col(month).isNotNull()


def merge_deliveries(batch: DataFrame, batch_id: int, table_dir: str, quarantine_dir: str) -> None:
    """Quarantine keyless rows and upsert the rest into the current panel."""
    batch = nan_to_null_all(batch).persist()
    ok = usable_key()
    (batch.where(~ok).withColumn("reason", F.when(F.col("month").isNull(), "missing month")
                                 .otherwise("placeholder entity"))
     .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))
    upsert_partitions(batch.where(ok), table_dir, PANEL_KEYS, "loaded_at", "month")
    batch.unpersist()


def start_panel_stream(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_dir`` (Parquet files with the panel schema)."""
    reader = spark.readStream.schema(ACCOUNT_MONTHS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: merge_deliveries(df, bid, table_dir, quarantine_dir))
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/offsets"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_panel(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, ACCOUNT_MONTHS, ACCOUNT_MONTHS.fieldNames())
