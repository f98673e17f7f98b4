"""Streaming monitor of production scores per model version and month.

A stateful streaming aggregation keeps running counts per (model_version,
month) in the checkpointed state store; each micro-batch emits the groups it
changed (update mode), and these are upserted into a monitor table keyed by
the group, the newest batch winning.  Late rows for an earlier month update
that month; on restart the state and offsets come from the checkpoint, so no
row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfold.functions.dates import utc_month
from riskfold.functions.numeric import nan_to_null
from riskfold.sources.tables import SCORE_LOG
from riskfold.streaming.merge import read_table, upsert_partitions

MONITOR_KEYS = ["model_version", "month"]
COUNTS = "model_version string, month int, n_scores long, n_scored long, score_sum double, n_labelled long, n_bad long, batch long"


def monthly_counts(scores: DataFrame) -> DataFrame:
    """Running totals per (model_version, month); works on streams and tables alike."""
    s = nan_to_null("score")
    return scores.withColumn("month", utc_month("scored_at")).groupBy("model_version", "month").agg(
        F.count(F.lit(1)).alias("n_scores"), F.count(s).alias("n_scored"), F.sum(s).alias("score_sum"),
        F.count("label").alias("n_labelled"), F.count_if(F.col("label") == 1).alias("n_bad"))


def monitor_view(counts: DataFrame) -> DataFrame:
    return counts.select(
        "model_version", "month", "n_scores", "n_scored",
        F.try_divide(F.col("score_sum"), F.col("n_scored").cast("double")).alias("mean_score"),
        "n_labelled",
        F.try_divide(F.col("n_bad").cast("double"), F.col("n_labelled").cast("double")).alias("bad_rate"))


def start_score_monitor(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCORE_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    counts = monthly_counts(reader.parquet(source_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), table_dir, MONITOR_KEYS, "batch", "month")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/offsets"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monitor(spark: SparkSession, table_dir: str) -> DataFrame:
    return monitor_view(read_table(spark, table_dir, COUNTS, ["model_version", "month", "n_scores", "n_scored", "score_sum", "n_labelled", "n_bad"]))
