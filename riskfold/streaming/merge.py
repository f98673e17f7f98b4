"""Keyed upsert into a Parquet table partitioned by one column.

Only the partitions that an update touches are read and rewritten: the updates
are merged with them (per key the row with the greatest ordering value wins) and
written beside the old ones.  A manifest names the folder that holds each
partition; its new version appears as a whole once all data is complete, so a
stop at any moment leaves the table as it was before or after the update.
Applying the same update twice gives the same table, so a replayed micro-batch
is harmless.  Replaced partitions stay on disk until they are cleared.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.session import list_files
from riskfold.sources.store import read_latest, write_version


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (exact repeats collapse)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")


def held_partitions(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder that holds each partition, by its name such as ``month=201901``; as many as there are partitions."""
    if not list_files(spark, f"{table_dir}/manifest"):
        return {}
    return {r["partition"]: r["folder"] for r in read_latest(spark, f"{table_dir}/manifest").collect()}


def upsert_partitions(updates: DataFrame, table_dir: str, keys: Sequence[str], order_col: str, partition_col: str) -> None:
    """Merge ``updates`` into the table at ``table_dir`` (created on first use)."""
    spark, held = updates.sparkSession, held_partitions(updates.sparkSession, table_dir)
    updates = updates.persist()
    merged = updates
    if held:
        touched = updates.select(partition_col).distinct()
        current = read_table(spark, table_dir, updates.schema, updates.columns)
        merged = current.join(F.broadcast(touched), partition_col, "left_semi").unionByName(updates)
    write_partitions(latest_per_key(merged, keys, order_col), table_dir, partition_col)
    updates.unpersist()


def write_partitions(rows: DataFrame, table_dir: str, partition_col: str) -> None:
    """Replace the partitions that ``rows`` has; all others stay as they are, and readers see all changes or none."""
    spark, held, folder = rows.sparkSession, held_partitions(rows.sparkSession, table_dir), f"run={uuid.uuid4().hex}"
    rows.write.partitionBy(partition_col).parquet(f"{table_dir}/data/{folder}")
    written = {m[1]: folder for path, _, _ in list_files(spark, f"{table_dir}/data/{folder}") if (m := re.search(rf"/{folder}/([^/]+=[^/]*)/[^/]+$", path))}
    if written or not held:
        manifest = spark.createDataFrame(sorted((held | written).items()), "partition string, folder string")
        write_version(manifest.coalesce(1), f"{table_dir}/manifest")


def read_table(spark: SparkSession, table_dir: str, schema, columns: Sequence[str]) -> DataFrame:
    """The table as its newest manifest has it."""
    paths = [f"{table_dir}/data/{folder}/{name}" for name, folder in held_partitions(spark, table_dir).items()]
    if not paths:
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).option("basePath", f"{table_dir}/data").parquet(*paths).select(*columns)
