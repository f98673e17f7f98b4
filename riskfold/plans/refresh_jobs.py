"""Stored account features that follow late deliveries and corrections, account by account."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.panel import feature_rows, features_of, recent_values
from riskfold.plans.common import table
from riskfold.plans.panel_jobs import catalog_variables, with_label
from riskfold.session import fresh_dir
from riskfold.sources.store import fixed_table
from riskfold.streaming.merge import held_partitions, read_table, write_partitions

SCHEMA = "entity string, feature string, value double, bucket string"
#: Columns of a table that keeps all features of an account in one row.
ARRAYS = "entity string, value array<double>, bucket string"


def refresh_features(panel: DataFrame, arrived: DataFrame, table_dir: str, build: Callable[[DataFrame], DataFrame],
                     buckets: int = 64, schema: str = SCHEMA) -> DataFrame:
    """Bring the feature table at ``table_dir`` up to date and return what it now holds for the touched accounts.

    ``panel`` has all rows known by now, ``arrived`` those since the last
    refresh, and ``build`` turns panel rows into those of the table, whose columns
    are given by ``schema``: entity, further keys if any, value and bucket.  Only
    accounts in ``arrived`` are computed anew.  The table lies in buckets of
    accounts, as many as its first run asked for; only touched ones are written,
    and readers see the refreshed table as a whole or the one before.  Repeating
    a refresh, or splitting its rows over several, ends in the same table.

    Columns: the keys, old_value, new_value and is_new, which is true for
    accounts that the table did not hold.  Without arrivals there are no rows.
    """
    spark = panel.sparkSession
    held = held_partitions(spark, table_dir)
    if held:
        buckets = int(next(iter(held)).rsplit("-", 1)[1])
    bucket = F.concat_ws("-", F.pmod(F.xxhash64("entity"), F.lit(buckets)), F.lit(buckets))
    touched = fixed_table(arrived.select("entity").where("entity is not null").distinct())
    rebuilt = fixed_table(build(panel.join(touched, "entity", "left_semi")).withColumn("bucket", bucket))
    keys = [c for c in rebuilt.columns if c not in ("value", "bucket")]
    stored = read_table(spark, table_dir, schema, rebuilt.columns)
    # the list of touched buckets is never longer than their number
    same_buckets = stored.join(F.broadcast(touched.select(bucket.alias("bucket")).distinct()), "bucket", "left_semi")
    untouched = same_buckets.join(touched, "entity", "left_anti").select(rebuilt.columns)
    before = stored.join(touched, "entity", "left_semi").select(*keys, F.col("value").alias("old_value"), F.lit(False).alias("is_new"))
    write_partitions(untouched.union(rebuilt).repartition("bucket"), table_dir, "bucket")
    return rebuilt.join(before, keys, "left").select(
        *keys, "old_value", F.col("value").alias("new_value"), F.coalesce("is_new", F.lit(True)).alias("is_new"))


def feature_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Features of the rows loaded before 12 June 2019, then what the later rows change in them.

    The stored table has a row for each account; those for each feature are only made of the changes.
    """
    panel, variables = table(spark, root, "account_months"), with_label(catalog_variables(spark, root))
    early, table_dir = F.expr("loaded_at < timestamp'2019-06-12 00:00:00Z'"), fresh_dir(spark, "account_features")

    def build(rows: DataFrame) -> DataFrame:
        return recent_values(rows, variables).withColumnRenamed("values", "value")

    known = panel.where(early)
    refresh_features(known, known, table_dir, build, schema=ARRAYS)
    changes = refresh_features(panel, panel.where(~early), table_dir, build, schema=ARRAYS)
    # an account without old values gets a missing one beside each new value
    both = F.arrays_zip(F.coalesce("old_value", F.array().cast("array<double>")).alias("old"), F.col("new_value").alias("new"))
    each = feature_rows(changes, both, [f[0] for f in features_of(variables)], ["entity", "is_new"])
    return each.select("entity", "feature", F.col("value")["old"].alias("old_value"), F.col("value")["new"].alias("new_value"), "is_new")
