"""Panel features as they stood at earlier times, for training without hindsight and for watching deliveries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfold.functions import dates as D
from riskfold.operators.panel import WINDOWS, features_of, moving_features
from riskfold.plans.common import table
from riskfold.plans.panel_jobs import build_panel_features, catalog_variables
from riskfold.session import fresh_dir
from riskfold.sources.store import fixed_table, read_stored, write_atomic


def check_outcomes(outcomes: DataFrame) -> DataFrame:
    """The distinct (entity, month, label), with the ``reason`` why an outcome can't be used, or NULL."""
    labels = F.size(F.collect_set(F.when(F.col("label").isin(0, 1), F.col("label"))).over(Window.partitionBy("entity", "month")))
    reason = (F.when(D.month_start("month").isNull(), "no valid month")
              .when(F.col("label").isNull() | ~F.col("label").isin(0, 1), "no label")
              .when(labels > 1, "contradicting labels"))
    return outcomes.select("entity", "month", "label").distinct().withColumn("reason", reason)


def known_before(panel: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Panel rows of each outcome's account that are of an earlier month and had been loaded when its month began.

    ``outcomes`` has entity, outcome_month and outcome_label.
    """
    loaded = F.unix_micros("loaded_at") < F.unix_date(D.month_start("outcome_month")).cast("long") * 86_400_000_000
    return panel.join(outcomes, "entity").where((F.col("month") < F.col("outcome_month")) & loaded)


def newest_deliveries(panel: DataFrame, n: int = max(WINDOWS)) -> DataFrame:
    """Panel rows without those that no outcome can have among its ``n`` newest.

    An outcome knows either all rows of an account, a month and a month of
    loading or none, so the ``n`` loaded last are enough.  A key with a large
    share of all rows, such as a placeholder, thus never fills a task.
    """
    loaded = D.utc_month("loaded_at")
    latest = Window.partitionBy("entity", "month", loaded).orderBy(F.col("loaded_at").desc())
    return panel.where("month is not null").withColumn("__latest", F.row_number().over(latest)).where(F.col("__latest") <= n).drop("__latest")


def point_in_time_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The 218 panel features of every observed outcome, from what was known before its month; unusable outcomes are set aside with a reason."""
    checked = fixed_table(check_outcomes(table(spark, root, "outcome_labels")))
    base = fresh_dir(spark, "point_in_time")
    write_atomic(checked.where("reason is not null"), f"{base}/quarantine")
    usable = checked.where("reason is null").select("entity", F.col("month").alias("outcome_month"), F.col("label").alias("outcome_label"))
    variables = catalog_variables(spark, root, days=lambda name: D.days_from(D.month_day(name), D.month_start("outcome_month")))
    history = known_before(newest_deliveries(table(spark, root, "account_months")), usable)
    features = build_panel_features(history, variables, ("entity", "outcome_month", "outcome_label"), label=None)
    return read_stored(spark, write_atomic(features.withColumnRenamed("outcome_label", "label"), f"{base}/training_set"))


def monthly_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Coverage and mean of every panel feature in every month, over the accounts with a row in it.

    Later months never change those of a month.
    """
    months: list[str] = []
    variables = catalog_variables(spark, root, days=lambda name: months.append(name) or D.month_day(name))
    features = features_of(variables)
    names, of_months = [f[0] for f in features], np.array([variables[f[3]].name in months for f in features])

    def summed(rows: pa.RecordBatch) -> pa.RecordBatch:
        """How many values each feature has in each month, and their sum."""
        values = rows.column("values").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        month, of = np.unique(rows.column("month").to_numpy(), return_inverse=True)
        accounts = np.bincount(of, minlength=len(month))
        n, total = np.zeros((len(month), len(names)), np.int64), np.zeros((len(month), len(names)))
        for m, until in enumerate(_first_day_after(month)):
            own = values[of == m]
            own[:, of_months] = np.where(own[:, of_months] == D.NO_DAY, 0.0, until - own[:, of_months])
            n[m], total[m] = len(own) - np.isnan(own).sum(0), np.nansum(own, 0)
        return pa.record_batch({"month": np.repeat(month, len(names)), "feature": pa.array(names * len(month), pa.string()), "n_accounts": np.repeat(accounts, len(names)),
                                "n": n.ravel(), "total": total.ravel()})

    sums = (moving_features(table(spark, root, "account_months"), variables, summary=(summed, "month int, feature string, n_accounts long, n long, total double"))
            .groupBy("month", "feature").agg(*[F.sum(c).alias(c) for c in ("n_accounts", "n", "total")]))
    return sums.select("month", "feature", "n_accounts", (F.col("n") / F.col("n_accounts")).alias("coverage"), F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean"))


def _first_day_after(month: np.ndarray) -> np.ndarray:
    """Day number (since 1970) of the day behind each ``yyyyMM`` month, NaN for an invalid one."""
    year, number = np.divmod(month.astype(np.int64), 100)
    valid = (year >= 1) & (year <= 9999) & (number >= 1) & (number <= 12)
    following = np.where(valid, (year - 1970) * 12 + number, 0).astype("datetime64[M]")
    return np.where(valid, following.astype("datetime64[D]").astype(np.int64), np.nan)
