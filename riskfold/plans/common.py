"""Shared pieces of the jobs: table access and the standard delinquency inputs."""

from __future__ import annotations

import importlib.resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.sources.tables import DELINQUENCY_FEATURES, read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def delinquency(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delinquency_summary")


def labelled_delinquency(spark: SparkSession, root: str) -> DataFrame:
    """delinquency_summary rows with a known label."""
    return delinquency(spark, root).where(F.col("label").isNotNull())


OD_FEATURES = list(DELINQUENCY_FEATURES)
OD_LIFE_FEATURES = [f for f in OD_FEATURES if f.endswith("_life")]


def reference_sql(name: str) -> str | None:
    """The reference SQL stored for job ``name``, if any."""
    res = importlib.resources.files("riskfold.plans").joinpath("sql", f"{name}.sql")
    return res.read_text() if res.is_file() else None


def all_reference_sql() -> dict[str, str]:
    folder = importlib.resources.files("riskfold.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
