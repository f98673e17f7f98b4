"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import discard_dir, fresh_dir


#: Lets Spark remove the shuffle files of a query when it ends.
_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_and_release(rows: DataFrame, path: str) -> None:
    """Write ``rows`` and give back the disk that their shuffles took; nothing reads those again."""
    conf = rows.sparkSession.conf
    before = conf.get(_RELEASE, None)
    conf.set(_RELEASE, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_RELEASE)
        else:
            conf.set(_RELEASE, before)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them back: later steps neither repeat the work nor lose it with an executor."""
    path = fresh_dir(rows.sparkSession, label)
    write_and_release(rows, path)
    return rows.sparkSession.read.parquet(path)


class Scratch:
    """Tables that only the steps of one job read; they go together once its result is stored."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        self.paths.append(fresh_dir(self.spark, label))
        write_and_release(rows, self.paths[-1])
        return self.spark.read.parquet(self.paths[-1])

    def discard(self) -> None:
        while self.paths:
            discard_dir(self.spark, self.paths.pop())


class Versions:
    """A table that each round of a job replaces: the version before goes as soon as the new one is complete."""

    def __init__(self, label: str):
        self.label, self.path = label, None

    def store(self, rows: DataFrame) -> DataFrame:
        spark, before = rows.sparkSession, self.path
        self.path = fresh_dir(spark, self.label)
        write_and_release(rows, self.path)
        if before:
            discard_dir(spark, before)
        self.spark = spark
        return spark.read.parquet(self.path)

    def discard(self) -> None:
        """Remove the last version too, once nothing reads it any more."""
        if self.path:
            discard_dir(self.spark, self.path)
            self.path = None


def sum_of_arrays(table: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum, place by place, of the equally long arrays that some rows of ``column`` hold, usually one a task."""
    places = table.where(F.col(column).isNotNull()).select(F.posexplode(column).alias("place", "value"))
    out = np.zeros(size, np.int64)
    for row in places.groupBy("place").agg(F.sum("value").alias("total")).collect():
        out[row["place"]] = row["total"]
    return out
