"""Readers for headerless delimited exports.

Columns are named by position from a declared schema or from a separate
names file.  Malformed lines are detected by Spark's CSV parser (a line with
the wrong number of fields fills the corrupt-record column), so validation
costs no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from riskfold.sources.store import fixed_table

MALFORMED = "_malformed"


def positional_schema(key: Sequence[tuple[str, DataType]], variables: Sequence[DataType],
                      tail: Sequence[tuple[str, DataType]] = (), prefix: str = "v") -> StructType:
    """Key columns, then ``v1..vN`` typed by position, then trailing columns (e.g. the label)."""
    fields = [StructField(n, t, True) for n, t in key]
    fields += [StructField(f"{prefix}{i}", t, True) for i, t in enumerate(variables, 1)]
    fields += [StructField(n, t, True) for n, t in tail]
    return StructType(fields)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t",
                   header: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows, malformed lines) of a headerless export read with a declared schema.

    Empty fields are NULL.  A line whose field count differs from the schema
    goes to the second table with its raw text and a reason.
    """
    with_bad = StructType(list(schema.fields) + [StructField(MALFORMED, StringType(), True)])
    raw = (spark.read.schema(with_bad).option("sep", sep).option("header", str(header).lower())
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED)
           .option("nullValue", "").option("emptyValue", "").csv(path))
    raw = fixed_table(raw)  # one parse serves both tables
    good = raw.where(F.col(MALFORMED).isNull()).drop(MALFORMED)
    bad = raw.where(F.col(MALFORMED).isNotNull()).select(
        F.col(MALFORMED).alias("line"), F.lit("wrong field count or type").alias("reason"))
    return good, bad


def read_names(spark: SparkSession, names_path: str, sep: str = ",") -> list[str]:
    """Column names from the first line of a names file, each trimmed."""
    first = spark.read.text(names_path).first()
    if first is None:
        raise ValueError(f"names file {names_path} is empty")
    line = first[0].lstrip("﻿")
    return [n.strip() for n in line.split(sep)]


def read_with_sidecar(spark: SparkSession, data_path: str, names_path: str,
                      types: Mapping[str, DataType] | None = None, sep: str = ",") -> DataFrame:
    """A headerless export named by the first line of ``names_path``.

    ``types`` gives a column's type by name (string when absent).  A width
    mismatch between names and data is an error, never a partial read.
    """
    names = read_names(spark, names_path, sep)
    types = types or {}
    schema = StructType([StructField(n, types.get(n, StringType()), True) for n in names])
    good, bad = read_delimited(spark, data_path, schema, sep)
    n_bad = bad.count()
    if n_bad:
        sample = bad.first()["line"]
        raise ValueError(f"{n_bad} lines do not match the {len(names)} names, e.g. {sample!r}")
    return good


def read_split_csv(spark: SparkSession, train_path: str, test_path: str, schema: StructType | None = None,
                   sep: str = ",", split_col: str = "split") -> DataFrame:
    """Separate training and test exports with a header, stacked with a ``split`` column.

    Columns are matched by name from each file's header; with ``schema`` the
    types are declared, otherwise Spark infers them from the data.  Empty
    fields are NULL.
    """
    def one(path: str, side: str) -> DataFrame:
        r = spark.read.option("header", "true").option("sep", sep).option("nullValue", "")
        r = r.schema(schema).option("enforceSchema", "false") if schema is not None else r.option(
            "inferSchema", "true")
        return r.csv(path).withColumn(split_col, F.lit(side))

    return one(train_path, "train").unionByName(one(test_path, "test"))
