"""Projections, type coercion, row filters and fills applied before binning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskfold.functions.numeric import nan_to_null

DEFAULT_NON_FEATURES = ("entity", "obs_month", "month", "label", "m")


def feature_columns(df: DataFrame, exclude: Iterable[str] = DEFAULT_NON_FEATURES) -> list[str]:
    """Every column of ``df`` except keys, time and label, in table order."""
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def select_features(df: DataFrame, names: Sequence[str] | None = None,
                    exclude: Iterable[str] = DEFAULT_NON_FEATURES) -> DataFrame:
    """Project on ``names`` in their order, or on all non-key columns by default.

    A listed name that is absent raises ``ValueError``; names match exactly.
    """
    if names is None:
        return df.select(*feature_columns(df, exclude))
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = ("entity",)) -> DataFrame:
    """Rename every column except the ``keep`` keys to ``prefix + name``."""
    keep = set(keep)
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def coerce_types(df: DataFrame, keep: Iterable[str] = ("entity", "obs_month"),
                 label: str = "label") -> DataFrame:
    """Features to double with NaN as NULL, label to int; ``keep`` columns untouched."""
    keep = set(keep)
    cols = []
    for c in df.columns:
        if c in keep:
            cols.append(F.col(c))
        elif c == label:
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(nan_to_null(c).alias(c))
    return df.select(*cols)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating column; other columns are unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def filter_rows(df: DataFrame, label: str = "label", month: str = "month",
                non_negative: Sequence[str] = ("cash_amt",), classes=(0, 1)) -> DataFrame:
    """Keep rows with a known class, a month, and non-negative (or NULL) codes.

    NaN fails the non-negative test.
    """
    cond = F.col(label).isin(*classes) & F.col(month).isNotNull()
    for c in non_negative:
        cond = cond & (F.col(c).isNull() | (~F.isnan(F.col(c)) & (F.col(c) >= 0)))
    return df.where(cond)


def fill_missing(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a constant per column."""
    cols = []
    for f in df.schema.fields:
        if f.name in fills:
            c = F.col(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType)):
                c = F.nanvl(c, F.lit(None).cast(f.dataType))
            cols.append(F.coalesce(c, F.lit(fills[f.name]).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def binarize_label(df: DataFrame, grade: str = "grade", label: str = "label") -> DataFrame:
    """Grade 0 is good (0), grades above 1 are bad (1); grade 1, negatives and NULL are dropped.

    The grade column is replaced in place by the label.
    """
    g = F.col(grade)
    kept = df.where((g == 0) | (g >= 2))
    return kept.select(*[
        (F.when(g >= 2, F.lit(1)).otherwise(F.lit(0)).cast("int").alias(label) if c == grade else F.col(c))
        for c in df.columns
    ])
