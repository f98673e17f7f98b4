"""Plain logistic regression with ``pyspark.ml``.

It reproduces the C-weighted objective ``sum(log_loss) + penalty(w) / C`` with
``regParam = 1 / (C * n)`` and ``standardization=False``; L1 is
``elasticNetParam=1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.numeric import nan_to_null

FEATURES_COL = "features"


def assemble(df: DataFrame, features: Sequence[str], keep: Sequence[str] = (),
             missing: float | None = None) -> DataFrame:
    """Add a vector column of ``features``; with ``missing``, NaN and NULL are replaced by it."""
    cols = [nan_to_null(f) for f in features]
    if missing is not None:
        cols = [F.coalesce(c, F.lit(float(missing))) for c in cols]
    wide = df.select(*keep, *[c.alias(f"__f{i}") for i, c in enumerate(cols)])
    va = VectorAssembler(inputCols=[f"__f{i}" for i in range(len(features))], outputCol=FEATURES_COL)
    return va.transform(wide).select(*keep, FEATURES_COL)


def logistic_regression(c: float = 1.0, penalty: str = "l2", n_rows: int = 1, max_iter: int = 1000,
                        tol: float = 1e-12) -> LogisticRegression:
    """An estimator for ``sum(log_loss) + penalty(w) / C`` over ``n_rows`` training rows."""
    return LogisticRegression(
        featuresCol=FEATURES_COL, labelCol="label", regParam=1.0 / (c * max(n_rows, 1)),
        elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol)


def fit_logistic(train: DataFrame, c: float = 1.0, penalty: str = "l2"):
    """Fit on an assembled table with a ``label`` column."""
    n = train.count()
    return logistic_regression(c, penalty, n).fit(train)


def coefficient_table(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = [(f, w) for f, w in zip(features, coefs)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def save_model(model, path: str) -> str:
    model.write().save(path)
    return path
