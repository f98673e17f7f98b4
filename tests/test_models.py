"""Plain logistic regression meets its optimality condition."""

from __future__ import annotations

import math
import random

import pytest

from riskfold.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(3)
    data = []
    for i in range(400):
        x1, x2 = rnd.gauss(0, 1), rnd.gauss(0, 1)
        y = 1 if x1 + 0.5 * x2 + rnd.gauss(0, 1) > 0.8 else 0
        data.append((f"{i:011d}", x1, None if i % 17 == 0 else x2, y, i % 5))
    return spark.createDataFrame(data, "entity string, x1 double, x2 double, label int, fold int").persist()


def test_logistic_fit_meets_optimality_condition(spark, rows):
    data = models.assemble(rows.fillna(0.0), ["x1", "x2"], keep=["label"], missing=None)
    model = models.fit_logistic(data, 1.0, "l2")
    w = list(model.coefficients.toArray())
    b = model.intercept
    grad = [0.0, 0.0]
    g0 = 0.0
    for r in rows.fillna(0.0).collect():
        z = b + w[0] * r["x1"] + w[1] * r["x2"]
        p = 1.0 / (1.0 + math.exp(-z))
        grad[0] += (p - r["label"]) * r["x1"]
        grad[1] += (p - r["label"]) * r["x2"]
        g0 += p - r["label"]
    grad = [grad[i] + w[i] for i in range(2)]  # penalty 0.5 * |w|^2 / C with C = 1
    scale = max(1.0, max(abs(x) for x in w))
    assert max(abs(x) for x in grad) / scale < 1e-4 * len(rows.collect())
    assert abs(g0) < 1e-4 * len(rows.collect())
