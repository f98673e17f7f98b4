"""Features stored with a column each equal their rows and need no shuffle to be put side by side."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskfold.operators.panel import Variable
from riskfold.plans import panel_jobs
from riskfold.sources import store

PANEL = "entity string, month int, loaded_at timestamp, x double, label int"


@pytest.fixture(scope="module")
def histories(spark):
    loaded = datetime(2019, 5, 1)
    rows = [("a", 201901, loaded, 1.0, 0), ("a", 201902, loaded, 3.0, 1), ("a", 201902, loaded, 3.0, 1), ("b", None, loaded, None, None), (None, 201901, loaded, 5.0, 0)]
    return spark.createDataFrame(rows, PANEL)


def test_matrix_has_the_same_features_as_the_rows(histories):
    variables = [Variable("x", "additive", F.col("x"))]
    matrix = panel_jobs.build_panel_matrix(histories, variables)
    rows = {(r.entity, r.feature): r.value for r in panel_jobs.build_panel_features(histories, variables).collect()}
    assert matrix.count() == 3 and rows["a", "w3_sum_x"] == 7.0 and rows["a", "label"] == 1.0
    assert {(r.entity, f): r[f] for r in matrix.collect() for f in matrix.columns[1:]} == rows
    assert {(r.entity, r.feature): r.value for r in panel_jobs.matrix_rows(matrix).collect()} == rows
