"""Bins searched in sorted arrays, and the scorecard saved and applied as one thing."""

from __future__ import annotations

import math

import pytest

from riskfold.operators import woe

BIN = "feature string, position int, bin int, kind string, value double, lower double, upper double, woe double"
BINS = [("a", 1, 1, "missing", None, None, None, 0.5), ("a", 1, 2, "special", -1.0, None, None, 0.25),
        ("a", 1, 3, "interval", None, None, 2.0, -1.0), ("a", 1, 4, "interval", None, 2.0, 5.0, 0.75), ("a", 1, 5, "interval", None, 5.0, None, 2.0),
        ("b", 2, 1, "category", 0.0, None, None, -0.5), ("b", 2, 2, "category", 3.0, None, None, 1.5), ("c", 3, 1, "category", 7.0, None, None, 9.0)]
# value of a, its WOE, value of b, its WOE
CASES = [(None, 0.5, None, 0.0), (float("nan"), 0.5, 0.0, -0.5), (-1.0, 0.25, 3.0, 1.5), (-2.0, 0.0, 1.0, 0.0),
         (0.0, -1.0, -3.0, 0.0), (2.0, -1.0, 3.0, 1.5), (2.5, 0.75, 3.0, 1.5), (5.0, 0.75, 0.0, -0.5), (1e9, 2.0, 0.0, -0.5)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(n, a, b, 7.0, "kept") for n, (a, _, b, _) in enumerate(CASES)], "entity long, a double, b double, c double, score string")


def test_woe_of_every_kind_of_value(spark, rows):
    found = woe.woe_transform_wide(rows, spark.createDataFrame(BINS, BIN), ["b", "a", "c"]).orderBy("entity").collect()
    assert [(r.a, r.b) for r in found] == [(a, b) for _, a, _, b in CASES]
    assert {r.c for r in found} == {0.0}  # a feature with a single bin tells nothing
    by_expression = woe.woe_expressions(woe.collect_bins(spark.createDataFrame(BINS, BIN)))
    assert [tuple(r) for r in rows.orderBy("entity").select(by_expression["a"], by_expression["b"]).collect()] == [(r.a, r.b) for r in found]
