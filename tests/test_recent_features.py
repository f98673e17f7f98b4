"""Array-based roll-ups equal a plain calculation for every account, and the wide panel has all its features."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskfold.operators.panel import Variable, recent_features


def plain_features(history):
    """Features of one account from its (month, loaded_at, x, y, z) rows."""
    newest = sorted(history, key=lambda r: (r[0] or 0, r[1]), reverse=True)
    out = {"w1_x": newest[0][2], "w1_y": newest[0][3], "w1_z": newest[0][4], "z": newest[0][4]}
    for n in (12, 6, 3):
        x, y, z = ([r[k] for r in newest[:n] if r[k] is not None] for k in (2, 3, 4))
        out |= {f"w{n}_avg_x": round(sum(x) / len(x), 3) if x else None, f"w{n}_sum_x": sum(x) if x else None,
                f"w{n}_max_x": max(x, default=None), f"w{n}_min_x": min(x, default=None),
                f"w{n}_first_y": y[0] if y else None, f"w{n}_last_y": y[-1] if y else None, f"w{n}_max_z": max(z, default=None)}
    return out


def test_features_equal_a_plain_calculation(spark):
    pick, rows = random.Random(3), []
    for entity, n in (("one row", 1), ("few", 5), ("many", 40), (None, 7)):
        for _ in range(n):
            rows.append((entity, pick.choice([None, 201801, 201802, 201803]), datetime(2018, 1, 1) + timedelta(hours=len(rows)),
                         pick.choice([None, pick.randint(-40, 40) / 8]), pick.choice([None, 1.0, 2.0, 3.0]), pick.choice([None, 0, 1])))
    given = [(*r[:3], math.nan if r[3] is None and k % 2 else r[3], *r[4:]) for k, r in enumerate(rows)]
    df = spark.createDataFrame(given, "entity string, month int, loaded_at timestamp, x double, y double, z int").repartition(3)
    variables = [Variable("x", "additive", F.col("x")), Variable("y", "one_off", F.col("y")), Variable("z", "flag", F.col("z")), Variable("z", "label", F.col("z"))]
    found = {}
    for r in recent_features(df, variables).collect():
        assert r.feature not in found.setdefault(r.entity, {})
        found[r.entity][r.feature] = r.value
    for entity in {r[0] for r in rows}:
        assert found[entity] == pytest.approx(plain_features([r[1:] for r in rows if r[0] == entity]), abs=6e-4), entity
    assert recent_features(df.limit(0), variables).count() == 0


def test_histories_are_summed_up_without_collecting_them(spark):
    df = spark.createDataFrame([("a", 201801, datetime(2018, 2, 1), 1.0)], "entity string, month int, loaded_at timestamp, x double")
    plan = recent_features(df, [Variable("x", "additive", F.col("x"))])._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and plan.count("Exchange") == 1


def test_keys_that_span_batches_stay_whole(spark):
    rows = [(f"{k:03d}", 201801 + m, datetime(2018, 2, 1), float(m)) for k in range(40) for m in range(7)]
    df = spark.createDataFrame(rows, "entity string, month int, loaded_at timestamp, x double").coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        sums = {r.entity: r.value for r in recent_features(df, [Variable("x", "additive", F.col("x"))]).where("feature = 'w12_sum_x'").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sums == {f"{k:03d}": 21.0 for k in range(40)}
