"""Recent-window roll-ups against a brute-force version on a hand-built panel."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from riskfold.operators import panel

T = datetime(2019, 7, 1)
# (entity, month, loaded_at, x); NULL month sorts last, NaN is a missing value,
# the placeholder ID is an ordinary account here.
ROWS = [
    ("e1", 201901, T, 1.0), ("e1", 201902, T, None), ("e1", 201904, T, 4.0), ("e1", 201903, T, float("nan")),
    ("e1", None, T, 100.0), ("e1", 201812, T, -1.0), ("e1", 201811, T, 7.5),
    ("e2", 201905, T, None), ("e2", 201904, T, None),
    ("00000000000", 201901, T, 2.0), ("00000000000", 201902, T, 2.0),
]


def brute(entity, n):
    rows = [r for r in ROWS if r[0] == entity]
    rows.sort(key=lambda r: (r[1] is None, -(r[1] or 0)))
    vals = [r[3] for r in rows[:n] if r[3] is not None and not math.isnan(r[3])]
    if not vals:
        return None, None, None, None
    return round(sum(vals) / len(vals), 3), max(vals), min(vals), sum(vals)


def test_window_rollup_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "entity string, month int, loaded_at timestamp, x double")
    out = panel.window_rollup(df, [panel.Variable("x", "additive", F.col("x"))]).collect()
    assert len(out) == 3
    for r in out:
        for n in (3, 6, 12):
            assert (r[f"avg_{n}"], r[f"max_{n}"], r[f"min_{n}"], r[f"sum_{n}"]) == brute(r["entity"], n)


def test_first_and_last_are_newest_and_oldest_present(spark):
    df = spark.createDataFrame(ROWS, "entity string, month int, loaded_at timestamp, x double")
    out = {r["entity"]: r for r in panel.window_rollup(df, [panel.Variable("x", "one_off", F.col("x"))]).collect()}
    assert out["e1"]["first_3"] == 4.0 and out["e1"]["last_3"] == 4.0
    assert out["e1"]["last_6"] == 7.5
    assert out["e1"]["first_12"] == 4.0 and out["e1"]["last_12"] == 100.0
    assert out["e2"]["first_12"] is None
    assert out["e1"]["latest"] == 4.0


def test_sort_panel_numbers_rows_in_order(spark):
    df = spark.createDataFrame(ROWS, "entity string, month int, loaded_at timestamp, x double").repartition(4)
    got = [(r["entity"], r["month"]) for r in panel.sort_panel(df).orderBy("seq").collect()]
    want = sorted(((r[0], r[1]) for r in ROWS), key=lambda r: (r[0], r[1] is None, -(r[1] or 0)))
    assert got == want
    seqs = [r["seq"] for r in panel.sort_panel(df).collect()]
    assert sorted(seqs) == list(range(1, len(ROWS) + 1))
