"""IV filter, correlated groups and pruning on cases worked by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskfold.operators import binning, woe


def test_weight_of_evidence_by_hand(spark):
    bins = spark.createDataFrame([("f", 1, 30, 10), ("f", 2, 10, 0), ("f", 3, 0, 30)], "feature string, bin int, good long, bad long")
    rows = {r.bin: r for r in woe.add_iv(woe.add_woe(bins)).collect()}
    shares = {1: (30 / 40, 10 / 40), 2: (10 / 40, 0.001 / 40), 3: (0.001 / 40, 30 / 40)}
    for number, (good, bad) in shares.items():
        assert rows[number].woe == pytest.approx(math.log(bad / good))
        assert rows[number].iv_part == pytest.approx((bad - good) * math.log(bad / good))
    assert rows[1].iv == pytest.approx(sum((b - g) * math.log(b / g) for g, b in shares.values()))


def test_counts_of_missing_special_and_interval_bins(spark):
    hist = spark.createDataFrame([("f", None, 3, 1), ("f", -1.0, 2, 2), ("f", 0.0, 5, 1), ("f", 2.0, 4, 0), ("f", 3.0, 1, 6)], "feature string, value double, good long, bad long")
    cuts = binning.best_ks_bins(hist, 2)
    counted = binning.bin_counts(hist, cuts).orderBy("bin").select("kind", "value", "lower", "upper", F.col("good").cast("long"), F.col("bad").cast("long")).collect()
    assert sorted(map(tuple, counted), key=str) == sorted([("missing", None, None, None, 3, 1), ("special", -1.0, None, None, 2, 2),
                                                           ("interval", None, None, 2.0, 9, 1), ("interval", None, 2.0, None, 1, 6)], key=str)


def test_monotonic_woe_needs_one_direction(spark):
    rows = [("up", k, "interval", g, 10, w) for k, (g, w) in enumerate([(30, -1.0), (20, 0.0), (10, 1.0)])]
    rows += [("turns", k, "interval", g, 10, w) for k, (g, w) in enumerate([(20, 0.0), (30, -1.0), (10, 1.0)])]
    found = woe.monotonic_woe(spark.createDataFrame(rows, "feature string, bin int, kind string, good long, bad long, woe double"))
    assert {r.feature: (r.n_intervals, r.monotonic) for r in found.collect()} == {"up": (3, True), "turns": (3, False)}
