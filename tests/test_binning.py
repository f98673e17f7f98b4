"""Best-KS binning and the expressions that place values in bins."""

from __future__ import annotations


from riskfold.operators import binning


def test_three_rounds_worked_by_hand(spark):
    counts = {"three_cuts": [(1, 20, 0), (2, 20, 5), (3, 10, 10), (4, 5, 15), (5, 0, 15)],
              "tie_then_too_small": [(1, 10, 0), (2, 5, 5), (3, 5, 15)],
              "one_class_left": [(1, 10, 0), (2, 30, 0), (3, 0, 10)],
              "only_goods": [(1, 10, 0), (2, 10, 0)]}
    hist = spark.createDataFrame([(f, float(v), g, b) for f, rows in counts.items() for v, g, b in rows],
                                 "feature string, value double, good bigint, bad bigint")
    got: dict = {}
    for r in sorted(binning.best_ks_bins(hist, 4).collect(), key=lambda r: r["round"]):
        got.setdefault(r["feature"], []).append((r["cut"], r["ks"]))
    assert got == {"three_cuts": [(2.0, 1525 / 2475), (3.0, 250 / 600), (1.0, 0.5)],
                   "tie_then_too_small": [(1.0, 0.5), (2.0, 0.25)],
                   "one_class_left": [(2.0, 1.0)]}


def test_cut_maximises_ks_over_valid_values(spark):
    # value, good, bad of one feature; -1 is a special code, NULL is missing
    rows = [(None, 5, 5), (-1.0, 3, 0), (0.0, 30, 2), (1.0, 20, 4), (2.0, 10, 8), (3.0, 5, 10), (4.0, 2, 12)]
    hist = spark.createDataFrame([("f", v, g, b) for v, g, b in rows],
                                 "feature string, value double, good bigint, bad bigint")
    got = binning.best_ks_split(hist).collect()
    reg = [r for r in rows if r[0] is not None and r[0] >= 0]
    g_tot, b_tot = sum(r[1] for r in reg), sum(r[2] for r in reg)
    n_nonnull = sum(r[1] + r[2] for r in rows if r[0] is not None)
    best = None
    cg = cb = 0
    for v, g, b in reg:
        cg, cb = cg + g, cb + b
        left, right = cg + cb, g_tot + b_tot - cg - cb
        if left >= n_nonnull / 10 and right >= n_nonnull / 10:
            ks = abs(cb / b_tot - cg / g_tot)
            if best is None or ks > best[1] + 1e-15:
                best = (v, ks)
    assert got[0]["cut"] == best[0]
    assert abs(got[0]["ks"] - best[1]) < 1e-12


def test_bin_expressions_place_values_in_their_bins(spark):
    from riskfold.operators import woe

    # Bin rows of one continuous feature: missing, one special code, three intervals.
    bins = [{"feature": "f", "bin": 0, "kind": "missing", "value": None, "lower": None, "upper": None, "woe": 0.5},
            {"feature": "f", "bin": 1, "kind": "special", "value": -1.0, "lower": None, "upper": None, "woe": 0.1},
            {"feature": "f", "bin": 2, "kind": "interval", "value": None, "lower": None, "upper": 2.0, "woe": -0.2},
            {"feature": "f", "bin": 3, "kind": "interval", "value": None, "lower": 2.0, "upper": 5.0, "woe": 0.3},
            {"feature": "f", "bin": 4, "kind": "interval", "value": None, "lower": 5.0, "upper": None, "woe": 0.9}]
    df = spark.createDataFrame([(None,), (float("nan"),), (-1.0,), (-7.0,), (0.0,), (2.0,), (2.5,), (5.0,), (9.0,)],
                               "f double")
    b = woe.woe_expressions(bins, unseen=-1.0, field="bin")["f"]
    w = woe.woe_expressions(bins)["f"]
    got = [(r["b"], r["w"]) for r in df.select(b.alias("b"), w.alias("w")).collect()]
    assert [x for x, _ in got] == [0, 0, 1, -1, 2, 2, 3, 3, 4]
    assert [x for _, x in got] == [0.5, 0.5, 0.1, 0.0, -0.2, -0.2, 0.3, 0.3, 0.9]
