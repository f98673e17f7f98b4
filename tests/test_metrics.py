"""Score metrics against brute-force versions on small hand-built rows."""

from __future__ import annotations

import itertools
import math

from riskfold.operators import metrics

ROWS = [  # (group, score, label); ties, NaN, NULL score and NULL label are deliberate
    ("a", 0.9, 1), ("a", 0.8, 0), ("a", 0.8, 1), ("a", 0.3, 0), ("a", 0.3, 0), ("a", 0.1, 1),
    ("a", float("nan"), 1), ("a", None, 0), ("a", 0.5, None),
    ("b", 0.2, 0), ("b", 0.7, 0),  # one class only
]


def frame(spark):
    return spark.createDataFrame(ROWS, "g string, score double, label int")


def brute_auc(pairs):
    bads = [s for s, y in pairs if y == 1]
    goods = [s for s, y in pairs if y == 0]
    if not bads or not goods:
        return None
    wins = sum(1.0 if b > g else 0.5 if b == g else 0.0 for b, g in itertools.product(bads, goods))
    return wins / (len(bads) * len(goods))


def valid(group):
    return [(s, y) for g, s, y in ROWS
            if g == group and y is not None and s is not None and not math.isnan(s)]


def test_auc_matches_pair_count(spark):
    got = {r["g"]: r["auc"] for r in metrics.auc_ks(metrics.valid_scores(frame(spark)), ["g"], places=None).collect()}
    assert math.isclose(got["a"], brute_auc(valid("a")))
    assert got["b"] is None


def test_ks_is_largest_tpr_fpr_gap(spark):
    got = {r["g"]: r["ks"] for r in metrics.auc_ks(metrics.valid_scores(frame(spark)), ["g"], places=None).collect()}
    pairs = valid("a")
    p = sum(1 for _, y in pairs if y == 1)
    n = len(pairs) - p
    best = 0.0
    for t in {s for s, _ in pairs}:
        tpr = sum(1 for s, y in pairs if y == 1 and s >= t) / p
        fpr = sum(1 for s, y in pairs if y == 0 and s >= t) / n
        best = max(best, tpr - fpr)
    assert math.isclose(got["a"], best)


def test_confusion_matrix_has_four_cells_summing_to_rows(spark):
    cm = metrics.confusion_matrix(metrics.valid_scores(frame(spark)), ["g"]).collect()
    a = {(r["label"], r["prediction"]): r["n"] for r in cm if r["g"] == "a"}
    assert a == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    assert sum(r["n"] for r in cm if r["g"] == "b") == 2


def test_psi_of_a_sample_with_itself_is_zero(spark):
    df = frame(spark).where("score IS NOT NULL AND NOT isnan(score)")
    out = metrics.psi(df, df).collect()
    assert abs(out[0]["psi"]) < 1e-12


def test_psi_matches_formula(spark):
    expected = spark.createDataFrame([(0.05,), (0.05,), (0.15,), (0.95,)], "score double")
    actual = spark.createDataFrame([(0.05,), (0.15,), (0.15,), (0.15,)], "score double")
    got = metrics.psi(expected, actual).collect()[0]["psi"]
    e = {0: 0.5, 1: 0.25, 9: 0.25}
    a = {0: 0.25, 1: 0.75}
    want = sum((a[i] - e[i]) * math.log(a[i] / e[i]) for i in (0, 1))
    assert math.isclose(got, round(want, 5), abs_tol=1e-5)


def test_psi_of_bins_matches_formula(spark):
    # (feature, bin, side): feature f shifts, feature g does not
    rows = ([("f", 0, "e")] * 6 + [("f", 1, "e")] * 4 + [("f", 0, "a")] * 2 + [("f", 1, "a")] * 6
            + [("f", 2, "a")] * 2 + [("g", 0, "e")] * 3 + [("g", 0, "a")] * 3)
    df = spark.createDataFrame(rows, "feature string, bin int, side string")
    got = {r["feature"]: r for r in metrics.psi_of_bins(df, "side", "e", "a").collect()}
    want = (0.2 - 0.6) * math.log(0.2 / 0.6) + (0.6 - 0.4) * math.log(0.6 / 0.4)
    assert math.isclose(got["f"]["psi"], round(want, 5), abs_tol=1e-9)
    assert (got["f"]["bins"], got["f"]["n_expected"], got["f"]["n_actual"]) == (3, 10, 10)
    assert got["g"]["psi"] == 0.0
