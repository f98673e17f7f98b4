"""Boosted trees: every split against all other splits, both places of training, missing values, leaf-wise growth."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from riskfold.operators import boosting
from riskfold.operators.boosting import Settings
from riskfold.plans import model_jobs


@pytest.fixture(scope="module")
def data():
    pick = random.Random(9)
    rows = []
    for n in range(500):
        a, b, c = round(pick.gauss(0, 1), 1), pick.choice([0.0, 1.0, 2.0]), pick.random()
        bad = int(a + (b == 2.0) + pick.gauss(0, 0.7) > 0.8)
        if pick.random() < 0.3:  # missing more often when bad
            a, bad = None, int(pick.random() < 0.8)
        rows.append((f"{n:04d}", a, b if n % 11 else float("nan"), c, bad, n % 5))
    return rows


@pytest.fixture(scope="module")
def rows(spark, data):
    return spark.createDataFrame(data, "entity string, a double, b double, c double, label int, fold int").repartition(4).persist()


def goes_left(value, threshold, missing_left):
    return missing_left if value is None or math.isnan(value) else value < threshold


def test_every_split_has_the_most_gain(spark, rows, data):
    s = Settings(rounds=2, depth=3, features=1.0)
    nodes = boosting.train(rows, ["a", "b", "c"], [s])[0][0].nodes(spark).collect()
    margin = dict.fromkeys((r[0] for r in data), 0.0)
    worth = lambda g, h: g * g / (h + 1)
    for t in (1, 2):
        tree = {n.node: n for n in nodes if n.tree == t}
        at = {1: list(data)}
        for number, node in sorted(tree.items()):
            own = at[number]
            drawn = [r for r in own if int(hashlib.md5(f"rows:{t}:{r[0]}".encode()).hexdigest()[:8], 16) < 0.8 * 2**32]
            p = {r[0]: 1 / (1 + math.exp(-margin[r[0]])) for r in drawn}
            total = lambda part: (sum(p[r[0]] - r[4] for r in part), sum(p[r[0]] * (1 - p[r[0]]) for r in part))

            def gain(column, threshold, missing_left):
                left = [r for r in drawn if goes_left(r[column], threshold, missing_left)]
                kept = set(r[0] for r in left)
                (gl, hl), (gr, hr) = total(left), total([r for r in drawn if r[0] not in kept])
                return worth(gl, hl) + worth(gr, hr) - worth(gl + gr, hl + hr) if min(hl, hr) >= 1 else 0.0

            g, h = total(drawn)
            assert node.n_rows == len(own) and node.hessian == pytest.approx(h, abs=1e-6)
            if node.feature is None:
                assert node.weight == pytest.approx(-0.06 * g / (h + 1), abs=1e-6)
                for r in own:
                    at.setdefault("out", []).append((r[0], node.weight))
                continue
            column = "abc".index(node.feature) + 1
            assert node.gain == pytest.approx(gain(column, node.threshold, node.missing_left), abs=1e-6)
            values = sorted({r[1] for r in own if r[1] is not None})[::3]
            assert node.gain >= max(gain(1, v, side) for v in values for side in (True, False)) - 1e-6
            assert node.gain >= max(gain(2, v, side) for v in (1.0, 2.0) for side in (True, False)) - 1e-6
            at[2 * number] = [r for r in own if goes_left(r[column], node.threshold, node.missing_left)]
            at[2 * number + 1] = [r for r in own if not goes_left(r[column], node.threshold, node.missing_left)]
        for key, weight in at["out"]:
            margin[key] += weight
    scored = boosting.score_nodes(rows, nodes, ["entity"]).collect()
    assert all(r.score == pytest.approx(1 / (1 + math.exp(-margin[r.entity]))) for r in scored)
    assert any(n.feature == "a" and n.missing_left is False for n in nodes)  # missing values side with the bad ones


@pytest.mark.parametrize("s", [Settings(rounds=3, depth=2), Settings(rounds=2, leaves=5, loss="squared", redraw=2)])
def test_same_trees_in_one_task_and_spread_over_all(rows, s, monkeypatch):
    monkeypatch.setattr(boosting, "KEEP_MARGINS", 2)
    args = (rows, ["a", "b", "c"], [s], (0, 3), "entity", "fold", 5)
    one, spread = boosting.train(*args)[0], boosting.train(*args, in_one_task=0)[0]
    assert [m.trees for m in one] == [m.trees for m in spread]
    assert [x for r in one[0].curve for m in r for x in m] == pytest.approx([x for r in spread[0].curve for m in r for x in m])


def test_leaf_wise_growth_and_its_stop(rows):
    model = boosting.train(rows, ["a", "b", "c"], [Settings(rounds=20, leaves=7, loss="squared", rate=0.5, redraw=5)], (1,), "entity", "fold", 3, ("l2", "auc"))[0][0]
    assert all(1 <= sum(n.feature < 0 for n in tree.values()) <= 7 for tree in model.trees)
    assert max(n.bit_length() for tree in model.trees for n in tree) > 4  # deeper than a level-wise tree of seven leaves
    l2, auc = [r[0][1] for r in model.curve], [r[0][0] for r in model.curve]
    ended = [len(l2) - 1 - l2.index(min(l2)) >= 3, len(auc) - 1 - auc.index(max(auc)) >= 3]
    assert any(ended) and len(l2) < 20


def test_models_without_rows_or_features_that_vary(spark, rows):
    assert boosting.train(rows.limit(0), ["a"], [Settings(rounds=1)])[0][0].trees[0][1].n_rows == 0
    flat = boosting.train(rows.selectExpr("entity", "label", "1.0D a"), ["a"], [Settings(rounds=1)])[0][0]
    assert list(flat.trees[0]) == [1]


def test_folds_are_trained_side_by_side_and_larger_tables_by_few_jobs(rows, monkeypatch):
    searches, search = [], boosting.Spread.best
    monkeypatch.setattr(boosting.Spread, "best", lambda self, *args: searches.append(1) or search(self, *args))
    s = Settings(rounds=1, leaves=12, loss="squared")
    spread = boosting.train(rows, ["a", "b", "c"], [s], in_one_task=0)[0][0]
    assert spread.leaves == [12] and len(searches) < 11  # one job for each split would be eleven
    tasks = boosting.Tasks(boosting.bin_features(rows, ["a", "b", "c"], "entity", "fold", s)[0], range(5))
    assert len([n for n in tasks.rows.rdd.mapPartitions(lambda own: [len(list(own))]).collect() if n]) == 5


def test_rows_are_drawn_once_for_all_folds_and_variants(rows, monkeypatch):
    stored, keep = [], boosting.fixed_table
    monkeypatch.setattr(boosting, "fixed_table", lambda df: stored.append(df.columns) or keep(df))
    boosting.train(rows, ["a", "b", "c"], [Settings(rounds=2, depth=1), Settings(rounds=3, depth=2)], range(5), fold="fold")
    assert [("drawn" in columns) for columns in stored] == [False, True]


def test_a_sweep_bins_its_rows_once(spark, rows, monkeypatch):
    calls, search = [], boosting.bin_features
    monkeypatch.setattr(boosting, "bin_features", lambda *args: calls.append(1) or search(*args))
    table, path = model_jobs.sweep(spark, rows, ["a", "b", "c"], (1, 2), max_rounds=3, patience=2)
    best = next(r for r in table.collect() if r.is_best)
    refit = boosting.train(rows, ["a", "b", "c"], [Settings(rounds=best.best_round, depth=best.max_depth)])[0][0]
    assert len(calls) == 2  # the sweep's and this one's
    assert sorted(map(str, boosting.load_nodes(spark, path))) == sorted(map(str, refit.nodes(spark).collect()))


def test_thresholds_are_the_quantiles_of_all_rows(spark):
    rows = spark.range(40_000).select(F.array(((F.col("id") * 7919) % 40_000).cast("double"), F.when(F.col("id") % 4 == 0, F.lit(2.0)).otherwise(F.lit(float("nan"))), F.lit(float("nan")),
                                              (F.col("id") % 3).cast("double")).alias("x")).repartition(3)
    even, same, missing, few = boosting.thresholds(rows, 4, 5)
    assert abs(even - [7999, 15999, 23999, 31999]).max() <= 4  # a rank in 10,000
    assert not len(same) and not len(missing) and list(few) == [1.0, 2.0]
