"""Preparation steps, newest rows, KS curve and class metrics against values worked out by hand."""

from __future__ import annotations

import math

import pytest

from riskfold.operators import binning, metrics, panel, prepare

NAN = float("nan")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def accounts(spark):
    return spark.createDataFrame(
        [("a", 201901, 1.5, 3, 0), ("b", None, NAN, None, 1), ("c", 201902, -1.0, 2, 1), ("d", 201902, None, 4, None), ("e", 201903, None, 5, 1)],
        "entity string, month int, cash_amt double, cnt int, label int")


def test_select_features_by_default_and_by_name(accounts):
    assert prepare.select_features(accounts).columns == ["cash_amt", "cnt"]
    assert prepare.select_features(accounts, ["cnt", "entity"]).columns == ["cnt", "entity"]
    with pytest.raises(ValueError, match="Cnt"):
        prepare.select_features(accounts, ["Cnt"])


def test_prefix_spares_the_keys(accounts):
    assert prepare.prefix_columns(accounts, "p_", ["entity", "label"]).columns == ["entity", "p_month", "p_cash_amt", "p_cnt", "label"]


def test_coerced_features_are_doubles_without_nan(accounts):
    out = prepare.coerce_types(accounts, keep=["entity", "month"])
    assert dict(out.dtypes) == {"entity": "string", "month": "int", "cash_amt": "double", "cnt": "double", "label": "int"}
    assert {r.entity: (r.cash_amt, r.cnt) for r in out.collect()} == {
        "a": (1.5, 3.0), "b": (None, None), "c": (-1.0, 2.0), "d": (None, 4.0), "e": (None, 5.0)}


def test_filter_keeps_known_classes_months_and_codes(accounts):
    assert [r.entity for r in prepare.filter_rows(accounts).orderBy("entity").collect()] == ["a", "e"]


def test_fill_replaces_null_and_nan(accounts):
    out = prepare.fill_missing(accounts, {"cash_amt": -9, "cnt": 0})
    assert {r.entity: (r.cash_amt, r.cnt, r.label) for r in out.collect()} == {
        "a": (1.5, 3, 0), "b": (-9.0, 0, 1), "c": (-1.0, 2, 1), "d": (-9.0, 4, None), "e": (-9.0, 5, 1)}


def test_binarized_grades(spark):
    graded = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 7), (5, -1), (6, None)], "id int, grade int")
    assert rows(prepare.binarize_label(graded)) == [(1, 0), (3, 1), (4, 1)]


def test_latest_snapshot_takes_the_newest_delivery_whole(spark):
    history = spark.createDataFrame(
        [("a", 201901, 5, 1.0), ("a", 201902, 1, 2.0), ("a", 201902, 2, None), ("b", None, 9, 4.0), ("b", 201812, 1, 5.0)],
        "entity string, month int, loaded_at int, amount double")
    assert rows(panel.latest_snapshot(history)) == [("a", 201902, 2, None), ("b", 201812, 1, 5.0)]


def test_ks_curve_leaves_out_special_values(spark):
    counts = spark.createDataFrame(
        [("f", None, 5, 5), ("f", -1.0, 7, 0), ("f", 1.0, 3, 0), ("f", 2.0, 1, 1), ("f", 3.0, 0, 3), ("one_class", 1.0, 2, 0)],
        "feature string, value double, good long, bad long")
    found = {(r.feature, r.value): (r.cum_good, r.cum_bad, r.ks) for r in binning.ks_curve(counts).collect()}
    assert found == {("f", 1.0): (3, 0, 0.75), ("f", 2.0): (4, 1, 0.75), ("f", 3.0): (4, 4, 0.0), ("one_class", 1.0): (2, 0, None)}


def test_classification_metrics(spark):
    scored = spark.createDataFrame([(1, 0.9), (1, 0.6), (1, 0.5), (0, 0.8), (0, 0.2), (0, 0.3), (0, 0.4)], "label int, score double")
    found = metrics.classification_metrics(scored).first()
    # two of three found, as a score of exactly one half counts as good; one false alarm
    assert (found.n, found.accuracy, found.precision, found.recall, found.f1) == (7, 0.7143, 0.6667, 0.6667, 0.6667)
    nobody = metrics.classification_metrics(scored, threshold=2.0).first()
    assert (nobody.precision, nobody.recall, nobody.f1) == (0.0, 0.0, 0.0) and math.isclose(nobody.accuracy, 0.5714)
