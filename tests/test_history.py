"""Features as of earlier months: equal to a roll-up of the rows known then, untouched by later ones."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskfold.operators import panel
from riskfold.operators.panel import Variable
from riskfold.plans import history_jobs

def variables():
    return [Variable("x", "additive", F.col("x")), Variable("y", "one_off", F.col("y")), Variable("z", "flag", F.col("z")), Variable("x2", "latest", F.col("x") * 2)]


SCHEMA = "entity string, month int, loaded_at timestamp, x double, y double, z int"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(10)
    out = []
    for entity, n in (("a", 30), ("b", 4), ("c", 60)):
        for k in range(n):
            month = pick.choice([None, *range(201801, 201808)])
            out.append((entity, month, datetime(2018, 1, 1) + timedelta(hours=len(out) * 7 % 997), pick.choice([None, float("nan"), round(pick.random(), 4)]), pick.choice([None, 1.0, 2.0]), pick.randint(0, 1)))
    return out


def test_moving_features_equal_a_rollup_of_the_rows_up_to_each_month(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    moving = {(r.entity, r.month): r.asDict() for r in panel.moving_features(df, variables()).collect()}
    assert set(moving) == {(r[0], r[1]) for r in rows if r[1]}
    for month in (201801, 201804, 201807):
        known = df.where(F.col("month") <= month)
        wanted = panel.rollup_features(panel.window_rollup(known, variables()), label_var=None).collect()
        for r in wanted:
            if (r.entity, month) in moving:
                assert moving[r.entity, month][r.feature] == pytest.approx(r.value), (r, month)
        assert {r.feature for r in wanted} == set(moving["a", 201801]) - {"entity", "month"}


def test_outcomes_that_cannot_be_used_say_why(spark):
    rows = [("a", 201901, 1), ("a", 201901, 1), ("a", 201902, 0), ("b", 201901, 1), ("b", 201901, 0), ("c", None, 1), ("c", 201913, 1), ("d", 201901, None), ("d", 201902, 7), ("e", 201901, 1), ("e", 201901, None)]
    found = {(r.entity, r.month, r.label): r.reason for r in history_jobs.check_outcomes(spark.createDataFrame(rows, "entity string, month int, label int")).collect()}
    assert found == {("a", 201901, 1): None, ("a", 201902, 0): None, ("b", 201901, 1): "contradicting labels", ("b", 201901, 0): "contradicting labels",
                     ("c", None, 1): "no valid month", ("c", 201913, 1): "no valid month", ("d", 201901, None): "no label", ("d", 201902, 7): "no label",
                     ("e", 201901, 1): None, ("e", 201901, None): "no label"}


def test_history_of_an_outcome_ends_before_its_month(spark):
    panel_rows = spark.sql("""select * from values ('a', 201812, timestamp'2018-12-31 23:59:59Z', 1), ('a', 201812, timestamp'2019-01-01 00:00:00Z', 2),
        ('a', 201901, timestamp'2018-12-01 00:00:00Z', 3), ('a', null, timestamp'2018-12-01 00:00:00Z', 4), ('b', 201812, timestamp'2018-12-01 00:00:00Z', 5) as t(entity, month, loaded_at, n)""")
    outcomes = spark.createDataFrame([("a", 201901, 1), ("a", 201902, 0)], "entity string, outcome_month int, outcome_label int")
    found = sorted((r.outcome_month, r.n) for r in history_jobs.known_before(panel_rows, outcomes).collect())
    assert found == [(201901, 1), (201902, 1), (201902, 2), (201902, 3)]


def test_training_set_has_all_features_of_each_outcome(spark, small):
    rows = history_jobs.point_in_time_training_set(spark, small)
    assert rows.columns == ["entity", "outcome_month", "label", "feature", "value"]
    assert {r["count"] for r in rows.groupBy("entity", "outcome_month").count().collect()} == {218}
    assert rows.where("feature = 'w1_month' and value < 28").count() == 0  # the newest row is of an earlier month


def test_drift_covers_every_month_and_feature(spark, small):
    rows = history_jobs.monthly_feature_drift(spark, small).collect()
    months = spark.read.parquet(f"{small}/account_months.parquet").where("month is not null").groupBy("month").agg(F.countDistinct("entity").alias("n")).collect()
    assert len(rows) == 218 * len(months) and {(r.month, r.n_accounts) for r in rows} == {(r.month, r.n) for r in months}
    assert all(0 <= r.coverage <= 1 and (r.mean is None) == (r.coverage == 0) for r in rows)
    assert all(28 <= r.mean <= 31 for r in rows if r.feature == "w1_month")


def test_moving_features_are_summed_up_where_they_are_made(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    place = [f[0] for f in panel.features_of(variables())].index("w6_sum_x")
    total = lambda batch: pa.record_batch({"total": [sum(v[place] or 0 for v in batch.column("values").to_pylist())]})
    found = panel.moving_features(df, variables(), summary=(total, "total double"))
    assert sum(r.total for r in found.collect()) == pytest.approx(panel.moving_features(df, variables()).agg(F.sum("w6_sum_x")).first()[0])
    # a frame for each feature would cost as much as all the other steps together
    assert found._jdf.queryExecution().executedPlan().toString().count("specifiedwindowframe(RowFrame, -") == 0


def test_a_key_with_many_rows_is_cut_without_changing_any_outcome(spark):
    rows = [("a", 201801 + k % 3, datetime(2018, 4, 1) + timedelta(hours=k), float(k)) for k in range(3000)]
    df = spark.createDataFrame(rows, "entity string, month int, loaded_at timestamp, x double")
    cut = history_jobs.newest_deliveries(df)
    assert cut.count() <= 12 * 3 * 6
    outcomes = spark.createDataFrame([("a", m, 1) for m in (201804, 201805, 201806, 201809)], "entity string, outcome_month int, outcome_label int")
    newest = lambda panel_rows: {(r.outcome_month, r.x) for r in panel.recent_rows(history_jobs.known_before(panel_rows, outcomes), ["outcome_month"], 12).collect()}
    assert newest(cut) == newest(df) and len(newest(df)) == 36
