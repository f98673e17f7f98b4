"""Refreshed features equal a full build, untouched accounts keep theirs, and a stop changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskfold.plans import refresh_jobs
from riskfold.plans.refresh_jobs import refresh_features
from riskfold.session import fresh_dir
from riskfold.streaming import merge

SCHEMA = "entity string, x double"
FIRST = [("a", 1.0), ("a", 2.0), ("b", 5.0), ("c", None)]
LATER = [("a", 4.0), ("d", 7.0)]


def totals(rows):
    return rows.groupBy("entity").agg(F.sum("x").alias("value")).select("entity", F.lit("total").alias("feature"), "value")


def held(spark, path):
    return sorted(tuple(r) for r in merge.read_table(spark, path, refresh_jobs.SCHEMA, ["entity", "value"]).collect())


@pytest.fixture()
def table_dir(spark):
    path, first = fresh_dir(spark, "features"), spark.createDataFrame(FIRST, SCHEMA)
    refresh_features(first, first, path, totals, buckets=2)
    return path


def test_only_touched_accounts_are_built_again(spark, table_dir):
    built = []
    panel, arrived = spark.createDataFrame(FIRST + LATER, SCHEMA), spark.createDataFrame(LATER, SCHEMA)

    def build(rows):
        built.append({r.entity for r in rows.collect()})
        return totals(rows)

    for old in ({"a": (3.0, False), "d": (None, True)}, {"a": (7.0, False), "d": (7.0, False)}):  # the second time changes nothing
        changes = refresh_features(panel, arrived, table_dir, build).collect()
        assert {r.entity: (r.old_value, r.is_new) for r in changes} == old
        assert held(spark, table_dir) == [("a", 7.0), ("b", 5.0), ("c", None), ("d", 7.0)]
    assert built == [{"a", "d"}] * 2
    assert refresh_features(panel, arrived.limit(0), table_dir, totals).count() == 0 and len(held(spark, table_dir)) == 4


def test_several_deliveries_end_in_the_same_table(spark, table_dir):
    for n in (1, 2):
        refresh_features(spark.createDataFrame(FIRST + LATER[:n], SCHEMA), spark.createDataFrame(LATER[n - 1:n], SCHEMA), table_dir, totals)
    assert held(spark, table_dir) == [("a", 7.0), ("b", 5.0), ("c", None), ("d", 7.0)]


def test_a_stop_before_the_manifest_leaves_the_earlier_table(spark, table_dir, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    panel, arrived = spark.createDataFrame(FIRST + LATER, SCHEMA), spark.createDataFrame(LATER, SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(merge, "write_version", stop)
        with pytest.raises(RuntimeError):
            refresh_features(panel, arrived, table_dir, totals)
    assert held(spark, table_dir) == [("a", 3.0), ("b", 5.0), ("c", None)]
    refresh_features(panel, arrived, table_dir, totals)
    assert held(spark, table_dir) == [("a", 7.0), ("b", 5.0), ("c", None), ("d", 7.0)]


def test_late_rows_change_stored_panel_features(spark, small):
    changes = refresh_jobs.feature_refresh(spark, small).collect()
    late = spark.read.parquet(f"{small}/account_months.parquet").where("loaded_at >= timestamp'2019-06-12 00:00:00Z'").select("entity").distinct().count()
    assert late and len(changes) == 219 * late
    assert any(r.old_value != r.new_value for r in changes)


def test_a_table_may_hold_all_features_of_an_account_in_one_row(spark):
    path, first = fresh_dir(spark, "features"), spark.createDataFrame(FIRST, SCHEMA)
    extremes = lambda rows: rows.groupBy("entity").agg(F.array(F.min("x"), F.max("x")).alias("value"))
    refresh_features(first, first, path, extremes, buckets=2, schema=refresh_jobs.ARRAYS)
    panel, arrived = spark.createDataFrame(FIRST + LATER, SCHEMA), spark.createDataFrame(LATER, SCHEMA)
    changes = refresh_features(panel, arrived, path, extremes, schema=refresh_jobs.ARRAYS).collect()
    assert {r.entity: (r.old_value, r.new_value, r.is_new) for r in changes} == {"a": ([1.0, 2.0], [1.0, 4.0], False), "d": (None, [7.0, 7.0], True)}
    held_rows = merge.read_table(spark, path, refresh_jobs.ARRAYS, ["entity", "value"]).collect()
    assert sorted(tuple(r) for r in held_rows) == [("a", [1.0, 4.0]), ("b", [5.0, 5.0]), ("c", [None, None]), ("d", [7.0, 7.0])]
