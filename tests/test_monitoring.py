"""Feature stability between observation months on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskfold.plans import monitoring_jobs
from riskfold.plans.panel_jobs import snapshot_feature_build


def test_feature_stability_covers_every_feature_and_both_months(spark, small):
    out = monitoring_jobs.feature_stability(spark, small).collect()
    long = snapshot_feature_build(spark, small)
    feats = {r["feature"] for r in long.select("feature").distinct().collect()} - {"grade"}
    assert {r["feature"] for r in out} == feats
    months = {r["obs_month"]: r["n"] for r in long.select("entity", "obs_month").distinct()
              .groupBy("obs_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in out:
        assert r["n_expected"] == months.get(monitoring_jobs.BASE_MONTH, 0)
        assert r["n_actual"] == months.get(monitoring_jobs.LATER_MONTH, 0)
        assert r["psi"] is None or r["psi"] >= 0
