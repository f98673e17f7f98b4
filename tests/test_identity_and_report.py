"""Ages from national IDs, and a report whose stability covers scores without an outcome."""

from __future__ import annotations

import datetime as dt

from riskfold.plans.delinquency_jobs import age_from_id
from riskfold.plans.score_jobs import evaluation_report


def test_age_needs_a_possible_birth_year(spark, tmp_path):
    # made-up IDs with a region code that is not in use
    ids = {"a": "000000198702030011", "b": "  00000019870203001x ", "c": "000000998702030011", "d": None, "e": "unreadable", "f": "000000201901010011"}
    spark.createDataFrame([(k, v, 20190101) for k, v in ids.items()], "entity string, national_id string, captured_on int").write.parquet(f"{tmp_path}/identity_records.parquet")
    assert {r.entity: r.age for r in age_from_id(spark, str(tmp_path)).collect()} == {"a": 32, "b": 32, "c": 0, "d": 0, "e": 0, "f": 0}


def test_stability_counts_scores_without_a_label(spark, tmp_path):
    early, late = dt.datetime(2018, 7, 1, 12), dt.datetime(2019, 3, 1, 12)
    rows = [(early, 0.15, 0), (early, 0.15, 1), (early, 0.95, 0), (early, 0.95, 1)]
    rows += [(late, 0.15, 0), (late, 0.95, 1)] + [(late, 0.95, None)] * 6
    table = [(n, "e", at, "m", None, score, label) for n, (at, score, label) in enumerate(rows)]
    spark.createDataFrame(table, "score_id long, entity string, scored_at timestamp, model_version string, channel string, score double, label int").write.parquet(f"{tmp_path}/score_log.parquet")
    found = {r.period: r for r in evaluation_report(spark, str(tmp_path)).collect()}
    assert found["late"].n_rows == 2
    # shares 1/2, 1/2 become 1/8, 7/8: (1/8 - 1/2) ln(1/4) + (7/8 - 1/2) ln(7/4)
    assert abs(found["late"].psi - 0.7297) < 1e-3
