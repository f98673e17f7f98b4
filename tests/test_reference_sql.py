"""Jobs whose result SQL can state, checked against DuckDB on the same tables."""

from __future__ import annotations

import pytest

from riskfold.plans import binning_jobs, delinquency_jobs, application_jobs, panel_jobs, score_jobs
from riskfold.plans.common import all_reference_sql
from tests.compare import assert_same_rows, duckdb_frame

JOBS = {
    "best_ks_split": binning_jobs.delinquency_best_split,
    "best_ks_bins": binning_jobs.delinquency_best_bins,
    "null_preserving_sum": panel_jobs.null_preserving_sum,
    "rollup_additive": panel_jobs.rollup_additive,
    "class_counts": application_jobs.class_counts,
    "encode_overdue_status": panel_jobs.encode_overdue_status,
    "days_since_date": delinquency_jobs.days_since_date,
    "horizon_deltas": application_jobs.horizon_deltas,
    "recode_values": delinquency_jobs.recode_values,
    "ratio_features": delinquency_jobs.ratio_features,
    "adjacent_ratios": application_jobs.adjacent_ratios,
    "combine_feature_blocks": application_jobs.combine_feature_blocks,
    "coverage_filter": application_jobs.coverage_filter,
    "days_since_month": panel_jobs.days_since_month,
    "feature_profile": application_jobs.feature_profile,
    "label_by_membership": delinquency_jobs.label_by_membership,
    "attach_labels": delinquency_jobs.attach_labels,
    "confusion_matrix": score_jobs.confusion_matrix,
    "value_label_crosstab": binning_jobs.delinquency_crosstab,
    "psi": score_jobs.psi,
    "roc_auc": score_jobs.roc_auc,
    "cohort_id_lists": delinquency_jobs.cohort_id_lists,
    "union_cohorts": delinquency_jobs.union_cohorts,
}

# The odd-rows copy repeats (entity, month, loaded_at) with different values, so
# which of the tied rows falls inside a window is not fixed there.
TIES_AT_WINDOW_EDGES = {"rollup_additive"}


def test_every_reference_sql_has_a_job():
    assert set(all_reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    sql = all_reference_sql().get(name)
    if sql is None:
        pytest.skip("no reference SQL")
    if which == "odd" and name in TIES_AT_WINDOW_EDGES:
        pytest.skip("window membership of tied rows is not fixed")
    root = request.getfixturevalue(which)
    assert_same_rows(JOBS[name](spark, root), duckdb_frame(root, sql))
