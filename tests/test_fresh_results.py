"""Jobs answer for the files as they are now, and leave nothing cached."""

from __future__ import annotations

from riskfold.operators import metrics, woe


def _write(spark, path, rows):
    spark.createDataFrame(rows, "label int, score double").write.mode("overwrite").parquet(path)


def test_a_changed_file_changes_the_result(spark, tmp_path):
    path = str(tmp_path / "scores")
    spark.catalog.clearCache()

    def auc():
        return metrics.auc_ks(spark.read.parquet(path)).first()["auc"]

    def bins():
        return sorted(r["good"] for r in woe.fit_bin_table(spark.read.parquet(path), ["score"]).collect())

    _write(spark, path, [(1, 0.9), (1, 0.8), (0, 0.2), (0, 0.1)])
    assert (auc(), bins()) == (1.0, [0, 0, 1, 1])
    _write(spark, path, [(0, 0.9), (0, 0.8), (0, 0.7), (1, 0.1)])
    assert (auc(), bins()) == (0.0, [0, 1, 1, 1])
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0
