"""Text readers, atomic stores and the keyed upsert on small files this test writes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType

from riskfold.plans.delinquency_jobs import clean_id_lists
from riskfold.session import fresh_dir
from riskfold.sources.store import read_stored, stored_or_compute, write_atomic
from riskfold.sources.text import positional_schema, read_delimited, read_with_sidecar
from riskfold.streaming import merge
from riskfold.streaming.merge import read_table, upsert_partitions


def write_lines(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)


def test_positional_read_names_by_position_and_quarantines(spark):
    base = fresh_dir(spark, "positional")
    write_lines(spark, base, ["00000000001\t201901\t1.5\t\t1", "00000000002\t\t\t2.25\t0", "bad\tline"])
    schema = positional_schema([("entity", StringType()), ("month", IntegerType())], [DoubleType(), DoubleType()],
                               [("label", IntegerType())])
    rows, bad = read_delimited(spark, base, schema)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("00000000001", 201901, 1.5, None, 1), ("00000000002", None, None, 2.25, 0)]
    assert [r["line"] for r in bad.collect()] == ["bad\tline"]


def test_sidecar_names_are_trimmed_and_width_is_checked(spark):
    base = fresh_dir(spark, "sidecar")
    write_lines(spark, f"{base}/data", ["a,1", "b,"])
    write_lines(spark, f"{base}/names", [" id ,  n "])
    df = read_with_sidecar(spark, f"{base}/data", f"{base}/names", types={"n": IntegerType()})
    assert df.columns == ["id", "n"]
    assert sorted(tuple(r) for r in df.collect()) == [("a", 1), ("b", None)]
    write_lines(spark, f"{base}/names3", ["id,n,extra"])
    with pytest.raises(ValueError):
        read_with_sidecar(spark, f"{base}/data", f"{base}/names3")


def test_id_lists_are_cleaned(spark):
    # Made-up list lines with a byte-order mark, stray white space and blanks.
    lines = [("﻿00000000001 ", "approved", 1), ("\t00000000002\r", "approved", 2), ("   ", "approved", 3),
             ("", "rejected", 1), ("0000 0000003", "rejected", 2), ("00000000002", "rejected", 3)]
    df = spark.createDataFrame(lines, "raw_id string, cohort string, line_no bigint")
    got = sorted(tuple(r) for r in clean_id_lists(df).collect())
    assert got == [("approved", 1, "00000000001"), ("approved", 2, "00000000002"),
                   ("rejected", 2, "0000 0000003"), ("rejected", 3, "00000000002")]


def test_atomic_write_refuses_to_overwrite(spark):
    path = fresh_dir(spark, "atomic")
    df = spark.range(5)
    write_atomic(df, path)
    assert read_stored(spark, path).count() == 5
    with pytest.raises(FileExistsError):
        write_atomic(df, path)


def test_stored_stage_is_reused_for_same_inputs_and_parameters(spark):
    root = fresh_dir(spark, "store")
    calls = []

    def compute():
        calls.append(1)
        return spark.range(3)

    _, reused = stored_or_compute(spark, root, "stage", [], {"p": 1}, compute)
    _, reused2 = stored_or_compute(spark, root, "stage", [], {"p": 1}, compute)
    _, reused3 = stored_or_compute(spark, root, "stage", [], {"p": 2}, compute)
    assert (reused, reused2, reused3) == (False, True, False)
    assert len(calls) == 2


def test_upsert_keeps_latest_delivery_and_is_idempotent(spark):
    base = fresh_dir(spark, "upsert")
    t1, t2 = datetime(2019, 1, 5), datetime(2019, 3, 1)
    schema = "entity string, loaded_at timestamp, v double, month int"
    first = spark.createDataFrame([("a", t1, 1.0, 201812), ("b", t1, 2.0, 201812)], schema)
    late = spark.createDataFrame([("a", t2, 10.0, 201812), ("c", t2, 3.0, 201901)], schema)
    upsert_partitions(first, f"{base}/t", ["entity", "month"], "loaded_at", "month")
    upsert_partitions(late, f"{base}/t", ["entity", "month"], "loaded_at", "month")
    upsert_partitions(late, f"{base}/t", ["entity", "month"], "loaded_at", "month")
    got = sorted((r["entity"], r["month"], r["v"]) for r in read_table(spark, f"{base}/t", schema, ["entity", "month", "v"]).collect())
    assert got == [("a", 201812, 10.0), ("b", 201812, 2.0), ("c", 201901, 3.0)]


def test_upsert_that_stops_before_its_end_changes_nothing_and_can_be_repeated(spark, monkeypatch):
    base, schema = fresh_dir(spark, "stopped"), "entity string, n int, v double, month int"
    rows = lambda: sorted((r["entity"], r["month"], r["v"]) for r in read_table(spark, base, schema, ["entity", "month", "v"]).collect())
    assert rows() == []
    upsert_partitions(spark.createDataFrame([("a", 1, 1.0, 201812), ("b", 1, 2.0, 201812), ("d", 1, 4.0, None)], schema), base, ["entity", "month"], "n", "month")
    before, late = rows(), spark.createDataFrame([("a", 2, 10.0, 201812), ("c", 2, 3.0, 201901)], schema)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(merge, "write_version", stop)
        with pytest.raises(RuntimeError):
            upsert_partitions(late, base, ["entity", "month"], "n", "month")
    assert rows() == before
    upsert_partitions(late, base, ["entity", "month"], "n", "month")
    assert rows() == [("a", 201812, 10.0), ("b", 201812, 2.0), ("c", 201901, 3.0), ("d", None, 4.0)]


def test_malformed_panel_lines_are_quarantined(spark, tmp_path):
    from riskfold.plans import ingest_jobs

    width = len(ingest_jobs.panel_export_schema().fields)
    # made-up lines: one whole row and one that is cut short
    (tmp_path / "export.tsv").write_text("\t".join(["00000000012", "201801"] + [""] * (width - 2)) + "\n00000000013\t201801\t1.5\n")
    rows = ingest_jobs.read_positional_panel(spark, str(tmp_path / "export.tsv"), str(tmp_path / "quarantine")).collect()
    assert [(r["entity"], r["month"]) for r in rows] == [("00000000012", 201801)]
    assert [r["line"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == ["00000000013\t201801\t1.5"]
