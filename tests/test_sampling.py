"""Seeded sampling and splitting: exact sizes, repeatable, independent of partitioning."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from riskfold.operators import sampling


def keyed(spark, n_good=40, n_bad=12):
    rows = [(f"{i:011d}", 0) for i in range(n_good)] + [(f"{i:011d}", 1) for i in range(n_good, n_good + n_bad)]
    rows.append(("99999999999", None))
    return spark.createDataFrame(rows, "entity string, label int")


def md5_rank(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_sample_per_class_takes_smallest_hashes(spark):
    df = keyed(spark)
    got = sampling.sample_per_class(df, 5, seed=0).collect()
    for label in (0, 1):
        keys = [r["entity"] for r in df.where(F.col("label") == label).collect()]
        want = sorted(keys, key=lambda k: (md5_rank(0, k), k))[:5]
        assert sorted(r["entity"] for r in got if r["label"] == label) == sorted(want)


def test_sample_per_class_is_independent_of_partitioning(spark):
    a = {r["entity"] for r in sampling.sample_per_class(keyed(spark), 5, seed=3).collect()}
    b = {r["entity"] for r in sampling.sample_per_class(keyed(spark).repartition(7), 5, seed=3).collect()}
    assert a == b


def test_sample_per_class_fails_when_a_class_is_short(spark):
    with pytest.raises(Exception):
        sampling.sample_per_class(keyed(spark), 13, seed=0).collect()


def test_balance_classes_keeps_every_bad(spark):
    out = sampling.balance_classes(keyed(spark), seed=0).collect()
    assert sum(1 for r in out if r["label"] == 1) == 12
    assert sum(1 for r in out if r["label"] == 0) == 12


def test_train_test_split_has_exact_test_size(spark):
    df = keyed(spark)
    out = sampling.train_test_split(df).collect()
    n = df.count()
    assert len(out) == n
    assert sum(1 for r in out if r["split"] == "test") == sampling.test_size(n)


def test_cap_per_class_orders_by_key(spark):
    out = sampling.cap_per_class(keyed(spark), 3, 2).collect()
    goods = sorted(r["entity"] for r in out if r["label"] == 0)
    assert goods == [f"{i:011d}" for i in (2, 3, 4)]
