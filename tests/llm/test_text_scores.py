"""Text scores: the counts and the base score against their formula, and tables with nothing to learn from."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskfold.llm import language_model
from riskfold.llm.language_model import score_texts
from tests.llm.rows import SCHEMA, odd_documents


def test_base_score_follows_its_formula(spark):
    rows = odd_documents()
    held = {own: zlib.crc32(str(own).encode()) % 7 == 2 for own, *_ in rows}
    tokens = {own: [*(w.lower() for w in (text or "").encode().split()), None] for own, text, _ in rows}
    counts = Counter(t for own in tokens if not held[own] for t in tokens[own])
    total, distinct = sum(counts.values()), len(counts)
    found = score_texts(spark.createDataFrame(rows, SCHEMA), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).collect()
    assert len(found) == len(rows)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score <= 0


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark.createDataFrame([], schema), F.lit(False)).count() == 0
    only = score_texts(spark.createDataFrame([(1, "a b")], schema), F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in only] == [(3, 0, 0, 0.0)]


@pytest.mark.parametrize("frequent", [1 / (1 << 17), 0.1, 0.9])
def test_a_pair_seen_once_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    training = ["m a b m", "m c d m", "m m e"]
    score = lambda held: {r.doc_id: r.score for r in score_texts(
        spark.createDataFrame(list(enumerate(training + held)), "doc_id long, text string").coalesce(1), F.col("doc_id") >= len(training)).collect()}
    seen = score(["m a b m", "m c d m", "m a d m", "m c b m"])
    assert seen[3] + seen[4] > seen[5] + seen[6] + 0.1  # the same words, but not behind the same ones
    assert (seen[0], seen[1]) == pytest.approx((seen[3], seen[4]))
    # whether or not another text repeats its pairs, a training text has the same score
    assert [score([])[k] for k in range(3)] == pytest.approx([seen[k] for k in range(3)])
