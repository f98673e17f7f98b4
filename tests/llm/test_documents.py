"""Jobs on documents against brute force over small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfold.llm.bpe import encode_and_decode, load_transducer
from riskfold.llm.components import connected_components
from riskfold.llm.fingerprints import compare_with_edits, with_anchors, with_likeness
from riskfold.llm.language_model import score_texts
from riskfold.llm.packing import pack, plan_sequences, token_pieces
from riskfold.llm.passages import remove_repeated_passages
from riskfold.llm.similarity import near_duplicates
from tests.llm.rows import SCHEMA, odd_documents

ROWS = odd_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(text):
    return (text or "").encode().split()


def test_repeated_passages(docs):
    seen, expected = {}, {}
    for own, text, _ in ROWS:
        w = words(text)
        gone = set()
        for k in range(len(w) - 12):
            if seen.setdefault(tuple(w[k:k + 13]), own) < own:
                gone.update(range(k, k + 13))
        expected[own] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert found == expected


def test_near_duplicates(docs):
    sets = {}
    for own, text, _ in ROWS:
        w = [x.lower() for x in words(text)]
        sets[own] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {own: own for own in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {own: (len(s), group[own]) for own, s in sets.items()}


def test_tokens_equal_the_tokenizers_library(docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for r in encode_and_decode(docs, tokenizer_path).collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_streamed_pieces_equal_whole_ones(tokenizer_path):
    coder, tokenizer = load_transducer(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    for text in ("a" * 3000, "thein" * 700, "=-" * 900, "ab<|endoftext|>cd"):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_complete(docs, tokenizer_path):
    packed = pack(token_pieces(docs, tokenizer_path, size=64), size=64).collect()
    sequences = {}
    for r in packed:
        assert len(r.token_ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert {r.doc.doc_id for r in packed} == {own for own, *_ in ROWS}


def test_plan_is_close_to_the_least_number_of_sequences():
    counts = np.bincount(np.random.Generator(np.random.PCG64(1)).integers(1, 1000, 5000), minlength=1025)
    assert plan_sequences(counts).sequences <= 1.01 * (counts @ np.arange(1025)) / 1024 + 1


def test_fingerprints(docs):
    found = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert len(found) == len(ROWS)
    assert found[42].fingerprint == found[49].fingerprint and found[42].near_next == 1.0
    assert found[70].near_edited > 0.4 > found[70].near_next


def test_likeness_sees_small_edits_and_moved_passages(spark):
    words = [f"w{n}" for n in range(4_000)]
    edited = [*words[:2_000], *(f"new{n}" for n in range(50)), *words[2_050:]]
    longer = ["more", *words[:2_000], "words", *words[2_000:]]
    moved = [*words[1_000:], *words[:1_000]]
    texts = [(k, " ".join(words), " ".join(other)) for k, other in enumerate((words, edited, longer, moved))]
    rows = with_anchors(with_anchors(spark.createDataFrame(texts, "k int, a string, b string"), "a", "x"), "b", "y")
    same, edit, insert, move = (r.near for r in with_likeness(rows, "x", "y", "near").orderBy("k").collect())
    assert same == 1 and 0.97 < edit < 1 and 0.99 < insert < 1 and 0.7 < move < 0.8


def test_scores_count_every_token(docs):
    found = {r.doc_id: r for r in score_texts(docs, docs.doc_id % 4 == 0).collect()}
    trained = [w.lower() for own, t, _ in ROWS if own % 4 for w in [*words(t), b"\n"]]
    for own, text, _ in ROWS:
        own_words = [w.lower() for w in [*words(text), b"\n"]]
        assert (found[own].n_tokens, found[own].n_known, found[own].train_tokens) == (len(own_words), sum(w in set(trained) for w in own_words), len(trained))
        assert found[own].score < 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(i, 250) for i in range(200, 300)]
    ring = [(300 + i, 300 + (i + 7) % 10) for i in range(10)]
    found = connected_components(spark.createDataFrame(chain + star + ring + [(5, 5), (101, 100)], "a long, b long"))
    expected = {i: 100 for i in range(100, 141)} | {i: 200 for i in range(200, 300)} | {i: 300 for i in range(300, 310)}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_text_scores_use_the_word_before(spark):
    # both held-out texts hold the same words; only one has them in an order that training texts show
    texts = [(i, "red apple blue ocean" if i % 2 else "blue ocean red apple") for i in range(60)]
    texts += [(100, "red apple blue ocean"), (101, "apple red ocean blue")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scores = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert abs(scores[100]["base_score"] - scores[101]["base_score"]) < 1e-9
    assert scores[100]["score"] > scores[101]["score"] + 2
    assert scores[100]["score"] > scores[100]["base_score"]


def test_text_scores_use_rare_pairs_of_a_long_corpus(spark):
    filler = "x " * 1_100_000
    texts = [(i, filler) for i in range(4)] + [(10 + i, "red apple blue ocean") for i in range(4)]
    texts += [(100, "red apple blue ocean"), (101, "apple red ocean blue")]
    scores = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert scores[100] > scores[101] + 2
