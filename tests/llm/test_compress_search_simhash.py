"""Vector codes, ranked search and SimHash groups against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskfold.llm import jobs
from riskfold.llm.codebooks import compress_vectors
from riskfold.llm.hashing import xxh64
from riskfold.llm.lexical import rank_documents
from riskfold.llm.simhash import link_fingerprints, simhash_duplicates
from tests.llm.rows import SCHEMA, odd_documents


def lloyd(vectors: list[list[int]], parts: int, entries: int, rounds: int) -> tuple[list[list[int]], list[int], list[list[list[int]]]]:
    """Codes, errors and codebooks by comparing everything in every round."""
    width = len(vectors[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]
    away = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    nearest = lambda x, book: min(range(len(book)), key=lambda k: (away(x, book[k]), k))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for row in cut:
                own[nearest(row[p], book)].append(row[p])
            books[p] = [[sum(c) // len(own[k]) for c in zip(*own[k])] if own[k] else old for k, old in enumerate(book)]
    codes = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    return codes, [sum(away(row[p], books[p][k]) for p, k in enumerate(code)) for row, code in zip(cut, codes)], books


def test_vector_codes_equal_a_full_search_in_every_round(spark):
    pick = np.random.Generator(np.random.PCG64(5))
    vectors = pick.integers(-6, 7, (900, 8))
    vectors[3] = vectors[1]  # equal entries: the lower one keeps all parts
    vectors[200:400] = vectors[200]
    rows = [(n, v.tolist(), n % 3, "x", None) for n, v in enumerate(vectors)]
    codes, errors, books = lloyd([r[1] for r in rows], 4, 16, 6)
    rows += [(900, None, 1, "x", 1), (901, [1, None, 1, 1, 1, 1, 1, 1], 1, "x", 1), (902, [1, 2], 1, "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, label int, code string, entry int").repartition(5)
    coded, found = compress_vectors(table, parts=4)
    assert [book.tolist() for book in found] == books
    assert coded.columns == ["vec_id", "label", "entry", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {n: (c, e) for n, (c, e) in enumerate(zip(codes, errors))}


def test_few_or_no_vectors(spark):
    schema = "vec_id long, vector array<long>"
    assert compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    coded, books = compress_vectors(spark.createDataFrame([(None, [2] * 8), (4, [1] * 8)], schema))
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {4: ([0] * 8, 0), None: ([1] * 8, 0)}
    assert len(books) == 8 and books[0].tolist() == [[1], [2]]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    texts = [(own, terms_of(text)) for own, text in docs]
    n = sum(bool(t) for _, t in texts)
    length = sum(len(t) for _, t in texts)
    df = Counter(t for _, terms in texts for t in set(terms))
    out = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms_of(text)}
        scored = []
        for own, terms in texts:
            tf = Counter(terms)
            m = 10 + 90 * len(terms) * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in wanted if tf[t])
            if score > 0 and own is not None:
                scored.append((-score, own))
        out += [(item, rank, own, -score) for rank, (score, own) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("at_once", [1 << 16, 20])
def test_ranked_search_equals_scoring_all_pairs(spark, at_once):
    docs = [(own, text) for own, text, _ in odd_documents()] + [(None, "w1 w2 w3"), (500, "w7-w8;W7 é"), (500, "w7-w8;W7 é"), (501, "w7-w8;W7 é")]
    items = [(1, "w7 w8, W9"), (2, docs[6][1]), (3, None), (4, "..."), (5, "É é 中国"), (5, "w300"), (None, "w11 w12")]
    found = rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
                           spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), k=4, postings_at_once=at_once)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 4)


def test_ranked_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_hashes_of_many_spans_equal_the_library():
    data = np.random.Generator(np.random.PCG64(7)).integers(0, 256, 5000, np.uint8)
    starts = np.arange(400)
    ends = starts + np.arange(400) % 131
    assert xxh64(data, starts, ends).tolist() == [xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)]
    assert xxh64(data[:0], starts[:0], ends[:0]).tolist() == []


def fingerprint(text: str | None) -> int:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    runs = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int], differ: int) -> dict[int, int]:
    """The smallest id that each id reaches, by comparing all pairs."""
    group = {own: own for own in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            least = min(group[b] for b, y in prints.items() if (x ^ y).bit_count() <= differ)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    return group


def test_simhash_groups_equal_comparing_all_pairs(spark):
    rows = odd_documents()
    prints = {own: fingerprint(text) for own, text, _ in rows}
    found = {r.id: (r.fingerprint % 2**64, r.component_id) for r in simhash_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found == {own: (prints[own], first) for own, first in groups_of(prints, 4).items()}
    assert simhash_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_near_pair_is_lost_between_shards(spark, monkeypatch):
    monkeypatch.setattr("riskfold.llm.simhash.LEAF", 8)
    monkeypatch.setattr("riskfold.llm.simhash.MOST", 64)
    pick = np.random.Generator(np.random.PCG64(6))
    points = pick.integers(0, 2**64, 1500, np.uint64)
    for n in range(600):  # chains of near fingerprints, and a dense crowd around one of them
        flips = pick.choice(64, pick.integers(1, 6), replace=False)
        points[900 + n] = points[n if n < 300 else 0] ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64))
    points = np.unique(points)
    links = link_fingerprints(spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")).collect()
    near = np.bitwise_count(points[:, None] ^ points[None]) <= 4
    label, linked = np.arange(len(points)), np.arange(len(points))
    place = {int(p): n for n, p in enumerate(points.view(np.int64))}
    assert all(near[place[a], place[b]] for a, b in links)
    reached = np.eye(len(points), dtype=bool)
    for a, b in links:
        reached[place[a], place[b]] = reached[place[b], place[a]] = True
    for _ in range(60):
        label = np.where(near, label, len(points)).min(axis=1)
        linked = np.where(reached, linked, len(points)).min(axis=1)
    assert (label == linked).all()


def test_columns_of_the_jobs(spark, small):
    codes = jobs.compressed_embeddings(spark, small)
    assert codes.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"), ("codebooks_sha256", "string")]
    rows = spark.read.parquet(f"{small}/embeddings.parquet").orderBy("vec_id").collect()
    whole = [[math.floor(x * 4096) for x in r.embedding] for r in rows if r.embedding]
    wanted, errors, books = lloyd(whole, 8, 16, 6)
    assert [r.code for r in codes.orderBy("vec_id").collect()] == ["".join(f"{k:02x}" for k in c) for c in wanted]
    assert codes.first().codebooks_sha256 == hashlib.sha256(",".join(str(x) for book in books for row in book for x in row).encode()).hexdigest()
    assert codes.select("label_error").distinct().count() == len({r.label for r in rows}) and codes.groupBy().sum("error").first()[0] == sum(errors)
    assert jobs.benchmark_matches(spark, small).dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert jobs.similar_fingerprint_groups(spark, small).dtypes == [("doc_id", "bigint"), ("fingerprint", "string"), ("component_id", "bigint")]
