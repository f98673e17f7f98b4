"""Archives, main text, toxicity, top-k search and empty tables on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from riskfold.llm.blocks import text_blocks
from riskfold.llm.extraction import extract_text, train_labeller
from riskfold.llm.mtree import exact_top_k
from riskfold.llm.passages import remove_repeated_passages
from riskfold.llm.similarity import near_duplicates
from riskfold.llm.toxicity import fit_toxicity, score_toxicity
from riskfold.llm.warc import read_archives, write_archives


def test_archives_round_trip(spark):
    rows = [(3, "http://a/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "http://c", ""), (None, "http://d", "<p>é</p>"), (6, "http://e", "z" * 70_000)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), frame_bytes=100)
    found = {r.id: r for r in read_archives(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), None: ("response", None), 6: ("response", None)}
    assert found[3].payload_bytes == len("<p>é</p>".encode()) and found[6].payload == b"z" * 70_000
    assert found[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_main_text_of_a_page(spark):
    page = """<title>t</title><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First <b>line</b>
    goes on.<p>Second line of the story.</article><div class="comments"><p>So true, I think</p></div><footer>2020</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_text(pages, train_labeller()).collect()}
    assert found == {1: "A & B\n\nFirst line goes on.\n\nSecond line of the story.", 2: "", 3: ""}


@pytest.mark.parametrize("page", ["<html><head><title>t</title><meta charset=utf-8><body><p>Story</p></body></html>", "<head><link href=x><p>Story</p>",
                                  "<head><title>t</title><b>Story</b>", "<head>\n<title>t</title>\nStory", "<head><title>t</title></head><body>Story"])
def test_text_behind_an_open_head(page):
    assert [b.text for b in text_blocks(page)] == ["Story"]


def test_wording_tells_notices_in_plain_containers(spark):
    # made-up page: all blocks have the same tags
    story = ["The river rose over the old stone bridge in the night and the farmers moved their cattle to the hills.",
             "By morning the water had reached the market square, where the baker was still handing out bread."]
    others = ["We use cookies to improve your experience on this website. Accept all cookies or manage your settings.",
              "Advertisement: special offer, buy now and save with free shipping today."]
    page = "<body>" + "".join(f"<div><p>{t}</p></div>" for t in [others[0], *story, others[1]])
    found = extract_text(spark.createDataFrame([(1, page)], "page_id long, html string")).first().text
    assert found == "\n\n".join(story)


def test_toxicity_learns_a_word(spark):
    pick = np.random.Generator(np.random.PCG64(2))
    rows = [(n, " ".join([*(f"w{k}" for k in pick.integers(0, 50, 20)), *["vile"] * (n % 3 == 0)]), int(n % 3 == 0)) for n in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 200"))
    scored = score_toxicity(docs, model).where("doc_id >= 200").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)


def test_top_k_equals_brute_force(spark):
    vectors = np.random.Generator(np.random.PCG64(3)).integers(-9, 9, (700, 6))
    vectors[100:300] = vectors[100]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900, None), (901, [1, None, 2, 3, 4, 5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = sorted(map(tuple, exact_top_k(table, table.where("vec_id % 100 = 0"), tree_rows=300).collect()))
    expected = []
    for q in range(0, 700, 100):
        scores = vectors @ vectors[q]
        best = [n for n in np.lexsort((np.arange(700), -scores)) if n != q][:5]
        expected += [(q, rank + 1, int(n), int(scores[n])) for rank, n in enumerate(best)]
    assert found == expected


def test_top_k_when_the_query_id_has_several_vectors(spark):
    rows = [(0, [100 + n, 0]) for n in range(9)] + [(n, [n, 0]) for n in range(1, 5)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = exact_top_k(table, spark.createDataFrame([(0, [1, 0])], "vec_id long, vector array<long>"), k=2).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 4, 4), (0, 2, 3, 3)]


@pytest.mark.parametrize("operator", [remove_repeated_passages, near_duplicates])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
