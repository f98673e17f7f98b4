"""Groups of near duplicates larger than a block, and chains between groups, equal a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from riskfold.llm.similarity import near_duplicates
from riskfold.session import list_files, work_dir


def test_large_groups_and_chains_equal_all_pairs(spark):
    pick, rows = random.Random(5), []
    for group, size in enumerate((150, 90, 20, 3, 1, 1)):
        text = [f"w{group}x{k}" for k in range(60)]
        for k in range(size):
            if k % 10 == 9:  # the group drifts, so its ends are linked only through others
                text = text[:]
                text[pick.randrange(60)] = f"new{pick.random()}"
            copy = text[:]
            copy[pick.randrange(60)] = f"own{pick.random()}"
            rows.append(" ".join(copy))
    pick.shuffle(rows)
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, rows)]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(6)
    assert {r.id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(group))


def test_no_table_of_sets_outlives_the_join(spark):
    rows = [(k, f"one two three four five six seven eight nine ten {k % 7}") for k in range(200)]
    before = set(list_files(spark, work_dir(spark)))
    near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = [name.removeprefix("file:") for name, *_ in set(list_files(spark, work_dir(spark))) - before if name.endswith(".parquet")]
    assert left and not any({"tokens", "all_tokens"} & set(pq.read_schema(name).names) for name in left)
