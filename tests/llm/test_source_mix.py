import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from turfstat.llm import source_mix


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight, stop full sources, share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = {}, set(), share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        for s in rest:
            target[s] = left * weight[s] / sum(weight[x] for x in rest)
        over = [s for s in rest if target[s] > most * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            full.add(s)


@pytest.mark.parametrize("block", [7, 1_000])
def test_targets_are_met(spark, block):
    rng = random.Random(block)
    sources = ["a", "b", "B", None, "é", "tiny", "z"]
    rows = [(i, "w " * rng.randint(0, 40), rng.choices(sources, [40, 9, 9, 9, 9, 1, 23])[0]) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = source_mix.mix(docs, block=block).collect()
    assert len(got) == len(rows)
    by_id, sizes, taken = {r.doc_id: r for r in got}, defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        assert by_id[i].size == len(text.split())
        assert 0 <= by_id[i].copies <= 2
        sizes[source] += by_id[i].size
        taken[source] += by_id[i].size * by_id[i].copies
    want = expected_targets(sizes)
    for i, _, source in rows:
        assert by_id[i].target == pytest.approx(want[source])
    for source in want:
        assert abs(taken[source] - want[source]) <= 40
    again = source_mix.mix(docs.repartition(3), block=block).collect()
    assert sorted(again) == sorted(got)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "same words", "a"), (3, "same words", "a"), (4, " \t ", "b"), (None, "x " * 9_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert len(source_mix.mix(docs).collect()) == 6
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_repeated_rows_share_their_copies(spark):
    rows = [(i % 40, "w " * (i % 40 % 7 + 1), "ab"[i % 2], "clash") for i in range(120)] + [(None, "no id", "a", None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    want = defaultdict(int)
    for r in source_mix.mix(docs).where("copies > 0 and doc_id is not null").collect():
        want[r.doc_id] += r.copies
    got = source_mix.repeated(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r["count"] for r in got.groupBy("doc_id").count().collect()} == want
    assert source_mix.repeated(docs.limit(0)).count() == 0
