import tempfile
import zlib
from collections import Counter, defaultdict

from turfstat.llm import sharding


def rows_of(n):
    names = ["big"] * 6 + ["small", None]
    return [(i, None if i % 90 == 0 else f"é {i % 7} " * (i % 5), names[i % 8] if i % 97 else f"one {i}", "x") for i in range(n)]


SCHEMA = "doc_id long, text string, source string, shard string"


def test_every_shard_matches_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET", 100)
    rows = rows_of(3_001)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.in_shards(docs, 10).collect()
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [300] * 9 + [301]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    in_all, in_shard = Counter(r.source for r in got), Counter((r.source, r.shard) for r in got)
    for source in ("big", "small", None):
        assert all(abs(in_shard[source, k] - in_all[source] / 10) <= 3 for k in range(10))
    again = sharding.in_shards(docs.repartition(7), 10).collect()
    assert set(again) == set(got)
    assert set(sharding.in_shards(docs, 10, seed=1).collect()) != set(got)


def test_odd_rows(spark):
    rows = [(None, None, None, "x")] * 3 + [(1, "a", "s", "x")] * 40 + [(1, "b", "s", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.in_shards(docs, 4).collect()
    assert Counter(r.shard for r in got) == {0: 11, 1: 11, 2: 11, 3: 11}
    assert len({(r.shard, r.slot) for r in got}) == 44
    few = sharding.in_shards(docs.limit(2), 4).collect()
    assert [r.slot for r in few] == [0, 0]
    assert sharding.in_shards(docs.limit(0)).count() == 0


def test_written_shards(spark):
    docs = spark.createDataFrame(rows_of(200), SCHEMA).drop("shard")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    sharding.write_shards(docs, path, 4)
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {r.shard: r["count"] for r in back.groupBy("shard").count().collect()} == {k: 50 for k in range(4)}


def test_query(spark, sf0001):
    got = sharding.sharded_documents(spark, sf0001)
    assert got.columns[:7] == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    counts = [r["count"] for r in got.groupBy("shard").count().collect()]
    assert len(counts) == 24 and max(counts) - min(counts) <= 1
    assert sum(counts) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
