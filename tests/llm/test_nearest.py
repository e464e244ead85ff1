import numpy as np

from turfstat.llm import nearest


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(12, 24))[rng.integers(0, 12, 6_000)] + 0.6 * rng.normal(size=(6_000, 24))).astype("float32")
    x[100:700] = x[100]  # one very common vector
    vectors = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)], "vec_id long, embedding array<float>, list string")
    got = nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 6_000, 100):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        d[q] = np.inf
        hits += len(set(found[q]) & set(np.lexsort((np.arange(len(d)), d))[:10].tolist()))
        assert len(found[q]) == 10
    assert hits / 600 >= 0.9
    assert found[100] == list(range(101, 111))


def test_tight_clusters(spark):
    rng = np.random.default_rng(3)
    x = (10 * rng.normal(size=(50, 16))[rng.integers(0, 50, 20_000)] + 0.05 * rng.normal(size=(20_000, 16))).astype("float32")
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), sample=4_000).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 20_000, 100):
        d = ((x.astype(float) - x[q].astype(float)) ** 2).sum(1)
        d[q] = np.inf
        hits += len(found[q] & set(np.argsort(d)[:10].tolist()))
        assert len(found[q]) == 10
    assert hits / 2_000 >= 0.9


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, [2.0, 0.0]), (7, [2.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest_vectors(vectors, vectors.where("vec_id in (0, 2, 3)")).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(got)] == [(0, 1, 1, 0.0), (0, 2, 7, 1.0)]
    assert nearest.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_queries_and_vectors_of_a_long_list_meet_in_blocks(spark):
    rows = spark.range(300).selectExpr("int(id % 10 = 0) as list", "id as vec_id", "array(double(id)) as embedding")
    asked, lists = nearest.in_blocks(rows.where("vec_id % 2 = 1"), rows, 30)
    keys = ["list", "part", "block"]
    for table in (asked, lists):
        assert max(r["count"] for r in table.groupBy(keys).count().collect()) <= 60
    met = asked.withColumnRenamed("vec_id", "query_id").join(lists, keys).select("query_id", "vec_id")
    assert met.count() == met.distinct().count() == 150 * 270
