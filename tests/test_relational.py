"""First-row-per-key inside arrays and connected components, against brute force."""

import random


from turfstat.operators.graph import connected_components
from turfstat.operators.relational import keep_first_in_array, occurrence_number, running_number


def test_keep_first_in_array_matches_brute_force(spark):
    rng = random.Random(3)
    arrays = [[rng.choice([None, 1, 2, 3, 4]) for _ in range(rng.randint(0, 12))] for _ in range(40)]
    df = spark.createDataFrame([(i, [{"k": k, "i": j} for j, k in enumerate(a)]) for i, a in enumerate(arrays)],
                               "id int, a array<struct<k:int, i:int>>")
    got = {r.id: [(e.k, e.i) for e in r.a] for r in keep_first_in_array(df, "a", lambda e: e["k"]).collect()}
    for i, a in enumerate(arrays):
        seen, want = set(), []
        for j, k in enumerate(a):
            if k not in seen:
                seen.add(k)
                want.append((k, j))
        assert got[i] == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i}" for i in range(30)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(25)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    want = {}
    for n in nodes:
        want.setdefault(find(n), []).append(n)
    want_comp = {n: min(group) for group in want.values() for n in group}
    ndf = spark.createDataFrame([(n, int(n[1:])) for n in nodes], "node string, weight bigint")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.min_weight) for r in connected_components(spark, ndf, edf).collect()}
    for n in nodes:
        assert got[n][0] == want_comp[n]
        assert got[n][1] == min(int(m[1:]) for m in want[find(n)])


def test_a_long_chain_is_one_component(spark):
    names = [f"n{i:03d}" for i in range(150)]
    nodes = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "node string, weight long")
    edges = spark.createDataFrame(list(zip(names[1:], names, strict=False)), "src string, dst string")
    got = connected_components(spark, nodes, edges).collect()
    assert {(r.component, r.min_weight) for r in got} == {("n000", 0)}
    assert len(got) == len(names)


def test_running_numbers_over_a_group_in_many_ranges(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a"] * 8 + ["b", None]), None if i % 5 else i % 3, i) for i in rng.sample(range(5_000), 3_000)]
    df = spark.createDataFrame(rows, "k string, m int, t int")
    got = running_number(df.repartition(6), ["k", "m"], ["t"], "n")
    assert got.columns == ["k", "m", "t", "n"]
    assert sorted(map(str, got.collect())) == sorted(map(str, occurrence_number(df, ["k", "m"], ["t"], "n").collect()))
