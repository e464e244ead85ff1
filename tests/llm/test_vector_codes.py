import hashlib

import numpy as np
import pytest

from turfstat.llm import vector_codes


def brute_force(rows, parts=4, entries=256, rounds=4):
    """``vec_id -> code, error, label_error`` and the codebooks, one part at a time in Python's whole numbers."""
    kept = sorted((i, [int(np.floor(1024 * float(x))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    books, codes = [], {i: "" for i, *_ in kept}
    errors = dict.fromkeys(codes, 0)
    for p in range(parts):
        own = [v[p * width:(p + 1) * width] for _, v, _ in kept]
        book = own[:entries]

        def nearest(v, book):
            return min((sum((a - b) ** 2 for a, b in zip(v, e, strict=True)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            found = [nearest(v, book)[1] for v in own]
            for k in set(found):
                mine = [v for v, f in zip(own, found, strict=True) if f == k]
                book = [*book[:k], [sum(c) // len(mine) for c in zip(*mine, strict=True)], *book[k + 1:]]
        books.append(book)
        for (i, *_), v in zip(kept, own, strict=True):
            error, k = nearest(v, book)
            codes[i] += f"{k:02x}"
            errors[i] += error
    by_label = {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + errors[i]
    return {i: (codes[i], errors[i], by_label[label]) for i, _, label in kept}, books


SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-3, 4, (700, 16)) / 512  # many ties
    x[:200] += rng.normal(size=(200, 16)) / 10
    rows = [(int(i), v.astype("float32").tolist(), None if i % 9 == 0 else int(i % 5), "x") for i, v in zip(rng.permutation(2_000), x, strict=False)]
    odd = [(5_000, None, 1, "x"), (5_001, [None] * 16, 1, "x"), (-5, [float("nan")] * 16, 1, "x"), (-6, [float("inf")] * 16, 1, "x"), (-7, [0.0] * 16, 1, "x")]
    rows += odd
    want, books = brute_force([r[:3] for r in rows], entries=40)
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=40).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in got} == {digest}
    originals = {i: np.floor(np.array(v) * 1024) for i, v, *_ in rows if i in want}
    decoded = vector_codes.decode([r.code for r in got], np.array(books)) * 1024
    assert all(((originals[r.vec_id] - d) ** 2).sum() == r.error for r, d in zip(got, decoded, strict=True))


@pytest.mark.parametrize("spread", [2, 500, vector_codes.LARGEST])
def test_tree_finds_the_nearest_entry_and_the_first_of_equals(spread):
    rng = np.random.default_rng(4)
    entries = rng.integers(-spread, spread + 1, (256, 4))
    entries[50:120] = entries[rng.integers(0, 50, 70)]
    vectors = np.concatenate([rng.integers(-spread, spread + 1, (3_000, 4)), entries])
    found, far = vector_codes.nearest_entries(vectors, entries)
    exact = ((vectors[:, None] - entries) ** 2).sum(2)
    assert (found == exact.argmin(1)).all() and (far == exact.min(1)).all()


def test_odd_tables(spark):
    rows = [(1, [1e30, 0.0, 0.0, -1e30], 1, "x"), (1, [1e30, 0.0, 0.0, -1e30], 1, "x"), (2, [1.0], 1, "x"), (3, [], 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = vector_codes.compress(docs).collect()
    assert [(r.vec_id, r.code, r.error) for r in got] == [(1, "00000000", 0)] * 2
    assert vector_codes.compress(docs.limit(0)).count() == 0
    assert vector_codes.compress(docs.where("vec_id = 3")).count() == 0
