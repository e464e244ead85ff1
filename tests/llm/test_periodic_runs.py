import hashlib
import random
from fractions import Fraction

from turfstat.llm import periodic_runs


def brute_force(text, least_words=6, least_exponent=4):
    """All runs by trying every period, and the words outside their repetitions."""
    words = [w for w in (text or "").encode().split()]
    found, gone = [], set()
    for q in range(1, len(words) // least_exponent + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            stretch = words[start:start + length]
            smallest = next(p for p in range(1, q + 1) if stretch[p:] == stretch[:-p])
            if smallest == q and length >= max(least_words, least_exponent * q):
                found.append((start, length, q))
                gone.update(range(start + q, start + length))
    return sorted(found, key=lambda r: (r[0], r[2])), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def some_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "b\x0ba a a", "a b " * 4, "a b " * 3 + "a", "x " + "a b c " * 9 + "a b", "a " * 5_000]
    for _ in range(300):
        text = []
        while len(text) < rng.randint(1, 60):
            piece = rng.choices("abc" if rng.random() < 0.6 else "abcdefghijkl", k=rng.randint(1, 7))
            text += (piece * rng.randint(1, 9))[: rng.randint(1, 50)]
        texts.append(rng.choice([" ", "\n", "  "]).join(text))
    return texts


def test_equals_brute_force(spark):
    texts = some_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for limits in ((6, 4), (4, 2), (9, 3)):
        got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs, *limits).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(texts):
            runs, collapsed = brute_force(text, *limits)
            assert ([tuple(r) for r in got[i].runs], got[i].collapsed) == (runs, collapsed)


def test_texts_in_one_block_share_nothing():
    texts = ["a b c d e f g", "a b c d e f g a b c d e f g", "g"]
    runs = periodic_runs._search(texts, 6, 2)[1].to_pylist()
    assert runs == [[], [{"start": 0, "length": 14, "period": 7}], []]


def test_digests(spark):
    texts = [None, "no run here", "z " + "a b " * 5 + "c " * 10]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[2]), (2, texts[2])]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    got = periodic_runs.run_digests(found).collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == [0, 1, 2, 2]
    for r in got:
        runs, collapsed = brute_force(texts[2 if r.doc_id is None else r.doc_id])
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None, None, None))
        milli = best[0] if best[0] is None else 1000 * best[1] // best[2]
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(r)[1:] == (len(runs), *best, milli, *(hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).count() == 0
