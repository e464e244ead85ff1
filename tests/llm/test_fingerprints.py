import random

from turfstat.llm import fingerprints as fp


def prose(seed, n=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))


def test_equal_texts_equal_prints_wherever_they_stand():
    a, b = prose(1), prose(2)
    alone, = fp.fingerprints([a])
    assert fp.fingerprints([b, a, "", a])[1::2] == [alone, alone]


def test_an_insertion_changes_few_chunks():
    a = prose(3)
    one, shifted, other = fp.fingerprints([a, "A few new words. " + a, prose(4)])
    assert fp.likeness(one, shifted) > 0.95
    assert fp.likeness(one, other) < 0.05
    assert fp.parsed(fp.written(one)) == one


def test_odd_rows(spark):
    rows = [(1, None, ""), (2, "", "text"), (3, "same", "same"), (3, "same", "same"), (4, "é" * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = fp.fingerprint_texts(docs, "text", ("fingerprint",)).collect()
    assert sorted((r.doc_id, r.n_chars, r.fingerprint_likeness) for r in found) == [
        (1, 0, 1.0), (2, 0, 0.0), (3, 4, 1.0), (3, 4, 1.0), (4, 50_000, 0.0)]
    assert fp.fingerprint_texts(docs.limit(0)).count() == 0
