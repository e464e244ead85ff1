import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from turfstat.llm import suffix_dedup


@given(st.one_of(st.binary(max_size=60), st.lists(st.sampled_from(b"ab"), max_size=200).map(bytes)))
@settings(max_examples=300, deadline=None)
def test_suffix_array(data):
    got = suffix_dedup.suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert got == sorted(range(len(data)), key=lambda i: data[i:])


def brute_force(rows, length=200):
    data = {i: (t or "").encode() for i, t in rows}
    counts = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if counts[d[k:k + length]] > 1:
                gone[k:k + length] = True
        out[i] = (bytes(b for b, g in zip(d, gone, strict=False) if not g), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(4)

    def prose(n):
        return "".join(rng.choices("abcdé fgh", k=n))

    rows = [(0, None), (1, ""), (2, "x" * 1_000), (3, "ab" * 300), (4, prose(199)), (5, prose(20_000))]
    for i in range(6, 70):
        parts = [prose(rng.randint(0, 500))]
        for _ in range(rng.randint(0, 3)):
            other = rng.choice(rows[2:])[1]
            a = rng.randrange(len(other))
            parts += [other[a:a + rng.choice([150, 199, 200, 201, 260, 700])], prose(rng.choice([0, 1, 90]))]
        rows.append((i, "".join(parts)))
    rows.append((70, rows[9][1]))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, start string")
    got = suffix_dedup.without_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got} == brute_force(rows)
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0


def test_short_texts_that_repeat_themselves(spark):
    rng = random.Random(6)
    rows = [(0, "a" * 250), (1, "b" * 201), (2, "c" * 200)]
    for n in (201, 230, 299, 336):
        for period in (1, 2, 7, 40, 100, 136):
            phrase = "".join(rng.choices("defghijk", k=period))
            rows.append((len(rows), (phrase * n)[:n]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in suffix_dedup.without_repeats(docs).collect()}
    assert got == brute_force(rows)
    assert got[0] == (b"", 1)


def test_phrase_common_to_many_texts(spark, monkeypatch):
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    phrase, longer = prose(190), prose(230)
    rows = [(i, prose(300) + (phrase if i % 2 else longer) + prose(300)) for i in range(60)]
    rows += [(60, rows[5][1][200:600]), (61, rows[7][1]), (62, "z" * 5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sizes = []
    counted = suffix_dedup.counted_strings
    monkeypatch.setattr(suffix_dedup, "counted_strings", lambda texts, wanted: sizes.append(wanted.count()) or counted(texts, wanted))
    got = suffix_dedup.without_repeats(docs, shard=2_000).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got} == brute_force(rows)
    assert sizes and sizes[0] > 50
