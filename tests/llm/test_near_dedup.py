import random

from turfstat.llm import near_dedup


def brute_force(rows):
    """Smallest id reachable over links between all pairs of full shingle sets."""
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = ["", None, " \n", "two words", "Two  WORDS", "two words more", "x " * 20_000]
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.choice([4, 5, 6, 30, 120, 400]))
        for _ in range(rng.choice([1, 1, 2, 6, 40])):
            text = list(text) if rng.random() < 0.6 else text
            for _ in range(rng.randint(0, 1 + len(text) // 60)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, hub string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == brute_force(rows)
    kept = near_dedup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(i == c for i, (_, c) in got.items())


def test_copies_that_share_a_band_with_an_unlike_document(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(5_000)]

    def bands(text):
        return set(near_dedup.signatures(near_dedup.shingle_sets([text]))[0][0].tolist())

    while True:
        text = rng.choices(vocabulary, k=300)
        copy = [*text[:280], *rng.choices(vocabulary, k=20)]
        related = [*text[120:], *rng.choices(vocabulary, k=150)]
        rows = [(1, " ".join(related)), (5, " ".join(copy)), (9, " ".join(text))]
        one, five, nine = (bands(t) for _, t in rows)
        if one & nine and not one & five:
            break
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == brute_force(rows)
    assert got[9][1] == 5


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")] * 2 + [(5, None)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == {(1, 1), (5, 5)}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
    docs = docs.union(spark.createDataFrame([(None, "no id"), (None, None)], docs.schema))
    assert sorted(r.doc_id or 0 for r in near_dedup.one_of_each(docs).collect()) == [0, 0, 1, 5]
