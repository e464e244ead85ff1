import random

from turfstat.llm import line_dedup


def brute_force(rows, least):
    """Delete every run of enough words that starts at an earlier place as well."""
    docs = {i: [(n, line) for n, line in enumerate(t.split("\n")) if line.split()] for i, t in rows if t is not None}
    seen, gone = {}, set()
    for i in sorted(docs):
        lines = docs[i]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(line for _, line in lines[a:b + 1])
                if sum(len(x.split()) for x in run) >= least:
                    if run in seen:
                        gone.update((i, n) for n, _ in lines[a:b + 1])
                    seen.setdefault(run, (i, a))
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone) for i, t in rows}


def test_equals_brute_force(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdef", k=rng.choice([1, 2, 4, 9]))) for _ in range(60)] + ["", " "]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "a\n" * 40)]
    for i in range(4, 60):
        text = rng.choices(lines, k=rng.randint(1, 12))
        if i > 20 and rng.random() < 0.7:
            text += rng.choice(rows[4:])[1].split("\n")
        rows.append((i, "\n".join(text)))
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n_chars long, at string")
    got = line_dedup.without_repeated_runs(docs, 12)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(rows, 12)


def test_odd_rows(spark):
    long = "\n".join(f"line {i} " + "word " * 60 for i in range(3_000))
    rows = [(1, long), (2, long + "\nown"), (None, long), (3, "short"), (4, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_runs(docs).collect()}
    assert got == {1: long, 2: "own", None: long, 3: "short", 4: "short"}
    assert line_dedup.without_repeated_runs(docs.limit(0)).count() == 0
