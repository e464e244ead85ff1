import random

import numpy as np
import pytest

from turfstat.llm import toxicity


def corpus(n, seed):
    """Invented sentences; every fifth document holds one with a made-up swear word in some inflection."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abdefgilmnorst", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choices(vocabulary, k=8)) for _ in range(rng.randint(1, 12))]
        if i % 5 == 0:
            k = rng.randrange(len(sentences))
            sentences[k] += " grumbl" + rng.choice(["e", "ing", "ed", "ers", "y"])
        rows.append((i, ". ".join(sentences), int(i % 5 == 0)))
    return rows


def test_held_out_documents_and_their_sentences(spark):
    rows = corpus(800, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 500], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()}
    unseen = [r for r in rows if r[0] >= 500]
    assert np.mean([(found[i].score >= toxicity.THRESHOLD) == bool(y) for i, _, y in unseen]) > 0.97
    for i, text, y in unseen:
        if y and found[i].score > 0.9:
            assert "grumbl" in text[found[i].worst_start:found[i].worst_end]
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert 0.75 < kept.count() / len(rows) < 0.85


@pytest.mark.parametrize("labelled", [[], [(1, 1)], [(1, 0), (2, None), (None, 1)]])
def test_odd_rows_and_too_few_labels(spark, labelled):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "same. same"), (3, "same. same"), (4, "w" * 30_000 + ". !"), (None, "?")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame(labelled, "doc_id long, toxic int")
    found = toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()
    assert len(found) == 6
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in found if r.doc_id in (1, 2)} == {0.0}
    assert toxicity.score_documents(docs.limit(0), toxicity.train(docs, labels)).count() == 0
