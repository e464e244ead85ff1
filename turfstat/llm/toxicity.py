"""Toxicity by multiple-instance learning: document labels train a sentence model.

A document is a bag of sentences.  Each sentence has a logistic score from its
words and the beginnings of its words (which catch inflected and compound
forms); a document is toxic if any sentence is, so their scores are combined
by noisy-or.  Training follows the gradient of the document's likelihood, so
labels of documents are enough to learn which sentences offend.

The model is fitted on at most ``sample`` labelled documents of each class,
chosen by a hash of their id; every document is scored on its whole text.

Rows: null text counts as empty; a text without words scores 0.  Equal texts
score the same, repeated rows are kept, repeated or contradicting labels count
as one toxic label.  Without labels of both classes every score is the share of
toxic labels.  An empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.llm import words
from turfstat.session import ship_by_value

#: Labelled documents of each class that a fit reads at most.
SAMPLE = 1_500
THRESHOLD = 0.3
STOPS = b".!?\n"
#: ASCII that is no letter or digit ends a word.
APART = bytes(b for b in range(128) if not chr(b).isalnum())
BEGINNINGS = (4, 5, 6)
BITS = 20
#: Likelihood ratio from which a feature enters the model.
EVIDENCE = 12.0


class Bags(NamedTuple):
    """Feature numbers, the first feature of each sentence, the first sentence of each document."""

    features: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray
    #: First and last byte of each sentence's words, from the start of its document.
    spans: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def bags(texts: list[str]) -> Bags:
    """Hashed features of the sentences of each text."""
    found = words.split(texts, APART)
    hashes = words.Hasher(found.data)
    length = found.ends - found.starts
    parts = [hashes(found.starts, found.ends)]
    parts += [hashes(found.starts, found.starts + np.minimum(length, n)) + np.uint64(n) for n in BEGINNINGS]
    features = (np.stack(parts, 1) >> np.uint64(64 - BITS)).astype(np.int32)
    stops = np.zeros(256, bool)
    stops[list(STOPS)] = True
    number = np.cumsum(stops[found.data])[found.starts]
    first = np.flatnonzero(np.diff(number, prepend=-1))
    documents = np.searchsorted(first, found.bounds)
    last = np.r_[first[1:], len(number)] - 1
    offsets = np.r_[0, np.cumsum([len(t.encode("utf-8", "replace")) + 1 for t in texts])]
    own = np.repeat(offsets[:-1], np.diff(documents))
    spans = np.stack([found.starts[first] - own, found.ends[last] - own], 1) if len(first) else np.zeros((0, 2), np.int64)
    return Bags(features.ravel(), first * features.shape[1], documents, spans)


def bags_in_blocks(texts: list[str]) -> Bags:
    """As ``bags``, with working memory that doesn't grow with the number of texts."""
    parts = [bags(held) for _, held in words.blocks(texts)]
    if len(parts) < 2:
        return parts[0] if parts else bags([])
    n_features = np.cumsum([0, *(len(p.features) for p in parts)])
    n_sentences = np.cumsum([0, *(len(p.sentences) for p in parts)])
    return Bags(np.concatenate([p.features for p in parts]),
                np.concatenate([p.sentences + n for p, n in zip(parts, n_features, strict=False)]),
                np.concatenate([[0], *(p.documents[1:] + n for p, n in zip(parts, n_sentences, strict=False))]),
                np.concatenate([p.spans for p in parts]))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs; a run may be empty."""
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.float64)][np.r_[starts, len(values)]])


def sentence_scores(found: Bags, model: Model) -> np.ndarray:
    logits = sums(model.weights[found.features], found.sentences) + model.bias
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def noisy_or(scores: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """One minus the chance that no sentence of a document offends."""
    return -np.expm1(sums(np.log1p(-np.minimum(scores, 1 - 1e-12)), documents[:-1]))


def telling(found: Bags, toxic: np.ndarray) -> np.ndarray:
    """Features whose documents are toxic more often than chance explains (likelihood ratio)."""
    counts = np.zeros((2, 1 << BITS))
    cuts = np.r_[found.sentences, len(found.features)][found.documents]
    for label, a, b in zip(toxic.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        counts[int(label), np.unique(found.features[a:b])] += 1
    clean, bad = counts
    totals = np.array([(~toxic).sum(), toxic.sum()])[:, None]
    expected = (clean + bad) * totals / totals.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * np.nansum(counts * np.log(counts / expected), axis=0)
    return (ratio > EVIDENCE) & (bad > expected[1])


def fit(texts: list[str], toxic: np.ndarray, importance: np.ndarray, rounds: int = 300) -> Model:
    """Weights by Adam steps on the likelihood of the documents' labels."""
    if not len(toxic) or toxic.all() or not toxic.any():
        return Model(np.zeros(1 << BITS, np.float32), float("inf") if len(toxic) and toxic.all() else float("-inf"))
    found = bags_in_blocks(texts)
    of_sentence = np.repeat(np.arange(len(found.sentences)), np.diff(np.r_[found.sentences, len(found.features)]))
    of_document = np.repeat(np.arange(len(texts)), np.diff(found.documents))
    kept = telling(found, toxic)[found.features]
    of_sentence = of_sentence[kept]
    numbers, features = np.unique(found.features[kept], return_inverse=True)
    share = importance / importance.sum()
    w = np.zeros(len(numbers) + 1)
    w[-1] = -5.0
    mean, var = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        z = np.bincount(of_sentence, w[features], len(found.sentences)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        whole = np.clip(noisy_or(p, found.documents), 1e-9, 1)
        pull = np.where(toxic, -(1 - whole) / whole, 1.0) * share
        slope = pull[of_document] * p
        grad = np.r_[np.bincount(features, slope[of_sentence], len(numbers)) + 1e-5 * w[:-1], slope.sum()]
        mean += 0.1 * (grad - mean)
        var += 0.01 * (grad * grad - var)
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(var / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(1 << BITS, np.float32)
    weights[numbers] = w[:-1]
    return Model(weights, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on ``labels`` (doc_id, toxic) and the texts of at most ``sample`` documents of each class."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    counts = {r.toxic: r["count"] for r in known.groupBy(F.col("toxic") > 0).count().toDF("toxic", "count").collect()}
    picked = known.where("toxic > 0").orderBy(*order).limit(sample).union(known.where("toxic <= 0").orderBy(*order).limit(sample))
    # The sample is bounded, so it can be sent to every task that reads texts.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").toArrow().sort_by("doc_id")
    toxic = rows["toxic"].to_numpy() > 0
    share = {label: counts.get(label, 0) / max(1, int((toxic == label).sum())) for label in (True, False)}
    return fit([t or "" for t in rows["text"].to_pylist()], toxic, np.where(toxic, share[True], share[False]))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` and the worst sentence of each document: its score and bytes from start to end."""
    ship_by_value(__name__)
    ship_by_value(words.__name__)
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    names = ["doc_id", "score", "worst_score", "worst_start", "worst_end"]

    def run(batches):
        model = Model(*sent.value)
        for batch in batches:
            for start, texts in words.blocks(batch.column(1)):
                found = bags(texts)
                scores = sentence_scores(found, model)
                whole = noisy_or(scores, found.documents)
                worst = np.full(len(texts), -1)
                order = np.argsort(scores, kind="stable")
                worst[np.repeat(np.arange(len(texts)), np.diff(found.documents))[order]] = order
                none = worst < 0
                columns = [np.r_[x, np.zeros(1, x.dtype)][worst] for x in (scores, found.spans[:, 0], found.spans[:, 1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(np.clip(whole, 0, 1)),
                     *(pa.array(c, mask=none) for c in columns)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double, worst_score double, worst_start long, worst_end long")


def held_out() -> F.Column:
    """Whether a document's label is kept from training: a quarter of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns; texts are scored where they are read."""
    ship_by_value(__name__)
    ship_by_value(words.__name__)
    sent = docs.sparkSession.sparkContext.broadcast(tuple(train(docs, labels.where(~held_out()))))

    def run(batches):
        model = Model(*sent.value)
        for batch in batches:
            for start, texts in words.blocks(batch["text"]):
                found = bags(texts)
                clean = noisy_or(sentence_scores(found, model), found.documents) < threshold
                yield batch.slice(start, len(texts)).filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out labels."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_documents(docs, train(docs, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst_score", "worst_start", "worst_end")
