"""Compress vectors to a byte for each of their parts, by product quantisation in whole numbers.

Components become whole numbers, and vectors are cut into equal parts.  Each
part position has a codebook, which starts as that part of the vectors with the
smallest ids and is refined a few times: every part goes to its nearest entry,
and each entry moves to the mean of its parts.  A vector's code lists the
nearest entries of its parts.

The nearest entry is found in a geometric near-neighbour access tree (GNAT) over
the codebook.  A node has a few split points, and each other entry belongs to the
nearest of them.  For every split point the node keeps the range of its distances
to the entries below each other one.  If no entry of a subtree can be as close to
a vector as the best one so far, judging by any split point, the subtree is left
out.  These tests use floating-point numbers, rounded in favour of keeping a
subtree; the entries that look nearest are compared in whole numbers, so ties
always go to the smaller index.

All rows take part in every round.  Tasks add up their parts first, so only sums
for each entry are shuffled, and the driver holds nothing but the codebooks.

Rows: vectors that are null or empty, or hold null or non-finite components, are left
out, as are those with another length than most.  The length must be a multiple
of the number of parts.  Components count as 16,384 at most, so that squared
distances fit a long.  Repeated rows each get a code.  With fewer vectors than
entries, codebooks are as short as the table.  An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.session import materialize, ship_by_value, tidy

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
LARGEST = 16_384 * SCALE
#: Split points of a node, and entries that are compared one by one.
SPLITS, LEAF = 6, 12
#: Share by which floating-point distances may be off, generously.
SLACK = 1e-12
FINITE = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows, in whole numbers."""
    return ((a - b) ** 2).sum(-1)


def grow(entries: np.ndarray, members: np.ndarray) -> tuple:
    """A node: its split points, the least and greatest distance from each to each subtree, and the subtrees."""
    if len(members) <= LEAF:
        return members, None, None, []
    splits = [0]
    apart = squared(entries[members], entries[members[:1]])[None]
    while len(splits) < SPLITS:
        splits.append(int(np.argmax(np.where(np.isin(np.arange(len(members)), splits), -1, apart.min(0)))))
        apart = np.concatenate([apart, squared(entries[members], entries[members[splits[-1:]]])[None]])
    owner = np.argmin(apart, 0)
    owner[splits] = -1
    low, high = np.full((2, SPLITS, SPLITS), np.inf)
    for j in range(SPLITS):
        if (own := owner == j).any():
            far = np.sqrt(apart[:, own].astype(float))
            low[:, j], high[:, j] = far.min(1) * (1 - SLACK), far.max(1) * (1 + SLACK)
    return members[splits], low, high, [grow(entries, members[owner == j]) for j in range(SPLITS)]


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each vector; the smaller index wins ties."""
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.full(len(vectors), len(entries))
    points, centres = vectors.astype(float), entries.astype(float)
    lengths, norms = (points ** 2).sum(1), (centres ** 2).sum(1)

    def visit(node: tuple, rows: np.ndarray) -> None:
        splits, low, high, below = node
        if not len(rows) or not len(splits):
            return
        off = 2 * SLACK * (lengths[rows, None] + norms[splits])
        far = lengths[rows, None] + norms[splits] - 2 * points[rows] @ centres[splits].T
        closest = np.minimum(best[rows] * (1 + SLACK), (far + off).min(1))
        row, split = np.nonzero(far - off <= closest[:, None])
        at, entry = rows[row], splits[split]
        exact = squared(vectors[at], entries[entry])
        order = np.lexsort((entry, exact, at))
        order = order[np.diff(at[order], prepend=-1) != 0]
        at, entry, exact = at[order], entry[order], exact[order]
        better = (exact < best[at]) | (exact == best[at]) & (entry < found[at])
        best[at[better]], found[at[better]] = exact[better], entry[better]
        if not below:
            return
        least, most = np.sqrt(np.maximum(far - off, 0)), np.sqrt(np.maximum(far + off, 0))
        home = np.argmin(far, 1)
        for j, child in enumerate(below):
            visit(child, rows[home == j])
        for j, child in enumerate(below):
            reach = np.sqrt(best[rows].astype(float))[:, None] * (1 + SLACK)
            near = ((most + reach >= low[:, j]) & (least - reach <= high[:, j])).all(1)
            visit(child, rows[near & (home != j)])

    visit(grow(entries, np.arange(len(entries))), np.arange(len(vectors)))
    return found, best


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    return batch["whole"].flatten().to_numpy().reshape(len(batch), len(books), -1)


def refine(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of the parts nearest to it, rounded down; unused ones stay."""

    def add_up(batches):
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts = _parts(batch, books)
            for p, entries in enumerate(books):
                nearest, _ = nearest_entries(parts[:, p], entries)
                np.add.at(sums[p], nearest, parts[:, p])
                counts[p] += np.bincount(nearest, minlength=len(entries))
        part, entry = np.nonzero(counts)
        totals = pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), totals], ["part", "entry", "n", "total"])

    totals = vectors.select("whole").mapInArrow(add_up, "part long, entry long, n long, total array<long>")
    sums = totals.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(books.shape[2])))
    moved = books.copy()
    for part, entry, n, *total in sums.collect():  # a row for each entry at most
        moved[part, entry] = np.array(total) // n
    return moved


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``whole``, their components as whole numbers, in place of ``embedding``."""
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)))
    rows = materialize(vectors.where(FINITE).withColumn("whole", whole).drop("embedding"), "whole-vectors")
    usual = rows.groupBy(F.size("whole").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("whole") == (usual.n if usual else 0))


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the result of :func:`whole_vectors`: entries by part and index."""
    first = vectors.orderBy("vec_id", "whole").limit(entries).select("whole").collect()
    books = np.array([r.whole for r in first], np.int64)
    if books.size and books.shape[1] % parts:
        raise ValueError(f"vectors of {books.shape[1]} components can't be cut into {parts} equal parts")
    books = np.ascontiguousarray(books.reshape(len(first), parts, -1 if books.size else 0).swapaxes(0, 1))
    for _ in range(rounds if books.size else 0):
        books = refine(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (two hexadecimal digits for each part) and ``error`` (squared distance) in place of ``whole``."""
    kept = [f for f in vectors.schema if f.name != "whole"]

    def run(batches):
        for batch in batches:
            parts = _parts(batch, books)
            nearest = [nearest_entries(parts[:, p], entries) for p, entries in enumerate(books)]
            digits = np.stack([n for n, _ in nearest], 1).astype(np.uint8).tobytes().hex()
            size = 2 * len(books)
            codes = [digits[i:i + size] for i in range(0, len(digits), size)]
            columns = [*(batch[f.name] for f in kept), pa.array(codes, pa.string()), pa.array(sum(d for _, d in nearest))]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), "code", "error"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "code string, error long"])
    return vectors.select(*(f.name for f in kept), "whole").mapInArrow(run, schema)


def decode(codes: list[str], books: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, with components in their original scale."""
    indexes = np.frombuffer(bytes.fromhex("".join(codes)), np.uint8).reshape(len(codes), len(books))
    return np.concatenate([entries[indexes[:, p]] for p, entries in enumerate(books)], 1) / SCALE


@tidy
def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks_sha256`` of ``vectors`` (vec_id, embedding, label).

    ``label_error`` is the error of all vectors with the same label, and the
    digest tells which codebooks a code belongs to.
    """
    ship_by_value(__name__)
    whole = whole_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"))
    books = train(whole, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = materialize(encode(whole, books), "codes")
    of_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    rows = codes.join(of_label, F.col("label").eqNullSafe(F.col("_label")))
    return rows.select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings, and how far these are from the originals."""
    rows = compress(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return rows.select("vec_id", "code", "error", "label_error", "codebooks_sha256", "label")
