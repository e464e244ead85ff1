"""Approximate nearest neighbours over balanced posting lists.

A bounded sample of the vectors is halved again and again into groups of equal
size, whose means are the centroids of the posting lists.  Every vector goes
to the list of its nearest centroid, and one near a boundary also to the next
lists in other directions.  A query walks a graph of neighbouring centroids,
held in memory, and reads the lists whose centroid is at most a certain ratio
farther away than the nearest, or more if these hold too few vectors.  That
ratio is measured with such walks on the sample, so that the lists hold the
wanted share of the true neighbours.  Distances to the
vectors of a list are exact; long lists are searched in blocks, and so are
the queries that read them.

Rows: vectors that are null, all zero, hold null or non-finite components or
have another length than most take no part.  Ties go to the smaller id.
Repeated ids are one vector each.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from bisect import insort
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.session import materialize, ship_by_value

#: Vectors the index is fitted on, at most.
SAMPLE = 20_000
#: Vectors of a list in the fit at most and at least, of a list in a large table, and of a block that is searched in one go.
LIST, SHORTEST, ROWS_A_LIST, BLOCK = 400, 8, 2_000, 4_000
#: Nearest centroids that a walk has been to when it ends.
OPEN = 48
#: Share of the sample's true neighbours that the searched lists hold.
RECALL = 0.98
LISTS_A_VECTOR, BOUNDARY = 4, 1.15
LINKS = 12
USABLE = ("embedding is not null and exists(embedding, x -> x != 0) and "
          "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


class Index(NamedTuple):
    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    ratio: float


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    d = (x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * x @ points.T
    return np.sqrt(np.maximum(d, 0))


def halves(vectors: np.ndarray, size: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Row numbers in groups of equal size, cut across the longer side of each group."""
    todo, done = [np.arange(len(vectors))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        own = vectors[rows]
        a, b = own[rng.choice(len(rows), 2, replace=False)]
        for _ in range(5):
            order = np.argsort(own @ (a - b), kind="stable")
            a, b = own[order[len(rows) // 2:]].mean(0), own[order[: len(rows) // 2]].mean(0)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def lists_of(vectors: np.ndarray, centroids: np.ndarray) -> list[list[int]]:
    """Lists of each vector: the nearest, and near ones that no chosen one is closer to."""
    d = distances(vectors, centroids)
    n = min(4 * LISTS_A_VECTOR, len(centroids))
    near = np.sort(np.argpartition(d, n - 1, axis=1)[:, :n], axis=1)
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(d, near, 1), axis=1, kind="stable"), 1)
    between = distances(centroids, centroids)
    out = []
    for own, order in zip(d, near.tolist(), strict=True):
        chosen = order[:1]
        for c in order[1:]:
            if own[c] > BOUNDARY * own[order[0]] or len(chosen) == LISTS_A_VECTOR:
                break
            if all(between[c, o] > own[c] for o in chosen):
                chosen.append(c)
        out.append(chosen)
    return out


def walk(query: np.ndarray, index: Index) -> list[tuple[float, int]]:
    """Distances and numbers of the centroids nearest to a query, in order, found along the graph's links.

    The walk goes on past local minima until the nearest open centroid is
    farther away than ``OPEN`` that it has been to.
    """
    seen = set(index.entries.tolist())
    first = np.sqrt(((index.centroids[index.entries] - query) ** 2).sum(1))
    queue = list(zip(first.tolist(), index.entries.tolist(), strict=True))
    heapq.heapify(queue)
    found = []
    while queue and (len(found) < OPEN or queue[0][0] <= found[OPEN - 1][0]):
        d, at = heapq.heappop(queue)
        insort(found, (d, at))
        new = [c for c in index.links[at].tolist() if c not in seen]
        seen.update(new)
        for x, c in zip(np.sqrt(((index.centroids[new] - query) ** 2).sum(1)).tolist(), new, strict=True):
            heapq.heappush(queue, (x, c))
    return found


def to_read(near: list[tuple[float, int]], ratio: float, sizes: dict[int, int], least: int) -> list[int]:
    """Lists whose centroid is within ``ratio`` of the nearest, and farther ones until all hold ``least`` vectors."""
    lists, held = [], 0
    for d, c in near:
        if d > near[0][0] * ratio and held >= least:
            break
        lists.append(c)
        held += sizes.get(c, 0)
    return lists


def fit(vectors: np.ndarray, k: int, size: int = LIST) -> Index:
    """Centroids, their graph, and the ratio at which walks find enough of the sample's neighbours."""
    rng = np.random.default_rng(7)
    groups = halves(vectors, size, rng)
    centroids = np.stack([vectors[g].mean(0) for g in groups])
    n = len(centroids)
    links = np.argsort(distances(centroids, centroids), axis=1)[:, : LINKS + 1]
    links = np.concatenate([links, rng.integers(0, n, (n, 4))], 1)
    index = Index(centroids, links, np.arange(0, n, max(1, int(np.sqrt(n)))), 1.0)
    tried = rng.permutation(len(vectors))[:300]
    true = np.argsort(distances(vectors[tried], vectors), axis=1)[:, 1:k + 1]
    where = dict(zip(u := np.unique(true), lists_of(vectors[u], centroids), strict=True)) if true.size else {}
    needed = []
    for query, neighbours in zip(vectors[tried], true.tolist(), strict=True):
        near = {c: d for d, c in walk(query, index)}
        nearest = max(min(near.values()), 1e-12)
        needed += [min(near.get(c, np.inf) for c in where[x]) / nearest for x in neighbours]
    ratio = float(np.quantile(needed, RECALL, method="higher")) if needed else 1.0
    return index._replace(ratio=max(1.0, ratio) * 1.001)


def in_blocks(asked: DataFrame, lists: DataFrame, size: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``part, block``, so that each query of a list meets each of its vectors in one group."""
    n_asked = asked.groupBy("list").agg(F.ceil(F.count("*") / size).alias("parts"))
    counts = n_asked.join(lists.groupBy("list").agg(F.ceil(F.count("*") / size).alias("blocks")), "list")
    own = F.xxhash64("vec_id")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    columns = ["list", "part", "block", "vec_id", "embedding"]
    return (asked.join(counts, "list").withColumn("part", F.pmod(own, "parts")).withColumn("block", every("blocks")).select(columns),
            lists.join(counts, "list").withColumn("block", F.pmod(own, "blocks")).withColumn("part", every("parts")).select(columns))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors nearest to each query but itself.

    Both tables have ``vec_id`` and ``embedding``.
    """
    ship_by_value(__name__)
    schema = "query_id long, rank int, vec_id long, score double"
    usable = vectors.where(USABLE).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usual = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == usual.n)
    picked = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    # The larger the table, the more lists it has, as far as the sample can tell them apart.
    size = min(LIST, max(SHORTEST, sample * ROWS_A_LIST // usual["count"]))
    index = fit(picked["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, usual.n), k, size)
    sent = vectors.sparkSession.sparkContext.broadcast(tuple(index))

    def deal(sizes: dict[int, int] | None = None):
        """Copy vectors to their lists or, with the lists' ``sizes``, queries to the lists they read."""

        def run(batches):
            index = Index(*sent.value)
            for batch in batches:
                x = batch["embedding"].flatten().to_numpy().reshape(-1, usual.n)
                if sizes is None:
                    lists = lists_of(x, index.centroids)
                else:  # a vector is in several lists, and the query's own doesn't count
                    lists = [to_read(walk(v, index), index.ratio, sizes, LISTS_A_VECTOR * (k + 1)) for v in x]
                rows = np.repeat(np.arange(len(x)), list(map(len, lists)))
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array([c for own in lists for c in own], pa.int32()), part["vec_id"], part["embedding"]],
                                                 ["list", "vec_id", "embedding"])
        return run

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids = right["vec_id"].to_numpy()
            x, q = (t["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, usual.n) for t in (right, left))
            for own, query in zip(left["vec_id"].to_pylist(), q, strict=True):
                d = np.sqrt(((x - query) ** 2).sum(1))
                d[ids == own] = np.inf
                close = np.flatnonzero(d <= np.partition(d, min(k, len(d)) - 1)[min(k, len(d)) - 1])
                order = close[np.lexsort((ids[close], d[close]))][:k]
                out += [(own, i, s) for i, s in zip(ids[order].tolist(), d[order].tolist(), strict=True) if s < np.inf]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    posted = "list int, vec_id long, embedding array<double>"
    lists = materialize(usable.dropDuplicates(["vec_id"]).mapInArrow(deal(), posted), "lists")
    sizes = {r["list"]: r["count"] for r in lists.groupBy("list").count().collect()}  # a row for each centroid
    asked = queries.where(USABLE).where(F.size("embedding") == usual.n).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["vec_id"])
    asked, lists = in_blocks(materialize(asked.mapInArrow(deal(sizes), posted), "queries"), lists)
    keys = ["list", "part", "block"]
    found = asked.groupBy(keys).cogroup(lists.groupBy(keys)).applyInArrow(nearest, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
