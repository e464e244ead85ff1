"""Find stretches of text that repeat themselves, and collapse them to one period.

A run is a stretch of consecutive words that repeats with its smallest period,
at least ``LEAST_EXPONENT`` times over, and can't be extended by a word on
either side.  Suffixes of a text that start with the same words form classes.
Taken by decreasing length of their common prefix, classes are united like the
edges of Kruskal's spanning tree, by union-find over ordered sets of positions.
Two positions that become neighbours in a united set have no closer partner
with so long a common prefix.  If their distance is small enough against that
prefix, it is the period of a run, and the run ends where the prefix does.

Uniting can stop at the shortest prefix that any run has, so only positions
whose next few words occur again in the same text are sorted at all.  They are
sorted by prefix doubling, for a block of texts at once.

Rows: a null or empty text has no words, no runs and an empty collapsed text.
Repeated rows each get their own result, and ``doc_id`` may be null.  Long
texts stay whole, since a run may span all of one.  An empty table gives an
empty result.  Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfstat.llm import words
from turfstat.session import ship_by_value

#: Fewest words of a run, and fewest times its period fits in.
LEAST_WORDS, LEAST_EXPONENT = 6, 4
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def shortest_prefix(least_words: int, least_exponent: int) -> int:
    """Words that the suffixes at a run's start and one period later have in common, at least."""
    return min(max(least_words - q, (least_exponent - 1) * q) for q in range(1, least_words + 1))


def again(symbols: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``n`` symbols occur elsewhere too, ascending, and the class of these symbols."""
    if len(symbols) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.zeros(len(symbols) - n + 1, np.uint64)
    for k in range(n):
        hashes = words.mixed(hashes + symbols[k:len(symbols) - n + 1 + k].astype(np.uint64) * words.STEP)
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    at = np.sort(order[np.r_[same, False] | np.r_[False, same]])
    classes = np.unique(symbols[at], return_inverse=True)[1]
    for k in range(1, n):
        classes = np.unique(classes * (symbols.max() + 1) + symbols[at + k], return_inverse=True)[1]
    return at, classes


def sorted_suffixes(at: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in order of what follows them, and how many steps each shares with the next one.

    A step to the next position ends where that isn't one of ``at``.
    """
    stretch = np.cumsum(np.diff(at, prepend=at[:1]) != 1) - 1
    slots = np.arange(len(at)) + stretch
    ranks = np.zeros(len(at) + stretch[-1] + 1, np.int64)
    ends = np.ones(len(ranks), bool)
    ends[slots] = False
    ranks[slots] = classes
    ranks[ends] = classes.max() + 1 + np.arange(ends.sum())  # nothing goes on beyond a stretch
    levels, size, distinct = [ranks.astype(np.int32)], 1, 0
    while distinct < len(ranks):
        halves = ranks * len(ranks) * 2
        halves[:-size] += ranks[size:]
        found, ranks = np.unique(halves, return_inverse=True)
        distinct, size = len(found), 2 * size
        levels.append(ranks.astype(np.int32))
    order = np.argsort(ranks)
    order = order[~ends[order]]
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step = (levels[k][left] == levels[k][right]).astype(np.int64) << k
        shared, left, right = shared + step, left + step, right + step
    return at[order - stretch[np.searchsorted(slots, order)]], shared


def neighbours(order: np.ndarray, shared: np.ndarray, least_words: int, least_exponent: int) -> list[tuple[int, int, int]]:
    """``position, distance, common prefix`` of positions that become neighbours close enough for a run."""
    members = [[p] for p in order.tolist()]
    parent = list(range(len(members)))
    found = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def seed(left: int, right: int) -> None:
        period = right - left
        if prefix >= (least_exponent - 1) * period and prefix + period >= least_words:
            found.append((left, period, prefix))

    by_prefix = np.argsort(-shared, kind="stable")
    for edge, prefix in zip(by_prefix.tolist(), shared[by_prefix].tolist(), strict=True):
        if not prefix:
            break
        a, b = root(edge), root(edge + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        parent[b] = a
        into, new = members[a], members[b]
        members[b] = []
        for position in new:
            insort(into, position)
        own = set(new)
        for position in new:
            i = bisect_left(into, position)
            if i and into[i - 1] not in own:
                seed(into[i - 1], position)
            if i + 1 < len(into) and into[i + 1] not in own:
                seed(position, into[i + 1])
    return found


def runs_of(symbols: np.ndarray, least_words: int, least_exponent: int) -> np.ndarray:
    """``start, length, period`` of all runs in order, one row each; no symbol at the end of a text occurs twice."""
    prefix = shortest_prefix(least_words, least_exponent)
    at, classes = again(symbols, prefix)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    order, shared = sorted_suffixes(at, classes)
    shared = np.where(shared > 0, shared + prefix - 1, 0)
    left, period, common = np.array(neighbours(order, shared, least_words, least_exponent), np.int64).reshape(-1, 3).T
    first = symbols[left - 1] != symbols[left + period - 1]  # else the run starts earlier
    runs = np.stack([left, period + common, period], 1)[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[str], least_words: int, least_exponent: int) -> list[pa.Array]:
    split = [t.encode("utf-8", "replace").split() for t in texts]  # bytes split at ASCII white space only
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.fromiter(chain.from_iterable(split), object, sizes.sum())
    codes, known = pd.factorize(flat)
    text = np.repeat(np.arange(len(split)), sizes)
    starts = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.empty(len(flat) + len(split), np.int64)
    symbols[np.arange(len(flat)) + text] = codes + text * (len(known) + 1)  # texts share no symbols
    symbols[starts + sizes] = np.arange(len(split)) * (len(known) + 1) + len(known)
    runs = runs_of(symbols, least_words, least_exponent)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    gone = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(gone) == 0
    shorter = set(owner.tolist())
    collapsed = [b" ".join(compress(own, kept[s:s + len(own)].tolist()) if i in shorter else own).decode()
                 for i, (own, s) in enumerate(zip(split, starts.tolist(), strict=True))]
    columns = [pa.array(c) for c in (runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2])]
    offsets = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return [pa.array(sizes), lists, pa.array(collapsed, pa.string())]


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_exponent: int = LEAST_EXPONENT) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (doc_id, text).

    ``runs`` are in order of start (a word number from 0) and period.  The
    collapsed text keeps one period of each run, and single spaces.
    """
    ship_by_value(__name__)
    ship_by_value(words.__name__)

    def run(batches):
        for batch in batches:
            for start, texts in words.blocks(batch["text"]):
                ids = batch["doc_id"].slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *_search(texts, least_words, least_exponent)], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, FOUND)


def run_digests(found: DataFrame) -> DataFrame:
    """One line for each row of :func:`periodic_runs`: its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has the greatest ratio of length to period; the first one wins ties.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, x: F.when(x["length"] * a["period"] > a["length"] * x["period"], x).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                       F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
