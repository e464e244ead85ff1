"""Remove every byte of a 200-byte string that occurs more than once.

Two equal strings have equal minimizers (their smallest hash of ``GRAM``
bytes), so a text is cut into pieces of neighbouring strings with one
minimizer, and each string is in exactly one piece.  Pieces whose minimizer is
nowhere else hold nothing repeated, unless they repeat themselves.  Pieces that all equal each other repeat
as a whole.  The distinct pieces of every other minimizer meet in a shard,
whose suffix array is built by induced sorting: suffixes are classified, their
leftmost-smaller substrings sorted and named, the names sorted, and the whole
order induced from them.  Neighbours in that order with ``LENGTH`` bytes in
common are repeated.  Where the pieces of one minimizer are too many for a
shard, as around a phrase that is common everywhere, their strings are dealt
out and counted one by one.

Rows: null text counts as empty; texts shorter than a string stay whole.
Equal texts lose the same bytes.  ``doc_id`` must be unique and not null.
An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.llm import words
from turfstat.session import materialize, ship_by_value, tidy

LENGTH, GRAM = 200, 64
#: Bytes from which a shard is sorted, and that the pieces of one minimizer may have in it.
SHARD = 1_000_000


def doubled_order(names: np.ndarray) -> np.ndarray:
    """Suffix array of a string of names, from ranks of ever longer prefixes."""
    rank, width = np.unique(names, return_inverse=True)[1] + 1, 1
    while True:
        after = np.r_[rank[width:], np.zeros(min(width, len(rank)), rank.dtype)]
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.cumsum(np.r_[1, np.diff(key[order]) != 0])
        rank = np.empty_like(fresh)
        rank[order] = fresh
        if fresh[-1] == len(rank):
            return order
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of a byte string in order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tobytes()), np.int64)
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    changes = np.flatnonzero(step)
    smaller = step[changes[np.searchsorted(changes, np.arange(n))]] > 0  # than the suffix that follows
    leftmost = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]])
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    used = np.flatnonzero(sizes).tolist()

    def put(out, found, at, forward):
        if not len(found):
            return
        chars = text[found]
        order = np.argsort(chars, kind="stable")
        found, chars = found[order], chars[order]
        first = np.flatnonzero(np.r_[True, chars[1:] != chars[:-1]])
        counts = np.diff(np.r_[first, len(chars)])
        nth = np.arange(len(chars)) - np.repeat(first, counts)
        out[at[chars] + nth if forward else at[chars] - 1 - nth] = found
        at[chars[first]] += counts if forward else -counts

    def induced(order: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        lows = ends.copy()
        put(out, order[::-1], lows, False)
        heads = starts.copy()
        put(out, np.array([n - 1]), heads, True)
        for c in used:
            at = starts[c]
            while at < heads[c]:
                before = out[at:heads[c]] - 1
                at = heads[c]
                put(out, before[(before >= 0) & ~smaller[before]], heads, True)
            before = out[lows[c]:ends[c]] - 1
            put(out, before[(before >= 0) & ~smaller[before]], heads, True)
        tails = ends.copy()
        for c in reversed(used):
            at = ends[c]
            while at > tails[c]:
                before = out[tails[c]:at][::-1] - 1
                at = tails[c]
                put(out, before[(before >= 0) & smaller[before]], tails, False)
            before = out[starts[c]:heads[c]][::-1] - 1
            put(out, before[(before >= 0) & smaller[before]], tails, False)
        return out

    if len(leftmost) > 1:
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        order = induced(leftmost)
        order = order[is_leftmost[order]]
        stop = np.full(n, n)
        stop[leftmost[:-1]] = leftmost[1:] + 1
        hashes = words.Hasher(text)(order, stop[order])
        lengths = stop[order] - order
        new = (hashes[1:] != hashes[:-1]) | (lengths[1:] != lengths[:-1])
        names = np.empty(n, np.int64)
        names[order] = np.cumsum(np.r_[0, new])
        leftmost = leftmost[doubled_order(names[leftmost])]
    return induced(leftmost)


def pieces(data: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, start, length, minimizer and own hash of the pieces of each text, and whether a piece holds its minimizer twice."""
    joined = np.frombuffer(b"".join(data), np.uint8)
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    firsts = np.cumsum(sizes) - sizes
    wide, n = LENGTH - GRAM + 1, len(joined) - LENGTH + 1
    if n <= 0:
        return *(np.zeros(0, np.int64),) * 5, np.zeros(0, bool)
    hashes = words.Hasher(joined)
    grams = hashes(np.arange(len(joined) - GRAM + 1), np.arange(GRAM, len(joined) + 1))
    least, done = grams.copy(), 1  # smallest of the next ``done`` hashes
    while done < wide:
        more = min(done, wide - done)
        least = np.minimum(least[: len(least) - more], least[more:])
        done += more
    owner = np.repeat(np.arange(len(data)), sizes)[:n]
    whole = np.arange(n) + LENGTH <= (firsts + sizes)[owner]
    new = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])] & whole
    starts = np.flatnonzero(new)
    marks = np.flatnonzero(np.r_[new | ~whole, True])
    stops = marks[np.searchsorted(marks, starts, side="right")] + LENGTH - 1
    # Of two equal strings in a piece, the first begins before its minimizer's first place and the second ends after its last one.
    opening = np.r_[np.flatnonzero(grams[:n] == least[:n]), len(joined)]
    closing = np.r_[-len(joined), np.flatnonzero(grams[wide - 1:wide - 1 + n] == least[:n])]
    first = opening[np.searchsorted(opening, starts)]
    last = closing[np.searchsorted(closing, stops - LENGTH, side="right") - 1]
    looped = (first <= stops - LENGTH) & (last >= starts) & (first < last + wide - 1)
    return (owner[starts], starts - firsts[owner[starts]], stops - starts, least[starts].view(np.int64), hashes(starts, stops).view(np.int64), looped)


def repeated_strings(texts: list[bytes], often: np.ndarray) -> list[list[int]]:
    """For each piece, starts and ends of the runs covered by repeated strings, one after the other."""
    joined = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    bounds = np.r_[0, np.cumsum(sizes)]
    owner = np.repeat(np.arange(len(texts)), sizes)
    fits = np.arange(len(joined)) + LENGTH < bounds[owner + 1]
    order = suffix_array(joined)
    order = order[fits[order]]
    hashes = words.Hasher(joined)(order, order + LENGTH)
    same = hashes[1:] == hashes[:-1]
    found = np.zeros(len(joined), bool)
    found[order] = np.r_[same, False] | np.r_[False, same]
    found |= fits & often[owner]
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        edges = np.flatnonzero(np.diff(found[a:b], prepend=False, append=False)).reshape(-1, 2)
        out.append((edges + [0, LENGTH - 1]).ravel().tolist())
    return out


def cut(data: bytes, spans: list[int]) -> tuple[bytes, int]:
    """``data`` without the spans, and the number of maximal runs that went."""
    kept, at, n = [], 0, 0
    for start, stop in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if start > at or not n:
            n += 1
            kept.append(data[at:start])
        at = max(at, stop)
    return b"".join([*kept, data[at:]]), n


def counted_strings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``minimizer, piece, found``: runs covered by repeated strings of the wanted pieces, without gathering the pieces."""

    def run(batches):
        for batch in batches:
            for text, asked in zip(batch["text"], batch["wanted"], strict=True):
                hashes = words.Hasher(np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8))
                for a in asked.as_py():
                    for first in range(0, a["length"] - LENGTH + 1, 100_000):
                        at = np.arange(first, min(first + 100_000, a["length"] - LENGTH + 1))
                        own = hashes(a["start"] + at, a["start"] + at + LENGTH).view(np.int64)
                        same = (np.full(len(at), x, np.int64) for x in (a["minimizer"], a["piece"], 1 + a["often"]))
                        yield pa.RecordBatch.from_arrays([*map(pa.array, (*same, at, own))], ["minimizer", "piece", "n", "at", "string"])

    each = texts.join(wanted, "doc_id").select("text", "wanted").mapInArrow(run, "minimizer long, piece long, n long, at long, string long")
    each = materialize(each, "strings")
    # Written first, so that Spark can split the rows of a very common string between tasks of the join.
    repeated = materialize(each.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string"), "repeated-strings")
    nth = F.row_number().over(Window.partitionBy("minimizer", "piece").orderBy("at"))
    runs = each.join(repeated, "string", "left_semi").withColumn("run", F.col("at") - nth).groupBy("minimizer", "piece", "run").agg(
        F.array(F.min("at"), F.max("at") + LENGTH).alias("span"))
    return runs.groupBy("minimizer", "piece").agg(F.flatten(F.collect_list("span")).alias("found"))


@tidy
def repeated_spans(docs: DataFrame, shard: int = SHARD) -> DataFrame:
    """``doc_id, spans``: starts and ends of covered byte runs, in any order; they may overlap."""
    ship_by_value(__name__)
    ship_by_value(words.__name__)
    names = ["doc_id", "start", "length", "minimizer", "piece", "looped"]

    def split(batches):
        for batch in batches:
            for start, texts in words.blocks(batch["text"]):
                row, *columns = pieces([t.encode("utf-8", "replace") for t in texts])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row + start)), *map(pa.array, columns)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = materialize(texts.mapInArrow(split, "doc_id long, start long, length long, minimizer long, piece long, looped boolean"), "pieces")
    alone, looped = F.count("*") == 1, F.max("looped")
    groups = found.groupBy("minimizer").agg(
        alone.alias("alone"), looped.alias("looped"), (alone | (F.min("piece") != F.max("piece"))).alias("varied"))
    groups = groups.where("looped or not alone").select("minimizer", "varied")
    again = materialize(found.drop("looped").join(groups, "minimizer"), "repeated-pieces")
    whole = again.where("not varied").select("doc_id", F.array("start", F.col("start") + F.col("length")).alias("spans"))

    one = F.min(F.struct("doc_id", "start", "length")).alias("one")
    distinct = materialize(again.where("varied").groupBy("minimizer", "piece").agg(F.count("*").alias("n"), one), "distinct-pieces")
    large = distinct.groupBy("minimizer").agg(F.sum("one.length").alias("bytes")).where(F.col("bytes") > shard)
    large = materialize(large.select("minimizer"), "large-groups")

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("one.doc_id").alias("doc_id")).agg(
            F.collect_list(F.struct("minimizer", "piece", (F.col("n") > 1).alias("often"), "one.start", "one.length")).alias("wanted"))

    def fetch(batches):
        for batch in batches:
            for text, asked in zip(batch["text"], batch["wanted"], strict=True):
                data, asked = text.as_py().encode("utf-8", "replace"), asked.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a["minimizer"] for a in asked], pa.int64()), pa.array([a["piece"] for a in asked], pa.int64()),
                     pa.array([a["often"] for a in asked]), pa.array([data[a["start"]:a["start"] + a["length"]] for a in asked], pa.binary())],
                    ["minimizer", "piece", "often", "bytes"])

    def compare(batches):
        held, size, last = [], 0, None

        def result():
            spans = repeated_strings([x[3] for x in held], np.array([x[2] for x in held]))
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in held], pa.int64()), pa.array([x[1] for x in held], pa.int64()),
                                               pa.array(spans, pa.list_(pa.int64()))], ["minimizer", "piece", "found"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != last and size > shard:
                    yield result()
                    held, size = [], 0
                last = row[0]
                held.append(row)
                size += len(row[3])
        if held:
            yield result()

    shards = texts.join(by_document(distinct.join(large, "minimizer", "left_anti")), "doc_id").select("text", "wanted").mapInArrow(fetch, "minimizer long, piece long, often boolean, bytes binary")
    shards = shards.repartition("minimizer").sortWithinPartitions("minimizer")
    compared = shards.mapInArrow(compare, "minimizer long, piece long, found array<long>").where("size(found) > 0")
    if not large.isEmpty():
        compared = compared.union(counted_strings(texts, by_document(distinct.join(large, "minimizer", "left_semi"))))
    partly = again.where("varied").join(compared, ["minimizer", "piece"]).select("doc_id", F.transform("found", lambda x: x + F.col("start")).alias("spans"))
    return whole.union(partly).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_repeats(docs: DataFrame, digests: bool = False, shard: int = SHARD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the bytes that stay, or their SHA-256 digest."""
    spans = repeated_spans(docs, shard)
    last = "kept_sha256" if digests else "kept"

    def run(batches):
        for batch in batches:
            out = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                data = (text.as_py() or "").encode("utf-8", "replace")
                kept, n = cut(data, found.as_py() or [])
                out.append((doc_id.as_py(), len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest() if digests else kept))
            kinds = [*[pa.int64()] * 4, pa.string() if digests else pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", last])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(spans, "doc_id", "left")
    return rows.mapInArrow(run, f"doc_id long, n_bytes long, n_removed long, n_spans long, {last} {'string' if digests else 'binary'}")


def unique_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without strings that occur elsewhere."""
    return without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"), digests=True)
