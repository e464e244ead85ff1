"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full sets decide.

A document is the set of its distinct five-word shingles; A-Z count as lower
case.  Documents with equal sets are one class from the start.  MinHash values
in bands put similar classes into common buckets, and their odd sketches
(parity bitmaps of the same values, whose differing bits estimate the
similarity) tell which pairs of a bucket deserve a comparison of full sets.

Groups of copies may be very large, so pairs are not listed.  First every class
is compared with only the smallest class it shares a bucket with, which joins
most groups.  Then buckets that still hold several components meet the rest
with all their members in blocks, and each class is compared with the one of
another component whose sketch is closest, as long as that finds links.  At
the end all pairs of different components that the sketches find similar are
compared, of which the steps before leave few.

Rows: null text and text without words have no shingles and no links.  Fewer
than five words are one shingle.  Repeated rows with one id are one document.
An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.llm import words
from turfstat.operators.graph import components
from turfstat.session import materialize, ship_by_value, tidy

WIDTH = 5
#: Percent of common shingles from which two documents are linked.
ALIKE = 75
#: A pair at the limit shares no bucket with a chance of five in a million.
BANDS, ROWS = 32, 4
#: Size of a MinHash sample (the smallest hashes of a set) and 64-bit words of the parity bitmap it is folded into.
SAMPLE, SKETCH_WORDS = 512, 16
#: Standard deviations by which a sketch may differ from what the limit of similarity allows.
DEVIATIONS = 6
#: Rows of a hub or bucket that are compared in one go.
BLOCK = 256
_rng = np.random.Generator(np.random.PCG64(5))
FLIPS, FACTORS = _rng.integers(0, 2**64, (2, BANDS * ROWS), np.uint64)
FACTORS |= np.uint64(1)


def shingle_sets(texts: list[str], width: int = WIDTH) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text."""
    found = words.split(texts)
    own = words.Hasher(found.data)(found.starts, found.ends)
    n = max(0, len(own) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled = rolled * words.STEP + own[k:k + n]
    rolled = words.mixed(rolled)
    out = []
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        elif b > a:
            digest = hashlib.blake2b(own[a:b].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(digest, np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys and odd sketch of each non-empty set."""
    joined = np.concatenate([*sets, np.zeros(0, np.uint64)])
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    least = np.empty((len(sets), BANDS * ROWS), np.uint64)
    for k in range(BANDS * ROWS if len(sets) else 0):
        least[:, k] = np.minimum.reduceat((joined ^ FLIPS[k]) * FACTORS[k], starts)
    bands = least.reshape(len(sets), BANDS, ROWS)
    keys = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        keys = words.mixed(keys * words.STEP + bands[:, :, r])
    samples = [x[:SAMPLE] for x in sets]
    owner = np.repeat(np.arange(len(sets)), list(map(len, samples)))
    places = words.mixed(np.concatenate([*samples, np.zeros(0, np.uint64)]))
    sketch = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
    np.bitwise_xor.at(sketch, (owner, ((places >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(int)), np.uint64(1) << (places & np.uint64(63)))
    return keys.view(np.int64), sketch.view(np.int64)


def most_differing_bits(a: np.ndarray, b: np.ndarray, alike: int) -> np.ndarray:
    """Differing bits that sketches of sets of sizes ``a`` and ``b`` may have at the limit of similarity."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    common = alike / (100 + alike) * (a + b) / high  # of the larger set, at least
    taken = np.minimum(high, SAMPLE)
    differing = np.minimum(low, SAMPLE) + taken - 2 * taken * common
    spread = np.where(high > SAMPLE, 2 * np.sqrt(taken * common * np.clip(1 - common, 0, 1)), 0)
    share = (np.maximum(differing, 0) + DEVIATIONS * spread) / (64 * SKETCH_WORDS)
    kept = np.exp(-4 * share)
    folding = np.sqrt(64 * SKETCH_WORDS * np.maximum((1 - kept) / 4 - share * kept, 0))
    return 32 * SKETCH_WORDS * (1 - np.exp(-2 * share)) + DEVIATIONS * folding + 2


def sign(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, keys, sketch`` of every document."""
    names = ["doc_id", "n_shingles", "set_key", "keys", "sketch"]

    def lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
        ends = np.cumsum(present * rows.shape[1]) if len(present) else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(rows.ravel(), pa.int64()))

    def run(batches):
        for batch in batches:
            for start, texts in words.blocks(batch.column(1)):
                sets = shingle_sets(texts, width)
                sizes = np.array(list(map(len, sets)))
                keys, sketch = signatures([s for s in sets if len(s)])
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     lists(keys, sizes > 0), lists(sketch, sizes > 0)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, keys array<long>, sketch array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, alike: int) -> DataFrame:
    """The pairs ``hub, member`` whose full sets are alike, as ``src, dst``.

    A hub's text goes ahead of its members' texts to each block of them, so a
    task holds one set at a time however many members a hub has.
    """
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = pairs.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("member"), "blocks"))
    hubs = dealt.select("hub", "block").distinct().select(F.col("hub").alias("doc_id"), "hub", "block", F.lit(False).alias("is_member"))
    # Written first, so that Spark knows its size and needn't shuffle all texts to join a small one.
    wanted = materialize(hubs.union(dealt.select("member", "hub", "block", F.lit(True))), "wanted")
    rows = wanted.join(texts, "doc_id").select("hub", "block", "is_member", "doc_id", "text")

    def run(batches):
        hub = None
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True))
            for start, texts in words.blocks(batch.column(4)):
                src, dst = [], []
                for (key, _, is_member, doc_id), own in zip(keys[start:], shingle_sets(texts, width), strict=False):
                    if not is_member:
                        hub = own
                        continue
                    both = len(np.intersect1d(hub, own, assume_unique=True))
                    if 100 * both >= alike * (len(hub) + len(own) - both):
                        src.append(key)
                        dst.append(doc_id)
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    rows = rows.repartition("hub", "block").sortWithinPartitions("hub", "block", "is_member")
    return rows.mapInArrow(run, "src long, dst long")


def _similar_in_block(alike: int, closest: bool):
    def run(table: pa.Table) -> pa.Table:
        rest = table["rest"].to_numpy()
        ids, component, n = (table[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
        sketch = np.stack([table[f"s{i}"].to_numpy() for i in range(SKETCH_WORDS)], 1).view(np.uint64)
        a, b = np.flatnonzero(rest), np.flatnonzero(~rest)
        bits = np.bitwise_count(sketch[a, None] ^ sketch[None, b]).sum(2)
        near = (bits <= most_differing_bits(n[a, None], n[None, b], alike)) & (component[a, None] != component[None, b])
        near &= 100 * np.minimum(n[a, None], n[None, b]) >= alike * np.maximum(n[a, None], n[None, b])
        if closest and near.any():
            best = np.argmin(np.where(near, bits, np.iinfo(bits.dtype).max), axis=1)
            i = np.flatnonzero(near.any(axis=1))
            j = best[i]
        else:
            i, j = np.nonzero(near)
        i, j = a[i], b[j]
        if not closest:  # of the buckets that a pair shares, the first lists it
            keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
            first = np.argmax(keys[i] == keys[j], axis=1)
            own = keys[i, first] == table["key"][0].as_py()
            i, j = i[own], j[own]
        x, y = ids[i], ids[j]
        return pa.table({"hub": np.minimum(x, y), "member": np.maximum(x, y)})

    return run


@tidy
def remaining_pairs(buckets: DataFrame, classes: DataFrame, labels: DataFrame, alike: int, closest: bool) -> DataFrame:
    """Similar pairs of different components that share a bucket: ``hub, member``.

    With ``closest``, only the most similar partner of each class in each block.
    """
    rows = buckets.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"), "compared")
    per = rows.groupBy("key").agg(F.min("component").alias("main"), F.count("*").alias("n"), F.max("component").alias("other"), F.max("compared").alias("compared"))
    # Two classes that were compared with each other at the start have nothing more to find.
    per = per.where("main != other and (n > 2 or not compared)").select("key", "main", F.ceil(F.col("n") / BLOCK).alias("n_all"))
    rows = materialize(rows.drop("compared").join(per, "key"), "open-buckets")
    # The rest of a bucket, outside its main component, meets all its members, block by block.
    rest = rows.where("component != main")
    n_rest = rest.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("n_rest"))
    own = F.xxhash64("doc_id", F.lit("block"))
    left = rest.join(n_rest, "key").withColumn("i", F.pmod(own, "n_rest")).withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_all") - 1)))
    right = rows.join(n_rest, "key").withColumn("j", F.pmod(own, "n_all")).withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_rest") - 1)))
    columns = ["key", "i", "j", "doc_id", "component"]
    met = left.select(*columns, F.lit(True).alias("rest")).union(right.select(*columns, F.lit(False)))
    # Sketches are wide and join last; only the listing of all pairs needs the other buckets of a class.
    sketches = classes.select("doc_id", "n_shingles", *([] if closest else ["keys"]), *(F.get("sketch", F.lit(i)).alias(f"s{i}") for i in range(SKETCH_WORDS)))
    met = met.join(sketches, "doc_id")
    run = _similar_in_block(alike, closest)
    return met.groupBy("key", "i", "j").applyInArrow(run, "hub long, member long").distinct()


@tidy
def near_duplicates(docs: DataFrame, width: int = WIDTH, alike: int = ALIKE) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links of similar documents reach."""
    ship_by_value(__name__)
    ship_by_value(words.__name__)
    signed = materialize(sign(docs, width), "signed")
    first = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    members = materialize(signed.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left"), "classes")
    classes = signed.join(members.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    classes = materialize(classes.select("doc_id", "n_shingles", "keys", "sketch"), "sketches")
    keyed = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("_last")).where("hub != _last").drop("_last")
    least = F.min("hub").over(Window.partitionBy("doc_id"))
    buckets = materialize(keyed.join(shared, "key").withColumn("compared", (F.col("hub") != F.col("doc_id")) & (F.col("hub") == least)), "buckets")
    pairs = buckets.where("compared").select("hub", F.col("doc_id").alias("member")).distinct()
    candidates = buckets.select("doc_id").distinct()
    texts = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(candidates, "doc_id"), "texts")
    links = materialize(confirmed(pairs, texts, width, alike), "links")
    labels, closest = components(links), True
    while True:
        rest = remaining_pairs(buckets.select("key", "doc_id", "compared"), classes, labels, alike, closest)
        if rest.isEmpty():
            break
        more = materialize(confirmed(rest, texts, width, alike), "links")
        found = not more.isEmpty()
        if found:
            links = links.union(more)
            labels = components(links)
        if not closest:
            break
        closest = found
    return members.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are first of their group of near duplicates.

    One of repeated rows with the same id stays, and so do rows without an id.
    """
    # Copies grow with the documents, so their ids are never broadcast.
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    rows = docs.join(copies.hint("merge"), "doc_id", "left_anti")
    # The join has already brought the rows of an id together.
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return rows.withColumn("_place", place).where("_place = 1 or doc_id is null").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether the document stays."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
