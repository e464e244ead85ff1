"""Deal documents into shards that all have the mixture of sources of the whole.

Within each source, rows are shuffled by a seeded hash and ranked.  A row's
rank as a fraction of its source's size tells where in the whole it belongs:
sorted by that fraction, sources interleave in proportion, so any stretch of
the order holds each source's share to within a few rows.  The order is cut
into shards whose numbers of rows differ by one at most.

Ranks need no sort of a whole source or table.  Rows fall into small buckets
of the hash, and later of the fraction; counts of the buckets before, added to
the rank within the bucket, give the rank.  Hot sources have as many buckets
as the table, and only narrow rows are shuffled.

Rows: every row gets a place.  A null source is a source of its own.  Null texts
have no bytes.  Rows with one doc_id are told apart by their size and checksum;
rows that agree in all of these are interchangeable and meet in one bucket.
Reruns over the same rows agree, however they are partitioned.  An empty table
gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.session import materialize, tidy

SHARDS, SEED = 24, 17
#: Rows of a bucket that is ranked in one go, on average.
BUCKET = 10_000
#: Bytes a document takes in a shard besides its text.
OVERHEAD = 8


def fraction(*columns: Column) -> Column:
    """A number from 0 up to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def ranked(rows: DataFrame, by: str, ties: list[str], n_buckets: int, group: str | None = None) -> DataFrame:
    """``rows`` with ``rank`` (from 0) in order of ``by``, a number from 0 up to 1, then ``ties``; and ``total``, the number ranked.

    With ``group``, each of its values is ranked for itself.
    """
    key = F.struct(*([group] if group else []), F.least(F.floor(F.col(by) * n_buckets), F.lit(n_buckets - 1)).alias("bucket"))
    rows = rows.withColumn("key", key)
    counts = rows.groupBy("key").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*([f"key.{group}"] if group else []))
    counts = counts.select("key", (F.sum("n").over(whole.orderBy("key.bucket")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("total"))
    within = F.row_number().over(Window.partitionBy("key").orderBy(by, *ties)) - 1
    return rows.withColumn("within", within).join(counts, "key").withColumn("rank", F.col("before") + F.col("within")).drop("key", "before", "within")


@tidy
def in_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, text_crc32, shard, slot`` for every row of ``docs`` (doc_id, text, source).

    Slots number the rows of a shard from 0 without gaps.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    own = ["doc_id", "size", "text_crc32"]
    rows = materialize(rows.withColumn("draw", fraction(F.lit(seed), *map(F.col, own))), "sizes")
    n_buckets = max(1, -(-rows.count() // BUCKET))
    rows = ranked(rows, "draw", own, n_buckets, "source")
    # Each source starts at a place of its own, or those with one row would all meet in the middle.
    place = (F.col("rank") + fraction(F.lit(seed), F.col("source"))) / F.col("total")
    rows = materialize(rows.select("source", *own, place.alias("place")), "places")
    rows = ranked(rows, "place", ["source", *own], n_buckets)
    rows = rows.withColumn("shard", F.expr(f"int(rank * {shards} div total)"))
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return rows.select("doc_id", "source", "size", "text_crc32", "shard", (F.col("rank") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write whole documents to a folder for each shard, in order of their slots; ``doc_id`` must be unique."""
    rows = docs.join(in_shards(docs, shards, seed).select("doc_id", "shard", "slot"), "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document; shards hold equally many rows."""
    rows = in_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
