"""Delete later copies of line runs that repeat within or across documents.

Documents are sequences of lines (blank ones aside).  Prefix doubling ranks
every suffix of these sequences by its first 1, 2, 4, ... lines: the ranks of
two neighbouring halves, sorted over the cluster, give the rank of the whole.
Two overlapping ranks identify the interval of suffixes that have a prefix of
any given length in common.  Each line starts and ends a shortest run of
``least_words`` words; where such a run's interval holds several suffixes, all
but the first in order of doc_id and line are deleted.  Together these runs
cover exactly the maximal repeated runs of that size, so doubling can stop at
their number of lines, however long the repeated passages are.

Everything is made of DataFrame functions.  Lines that occur once can't be in
a repeated run and leave first; very common lines are only ever counted,
joined and ranked once for all their rows.

Rows: null text stays null; a text whose lines all go becomes empty, and its
row stays.  Rows with a null doc_id stay as they are.  Repeated rows with one
id are judged as one document.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.session import materialize, tidy

#: Words from which a repeated run is deleted.
LEAST_WORDS = 50
N_WORDS = r"regexp_count(line, '[^\\x20\\x09-\\x0D]+')"


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, at, line_key, n_words`` of non-blank lines that occur more than once."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", F.xxhash64("line").alias("line_key"), F.expr(N_WORDS).alias("n_words")).where("n_words > 0")
    lines = lines.dropDuplicates(["doc_id", "line_no"])
    lines = lines.withColumn("at", F.row_number().over(Window.partitionBy("doc_id").orderBy("line_no")))
    lines = materialize(lines, "lines")
    common = lines.groupBy("line_key").count().where("count > 1").select("line_key")
    return materialize(lines.join(common, "line_key"), "repeated-lines")


def prefix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """``level, doc_id, at, rank``: rank of the 2**level lines from ``at`` on, where they occur again."""
    ranks = lines.select("doc_id", "at", F.col("line_key").alias("rank"))
    levels, size, level = ranks.select(F.lit(0).alias("level"), "*"), 1, 0
    while 2 * size <= longest:
        halves = ranks.join(ranks.select("doc_id", (F.col("at") - size).alias("at"), F.col("rank").alias("next")), ["doc_id", "at"])
        halves = materialize(halves, "halves")
        again = halves.groupBy("rank", "next").count().where("count > 1")
        # Row numbers of the sorted pairs are in their order over all partitions.
        order = again.repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
        order = materialize(order.select("rank", "next", F.monotonically_increasing_id().alias("whole")), "ranks")
        ranks = materialize(halves.join(order, ["rank", "next"]).select("doc_id", "at", F.col("whole").alias("rank")), "suffixes")
        size, level = 2 * size, level + 1
        levels = levels.union(ranks.select(F.lit(level), "*"))
    return levels


def shortest_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """``doc_id, start, n``: runs of at least so many words that would have fewer without their last or first line."""
    stretch = F.col("at") - F.row_number().over(Window.partitionBy("doc_id").orderBy("at"))
    lines = lines.select("doc_id", "at", "n_words", stretch.alias("stretch"))
    near = Window.partitionBy("doc_id", "stretch").orderBy("at")

    def enough(counts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"))
        total = F.aggregate(counts, zero, lambda a, x: F.when(a["words"] >= least_words, a).otherwise(
            F.struct((a["words"] + x).cast("int").alias("words"), (a["n"] + 1).alias("n"))))
        return F.when(total["words"] >= least_words, total["n"])

    after = F.collect_list("n_words").over(near.rowsBetween(0, least_words - 1))
    before = F.reverse(F.collect_list("n_words").over(near.rowsBetween(1 - least_words, 0)))
    lines = lines.select("doc_id", "at", after.alias("after"), before.alias("before"))
    runs = lines.select("doc_id", "at", enough(F.col("after")).alias("n"), enough(F.col("before")).alias("m"))
    starts = runs.select("doc_id", F.col("at").alias("start"), "n").union(runs.select("doc_id", F.col("at") - F.col("m") + 1, "m"))
    return starts.where("n is not null").distinct()


@tidy
def later_copies(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, lines``: the numbers of the lines (from 0) that belong to later copies of repeated runs."""
    lines = repeated_lines(docs)
    runs = materialize(shortest_runs(lines, least_words), "runs")
    longest = runs.agg(F.max("n")).first()[0] or 1
    ranks = prefix_ranks(lines, longest)
    level = F.floor(F.log2("n") + 1e-9).cast("int")
    runs = runs.withColumn("level", level).withColumn("at", F.col("start"))
    runs = runs.join(ranks, ["level", "doc_id", "at"]).withColumnRenamed("rank", "head")
    runs = runs.withColumn("at", (F.col("start") + F.col("n") - F.pow(F.lit(2), "level")).cast("int"))
    runs = materialize(runs.join(ranks, ["level", "doc_id", "at"]).select("doc_id", "start", "n", "head", F.col("rank").alias("tail")), "intervals")
    place = F.struct("doc_id", "start")
    first = runs.groupBy("n", "head", "tail").agg(F.min(place).alias("first"))
    later = runs.join(first, ["n", "head", "tail"]).where(place != F.col("first"))
    gone = later.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at")).distinct()
    return lines.join(gone, ["doc_id", "at"]).groupBy("doc_id").agg(F.collect_list("line_no").alias("lines"))


def without_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``; ``n_chars``, if there, follows."""
    found = later_copies(docs, least_words).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_gone"))
    # These rows grow with the documents, so they are never broadcast.
    rows = docs.join(found.hint("merge"), F.col("doc_id") == F.col("_id"), "left")
    wanted = F.map_from_arrays("_gone", "_gone")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.map_contains_key(wanted, i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return rows.select(docs.columns)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without later copies of repeated passages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return without_repeated_runs(docs).select("doc_id", "text", "n_chars")
