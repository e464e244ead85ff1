"""Mix document sources to target weights by pivotal dependent rounding.

Every source gets a target in words: its weight's share of the mix, at most
``most`` times its own size, with what it can't take shared among the others.
All its documents start with the same, usually fractional, number of copies.
Pivotal rounding pairs two of them and moves words at random from one to the
other until one number is whole, which keeps the words of the source exactly
and each document's expected copies.  Blocks of documents are rounded side by
side and leave one fractional document each; these meet in further blocks,
as a reduction tree.  The last one of a source is rounded, and a document whose
size is nearest to the words this adds or takes away makes up for them.

Rows: null text and text without words have size 0 and take no part.  A null
source is a source of its own, last in order.  Repeated rows count each for
itself.  Reruns over the same rows agree, however they are partitioned.  An
empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.session import materialize, ship_by_value, tidy

#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Size of the mix and most copies of a document.
SHARE, MOST = 1.5, 2
#: Documents that are rounded together.
BLOCK = 1_000
N_WORDS = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source, source_no, n_docs, source_size, target`` from rows of ``source, size``.

    Sources fill up in the order in which they reach their limit, so one
    running sum tells what is left for the others.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = sources.withColumn("source_no", number).withColumn("weight", F.get(cycle, F.col("source_no") % len(weights)))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.withColumn(
        "level",  # words for each unit of weight once the sources before are full
        (share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    full = F.col("level") * F.col("weight") >= most * F.col("source_size")
    sources = sources.withColumn("full", full).withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
    target = F.when(F.col("full"), most * F.col("source_size")).otherwise(F.col("level") * F.col("weight")).cast("double")
    return sources.select("source", "source_no", "n_docs", "source_size", target.alias("target"))


def settle(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round ``chances`` to 0 or 1, all but that of one row, whose index follows (-1: none).

    The sum of size times chance stays as it is.
    """
    out = chances.copy()
    carried = -1
    draws = rng.random(len(sizes)).tolist()
    for i, (size, p) in enumerate(zip(sizes.tolist(), chances.tolist(), strict=True)):
        if carried < 0:
            carried, held, q = i, size, p
            continue
        to_carried, to_new = min(held * (1 - q), size * p), min(held * q, size * (1 - p))
        gain = to_carried if draws[i] * (to_carried + to_new) < to_new else -to_new
        full, empty = held * (1 - q), held * q
        p -= gain / size
        q = 1.0 if gain >= full else 0.0 if -gain >= empty else q + gain / held
        p = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        if 1e-9 < q < 1 - 1e-9:
            out[i] = p
        else:
            out[carried] = round(q)
            carried, held, q = (i, size, p) if 0 < p < 1 else (-1, 0, 0.0)
            if carried < 0:
                out[i] = p
    if carried >= 0:
        out[carried] = q
    return out, carried


def close(sizes: np.ndarray, rounded: np.ndarray, last: int) -> np.ndarray:
    """Round row ``last`` too and turn over the row that best keeps the sum."""
    out, best = rounded, np.inf
    for up in (0.0, 1.0):
        off = sizes[last] * (up - rounded[last])
        gaps = np.abs(np.where(rounded == float(off > 0), sizes, np.inf) - abs(off))
        gaps[last] = abs(off)  # turning over no other row
        i = int(np.argmin(gaps))
        if gaps[i] < best:
            best, out = gaps[i], rounded.copy()
            out[i] = 1 - round(rounded[i])
            out[last] = up
    return out


def _round_block(table: pa.Table) -> pa.Table:
    table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
    seed = [table["source_no"][0].as_py(), table["block"][0].as_py(), table["step"][0].as_py()]
    sizes, chances = table["size"].to_numpy().astype(float), table["chance"].to_numpy()
    taking = np.flatnonzero((chances > 0) & (chances < 1))
    rounded, last = settle(sizes[taking], chances[taking], np.random.default_rng(seed))
    if last >= 0 and table["blocks"][0].as_py() <= 1:
        rounded = close(sizes[taking], rounded, last)
    chances = chances.copy()
    chances[taking] = rounded
    return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances))


@tidy
def mix(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST, block: int = BLOCK) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every row of ``docs`` (doc_id, text, source)."""
    ship_by_value(__name__)
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(F.expr(N_WORDS), F.lit(0)).cast("long").alias("size"))
    sizes = materialize(sizes, "sizes")
    targets = source_targets(sizes, weights, share, most)
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.withColumn("each", each).select(
        "doc_id", "size", "source_size", "target", "source_no",
        F.floor("each").alias("whole"),
        F.when(F.col("size") > 0, F.col("each") - F.floor("each")).otherwise(0.0).alias("chance"),
        F.ceil(F.col("n_docs") / block).alias("blocks"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / block)).alias("block"),
        F.lit(0).alias("step"))
    blocks, done = -(-largest // block), []
    while True:
        rounded = rows.groupBy("source_no", "block").applyInArrow(_round_block, rows.schema)
        if blocks <= 1:
            done.append(rounded)
            break
        rounded = materialize(rounded, "rounded")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(rounded.where(~open_))
        rows = rounded.where(open_).withColumn("block", F.floor(F.col("block") / block)).withColumn("step", F.col("step") + 1)
        rows = rows.withColumn("blocks", F.ceil(F.col("blocks") / block))
        blocks = -(-blocks // block)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.round("chance")).cast("int")
    return out.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def repeated(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.

    Rows with one id are taken for equal and share its copies as evenly as
    whole numbers can.  Rows without an id are left out.
    """
    taken = mix(docs, weights, share, most).groupBy(F.col("doc_id").alias("_id")).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    rows = docs.join(taken.where("_copies > 0").hint("merge"), F.col("doc_id") == F.col("_id"))
    before = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")) - 1
    own = F.floor((F.col("_copies") + before) / F.col("_rows")).cast("int")
    rows = rows.withColumn("_own", own).where("_own > 0")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_own"))).select(docs.columns)


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    rows = mix(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
