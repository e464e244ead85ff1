"""Approximate reports: distinct players, stat percentiles and frequent names.

All three aggregate map-side and merge small partial states, so no group's
raw values are ever gathered in one task: HLL sketches for distinct counts,
Greenwald-Khanna summaries (``percentile_approx``) for percentiles, and a
two-phase count for frequent names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.functions.text import normalize_name
from turfstat.plans import fantasy, feed
from turfstat.plans.crosssource import SiteData
from turfstat.plans.site import player_names
from turfstat.plans.specs import PLAYER_SPECS

# HLL precision: 2^16 registers, about 0.4% relative error, and small
# cardinalities are counted exactly while the sketch is in its sparse form.
HLL_LG_K = 16


def _hll(col) -> F.Column:
    return F.call_function("hll_sketch_estimate", F.call_function("hll_sketch_agg", col, F.lit(HLL_LG_K)))


def approx_distinct_players(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct players per league and source over all crawls."""
    fan = fantasy.elements(fantasy.payloads(spark, base)).select("league", F.col("code").cast("string").alias("v"))
    fan = fan.withColumn("source", F.lit("fantasy"))
    site = SiteData(spark, base, ("stats",))
    ps = site.dataset("playerstandard", usable_only=True)
    st = ps.select("league", normalize_name(F.col("Player")).alias("v"), F.lit("site").alias("source"))
    rec = feed.records(feed.batches(spark, base))
    fd = rec.select("league", F.col("_rec").getItem("id").alias("v"), F.lit("feed").alias("source"))
    allv = fan.unionByName(st).unionByName(fd).filter(F.col("v").isNotNull())
    return allv.groupBy("league", "source").agg(_hll(F.col("v")).cast("bigint").alias("n_approx"))


PERCENTILE_ACCURACY = 10_000


def approx_stat_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50/p90/p99 of per-90 goals and expected goals by league and position family."""
    site = SiteData(spark, base, ("stats",))
    ps = site.dataset("playerstandard", usable_only=True)
    ps = ps.filter((F.col("Min") >= 900) & F.col("Pos").isNotNull())
    ps = ps.withColumn("family", F.split(F.col("Pos"), ",").getItem(0))
    q = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    g = ps.groupBy("league", "family").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("G90", q, PERCENTILE_ACCURACY).alias("_g"),
        F.percentile_approx("xG90", q, PERCENTILE_ACCURACY).alias("_x"),
    )
    return g.select(
        "league", "family", "n_rows",
        F.col("_g")[0].alias("g90_p50"), F.col("_g")[1].alias("g90_p90"), F.col("_g")[2].alias("g90_p99"),
        F.col("_x")[0].alias("xg90_p50"), F.col("_x")[1].alias("xg90_p90"), F.col("_x")[2].alias("xg90_p99"),
    )


def approx_frequent_names(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The name keys found in the most usable stat pages.

    Counts are exact: (doc_id, key) pairs are de-duplicated on their own
    hash partitioning, then counted per key with map-side partial sums, so
    a name on a third of all pages costs one partial count per task.  Only
    the ``k`` best keys are kept.
    """
    site = SiteData(spark, base)
    names = player_names(site.parsed(*(spec.kind for spec in PLAYER_SPECS)), PLAYER_SPECS, usable_only=True)
    names = names.select("doc_id", normalize_name(F.col("Player")).alias("name_key"))
    pairs = names.filter(F.col("name_key").isNotNull() & (F.col("name_key") != "")).distinct()
    counts = pairs.groupBy("name_key").agg(F.count(F.lit(1)).alias("est_docs"))
    return counts.orderBy(F.col("est_docs").desc(), F.col("name_key").asc()).limit(k)
