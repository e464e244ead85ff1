"""Document-level reports: quarantine, catalog, latest documents, duplicates,
crawl completeness, landing latency and page layout monitoring.

Everything here works on narrow document columns.  Whether a document is usable
comes from :mod:`turfstat.plans.documents`, which examines each one once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.operators import headers as H
from turfstat.operators.relational import latest_per_group
from turfstat.plans.documents import landed_documents
from turfstat.plans.site import parse_pages
from turfstat.plans.specs import SITE_SPECS
from turfstat.sources.landed import (
    CRAWL_TABLES,
    FANTASY,
    PAGE_KINDS,
    STAT_PAGES,
    XG,
    broadcast_if_small,
    competitions,
    read_table,
    stat_pages,
)

QUARANTINE_COLUMNS = ["source", "doc_id", "snapshot_id", "league", "season", "kind", "http_status", "reason"]


def stat_page_reasons(parsed: DataFrame, *extra: str) -> DataFrame:
    """Quarantine rows (and ``extra`` columns) of the unusable ones among parsed stat pages."""
    return parsed.where("reason is not null").select(F.lit(STAT_PAGES).alias("source"), *QUARANTINE_COLUMNS[1:], *extra)


def json_reasons(docs: DataFrame, source: str, *extra: str) -> DataFrame:
    """Quarantine rows (and ``extra`` columns) of payloads or batches whose body is not the expected JSON."""
    return docs.filter(~F.col("json_ok")).select(
        F.lit(source).alias("source"),
        "doc_id",
        "snapshot_id",
        "league",
        "season",
        F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("int").alias("http_status"),
        F.lit("malformed_json").alias("reason"),
        *extra,
    )


def quarantine(parsed: DataFrame, payloads: DataFrame, batches: DataFrame) -> DataFrame:
    """All unusable documents with the first reason that applies."""
    return stat_page_reasons(parsed).unionByName(json_reasons(payloads, FANTASY)).unionByName(json_reasons(batches, XG))


def quarantine_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every landed document no dataset can use, with its first failing check."""
    return landed_documents(spark, base).where("reason is not null").select(*QUARANTINE_COLUMNS)


def _landings(spark: SparkSession, base: str, source: str) -> DataFrame:
    """League and times of the distinct documents of one crawl table."""
    rows = read_table(spark, base, source).select("doc_id", "league", "fetched_at", "landed_at")
    return rows.dropDuplicates(["doc_id"]).withColumn("source", F.lit(source))


def document_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct landed document with its size, landing copies and usability."""
    return landed_documents(spark, base).select(
        "source", "doc_id", "snapshot_id", "league", "season", "kind", "fetched_at", "landed_at",
        "http_status", "n_bytes", "copies", F.col("reason").isNull().alias("usable"),
    )


def latest_documents(spark: SparkSession, base: str) -> DataFrame:
    """Newest usable document per league, season, source and page kind."""
    cat = document_catalog(spark, base)
    keys = ["source", "league", "season", "kind"]
    counts = cat.groupBy(*keys).agg(
        F.sum(F.col("usable").cast("bigint")).alias("n_usable"), F.count(F.lit(1)).alias("n_all")
    )
    newest = latest_per_group(cat.filter("usable"), keys)
    return newest.join(counts, [newest[k].eqNullSafe(counts[k]) for k in keys]).select(
        *[newest[k] for k in keys], "doc_id", "snapshot_id", "fetched_at", "n_usable", "n_all"
    )


def duplicate_landings(spark: SparkSession, base: str) -> DataFrame:
    """Scopes and kinds holding more than one landed row."""
    out = None
    for source in CRAWL_TABLES:
        rows = read_table(spark, base, source)
        is_page = source == STAT_PAGES
        narrow = rows.select(
            "doc_id", "league", "season", "snapshot_id",
            (F.col("kind") if is_page else F.lit(None).cast("string")).alias("kind"),
            (F.col("http_status") if is_page else F.lit(None).cast("int")).alias("http_status"),
        )
        g = narrow.groupBy("league", "season", "snapshot_id", "kind").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("doc_id").alias("n_docs"),
            F.array_sort(F.collect_set("http_status")).alias("statuses"),
        )
        g = g.filter("n_rows > 1").select(
            F.lit(source).alias("source"), "league", "season", "snapshot_id", "kind", "n_rows", "n_docs",
            # Rows with one doc_id are copies of each other, so every row beyond
            # the first of its doc_id repeats an earlier row.
            (F.col("n_rows") - F.col("n_docs")).alias("n_identical"),
            F.col("statuses").cast("array<int>").alias("statuses"),
        )
        out = g if out is None else out.unionByName(g)
    return out


def crawl_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl scope: usable page kinds and feeds against the competition's coverage."""
    cat = document_catalog(spark, base)
    scope = ["snapshot_id", "league", "season"]
    all_kinds = F.array(*[F.lit(k) for k in sorted(PAGE_KINDS)])
    per_scope = cat.groupBy(*scope).agg(
        F.array_sort(
            F.collect_set(F.when((F.col("source") == STAT_PAGES) & F.col("usable"), F.col("kind")))
        ).alias("_kinds"),
        F.max((F.col("source") == FANTASY) & F.col("usable")).alias("fantasy_ok"),
        F.max((F.col("source") == XG) & F.col("usable")).alias("xg_ok"),
    )
    per_scope = per_scope.withColumn("_kinds", F.array_intersect(F.col("_kinds"), all_kinds))
    comps = broadcast_if_small(
        competitions(spark, base).select(F.col("code").alias("league"), "has_fantasy", "has_xg_feed")
    )
    out = per_scope.join(comps, "league", "left")
    n_kinds = F.size("_kinds")
    feeds_ok = (~F.coalesce(F.col("has_fantasy"), F.lit(False)) | F.col("fantasy_ok")) & (
        ~F.coalesce(F.col("has_xg_feed"), F.lit(False)) | F.col("xg_ok")
    )
    return out.select(
        *scope,
        n_kinds.cast("int").alias("n_kinds"),
        F.array_sort(F.array_except(all_kinds, F.col("_kinds"))).alias("missing_kinds"),
        "fantasy_ok",
        "xg_ok",
        ((n_kinds == len(PAGE_KINDS)) & feeds_ok).alias("complete"),
    )


def landing_latency(spark: SparkSession, base: str) -> DataFrame:
    """Fetch-to-landing delay per source and league, with the lower median.

    The median is exact and computed from a histogram of delays: the
    per-(source, league, delay) counts are pre-aggregated map-side, so no
    group's raw values are ever collected into one task.
    """
    docs = None
    for source in CRAWL_TABLES:
        d = _landings(spark, base, source)
        docs = d if docs is None else docs.unionByName(d)
    micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    docs = docs.withColumn("_micros", micros).withColumn("delay", F.expr("_micros div 1000000")).withColumn("late", F.col("delay") > 86_400)
    keys = ["source", "league"]
    summary = docs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.col("late").cast("bigint")).alias("n_late"),
        F.max("delay").alias("max_delay"),
        F.max("fetched_at").alias("last_fetched"),
    )
    hist = docs.groupBy(*keys, "delay").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_n").over(w)).join(summary.select(*keys, "n_docs"), keys)
    median = hist.filter(F.col("_cum") * 2 >= F.col("n_docs")).groupBy(*keys).agg(F.min("delay").alias("median_delay"))
    return summary.join(median, keys).select(
        "source", "league", "n_docs", "n_late", "median_delay", "max_delay", "last_fetched"
    )


def page_table_census(spark: SparkSession, base: str) -> DataFrame:
    """Every table of every whole stat page: position, size, labels, commented."""
    parsed = parse_pages(stat_pages(spark, base))
    t = parsed.select("doc_id", "kind", "league", "season", F.posexplode("tables").alias("table_idx", "_t"))
    labels = F.coalesce(F.col("_t.labels"), F.array().cast("array<string>"))
    return t.select(
        "doc_id", "kind", "league", "season",
        F.col("table_idx").cast("int"),
        F.size(F.filter(F.col("_t.rows"), lambda r: ~(r == labels))).cast("bigint").alias("n_rows"),
        F.size(labels).cast("int").alias("n_cols"),
        labels.alias("labels"),
        F.col("_t.commented").alias("commented"),
    )


def label_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct header layouts per page kind and table position, with unmapped labels."""
    census = page_table_census(spark, base).filter(F.col("table_idx") <= 2)
    g = census.groupBy("kind", "table_idx", "labels").agg(
        F.countDistinct("doc_id").alias("n_docs"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    unmapped = F.array().cast("array<string>")
    for spec in SITE_SPECS:
        if spec.positional:
            continue
        kept = H.drop_labels(F.col("labels"), spec.drop)
        suffixed = H.suffix_duplicate_labels(kept)
        keys = F.array(*[F.lit(k) for k in spec.rename])
        spec_unmapped = F.filter(suffixed, lambda x: ~F.array_contains(keys, x))
        unmapped = F.when(
            (F.col("kind") == spec.kind) & (F.col("table_idx") == spec.table_idx), spec_unmapped
        ).otherwise(unmapped)
    return g.select("kind", "table_idx", "labels", "n_docs", "first_season", "last_season", unmapped.alias("unmapped"))


def alias_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Alias entries that repeat or contradict each other."""
    aliases = read_table(spark, base, "name_aliases")
    key = F.lower(F.trim(F.col("alias")))
    g = aliases.groupBy("comp_id", "source", key.alias("alias_key")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.array_sort(F.collect_set("canonical")).alias("canonicals"),
        F.min("created_at").alias("first_created"),
    )
    return g.filter("n_entries > 1").select(
        "comp_id", "source", "alias_key", "n_entries", "canonicals",
        (F.size("canonicals") > 1).alias("conflict"), "first_created",
    )


# DuckDB SQL stating what ``duplicate_landings`` returns.
DUPLICATE_LANDINGS_SQL = """
WITH rows AS (
  SELECT 'stat_pages' AS source, league, season, snapshot_id, kind, doc_id, http_status FROM stat_pages
  UNION ALL
  SELECT 'fantasy_payloads', league, season, snapshot_id, NULL, doc_id, NULL FROM fantasy_payloads
  UNION ALL
  SELECT 'xg_batches', league, season, snapshot_id, NULL, doc_id, NULL FROM xg_batches
)
SELECT source, league, season, snapshot_id, kind, count(*) AS n_rows, count(DISTINCT doc_id) AS n_docs,
       count(*) - count(DISTINCT doc_id) AS n_identical,
       coalesce(list_sort(list_distinct(list(http_status) FILTER (WHERE http_status IS NOT NULL))), []) AS statuses
FROM rows
GROUP BY source, league, season, snapshot_id, kind
HAVING count(*) > 1
"""

# DuckDB SQL stating what ``landing_latency`` returns.
LANDING_LATENCY_SQL = """
WITH docs AS (
  SELECT DISTINCT 'stat_pages' AS source, doc_id, league, fetched_at, landed_at FROM stat_pages
  UNION ALL
  SELECT DISTINCT 'fantasy_payloads', doc_id, league, fetched_at, landed_at FROM fantasy_payloads
  UNION ALL
  SELECT DISTINCT 'xg_batches', doc_id, league, fetched_at, landed_at FROM xg_batches
), d AS (
  SELECT *, CAST(epoch(landed_at) AS BIGINT) - CAST(epoch(fetched_at) AS BIGINT) AS delay FROM docs
)
SELECT source, league, count(*) AS n_docs, sum(CASE WHEN delay > 86400 THEN 1 ELSE 0 END) AS n_late,
       quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay, max(fetched_at) AS last_fetched
FROM d GROUP BY source, league
"""

# DuckDB SQL stating what ``alias_conflicts`` returns.
ALIAS_CONFLICTS_SQL = """
SELECT comp_id, source, lower(trim(alias)) AS alias_key, count(*) AS n_entries,
       list_sort(list_distinct(list(canonical))) AS canonicals,
       count(DISTINCT canonical) > 1 AS conflict, min(created_at) AS first_created
FROM name_aliases
GROUP BY comp_id, source, lower(trim(alias))
HAVING count(*) > 1
"""
