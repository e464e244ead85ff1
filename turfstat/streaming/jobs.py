"""Structured Streaming versions of the ingest jobs.

The crawl tables are read as file streams.  Two patterns are used:

* **Spark-managed state**: per-key latest values (prices, feed records)
  and per-day volumes are streaming aggregations; the state store keeps
  the per-key maximum of ``(fetched_at, doc_id, ...)`` across micro-batches,
  so a late document with an older ``fetched_at`` can never win.  Each
  micro-batch's changed keys are upserted into a serving table.
* **Idempotent sinks**: jobs that must see each document once (dataset
  ingest, quarantine, crawl completion) write each micro-batch to a folder
  named by its batch id and skip documents already present in earlier
  batches.  A batch replayed after a restart overwrites its own folder, so
  nothing is lost or repeated.

Every job runs with ``trigger(availableNow=True)`` and a checkpoint under
the session's checkpoint folder, then returns the serving table as a batch
DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.functions.text import scale_value
from turfstat.plans import catalog, fantasy, feed
from turfstat.plans.refresh import DATASET_ORDER
from turfstat.plans.site import dataset_rows, parse_pages
from turfstat.plans.specs import SITE_SPECS
from turfstat.session import concurrently, scratch_dir
from turfstat.sinks.publish import path_exists
from turfstat.sources.json_docs import json_collections, json_records
from turfstat.sources.landed import CRAWL_TABLES, FANTASY, PAGE_KINDS, SCOPE, STAT_PAGES, XG, body_column, place_in_files, utf8_length


def read_stream(spark: SparkSession, base: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A crawl table as a file stream (new files are picked up as they land)."""
    path = f"{base.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{base.rstrip('/')}/{table}*.parquet").withColumn("_place", place_in_files())


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], work: str, mode: str = "append") -> None:
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .option("checkpointLocation", f"{work}/checkpoint")
        .start()
    )
    q.awaitTermination()


def _batch_folders(spark: SparkSession, root: str) -> DataFrame | None:
    return spark.read.parquet(root) if path_exists(spark, root) else None


def _upsert(spark: SparkSession, root: str, batch_id: int, rows: DataFrame, keys: list[str]) -> None:
    """Write a new version of a serving table: previous rows of other keys plus ``rows``.

    Versions are folders ``v=<batch_id>``; a replayed batch rewrites its
    own version from the version before it.
    """
    prev_versions = []
    if path_exists(spark, root):
        fs_listing = spark.read.parquet(root).select("v").distinct().collect()
        prev_versions = sorted(r["v"] for r in fs_listing if r["v"] < batch_id)
    out = rows
    if prev_versions:
        prev = spark.read.parquet(f"{root}/v={prev_versions[-1]}")
        out = prev.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    out.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


def _latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version below ``root``; it may have no rows."""
    versions = [int(v) for f in spark.read.parquet(root).inputFiles() for v in re.findall(r"/v=(\d+)/", f)]
    return spark.read.parquet(f"{root}/v={max(versions)}")


# --- per-key latest state ---------------------------------------------------------


def stream_latest_prices(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Latest price per fantasy player and league season, maintained as payloads stream in."""
    work = work or scratch_dir(spark, "stream-prices")
    docs = read_stream(spark, base, FANTASY).select(*fantasy.DOC_COLUMNS, "body")
    docs = json_collections(docs, "body", {"elements": "struct<code:bigint, now_cost:bigint>"}).filter("json_ok")
    el = docs.select("league", "season", "fetched_at", "doc_id", F.posexplode("elements").alias("_i", "_e"))
    el = el.filter(F.col("_e.code").isNotNull())
    # first element of a code within a payload wins: order by position, descending so max picks the first
    cand = F.struct(
        F.col("fetched_at"), F.col("doc_id"), (-F.col("_i")).alias("_neg_idx"),
        scale_value(F.col("_e.now_cost")).alias("now_cost"),
    )
    state = el.groupBy("league", "season", F.col("_e.code").alias("code")).agg(F.max(cand).alias("_best"))
    out_cols = [
        "league", "season", "code", F.col("_best.now_cost").alias("now_cost"),
        F.col("_best.fetched_at").alias("fetched_at"), F.col("_best.doc_id").alias("doc_id"),
    ]
    serving = f"{work}/serving"

    def sink(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, serving, batch_id, batch.select(*out_cols), ["league", "season", "code"])

    _run(state, sink, work, mode="update")
    return _latest_version(spark, serving).drop("v")


XG_LATEST_KEYS = ("player_name", "team_title", "games", "time", "goals", "xG")


def stream_xg_latest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Latest feed record per player id and league season, maintained as batches stream in."""
    work = work or scratch_dir(spark, "stream-xg")
    docs = json_records(read_stream(spark, base, XG).select(*feed.DOC_COLUMNS, "body"), "body").filter("json_ok")
    rec = docs.select("league", "season", "fetched_at", "doc_id", F.posexplode("records").alias("_i", "_r"))
    rec = rec.filter(F.col("_r").getItem("id").isNotNull())
    cand = F.struct(
        F.col("fetched_at"), F.col("doc_id"), (-F.col("_i")).alias("_neg_idx"),
        *[F.col("_r").getItem(k).alias(k) for k in XG_LATEST_KEYS],
    )
    state = rec.groupBy("league", "season", F.col("_r").getItem("id").alias("id")).agg(F.max(cand).alias("_best"))
    out_cols = ["league", "season", "id"] + [F.col(f"_best.{k}").alias(k) for k in XG_LATEST_KEYS] + [
        F.col("_best.fetched_at").alias("fetched_at"), F.col("_best.doc_id").alias("doc_id"),
    ]
    serving = f"{work}/serving"

    def sink(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, serving, batch_id, batch.select(*out_cols), ["league", "season", "id"])

    _run(state, sink, work, mode="update")
    return _latest_version(spark, serving).drop("v")


# --- daily volume with late data ----------------------------------------------------


def _landing_stream(spark: SparkSession, base: str, source: str) -> DataFrame:
    s = read_stream(spark, base, source)
    return s.select(
        F.lit(source).alias("source"), "doc_id", "fetched_at", "landed_at",
        F.coalesce(utf8_length(F.col(body_column(source))), F.lit(0)).alias("n_bytes"),
    )


def stream_daily_volume(spark: SparkSession, base: str, work: str | None = None, lateness: str = "31 days") -> DataFrame:
    """Documents fetched per source and UTC day, from streams with late arrivals.

    The watermark on ``fetched_at`` allows ``lateness`` before a day's
    state may be dropped; de-duplication of landing copies uses the same
    watermark, so state stays bounded.
    """
    work = work or scratch_dir(spark, "stream-volume")
    s = None
    for source in CRAWL_TABLES:
        d = _landing_stream(spark, base, source)
        s = d if s is None else s.unionByName(d)
    s = s.withWatermark("fetched_at", lateness).dropDuplicatesWithinWatermark(["source", "doc_id"])
    late = ((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) > 86_400_000_000).cast("bigint")
    agg = s.groupBy("source", F.window("fetched_at", "1 day").alias("_w")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("n_bytes").cast("bigint")).alias("n_bytes"), F.sum(late).alias("n_late")
    )
    out_cols = ["source", F.to_date(F.col("_w.start")).alias("day"), "n_docs", "n_bytes", "n_late"]
    serving = f"{work}/serving"

    def sink(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, serving, batch_id, batch.select(*out_cols), ["source", "day"])

    _run(agg, sink, work, mode="update")
    return _latest_version(spark, serving).drop("v")


# --- idempotent per-batch sinks -------------------------------------------------------


def _new_docs(spark: SparkSession, registry: str, batch_id: int, docs: DataFrame, source: str) -> DataFrame:
    """Documents of this batch that no earlier batch registered, each from one of its places.

    The new ids are registered first: a replayed batch overwrites its own
    entry and looks at earlier batches only.  Read back, the list has a known
    size, so Spark can broadcast it and needn't shuffle bodies.
    """
    chosen = docs.groupBy("doc_id").agg(F.min("_place").alias("_chosen"))
    seen = _batch_folders(spark, registry)
    if seen is not None:
        chosen = chosen.join(seen.filter((F.col("batch") < batch_id) & (F.col("src") == source)).select("doc_id"), "doc_id", "left_anti")
    path = f"{registry}/batch={batch_id}/src={source}"
    chosen.write.mode("overwrite").parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id").where("_place = _chosen").drop("_place", "_chosen")


def stream_quarantine(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Unusable documents flagged as they land, each (source, doc_id) once."""
    work = (work or scratch_dir(spark, "stream-quarantine")).rstrip("/")
    flags = f"{work}/flags"
    registry = f"{work}/registry"

    def make_sink(source: str):
        def sink(batch: DataFrame, batch_id: int) -> None:
            docs = _new_docs(spark, registry, batch_id, batch, source)
            if source == STAT_PAGES:
                reasons = catalog.stat_page_reasons(parse_pages(docs), "landed_at")
            elif source == FANTASY:
                reasons = catalog.json_reasons(fantasy_docs(docs), FANTASY, "landed_at")
            else:
                reasons = catalog.json_reasons(json_records(docs, "body"), XG, "landed_at")
            reasons = reasons.select("source", "doc_id", "reason", F.col("landed_at").alias("flagged_at"))
            reasons.write.mode("overwrite").parquet(f"{flags}/src={source}/batch={batch_id}")

        return sink

    for source in CRAWL_TABLES:
        _run(read_stream(spark, base, source), make_sink(source), f"{work}/{source}")
    out = spark.read.parquet(flags)
    return out.select("source", "doc_id", "reason", "flagged_at")


def fantasy_docs(docs: DataFrame) -> DataFrame:
    return json_collections(docs, "body", {"elements": fantasy.ELEMENT_TYPE}, required=("elements",))


def stream_dataset_ingest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The fifteen datasets built continuously as documents land (names as given).

    Each micro-batch appends the rows of its new documents to every dataset
    table (in a folder named by the batch id), and routes unusable
    documents to the quarantine table.  Returns rows per table.
    """
    work = (work or scratch_dir(spark, "stream-ingest")).rstrip("/")
    tables = f"{work}/tables"
    registry = f"{work}/registry"

    def write(name: str, df: DataFrame, source: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{tables}/{name}/src={source}/batch={batch_id}")

    def make_sink(source: str):
        def sink(batch: DataFrame, batch_id: int) -> None:
            docs = _new_docs(spark, registry, batch_id, batch, source)
            if source == STAT_PAGES:
                parsed_path = f"{work}/parsed/batch={batch_id}"
                parse_pages(docs).write.mode("overwrite").parquet(parsed_path)
                parsed = spark.read.parquet(parsed_path)
                concurrently(spark, lambda spec: write(spec.name, dataset_rows(parsed, spec), source, batch_id), SITE_SPECS)
                write("quarantine", catalog.stat_page_reasons(parsed), source, batch_id)
            elif source == FANTASY:
                pdocs = fantasy_docs_full(docs)
                write("players_fpl", fantasy.elements(pdocs).select(*fantasy.PLAYERS_FPL_COLUMNS), source, batch_id)
                write("quarantine", catalog.json_reasons(pdocs, FANTASY), source, batch_id)
            else:
                bdocs = json_records(docs, "body")
                write("players_understat", feed.record_columns(feed.records(bdocs)), source, batch_id)
                write("quarantine", catalog.json_reasons(bdocs, XG), source, batch_id)

        return sink

    for source in CRAWL_TABLES:
        _run(read_stream(spark, base, source), make_sink(source), f"{work}/{source}")
    rows = []
    for name in list(DATASET_ORDER) + ["quarantine"]:
        path = f"{tables}/{name}"
        rows.append((name, ingested(spark, work, name).count() if path_exists(spark, path) else 0))
    return spark.createDataFrame(rows, "table string, n_rows bigint")


def ingested(spark: SparkSession, work: str, name: str) -> DataFrame:
    """A table that :func:`stream_dataset_ingest` keeps; columns that the feed added later are null in earlier rows."""
    return spark.read.option("mergeSchema", True).parquet(f"{work}/tables/{name}").drop("src", "batch")


def fantasy_docs_full(docs: DataFrame) -> DataFrame:
    return json_collections(
        docs,
        "body",
        {"elements": fantasy.ELEMENT_TYPE, "teams": fantasy.TEAM_TYPE, "element_types": fantasy.POSITION_TYPE},
        required=("elements",),
    )


def stream_snapshot_completion(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Crawls announced once a usable page of each of the eleven kinds has landed."""
    work = (work or scratch_dir(spark, "stream-completion")).rstrip("/")
    firsts = f"{work}/first_usable"

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Copies landed at the same time, so they needn't be removed.
        usable = parse_pages(batch).where("reason is null")
        per_kind = usable.groupBy(*SCOPE, "kind").agg(F.min("landed_at").alias("first_landed"))
        _upsert_min(spark, firsts, batch_id, per_kind)

    _run(read_stream(spark, base, STAT_PAGES), sink, work)
    state = _latest_version(spark, firsts)
    done = state.filter(F.col("kind").isin(list(PAGE_KINDS))).groupBy(*SCOPE).agg(
        F.countDistinct("kind").alias("_n"), F.max("first_landed").alias("completed_at")
    )
    return done.filter(F.col("_n") == len(PAGE_KINDS)).select(*SCOPE, "completed_at")


def _upsert_min(spark: SparkSession, root: str, batch_id: int, rows: DataFrame) -> None:
    """New version of the per-(scope, kind) earliest-usable-landing state."""
    keys = SCOPE + ["kind"]
    prev_versions = []
    if path_exists(spark, root):
        prev_versions = sorted(r["v"] for r in spark.read.parquet(root).select("v").distinct().collect() if r["v"] < batch_id)
    out = rows
    if prev_versions:
        prev = spark.read.parquet(f"{root}/v={prev_versions[-1]}")
        out = prev.unionByName(rows).groupBy(*keys).agg(F.min("first_landed").alias("first_landed"))
    out.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
