"""Refresh jobs: the weekly full refresh, its restart safety, incremental
merges by document, the backfill of archived crawls and the partitioned export.

All of them publish the fifteen datasets and the quarantine in parts, one for
each league season.  A refresh parses every document once, builds its rows with
names as given, reconciles player names, and publishes the manifest last.  The
manifest also records what the next run needs to know: the documents and aliases
that were processed, the name map, and the rows with names as given.  An
incremental run writes only the league seasons that it changes and refers to
earlier runs for the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.operators.names import alias_table, apply_name_aliases, match_names
from turfstat.plans import catalog, fantasy, feed
from turfstat.plans.crosssource import FEED_SOURCE, SITE_SOURCE
from turfstat.plans.site import dataset_rows, parse_pages
from turfstat.plans.specs import PLAYER_SPECS, SITE_SPECS, SPECS
from turfstat.session import concurrently, remove_written, scratch_dir
from turfstat.sinks.publish import Publication, count_parts, manifest_frame, new_run_id, part_id, read_parts, write_parts
from turfstat.sources.landed import ARCHIVES, CRAWL_TABLES, FANTASY, SCOPE, STAT_PAGES, XG, History, name_aliases, read_table, stat_pages

DATASET_ORDER = (
    "players_fpl",
    "players_understat",
    "teamstandard",
    "opponentstandard",
    "playerstandard",
    "players_misc",
    "playingtime",
    "defensivestats",
    "shootingstats",
    "creativestats",
    "passingstats",
    "passtypestats",
    "possessionstats",
    "keeperbasic",
    "keeperadvanced",
)
PUBLISHED = (*DATASET_ORDER, "quarantine")
NAME_COLUMNS = {spec.name: ("Player", SITE_SOURCE) for spec in PLAYER_SPECS}
NAME_COLUMNS["players_understat"] = ("player_name", FEED_SOURCE)


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a number of table writes."""


def load_inputs(spark: SparkSession, base: str | History):
    """Distinct documents of the three crawl tables."""
    return stat_pages(spark, base), fantasy.payloads(spark, base), feed.batches(spark, base)


def given_rows(pages: DataFrame, payload_docs: DataFrame, batch_docs: DataFrame, work: str, known_keys: tuple[str, ...]) -> dict[str, DataFrame]:
    """The fifteen datasets with names as given, and the quarantine.

    Each document is parsed once: what the parsers find is written to ``work``,
    and everything else is read from there.  Pages are kept in a folder for each
    kind, so a dataset reads the pages of its own kind alone.
    """
    spark = pages.sparkSession

    def kept(docs: DataFrame, name: str) -> DataFrame:
        docs.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    parsed = parse_pages(pages).withColumn("_folder", F.col("kind"))
    parsed.write.partitionBy("_folder").parquet(f"{work}/pages")
    parsed = spark.read.schema(parsed.schema).parquet(f"{work}/pages")
    payload_docs, batch_docs = kept(payload_docs, "payloads"), kept(batch_docs, "batches")
    records = feed.records(batch_docs)
    rows = {
        "players_fpl": fantasy.elements(payload_docs).select(*fantasy.PLAYERS_FPL_COLUMNS),
        "players_understat": feed.record_columns(records, feed.record_keys(records, known_keys)),
        "quarantine": catalog.quarantine(parsed.drop("_folder"), payload_docs, batch_docs),
    }
    return rows | {spec.name: dataset_rows(parsed.where(F.col("_folder") == spec.kind), spec) for spec in SITE_SPECS}


def unprocessed(spark: SparkSession, docs: dict[str, DataFrame], state: dict | None, landed_until: str | None) -> DataFrame:
    """``source, doc_id`` and crawl of the documents that no earlier run has processed, however old they are."""
    new = None
    for source, rows in docs.items():
        rows = rows.select(F.lit(source).alias("source"), "doc_id", *SCOPE, "comp_id", "landed_at")
        new = rows if new is None else new.unionByName(rows)
    if landed_until is not None:
        new = new.where(F.col("landed_at") <= F.lit(landed_until).cast("timestamp"))
    if state:
        new = new.join(read_parts(spark, state["documents"]).select("source", "doc_id"), ["source", "doc_id"], "left_anti")
    return new.drop("landed_at")


def renamed_scopes(spark: SparkSession, state: dict, aliases: DataFrame) -> DataFrame:
    """Crawls with a name whose alias entries were added, changed or removed since the last run."""
    before = spark.read.parquet(state["aliases"])
    changed = before.subtract(aliases).unionByName(aliases.subtract(before)).select("comp_id", "source", "_akey").distinct()
    names = read_parts(spark, state["names"]).withColumn("_akey", F.lower("name"))
    return names.join(changed, ["comp_id", "source", "_akey"], "left_semi").select(*SCOPE, "comp_id")


def refresh(
    spark: SparkSession, base: str | History, target: str, anew: bool = True, landed_until: str | None = None, stop_after: int | None = None
) -> Publication:
    """Publish all tables under ``target``, ``anew`` or by merging new documents into the last publication.

    A document is known by its doc_id; one that was processed before is a copy
    and changes nothing.  Names are reconciled for every crawl that received
    documents or that changed aliases apply to.
    """
    pub = Publication(spark, target)
    last = None if anew else pub.manifest()
    state, published = (last["state"], last["tables"]) if last else (None, {})
    run_id = new_run_id()
    folder = pub.run_path(run_id)
    work = f"{folder}/_work"

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def store(name: str, rows: DataFrame, before: dict | None, redone: set[str]) -> dict:
        """Write the parts of a table that are done again; the others stay where they are."""
        others = {part: path for part, path in before["parts"].items() if part not in redone} if before else {}
        return {"schema": rows.schema.jsonValue(), "parts": others | write_parts(rows, f"{folder}/{name}")}

    def parts_of(rows: DataFrame) -> set[str]:
        return {str(r[0]) for r in rows.select(part_id()).distinct().collect()}  # one for each league season

    docs = dict(zip(CRAWL_TABLES, load_inputs(spark, base), strict=True))
    new = kept(unprocessed(spark, docs, state, landed_until), "documents")
    if state or landed_until is not None:
        docs = {s: rows.join(new.where(F.col("source") == s).select("doc_id"), "doc_id", "left_semi") for s, rows in docs.items()}
    touched = parts_of(new)

    def with_earlier(rows: DataFrame, before: dict | None) -> DataFrame:
        """The rows together with those of earlier documents in the same parts."""
        if not before:
            return rows
        earlier = read_parts(spark, before, touched).join(new.select("doc_id"), "doc_id", "left_anti")
        return rows.unionByName(earlier, allowMissingColumns=True)

    # Rows with names as given: published as they are, or kept for the next run.
    feed_columns = [f["name"] for f in state["given"]["players_understat"]["schema"]["fields"]] if state else []
    def store_given(item: tuple[str, DataFrame]) -> dict:
        name, rows = item
        before = (state and state["given"][name]) if name in NAME_COLUMNS else published.get(name)
        return store(f"_given/{name}" if name in NAME_COLUMNS else name, with_earlier(rows, before), before, touched)

    parsed = given_rows(*docs.values(), work, tuple(feed_columns[len(SCOPE) + 2:]))
    stored = dict(zip(parsed, concurrently(spark, store_given, parsed.items()), strict=True))
    given = {name: entry for name, entry in stored.items() if name in NAME_COLUMNS}
    tables = {name: entry for name, entry in stored.items() if name not in NAME_COLUMNS}

    aliases = name_aliases(spark, base)
    alias_table(aliases).write.parquet(f"{folder}/_aliases")
    scopes = new.select(*SCOPE, "comp_id")
    if state:
        scopes = scopes.unionByName(renamed_scopes(spark, state, spark.read.parquet(f"{folder}/_aliases")))
    scopes = kept(scopes.distinct(), "scopes")
    renamed = parts_of(scopes)
    names = None
    for name, (column, source) in NAME_COLUMNS.items():
        rows = read_parts(spark, given[name], renamed).select(*SCOPE, F.lit(source).alias("source"), F.col(column).alias("name"))
        names = rows if names is None else names.unionByName(rows)
    names = kept(names.distinct().join(scopes, SCOPE), "names")
    canonicals = read_parts(spark, tables["players_fpl"], renamed).select(*SCOPE, F.col("player").alias("canonical")).distinct()
    canonicals = kept(canonicals.join(scopes, SCOPE, "left_semi"), "canonicals")
    name_map = match_names(names, canonicals, aliases, SCOPE).join(scopes, SCOPE)
    if state:
        name_map = name_map.unionByName(read_parts(spark, state["names"], renamed).join(scopes, SCOPE, "left_anti"))
    name_map = store("_names", name_map, state and state["names"], renamed)

    mapping = read_parts(spark, name_map, renamed)

    def store_renamed(name: str) -> dict:
        rows = apply_name_aliases(read_parts(spark, given[name], renamed), *NAME_COLUMNS[name], mapping, SCOPE)
        return store(name, rows, published.get(name), renamed)

    written_now = [name for name in PUBLISHED[:stop_after] if name in NAME_COLUMNS]
    tables |= zip(written_now, concurrently(spark, store_renamed, written_now), strict=True)
    if stop_after is not None and stop_after < len(PUBLISHED):
        raise RefreshStopped(f"stopped after {stop_after} table writes")

    written = count_parts(spark, {name: {k: v for k, v in tables[name]["parts"].items() if run_id in v} for name in PUBLISHED})
    for name in PUBLISHED:
        counts = {k: published[name]["counts"][k] for k in tables[name]["parts"] if k not in written[name]} | written[name]
        tables[name] |= {"counts": counts, "n_rows": sum(n for *_, n in counts.values())}
    before = state and state["documents"]
    documents = store("_documents", with_earlier(new.withColumn("run", F.lit(run_id)), before), before, touched)
    pub.publish(run_id, tables, {"state": {"given": given, "names": name_map, "documents": documents, "aliases": f"{folder}/_aliases"}})
    remove_written(work)
    return pub


def weekly_refresh(spark: SparkSession, base: str | History, target: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Full refresh of every published table from all landed documents.

    Returns the manifest: rows per table plus a ``quarantine`` row counting
    quarantined documents.  With ``stop_after`` the run stops (raising
    :class:`RefreshStopped`) after that many table writes, before
    publishing, which is how a crash midway looks to readers.
    """
    pub = refresh(spark, base, target or scratch_dir(spark, "publication"), stop_after=stop_after)
    tables = pub.manifest()["tables"]
    return manifest_frame(spark, {name: tables[name]["n_rows"] for name in PUBLISHED})


def refresh_restart(spark: SparkSession, base: str, target: str | None = None, stop_after: int = 7) -> DataFrame:
    """A refresh stopped after ``stop_after`` writes, then run again to completion.

    Readers keep the previous publication while the first run is stopped;
    the rerun publishes exactly what one uninterrupted run would.  Returns
    the rerun's manifest, the same rows an uninterrupted run returns.
    """
    target = target or scratch_dir(spark, "publication")
    weekly_refresh(spark, base, target)
    pub = Publication(spark, target)
    before = pub.current_run()
    try:
        weekly_refresh(spark, base, target, stop_after=stop_after)
    except RefreshStopped:
        pass
    if pub.current_run() != before:
        raise RuntimeError("a stopped refresh changed the published state")
    return weekly_refresh(spark, base, target)


def history_backfill(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Publish all tables over the whole history, archived crawls included.

    Returns published rows per table, league and season, and how many of them
    come from documents that only the archive holds.
    """
    pub = refresh(spark, History(base), target or scratch_dir(spark, "publication"))
    rows = None
    for name in DATASET_ORDER:
        table = pub.read(name).groupBy("league", "season", "doc_id").count().select(F.lit(name).alias("table"), "*")
        rows = table if rows is None else rows.unionByName(table)
    archived = None
    for name, archive in ARCHIVES.items():
        ids = read_table(spark, base, archive).select("doc_id").distinct()
        ids = ids.join(read_table(spark, base, name).select("doc_id"), "doc_id", "left_anti")
        archived = ids if archived is None else archived.union(ids)
    rows = rows.join(archived.distinct().withColumn("_archived", F.lit(1)), "doc_id", "left")
    return rows.groupBy("table", "league", "season").agg(
        F.sum("count").alias("n_rows"), F.sum(F.col("count") * F.coalesce("_archived", F.lit(0))).alias("n_archived"))


def dataset_scope_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and contributing documents of every dataset per crawl scope (names as given)."""
    pages, payload_docs, batch_docs = load_inputs(spark, base)
    raw = {
        "players_fpl": fantasy.elements(payload_docs).select(*fantasy.PLAYERS_FPL_COLUMNS),
        "players_understat": feed.records(batch_docs),
    }
    out = None
    for name in DATASET_ORDER:
        if name in raw:
            df = raw[name]
        else:
            spec = SPECS[name]
            df = dataset_rows(parse_pages(pages.filter(F.col("kind") == spec.kind)), spec)
        g = df.groupBy(*SCOPE).agg(F.countDistinct("doc_id").alias("n_docs"), F.count(F.lit(1)).alias("n_rows"))
        g = g.select(F.lit(name).alias("table"), *SCOPE, "n_docs", "n_rows")
        out = g if out is None else out.unionByName(g)
    return out


def partitioned_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write every reconciled dataset into folders by league and season.

    The datasets are built and counted once, as a publication beside the export.
    Partitions present in this run's output are replaced, all others keep their
    contents.  Returns the rows written per (table, league, season).
    """
    target = (target or scratch_dir(spark, "partitioned")).rstrip("/")
    pub = refresh(spark, base, f"{target}/_publication")
    rows = []
    for name in DATASET_ORDER:
        writer = pub.read(name).repartition("league", "season").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("league", "season").parquet(f"{target}/{name}")
        rows += [(name, *counted) for counted in pub.manifest()["tables"][name]["counts"].values()]
    return spark.createDataFrame(rows, "table string, league string, season int, n_rows bigint")


def incremental_refresh(spark: SparkSession, base: str | History, target: str, landed_until: str | None = None) -> DataFrame:
    """Merge documents landed since the last run into the published datasets.

    A run takes every document that no earlier one has processed, late ones
    included, up to ``landed_until`` if given, and follows changes of the alias
    table.  Only league seasons with new documents or changed names are written.
    Returns the rows now published and the documents with rows in each table
    that this run merged.
    """
    pub = refresh(spark, base, target, anew=False, landed_until=landed_until)
    manifest = pub.manifest()
    tables, state, run_id = manifest["tables"], manifest["state"], manifest["run_id"]
    new = read_parts(spark, state["documents"]).where(F.col("run") == run_id).select("doc_id").distinct()
    rows = None
    for name in PUBLISHED:
        entry = state["given"].get(name, tables[name])
        table = read_parts(spark, entry, {part for part, path in entry["parts"].items() if run_id in path})
        table = table.select(F.lit(name).alias("table"), "doc_id")
        rows = table if rows is None else rows.unionByName(table)
    merged = rows.distinct().join(new, "doc_id", "left_semi").groupBy("table").agg(F.count("*").alias("new_docs"))
    counts = manifest_frame(spark, {name: tables[name]["n_rows"] for name in PUBLISHED})
    return counts.join(merged, "table", "left").select("table", "n_rows", F.coalesce("new_docs", F.lit(0)).alias("new_docs"))


def incremental_refresh_twice(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Two incremental runs over the input: landings up to the middle of the landing span, then the rest."""
    target = target or scratch_dir(spark, "incremental")
    lo_hi = None
    for source in CRAWL_TABLES:
        r = read_table(spark, base, source).agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
        if r["lo"] is not None:
            lo_hi = (r["lo"], r["hi"]) if lo_hi is None else (min(lo_hi[0], r["lo"]), max(lo_hi[1], r["hi"]))
    mid = lo_hi[0] + (lo_hi[1] - lo_hi[0]) / 2 if lo_hi else None
    if mid is not None:
        incremental_refresh(spark, base, target, landed_until=mid.strftime("%Y-%m-%d %H:%M:%S.%f"))
    return incremental_refresh(spark, base, target)
