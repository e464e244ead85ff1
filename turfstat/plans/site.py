"""Stat-site datasets: squad, opponent and player tables of the stat pages.

Flow per page kind: distinct pages -> fetch checks -> one Python pass that
extracts all tables of each page (``html_tables``) -> per-table header
repair as array expressions -> explode rows -> typed columns.  Nothing
shuffles except the de-duplication of pages that landed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.functions.cells import null_if_na, typed_cell
from turfstat.operators import headers as H
from turfstat.operators.relational import latest_per_group, with_value
from turfstat.plans.specs import (
    NAME_REPLACEMENTS,
    PLAYER_STANDARD,
    SITE_SPECS,
    SPECS,
    TABLES_NEEDED,
    TableSpec,
    specs_for_kind,
)
from turfstat.session import materialize
from turfstat.sources.html_tables import html_tables
from turfstat.sources.landed import fetch_reason, stat_pages

PAGE_COLUMNS = ["doc_id", "snapshot_id", "comp_id", "league", "season", "kind", "fetched_at", "landed_at", "http_status"]
OUT_SCOPE = ["doc_id", "snapshot_id", "league", "season"]


def parse_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every page with its ``tables`` array and the first ``reason`` why it is unusable, or null; columns to ``keep`` go along.

    ``pages`` are distinct stat pages.  One pass over the bodies does the fetch
    checks and the parse; pages that failed to fetch or were cut off are not
    parsed and have no tables.
    """
    failed = fetch_reason(F.col("http_status"), F.col("html"))
    columns = [*PAGE_COLUMNS, *keep]
    rows = pages.select(*columns, failed.alias("_failed"), F.when(failed.isNull(), F.col("html")).alias("html"))
    parsed = html_tables(rows, keep=[*columns, "_failed"])
    reason = F.coalesce("_failed", parse_reason(F.col("kind"), F.col("tables")))
    return parsed.select(*columns, "tables", reason.alias("reason"))


def parsed_pages(spark: SparkSession, base: str, kinds: tuple[str, ...] | None = None) -> DataFrame:
    return parse_pages(stat_pages(spark, base, kinds))


def table_problem(table: Column, spec: TableSpec) -> Column:
    """Why ``table`` cannot feed ``spec`` (null when it can)."""
    labels = table["labels"]
    reason = F.when(table.isNull(), F.lit("missing_table")).when(
        F.size(H.missing_labels(labels, spec.drop)) > 0, F.lit("missing_label")
    )
    if spec.positional:
        kept = H.kept_positions(labels, spec.drop)
        reason = reason.when(
            (F.size(labels) != spec.width) | (F.size(kept) != len(spec.names)), F.lit("width_mismatch")
        )
    return reason


def parse_reason(kind: Column, tables: Column) -> Column:
    """First reason a parsed page is unusable by its kind's datasets, or null.

    Checks, in order: the page holds the three tables, every label the
    kind's datasets drop is present, and squad tables have their width.
    """
    missing_table = F.size(tables) < TABLES_NEEDED
    label_checks, width_checks = [], []
    for spec in SITE_SPECS:
        t = H.select_table(tables, spec.table_idx)
        is_kind = kind == F.lit(spec.kind)
        label_checks.append(is_kind & (F.size(H.missing_labels(t["labels"], spec.drop)) > 0))
        if spec.positional:
            kept = H.kept_positions(t["labels"], spec.drop)
            width_checks.append(
                is_kind & ((F.size(t["labels"]) != spec.width) | (F.size(kept) != len(spec.names)))
            )

    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    return (
        F.when(missing_table, F.lit("missing_table"))
        .when(any_of(label_checks), F.lit("missing_label"))
        .when(any_of(width_checks), F.lit("width_mismatch"))
    )


def dataset_rows(
    parsed: DataFrame, spec: TableSpec, extra: list[str] | None = None, usable_only: bool = False
) -> DataFrame:
    """Typed rows of one dataset from parsed pages of its kind.

    Each intermediate array is its own column: higher-order functions
    re-evaluate captured expressions per element, so referencing
    materialised columns keeps the per-table work linear (quadratic only in
    the first-row-per-player check, over a few hundred rows).
    """
    scope = OUT_SCOPE + list(extra or [])
    t = H.select_table(F.col("tables"), spec.table_idx)
    pages = parsed.filter(F.col("kind") == spec.kind)
    if usable_only:
        # whole-document checks on the page row itself: no second parse needed
        pages = pages.filter("reason is null")
    pages = pages.select(*scope, t.alias("_t"))
    pages = pages.filter(table_problem(F.col("_t"), spec).isNull())
    pages = pages.select(*scope, F.col("_t.labels").alias("_labels"), F.col("_t.rows").alias("_rows"))
    labels = F.col("_labels")
    if spec.positional:
        pages = pages.withColumn("_pos", H.kept_positions(labels, spec.drop))
    else:
        pages = pages.withColumn("_kept", H.kept_positions(labels, spec.drop))
        pages = pages.withColumn("_names", F.transform(F.col("_kept"), lambda i: F.get(labels, i)))
        pages = pages.withColumn("_names", H.suffix_duplicate_labels(F.col("_names")))
        pages = pages.withColumn(
            "_names", H.sanitize_labels(H.rename_labels(F.col("_names"), spec.rename), NAME_REPLACEMENTS)
        )
        pages = pages.withColumn("_pos", H.column_positions(F.col("_names"), F.col("_kept"), spec.names))
        pages = pages.withColumn("_skip", H.label_position(labels, spec.skip_label))
        pages = pages.withColumn("_keypos", H.label_position(labels, spec.key))
        pages = pages.withColumn("_rows", H.drop_repeated_headers(F.col("_rows"), F.col("_skip"), spec.skip_label))
        pages = pages.withColumn("_rows", H.keep_first_rows(F.col("_rows"), F.col("_keypos")))
    exploded = pages.select(*scope, "_pos", F.explode("_rows").alias("_cells"))
    # raw cells first, typed in a second projection: each typed cell then
    # reads a plain column instead of re-evaluating the array lookups
    raw = exploded.select(
        *scope,
        *[F.get(F.col("_cells"), F.get(F.col("_pos"), F.lit(k))).alias(f"_c{k}") for k in range(len(spec.columns))],
    )
    cols = [typed_cell(F.col(f"_c{k}"), typ).alias(name) for k, (name, typ) in enumerate(spec.columns)]
    return raw.select(*scope, *cols)


def player_names(
    parsed: DataFrame, specs: tuple[TableSpec, ...], extra: list[str] | None = None, usable_only: bool = False
) -> DataFrame:
    """Distinct Player names of player datasets, without building their typed rows.

    The same pages and rows as :func:`dataset_rows` (valid tables, repeated
    header rows removed); keeping the first row per player does not change
    the set of names, so it is skipped.  All datasets are read in one pass over
    the pages, each of which has the names of its own kind.
    """
    scope = OUT_SCOPE + list(extra or [])

    def names(spec: TableSpec) -> Column:
        t = H.select_table(F.col("tables"), spec.table_idx)
        rows = H.drop_repeated_headers(t["rows"], H.label_position(t["labels"], spec.skip_label), spec.skip_label)
        cells = with_value(H.label_position(t["labels"], spec.key), lambda at: F.transform(rows, lambda r: F.get(r, at)))
        return F.when((F.col("kind") == spec.kind) & table_problem(t, spec).isNull(), cells)

    pages = parsed.filter("reason is null") if usable_only else parsed
    cells = pages.select(*scope, F.explode(F.coalesce(*map(names, specs))).alias("_n"))
    return cells.select(*scope, null_if_na(F.col("_n")).alias("Player")).distinct()


def build(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stat-site dataset by name, read from the pages of its kind only."""
    spec = SPECS[name]
    return dataset_rows(parsed_pages(spark, base, (spec.kind,)), spec)


def all_datasets(parsed: DataFrame) -> dict[str, DataFrame]:
    """All thirteen stat-site datasets from one parsed-pages frame."""
    return {spec.name: dataset_rows(parsed, spec) for spec in SITE_SPECS}


def newest_parsed(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """The newest usable page per ``keys`` (by fetched_at, ties: larger doc_id) among pages that are parsed already."""
    usable = parsed.where("reason is null")
    newest = latest_per_group(usable.select(*keys, "doc_id", "fetched_at"), keys)
    return usable.join(newest.select("doc_id"), "doc_id", "left_semi")


def newest_usable(pages: DataFrame, keys: list[str]) -> DataFrame:
    """The newest usable page per ``keys`` (by fetched_at, ties: larger doc_id), parsed.

    Pages are put in order on narrow columns.  Older ones are only parsed
    where all newer ones proved unusable, twice as many in each round.
    """
    group = F.struct(*keys)  # null keys form a group too
    newest_first = Window.partitionBy("_group").orderBy(F.desc("fetched_at"), F.desc("doc_id"))

    def aged(rows: DataFrame) -> DataFrame:
        narrow = rows.select(group.alias("_group"), "doc_id", "fetched_at")
        return narrow.withColumn("_age", F.row_number().over(newest_first))

    ages = materialize(aged(pages.where("http_status = 200")), "page-ages")
    found, done, age = None, None, 1
    while True:
        tried = ages.where(F.col("_age").between(age, 2 * age - 1))
        if done is not None:
            tried = tried.join(done, "_group", "left_anti")
            if tried.isEmpty():
                return found
        parsed = parse_pages(pages.join(tried.select("doc_id"), "doc_id", "left_semi")).where("reason is null")
        parsed = materialize(parsed, "newest-pages")
        newest = aged(parsed).where("_age = 1")
        parsed = parsed.join(newest.select("doc_id"), "doc_id", "left_semi")
        found = parsed if found is None else found.unionByName(parsed)
        done = newest.select("_group") if done is None else done.union(newest.select("_group"))
        age *= 2


def raw_player_rows(parsed: DataFrame, spec: TableSpec = PLAYER_STANDARD, labels_wanted=("Player", "Squad")) -> DataFrame:
    """Player-table rows of usable pages after removing repeated header rows, before keeping one per player.

    Returns the scope, ``row_idx`` (page order) and the requested raw
    labels' cells (first column of each label; NA tokens null).
    """
    t = H.select_table(F.col("tables"), spec.table_idx)
    pages = (
        parsed.filter(F.col("kind") == spec.kind)
        .filter("reason is null")
        .select(*OUT_SCOPE, t.alias("_t"))
        .filter(table_problem(F.col("_t"), spec).isNull())
    )
    labels = F.col("_t.labels")
    pages = pages.withColumn("_skip", H.label_position(labels, spec.skip_label))
    rows = H.drop_repeated_headers(F.col("_t.rows"), F.col("_skip"), spec.skip_label)
    pos = F.array(*[H.label_position(labels, lab) for lab in labels_wanted])
    exploded = pages.select(*OUT_SCOPE, pos.alias("_pos"), F.posexplode(rows).alias("row_idx", "_cells"))
    return exploded.select(
        *OUT_SCOPE,
        F.col("row_idx").cast("int").alias("row_idx"),
        *[null_if_na(F.get(F.col("_cells"), F.get(F.col("_pos"), F.lit(k)))).alias(lab) for k, lab in enumerate(labels_wanted)],
    )


__all__ = [
    "parse_pages",
    "parsed_pages",
    "parse_reason",
    "dataset_rows",
    "build",
    "all_datasets",
    "raw_player_rows",
    "specs_for_kind",
]
