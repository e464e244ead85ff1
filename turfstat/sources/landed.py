"""Reading the landed crawl tables.

A crawl stores each fetched document as one row of ``stat_pages``,
``fantasy_payloads`` or ``xg_batches``.  Rows can land twice (identical
copies) and fetches can be repeated under a new ``doc_id``; everything
downstream works on *distinct documents*, keyed by ``doc_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STAT_PAGES = "stat_pages"
FANTASY = "fantasy_payloads"
XG = "xg_batches"
CRAWL_TABLES = (STAT_PAGES, FANTASY, XG)
#: Crawl tables and the archives of older crawls in the same form.
ARCHIVES = {STAT_PAGES: "archive_pages", FANTASY: "archive_payloads", XG: "archive_batches"}
SCOPE = ["snapshot_id", "league", "season"]

# Page kinds a stat-site crawl fetches, one page each.
PAGE_KINDS = (
    "stats",
    "misc",
    "playingtime",
    "defense",
    "shooting",
    "gca",
    "passing",
    "passing_types",
    "possession",
    "keepers",
    "keepersadv",
)

# Above this many repeated doc_ids (16 bytes each) the list of chosen places is
# joined by shuffle instead of being broadcast.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class History:
    """A folder of landed tables whose crawl tables are read together with their archives.

    Every job that takes a folder also takes its history.  Both tables are
    files of one scan, so nothing is copied.
    """

    folder: str


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_paths(base: str | History, name: str) -> list[str]:
    """The landed tables that ``name`` stands for: a history's crawl tables have their archives beside them."""
    if not isinstance(base, History):
        return [table_path(base, name)]
    return [table_path(base.folder, n) for n in (name, ARCHIVES.get(name)) if n]


def read_table(spark: SparkSession, base: str | History, name: str) -> DataFrame:
    """One landed table from a folder of ``<name>.parquet`` datasets, with its archive if ``base`` is a history."""
    return spark.read.parquet(*table_paths(base, name))


def body_column(source: str) -> str:
    return "html" if source == STAT_PAGES else "body"


def place_in_files() -> Column:
    """File and row number of each row of a table read from files, as one number."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def in_archive() -> Column:
    """Whether a row of a table read from files is an archive's."""
    return F.col("_metadata.file_path").rlike(rf"/({'|'.join(ARCHIVES.values())})\.parquet(/|$)")


def distinct_documents(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per ``key`` of a table read from files, whose repeated keys are identical copies.

    A key that a crawl table and its archive both have counts with the crawl table's row.

    Repeated keys are counted from the key column alone, and one place (file
    and row number) is chosen for each.  The rows are then scanned once, in
    which the copies at other places drop out; bodies are never shuffled and
    later filters reach the scan.  The chosen places are broadcast when their
    counted number is small.
    """
    places = rows.select(key, F.struct(in_archive(), place_in_files().alias("_place")).alias("_rank"))
    chosen = places.groupBy(key).agg(F.count("*").alias("_n"), F.min("_rank")["_place"].alias("_chosen")).where("_n > 1").drop("_n")
    n = chosen.count()
    if n == 0:
        return rows
    chosen = F.broadcast(chosen) if n <= MAX_BROADCAST_KEYS else chosen
    found = rows.withColumn("_place", place_in_files()).join(chosen, key, "left")
    return found.where("_chosen is null or _place = _chosen").select(rows.columns)


def is_truncated(html: Column) -> Column:
    """A page body cut off before its closing ``</html>``."""
    return ~F.coalesce(html.contains("</html>"), F.lit(False))


def fetch_reason(status: Column, html: Column) -> Column:
    """First reason a stat page is unusable before parsing, or null."""
    return (
        F.when(html.isNull() | (status == 0), F.lit("no_response"))
        .when(status != 200, F.lit("http_error"))
        .when(is_truncated(html), F.lit("truncated"))
    )


def utf8_length(text: Column) -> Column:
    """UTF-8 byte length of a string column (null stays null)."""
    return F.octet_length(text).cast("bigint")


def stat_pages(spark: SparkSession, base: str, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct stat pages, optionally restricted to some kinds.

    The kind filter is applied before de-duplication so it reaches the
    Parquet scan as a pushed filter.
    """
    rows = read_table(spark, base, STAT_PAGES)
    if kinds is not None:
        rows = rows.filter(F.col("kind").isin(list(kinds)))
    return distinct_documents(rows)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave the join to Spark.

    Use for dimension tables that are small by nature but whose size is
    not enforced anywhere: the row count is checked before broadcasting.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def competitions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "competitions")


def name_aliases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "name_aliases")


def scan_documents(spark: SparkSession, path: str, fmt: str = "parquet", body: str = "body") -> DataFrame:
    """Landed documents from a folder.

    ``fmt="parquet"`` reads a landed table as it is.  ``fmt="text"`` reads
    raw response files, one document per file (``wholetext``), with the
    file path as ``url`` and partition folders (``league=.../season=...``)
    discovered as columns; ``doc_id`` is a stable hash of the path.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "text":
        raise ValueError(f"unknown document format {fmt!r}")
    raw = spark.read.option("wholetext", True).option("recursiveFileLookup", False).text(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias(body),
        *[c for c in raw.columns if c != "value"],
    )
