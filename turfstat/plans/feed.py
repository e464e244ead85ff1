"""Expected-goals feed batches: records as delivered, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.functions.cells import text_to_double, text_to_long
from turfstat.operators.relational import keep_first_in_array
from turfstat.sources.json_docs import explode_records, json_records
from turfstat.sources.landed import XG, distinct_documents, read_table

DOC_COLUMNS = ["doc_id", "snapshot_id", "comp_id", "league", "season", "fetched_at", "landed_at"]

# Record keys the feed is known to deliver, in its own order: the first columns
# of players_understat (a key absent from a record is null).
RECORD_KEYS = (
    "id", "player_name", "games", "time", "goals", "xG", "assists", "xA", "shots", "key_passes",
    "yellow_cards", "red_cards", "position", "team_title", "npg", "npxG", "xGChain", "xGBuildup",
)


def batches(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feed batches with their ``records`` and ``json_ok``."""
    docs = distinct_documents(read_table(spark, base, XG).select(*DOC_COLUMNS, "body"))
    return json_records(docs, "body").drop("body")


def records(docs: DataFrame) -> DataFrame:
    """One row per record of each valid batch, with ``record_idx`` and the record map."""
    return explode_records(docs.filter("json_ok").select(*DOC_COLUMNS, "records"), "records", "record_idx")


def record_keys(rows: DataFrame, known: tuple[str, ...] = RECORD_KEYS) -> tuple[str, ...]:
    """Keys of the records' columns: the known ones, then what the feed has added since, in order."""
    found = rows.select(F.explode(F.map_keys("_rec")).alias("key")).distinct().collect()
    added = {r["key"] for r in found} | set(known)
    return (*RECORD_KEYS, *sorted(added - set(RECORD_KEYS)))


def record_columns(rows: DataFrame, keys: tuple[str, ...] | None = None) -> DataFrame:
    """One column per key; without ``keys``, the feed's open schema is looked up in the records."""
    scope = ["doc_id", "snapshot_id", "league", "season", "record_idx"]
    return rows.select(*scope, *[F.col("_rec").getItem(k).alias(k) for k in keys or record_keys(rows)])


def players_understat(spark: SparkSession, base: str) -> DataFrame:
    """Feed records as delivered, one row per record, every league and season."""
    return record_columns(records(batches(spark, base)))


def first_per_id(docs: DataFrame) -> DataFrame:
    """Keep the first record per id inside each batch (no shuffle)."""
    return keep_first_in_array(docs, "records", lambda r: r.getItem("id"))


def latest_batches(docs: DataFrame) -> DataFrame:
    """The newest valid batch per (league, season); ties go to the larger doc_id."""
    ok = docs.filter("json_ok")
    w = Window.partitionBy("league", "season").orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    win = ok.select("league", "season", "doc_id", "fetched_at").withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return ok.join(win.select("doc_id"), "doc_id", "left_semi")


def xg_overperformance(spark: SparkSession, base: str) -> DataFrame:
    """Top ten players by goals minus expected goals in the newest batch per league season."""
    rows = records(first_per_id(latest_batches(batches(spark, base))))
    r = F.col("_rec")
    vals = rows.select(
        "league", "season",
        r.getItem("id").alias("id"),
        r.getItem("player_name").alias("player_name"),
        text_to_long(r.getItem("goals")).alias("goals"),
        text_to_double(r.getItem("xG")).alias("xG"),
    ).filter(F.col("goals").isNotNull() & F.col("xG").isNotNull())
    vals = vals.withColumn("diff", F.col("goals") - F.col("xG"))
    w = Window.partitionBy("league", "season").orderBy(F.col("diff").desc(), F.col("id").asc())
    return (
        vals.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter("rank <= 10")
        .select("league", "season", "rank", "id", "player_name", "goals", "xG", "diff")
    )


def xg_record_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys the feed delivers per league and season, with record and null counts."""
    rows = records(batches(spark, base))
    totals = rows.groupBy("league", "season").agg(F.count(F.lit(1)).alias("n_total"))
    keyed = rows.select("league", "season", F.explode(F.map_entries("_rec")).alias("_kv"))
    per_key = keyed.groupBy("league", "season", F.col("_kv.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.col("_kv.value").isNull().cast("bigint")).alias("n_null"),
    )
    return per_key.join(totals, ["league", "season"]).select("league", "season", "key", "n_records", "n_total", "n_null")


# DuckDB SQL stating what ``players_understat`` returns: every record of
# every distinct valid batch with its position, values as given.
PLAYERS_UNDERSTAT_SQL = """
WITH docs AS (
  SELECT DISTINCT doc_id, snapshot_id, league, season, body FROM xg_batches
), ok AS (
  SELECT doc_id, snapshot_id, league, season, json_extract(body, '$[*]') AS arr
  FROM docs WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), recs AS (
  SELECT doc_id, snapshot_id, league, season, i, arr[i + 1] AS r
  FROM ok, LATERAL (SELECT unnest(range(len(arr))) AS i)
)
SELECT doc_id, snapshot_id, league, season, CAST(i AS INTEGER) AS record_idx,
  json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.player_name') AS player_name,
  json_extract_string(r, '$.games') AS games, json_extract_string(r, '$.time') AS time,
  json_extract_string(r, '$.goals') AS goals, json_extract_string(r, '$.xG') AS xG,
  json_extract_string(r, '$.assists') AS assists, json_extract_string(r, '$.xA') AS xA,
  json_extract_string(r, '$.shots') AS shots, json_extract_string(r, '$.key_passes') AS key_passes,
  json_extract_string(r, '$.yellow_cards') AS yellow_cards, json_extract_string(r, '$.red_cards') AS red_cards,
  json_extract_string(r, '$.position') AS position, json_extract_string(r, '$.team_title') AS team_title,
  json_extract_string(r, '$.npg') AS npg, json_extract_string(r, '$.npxG') AS npxG,
  json_extract_string(r, '$.xGChain') AS xGChain, json_extract_string(r, '$.xGBuildup') AS xGBuildup
FROM recs
"""

# DuckDB SQL stating what ``xg_record_keys`` returns.
XG_RECORD_KEYS_SQL = """
WITH docs AS (
  SELECT DISTINCT doc_id, league, season, body FROM xg_batches
), recs AS (
  SELECT league, season, unnest(json_extract(body, '$[*]')) AS r
  FROM docs WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), tot AS (
  SELECT league, season, count(*) AS n_total FROM recs GROUP BY league, season
), kv AS (
  SELECT league, season, r, unnest(json_keys(r)) AS key FROM recs
)
SELECT kv.league, kv.season, key, count(*) AS n_records, max(tot.n_total) AS n_total,
       sum(CASE WHEN json_type(json_extract(r, '$."' || key || '"')) = 'NULL' THEN 1 ELSE 0 END) AS n_null
FROM kv JOIN tot ON tot.league = kv.league AND tot.season = kv.season
GROUP BY kv.league, kv.season, key
"""
