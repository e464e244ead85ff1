"""Fantasy-game payloads: the roster dataset and the reports built on it.

Each payload carries its own dimension arrays (``teams``,
``element_types``), so club and position ids are decoded inside the row
with a map built from those arrays: no join, no shuffle, and each id
resolves only against its own document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.functions.cells import text_to_double
from turfstat.functions.text import full_name, scale_value
from turfstat.operators.relational import keep_first_in_array
from turfstat.sources.json_docs import explode_records, json_collections
from turfstat.sources.landed import FANTASY, distinct_documents, read_table

ELEMENT_TYPE = (
    "struct<id:bigint, code:bigint, element_type:bigint, first_name:string, second_name:string,"
    " web_name:string, team:bigint, photo:string, now_cost:bigint, points_per_game:string,"
    " total_points:bigint, selected_by_percent:string, clean_sheets:bigint, status:string,"
    " news:string, chance_of_playing_next_round:bigint>"
)
TEAM_TYPE = "struct<id:bigint, name:string>"
POSITION_TYPE = "struct<id:bigint, plural_name_short:string, squad_select:bigint>"

DOC_COLUMNS = ["doc_id", "snapshot_id", "comp_id", "league", "season", "fetched_at", "landed_at"]

PLAYERS_FPL_COLUMNS = [
    "doc_id", "snapshot_id", "league", "season", "id", "element_type", "first_name", "second_name",
    "photo", "team", "web_name", "points_per_game", "now_cost", "clean_sheets", "player", "position",
    "team_name",
]


def lookup_map(dim: Column, key: str, value: str) -> Column:
    """A map from a dimension array of one document (entries with a null key are skipped).

    A key occurring twice in one document fails the job, as a lookup with
    an ambiguous key must.
    """
    entries = F.filter(dim, lambda d: d[key].isNotNull())
    return F.map_from_entries(F.transform(entries, lambda d: F.struct(d[key].alias("k"), d[value].alias("v"))))


def lookup(m: Column, key: Column) -> Column:
    """Value for ``key`` in a per-document lookup map; a miss or null key gives null."""
    return F.when(key.isNotNull(), F.try_element_at(m, key))


def payloads(spark: SparkSession, base: str) -> DataFrame:
    """Distinct payload documents with typed collections and ``json_ok``."""
    return parsed_payloads(distinct_documents(read_table(spark, base, FANTASY).select(*DOC_COLUMNS, "body")))


def parsed_payloads(docs: DataFrame) -> DataFrame:
    """As :func:`payloads`, from distinct documents."""
    parsed = json_collections(
        docs.select(*DOC_COLUMNS, "body"),
        "body",
        {"elements": ELEMENT_TYPE, "teams": TEAM_TYPE, "element_types": POSITION_TYPE},
        required=("elements",),
    )
    return parsed.drop("body")


def elements(docs: DataFrame) -> DataFrame:
    """One row per element of each valid payload, decoded and priced.

    Adds ``player`` (first and second name), ``position`` and ``team_name``
    (looked up in the same payload) and ``now_cost`` in the divided unit,
    next to the raw element fields and the document's scope.
    """
    ok = docs.filter("json_ok").select(
        *DOC_COLUMNS,
        lookup_map(F.col("teams"), "id", "name").alias("_teams"),
        lookup_map(F.col("element_types"), "id", "plural_name_short").alias("_types"),
        "elements",
    )
    rows = explode_records(ok, "elements", "element_idx")
    e = F.col("_rec")
    return rows.select(
        *DOC_COLUMNS,
        "element_idx",
        e["id"].alias("id"),
        e["code"].alias("code"),
        e["element_type"].alias("element_type"),
        e["first_name"].alias("first_name"),
        e["second_name"].alias("second_name"),
        e["photo"].alias("photo"),
        e["team"].alias("team"),
        e["web_name"].alias("web_name"),
        e["points_per_game"].alias("points_per_game"),
        scale_value(e["now_cost"]).alias("now_cost"),
        e["clean_sheets"].alias("clean_sheets"),
        full_name(e["first_name"], e["second_name"]).alias("player"),
        lookup(F.col("_types"), e["element_type"]).alias("position"),
        lookup(F.col("_teams"), e["team"]).alias("team_name"),
        F.coalesce(F.map_contains_key("_types", e["element_type"]), F.lit(False)).alias("type_listed"),
        F.coalesce(F.map_contains_key("_teams", e["team"]), F.lit(False)).alias("team_listed"),
        e["total_points"].alias("total_points"),
        e["status"].alias("status"),
        e["news"].alias("news"),
        e["selected_by_percent"].alias("selected_by_percent"),
        e["chance_of_playing_next_round"].alias("chance_of_playing_next_round"),
    )


def players_fpl(spark: SparkSession, base: str) -> DataFrame:
    """Fantasy roster: name, price, position, club and points per game per element."""
    return elements(payloads(spark, base)).select(*PLAYERS_FPL_COLUMNS)


# --- reports over the fantasy elements -------------------------------------------

LS = ["league", "season"]


def first_per_code(docs: DataFrame) -> DataFrame:
    """Keep the first element per code inside each payload (no shuffle)."""
    return keep_first_in_array(docs, "elements", lambda e: e["code"])


def player_elements(spark: SparkSession, base: str) -> DataFrame:
    """Elements of usable payloads, keeping the first element per (payload, code)."""
    return elements(first_per_code(payloads(spark, base)))


def latest_payloads(docs: DataFrame) -> DataFrame:
    """The newest valid payload per (league, season); ties go to the larger doc_id.

    Chosen on the narrow document columns, then semi-joined back, so only
    the winning payloads are exploded.
    """
    ok = docs.filter("json_ok")
    w = Window.partitionBy(*LS).orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    winners = ok.select(*LS, "doc_id", "fetched_at").withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return ok.join(winners.select("doc_id"), "doc_id", "left_semi")


def latest_elements(spark: SparkSession, base: str, dedupe: bool = True) -> DataFrame:
    docs = latest_payloads(payloads(spark, base))
    return elements(first_per_code(docs) if dedupe else docs)


def value_for_money(spark: SparkSession, base: str) -> DataFrame:
    """Top ten players by points per unit of price per league season and position."""
    el = latest_elements(spark, base).filter((F.col("now_cost") > 0) & F.col("position").isNotNull())
    el = el.withColumn("value", F.col("total_points") / F.col("now_cost"))
    w = Window.partitionBy(*LS, "position").orderBy(F.col("value").desc(), F.col("code").asc())
    return (
        el.withColumn("rank", F.row_number().over(w))
        .filter("rank <= 10")
        .select(*LS, "position", F.col("rank").cast("int"), "code", "player", "team_name", "now_cost", "total_points", "value")
    )


def points_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Top ten scorers of fantasy points per league season and position at the latest crawl."""
    el = latest_elements(spark, base).filter(F.col("position").isNotNull())
    w = Window.partitionBy(*LS, "position").orderBy(F.col("total_points").desc(), F.col("code").asc())
    return (
        el.withColumn("rank", F.row_number().over(w))
        .filter("rank <= 10")
        .select(*LS, "position", F.col("rank").cast("int"), "code", "player", "team_name", "total_points")
    )


def availability_report(spark: SparkSession, base: str) -> DataFrame:
    """Players not flagged available at the latest crawl of each league season."""
    el = latest_elements(spark, base, dedupe=False)
    flagged = el.filter(~F.coalesce(F.col("status") == "a", F.lit(False)))
    return flagged.select(
        *LS, "code", "player", "team_name", "status",
        F.col("chance_of_playing_next_round").alias("chance"), "news",
    )


def squad_composition(spark: SparkSession, base: str) -> DataFrame:
    """Players per club and position at the latest crawl of each league season."""
    el = latest_elements(spark, base, dedupe=False)
    return el.groupBy(*LS, "team_name", "position").agg(F.count(F.lit(1)).alias("n_players"))


def fantasy_namesakes(spark: SparkSession, base: str) -> DataFrame:
    """Names held by two or more different players within one payload."""
    el = elements(payloads(spark, base)).filter(F.col("player").isNotNull())
    g = el.groupBy("doc_id", *LS, "player").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    return g.filter(F.size("codes") >= 2)


def fantasy_lookup_misses(spark: SparkSession, base: str) -> DataFrame:
    """Elements whose club or position id has no entry in their own payload."""
    el = elements(payloads(spark, base))
    team_miss = ~F.col("team_listed")
    type_miss = ~F.col("type_listed")
    return el.filter(team_miss | type_miss).select(
        "doc_id", *LS, "id", "team", "element_type",
        F.when(team_miss & type_miss, "both").when(team_miss, "team").otherwise("element_type").alias("missing"),
    )


def _ordered_payloads(el: DataFrame) -> Window:
    return Window.partitionBy(*LS, "code").orderBy("fetched_at", "doc_id")


def price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every price change of a player between consecutive payloads of a league season."""
    el = player_elements(spark, base).filter(F.col("code").isNotNull())
    w = _ordered_payloads(el)
    prev = el.select(
        *LS, "code", "fetched_at", "now_cost",
        F.lag("fetched_at").over(w).alias("from_fetched"),
        F.lag("now_cost").over(w).alias("old_cost"),
    )
    changed = prev.filter(F.col("from_fetched").isNotNull() & ~F.col("old_cost").eqNullSafe(F.col("now_cost")))
    return changed.select(
        *LS, "code", "from_fetched", F.col("fetched_at").alias("to_fetched"), "old_cost",
        F.col("now_cost").alias("new_cost"), (F.col("now_cost") - F.col("old_cost")).alias("delta"),
    )


def scd_versions(el: DataFrame) -> DataFrame:
    """Collapse a sequence of payload states into versions with validity ranges."""
    w = _ordered_payloads(el)
    state_changed = (
        ~F.lag("team_name").over(w).eqNullSafe(F.col("team_name"))
        | ~F.lag("position").over(w).eqNullSafe(F.col("position"))
        | ~F.lag("now_cost").over(w).eqNullSafe(F.col("now_cost"))
        | F.lag("fetched_at").over(w).isNull()
    )
    marked = el.withColumn("_new", state_changed.cast("int"))
    marked = marked.withColumn("_ver", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = marked.filter("_new = 1")
    wv = Window.partitionBy(*LS, "code").orderBy("_ver")
    return starts.select(
        *LS, "code",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        "player", "team_name", "position", "now_cost",
    ).withColumn("is_current", F.col("valid_to").isNull())


CURRENT_VALUES = ["id", "player", "team_name", "position", "now_cost", "total_points"]


def current_rows(el: DataFrame) -> DataFrame:
    """Elements in the form of :func:`newest_rows`: each is first and last seen in its own payload."""
    seen = [F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen")]
    return el.select(*LS, "code", *CURRENT_VALUES, *seen, "doc_id")


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per (league, season, code) with the newest values, combined before the shuffle."""
    newest = F.max(F.struct("last_seen", "doc_id", *CURRENT_VALUES)).alias("_new")
    found = rows.groupBy(*LS, "code").agg(newest, F.min("first_seen").alias("first_seen"))
    return found.select(*LS, "code", *(f"_new.{c}" for c in CURRENT_VALUES), "first_seen", "_new.last_seen", "_new.doc_id")


def ownership_swings(spark: SparkSession, base: str) -> DataFrame:
    """Ownership share at the first and last payload of a league season."""
    el = player_elements(spark, base).filter(F.col("code").isNotNull())
    el = el.withColumn("_pct", text_to_double(F.col("selected_by_percent")))
    first = Window.partitionBy(*LS, "code").orderBy(F.col("fetched_at").asc(), F.col("doc_id").desc())
    last = Window.partitionBy(*LS, "code").orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    g = (
        el.withColumn("_f", F.row_number().over(first))
        .withColumn("_l", F.row_number().over(last))
        .groupBy(*LS, "code")
        .agg(
            F.count(F.lit(1)).alias("n_payloads"),
            F.max(F.when(F.col("_f") == 1, F.col("_pct"))).alias("first_pct"),
            F.max(F.when(F.col("_l") == 1, F.col("_pct"))).alias("last_pct"),
        )
    )
    return g.filter("n_payloads >= 2").withColumn("change", F.col("last_pct") - F.col("first_pct"))


def price_as_of(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Each player's price in the newest payload fetched at or before ``as_of``.

    ``as_of`` is a timestamp literal (UTC); by default the midpoint of the
    fetched range, so the answer is a genuine point-in-time cut.
    """
    el = player_elements(spark, base).filter(F.col("code").isNotNull())
    if as_of is None:
        # Two scalars from one aggregate: the fetched range of the payloads.
        lo, hi = el.agg(F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))).first()
        cut = F.timestamp_micros(F.lit((lo + hi) // 2 if lo is not None else 0))
    else:
        cut = F.lit(as_of).cast("timestamp")
    el = el.filter(F.col("fetched_at") <= cut)
    w = Window.partitionBy(*LS, "code").orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    return el.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(*LS, "code", "now_cost", "fetched_at")


def player_career(spark: SparkSession, base: str) -> DataFrame:
    """Each player's seasons and leagues with final points, by stable code."""
    cur = newest_rows(current_rows(player_elements(spark, base).filter(F.col("code").isNotNull())))
    w = Window.partitionBy("code")
    return cur.select(
        "code", *LS, "player", "team_name", "position", "total_points", "now_cost",
        F.count(F.lit(1)).over(w).alias("n_seasons"),
    )


# DuckDB SQL over the landed tables (registered as views under their names)
# computing the fantasy roster without Spark: an independent statement of
# what ``players_fpl`` returns, used by the tests.
PLAYERS_FPL_SQL = """
WITH docs AS (
  SELECT DISTINCT doc_id, snapshot_id, league, season, body FROM fantasy_payloads
), ok AS (
  SELECT * FROM docs WHERE json_valid(body) AND json_type(body, '$.elements') = 'ARRAY'
), el AS (
  SELECT doc_id, snapshot_id, league, season, unnest(json_extract(body, '$.elements[*]')) AS e FROM ok
), teams AS (
  SELECT doc_id, unnest(json_extract(body, '$.teams[*]')) AS t FROM ok
), types AS (
  SELECT doc_id, unnest(json_extract(body, '$.element_types[*]')) AS t FROM ok
), t2 AS (
  SELECT doc_id, TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) AS id, json_extract_string(t, '$.name') AS name FROM teams
), p2 AS (
  SELECT doc_id, TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) AS id,
         json_extract_string(t, '$.plural_name_short') AS short FROM types
), rows AS (
  SELECT doc_id, snapshot_id, league, season,
    TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
    TRY_CAST(json_extract_string(e, '$.element_type') AS BIGINT) AS element_type,
    json_extract_string(e, '$.first_name') AS first_name,
    json_extract_string(e, '$.second_name') AS second_name,
    json_extract_string(e, '$.photo') AS photo,
    TRY_CAST(json_extract_string(e, '$.team') AS BIGINT) AS team,
    json_extract_string(e, '$.web_name') AS web_name,
    json_extract_string(e, '$.points_per_game') AS points_per_game,
    TRY_CAST(json_extract_string(e, '$.now_cost') AS BIGINT) / 10.0 AS now_cost,
    TRY_CAST(json_extract_string(e, '$.clean_sheets') AS BIGINT) AS clean_sheets
  FROM el
)
SELECT r.doc_id, r.snapshot_id, r.league, r.season, r.id, r.element_type, r.first_name, r.second_name,
       r.photo, r.team, r.web_name, r.points_per_game, r.now_cost, r.clean_sheets,
       concat_ws(' ', r.first_name, r.second_name) AS player, p2.short AS position, t2.name AS team_name
FROM rows r
LEFT JOIN p2 ON p2.doc_id = r.doc_id AND p2.id = r.element_type
LEFT JOIN t2 ON t2.doc_id = r.doc_id AND t2.id = r.team
"""
