"""Cross-source work: name reconciliation, club names, the per-player view
joining the three sources, consistency checks and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.functions.cells import text_to_double, text_to_long
from turfstat.functions.text import normalize_name
from turfstat.operators.graph import connected_components
from turfstat.operators.names import match_names
from turfstat.operators.relational import latest_per_group
from turfstat.plans import fantasy, feed
from turfstat.plans.site import dataset_rows, newest_parsed, newest_usable, parse_pages, player_names
from turfstat.plans.specs import PLAYER_SPECS, PLAYER_STANDARD, SPECS, TEAM_STANDARD
from turfstat.session import ensure_checkpoint_dir
from turfstat.session import materialize as materialize_df
from turfstat.sources.landed import SCOPE, STAT_PAGES, XG, name_aliases, stat_pages

SITE_SOURCE = STAT_PAGES
FEED_SOURCE = XG


class SiteData:
    """Stat-site datasets of one input, parsing each page once.

    The kind filter is applied before the Python parse (it cannot be pushed
    through it), so building several datasets parses each page once.  With
    ``materialize`` the parse of all requested kinds is checkpointed to the
    shared checkpoint folder, for jobs that read the same pages in several
    branches of one plan; ``by_kind``, each branch opens the pages of its own
    kinds alone.
    """

    def __init__(
        self, spark: SparkSession, base: str, kinds: tuple[str, ...] | None = None, materialize: bool = False, by_kind: bool = True
    ):
        self.pages = stat_pages(spark, base, kinds)
        self._parsed: dict[tuple[str, ...], DataFrame] = {}
        self._all = None
        if materialize:
            self._all = materialize_df(parse_pages(self.pages), "parsed-pages", by="kind" if by_kind else None)

    def parsed(self, *kinds: str) -> DataFrame:
        if self._all is not None:
            return self._all.filter(F.col("kind").isin(*kinds))
        if kinds not in self._parsed:
            self._parsed[kinds] = parse_pages(self.pages.filter(F.col("kind").isin(*kinds)))
        return self._parsed[kinds]

    def dataset(self, name: str, extra: list[str] | None = None, usable_only: bool = False) -> DataFrame:
        spec = SPECS[name]
        return dataset_rows(self.parsed(spec.kind), spec, extra, usable_only)

    def latest(self, name: str, keys: list[str], extra: list[str] | None = None) -> DataFrame:
        """Rows of the newest usable page of the dataset's kind per ``keys``."""
        spec = SPECS[name]
        if self._all is not None:
            return dataset_rows(newest_parsed(self.parsed(spec.kind), keys), spec, extra)
        return dataset_rows(newest_usable(self.pages.filter(F.col("kind") == spec.kind), keys), spec, extra)


def site_names(site: SiteData) -> DataFrame:
    """Distinct Player names of the eleven player datasets, per scope."""
    names = player_names(site.parsed(*(spec.kind for spec in PLAYER_SPECS)), PLAYER_SPECS, extra=["comp_id"])
    names = names.select(*SCOPE, "comp_id", F.col("Player").alias("name")).distinct()
    return names.withColumn("source", F.lit(SITE_SOURCE))


def feed_names(batches: DataFrame) -> DataFrame:
    rows = feed.records(batches)
    return rows.select(
        *SCOPE, "comp_id", F.col("_rec").getItem("player_name").alias("name"), F.lit(FEED_SOURCE).alias("source")
    ).distinct()


def canonical_names(payload_docs: DataFrame) -> DataFrame:
    return fantasy.elements(payload_docs).select(*SCOPE, F.col("player").alias("canonical")).distinct()


def name_map(spark: SparkSession, base: str, site: SiteData | None = None, max_distance: int = 2) -> DataFrame:
    """The name reconciliation table of an input (see ``operators.names``).

    The distinct names and canonicals are small next to the pages they come
    from; they are checkpointed so the matcher's several passes over them
    neither re-parse pages nor carry the parse plan along.
    """
    ensure_checkpoint_dir(spark)
    # each page feeds the name list once, so it is parsed inside this plan
    site = site or SiteData(spark, base)
    names = materialize_df(site_names(site).unionByName(feed_names(feed.batches(spark, base))), "names")
    canon = materialize_df(canonical_names(fantasy.payloads(spark, base)), "canonicals")
    return materialize_df(match_names(names, canon, name_aliases(spark, base), SCOPE, max_distance), "name-map")


def fix_player_names(spark: SparkSession, base: str) -> DataFrame:
    """Canonical (fantasy) spelling for every stat-site and feed player name of a scope."""
    return name_map(spark, base).select(*SCOPE, "source", "name", "canonical", "method", "distance")


def club_name_map(spark: SparkSession, base: str) -> DataFrame:
    """Club names of the stat site and the feed matched to fantasy club names per league season."""
    ls = ["league", "season"]
    docs = fantasy.payloads(spark, base).filter("json_ok")
    fclubs = (
        docs.select(*ls, F.explode("teams").alias("_t"))
        .select(*ls, F.col("_t.name").alias("fantasy_name"))
        .filter(F.col("fantasy_name").isNotNull())
        .distinct()
        .withColumn("_key", normalize_name(F.col("fantasy_name")))
    )
    by_key = fclubs.groupBy(*ls, "_key").agg(F.count(F.lit(1)).alias("_n"), F.first("fantasy_name").alias("_only"))
    site = SiteData(spark, base, ("stats",))
    sclubs = site.dataset(TEAM_STANDARD.name).select(*ls, F.col("Team").alias("club"), F.lit("site").alias("source"))
    recs = feed.records(feed.batches(spark, base))
    parts = F.split(F.col("_rec").getItem("team_title"), ",")
    xclubs = recs.select(*ls, F.explode(parts).alias("club"), F.lit("feed").alias("source")).withColumn(
        "club", F.trim("club")
    )
    clubs = sclubs.unionByName(xclubs).filter(F.col("club").isNotNull()).distinct()
    clubs = clubs.withColumn("_key", normalize_name(F.col("club")))
    out = clubs.join(by_key, ls + ["_key"], "left")
    hit = F.col("_n") == 1
    return out.select(
        *ls, "source", "club",
        F.when(hit, F.col("_only")).alias("fantasy_name"),
        F.coalesce(hit, F.lit(False)).alias("matched"),
    )


def _latest_in_scope(df: DataFrame) -> DataFrame:
    return latest_per_group(df, SCOPE)


def cross_source_frame(spark: SparkSession, base: str, site: SiteData | None = None) -> DataFrame:
    """Elements of each scope's newest payload with their matched site and feed rows.

    Beyond the published cross-source columns it keeps ``position``,
    ``points_per_game``, ``site_pos`` and the stats document, for the
    reports and models built on it.
    """
    site = site or SiteData(spark, base)
    mapping = name_map(spark, base, site).filter(F.col("canonical").isNotNull())

    pdocs = fantasy.payloads(spark, base).filter("json_ok")
    latest_p = _latest_in_scope(pdocs.select(*SCOPE, "doc_id", "fetched_at")).select("doc_id")
    el = fantasy.elements(pdocs.join(latest_p, "doc_id", "left_semi"))
    el = el.withColumn("_n_same", F.count(F.lit(1)).over(_by(["doc_id", "player"])))

    ps = site.latest(PLAYER_STANDARD.name, SCOPE)
    smap = mapping.filter(F.col("source") == SITE_SOURCE).select(*SCOPE, F.col("name").alias("Player"), "canonical", "method")
    s = ps.join(smap, SCOPE + ["Player"]).select(
        *SCOPE, "canonical", "method", F.col("Player").alias("site_name"), F.col("Goals").alias("site_goals"),
        F.col("Min").alias("site_minutes"), F.col("Pos").alias("site_pos"), F.col("doc_id").alias("site_doc_id"),
    )
    s = _one_per_canonical(s, "site_name").drop("method")

    bdocs = feed.batches(spark, base).filter("json_ok")
    latest_b = _latest_in_scope(bdocs.select(*SCOPE, "doc_id", "fetched_at")).select("doc_id")
    recs = feed.records(feed.first_per_id(bdocs.join(latest_b, "doc_id", "left_semi")))
    r = F.col("_rec")
    x = recs.select(
        *SCOPE, "record_idx", r.getItem("player_name").alias("feed_name"), text_to_long(r.getItem("goals")).alias("feed_goals"),
        text_to_long(r.getItem("time")).alias("feed_minutes"), text_to_double(r.getItem("xG")).alias("feed_xg"),
    )
    xmap = mapping.filter(F.col("source") == FEED_SOURCE).select(*SCOPE, F.col("name").alias("feed_name"), "canonical", "method")
    x = _one_per_canonical(x.join(xmap, SCOPE + ["feed_name"]), "record_idx").drop("method", "record_idx")

    base_rows = el.select(*SCOPE, "doc_id", "id", "code", "player", "team_name", "position", "points_per_game", "_n_same")
    unique = base_rows["_n_same"] == 1
    joined = base_rows.join(
        s, [base_rows[c] == s[c] for c in SCOPE] + [(base_rows["player"] == s["canonical"]) & unique], "left"
    ).select(base_rows["*"], "site_name", "site_goals", "site_minutes", "site_pos", "site_doc_id")
    joined = joined.join(
        x, [joined[c] == x[c] for c in SCOPE] + [(joined["player"] == x["canonical"]) & (joined["_n_same"] == 1)], "left"
    ).select(joined["*"], "feed_name", "feed_goals", "feed_minutes", "feed_xg")
    return joined.drop("_n_same")


CROSS_SOURCE_COLUMNS = [
    "snapshot_id", "league", "season", "id", "player", "team_name", "site_name", "site_goals", "site_minutes",
    "feed_name", "feed_goals", "feed_minutes", "feed_xg",
]


def player_cross_source(spark: SparkSession, base: str) -> DataFrame:
    """One row per fantasy element of each scope's newest payload, with matched site and feed numbers."""
    return cross_source_frame(spark, base).select(*CROSS_SOURCE_COLUMNS)


def _by(cols: list[str]):
    from pyspark.sql import Window

    return Window.partitionBy(*cols)


def _one_per_canonical(df: DataFrame, order: str) -> DataFrame:
    """Keep one source row per canonical so joins stay one-to-one: fuzzy matches last, then by ``order``."""
    from pyspark.sql import Window

    w = Window.partitionBy(*SCOPE, "canonical").orderBy(F.col("method") == "fuzzy", F.col(order).asc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def goals_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Matched players whose goals or minutes differ between the stat site and the feed."""
    x = cross_source_frame(spark, base)
    both = x.filter(F.col("site_name").isNotNull() & F.col("feed_name").isNotNull())
    differ = ~F.col("site_goals").eqNullSafe(F.col("feed_goals")) | ~F.col("site_minutes").eqNullSafe(
        F.col("feed_minutes")
    )
    return both.filter(differ).select(
        *SCOPE, "id", "player", "site_goals", "feed_goals", (F.col("site_goals") - F.col("feed_goals")).alias("goal_gap"),
        "site_minutes", "feed_minutes", (F.col("site_minutes") - F.col("feed_minutes")).alias("minute_gap"),
    )


# Stat-site position families and the fantasy position each corresponds to.
POSITION_FAMILIES = {"GK": "GKP", "DF": "DEF", "MF": "MID", "FW": "FWD"}


def site_family(pos):
    """Fantasy position of a stat-site ``Pos`` value (its first listed family)."""
    m = F.create_map(*[F.lit(v) for kv in POSITION_FAMILIES.items() for v in kv])
    return F.try_element_at(m, F.trim(F.split(pos, ",").getItem(0)))


def position_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Matched players whose fantasy position differs from the stat site's listed position."""
    x = cross_source_frame(spark, base).filter(F.col("site_name").isNotNull())
    mismatch = F.col("site_pos").isNull() | ~site_family(F.col("site_pos")).eqNullSafe(F.col("position"))
    return x.filter(mismatch).select(*SCOPE, "id", "player", "position", "site_pos")


def player_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """One identity per real player: fantasy codes and feed ids linked by name matches.

    Edges join a feed record id to a fantasy code when, in some scope, the
    record's name maps (alias, exact or fuzzy) to a name held by exactly one
    fantasy player of that scope.  Components are found by iterative
    minimum-label propagation.
    """
    ensure_checkpoint_dir(spark)
    names = materialize_df(feed_names(feed.batches(spark, base)), "names")
    pdocs = fantasy.payloads(spark, base)
    canon = materialize_df(canonical_names(pdocs), "canonicals")
    mapping = materialize_df(match_names(names, canon, name_aliases(spark, base), SCOPE), "name-map")
    mapped = mapping.filter(F.col("method").isin("alias", "exact", "fuzzy"))
    el = fantasy.elements(pdocs).filter(F.col("code").isNotNull())
    holders = el.groupBy(*SCOPE, "player").agg(F.countDistinct("code").alias("_nc"), F.min("code").alias("code"))
    holders = holders.filter("_nc = 1").select(*SCOPE, F.col("player").alias("canonical"), "code")
    recs = feed.records(feed.batches(spark, base)).select(
        *SCOPE, F.col("_rec").getItem("player_name").alias("name"), F.col("_rec").getItem("id").alias("feed_id")
    ).filter(F.col("feed_id").isNotNull())
    edges = (
        recs.join(mapped.filter(F.col("source") == FEED_SOURCE).select(*SCOPE, "name", "canonical"), SCOPE + ["name"])
        .join(holders, SCOPE + ["canonical"])
        .select(F.concat(F.lit("feed:"), "feed_id").alias("src"), F.concat(F.lit("fantasy:"), F.col("code").cast("string")).alias("dst"))
        .distinct()
    )
    nodes = (
        el.select(F.concat(F.lit("fantasy:"), F.col("code").cast("string")).alias("node"), F.col("code").alias("weight"))
        .unionByName(recs.select(F.concat(F.lit("feed:"), "feed_id").alias("node"), F.lit(None).cast("bigint").alias("weight")))
        .groupBy("node")
        .agg(F.min("weight").alias("weight"))
    )
    comp = connected_components(spark, nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comp.join(sizes, "component")
    return out.select(
        F.when(F.col("node").startswith("fantasy:"), F.lit("fantasy")).otherwise(F.lit("feed")).alias("source"),
        F.regexp_extract("node", r"^[a-z]+:(.*)$", 1).alias("node_id"),
        F.col("min_weight").alias("cluster_id"),
        "cluster_size",
    )
