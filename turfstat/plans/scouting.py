"""Work lists for scouts, for the curator of the alias table and for squad planning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.functions.text import normalize_name
from turfstat.operators.relational import latest_per_group
from turfstat.plans import fantasy
from turfstat.plans.crosssource import name_map
from turfstat.plans.documents import landed_documents
from turfstat.plans.site import dataset_rows, parse_pages
from turfstat.plans.specs import PLAYER_SPECS, PLAYER_STANDARD
from turfstat.session import materialize, ship_by_value
from turfstat.sources.landed import SCOPE, History, stat_pages

LS = ["league", "season"]
#: Minutes from which a player is compared with others.
LEAST_MINUTES = 450
#: Columns that tell how much a player played, not how well.
PLAYING_COLUMNS = ("MP", "Starts", "Min", "Played90s", "Subs", "Benched")
TRAIN_UNTIL, PREDICT_SEASON = 2022, 2023
MICROS_PER_DAY = 86_400_000_000


def alias_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """New alias entries for names that match no fantasy player.

    A name fits a player of its scope by the player's short name, or as an
    initial followed by the rest of the full name ("J. Lund" for "Jon Lund").
    Both are looked up by key.  Names that fit several players stay open.
    """
    names = name_map(spark, base).where("method in ('unmatched', 'ambiguous')").select(
        *SCOPE, "source", F.col("name").alias("alias"), normalize_name(F.col("name")).alias("key"))
    players = fantasy.elements(fantasy.payloads(spark, base)).where("player is not null")
    players = players.select(*SCOPE, "comp_id", "player", "web_name").distinct()
    full = normalize_name(F.col("player"))
    initial = F.when(full.rlike(r"^\p{L}[^ ]* "), F.regexp_replace(full, "^(.)[^ ]*", "$1"))
    keys = F.array(normalize_name(F.col("web_name")), initial)
    players = players.select(*SCOPE, "comp_id", F.col("player").alias("canonical"), F.explode(keys).alias("key"))
    fits = names.join(players.where("key != ''"), [*SCOPE, "key"])
    sole = fits.groupBy(*SCOPE, "comp_id", "source", "alias").agg(
        F.min("canonical").alias("canonical"), F.max("canonical").alias("_last")).where("canonical = _last")
    return sole.groupBy("comp_id", "source", "alias", "canonical").agg(F.count("*").alias("n_scopes"))


def scouting_report(spark: SparkSession, base: str) -> DataFrame:
    """Every player's rank among players of the same position, for each published stat.

    Only pages of each league season's newest crawl are parsed beyond the
    standard page.  Counts are taken per 90 minutes.
    """
    usable = "reason is null"
    stats = landed_documents(spark, base).where(usable).where(F.col("kind") == PLAYER_STANDARD.kind)
    crawls = materialize(latest_per_group(stats, LS).select(*SCOPE), "newest-crawls")
    pages = stat_pages(spark, base).join(crawls, SCOPE, "left_semi")
    pages = materialize(parse_pages(pages).where(usable), "newest-pages", by="kind")
    newest = latest_per_group(pages.select(*LS, "kind", "doc_id", "fetched_at"), [*LS, "kind"]).select("doc_id")
    pages = pages.join(newest, "doc_id", "left_semi")

    players = dataset_rows(pages, PLAYER_STANDARD).where(F.col("Player").isNotNull() & F.col("Pos").isNotNull() & (F.col("Min") >= LEAST_MINUTES))
    players = players.select(*LS, "Player", F.substring_index("Pos", ",", 1).alias("family"), F.col("Min").alias("_minutes"))
    rows = None
    for spec in PLAYER_SPECS:
        stat = [F.struct(F.lit(n).alias("stat"), F.col(n).cast("double").alias("number"), F.lit(t == "bigint").alias("counted"))
                for n, t in spec.columns if t in ("bigint", "double") and n not in PLAYING_COLUMNS]
        long = dataset_rows(pages, spec).select(*LS, "Player", F.lit(spec.name).alias("dataset"), F.inline(F.array(*stat)))
        rows = long if rows is None else rows.unionByName(long)
    rows = rows.where("number is not null").join(players, [*LS, "Player"])
    # Whole numbers are divided once, so equal rates are equal doubles.
    rows = rows.withColumn("value", F.when(F.col("counted"), F.col("number") * 90 / F.col("_minutes")).otherwise(F.col("number")))
    group = Window.partitionBy(*LS, "family", "dataset", "stat")
    rows = rows.withColumn("n_players", F.count("*").over(group)).withColumn("_rank", F.percent_rank().over(group.orderBy("value")))
    return rows.select(*LS, "Player", "family", "dataset", "stat", "value", F.when(F.col("n_players") > 1, F.col("_rank")).alias("percentile"), "n_players")


def forecast_examples(payloads: DataFrame) -> DataFrame:
    """Players' points at two consecutive payloads of a league season, with what was known at the first."""
    docs = payloads.where("json_ok")
    following = Window.partitionBy(*LS).orderBy("fetched_at", "doc_id")
    pairs = docs.select(*LS, F.col("doc_id").alias("from_doc"), F.lead("doc_id").over(following).alias("to_doc"),
                        F.lead("fetched_at").over(following).alias("_until")).where("to_doc is not null")
    rows = fantasy.elements(fantasy.first_per_code(docs)).where("code is not null and total_points is not null")
    later = rows.select(F.col("doc_id").alias("to_doc"), "code", F.col("total_points").alias("actual"))
    known = rows.drop(*LS).withColumnRenamed("doc_id", "from_doc")
    both = known.join(pairs, "from_doc").join(later, ["to_doc", "code"])
    started = F.make_timestamp("season", F.lit(8), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    ahead = (F.unix_micros("_until") - F.unix_micros("fetched_at")) / MICROS_PER_DAY
    past = F.greatest((F.unix_micros("fetched_at") - F.unix_micros(started)) / MICROS_PER_DAY, F.lit(7.0))
    return both.select(*LS, "code", "from_doc", "to_doc", "actual", "total_points", ahead.alias("ahead"), (F.col("total_points") / past * ahead).alias("same_pace"))


def points_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each player's total points at the next crawl, forecast from the crawl before.

    Players go on partly at their own pace since August and partly at the pace
    of all.  Seasons up to 2022, archived crawls included, tell how much of
    each; 2023 is forecast.
    """
    examples = materialize(forecast_examples(fantasy.payloads(spark, History(base))), "forecast-examples")
    train = examples.where(F.col("season") <= TRAIN_UNTIL).withColumn("gain", (F.col("actual") - F.col("total_points")).cast("double"))
    wanted = examples.where(F.col("season") == PREDICT_SEASON)
    if train.isEmpty():
        wanted = wanted.withColumn("predicted", F.lit(None).cast("double"))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=["same_pace", "ahead"], outputCol="features"),
            LinearRegression(labelCol="gain", fitIntercept=False)]).fit(train)
        wanted = model.transform(wanted).withColumn("predicted", F.col("total_points") + F.col("prediction"))
    return wanted.select(*LS, "code", "from_doc", "to_doc", "actual", "predicted")


def choose_squad(kinds: np.ndarray, costs: np.ndarray, points: np.ndarray, takes: dict[int, int], budget: int) -> list[int] | None:
    """Rows of a squad with the most points: exactly ``takes[kind]`` of each kind, costing at most ``budget``.

    ``best[k, c]`` is the most that ``k`` players of the current kind add at
    a cost of ``c`` in all; what was chosen is remembered for each step.
    """
    none = np.iinfo(np.int64).min // 2
    total = np.full(budget + 1, none)
    total[0] = 0
    steps = []
    for kind, n in takes.items():
        best = np.full((n + 1, budget + 1), none)
        best[0] = total
        for row in np.flatnonzero((kinds == kind) & (costs <= budget)).tolist():
            cost = int(costs[row])
            added = np.full((n, budget + 1), none)
            added[:, cost:] = best[:-1, :budget + 1 - cost] + points[row]
            taken = added > np.maximum(best[1:], none // 2)
            best[1:][taken] = added[taken]
            steps.append((row, cost, taken))
        steps.append((-1, n, None))
        total = best[n]
    at = int(np.argmax(total))
    if total[at] <= none // 2:
        return None
    chosen, left = [], 0
    for row, cost, taken in reversed(steps):
        if row < 0:
            left = cost
        elif left and taken[left - 1, at]:
            chosen.append(row)
            left, at = left - 1, at - cost
    return chosen


def best_squad(spark: SparkSession, base: str, budget: float = 100.0) -> DataFrame:
    """The fantasy squad with the most points that a budget allows, per league season.

    One task settles one league season: a payload lists some hundred players.
    """
    ship_by_value(__name__)
    docs = materialize(fantasy.latest_payloads(fantasy.payloads(spark, base)), "latest-payloads")
    players = fantasy.elements(fantasy.first_per_code(docs)).where("code is not null and now_cost is not null and total_points is not null")
    players = players.select(*LS, "doc_id", "element_type", "code", "player", F.round(F.col("now_cost") * 10).cast("long").alias("tenths"), "total_points")
    rules = docs.select("doc_id", F.col("element_types.id").alias("kinds"), F.col("element_types.squad_select").alias("takes"))
    limit = round(budget * 10)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        listed = first["kinds"] is not None  # a payload without its positions allows no squad
        takes = {int(k): int(n) for k, n in zip(first["kinds"], first["takes"], strict=True) if k == k and n == n and k is not None and n} if listed else {}
        chosen = choose_squad(rows["element_type"].to_numpy(), rows["tenths"].to_numpy(), rows["total_points"].to_numpy(), takes, limit) if takes else None
        if chosen is None:
            return pd.DataFrame(columns=["league", "season", "doc_id", "squad_points", "squad_cost", "codes", "players"])
        squad = rows.iloc[chosen].sort_values("code")
        return pd.DataFrame({
            "league": [first["league"]], "season": [first["season"]], "doc_id": [first["doc_id"]],
            "squad_points": [squad["total_points"].sum()], "squad_cost": [squad["tenths"].sum() / 10],
            "codes": [squad["code"].tolist()], "players": [squad["player"].tolist()]})

    schema = "league string, season int, doc_id long, squad_points long, squad_cost double, codes array<long>, players array<string>"
    return players.join(rules, "doc_id").groupBy(*LS).applyInPandas(choose, schema)
