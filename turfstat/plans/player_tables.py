"""Player tables that new fantasy payloads are merged into.

A table lives in a publication folder together with the ids of the payloads
it holds.  A run parses only payloads that are not among them, merges their
players and publishes the result, so payloads can arrive in any order, in any
grouping, or twice, and readers never see a half-merged table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.plans.fantasy import LS, current_rows, elements, first_per_code, newest_rows, payloads, scd_versions
from turfstat.session import materialize, scratch_dir
from turfstat.sinks.publish import Publication, new_run_id, overwrite_table

KEYS = [*LS, "code"]
CURRENT, STATES, HISTORY, APPLIED = "players_current", "player_states", "player_history", "applied_payloads"
Merge = Callable[[Publication | None, DataFrame], dict[str, DataFrame]]


def merge_current(stored: Publication | None, players: DataFrame) -> dict[str, DataFrame]:
    """One row per player: values of the newest payload, first and last time seen."""
    rows = current_rows(players)
    return {CURRENT: newest_rows(stored.read(CURRENT).unionByName(rows) if stored else rows)}


def merge_history(stored: Publication | None, players: DataFrame) -> dict[str, DataFrame]:
    """Versions of each player's club, position and price; only those of players in new payloads are rebuilt.

    A late payload can split a version, so the state at every payload is kept too.
    """
    states = players.select(*KEYS, "fetched_at", "doc_id", "player", "team_name", "position", "now_cost")
    if not stored:
        return {STATES: states, HISTORY: scd_versions(states)}
    touched = states.select(*KEYS).distinct()
    states = stored.read(STATES).unionByName(states)
    rebuilt = scd_versions(states.join(touched, KEYS, "left_semi"))
    return {STATES: states, HISTORY: stored.read(HISTORY).join(touched, KEYS, "left_anti").unionByName(rebuilt)}


def merge_payloads(docs: DataFrame, target: str, merge: Merge) -> Publication:
    """Merge the payloads that the tables under ``target`` don't hold yet (``docs`` as ``fantasy.payloads``)."""
    spark = docs.sparkSession
    published = Publication(spark, target)
    stored = published if published.current_run() else None
    if stored:
        docs = docs.join(stored.read(APPLIED), "doc_id", "left_anti")
    players = materialize(elements(first_per_code(docs)).where("code is not null"), "new-players")
    applied = docs.where("json_ok").select("doc_id")
    tables = merge(stored, players) | {APPLIED: applied.union(stored.read(APPLIED)) if stored else applied}
    run_id = new_run_id()
    published.publish(run_id, {name: overwrite_table(rows, published.table_path(run_id, name)) for name, rows in tables.items()})
    return published


def players_current_upsert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Current row per fantasy player and league season, after merging the folder's payloads into ``target``."""
    merged = merge_payloads(payloads(spark, base), target or scratch_dir(spark, "players-current"), merge_current)
    return merged.read(CURRENT).drop("doc_id")


def player_history_scd(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Slowly changing history of each player's club, position and price, after merging into ``target``."""
    return merge_payloads(payloads(spark, base), target or scratch_dir(spark, "player-history"), merge_history).read(HISTORY)
