"""Merges of fantasy payloads and reports over several crawls, on payloads made up for the test."""

import itertools
import json
import tempfile
from datetime import datetime

import pytest

from turfstat.plans import fantasy, player_tables

TEAMS = [{"id": 1, "name": "Reds"}, {"id": 2, "name": "Blues"}]
TYPES = [{"id": 1, "plural_name_short": "GKP"}]


def player(code, team, cost, owned="1.0"):
    return {"id": code, "code": code, "element_type": 1, "first_name": "P", "second_name": str(code), "team": team,
            "now_cost": cost, "total_points": cost, "selected_by_percent": owned}


# Day of August -> players; 7 leaves after the first payload, and 9 changes club and price in between.
CRAWLS = {
    1: [player(7, 1, 40), player(9, 1, 50, "2.5")],
    2: [player(9, 2, 50)],
    3: [player(9, 1, 50)],
    4: [player(9, 1, 55, "4.0")],
}


@pytest.fixture(scope="module")
def base(spark):
    rows = []
    for day, players in CRAWLS.items():
        body = json.dumps({"elements": players, "teams": TEAMS, "element_types": TYPES})
        at = datetime(2023, 8, day)
        rows.append((day, f"s{day}", 1, "L", 2023, at, at, body))
    rows += [rows[0], (5, "s5", 1, "L", 2023, datetime(2023, 8, 5), datetime(2023, 8, 5), "{broken")]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "doc_id long, snapshot_id string, comp_id int, league string, season int, fetched_at timestamp, landed_at timestamp, body string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/fantasy_payloads.parquet")
    return path


def day(t):
    return t and t.day


def test_payloads_merge_in_any_order(spark, base):
    docs = fantasy.payloads(spark, base)
    current = {(7, "Reds", 4.0, 1, 1), (9, "Reds", 5.5, 1, 4)}
    history = [(7, 1, None, "Reds", 4.0, True), (9, 1, 2, "Reds", 5.0, False), (9, 2, 3, "Blues", 5.0, False),
               (9, 3, 4, "Reds", 5.0, False), (9, 4, None, "Reds", 5.5, True)]
    for groups in ([[1, 2, 3, 4]], [[4], [2], [1, 2], [3]], [[1, 3], [1, 2, 3, 4, 5]]):
        targets = [tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2)]
        for ids in groups:
            some = docs.where(docs.doc_id.isin(ids))
            now = player_tables.merge_payloads(some, targets[0], player_tables.merge_current).read(player_tables.CURRENT)
            then = player_tables.merge_payloads(some, targets[1], player_tables.merge_history).read(player_tables.HISTORY)
        assert {(r.code, r.team_name, r.now_cost, day(r.first_seen), day(r.last_seen)) for r in now.collect()} == current
        assert sorted((r.code, day(r.valid_from), day(r.valid_to), r.team_name, r.now_cost, r.is_current) for r in then.collect()) == history


def test_merges_equal_one_run_over_the_folder(spark, base):
    assert player_tables.players_current_upsert(spark, base).count() == 2
    assert player_tables.player_history_scd(spark, base).count() == 5


def test_changes_between_crawls(spark, base):
    changes = [(r.code, day(r.from_fetched), day(r.to_fetched), r.delta) for r in fantasy.price_changes(spark, base).collect()]
    assert changes == [(9, 3, 4, 0.5)]
    swings = [(r.code, r.n_payloads, r.first_pct, r.last_pct, r.change) for r in fantasy.ownership_swings(spark, base).collect()]
    assert swings == [(9, 4, 2.5, 4.0, 1.5)]
    assert {(r.code, r.now_cost) for r in fantasy.price_as_of(spark, base, "2023-08-03 12:00:00").collect()} == {(7, 4.0), (9, 5.0)}
