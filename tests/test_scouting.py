"""Squad choice against all combinations, forecasts, percentiles and the history of crawls."""

from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from turfstat.plans import fantasy, refresh, scouting
from turfstat.sources.landed import History


def best_by_trying(kinds, costs, points, takes, budget):
    picks = [list(combinations(np.flatnonzero(kinds == k).tolist(), n)) for k, n in takes.items()]
    squads = [sum(squad, ()) for squad in product(*picks)]
    return max((int(points[list(s)].sum()) for s in squads if costs[list(s)].sum() <= budget), default=None)


@pytest.mark.parametrize("seed", range(30))
def test_squad_is_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    kinds, costs, points = rng.integers(1, 4, 11), rng.integers(0, 12, 11), rng.integers(-5, 20, 11)
    takes, budget = {1: 1, 2: 2, 3: 2}, int(rng.integers(5, 40))
    squad = scouting.choose_squad(kinds, costs, points, takes, budget)
    best = best_by_trying(kinds, costs, points, takes, budget)
    if best is None:
        assert squad is None
    else:
        assert len(set(squad)) == 5 and costs[squad].sum() <= budget and points[squad].sum() == best
        assert all((kinds[squad] == k).sum() == n for k, n in takes.items())


def test_squad_keeps_the_budget(spark, sf001):
    rows = scouting.best_squad(spark, sf001).collect()
    assert rows
    for row in rows:
        assert row.squad_cost <= 100 and row.codes == sorted(set(row.codes)) and len(row.players) == len(row.codes)


def test_forecast_beats_standing_still(spark, sf001):
    found = scouting.points_forecast(spark, sf001).toPandas()
    payloads = fantasy.payloads(spark, History(sf001))
    before = fantasy.elements(fantasy.first_per_code(payloads)).select(F.col("doc_id").alias("from_doc"), "code", "total_points").toPandas()
    both = found.merge(before, on=["from_doc", "code"])
    assert len(both) == len(found) > 0

    def error(values):
        return float(((both.actual - values) ** 2).mean() ** 0.5)

    assert error(both.predicted) <= 0.95 * error(both.total_points)


def test_percentiles_count_smaller_values(spark, sf0001):
    rows = scouting.scouting_report(spark, sf0001).toPandas()
    keys = ["league", "season", "family", "dataset", "stat"]
    assert len(rows) and not rows.duplicated(["league", "season", "Player", "dataset", "stat"]).any()
    for _, group in list(rows.groupby(keys))[::40]:
        values = group.value.to_numpy()
        assert (group.n_players == len(values)).all()
        smaller = (values[None, :] < values[:, None]).sum(1)
        if len(values) > 1:
            assert np.allclose(group.percentile, smaller / (len(values) - 1))
        else:
            assert group.percentile.isna().all()


def test_history_adds_the_archive_to_what_is_published(spark, sf0001):
    history = refresh.history_backfill(spark, sf0001).toPandas().groupby("table")[["n_rows", "n_archived"]].sum()
    recent = {row[0]: row[1] for row in refresh.weekly_refresh(spark, sf0001).collect()}
    assert set(history.index) == set(refresh.DATASET_ORDER)
    for table, n in history.iterrows():
        assert n.n_archived > 0 and n.n_rows - n.n_archived == recent[table]


def test_suggestions_need_one_fitting_player(spark, monkeypatch):
    """Names made up for the test: an initial, a short name, two namesakes and a stranger."""
    scope = ("s1", "PRM", 2023)
    names = [("J. Lund", "unmatched"), ("BJØRN", "ambiguous"), ("A. Holm", "unmatched"), ("Zed", "unmatched"), ("K. Berg", "exact")]
    found = spark.createDataFrame([(*scope, "xg_batches", *n) for n in names], "snapshot_id string, league string, season int, source string, name string, method string")
    players = [("Jon Lund", None), ("Per Dahl", "Bjorn"), ("Ann Holm", "Ann"), ("Ada Holm", ""), ("Kim Berg", "Berg")]
    roster = spark.createDataFrame([(*scope, 9, *p) for p in players], "snapshot_id string, league string, season int, comp_id long, player string, web_name string")
    monkeypatch.setattr(scouting, "name_map", lambda *_: found)
    monkeypatch.setattr(scouting.fantasy, "payloads", lambda *_: None)
    monkeypatch.setattr(scouting.fantasy, "elements", lambda _: roster)
    rows = {tuple(r) for r in scouting.alias_suggestions(spark, "").collect()}
    assert rows == {(9, "xg_batches", "J. Lund", "Jon Lund", 1), (9, "xg_batches", "BJØRN", "Per Dahl", 1)}
