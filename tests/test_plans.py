"""Physical plans: one Python stage, no cartesian products, filters in the scan."""

import pytest

import turfstat.queries as Q
from turfstat.plans import crosssource, fantasy


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_player_dataset_plan(spark, sf001):
    plan = plan_of(Q.playerstandard(spark, sf001))
    assert plan.count("MapInArrow") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,stats)]" in plan


def test_fantasy_roster_has_no_join_and_no_python(spark, sf001):
    plan = plan_of(fantasy.players_fpl(spark, sf001))
    assert "MapInArrow" not in plan and "BatchEvalPython" not in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("fn", [crosssource.fix_player_names, crosssource.player_cross_source])
def test_cross_source_plans_have_no_cartesian_product(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
