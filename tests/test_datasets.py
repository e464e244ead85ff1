"""Dataset queries over the sample tables: schemas, keys and document-level rules."""

import pytest
from pyspark.sql import functions as F

import turfstat.queries as Q
from turfstat.plans import catalog, fantasy, feed
from turfstat.plans.specs import SITE_SPECS


@pytest.mark.parametrize("spec", SITE_SPECS, ids=[s.name for s in SITE_SPECS])
def test_site_dataset_schema_and_key(spark, sf001, spec):
    df = getattr(Q, spec.name)(spark, sf001)
    assert df.columns == ["doc_id", "snapshot_id", "league", "season", *spec.names]
    types = dict(df.dtypes)
    for name, typ in spec.columns:
        assert types[name] == typ
    key = "Team" if spec.positional else "Player"
    n = df.count()
    assert n > 0
    if not spec.positional:
        assert df.select("doc_id", key).distinct().count() == n


def test_players_fpl_rules(spark, sf001):
    df = fantasy.players_fpl(spark, sf001)
    assert df.select("doc_id", "id").distinct().count() == df.count()
    # price is stored in tenths
    assert df.filter(F.col("now_cost") * 10 != F.round(F.col("now_cost") * 10)).count() == 0
    # a null first name is skipped when joining names
    bad = df.filter(F.col("first_name").isNull() & F.col("second_name").isNotNull() & (F.col("player") != F.col("second_name")))
    assert bad.count() == 0


def test_quarantine_reasons_exclude_datasets(spark, sf001):
    q = catalog.quarantine_documents(spark, sf001)
    bad = {r.doc_id for r in q.filter(F.col("source") == "stat_pages").collect()}
    used = {r.doc_id for r in Q.playerstandard(spark, sf001).select("doc_id").distinct().collect()}
    assert not (bad & used)
    assert set(r.reason for r in q.collect()) <= {
        "no_response", "http_error", "truncated", "malformed_json", "missing_table", "missing_label", "width_mismatch"
    }


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = feed.players_understat(spark, sf001)
    b = feed.players_understat(spark, sf001).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
