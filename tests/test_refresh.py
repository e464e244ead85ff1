"""Publication: all-or-nothing switch, restart safety, idempotent reruns and incremental merges."""

import tempfile

import pytest
from pyspark.sql import functions as F

from turfstat.plans import refresh
from turfstat.sinks.publish import Publication
from turfstat.sources.landed import CRAWL_TABLES, read_table


def manifest(df):
    return {r.table: r.n_rows for r in df.collect()}


@pytest.fixture(scope="module")
def full(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return target, manifest(refresh.weekly_refresh(spark, sf0001, target))


def test_stopped_refresh_leaves_previous_publication(spark, sf0001, full):
    target, first = full
    pub = Publication(spark, target)
    before = pub.current_run()
    try:
        refresh.weekly_refresh(spark, sf0001, target, stop_after=3)
        raise AssertionError("the run should have stopped")
    except refresh.RefreshStopped:
        pass
    assert pub.current_run() == before
    assert set(first) == set(refresh.DATASET_ORDER) | {"quarantine"}
    assert pub.read("players_fpl").count() == first["players_fpl"]
    second = manifest(refresh.weekly_refresh(spark, sf0001, target))
    assert first == second
    assert pub.current_run() != before


def test_tables_are_written_side_by_side(spark, sf0001, monkeypatch):
    write, open_now, most = refresh.write_parts, [], []

    def counted(rows, path):
        open_now.append(path)
        most.append(len(open_now))
        try:
            return write(rows, path)
        finally:
            open_now.remove(path)

    monkeypatch.setattr(refresh, "write_parts", counted)
    with pytest.raises(refresh.RefreshStopped):
        refresh.weekly_refresh(spark, sf0001, tempfile.mkdtemp(prefix="run-", dir="/tmp"), stop_after=1)
    assert max(most) > 1


def test_incremental_runs_equal_a_full_refresh(spark, sf0001, full):
    full_target, full_counts = full
    inc_target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # first run sees landings up to a cut, the second run the rest
    refresh.incremental_refresh(spark, sf0001, inc_target, landed_until="2024-05-08 12:55:00")
    second = refresh.incremental_refresh(spark, sf0001, inc_target).collect()
    assert {r.table: r.n_rows for r in second} == full_counts
    full_pub = Publication(spark, full_target)
    inc_pub = Publication(spark, inc_target)
    for table in ("players_fpl", "playerstandard", "passingstats", "quarantine"):
        cols = full_pub.read(table).columns
        a = sorted(map(tuple, full_pub.read(table).collect()), key=repr)
        b = sorted(map(tuple, inc_pub.read(table).select(*cols).collect()), key=repr)
        assert a == b


def test_later_runs_write_only_what_changed(spark, sf0001):
    """New aliases reach old crawls, new feed keys become columns, and one page changes one league season."""
    tables = {name: read_table(spark, sf0001, name) for name in (*CRAWL_TABLES, "name_aliases")}
    held = tables["stat_pages"].where("kind = 'keepers' and http_status = 200").orderBy("doc_id").first()
    # made up for the test: a batch that lands later, whose records have a new key
    batch = tables["xg_batches"].where("body like '%}]'").orderBy("doc_id").limit(1)
    batch = batch.withColumn("doc_id", F.lit(9_000_001).cast("long")).withColumn("body", F.regexp_replace("body", '"id":', '"shirt": "7", "id":'))

    def folder(**changed):
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name, rows in (tables | changed).items():
            rows.write.parquet(f"{path}/{name}.parquet")
        return path

    pages = tables["stat_pages"].where(F.col("doc_id") != held.doc_id)
    batches = tables["xg_batches"].unionByName(batch)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pub = Publication(spark, target)
    refresh.incremental_refresh(spark, folder(stat_pages=pages, name_aliases=tables["name_aliases"].limit(0)), target)
    unnamed = pub.read("playerstandard").select("Player").distinct()
    second = refresh.incremental_refresh(spark, folder(stat_pages=pages, xg_batches=batches), target).collect()
    assert {r.table: r.new_docs for r in second if r.new_docs} == {"players_understat": 1}
    assert pub.read("playerstandard").select("Player").distinct().subtract(unnamed).count()
    assert pub.read("players_understat").where("shirt = '7' and doc_id = 9000001").count()

    base = folder(xg_batches=batches)
    before = pub.manifest()
    third = refresh.incremental_refresh(spark, base, target).collect()
    assert {r.table: r.new_docs for r in third if r.new_docs} == {"keeperbasic": 1}
    for name, entry in pub.manifest()["tables"].items():
        changed = [part for part, path in entry["parts"].items() if path != before["tables"][name]["parts"].get(part)]
        assert [entry["counts"][part][:2] for part in changed] in ([[held.league, held.season]], [])
    full = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.weekly_refresh(spark, base, full)
    for name in refresh.PUBLISHED:
        a, b = Publication(spark, full).read(name), pub.read(name)
        assert a.columns == b.columns
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
