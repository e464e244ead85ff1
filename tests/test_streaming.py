"""Streaming jobs: results equal the batch queries, and a restart repeats nothing."""

import tempfile

from turfstat.plans import catalog
from turfstat.streaming import jobs


def test_quarantine_stream_matches_batch_and_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted((r.source, r.doc_id, r.reason) for r in jobs.stream_quarantine(spark, sf001, work).collect())
    again = sorted((r.source, r.doc_id, r.reason) for r in jobs.stream_quarantine(spark, sf001, work).collect())
    batch = sorted((r.source, r.doc_id, r.reason) for r in catalog.quarantine_documents(spark, sf001).collect())
    assert first == batch
    assert again == first


def test_latest_prices_stream_restart_is_idempotent(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(map(tuple, jobs.stream_latest_prices(spark, sf001, work).collect()))
    again = sorted(map(tuple, jobs.stream_latest_prices(spark, sf001, work).collect()))
    assert first == again
    assert len({(r[0], r[1], r[2]) for r in first}) == len(first)


def test_stream_ingest_matches_batch_counts(spark, sf0001):
    from pyspark.sql import functions as F

    from turfstat.plans import refresh

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = {r.table: r.n_rows for r in jobs.stream_dataset_ingest(spark, sf0001, work).collect()}
    batch = {
        r.table: r.n
        for r in refresh.dataset_scope_counts(spark, sf0001).groupBy("table").agg(F.sum("n_rows").alias("n")).collect()
    }
    for table in refresh.DATASET_ORDER:
        assert streamed[table] == batch.get(table, 0), table
    again = {r.table: r.n_rows for r in jobs.stream_dataset_ingest(spark, sf0001, work).collect()}
    assert again == streamed
