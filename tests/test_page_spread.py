from pyspark.sql import functions as F

from turfstat.sources.html_tables import spread, tables_from_batches


def test_pages_of_one_row_group_reach_all_cores(spark, tmp_path):
    pages = spark.range(400).select("id", F.sha2(F.col("id").cast("string"), 512).alias("html"))
    pages.coalesce(1).write.parquet(f"{tmp_path}/pages")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1k")  # many scan partitions, of which one has the rows
    try:
        counts = spread(spark.read.parquet(f"{tmp_path}/pages")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(size, before)
    assert len(counts) >= spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in counts) == 400


def test_few_pages_are_held_at_once():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"id": list(range(20)), "html": ["<table><tr><td>x</td></tr></table>"] * 20})
    out = list(tables_from_batches(iter([batch]), "html", ["id"]))
    assert [i for b in out for i in b["id"].to_pylist()] == list(range(20))
    assert max(b.num_rows for b in out) <= 8


def test_batches_of_large_pages_are_small(spark):
    import pyarrow as pa

    from turfstat.sources.html_tables import html_tables

    pages = spark.range(0, 30, 1, 1).select("id", F.repeat(F.lit("x"), 1_000_000).alias("html"))
    html_tables(pages)  # sets how pages are handed over
    sizes = pages.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) < 10_000_000
