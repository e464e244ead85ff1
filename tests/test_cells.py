"""Typing of table cells."""

from pyspark.sql import functions as F

from turfstat.functions.cells import typed_cell


def test_cell_typing(spark):
    cells = ["1,234", "+0.35", "FW,MF", "24-123", "1d", "", "N/A", "12", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    out = df.select(
        typed_cell(F.col("c"), "bigint").alias("l"),
        typed_cell(F.col("c"), "double").alias("d"),
        typed_cell(F.col("c"), "string").alias("s"),
    ).collect()
    assert [r.l for r in out] == [1234, None, None, None, None, None, None, 12, None]
    assert [r.d for r in out] == [1234.0, 0.35, None, None, None, None, None, 12.0, None]
    assert [r.s for r in out] == ["1,234", "+0.35", "FW,MF", "24-123", "1d", None, None, "12", None]
