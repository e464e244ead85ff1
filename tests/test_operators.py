"""Small operators: strict selection, lookups, occurrence numbers, type inference, row numbering."""

import pytest
from pyspark.sql import functions as F

from turfstat.functions.cells import coerce_types
from turfstat.functions.text import full_name, scale_value, uncomment_html
from turfstat.operators.headers import number_rows
from turfstat.operators.relational import keep_first, lookup, occurrence_number, select_columns


def test_select_columns_is_strict(spark):
    df = spark.createDataFrame([(1, "a")], "id int, `1/3` string")
    assert select_columns(df, ["1/3", "id"]).columns == ["1/3", "id"]
    with pytest.raises(KeyError):
        select_columns(df, ["id", "missing"])


def test_lookup_miss_and_duplicate_key(spark):
    facts = spark.createDataFrame([(1, 7), (1, 99), (2, 7)], "doc int, team int")
    dim = spark.createDataFrame([(1, 7, "Northport"), (2, 8, "Southby")], "doc int, id int, name string")
    got = sorted(
        tuple(r) for r in lookup(facts, dim, "team", "id", "name", "team_name", ["doc"]).select("doc", "team", "team_name").collect()
    )
    assert got == [(1, 7, "Northport"), (1, 99, None), (2, 7, None)]
    dup = dim.unionByName(spark.createDataFrame([(1, 7, "Other")], "doc int, id int, name string"))
    with pytest.raises(Exception):
        lookup(facts, dup, "team", "id", "name", "team_name", ["doc"]).collect()


def test_occurrence_number_and_keep_first(spark):
    df = spark.createDataFrame([(1, "A", 0), (1, "A", 1), (1, None, 2), (1, None, 3), (2, "A", 0)], "doc int, p string, i int")
    occ = {(r.doc, r.i): r.n for r in occurrence_number(df, ["doc", "p"], ["i"], "n").collect()}
    assert occ == {(1, 0): 0, (1, 1): 1, (1, 2): 0, (1, 3): 1, (2, 0): 0}
    kept = sorted((r.doc, r.i) for r in keep_first(df, ["doc", "p"], ["i"]).collect())
    assert kept == [(1, 0), (1, 2), (2, 0)]


def test_coerce_types_inferred(spark):
    df = spark.createDataFrame([("1,234", "0.5", "FW,MF"), ("", "2", "DF"), ("7", "N/A", "")], "a string, b string, c string")
    out = coerce_types(df, ["a", "b", "c"])
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "string"}
    assert [tuple(r) for r in out.collect()] == [(1234, 0.5, "FW,MF"), (None, 2.0, "DF"), (7, None, None)]


def test_number_rows_keeps_array_order(spark):
    df = spark.createDataFrame([(1, [["x"], ["y"], ["z"]])], "doc int, rows array<array<string>>")
    assert [(r.row_idx, r.cells[0]) for r in number_rows(df).collect()] == [(0, "x"), (1, "y"), (2, "z")]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("Ana", "Núñez", 55, "a<!--b-->c"), (None, "Kim", 40, "x"), ("", "Bo", 41, "")],
                               "f string, s string, c bigint, h string")
    rows = df.select(full_name(F.col("f"), F.col("s")).alias("n"), scale_value(F.col("c")).alias("v"),
                     uncomment_html(F.col("h")).alias("u")).collect()
    assert [(r.n, r.v, r.u) for r in rows] == [("Ana Núñez", 5.5, "abc"), ("Kim", 4.0, "x"), (" Bo", 4.1, "")]


def test_scan_documents_reads_raw_files(spark):
    import os
    import tempfile

    from turfstat.sources.landed import scan_documents

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up landed responses, one per file, in partition folders
    for league, body in (("AAA", "<html><table><tr><th>A</th></tr></table></html>"), ("BBB", "{\"elements\": []}")):
        folder = os.path.join(root, f"league={league}")
        os.makedirs(folder)
        with open(os.path.join(folder, "doc.txt"), "w") as fh:
            fh.write(body)
    docs = scan_documents(spark, root, "text", body="html")
    got = sorted((r.league, r.html[:6]) for r in docs.collect())
    assert got == [("AAA", "<html>"), ("BBB", "{\"elem")]
    assert docs.select("doc_id").distinct().count() == 2
