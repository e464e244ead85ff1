"""Header repair and row selection as array expressions, checked on one table."""

from pyspark.sql import functions as F

from turfstat.operators import headers as H
from turfstat.plans.site import dataset_rows
from turfstat.plans.specs import TableSpec


def test_suffix_rename_and_drop(spark):
    df = spark.createDataFrame([(["Att", "Cmp", "Att", "Att", "xA", "xA"],)], "labels array<string>")
    row = df.select(
        H.suffix_duplicate_labels(F.col("labels")).alias("s"),
        H.drop_labels(F.col("labels"), ("xA",)).alias("d"),
        H.rename_labels(F.col("labels"), {"Att": "Cmp", "Cmp": "Att"}).alias("r"),
        H.missing_labels(F.col("labels"), ("xA", "Gls")).alias("m"),
    ).first()
    assert row.s == ["Att", "Cmp", "Att1", "Att2", "xA", "xA1"]
    assert row.d == ["Att", "Cmp", "Att", "Att"]
    assert row.r == ["Cmp", "Att", "Cmp", "Cmp", "xA", "xA"]
    assert row.m == ["Gls"]


def test_keep_first_rows_keeps_page_order_and_one_null_group(spark):
    rows = [["1", "Ana"], ["Rk", "Player"], ["2", "Ana"], ["3", None], ["4", ""], ["5", "Kim"]]
    df = spark.createDataFrame([(rows,)], "rows array<array<string>>")
    out = df.select(H.keep_first_rows(F.col("rows"), F.lit(1)).alias("k")).first().k
    assert out == [["1", "Ana"], ["Rk", "Player"], ["3", None], ["5", "Kim"]]


def test_reduced_player_table_end_to_end(spark):
    # A made-up reduced player table: drop Rk and Squad, rename Gls and its per-90 twin.
    header = [["", "", "", "", "Total", "Per 90"], ["Rk", "Player", "Squad", "Min", "Gls", "Gls"]]
    rows = [
        ["1", "Ana Núñez", "Northport", "1,800", "10", "0.50"],
        ["Rk", "Player", "Squad", "Min", "Gls", "Gls"],
        ["2", "Ana Núñez", "Southby", "90", "1", "1.00"],
        ["3", "Kim O'Dell", "Southby", "0", "0", ""],
    ]
    tables = [{"header": header, "labels": header[-1], "rows": rows, "commented": True}] * 3
    parsed = spark.createDataFrame(
        [(1, "s", "L", 2021, "stats", tables)],
        "doc_id bigint, snapshot_id string, league string, season int, kind string, "
        "tables array<struct<header:array<array<string>>, labels:array<string>, rows:array<array<string>>, commented:boolean>>",
    )
    spec = TableSpec(
        name="t", kind="stats", table_idx=2, drop=("Rk", "Squad"),
        rename={"Gls": "Goals", "Gls1": "G90"},
        columns=(("Player", "string"), ("Min", "bigint"), ("Goals", "bigint"), ("G90", "double")),
    )
    out = [tuple(r)[4:] for r in dataset_rows(parsed, spec).collect()]
    assert out == [("Ana Núñez", 1800, 10, 0.5), ("Kim O'Dell", 0, 0, None)]


def test_team_table_needs_its_width(spark):
    labels = ["Squad", "x", "Gls"]
    tables = [{"header": [labels], "labels": labels, "rows": [["A", "1", "2"]], "commented": False}]
    parsed = spark.createDataFrame(
        [(1, "s", "L", 2021, "stats", tables)],
        "doc_id bigint, snapshot_id string, league string, season int, kind string, "
        "tables array<struct<header:array<array<string>>, labels:array<string>, rows:array<array<string>>, commented:boolean>>",
    )
    ok = TableSpec(name="t", kind="stats", table_idx=0, drop=("x",), width=3, skip_label=None, key=None,
                   columns=(("Team", "string"), ("Goals", "bigint")))
    wide = TableSpec(name="t", kind="stats", table_idx=0, drop=("x",), width=4, skip_label=None, key=None,
                     columns=(("Team", "string"), ("Goals", "bigint")))
    assert [tuple(r)[4:] for r in dataset_rows(parsed, ok).collect()] == [("A", 2)]
    assert dataset_rows(parsed, wide).count() == 0
