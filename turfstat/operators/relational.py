"""Relational operators: first row per key, occurrence numbers, lookups, latest per group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turfstat.session import materialize


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Keep the first row per ``keys`` by ``order`` (null keys form one group).

    Unlike ``dropDuplicates`` the kept row is determined by ``order``.
    Spark plans this as a window with a group limit, so only one row per key
    survives the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter("_first = 1").drop("_first")


def occurrence_number(df: DataFrame, keys: list[str], order: list[Column | str], out: str) -> DataFrame:
    """0-based running count of rows within each ``keys`` group, in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def running_number(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """As :func:`occurrence_number`, for groups of any size.

    Rows are sorted into ranges of keys and order, so a large group takes many
    ranges.  Each range numbers its own rows, and a prefix sum over the ranges'
    counts tells how many of the group's rows come before.  Null keys form one group.
    """
    rows = df.repartitionByRange(*keys, *order).withColumn("_range", F.struct(*keys, F.spark_partition_id().alias("_at")))
    rows = materialize(rows, "ranges")
    earlier = Window.partitionBy(*(f"_range.{k}" for k in keys)).orderBy("_range._at")
    counts = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    counts = counts.select("_range", (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    rows = rows.withColumn("_within", within).join(counts, "_range")
    return rows.withColumn(out, F.col("_before") + F.col("_within")).drop("_range", "_before", "_within")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row.

    A lambda computes what it refers to again for each element.  The optimizer
    also moves earlier columns into it, so naming a column first does not help.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def first_per_key(arr: Column, key: Callable[[Column], Column]) -> Column:
    """Elements of an array kept when their ``key`` value appears for the first time.

    Keys are compared as text, which Spark hashes: each is computed once, and
    each distinct one takes the element at its first position.  Null keys form one group.
    """

    def named(x: Column) -> Column:
        return F.coalesce(F.concat(F.lit("="), key(x).cast("string")), F.lit(""))

    def first(all_: Column, keys: Column) -> Column:
        return F.transform(F.array_distinct(keys), lambda k: F.get(all_, F.array_position(keys, k).cast("int") - 1))

    return with_value(arr, lambda all_: with_value(F.transform(all_, named), lambda keys: first(all_, keys)))


def keep_first_in_array(df: DataFrame, column: str, key: Callable[[Column], Column]) -> DataFrame:
    """Keep the first element of array column ``column`` per value of ``key(element)``.

    The per-row form of :func:`keep_first`, for groups that live inside one
    row (the elements of one payload): no shuffle.  Null keys form one group.
    """
    return df.withColumn(column, first_per_key(F.col(column), key))


def latest_per_group(
    df: DataFrame, keys: list[str], time_col: str = "fetched_at", tie_col: str = "doc_id"
) -> DataFrame:
    """The row with the latest ``time_col`` per ``keys``; ties go to the larger ``tie_col``."""
    return keep_first(df, keys, [F.col(time_col).desc(), F.col(tie_col).desc()])


def lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    value: str,
    out: str,
    scope: list[str] | None = None,
) -> DataFrame:
    """Many-to-one left lookup adding ``out`` from ``dim.value``.

    A miss gives null.  The dimension must have one row per (scope, key);
    a repeated key fails the job instead of silently multiplying rows.
    Spark chooses broadcast or shuffle from the dimension's size.
    """
    scope = scope or []
    counted = dim.groupBy(*scope, dim_key).agg(
        F.count(F.lit(1)).alias("_n"), F.first(value, ignorenulls=False).alias(out)
    )
    checked = counted.select(
        *scope,
        F.col(dim_key).alias(key + "__k"),
        F.when(F.col("_n") == 1, F.col(out)).otherwise(
            F.raise_error(F.concat(F.lit("duplicate lookup key "), F.col(dim_key).cast("string")))
        ).alias(out),
    )
    cond = [df[key] == checked[key + "__k"]] + [df[s] == checked[s] for s in scope]
    joined = df.join(checked, cond, "left")
    return joined.drop(key + "__k", *[checked[s] for s in scope])


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep exactly ``names``, in that order; a missing column is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[F.col(f"`{n}`") for n in names])
