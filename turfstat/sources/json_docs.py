"""JSON payloads as tables.

Each body is parsed once into a VARIANT (``try_parse_json``); a body that
is not valid JSON yields null and is quarantined.  Named arrays are then
read with a declared element type (``try_variant_get``), or, for feeds
without a fixed key list, as ``array<map<string,string>>`` so every key a
record carries survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, null when it is not valid JSON."""
    return F.call_function("try_parse_json", body)


def variant_get(v: Column, path: str, type_sql: str) -> Column:
    """Typed value at ``path`` of a VARIANT, null when absent or of another shape."""
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_sql))


def is_object_with_array(v: Column, key: str) -> Column:
    """The JSON value is an object whose ``key`` holds an array."""
    return v.isNotNull() & variant_get(v, f"$.{key}", "array<variant>").isNotNull()


def is_array(v: Column) -> Column:
    return v.isNotNull() & variant_get(v, "$", "array<variant>").isNotNull()


def json_collections(
    docs: DataFrame, body: str, collections: dict[str, str], required: tuple[str, ...] | None = None
) -> DataFrame:
    """Add one typed array column per named collection of each payload.

    ``collections`` maps an array key of the payload to the SQL type of its
    elements (``struct<...>``); fields not named are ignored.  Adds
    ``json_ok``: the body is valid JSON and every key in ``required``
    (default: all collections) holds an array.
    """
    out = docs.withColumn("_v", parse_body(F.col(body)))
    ok = F.col("_v").isNotNull()
    for key in required if required is not None else tuple(collections):
        ok = ok & variant_get(F.col("_v"), f"$.{key}", "array<variant>").isNotNull()
    out = out.withColumn("json_ok", ok)
    for key, elem in collections.items():
        out = out.withColumn(key, variant_get(F.col("_v"), f"$.{key}", f"array<{elem}>"))
    return out.drop("_v")


def json_records(docs: DataFrame, body: str) -> DataFrame:
    """Add ``records array<map<string,string>>`` for bodies that are JSON arrays.

    Values keep the text as given; a JSON null becomes a null value under a
    present key, which keeps "key absent" and "value null" apart.
    """
    v = parse_body(F.col(body))
    return (
        docs.withColumn("_v", v)
        .withColumn("records", variant_get(F.col("_v"), "$", "array<map<string,string>>"))
        .withColumn("json_ok", F.col("records").isNotNull())
        .drop("_v")
    )


def explode_records(docs: DataFrame, column: str, index: str) -> DataFrame:
    """One row per array element with its 0-based position, in array order."""
    keep = [c for c in docs.columns if c != column]
    return docs.select(*keep, F.posexplode(column).alias(index, "_rec")).withColumn(
        index, F.col(index).cast("int")
    )
