"""Header repair and row selection on extracted tables.

Every function here is a Column expression over one table of the
``tables`` array (``struct<header, labels, rows, commented>``).  They run
once per table, before rows are exploded, so each page is resolved against
its own header and no step needs a shuffle: the rows of one table never
leave the task that parsed them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turfstat.functions.cells import null_if_na
from turfstat.operators.relational import first_per_key, with_value


def select_table(tables: Column, idx: int) -> Column:
    """Table at 0-based position ``idx`` of a page, null when the page has fewer."""
    return F.try_element_at(tables, F.lit(idx + 1))


def flatten_header(table: Column) -> Column:
    """The lowest header row: the stat labels under their group labels."""
    return F.try_element_at(table["header"], F.lit(-1))


def positions(labels: Column) -> Column:
    """0-based positions ``0 .. size-1`` of a label array."""
    n = F.size(labels)
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def kept_positions(labels: Column, drop: tuple[str, ...]) -> Column:
    """Positions of the labels not listed in ``drop`` (every occurrence goes)."""
    dropped = F.array(*[F.lit(x) for x in drop]) if drop else F.array().cast("array<string>")
    return F.filter(positions(labels), lambda i: ~F.array_contains(dropped, F.get(labels, i)))


def missing_labels(labels: Column, required: tuple[str, ...]) -> Column:
    """Required labels absent from the table (a strict drop list needs them)."""
    if not required:
        return F.array().cast("array<string>")
    return F.array_except(F.array(*[F.lit(x) for x in required]), F.coalesce(labels, F.array()))


def drop_labels(labels: Column, drop: tuple[str, ...]) -> Column:
    """The labels that remain after dropping ``drop``."""
    return F.transform(kept_positions(labels, drop), lambda i: F.get(labels, i))


def suffix_duplicate_labels(labels: Column) -> Column:
    """Number repeated labels left to right: ``Gls, Gls, Gls`` -> ``Gls, Gls1, Gls2``."""

    def suffixed(own: Column, x: Column, j: Column) -> Column:
        before = F.size(F.filter(F.slice(own, 1, j), lambda y: y == x))
        return F.concat(x, F.coalesce(F.nullif(before, F.lit(0)).cast("string"), F.lit("")))

    return with_value(labels, lambda own: F.transform(own, lambda x, j: suffixed(own, x, j)))


def rename_labels(labels: Column, mapping: dict[str, str]) -> Column:
    """Rename all at once by exact key; unmapped labels are kept."""
    if not mapping:
        return labels
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.transform(labels, lambda x: F.coalesce(F.try_element_at(m, x), x))


def sanitize_labels(labels: Column, replacements: tuple[tuple[str, str], ...]) -> Column:
    """Replace characters that make awkward column names (``+`` -> ``Plus`` ...)."""

    def fix(x: Column) -> Column:
        for a, b in replacements:
            x = F.replace(x, F.lit(a), F.lit(b))
        return x

    return F.transform(labels, fix)


def rename_positional(kept: Column, names: tuple[str, ...]) -> Column:
    """Positions of the kept columns named by ``names``, in order.

    Returns ``array<int>`` aligned with ``names``, or null when the number of
    kept columns differs from the number of names.
    """
    return F.when(F.size(kept) == len(names), kept)


def column_positions(final_labels: Column, kept: Column, names: tuple[str, ...]) -> Column:
    """Source position of each wanted output name (null when the page lacks it)."""
    wanted = F.array(*[F.lit(n) for n in names])

    def position(both: Column, n: Column) -> Column:
        return F.get(both["kept"], F.array_position(both["labels"], n).cast("int") - 1)

    both = F.struct(final_labels.alias("labels"), kept.alias("kept"))
    return with_value(both, lambda both: F.transform(wanted, lambda n: position(both, n)))


def label_position(labels: Column, label: str) -> Column:
    """0-based position of the first column labelled ``label`` (null if none)."""
    return F.nullif(F.array_position(labels, F.lit(label)).cast("int"), F.lit(0)) - 1


def drop_repeated_headers(rows: Column, position: Column, label: str) -> Column:
    """Drop body rows whose cell at ``position`` is the text ``label``.

    Tables repeat their label row in the body; a null or blank cell is
    kept.
    """
    return with_value(position, lambda at: F.filter(rows, lambda r: ~F.coalesce(F.get(r, at) == F.lit(label), F.lit(False))))


def keep_first_rows(rows: Column, key_pos: Column) -> Column:
    """Keep the first row, in page order, of each value of the key cell.

    Missing keys (NA tokens) form one group.  This is the per-table form of
    a first-row-per-key window: the rows of one table are in one array, so
    no shuffle is needed.
    """
    return with_value(key_pos, lambda at: first_per_key(rows, lambda r: null_if_na(F.get(r, at))))


def number_rows(df, rows: str = "rows", index: str = "row_idx", cells: str = "cells"):
    """One row per body row of each table, with its 0-based page position.

    Positions come from the array order (``posexplode``), never from file
    order or generated ids, so first-row rules stay deterministic.
    """
    keep = [c for c in df.columns if c != rows]
    return df.select(*keep, F.posexplode(rows).alias(index, cells)).withColumn(index, F.col(index).cast("int"))
