"""Typing of table cells.

Cells arrive as trimmed text.  Missing-value tokens become null; numbers
lose their thousands separators; a cell that does not parse as the declared
type becomes null instead of failing the job (ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing values (the usual spreadsheet/CSV NA tokens).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Numbers with optional thousands separators; anything else (NA tokens, text
# such as "FW,MF" or "1d") does not match and types as null.
_INTEGER = r"^[+-]?(\d+|\d{1,3}(,\d{3})+)$"
_DECIMAL = r"^[+-]?((\d+|\d{1,3}(,\d{3})+)(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def null_if_na(cell: Column) -> Column:
    return F.when(~cell.isin(list(NA_TOKENS)), cell)


def to_long(cell: Column) -> Column:
    """``1,234`` -> 1234; one regex test and one cast per cell."""
    return F.when(cell.rlike(_INTEGER), F.replace(cell, F.lit(","), F.lit("")).try_cast("bigint"))


def to_double(cell: Column) -> Column:
    return F.when(cell.rlike(_DECIMAL), F.replace(cell, F.lit(","), F.lit("")).try_cast("double"))


def typed_cell(cell: Column, type_name: str) -> Column:
    """A cell as ``bigint``, ``double`` or ``string`` (NA tokens null).

    Pass a column reference, not an expression: the cell is read twice.
    """
    if type_name == "bigint":
        return to_long(cell)
    if type_name == "double":
        return to_double(cell)
    return null_if_na(cell)


def text_to_double(text: Column) -> Column:
    """Numeric text such as ``"4.5"`` or ``"1,200"`` as a double, else null."""
    return to_double(F.trim(text))


def text_to_long(text: Column) -> Column:
    """Integral text as a bigint, else null; ``"3.0"`` is read as 3."""
    d = to_double(F.trim(text))
    return F.when(d == F.floor(d), d.cast("bigint"))


def coerce_types(df, columns: list[str], types: dict[str, str] | None = None):
    """Type text columns as bigint, double or string.

    With ``types`` the schema is declared and the plan stays lazy.  Without
    it, each column's type is inferred from the data by one aggregation
    (every non-missing cell integral -> bigint, numeric -> double, else
    string) that returns one small row.
    """
    if types is None:
        checks = []
        for c in columns:
            cell = null_if_na(F.col(c))
            checks.append(F.bool_and(cell.isNull() | cell.rlike(_INTEGER)).alias(f"{c}__i"))
            checks.append(F.bool_and(cell.isNull() | cell.rlike(_DECIMAL)).alias(f"{c}__d"))
        row = df.agg(*checks).first()
        types = {
            c: "bigint" if row[f"{c}__i"] else "double" if row[f"{c}__d"] else "string" for c in columns
        }
    return df.select(
        *[typed_cell(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    )
