"""Column expressions for names and page text.  All run inside the JVM."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that have no Unicode decomposition but a customary ASCII spelling
# (lower case; names are lower-cased before folding).
SPECIAL_FOLDS = {
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "ħ": "h",
    "ı": "i",
    "ŀ": "l",
    "ŧ": "t",
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
}


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str]:
    """``translate`` strings folding accented Latin letters to their base letter.

    Derived from the Unicode decomposition of every lower-case letter in the
    Latin blocks U+00C0-U+024F and U+1E00-U+1EFF, plus the one-letter
    entries of SPECIAL_FOLDS.
    """
    src, dst = [], []
    for cp in list(range(0xC0, 0x250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        if ch != ch.lower():
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base.isascii() and base != ch:
            src.append(ch)
            dst.append(base)
    for k, v in SPECIAL_FOLDS.items():
        if len(v) == 1 and k not in src:
            src.append(k)
            dst.append(v)
    return "".join(src), "".join(dst)


def full_name(*parts: Column) -> Column:
    """Name parts joined by one space; a null part is skipped, an empty one kept."""
    return F.concat_ws(" ", *parts)


def scale_value(col: Column, divisor: float = 10) -> Column:
    """True division as a double (fantasy prices are stored in tenths)."""
    return col.cast("double") / F.lit(float(divisor))


def uncomment_html(col: Column) -> Column:
    """Delete every ``<!--`` and then every ``-->``, keeping the text between."""
    return F.replace(F.replace(col, F.lit("<!--"), F.lit("")), F.lit("-->"), F.lit(""))


def fold_accents(col: Column) -> Column:
    """Accented Latin letters to ASCII, for composed and decomposed input.

    Expects lower-case text.  Combining marks (decomposed accents) are
    removed, composed letters translated, and multi-letter folds applied.
    """
    src, dst = _fold_tables()
    out = F.regexp_replace(col, r"\p{M}+", "")
    out = F.translate(out, src, dst)
    for k, v in SPECIAL_FOLDS.items():
        if len(v) > 1:
            out = F.replace(out, F.lit(k), F.lit(v))
    return out


def normalize_name(col: Column) -> Column:
    """Matching key of a person or club name.

    Lower case, accents folded to ASCII, punctuation other than spaces and
    hyphens removed, white space collapsed and trimmed.  ``José  Ødegård``
    and ``jose odegard`` give the same key.
    """
    out = fold_accents(F.lower(col))
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\s -]", "")
    out = F.regexp_replace(out, r"[\s\u00a0]+", " ")
    return F.trim(out)


def name_tokens(key: Column) -> Column:
    """Distinct space-separated tokens of a name key."""
    return F.array_distinct(F.filter(F.split(key, " "), lambda t: t != F.lit("")))
