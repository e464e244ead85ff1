"""Extraction of HTML tables from landed pages.

This is the one stage that runs Python inside tasks: Spark has no HTML
parser, and regular expressions alone cannot handle ``colspan``/``rowspan``
or omitted closing tags.  The page column goes to the workers in Arrow
batches through ``mapInArrow``; each page becomes one output row per table,
so the grid stays keyed by ``(doc_id, table_idx)`` and every later step
(header repair, row filtering, typing) is a Spark expression.

Grid rules follow the common reading of HTML tables:

* tables are numbered in document order; tables without any text or with an
  inline ``display:none`` style take no position;
* the header is ``<thead>``, or else the leading rows made only of ``<th>``;
  ``<th>`` and ``<td>`` both count as body cells; ``<tfoot>`` rows come last;
* ``colspan``/``rowspan`` copy the cell text into each covered position and
  short rows are padded with empty cells;
* a cell's text is the entity-decoded text of its descendants with runs of
  white space (including ``<br>``) collapsed to one space and trimmed;
  ``<script>``, ``<style>`` and inline-hidden elements contribute nothing.

Comment markers ``<!--`` and ``-->`` are deleted before parsing, which
exposes tables that a page ships inside comments; the parser still records
whether each table started inside a comment.
"""

from __future__ import annotations

import bisect
import html as _html
import re
from collections.abc import Iterator

import pyarrow as pa

# Largest colspan, as the HTML standard limits it.  Rowspans need no limit:
# they only fill rows that exist.
MAX_COLSPAN = 1000

# Pages whose cells a task holds as Python objects.
PAGES_AT_ONCE = 8

_HIDDEN = re.compile(r"display\s*:\s*none", re.I)
_SPAN_ATTR = re.compile(r"\b(colspan|rowspan)\s*=\s*[\"']?\s*(\d+)", re.I)
_STYLE_ATTR = re.compile(r"\bstyle\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_SECTIONS = {"thead": "head", "tbody": "body", "tfoot": "foot"}

# One element per visible table of a page, in page order.
TABLE_TYPE = pa.struct(
    [
        pa.field("header", pa.list_(pa.list_(pa.string()))),
        pa.field("labels", pa.list_(pa.string())),
        pa.field("rows", pa.list_(pa.list_(pa.string()))),
        pa.field("commented", pa.bool_()),
    ]
)


def uncomment(text: str) -> tuple[str, list[int], list[bool]]:
    """Delete comment markers; return the text and where comments began/ended.

    The second and third values are parallel lists: offsets in the returned
    text and whether the text from that offset on lay inside a comment.
    """
    parts: list[str] = []
    offsets: list[int] = []
    inside: list[bool] = []
    length = 0
    for i, opened in enumerate(text.split("<!--")):
        for j, chunk in enumerate(opened.split("-->")):
            offsets.append(length)
            inside.append(i > 0 and j == 0)
            parts.append(chunk)
            length += len(chunk)
    return "".join(parts), offsets, inside


def _style_hidden(attrs: str) -> bool:
    m = _STYLE_ATTR.search(attrs)
    return bool(m and _HIDDEN.search(m.group(1)))


def _spans(attrs: str) -> tuple[int, int]:
    colspan = rowspan = 1
    for name, value in _SPAN_ATTR.findall(attrs):
        n = max(1, int(value))
        if name.lower() == "colspan":
            colspan = min(n, MAX_COLSPAN)
        else:
            rowspan = n
    return colspan, rowspan


class _Table:
    """A table that is being read: its open section, row and cell, if any."""

    __slots__ = ("start", "hidden", "sections", "section", "row", "cell", "text_from")

    def __init__(self, start: int, hidden: bool):
        self.start = start
        self.hidden = hidden
        # list of (section, rows); each row is (texts, whether all cells are <th>, spans or None)
        self.sections: list[tuple[str, list]] = []
        self.section = "body"
        self.row: list | None = None
        self.cell: tuple | None = None  # (markup so far, is_th, colspan, rowspan)
        self.text_from = 0  # where the markup of the open cell goes on

    def close_cell(self, text: str, end: int):
        if self.cell is not None:
            parts, is_th, cs, rs = self.cell
            if cs > 0:
                markup = text[self.text_from:end]
                self.row.append((_cell_text("".join([*parts, markup]) if parts else markup), is_th, cs, rs))
            self.cell = None

    def close_row(self, text: str, end: int):
        self.close_cell(text, end)
        if self.row is not None:
            self.add_row(_row(self.row))
            self.row = None

    def add_row(self, row: tuple):
        if not self.sections or self.sections[-1][0] != self.section:
            self.sections.append((self.section, []))
        self.sections[-1][1].append(row)

    def pause(self, text: str, end: int, after: int):
        """Leave out what is between two places of the open cell."""
        if self.cell is not None:
            self.cell[0].append(text[self.text_from:end])
        self.text_from = after


def _row(cells: list[tuple[str, bool, int, int]]) -> tuple[list[str], bool, list[tuple[int, int]] | None]:
    """A row from its cells ``(text, is_th, colspan, rowspan)``; spans are only kept where a cell has any."""
    spans = [(cs, rs) for _, _, cs, rs in cells]
    return [c[0] for c in cells], bool(cells) and all(c[1] for c in cells), spans if any(s != (1, 1) for s in spans) else None


def _padded(rows: list[list[str]], width: int) -> list[list[str]]:
    return [r if len(r) == width else r + [""] * (width - len(r)) for r in rows]


def _expand(rows: list) -> list[list[str]]:
    """Resolve colspan/rowspan into a grid of text cells."""
    grid: list[list[str]] = []
    pending: dict[int, list] = {}  # column -> [text, rows still covered]

    def carry(col: int) -> str:
        text, left = pending[col]
        if left <= 1:
            del pending[col]
        else:
            pending[col][1] = left - 1
        return text

    for texts, _, spans in rows:
        if not pending and spans is None:
            grid.append(texts)
            continue
        out: list[str] = []
        col = 0
        for text, (cs, rs) in zip(texts, spans or [(1, 1)] * len(texts), strict=True):
            while col in pending:
                out.append(carry(col))
                col += 1
            for k in range(cs):
                out.append(text)
                if rs > 1:
                    pending[col + k] = [text, rs - 1]
            col += cs
        later = [c for c in pending if c >= col]
        while later and col <= max(later):
            out.append(carry(col) if col in pending else "")
            col += 1
        grid.append(out)
    return _padded(grid, max(map(len, grid), default=0))


def _finish(table: _Table) -> tuple[list[list[str]], list[list[str]]] | None:
    """Split a parsed table into header rows and body rows, or None if empty."""
    head = [r for s, rows in table.sections if s == "head" for r in rows]
    body = [r for s, rows in table.sections if s == "body" for r in rows]
    foot = [r for s, rows in table.sections if s == "foot" for r in rows]
    if not head:
        while body and body[0][1]:
            head.append(body.pop(0))
    if not any(any(texts) for texts, *_ in head + body + foot):
        return None
    header = _expand(head)
    if len(header) > 1:
        header = [r for r in header if any(r)] or header[-1:]
    rows = _expand(body + foot) if (body or foot) else []
    width = max([len(r) for r in header] + [len(r) for r in rows] + [0])
    return _padded(header, width), _padded(rows, width)


_ATTRS = r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+"
_STRUCTURE = "table|thead|tbody|tfoot|tr|td|th"
_NO_MARKUP = "script|style|textarea|title"
# A tag of a table's structure, or a whole element whose content is no markup.
_TOKEN = re.compile(rf"<(?:(/?)({_STRUCTURE})\b({_ATTRS})>|({_NO_MARKUP})\b[^>]*>.*?(?:</\4\b[^>]*>|\Z))", re.I | re.S)
# Most rows are a sequence of closed cells without any such tag inside: they are read at once.
_CELL = rf"<t[dh]\b{_ATTRS}>([^<]*+(?:<(?!/?(?:{_STRUCTURE}|{_NO_MARKUP})\b)[^<]*+)*+)</t[dh]>"
_CELLS = re.compile(_CELL, re.I)
_PLAIN_ROW = re.compile(rf"(?:\s*+{_CELL})*+\s*+</tr>", re.I)
_INLINE_BREAK = re.compile(r"<br\b[^>]*>|</(?:p|div|li)\s*>", re.I)
_ANY_TAG = re.compile(r"<(?:[^>\"']|\"[^\"]*\"|'[^']*')*>|<[^>]*>")
_HIDDEN_ELEMENT = re.compile(
    r"<([a-zA-Z][a-zA-Z0-9]*)\b[^>]*style\s*=\s*[\"'][^\"']*display\s*:\s*none[^>]*>.*?</\1\s*>", re.I | re.S
)


def _cell_text(raw: str) -> str:
    """Text of a cell's markup: hidden elements dropped, breaks as spaces, tags removed."""
    if "<" in raw:
        if "display" in raw:
            raw = _HIDDEN_ELEMENT.sub("", raw)
        raw = _INLINE_BREAK.sub(" ", raw)
        raw = _ANY_TAG.sub("", raw)
    if "&" in raw:
        raw = _html.unescape(raw)
    return " ".join(raw.split())


def _cell(tag: str, attrs: str) -> tuple[bool, int, int]:
    """Whether a cell is a ``<th>``, and its spans; a hidden cell covers no column."""
    if not attrs:
        return tag.lower() == "th", 1, 1
    low = attrs.lower()
    cs, rs = _spans(attrs) if "span" in low else (1, 1)
    return tag.lower() == "th", 0 if "style" in low and _style_hidden(attrs) else cs, rs


def _plain_row(text: str, start: int) -> tuple[tuple, int] | None:
    """The row that opens before ``start`` and its end, if it is only closed cells that cover one column and are not hidden."""
    m = _PLAIN_ROW.match(text, start)
    if m is None:
        return None
    low = m.group().lower()
    if "colspan" in low or "rowspan" in low or "display" in low:
        return None
    cells = _CELLS.findall(text, start, m.end())
    texts = [_cell_text(raw) if "<" in raw or "&" in raw else " ".join(raw.split()) for raw in cells]
    return (texts, bool(cells) and "<td" not in low, None), m.end()


def extract_tables(text: str | None) -> list[tuple[list[list[str]], list[list[str]], bool]]:
    """All visible, non-empty tables of a page as (header, rows, commented).

    One pass over the tags of table structure, nested tables included;
    everything between them is a cell's markup, whose text is taken at once.  The
    cells of a row that holds nothing else are taken together.  A
    cell outside a row opens one, as browsers do.  Tags that nothing is open for
    are passed over.
    """
    if not text:
        return []
    text, offsets, inside = uncomment(text)
    stack: list[_Table] = []
    found: list[tuple[int, list, list, bool]] = []

    def close_table(end: int) -> None:
        table = stack.pop()
        table.close_row(text, end)
        done = None if table.hidden else _finish(table)
        if done is not None:
            found.append((table.start, *done, inside[bisect.bisect_right(offsets, table.start) - 1]))

    after = 0
    while m := _TOKEN.search(text, after):
        after = m.end()
        closing, tag, attrs, _ = m.groups()
        tag = tag and tag.lower()
        if tag == "table" and not closing:
            hidden = _style_hidden(attrs) or bool(stack and stack[-1].hidden)
            if stack:
                stack[-1].pause(text, m.start(), len(text))  # until the nested table ends
            stack.append(_Table(m.start(), hidden))
            continue
        if not stack:
            continue
        table = stack[-1]
        if tag == "td" or tag == "th":
            table.close_cell(text, m.start())
            if not closing:
                if table.row is None:
                    table.row = []
                table.cell, table.text_from = ([], *_cell(tag, attrs)), m.end()
        elif tag == "tr":
            table.close_row(text, m.start())
            if not closing:
                plain = _plain_row(text, after)
                if plain:
                    row, after = plain
                    table.add_row(row)
                else:
                    table.row = []
        elif tag is None:
            table.pause(text, m.start(), m.end())
        elif tag == "table":
            close_table(m.start())
            if stack:
                stack[-1].text_from = m.end()
                if stack[-1].cell is not None:
                    stack[-1].cell[0].append(" ")  # a nested table parts the words around it
        else:
            table.close_row(text, m.start())
            table.section = "body" if closing else _SECTIONS[tag]
    while stack:  # tables left open at the end of a cut-off page still count
        close_table(len(text))
    found.sort(key=lambda x: x[0])
    return [(h, r, c) for _, h, r, c in found]


def tables_from_batches(
    batches: Iterator[pa.RecordBatch], html_col: str, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: each page row gains a ``tables`` array.

    Columns named in ``keep`` are passed through unchanged, so scope columns
    stay with the tables and no join is needed to get them back.  Tables of few
    pages are held as Python objects at a time.
    """
    for batch in (whole.slice(i, PAGES_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, PAGES_AT_ONCE)):
        pages = batch.column(html_col).to_pylist()
        tables = [
            [
                {"header": h, "labels": h[-1] if h else [], "rows": r, "commented": c}
                for h, r, c in extract_tables(page)
            ]
            for page in pages
        ]
        arrays = [batch.column(name) for name in keep]
        arrays.append(pa.array(tables, type=pa.list_(TABLE_TYPE)))
        yield pa.RecordBatch.from_arrays(arrays, names=keep + ["tables"])


def spread(pages):
    """Spread pages evenly over the cluster.

    One task reads all pages of a Parquet row group, and other parts of the
    file get none, so the number of scan partitions does not tell how many
    tasks have pages.  Parsing takes far longer than moving the compressed bodies.
    """
    return pages.repartition(max(pages.sparkSession.sparkContext.defaultParallelism, pages.rdd.getNumPartitions()))


# Pages per Arrow batch handed to the extractor: pages run to about a
# megabyte, so the usual 10,000-row batches would hold gigabytes.
MAX_PAGES_PER_BATCH = 64
# Bytes per batch, whatever the size of the pages: a worker holds two batches at a time.
MAX_BATCH_BYTES = 4 << 20


def _bound_batches(spark) -> None:
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key, "10000"))
    if current <= 0 or current > MAX_PAGES_PER_BATCH:
        spark.conf.set(key, str(MAX_PAGES_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(MAX_BATCH_BYTES))


def _ship_by_value() -> None:
    """Pickle this module's code into the task, so executors need no install."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def html_tables(pages, html_col: str = "html", keep: list[str] | None = None):
    """Extract every table of every page into a ``tables`` array column.

    ``tables`` holds ``struct<header, labels, rows, commented>`` per visible
    table in page order; ``labels`` is the lowest header row.  Columns named
    in ``keep`` (default: all but the html) pass through.  Select and filter
    ``pages`` before calling: the optimizer cannot push anything through the
    Python stage, and only the columns handed over cross into Python.
    """
    from pyspark.sql.types import StructField, StructType
    from pyspark.sql.pandas.types import from_arrow_type

    _ship_by_value()
    _bound_batches(pages.sparkSession)
    keep = keep if keep is not None else [c for c in pages.columns if c != html_col]
    slim = spread(pages.select(*keep, html_col))
    kept = [f for f in slim.schema.fields if f.name in keep]
    schema = StructType(kept + [StructField("tables", from_arrow_type(pa.list_(TABLE_TYPE)), True)])
    return slim.mapInArrow(lambda it: tables_from_batches(it, html_col, keep), schema)
