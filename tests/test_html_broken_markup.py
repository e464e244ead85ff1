"""The table extractor against the standard library's parser on markup made up for the test.

Tags are missing, repeated or in the wrong order, and tables may nest.
"""

from html.parser import HTMLParser

from hypothesis import example, given, settings
from hypothesis import strategies as st

from turfstat.sources.html_tables import extract_tables


class Tables(HTMLParser):
    """Tables as lists of rows of (text, is a header cell), in page order."""

    def __init__(self, page):
        super().__init__()
        self.tables, self.open = [], []
        self.feed(page)
        self.close()

    def end(self, *what):
        """Nothing more goes into the open row or cell of the innermost table."""
        for name in what:
            self.open[-1][name] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.open.append({"rows": [], "row": None, "cell": None})
            self.tables.append(self.open[-1]["rows"])
        elif self.open and tag == "tr":
            self.end("cell")
            self.open[-1]["row"] = []
            self.open[-1]["rows"].append(self.open[-1]["row"])
        elif self.open and tag in ("td", "th"):
            if self.open[-1]["row"] is None:
                self.handle_starttag("tr", [])
            self.open[-1]["cell"] = ["", tag == "th"]
            self.open[-1]["row"].append(self.open[-1]["cell"])

    def handle_endtag(self, tag):
        if self.open and tag in ("td", "th"):
            self.end("cell")
        elif self.open and tag == "tr":
            self.end("cell", "row")
        elif self.open and tag == "table":
            self.open.pop()
            self.handle_data(" ")

    def handle_data(self, data):
        if self.open and self.open[-1]["cell"]:
            self.open[-1]["cell"][0] += data


def expected(page):
    out = []
    for rows in Tables(page).tables:
        rows = [[(" ".join(text.split()), th) for text, th in row] for row in rows]
        if any(text for row in rows for text, _ in row):
            width = max(map(len, rows))
            n = next((i for i, row in enumerate(rows) if not row or not all(th for _, th in row)), len(rows))
            rows = [[text for text, _ in row] + [""] * (width - len(row)) for row in rows]
            header = rows[:n]
            if n > 1:
                header = [row for row in header if any(row)] or header[-1:]
            out.append((header, rows[n:]))
    return out


SCRIPT = "<script>'<td>no'</script>"
PIECES = ["<table>", "</table>", "<tr>", "</tr>", "<td>", "<TD title='a > b'>", "</td>", "<th>", "</th>", "x", "y z", "&amp;", "<b>", "</b>", "\n", SCRIPT]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=40))
@example(["<th>", "x", "<th>", "y z", "<tr>", "<td>", "x", "</table>"])
@example(["<tr>", "<td>", "x", "<table>", "<td>", "x", "</table>", "x", "</td>"])
def test_broken_tables_are_read_like_the_standard_parser_reads_them(pieces):
    page = "<table>" + "".join(pieces)
    assert [(h, r) for h, r, _ in extract_tables(page)] == expected(page.replace(SCRIPT, ""))
