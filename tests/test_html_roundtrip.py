"""Render-then-extract round trip of the table extractor on generated grids."""

import html

from hypothesis import given, settings
from hypothesis import strategies as st

from turfstat.sources.html_tables import extract_tables

cell = st.text(alphabet=st.sampled_from(list("abcXYZ019 ,.&<>'\"éØ-+%/")), min_size=0, max_size=8)


def render(header, rows, commented):
    head = "".join(f"<th>{html.escape(h)}</th>" for h in header)
    body = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in r) + "</tr>" for r in rows)
    table = f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"
    return f"<html><body><p>x</p>{'<!--' if commented else ''}{table}{'-->' if commented else ''}</body></html>"


def norm(s):
    return " ".join(s.split())


@settings(max_examples=150, deadline=None)
@given(
    width=st.integers(min_value=1, max_value=5),
    data=st.data(),
    commented=st.booleans(),
)
def test_render_then_extract_is_identity(width, data, commented):
    header = data.draw(st.lists(cell.filter(lambda s: s.strip()), min_size=width, max_size=width))
    rows = data.draw(st.lists(st.lists(cell, min_size=width, max_size=width), min_size=1, max_size=6))
    tables = extract_tables(render(header, rows, commented))
    assert len(tables) == 1
    got_header, got_rows, got_commented = tables[0]
    assert got_header[-1] == [norm(h) for h in header]
    assert got_rows == [[norm(c) for c in r] for r in rows]
    assert got_commented == commented
