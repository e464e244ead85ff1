"""Table extraction from page text (the one Python stage).

All pages here are made up for the tests.
"""

from turfstat.sources.html_tables import extract_tables


def grid(page):
    return [(h, r) for h, r, _ in extract_tables(page)]


def test_colspan_rowspan_tfoot_and_short_rows():
    page = (
        "<table><thead><tr><th colspan='2'>G</th><th>H</th></tr><tr><th>A</th><th>B</th><th>C</th></tr></thead>"
        "<tbody><tr><td rowspan='2'>x</td><td>1</td><td>2</td></tr><tr><td>y</td><td>z</td></tr>"
        "<tr><td>short</td></tr></tbody><tfoot><tr><td>f</td><td>g</td><td>h</td></tr></tfoot></table>"
    )
    (header, rows), = grid(page)
    assert header == [["G", "G", "H"], ["A", "B", "C"]]
    assert rows == [["x", "1", "2"], ["x", "y", "z"], ["short", "", ""], ["f", "g", "h"]]


def test_leading_th_rows_are_the_header_without_thead():
    page = "<table><tr><th>Rk</th><th>Player</th></tr><tr><td>1</td><td>Ana</td></tr></table>"
    (header, rows), = grid(page)
    assert header == [["Rk", "Player"]]
    assert rows == [["1", "Ana"]]


def test_entities_breaks_spaces_and_omitted_closing_tags():
    page = "<table><tr><th>P</th><th>Q</th></tr><tr><td>N&uacute;&ntilde;ez<br>Jr<td>Kim  O&#39;Dell\n</tr></table>"
    (_, rows), = grid(page)
    assert rows == [["Núñez Jr", "Kim O'Dell"]]


def test_hidden_empty_and_script_tables_take_no_position():
    page = (
        "<table style='display: none'><tr><td>promo</td></tr></table>"
        "<table></table><table><tr><td> </td></tr></table>"
        "<script>var t = '<table><tr><td>no</td></tr></table>';</script>"
        "<table><tr><th>A</th></tr><tr><td>1</td></tr></table>"
    )
    tables = extract_tables(page)
    assert len(tables) == 1
    assert tables[0][0] == [["A"]]


def test_comment_markers_are_deleted_and_recorded():
    page = "<table><tr><th>A</th></tr><tr><td>1</td></tr></table><!-- <table><tr><th>B</th></tr><tr><td>2</td></tr></table> -->"
    tables = extract_tables(page)
    assert [t[0] for t in tables] == [[["A"]], [["B"]]]
    assert [t[2] for t in tables] == [False, True]


def test_no_page_gives_no_tables():
    assert extract_tables(None) == []
    assert extract_tables("<html><body>429</body></html>") == []


def test_rows_read_at_once_equal_rows_read_tag_by_tag():
    cells = ["<th scope='row'>Ana <b>B.</b></th>", "<td>1,204</td>", "<td> x&amp;y <br>z</td>", "<td></td>"]
    closed = "<table><tr><th>A</th><th>B</th><th>C</th><th>D</th></tr>" + f"<tr>{''.join(cells)}</tr>" * 2 + "</table>"
    unclosed = closed.replace("</td></tr>", "</tr>")
    assert grid(closed) == grid(unclosed) == [([["A", "B", "C", "D"]], [["Ana B.", "1,204", "x&y z", ""]] * 2)]
