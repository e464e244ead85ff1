import json

from turfstat.llm import page_text

#: A made-up site: each page has its own menu words, advert, notice and comments.
PAGE = """<!DOCTYPE html><html><head><title>{t}</title><style>p{{margin:0}}</style><script>var x="<p>no</p>";</script></head><body>
<div id="cookie-notice">We use cookies {i}</div><nav><ul><li><a href="/a">{t} menu</a></li></ul></nav>
<div class="layout"><div class="sidebar"><p>Side {i} with many other words {i}</p></div>
<div class="post-body"><h1>{t}</h1><p>First   part &amp; more<br>of {i}.<p>Second <b>bold</b>, {t}.</p><ul><li>one {i}<li>two</ul>
<form><input value="x">Sign up</form></div></div>
<section class="comments"><p>A reader said {i}</p></section><footer>&copy; site {i}</footer></body></html>"""


def test_article_without_the_template(spark):
    rows = [(i, f"https://a.example.com/{i}", PAGE.format(t=f"Title {i}", i=i)) for i in range(30)]
    rows += [(90, "https://alone.example.com/", PAGE.format(t="Alone", i=7)), (91, None, "<p>just text"), (92, "odd", None), (93, "http://a.example.com/", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in page_text.page_texts(pages).collect()}
    for i in range(30):
        assert got[i].text == f"Title {i}\nFirst part & more of {i}.\nSecond bold, Title {i}.\none {i}\ntwo"
        assert got[i].n_chars == len(got[i].text)
    assert "Second bold, Alone." in got[90].text
    assert [got[i].text for i in (91, 92, 93)] == ["just text", "", ""]
    assert page_text.page_texts(pages.limit(0)).count() == 0


def texts(spark, bodies):
    rows = [(i, f"https://b.example.com/{i}", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    return [r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def words(*key):
    return " ".join(f"{'-'.join(map(str, key))}w{k}" for k in range(40))


def test_all_paragraphs_and_sections_of_an_article(spark):
    for tag in ("p", "section", "div"):
        for n in (2, 5):
            parts = [[f"T{i}", *(words(i, k) for k in range(3))] for i in range(n)]
            got = texts(spark, [f"<article><h1>{t}</h1>" + "".join(f"<{tag}>{x}</{tag}>" for x in own) + "</article>" for t, *own in parts])
            assert got == ["\n".join(own) for own in parts]


def test_templates_of_one_host(spark):
    news = [f"<div class='main'><p>{words('n', i)}</p><p>{words('m', i)}</p></div>" for i in range(20)]
    shop = [f"<div class='main'><p>Teaser {i}</p></div><div class='goods'><p>{words('s', i)}</p><p>{words('t', i)}</p></div>" for i in range(6)]
    got = texts(spark, news + shop)
    assert got[:20] == [f"{words('n', i)}\n{words('m', i)}" for i in range(20)]
    assert got[20:] == [f"{words('s', i)}\n{words('t', i)}" for i in range(6)]


def test_constant_texts_in_an_article_are_template(spark):
    got = texts(spark, [f"<article><p>{words(i)}</p><div class='box7'>Read our magazine</div><p>End {i}</p></article>" for i in range(5)])
    assert got == [f"{words(i)}\nEnd {i}" for i in range(5)]


def test_rare_structures_join_the_template_they_align_with(spark):
    def tree(*labels):
        return json.dumps(["html", [[x, []] for x in labels]])

    news, shop = tree(*"abcdefgh"), tree(*"stuvwxyz")
    rare = {tree(*"abcdefg", f"n{i}"): news for i in range(30)} | {tree(*"stuvwxy", f"s{i}"): shop for i in range(30)}
    alone = {tree(*"ab", f"x{i}", *"123456"): None for i in range(5)}
    rows = [("h", news, 9), ("h", shop, 4), *(("h", s, 1) for s in [*rare, *alone]), ("other", tree("a"), 1), ("many", tree("b"), 7)]
    counted = spark.createDataFrame(rows, "host string, structure string, pages long")
    for block in (1, 7, 200):
        got = {r.structure: r.template for r in page_text.templates(counted, block).collect()}
        assert got == {s: rare.get(s) or s for _, s, _ in rows}
