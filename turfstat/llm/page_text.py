"""Main text of web pages by wrapper induction over the pages of a host.

Pages of a host are filled into a few templates.  Pages with the same upper
DOM structure share one; a rare structure joins the frequent one of its host
that simple tree matching aligns best with it.  Over all pages of a template,
texts that most of them have at the same place are part of the template (lists
and tables only as a whole), and the other texts are content, unless their tags, names or links say that they
are menus, notices, adverts, forms or comments.  The deepest place that holds
nearly all content is the article's.  A page's text is what stands there,
without the template's texts.

Places are single nodes of a page, never paragraphs or repeated siblings.
Where a place holds less than half of a page's content, the page's own densest
place is taken.  A page that consists mostly of texts common to its template
is a copy of other pages rather than a template, and keeps them.

Rows: null and empty html give an empty text.  Null urls, and those without a
host, count as one host.  Repeated rows are kept; an empty table gives an empty
result.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.session import materialize, ship_by_value

#: Pages that make a structure a template of its own, or a text a part of the template.
SEVERAL = 3
#: Share of common nodes from which a rare structure belongs to a template.
SIMILAR = 0.8
#: Structures of each kind that are compared in one go.
TOGETHER = 200
#: Levels of the DOM that tell templates apart.
LEVELS = 8
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style template noscript svg head title iframe object select textarea button".split())
#: Elements of running text, which are never the place of an article.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th blockquote pre figure figcaption hr".split())
#: Elements whose items are part of a template only all together.
LISTS = frozenset("ul ol dl table".split())
ASIDE = frozenset("nav header footer aside form menu dialog".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE_NAMES = re.compile(
    r"(^|[-_ ])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|nav\w*|newsletter|notice|popup"
    r"|promo\w*|related|replies|reply|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)($|[-_ ])", re.I)
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
#: An open tag that the next one of these closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SPACES = re.compile(r"\s+")


class Node:
    """An element with its children, which are nodes or texts."""

    __slots__ = ("children", "label", "parent", "tag", "aside")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag, self.parent, self.children = tag, parent, []
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".strip()
        self.label = f"{tag}.{re.sub(r'[0-9>]+', '', names)}" if names else tag
        self.aside = (tag in ASIDE or tag in SILENT or bool(ASIDE_NAMES.search(names)) and tag not in ("html", "body", "main", "article")
                      or (attrs.get("role") or "") in ASIDE_ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true")


class Tree(HTMLParser):
    """Forgiving DOM builder: unclosed elements end with their parent."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("", {}, None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            node = self.at  # a new block ends open inline elements and a paragraph around it
            while node.tag in INLINE or node.tag in CLOSES.get(tag, ()) or node.tag == "p":
                node = node.parent
            self.at = node
        node = Node(tag, dict(attrs), self.at)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("svg",):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        node = self.at
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.at = node.parent

    def handle_data(self, data):
        self.at.children.append(data)


class Block(NamedTuple):
    """A run of text, the place of the single node around it, and a hash of its path and text, or those of the list around it."""

    place: str
    key: int
    text: str


def blocks(root: Node) -> list[Block]:
    """Blocks of a page, without what stands aside."""
    found, run, seen = [], [], Counter()

    def end():
        text = SPACES.sub(" ", "".join(run)).strip()
        if text:
            found.append((paths[-1], text, units[-1]))
        run.clear()

    stack, owners, paths, units = [iter(root.children)], [root], [""], [None]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            if owners.pop().tag not in INLINE:
                end()
            paths.pop()
            units.pop()
        elif isinstance(child, str):
            run.append(child)
        elif child.tag == "br":
            run.append(" ")
        elif not child.aside:
            path = paths[-1]
            if child.tag not in INLINE:
                end()
                path = f"{path}>{child.label}"
                seen[path] += 1
            stack.append(iter(child.children))
            owners.append(child)
            paths.append(path)
            units.append(units[-1] or (child.tag in LISTS and child or None))
    places = {"": ""}

    def place(path: str) -> str:
        for at in [i for i, c in enumerate(path) if c == ">"][1:] + [len(path)] if path else []:
            part = path[:at]
            if part not in places:
                above, _, label = part.rpartition(">")
                single = places[above] == above and seen[part] == 1 and label.split(".")[0] not in TEXTUAL
                places[part] = part if single else places[above]
        return places[path]

    whole: dict[Node | int, list[str]] = {}
    for i, (path, text, unit) in enumerate(found):
        whole.setdefault(unit or i, []).append(f"{path}\n{text}")
    keys = {u: hashlib.blake2b("\n".join(own).encode("utf-8", "replace"), digest_size=8).digest() for u, own in whole.items()}
    return [Block(place(path), int.from_bytes(keys[unit or i], "little", signed=True), text) for i, (path, text, unit) in enumerate(found)]


def structure(node: Node, levels: int = LEVELS) -> list:
    """Label and children of the elements around the text; equal siblings in a row count once."""
    inner: list = []
    for child in node.children if levels else ():
        if isinstance(child, Node) and not child.aside and child.tag not in INLINE and child.tag not in TEXTUAL and child.tag not in VOID:
            own = structure(child, levels - 1)
            if not inner or inner[-1] != own:
                inner.append(own)
    return [node.label, inner]


def size(tree: list) -> int:
    return 1 + sum(map(size, tree[1]))


def matched(a: list, b: list) -> int:
    """Simple tree matching: size of the largest common top-down tree, with children in order."""
    if a[0] != b[0]:
        return 0
    best = [0] * (len(b[1]) + 1)
    for x in a[1]:
        last = best
        best = [0]
        for j, y in enumerate(b[1]):
            best.append(max(last[j + 1], best[j], last[j] + matched(x, y)))
    return 1 + best[-1]


def _closest(table: pa.Table) -> pa.Table:
    """The frequent structure that each rare one of a block aligns with best, if the block has one and it is similar."""
    rows = [(s, n, json.loads(s)) for s, n in zip(table["structure"].to_pylist(), table["pages"].to_pylist(), strict=True)]
    frequent = [(s, n, tree, size(tree)) for s, n, tree in rows if n >= SEVERAL]
    out = []
    for own, n, tree in rows:
        if n < SEVERAL and frequent:
            nodes = size(tree)
            alike, pages, best = max((2 * matched(tree, other) / (nodes + m), k, s) for s, k, other, m in frequent)
            if alike >= SIMILAR:
                out.append({"host": table["host"][0].as_py(), "structure": own, "alike": alike, "pages": pages, "template": best})
    return pa.Table.from_pylist(out, pa.schema([("host", pa.string()), ("structure", pa.string()), ("alike", pa.float64()), ("pages", pa.int64()), ("template", pa.string())]))


def templates(counted: DataFrame, block: int = TOGETHER) -> DataFrame:
    """Adds to ``host, structure, pages`` the structure whose ``template`` each one belongs to.

    The rare structures of a host meet its frequent ones in blocks, so a host
    with very many structures is spread over many tasks.
    """
    rare = F.col("pages") < SEVERAL
    blocks = counted.groupBy("host").agg(F.ceil(F.count_if(rare) / block).alias("n_rare"), F.ceil(F.count_if(~rare) / block).alias("n_frequent"))
    own, zero = F.xxhash64("structure"), F.lit(0).cast("long")
    dealt = counted.join(blocks.where("n_rare > 0 and n_frequent > 0"), "host")
    dealt = dealt.withColumn("i", F.explode(F.when(rare, F.array(F.pmod(own, "n_rare"))).otherwise(F.sequence(zero, F.col("n_rare") - 1))))
    dealt = dealt.withColumn("j", F.explode(F.when(rare, F.sequence(zero, F.col("n_frequent") - 1)).otherwise(F.array(F.pmod(own, "n_frequent")))))
    dealt = dealt.select("host", "i", "j", "structure", "pages")
    found = dealt.groupBy("host", "i", "j").applyInArrow(_closest, "host string, structure string, alike double, pages long, template string")
    best = found.groupBy("host", "structure").agg(F.max(F.struct("alike", "pages", "template")).alias("best"))
    return counted.join(best, ["host", "structure"], "left").select("host", "structure", "pages", F.coalesce("best.template", "structure").alias("template"))


def within(place: str, above: str) -> bool:
    return place == above or place.startswith(f"{above}>") or not above


def densest(content: dict[str, int]) -> str:
    """The deepest place that holds nearly all content, given the characters right at each place."""
    total: Counter[str] = Counter()
    for place, n in content.items():
        while place:
            total[place] += n
            place = place.rpartition(">")[0]
    whole = sum(content.values())
    return max((p for p, n in total.items() if n >= 0.95 * whole > 0), key=lambda p: (p.count(">"), p), default="")


def extract(page: list[Block], place: str | None, common: set[int]) -> str:
    """Text of a page at its template's place, one block a line, without the template's texts."""
    length = sum(len(b.text) for b in page)
    own = [b for b in page if b.key not in common]
    if 4 * sum(len(b.text) for b in own) < length:
        own = page
    content: Counter[str] = Counter()
    for b in own:
        content[b.place] += len(b.text)
    if place is None or 2 * sum(n for p, n in content.items() if within(p, place)) < sum(content.values()):
        place = densest(content)
    return "\n".join(b.text for b in own if within(b.place, place))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    ship_by_value(__name__)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/]*:?//([^/?#]*)", 1)), F.lit(""))
    names = ["page_id", "url", "host", "structure", "places", "keys", "texts"]

    def parse(batches):
        for batch in batches:
            roots = [Tree(h.as_py() or "").root for h in batch["html"]]
            found = [blocks(r) for r in roots]
            columns = [pa.array([json.dumps(structure(r)) for r in roots], pa.string())]
            columns += [pa.array([[b[i] for b in own] for own in found], pa.list_(kind)) for i, kind in enumerate((pa.string(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], *columns], names)

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), host.alias("host"), "html")
    parsed = materialize(rows.mapInArrow(
        parse, "page_id long, url string, host string, structure string, places array<string>, keys array<long>, texts array<string>"), "parsed-pages")

    counted = materialize(parsed.groupBy("host", "structure").agg(F.count("*").alias("pages")), "structures")
    grouped = materialize(templates(counted), "templates")
    sizes = grouped.groupBy("host", "template").agg(F.sum("pages").alias("pages"))
    # Every text of every page counts; Spark adds them up before it shuffles them.
    lengths = F.transform("texts", F.length)
    each = parsed.select("host", "structure", F.posexplode(F.arrays_zip("places", "keys", lengths.alias("chars"))).alias("at", "b"), "keys")
    each = each.select("host", "structure", "b.places", "b.keys", "b.chars", (F.array_position("keys", F.col("b.keys")) == F.col("at") + 1).cast("long").alias("first"))
    each = each.groupBy("host", "structure", F.col("places").alias("place"), F.col("keys").alias("key")).agg(F.sum("first").alias("n"), F.sum("chars").alias("chars"))
    each = materialize(each.join(grouped.drop("pages"), ["host", "structure"]), "page-evidence")
    common = each.groupBy("host", "template", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= SEVERAL)
    common = materialize(common.join(sizes, ["host", "template"]).where("2 * n > pages").select("host", "template", "key"), "template-texts")
    content = each.join(common, ["host", "template", "key"], "left_anti").groupBy("host", "template", "place").agg(F.sum("chars").alias("chars"))

    def learn(table: pa.Table) -> pa.Table:
        place = densest(dict(zip(table["place"].to_pylist(), table["chars"].to_pylist(), strict=True)))
        return pa.table({"host": table["host"][:1], "template": table["template"][:1], "place": pa.array([place], pa.string())})

    found = content.groupBy("host", "template").applyInArrow(learn, "host string, template string, place string")
    texts = common.groupBy("host", "template").agg(F.collect_list("key").alias("common"))
    wrappers = grouped.drop("pages").join(found, ["host", "template"], "left").join(texts, ["host", "template"], "left")
    wrappers = materialize(wrappers.select("host", "structure", "place", "common"), "wrappers")

    def read(batches):
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("places", "keys", "texts", "place", "common"))
            texts = [extract(list(map(Block, *own)), place, set(common or ())) for *own, place, common in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return parsed.join(wrappers, ["host", "structure"], "left").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page."""
    return page_texts(spark.read.parquet(f"{base_dir}/pages.parquet"))
