"""Main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host mostly come from one template. Their element trees are aligned two by two into a
wrapper, a union-free regular expression over elements: neighbours of the same kind become a
repeated group, elements that only some pages have become optional, and text that differs becomes
a slot. The element that is marked as an article, or else the one that holds the slots, is the article.
"""

from __future__ import annotations

import html
import json
import re
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poststream.llm import tables
from poststream.session import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Elements that do not end a block of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre tr option".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements without an end tag that end where an element begins; others end a paragraph only.
ENDED_BY = (
    {"li": {"p", "li"}, "option": {"option"}, "tr": {"p", "td", "th", "tr"}}
    | dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"})
    | dict.fromkeys(("td", "th"), {"p", "td", "th"})
    | dict.fromkeys(HEADINGS, {"p"} | HEADINGS)
)
ARTICLES = ("article", "main")
NOT_ARTICLE = set("nav footer aside form button dialog menu head".split())
# Names of classes, ids and roles of parts around the article, alone or with words for their place.
AROUND = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary cookie cookies "
    "disqus footer header menu nav navbar navigation newsletter notice notices popup promo promoted related respond share "
    "sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split()
)
PLACES = set(
    "area bar bottom box container global group inner item items left links list main outer panel primary right secondary section "
    "site top widget wrap wrapper".split()
)
# Levels a tree has of its own; what stands deeper is kept in the last of them.
LEVELS = 100
VARIES = "*"
AROUND_MARK = ".-"


class Node:
    """One element of a page or wrapper. ``text`` is its own text, or ``VARIES`` in a wrapper."""

    __slots__ = ("label", "text", "size", "pages", "optional", "repeated", "children")

    def __init__(self, label, text="", size=0, pages=1, optional=False, repeated=False, children=()):
        self.label, self.text, self.size, self.pages = label, text, size, pages
        self.optional, self.repeated, self.children = optional, repeated, list(children)

    def packed(self) -> list:
        return [self.label, self.text, self.size, self.pages, self.optional, self.repeated, [c.packed() for c in self.children]]

    @classmethod
    def unpacked(cls, fields: list) -> Node:
        return cls(*fields[:-1], children=map(cls.unpacked, fields[-1]))


def clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def parse(page: str) -> Node:
    """Tree of a page's blocks. Text outside any inner block is a block labelled ``#text``.

    Inline markup is dropped, a line break counts as white space, and elements that are never
    closed end with the element around them. Elements below ``LEVELS`` others put their content into
    the one around them, except that parts around an article stay apart.
    """
    root = Node("")
    open_nodes, pieces, position = [root], [], 0

    def end_block() -> None:
        text = clean("".join(pieces))
        if text:
            open_nodes[-1].children.append(Node("#text", text, len(text)))
        pieces.clear()

    for token in TOKEN.finditer(page):
        pieces.append(page[position : token.start()])
        position = token.end()
        name = (token[3] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            pieces.append(" ")
            continue
        end_block()
        if token[2]:
            depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i].label.split(".")[0] == name), 0)
            if depth:
                del open_nodes[depth:]
            continue
        while name not in EMPTY and open_nodes[-1].label.split(".")[0] in ENDED_BY.get(name, {"p"}):
            open_nodes.pop()
        node = Node(name if name in EMPTY else label_of(name, token[4]))
        apart = is_around(node.label) and not any(is_around(outer.label) for outer in open_nodes[LEVELS:])
        if name in EMPTY or len(open_nodes) < LEVELS or apart:
            open_nodes[-1].children.append(node)
        else:
            node.children = open_nodes[-1].children
        if name not in EMPTY:
            open_nodes.append(node)
    pieces.append(page[position:])
    end_block()
    return root


@lru_cache(maxsize=1024)
def label_of(name: str, attributes: str) -> str:
    """Name and class words of an element, marked if it is a part around an article.

    Ids are often made for one page, so they only count for the mark.
    """
    named = [(kind.lower(), "".join(value).lower()) for kind, *value in NAMED.findall(attributes)]
    around = name in NOT_ARTICLE
    if name not in ("html", "body", *ARTICLES):
        around = around or any(names_part_around(word) for _, value in named for word in value.split())
    words = sorted({word for kind, value in named if kind != "id" for word in re.findall("[a-z]+", value)})
    return ".".join([name, *words]) + AROUND_MARK * around


def names_part_around(name: str) -> bool:
    """Whether a class, id or role such as ``site-footer`` is that of a part around an article.

    Every word counts: ``no-sidebar``, ``has-comments`` and ``entry-header`` name something else.
    """
    words = set(re.findall("[a-z]+", name))
    return not words.isdisjoint(AROUND) and words <= AROUND | PLACES


def is_around(label: str) -> bool:
    return label.endswith(AROUND_MARK)


def merge(a: Node, b: Node, same_page: bool = False) -> Node:
    """The wrapper of two elements of one kind."""
    text = a.text if a.text == b.text else VARIES
    pages = a.pages if same_page else a.pages + b.pages
    both = align(a.children, b.children)
    return Node(a.label, text, a.size + b.size, pages, a.optional or b.optional, a.repeated or b.repeated or same_page, both)


def fold(children: list[Node], longest: int = 3) -> list[Node]:
    """Make neighbouring groups of the same elements one repeated group, shortest groups first."""
    for length in range(1, longest + 1):
        out: list[Node] = []
        for child in children:
            out.append(child)
            tail = out[-length:]
            before = out[-2 * length : -length]
            if len(before) == length and [n.label for n in before] == [n.label for n in tail]:
                out[-2 * length :] = [merge(x, y, same_page=True) for x, y in zip(before, tail, strict=True)]
        children = out
    return children


def align(xs: list[Node], ys: list[Node]) -> list[Node]:
    """One sequence that fits both: elements in common are merged, the others become optional."""
    common = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i in range(len(xs) - 1, -1, -1):
        for j in range(len(ys) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if xs[i].label == ys[j].label else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(xs) or j < len(ys):
        if i < len(xs) and j < len(ys) and xs[i].label == ys[j].label:
            out.append(merge(xs[i], ys[j]))
            i, j = i + 1, j + 1
        elif j == len(ys) or i < len(xs) and common[i + 1][j] >= common[i][j + 1]:
            xs[i].optional, i = True, i + 1
            out.append(xs[i - 1])
        else:
            ys[j].optional, j = True, j + 1
            out.append(ys[j - 1])
    return fold(out)


def wrapper_of(node: Node) -> Node:
    """A page's tree as a wrapper: texts as short digests, repeated groups folded."""
    own = Node(node.label, node.text and hash_text(node.text), node.size, children=map(wrapper_of, node.children))
    own.children = fold(own.children)
    return own


def hash_text(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def slot_size(node: Node) -> int:
    """Characters in the text slots below an element, without the parts around an article."""
    if is_around(node.label):
        return 0
    return (node.size if node.text == VARIES or node.pages == 1 else 0) + sum(map(slot_size, node.children))


def article_path(wrapper: Node) -> list[str]:
    """Labels on the way from the page to its article.

    An element that is marked as an article wins; otherwise the way leads on as long as one child
    holds most of what changes from page to page.
    """
    marked = []

    def look(node: Node, path: list[str]) -> None:
        for child in node.children:
            if not is_around(child.label):
                name = child.label.split(".")[0]
                if name in ARTICLES:
                    marked.append((ARTICLES.index(name), -sum_size(child), [*path, child.label]))
                look(child, [*path, child.label])

    look(wrapper, [])
    if marked:
        return min(marked)[2]
    path, node = [], wrapper
    while node.children:
        best = max(node.children, key=slot_size)
        if best.label.split(".")[0] in LEAVES or best.label == "#text" or 2 * slot_size(best) <= slot_size(node):
            break
        path.append(best.label)
        node = best
    return path


def sum_size(node: Node) -> int:
    return sum(child.size + sum_size(child) for child in node.children)


def template_texts(wrapper: Node, path: list[str]) -> list[str]:
    """Digests of the texts that all pages of a host share, where no element is marked as an article."""
    if not path or path[-1].split(".")[0] in ARTICLES or not slot_size(wrapper):
        return []
    found = []

    def look(node: Node, path: list[str]) -> None:
        for child in node.children:
            if not path or child.label == path[0]:
                if child.text and child.text != VARIES and child.pages == wrapper.pages > 1:
                    found.append(child.text)
                look(child, path[1:])

    look(wrapper, path)
    return found


def blocks(node: Node, path: list[str], template: set[str]) -> list[str]:
    """Texts of the article's blocks in page order.

    Of several elements at the end of ``path``, those with nothing but texts of the template are left out.
    """
    out = []
    for child in node.children:
        if path:
            if child.label == path[0]:
                found = blocks(child, path[1:], template)
                if len(path) > 1 or not template or any(hash_text(text) not in template for text in found):
                    out += found
        elif child.text:
            out.append(child.text)
        elif not is_around(child.label):
            out += blocks(child, [], template)
    return out


def host_of(url: str | None) -> str:
    found = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "")
    return found[1].lower() if found else ""


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, path, template``: where each host's article is and which of its texts are fixed.

    Every task first merges its own pages of a host; only those wrappers, no larger than the
    template, meet per host. So a host may have any share of the pages.
    """

    def merge_pages(parts):
        for part in parts:
            found: dict[str, Node] = {}
            for url, page in zip(part["url"].to_pylist(), part["html"].to_pylist(), strict=True):
                if page:
                    own, host = wrapper_of(parse(page)), host_of(url)
                    found[host] = merge(found[host], own) if host in found else own
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([json.dumps(n.packed()) for n in found.values()], pa.string())], ["host", "wrapper"])

    def merge_wrappers(parts):
        found: dict[str, Node] = {}
        for part in parts:
            for host, packed in zip(part["host"].to_pylist(), part["wrapper"].to_pylist(), strict=True):
                own = Node.unpacked(json.loads(packed))
                found[host] = merge(found[host], own) if host in found else own
        paths = {host: article_path(wrapper) for host, wrapper in found.items()}
        fixed = [template_texts(found[host], path) for host, path in paths.items()]
        strings = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(list(paths), pa.string()), pa.array(list(paths.values()), strings), pa.array(fixed, strings)], ["host", "path", "template"])

    partial = pages.select("url", "html").mapInArrow(merge_pages, "host string, wrapper string")
    return partial.repartition("host").mapInArrow(merge_wrappers, "host string, path array<string>, template array<string>")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row: the article's text, its blocks joined by one space.

    A null or empty page has an empty text. Pages without a url share one wrapper, and a page that
    does not have its host's article element is read by a wrapper of its own.
    """
    rows = pages.select("page_id", "url", "html")
    wrappers = stored(infer_wrappers(rows), "wrappers")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    joined = rows.withColumn("host", host).join(wrappers, "host", "left").select("page_id", "url", "html", "path", "template")

    def extract(parts):
        for part in parts:
            texts = []
            for page, path, template in zip(*(part[c].to_pylist() for c in ("html", "path", "template")), strict=True):
                tree = parse(page or "")
                found = blocks(tree, path or [], set(template or ()))
                if not found:
                    found = blocks(tree, article_path(wrapper_of(tree)), set())
                texts.append(" ".join(found))
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length of every page in the folder ``root``."""
    found = extract_text(tables.read(spark, root, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
