"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Their DOM trees are aligned with one
page's tree by simple tree matching, which finds the largest set of nodes that
agree in order and nesting. An aligned node with the same text on most pages is
part of the template; a node whose text varies is a slot. The smallest subtree
with all slots is the content, or the article where HTML marks one. Elements that HTML itself or their
names mark as something else (navigation, forms, adverts, comments) never count,
unless only the name says so and the element holds most of the varying text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.llm.frames import batch_of, read_table, schema_with_id, to_arrow_schema
from retail_lens.operators import fits


@dataclass(frozen=True)
class WrapperRules:
    """About ``pages`` pages of a host are aligned together; hosts with more make more groups.

    A node is constant if at least ``least_pages`` different pages have it and
    more than ``constant_share`` of them with the same text. The page counts of
    large hosts go to every task while there are at most ``broadcast_hosts``.
    """

    pages: int = 24
    least_pages: int = 4
    constant_share: float = 0.5
    main_share: float = 0.5
    broadcast_hosts: int = 1_000_000


_UNSEEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "canvas", "math"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
_MAIN = {"article", "main"}
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LISTS = {"ul", "ol", "dl", "table"}
_SALTS = 64
#: Whole class, id and role names. A part of a name can say the opposite: has-sidebar, comments-open.
_NAMES = re.compile(
    r"(?:(?:user|site|main|top|bottom|left|right|global|primary|secondary)[-_])*"
    r"(?:ads?|advert\w*|banner|cookies?|consent|notice|comments?|replies|sidebar|menu|nav(?:bar|igation)?|footer"
    r"|header|breadcrumbs?|share|social|related|newsletter|subscribe|promo|popup|modal|sponsor(?:ed)?|contentinfo|complementary)"
    r"(?:[-_](?:list|section|area|container|wrapper|box|bar|links?|buttons?|icons?|menu|form|widget|posts|articles|stories|\d+))*"
)


@dataclass(eq=False, slots=True)
class Node:
    """``named``: an aside by its name only."""

    tag: str
    aside: bool = False
    named: bool = False
    text: str = ""
    kids: list[Node] = field(default_factory=list)
    shape: int = -1


class _Builder(HTMLParser):
    """Tree of block elements; the text between two block edges is one leaf."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open, self.unseen = [self.root], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _UNSEEN:
            self.unseen += 1
        elif tag in ("br", "wbr", "img"):
            self.handle_data(" ")
        elif tag not in ("html", "head", "body"):
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
            aside = tag in _ASIDE or tag == "header" and not any(n.tag in _MAIN for n in self.open)
            named = not aside and tag not in _MAIN and any(map(_NAMES.fullmatch, names))
            aside |= named
            if tag in _BLOCK:
                self._close({"p"} | _CLOSED_BY.get(tag, set()))
            if tag in _BLOCK or aside:
                node = Node(tag, aside, named)
                self.open[-1].kids.append(node)
                if tag != "hr":
                    self.open.append(node)

    def _close(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in _LISTS or self.open[i].tag in ("div", "article", "section"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in _UNSEEN:
            self.unseen = max(0, self.unseen - 1)
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            kids = self.open[-1].kids
            if not kids or kids[-1].tag != "#text":
                kids.append(Node("#text"))
            kids[-1].text += data


def parse(html: str | None) -> Node:
    """The page's tree of blocks with tidy text; elements without text are left out."""
    builder = _Builder()
    builder.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or ""))
    builder.close()
    return _tidy(builder.root)


def _tidy(node: Node) -> Node:
    done, stack = [], [node]
    while stack:
        done.append(stack.pop())
        stack += done[-1].kids
    for one in reversed(done):
        one.text = " ".join(one.text.split())
        one.kids = [k for k in one.kids if k.text or k.kids]
        if len(one.kids) == 1 and one.kids[0].tag == "#text":
            one.text, one.kids = one.kids[0].text, []
    return node


class TreeMatcher:
    """Largest order-keeping matches between trees.

    Elements with the same tags in the same nesting have one shape, a number, and
    two shapes are compared once, however many rows of a table have them.
    """

    def __init__(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._labels: list[tuple[str, bool]] = []
        self._kids: list[tuple[int, ...]] = []
        self._sizes: list[int] = []
        self._common: dict[tuple[int, int], int] = {}

    def add(self, tree: Node) -> None:
        """Number the shapes of all nodes of ``tree``."""
        for node in reversed(list(_walk(tree))):
            kids = tuple(k.shape for k in node.kids)
            key = (node.tag, node.aside, kids)
            if key not in self._numbers:
                self._numbers[key] = len(self._sizes)
                self._labels.append(key[:2])
                self._kids.append(kids)
                self._sizes.append(1 + sum(self._sizes[k] for k in kids))
            node.shape = self._numbers[key]

    def match(self, left: Node, right: Node) -> list[tuple[Node, Node]]:
        """Matched nodes of two added trees; roots with different tags match nothing."""
        found = []
        stack = [(left, right)] if self._labels[left.shape] == self._labels[right.shape] else []
        while stack:
            one, other = stack.pop()
            found.append((one, other))
            if one.shape == other.shape:
                stack += zip(one.kids, other.kids)
            elif one.kids and other.kids:
                self._compare(one.shape, other.shape)
                places = self._align(self._kids[one.shape], self._kids[other.shape])
                stack += [(one.kids[i], other.kids[j]) for i, j in places]
        return found

    def _size(self, left: int, right: int) -> int:
        """Nodes in a largest match of two shapes; shapes with children must have been compared."""
        if left == right:
            return self._sizes[left]
        if self._labels[left] != self._labels[right]:
            return 0
        return self._common[left, right] if self._kids[left] and self._kids[right] else 1

    def _compare(self, left: int, right: int) -> None:
        """Compare two shapes after all pairs of shapes below them."""
        stack = [(left, right)]
        while stack:
            pair = stack[-1]
            rows, columns = (self._kids[shape] for shape in pair)
            top, bottom, start, end = self._trim(rows, columns, 0, len(rows), 0, len(columns))
            below = [
                (a, b)
                for a in set(rows[top:bottom])
                for b in set(columns[start:end])
                if a != b and self._labels[a] == self._labels[b] and self._kids[a] and self._kids[b] and (a, b) not in self._common
            ]
            if below and pair not in self._common:
                stack += below
                continue
            stack.pop()
            if pair not in self._common:
                ends = sum(self._sizes[s] for s in rows[:top] + rows[bottom:])
                self._common[pair] = 1 + ends + int(self._best(rows[top:bottom], columns[start:end])[-1])

    @staticmethod
    def _trim(rows: tuple, columns: tuple, top: int, bottom: int, start: int, end: int) -> tuple[int, int, int, int]:
        """Leave out equal shapes at both ends: no other partner could match more of them."""
        while top < bottom and start < end and rows[top] == columns[start]:
            top, start = top + 1, start + 1
        while top < bottom and start < end and rows[bottom - 1] == columns[end - 1]:
            bottom, end = bottom - 1, end - 1
        return top, bottom, start, end

    def _best(self, rows: tuple, columns: tuple) -> np.ndarray:
        """Size of the best match of all ``rows`` with the first 0, 1, 2... ``columns``."""
        best = np.zeros(len(columns) + 1, np.int64)
        kinds, place = np.unique(np.array(columns, np.int64), return_inverse=True)
        gains = {row: np.array([self._size(row, k) for k in kinds.tolist()], np.int64)[place] for row in set(rows)}
        for row in rows if columns else ():
            best[1:] = np.maximum(best[1:], best[:-1] + gains[row])
            np.maximum.accumulate(best, out=best)
        return best

    def _align(self, rows: tuple, columns: tuple) -> list[tuple[int, int]]:
        """Places of matched children. Halving the rows needs no table of all pairs."""
        found, stack = [], [(0, len(rows), 0, len(columns))]
        while stack:
            area = stack.pop()
            top, bottom, start, end = self._trim(rows, columns, *area)
            found += zip(range(area[0], top), range(area[2], start))
            found += zip(range(bottom, area[1]), range(end, area[3]))
            if top == bottom or start == end:
                continue
            if bottom - top == 1:
                gains = [self._size(rows[top], c) for c in columns[start:end]]
                if max(gains):
                    found.append((top, start + gains.index(max(gains))))
                continue
            middle = (top + bottom) // 2
            before = self._best(rows[top:middle], columns[start:end])
            after = self._best(rows[middle:bottom][::-1], columns[start:end][::-1])[::-1]
            cut = start + int(np.argmax(before + after))
            stack += [(top, middle, start, cut), (middle, bottom, cut, end)]
        return found


def _walk(node: Node, leave_out: Callable[[Node], bool] = lambda _: False) -> Iterator[Node]:
    """``node`` and all below it in page order, without the elements to leave out and what is in them."""
    stack = [node]
    while stack:
        one = stack.pop()
        if not leave_out(one):
            yield one
            stack += reversed(one.kids)


def extract_texts(pages: list[str | None], rules: WrapperRules) -> list[str]:
    """Main text of each of some pages that share a host."""
    trees: dict[str | None, Node] = {}
    matcher = TreeMatcher()
    for page in pages:
        if page not in trees:
            trees[page] = parse(page)
            matcher.add(trees[page])
    different = list(trees.values())
    # The page with the most usual number of blocks at the top stands for the template.
    usual = Counter(len(t.kids) for t in different).most_common(1)[0][0]
    template = next(t for t in different if len(t.kids) == usual)
    partners: dict[int, list[Node]] = {}
    for tree in different:
        for own, other in matcher.match(template, tree):
            partners.setdefault(id(own), []).append(other)
    constant: set[int] = set()
    for nodes in partners.values():
        texts = Counter(n.text for n in nodes if n.text)
        if len(nodes) >= rules.least_pages and texts:
            text, n = texts.most_common(1)[0]
            if n > rules.constant_share * len(nodes):
                constant.update(id(node) for node in nodes if node.text == text)
    _clear_misnamed(different, partners, constant, rules)
    content = _content(template, different, partners, constant, rules) if len(different) > 1 else template
    mains = {id(n) for n in partners[id(content)]}
    return [_main_text(trees[page], mains, constant) for page in pages]


def _content(template: Node, trees: list[Node], partners: dict[int, list[Node]], constant: set[int], rules: WrapperRules) -> Node:
    """The template's smallest element with all slots, or its article."""
    sizes: dict[int, int] = {}
    for tree in trees:
        for node in reversed(list(_walk(tree))):
            own = 0 if node.aside or id(node) in constant else len(node.text) + sum(sizes[id(k)] for k in node.kids)
            sizes[id(node)] = own
    with_main: set[int] = set()
    for node in reversed(list(_walk(template))):
        if node.tag in _MAIN or any(id(k) in with_main for k in node.kids):
            with_main.add(id(node))
    content = template
    while content.tag not in _MAIN:
        slots = [(sum(sizes[id(n)] for n in partners.get(id(k), [])), k) for k in content.kids]
        total = sum(sizes[id(n)] for n in partners[id(content)])
        size, largest = max(slots, key=lambda s: s[0] if s[1].kids else 0, default=(0, None))
        if largest is None or not largest.kids or size <= rules.main_share * total:
            break
        counters = sum(n for n, k in slots if k is not largest and _is_counter(k, partners.get(id(k), []), rules))
        if size + counters < total and id(largest) not in with_main:
            break
        content = largest
    return content


def _clear_misnamed(trees: list[Node], partners: dict[int, list[Node]], constant: set[int], rules: WrapperRules) -> None:
    """Elements that are asides by name only count after all where they hold most of the varying text of their pages."""
    slot = {id(n): key for key, nodes in partners.items() for n in nodes}
    found: dict[int, list[tuple[Node, int, int]]] = {}
    for tree in trees:
        if named := _named(tree):
            total = _varying_size(tree, constant)
            for node in named:
                found.setdefault(slot.get(id(node), id(node)), []).append((node, _varying_size(node, constant), total))
    for nodes in found.values():
        if sum(size for _, size, _ in nodes) > rules.main_share * sum(total for *_, total in nodes):
            for node, *_ in nodes:
                node.aside = False


def _named(tree: Node) -> list[Node]:
    """The outermost elements that are asides by their name only."""
    found: list[Node] = []

    def leave_out(node: Node) -> bool:
        if node.named:
            found.append(node)
        return node.aside

    for _ in _walk(tree, leave_out):
        pass
    return found


def _varying_size(node: Node, constant: set[int]) -> int:
    """Length of the text that is not constant, without what HTML marks as an aside."""
    return sum(len(n.text) for n in _walk(node, lambda n: n.aside and not n.named or id(n) in constant))


def _is_counter(node: Node, partners: list[Node], rules: WrapperRules) -> bool:
    """Whether a bare line, not a paragraph or heading, differs between pages in its numbers only."""
    if node.kids or node.tag not in ("div", "#text") or len(partners) < rules.least_pages:
        return False
    wordings = Counter(re.sub(r"\d+", "0", n.text) for n in partners)
    return wordings.most_common(1)[0][1] > rules.constant_share * len(partners)


def _main_text(tree: Node, mains: set[int], constant: set[int]) -> str:
    """Blocks of the page's content, one per line.

    Text that other pages repeat belongs to the content inside its only article,
    and between varying blocks of an element found to be the content.
    """
    node = _main(tree, mains)
    blocks = list(_walk(node, lambda n: n.aside))
    articles = [n for n in blocks if n.tag == "article"]
    own = {id(n) for n in _walk(articles[0])} if len(articles) == 1 else set()
    lines = [(n.text, id(n) in constant and id(n) not in own) for n in blocks if n.text]
    slots = [i for i, (_, repeated) in enumerate(lines) if not repeated]
    if node is not tree and slots:
        return "\n".join(text for text, _ in lines[slots[0] : slots[-1] + 1])
    return "\n".join(lines[i][0] for i in slots)


def _main(tree: Node, mains: set[int]) -> Node:
    """The page's node that is aligned with the content; else its article, or all of it."""
    article = None
    for node in _walk(tree):
        if id(node) in mains and node is not tree:
            return node
        if node.tag in _MAIN and article is None:
            article = node
    return article or tree


def main_texts(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
    rules: WrapperRules | None = None,
) -> DataFrame:
    """Main text of every page.

    Returns the id, url and text: blocks in page order, one per line. Other
    columns are ignored. A NULL or empty page has an empty text. Pages without
    a URL count as one host. Repeated pages count once when texts are compared.
    A page that no other of its host resembles is judged by its elements alone.
    """
    rules = rules or WrapperRules()
    source = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        F.col(html_column).alias("html"),
        F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"),
    )
    # Rows of a large host are dealt to several tasks already where its page count is joined.
    source = source.withColumn("salt", F.pmod(F.xxhash64("url", "id", F.lit(1)), F.lit(_SALTS)).cast("int"))
    hosts = source.groupBy("host").count().where(F.col("count") > rules.pages)
    large = hosts.select("host", F.ceil(F.col("count") / rules.pages).alias("groups"))
    if fits(large, rules.broadcast_hosts):
        joined = source.join(F.broadcast(large), "host", "left")
    else:
        joined = source.join(large.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))), ["host", "salt"], "left")
    part = F.pmod(F.xxhash64("url", "id"), F.coalesce("groups", F.lit(1)))
    grouped = joined.select("id", "url", "html", "host", part.alias("part"))
    schema = schema_with_id(source, "id", "url string, text string")
    arrow = to_arrow_schema(schema)

    def extract(group: pa.Table) -> pa.Table:
        texts = extract_texts(group.column("html").to_pylist(), rules)
        return pa.Table.from_batches(
            [batch_of(arrow, group.column("id").combine_chunks(), group.column("url").combine_chunks(), texts)]
        )

    return grouped.groupBy("host", "part").applyInArrow(extract, schema).withColumnRenamed("id", id_column)


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return main_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
