"""Main text of web pages by composite text density.

A page becomes a tree of elements. The density of an element is its number of
characters per tag, weighed down by the share of characters inside links. Of
all elements, the one whose children's densities add up to the most holds the
densest text. The lowest density on its path up to the page is the threshold:
every block that reaches it gives the subtree whose densities add up to the
most in it. The article around them is taken as a whole (its headings, short
lines, lists and tables too), but for blocks that are mostly links and stay
below the threshold. Elements that are never main text by their meaning
(menus, headers, footers, sidebars, notices, adverts, forms, comments,
scripts, styles) are left out of the tree, unless they turn out to hold it.

Defined results: null or empty pages, and pages without text, give empty text;
markup that is cut off ends at the cut; there is no limit on length or depth;
repeated rows stay repeated; other columns stay as they are.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from playlake.llm.common import with_fields

#: Elements that end with their start tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that hold no main text.
SKIPPED = frozenset("nav header footer aside form button select dialog menu svg head object canvas script style textarea title noscript iframe template".split())
#: Words in class, id or role that mark such elements.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "masthead menu nav navbar navigation newsletter notice notices popup promo related replies respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget contentinfo complementary search alert".split())
#: Those of them that mark discussions, which are often longer than the article.
DISCUSSIONS = frozenset("comment comments disqus replies respond".split())
#: Parts of names that tell what an element has or how it looks, such as has-sidebar or header-fixed, not what it is.
LAYOUT_WORDS = frozenset("has have with without no not hide show layout page content main open closed enabled disabled on off fixed sticky visible hidden".split())
#: Parts that leave such a name its meaning, as in share-buttons; others, as in share-prices, may make it a topic.
FORM_WORDS = frozenset(
    "area bar block body bottom box btn button buttons column container content desktop entry feed footer form global group icon icons inline inner item items "
    "left link links list local main mobile module news outer page panel post posts primary right row secondary section side signup site slot "
    "stories tools top unit web wrap wrapper articles".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html "
    "li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption".split())
#: Elements that a start tag closes, if they are open inside the named boundary.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "caption"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "caption"})}
#: Elements of a page's head; any other one ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())

#: The element that holds so much of the dense text is taken as a whole.
WHOLE = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_MARKS = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_SPACE = re.compile(r"\s+")


class Node:
    """An element: its text and child elements in page order, and sums over its whole subtree."""

    __slots__ = ("tag", "items", "chars", "link_chars", "tags", "link_tags", "density", "is_block", "loose", "total")

    def __init__(self, tag: str):
        self.tag, self.items = tag, []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.loose = self.total = 0.0  # loose: density of the text outside of inner blocks; total: with the blocks' densities
        self.is_block = tag in BLOCKS


def _mark(rest: str) -> tuple[str, bool] | None:
    """The word by which an element's class, id or role says that it holds no main text, and whether the whole name says so."""
    loose = None
    for value in _MARKS.findall(rest):
        for name in value.strip("\"'").lower().split():
            if name in SKIPPED_WORDS:
                return name, True
            words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
            # Names such as site-header or menu-item: the word comes last or first.
            if words and LAYOUT_WORDS.isdisjoint(words) and (marks := [w for w in (words[-1], words[0]) if w in SKIPPED_WORDS]):
                if all(w in SKIPPED_WORDS or w in FORM_WORDS or w[-1].isdigit() for w in words):
                    return marks[0], True
                loose = loose or (marks[0], False)
    return loose


def _without(root: Node, skipped: dict[Node, str]) -> Node:
    """Takes the skipped elements out of the tree, but for those that hold the page's main text after all.

    These hold a main element or, if only their name or a form speaks against
    them, the longest article or (on pages without articles) most of the text
    outside of links. Discussions and elements such as nav need a main element.
    In an article, a name that may be a topic (`loose`) doesn't count.
    """
    if not skipped:
        return root
    nodes: list[tuple[Node, Node | None]] = [(root, None)]
    for node, _ in nodes:
        nodes.extend((x, node) for x in node.items if isinstance(x, Node))
    parents, sizes = dict(nodes), {}
    for node, _ in reversed(nodes):
        sizes[node] = 0 if node.tag == "a" else sum(len(x.strip()) if isinstance(x, str) else sizes[x] for x in node.items)
    mains, articles = ([n for n, _ in nodes if n.tag == tag] for tag in ("main", "article"))
    needed: set[Node] = set()
    for k, inner in enumerate((*mains, *([max(articles, key=sizes.__getitem__)] if articles else []))):
        up: Node | None = inner
        while up is not None:
            if k < len(mains) or skipped.get(up) != "sure":
                needed.add(up)
            up = parents[up]
    if not mains and not articles:
        needed |= {n for n, why in skipped.items() if why != "sure" and 2 * sizes[n] > sizes[root]}
    if "loose" in skipped.values():
        inside = set(articles)
        for node, parent in nodes:  # parents come first
            if parent in inside:
                inside.add(node)
        needed |= {n for n, why in skipped.items() if why == "loose" and n in inside}
    gone = skipped.keys() - needed
    for parent in {parents[n] for n in gone}:
        parent.items = [x for x in parent.items if x not in gone]
    return root


def parse(page: str) -> Node:
    """The tree of a page without the elements that hold no main text."""
    root = Node("html")
    stack, at = [root], 0
    skipped: dict[Node, str] = {}  # why an element is left out: for sure, by its name, or by a part of it (loose)
    while True:
        token = _TOKEN.search(page, at)
        if text := page[at : token.start() if token else len(page)]:
            stack[-1].items.append(text)
        if not token:
            return _without(root, skipped)
        at = token.end()
        closing, name, rest = token.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == name:
                    del stack[k:]
                    break
                if stack[k] in skipped and name not in BLOCKS:  # the end of an inline element does not end a menu
                    break
            continue
        if stack[-1].tag == "head" and name not in IN_HEAD:
            stack.pop()
        if name in RAW:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if name in BLOCKS:  # a block ends an open paragraph
            _close(stack, {"p"}, BLOCKS - {"p"})
        if name in CLOSES:
            _close(stack, CLOSES[name], {"ul", "ol", "menu", "dl", "table", "select"})
        node = Node(name)
        stack[-1].items.append(node)
        if name in SKIPPED:
            skipped[node] = "name" if name == "form" else "sure"
        elif rest and name not in ("html", "body", "article", "main") and (mark := _mark(rest)):
            skipped[node] = "loose" if not mark[1] else "sure" if mark[0] in DISCUSSIONS else "name"
        if name not in VOID and not rest.endswith("/"):
            stack.append(node)


def _close(stack: list[Node], names: set[str], until: set[str]) -> None:
    """Closes the innermost open element of `names` that has none of `until` inside."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in names:
            del stack[k:]
            return
        if stack[k].tag in until:
            return


def _density(chars: int, tags: int, link_chars: int, link_tags: int, linked: float) -> float:
    """Characters per tag, less for text in links; `linked` is the page's share of it."""
    if not link_chars:
        return chars / max(tags, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + linked * chars + math.e)
    ratio = chars / link_chars * max(tags, 1) / max(link_tags, 1)
    # The logarithm falls to 0 and below where all is link text.
    return chars / max(tags, 1) * max(math.log(ratio), 0.0) / base


def weigh(root: Node) -> list[tuple[Node, Node | None]]:
    """Fills in the sums and densities; returns all nodes with their parents, parents first."""
    nodes: list[tuple[Node, Node | None]] = [(root, None)]
    for node, _ in nodes:
        nodes.extend((x, node) for x in node.items if isinstance(x, Node))
    for node, parent in reversed(nodes):
        node.chars += sum(len(x.strip()) for x in node.items if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if parent is not None:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags
            parent.is_block |= node.is_block
    linked = root.link_chars / max(root.chars, 1)
    for node, _ in reversed(nodes):
        if not node.chars:
            continue
        node.density = _density(node.chars, node.tags, node.link_chars, node.link_tags, linked)
        # Inline elements are parts of sentences: their text counts for the block around them.
        blocks = [x for x in node.items if isinstance(x, Node) and x.is_block]
        chars = node.chars - sum(x.chars for x in blocks)
        if chars:
            node.loose = _density(
                chars, node.tags - sum(x.tags + 1 for x in blocks), max(node.link_chars - sum(x.link_chars for x in blocks), 0),
                max(node.link_tags - sum(x.link_tags for x in blocks), 0), linked)
        node.total = node.loose + sum(x.density for x in blocks)
    return nodes


def _dense_parts(nodes: list[tuple[Node, Node | None]]) -> tuple[float, Node, dict[Node, int]]:
    """(threshold, the element to take as a whole, characters of dense text in each element that has or is some)."""
    parents, best = dict(nodes), {}
    for node, _ in reversed(nodes):  # of equals, the innermost is taken
        inner = max((best[x] for x in node.items if isinstance(x, Node) and x.is_block), key=lambda n: n.total, default=node)
        best[node] = node if node.total > inner.total else inner
    densest = up = best[nodes[0][0]]
    threshold = densest.density
    while (up := parents[up]) is not None:
        threshold = min(threshold, up.density)
    taken, inside = {densest}, set()
    for node, parent in nodes:
        if node not in taken and parent not in inside and node.is_block and node.density >= threshold and node.density:
            taken.add(best[node])
        if node in taken or parent in inside:
            inside.add(node)
    held: dict[Node, int] = {}
    for node, parent in reversed(nodes):
        if node in taken:
            held[node] = node.chars
        if node in held and parent is not None:
            held[parent] = held.get(parent, 0) + held[node]
    whole = densest
    while held[whole] < WHOLE * held[nodes[0][0]]:
        whole = parents[whole]
    for tag in ("article", "main"):
        up = whole
        while up is not None and up.tag != tag:
            up = parents[up]
        if up is not None:
            return threshold, up, held
    return threshold, whole, held


def main_text(page: str | None) -> str:
    """Blocks of the main text, in page order, with an empty line between them."""
    root = parse(page or "")
    nodes = weigh(root)
    threshold, whole, held = _dense_parts(nodes)
    taken = {n for n in held if not any(x in held for x in n.items if isinstance(x, Node))} | {whole}
    blocks: list[list[str]] = [[]]
    todo: list[tuple[Node | str | None, bool]] = [(root, False)]
    while todo:
        x, inside = todo.pop()
        if x is None:
            blocks.append([])
        elif isinstance(x, str):
            blocks[-1].append(x)
        elif x.tag == "br":
            blocks[-1].append(" ")
        elif x in held or x in taken or not x.is_block or inside and (whole.tag == "article" or x.density >= threshold or 2 * x.link_chars <= x.chars):
            inside = inside or x in taken
            # Around the dense parts, text between blocks counts if it is as dense.
            items = x.items if inside or not x.is_block or x.loose >= threshold and x.loose else [n for n in x.items if isinstance(n, Node) and n.is_block]
            edge = [(None, inside)] if x.tag in BLOCKS else []
            todo.extend([*edge, *((n, inside) for n in reversed(items)), *edge])
    texts = (_SPACE.sub(" ", html.unescape("".join(b))).strip() for b in blocks if b)
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, html_col: str = "html", output_col: str = "text") -> DataFrame:
    """`pages` without its markup column, with the main text in `output_col`."""
    rest = pages.drop(output_col) if output_col != html_col else pages
    others = [c for c in rest.columns if c != html_col]
    schema = with_fields(rest.select(*others), (output_col, T.StringType()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(html_col)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), texts], [*others, output_col])

    return rest.mapInArrow(extract, schema)
