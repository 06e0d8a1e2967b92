"""Main text of web pages by wrapper induction over the pages of a host."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigila.session import checkpointed
from vigila.sources.tables import scan_table

PAGES_PER_GROUP = 64  # pages of one host that are aligned with each other in one task
BROADCAST_HOSTS = 100_000  # hosts of several groups up to which their list is broadcast; beyond it, the join is shuffled

DIGEST_BASE, DIGEST_PRIME = 1_000_003, (1 << 61) - 1

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
NEVER_TEXT = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button", "select",
              "textarea", "iframe", "svg", "canvas", "object", "menu", "dialog"}
# Words in class, id and role attributes that mark page furniture.
FURNITURE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
                       r"comments?|disqus|replies|sidebar|widget|related|recommended|share|sharing|social|nav|navbar|navigation|menu|breadcrumbs?|"
                       r"pagination|pager|footer|masthead|contentinfo|complementary|search|login)(?:$|[\s_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
CLOSED_BY_BLOCK = {"p"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element with its children; texts are plain strings among them."""

    __slots__ = ("tag", "marks", "children", "fixed")

    def __init__(self, tag: str, marks: str = ""):
        self.tag, self.marks, self.children, self.fixed = tag, marks, [], False

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and self.open[-1].tag != "#root":
            self._close_implied(tag)
        named = dict(attrs)
        node = Node(tag, " ".join(named.get(a) or "" for a in ("class", "id", "role")).strip())
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _close_implied(self, tag):
        ends = SIBLINGS.get(tag, set()) | CLOSED_BY_BLOCK
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in ends:
                del self.open[depth:]
                return
            if self.open[depth].tag not in INLINE:
                return

    def handle_endtag(self, tag):
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    """A tree of the whole page; unclosed and stray tags are mended as browsers do for the common cases."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def is_furniture(node: Node) -> bool:
    """Whether an element is a menu, notice, advert or the like by its name or attributes."""
    return node.tag in NEVER_TEXT or bool(node.marks and node.tag not in ("html", "body", "article", "main") and FURNITURE.search(node.marks))


def blocks(node: Node, template: bool = True, places: dict[Node, tuple[int, int]] | None = None) -> list[str]:
    """The texts of a subtree's blocks in page order, without furniture, and without marked nodes unless ``template``.

    ``places`` receives where the texts of each block element start and end in that list.
    """
    found, run = [], []

    def end():
        if text := " ".join("".join(run).split()):
            found.append(text)
        run.clear()

    stack = [iter(node.children)]
    closers = [None]  # the block element that ends with each iterator, and the number of texts before it
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
            if closed := closers.pop():
                end()
                if places is not None:
                    places[closed[0]] = closed[1], len(found)
        elif isinstance(child, str):
            run.append(child)
        elif child.tag == "br":
            run.append(" ")
        elif (template or not child.fixed) and not is_furniture(child) and not (child.tag == "header" and node.tag != "article"):
            block = child.tag not in INLINE
            if block:
                end()
            stack.append(iter(child.children))
            closers.append((child, len(found)) if block else None)
    end()
    return found


class Slot:
    """A place in the wrapper of a host's pages, with the texts seen there."""

    __slots__ = ("tag", "marks", "texts", "children")

    def __init__(self, tag: str, marks: str = ""):
        self.tag, self.marks, self.texts, self.children = tag, marks, set(), []


class Part:
    """A page's block that may be template: a digest and the length of its text, its inner parts, and its slot once aligned."""

    __slots__ = ("node", "text", "length", "children", "slot")

    def __init__(self, node: Node, text: int = 0, length: int = 0):
        self.node, self.text, self.length, self.children, self.slot = node, text, length, [], None


def page_parts(page: Node) -> Part:
    """The tree of a page's blocks that hold more than running text.  Headings inside an article belong to its text."""
    places = {}
    texts = blocks(page, places=places)
    digests, powers, lengths = [0], [1], [0]  # of the first n texts, so those of any run of texts follow at once
    for text in texts:
        digests.append((digests[-1] * DIGEST_BASE + hash(text)) % DIGEST_PRIME)
        powers.append(powers[-1] * DIGEST_BASE % DIGEST_PRIME)
        lengths.append(lengths[-1] + len(text))
    root = Part(page, digests[-1], lengths[-1])
    todo = [(root, False)]
    for part, inside in todo:
        inside = inside or part.node.tag in ("article", "main")
        for node in part.node.elements():
            start, end = places.get(node, (0, 0))
            if end > start and node.tag not in ("p", "li", "tr") and not (inside and node.tag in HEADINGS):
                inner = Part(node, (digests[end] - digests[start] * powers[end - start]) % DIGEST_PRIME, lengths[end] - lengths[start])
                part.children.append(inner)
                todo.append((inner, inside))
    return root


def _best_rows(slot: Slot, part: Part, score: dict) -> list[list[int]]:
    """Best total scores of matching the first i inner slots with the first j inner parts, in order."""
    rows = [[0] * (len(part.children) + 1)]
    for a in slot.children:
        row = [0]
        for j, b in enumerate(part.children):
            row.append(max(row[j], rows[-1][j + 1], rows[-1][j] + score.get((a, b), 0)))
        rows.append(row)
    return rows


def align(wrapper: Slot, page: Part) -> None:
    """Give every part of a page its slot by simple tree matching; parts that match none get a new slot.

    Parts match slots of the same tag whose parents match, in order, so that as many as possible do.
    Equal texts and equal attributes count extra.  Work grows with the product of both trees' widths.
    """
    pairs = [(wrapper, page)]
    for slot, part in pairs:
        pairs.extend((a, b) for a in slot.children for b in part.children if a.tag == b.node.tag)
    score = {}
    for slot, part in reversed(pairs):
        alike = (part.text in slot.texts) + (part.node.marks == slot.marks)
        score[slot, part] = 1 + alike + (_best_rows(slot, part, score)[-1][-1] if slot.children and part.children else 0)
    todo = [(wrapper, page)]
    for slot, part in todo:
        part.slot = slot
        slot.texts.add(part.text)
        rows, i, j, merged = _best_rows(slot, part, score), len(slot.children), len(part.children), []
        while i or j:
            if i and j and (slot.children[i - 1], part.children[j - 1]) in score and rows[i][j] == rows[i - 1][j - 1] + score[slot.children[i - 1], part.children[j - 1]]:
                i, j = i - 1, j - 1
                todo.append((slot.children[i], part.children[j]))
                merged.append(slot.children[i])
            elif i and rows[i][j] == rows[i - 1][j]:
                i -= 1
                merged.append(slot.children[i])
            else:
                j -= 1
                new = Slot(part.children[j].node.tag, part.children[j].node.marks)
                todo.append((new, part.children[j]))
                merged.append(new)
        slot.children = merged[::-1]


def _parts(page: Part) -> list[Part]:
    """The parts of a page that can be template, outer ones first."""
    todo = [page]
    for part in todo:
        todo.extend(part.children)
    return [part for part in todo if part.node.tag not in ("#root", "html", "body", "article", "main")]


def mark_template(pages: list[Node]) -> None:
    """Align the pages' trees and mark the nodes whose text is constant in its slot over most pages with different stories.

    Pages that have little besides one long repeated text are taken for copies of one story and
    count once, so a story is not mistaken for template because it was published several times.
    """
    wrapper, trees = Slot("#root"), [page_parts(page) for page in pages]
    for tree in trees:
        align(wrapper, tree)
    placed = [_parts(tree) for tree in trees]
    held = Counter((part.slot, part.text) for parts in placed for part in parts)
    stories = {}
    for number, (tree, parts) in enumerate(zip(trees, placed)):
        common = {part for part in parts if held[part.slot, part.text] * 2 > len(pages)}
        longest = max(common, key=lambda part: (part.length, part.text), default=None)
        own = tree.length - _outer_length(tree, common)
        story = (longest.slot, longest.text) if longest and own * 4 < longest.length else number
        stories.setdefault(story, set()).update((part.slot, part.text) for part in parts)
    told = Counter(key for keys in stories.values() for key in keys)
    for parts in placed:
        for part in parts:
            times = told[part.slot, part.text]
            part.node.fixed = times > 1 and times * 2 > len(stories)


def _outer_length(tree: Part, common: set[Part]) -> int:
    """The length of the different texts of common parts, without those inside another."""
    lengths, todo = {}, [tree]
    for part in todo:
        if part in common:
            lengths[part.text] = part.length
        else:
            todo.extend(part.children)
    return sum(lengths.values())


def main_text(page: Node) -> str:
    """The text of a page's content slot.

    That is what varies between the pages of the host: within the ``article`` or ``main`` elements,
    or else on the whole page.  Constant blocks count only where nothing varies.
    """
    for tag in ("article", "main"):
        slots, todo = [], [page]
        while todo:
            node = todo.pop()
            if node.tag == tag:
                slots.append(node)
            elif not is_furniture(node):
                todo.extend(reversed(node.elements()))
        if slots:
            varying = [text for slot in slots for text in blocks(slot, template=False)]
            return "\n".join(varying or [text for slot in slots for text in blocks(slot)])
    varying = Node("#slot")
    todo = [(page, varying)]
    while todo:
        node, copy = todo.pop()
        for child in node.children:
            if isinstance(child, str) or child.tag in INLINE:
                copy.children.append(child)
            elif not child.fixed and child.tag != "header":
                inner = Node(child.tag, child.marks)
                copy.children.append(inner)
                todo.append((child, inner))
    return "\n".join(blocks(varying) or blocks(page))


def _extract(rows: pd.DataFrame) -> pd.DataFrame:
    pages = {html: parse(html) for html in rows["html"].unique()}
    if len(pages) > 2:
        mark_template(list(pages.values()))
    texts = {html: main_text(page) for html, page in pages.items()}
    return pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": [texts[html] for html in rows["html"]]})


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: its article without menus, notices, adverts, forms and comments.

    Pages of a host are aligned in groups of about ``PAGES_PER_GROUP``, so a host of any size is
    spread over many tasks.  A template is learnt from three or more different pages.  Null and empty pages give an empty text, pages without a usable host
    are aligned with each other, and repeated rows each get a row.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    told = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    large = checkpointed(told.groupBy("host").agg(F.ceil(F.count("*") / PAGES_PER_GROUP).alias("groups")).where("groups > 1"))
    few = large.count() <= BROADCAST_HOSTS
    number = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    # One column for host and number: grouped by both, a large host could stay in the one partition of its name.
    dealt = told.join(F.broadcast(large) if few else large, "host", "left").withColumn("group", F.concat_ws(" ", number, "host"))
    return dealt.select("group", "page_id", "url", "html").groupBy("group").applyInPandas(_extract, "page_id long, url string, text string")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(scan_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
