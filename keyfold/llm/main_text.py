"""Main text of web pages from a flat list of text blocks and a decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by
its words, the share of them in links, the same for the blocks before and
after it, and what its enclosing elements say about their purpose (an article,
a menu, a comment section).  A decision tree, grown from the small labelled
table below, tells text from boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyfold.session import ship_package

# Labelled blocks: purpose of the enclosing element (-1 boilerplate, 0 unknown, 1 article), words, share of words
# in links, words and link share of the block before, the same of the block after, and whether it is main text.
BLOCKS = """
-1  1 1.0   0 0.0   1 1.0  0
-1  6 0.0   1 1.0   5 0.0  0
-1 12 0.0   3 1.0  60 0.0  0
-1 45 0.0  80 0.0   4 0.0  0
-1 70 0.1  50 0.0   0 0.0  0
-1 30 0.5  20 0.2   9 0.0  0
-1  3 0.0  90 0.0   0 0.0  0
 1  1 0.0  40 0.0  50 0.0  1
 1  5 0.0   8 0.0  70 0.0  1
 1  8 0.0   3 1.0   0 0.0  1
 1  2 0.0   1 0.0   1 0.0  1
 1 60 0.0   5 0.0   2 0.0  1
 1 90 0.2  60 0.0  80 0.0  1
 1 25 0.4  30 0.0  12 0.1  1
 1  4 1.0  30 0.0  45 0.0  1
 1 10 1.0   7 0.0  90 0.0  1
 0  1 1.0   0 0.0   1 1.0  0
 0  1 1.0   1 1.0   2 1.0  0
 0  2 1.0  40 0.0  50 0.0  0
 0  3 1.0   1 1.0  60 0.0  0
 0  3 1.0  60 0.0   1 1.0  0
 0  5 0.6  30 0.0  40 0.0  0
 0  9 0.8  70 0.0  60 0.0  0
 0 12 0.7  45 0.1  30 0.0  0
 0 14 0.9   4 1.0  10 0.8  0
 0 18 0.6  80 0.0  90 0.0  0
 0 22 0.7  12 0.8  20 0.6  0
 0 40 0.6  10 1.0   8 0.7  0
 0 40 0.8  60 0.0  50 0.0  0
 0 70 0.7  20 0.9  30 0.0  0
 0  1 0.0   1 1.0   1 1.0  0
 0  2 0.0   1 1.0   0 0.0  0
 0  3 0.0   5 0.0   4 0.0  0
 0  4 0.0   2 1.0   3 1.0  0
 0  5 0.0   3 0.0   4 1.0  0
 0  5 0.0   4 0.0   0 0.0  0
 0  5 0.0  60 0.0   0 0.0  0
 0  6 0.0  80 0.0   2 1.0  0
 0  6 0.5  50 0.0   5 1.0  0
 0  7 0.0   0 0.0   1 1.0  0
 0  8 0.0  45 0.0   3 0.0  0
 0  1 0.0  40 0.0  55 0.0  1
 0  2 0.0   1 1.0  70 0.0  1
 0  3 0.0   0 0.0  30 0.0  1
 0  4 0.0  90 0.0  25 0.1  1
 0  6 0.0   2 1.0  70 0.0  1
 0  7 0.0   1 1.0  45 0.0  1
 0  8 0.0  65 0.0  20 0.0  1
 0  9 0.1  20 0.0  16 0.0  1
 0 12 0.0   5 0.0   4 0.0  1
 0 13 0.0  40 0.0   0 0.0  1
 0 14 0.0   0 0.0   0 0.0  1
 0 15 0.1  60 0.0   2 1.0  1
 0 16 0.0   1 1.0  90 0.0  1
 0 18 0.0   0 0.0   1 1.0  1
 0 20 0.3  30 0.0   5 0.0  1
 0 25 0.2  50 0.0  45 0.0  1
 0 28 0.0   2 0.0   1 1.0  1
 0 35 0.0   8 0.0  60 0.0  1
 0 35 0.3   3 1.0   1 1.0  1
 0 50 0.0   1 1.0   1 1.0  1
 0 60 0.0  70 0.0   3 1.0  1
 0 60 0.2   3 0.0   4 0.0  1
 0 80 0.1  40 0.0  90 0.1  1
 0 90 0.0   0 0.0   0 0.0  1
"""
# Words in an element's class, id or role that mark boilerplate, and those that mark the article.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion recommended related replies reply share sharing sidebar signup skip "
    "social sponsor sponsored subscribe toolbar widget".split())
# Words that add nothing to a name made of several: a comment-list holds comments, but related-work is no boilerplate.
NEUTRAL_NAMES = set(
    "area articles bar block body bottom box container content group holder inner item items links list lists main outer "
    "page panel post posts section site thread top wrap wrapper".split())
# Boilerplate names whose elements have running text of their own, so that many words do not speak for an article.
WORDY_NAMES = set(
    "comment comments consent cookie cookies copyright disclaimer disqus gdpr newsletter notice popup recommended related "
    "replies reply signup subscribe".split())
ARTICLE_NAMES = set("article articlebody main".split())
BOILERPLATE_TAGS = set("aside button dialog fieldset footer form head header menu nav select".split())
UNSEEN_TAGS = set("iframe noscript object script style svg template textarea title".split())
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
HEAD_TAGS = set("base link meta noscript script style template title".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())

HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
_HREF = re.compile(r"\bhref\s*=", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


_STATES = ("has-", "has_", "hide-", "no-", "no_", "show-", "with-", "with_", "without-")  # say what a page has, not what it is
_NO_LINK, _LINK, _OPEN_LINK = range(3)  # an open link is never closed, and ends with its block
_MAIN, _ARTICLE, _PLAIN, _MAYBE, _HEADER, _BOILERPLATE = range(6)


def _mark(tag: str, attributes: str) -> int:
    """What an element's tag and names say about it alone.

    Forms often wrap a whole page, and so do elements with compound names such
    as ``content-sidebar-wrap``; they are only maybe boilerplate.
    """
    if tag == "main":
        return _MAIN
    values = " ".join("".join(filter(None, m.groups())) for m in _NAMED.finditer(attributes)).lower().split()
    names = [set(re.findall("[a-z]+", value)) for value in values if not value.startswith(_STATES)]
    if tag not in ("html", "body", "article") and tag not in HEADING_TAGS:
        # A name counts as a whole: chocolate-cookies are no cookies.
        marks = [name for name in names if name & BOILERPLATE_NAMES and name <= BOILERPLATE_NAMES | NEUTRAL_NAMES]
        if any(len(name) == 1 or name & WORDY_NAMES for name in marks):
            return _BOILERPLATE
        if tag in BOILERPLATE_TAGS:
            return _MAYBE if tag in ("form", "fieldset") else _HEADER if tag == "header" else _BOILERPLATE
        if marks:
            return _MAYBE
    return _ARTICLE if tag == "article" or any(name & ARTICLE_NAMES for name in names) else _PLAIN


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; comments and declarations have no name.

    However broken a page is, this takes time in proportion to its length: once
    its quotes don't add up, all further tags end at the next ``>``.
    """
    at, last, quoted = 0, page.rfind(">"), True
    while (start := page.find("<", at)) >= 0:
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            yield start, at, "", False, ""
            continue
        if start > last:
            return
        found = _NAME.match(page, start)
        if not found and page[start + 1] not in "!?/":  # a sign in the text
            at = start + 1
            continue
        end = begin = found.end() if found else start
        if found and quoted:
            end = _ATTRIBUTES.match(page, begin).end()
            quoted = page[end:end + 1] == ">"
        if not (found and quoted):
            end = page.find(">", begin)
            if end < 0:
                return
        at = end + 1
        yield start, at, found[2].lower() if found else "", bool(found and found[1]), page[begin:end]


def _purposes(elements: list[tuple[int, int]], unlinked: list[int]) -> list[int]:
    """What each element (its parent, its mark) is for: -2 boilerplate, -1 maybe boilerplate, 0 unknown, 1 article.

    ``unlinked`` has the words outside links that stand directly in each one.
    What is maybe boilerplate is not if it holds most of the page's, and an
    article in it is one.  Other boilerplate stays so but for a ``main`` in it.
    """
    held = list(unlinked)
    for k in range(len(elements) - 1, 0, -1):
        held[elements[k][0]] += held[k]
    purposes = [0]
    for (parent, mark), words in zip(elements[1:], held[1:], strict=True):
        outer = purposes[parent]
        if mark == _MAIN:
            purposes.append(1)
        elif outer == -2 or mark == _BOILERPLATE or mark == _HEADER and outer <= 0:
            purposes.append(-2)
        elif mark == _ARTICLE:
            purposes.append(1)
        else:
            purposes.append(-1 if mark == _MAYBE and 2 * words <= held[0] else outer)
    return purposes


def blocks(page: str) -> list[tuple[str, int, int, float]]:
    """(text, purpose, words, share of words in links) of each non-empty block of a page, in order."""
    found: list[tuple[str, int, int, float]] = []  # with the element's number for the purpose
    parts: list[tuple[str, bool]] = []
    elements, unlinked = [(0, _PLAIN)], [0]  # the page itself comes first
    stack: list[tuple[str, int]] = []  # open elements and their numbers
    depth: Counter[str] = Counter()  # how many are open by tag
    link = _NO_LINK
    at = 0

    def close_block() -> None:
        nonlocal link
        text = " ".join(html.unescape("".join(p for p, _ in parts)).split())
        if text:
            words = text.count(" ") + 1
            linked = len(html.unescape(" ".join(p for p, in_link in parts if in_link)).split())
            element = stack[-1][1] if stack else 0
            unlinked[element] += max(words - linked, 0)
            found.append((text, element, words, min(linked / words, 1.0)))
        parts.clear()
        link = _NO_LINK if link == _OPEN_LINK else link

    def close_elements(first: int) -> None:
        depth.subtract(tag for tag, _ in stack[first:])
        del stack[first:]

    cut = list(tags(page))
    closed, ahead = set(), False  # starts of the links that end before another begins
    for start, _, tag, closing, _ in reversed(cut):
        if tag == "a":
            if ahead and not closing:
                closed.add(start)
            ahead = closing
    for start, end, tag, closing, attributes in cut:
        if start < at:  # within an element without visible text
            continue
        parts.append((page[at:start], link != _NO_LINK))
        at = end
        if stack and stack[-1][0] == "head" and (parts[-1][0].strip() or tag and not closing and tag not in HEAD_TAGS):
            close_elements(len(stack) - 1)  # a head ends where other content begins
        if not tag:
            continue
        if tag in UNSEEN_TAGS:
            if not closing and not attributes.endswith("/"):
                final = re.compile(rf"</{re.escape(tag)}\b", re.I).search(page, at)
                at = page.find(">", final.end()) + 1 if final else 0
                at = at or len(page)
            continue
        if tag == "a":
            link = _NO_LINK if closing or not _HREF.search(attributes) else _LINK if start in closed else _OPEN_LINK
        if tag == "br":
            parts.append((" ", False))
        named = tag in INLINE_TAGS and not closing and _mark(tag, attributes) > _PLAIN
        if tag in INLINE_TAGS and not named and not (closing and depth[tag]):
            continue
        close_block()
        if closing and depth[tag]:
            close_elements(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag))
        elif tag in ("p", "li", "dt", "dd", "td", "th", "tr", "option") and stack and stack[-1][0] == tag:
            close_elements(len(stack) - 1)  # ends an open one of its kind
        if not closing and tag not in VOID_TAGS and not attributes.endswith("/"):
            elements.append((stack[-1][1] if stack else 0, _mark(tag, attributes)))
            unlinked.append(0)
            stack.append((tag, len(elements) - 1))
            depth[tag] += 1
    parts.append((page[at:], link != _NO_LINK))
    close_block()
    purposes = _purposes(elements, unlinked)
    return [(text, max(purposes[element], -1), words, linked) for text, element, words, linked in found]


def grow(rows: list[tuple[list[float], int]]) -> tuple | int:
    """A decision tree by Gini impurity: a class, or (feature, threshold, tree up to it, tree above it)."""
    labels = [label for _, label in rows]
    if len(set(labels)) == 1:
        return labels[0]
    impurity = lambda part: sum(part) * (len(part) - sum(part)) / len(part)
    best = None
    for feature in range(len(rows[0][0])):
        values = sorted({row[feature] for row, _ in rows})
        for low, high in zip(values, values[1:]):
            middle = (low + high) / 2
            sides = [[label for row, label in rows if (row[feature] > middle) == above] for above in (False, True)]
            best = min(best or (9e9,), (impurity(sides[0]) + impurity(sides[1]), feature, middle))
    if best is None:  # the same measures with different labels
        return round(sum(labels) / len(labels))
    _, feature, middle = best
    return feature, middle, *(grow([r for r in rows if (r[0][feature] > middle) == above]) for above in (False, True))


@lru_cache(maxsize=1)
def trained_tree() -> tuple | int:
    rows = [[float(x) for x in line.split()] for line in BLOCKS.strip().splitlines()]
    return grow([(row[:-1], int(row[-1])) for row in rows])


def main_text(page: str) -> str:
    """The blocks of a page that the tree takes for main text, one per line.

    Blocks without links between two of those belong to the text as well, short
    as they may be: lines of a dialogue, or items of a list.
    """
    cut, tree = blocks(page), trained_tree()
    kept: list[str] = []
    between: list[str] | None = None  # blocks since the last kept one, as long as none speaks against them
    for k, (text, purpose, words, linked) in enumerate(cut):
        before = cut[k - 1][2:] if k else (0, 0.0)
        after = cut[k + 1][2:] if k + 1 < len(cut) else (0, 0.0)
        measures, node = (purpose, words, linked, *before, *after), tree
        while isinstance(node, tuple):
            node = node[3] if measures[node[0]] > node[1] else node[2]
        if node:
            kept += [*(between or []), text]
            between = []
        elif between is not None:
            if purpose == 0 and linked == 0:
                between.append(text)
            else:
                between = None
    return "\n".join(kept)


def extracted(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars.  A null or empty page has the text
    "".  Unclosed and stray tags are tolerated.  Character references are
    decoded, and white space within a block becomes one space.  Repeated rows
    and null ids or urls are carried along; other columns are not read.
    """
    ship_package(pages.sparkSession)
    schema = StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=schema.names)

    return (pages.select("page_id", "url", "html").mapInArrow(extract, schema)
                 .withColumn("n_chars", F.length("text").cast("bigint")))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extracted(spark.read.parquet(f"{source_dir}/pages.parquet"))
