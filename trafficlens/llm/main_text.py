"""Main text of web pages, from flat text blocks and a small decision tree.

A page is read as a flat list of text blocks. Each block is described by its
words and link density, those of its neighbours, and whether it stands in a
part of the page that is marked as an article or as something else. Its neighbours
are the nearest blocks on both sides that are long or linked, so every item of a
list of short phrases is seen between the paragraphs around the list. A decision
tree, trained on the labelled blocks and pages below, tells content from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.batches import per_text

FEATURES = ("aside", "article", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Labelled blocks of typical pages: the features in order, link densities in percent, and 1 for content.
LABELLED_BLOCKS = """
0 1   1   0   0   0  40   0  1   0 1   8   0   0   0  55   0  1   0 1  62   0   8   0   1   0  1
0 1   1   0  62   0  80   0  1   0 1  80   5   1   0   0   0  1   0 1  12 100  40   0  60   0  1
0 1   3   0   3   0   3   0  1   0 1   4  50  30   0   2   0  1   0 1 150  10  20   0   0   0  1
0 1   2   0   6 100  90   0  1   0 1   5  20   0   0   4 100  1   0 1   1   0   0   0   0   0  1
1 0   1 100   0   0   1 100  0   1 0   1 100   1 100   1 100  0   1 0   9   0   1 100  60   0  0
1 0  40   0   1   0   0   0  0   1 0   7   0  60   0   0   0  0   1 0  25  10  30   0  12   0  0
1 1  35   0  90   0  28   0  0   1 1   4   0  35   0  60   0  0   1 1   6 100  80   0   5 100  0
1 1  90   0  70   0   3   0  0   1 0  80   0   4   0  75   0  0   1 0   3   0   0   0   0   0  0
0 0  45   0  60   0  70   0  1   0 0  70   8  45   0  30   0  1   0 0  28   0  50   0  42   0  1
0 0  18   0  40   0  65   0  1   0 0   7   0   2 100  80   0  1   0 0   9   0  75   0  55   0  1
0 0  33  10   7   0   5   0  1   0 0 120   0   3 100   4 100  1   0 0  22   0  30   0   3 100  1
0 0   2 100   2 100   2 100  0   0 0   1 100   0   0   1 100  0   0 0   4 100   3 100   8   0  0
0 0   6  80  50   0   5  90  0   0 0  14  90  20   0  12 100  0   0 0   3   0   2 100   2 100  0
0 0   5   0   4 100   0   0  0   0 0   8  40   3 100   0   0  0   0 0  30  85   5 100  25  90  0
0 0   4   0   0   0   3 100  0   0 0   6   0   5   0   0   0  0   0 0   3   0   4   0   5   0  0
"""
#: Labelled pages, one per line: the words of every block in order, with the percentage inside links if there are any, and + for content.
LABELLED_PAGES = """
1/100 1/100 2/100 1/100 7+ 60+ 85+ 4+ 70/5+ 3+ 95+ 40+ 3/100 4/100 3/100
2/100 2/100 3+ 45+ 5+ 120/3+ 2+ 30+ 5+ 66+ 4/100 4/100
4+ 38+ 52/8+ 6+ 75+ 1+ 48+ 3+
1/100 3/100 5+ 9+ 14+ 4+ 8+ 6+ 11/10+ 17+ 3+ 10+ 1/100 1/100
2/100 3+ 12+ 5+ 20/20+ 2+ 7+ 13+ 4+ 9+ 8+ 6+
8+ 16+ 7+ 10+ 4+ 90+ 5+
3 2/100 3/100 2 5/100 4/100 3 6/100 5/100 1 2/100 1/100
2 12/100 2 14/100 3 18/100 2 16/90 1 11/100
3 4 2 5 3 1/100 2/100 6 4 3
5/100 6/100 4 22/90 3 25/95 4 21/80 2/100 9/70 8/100
1/100 2+ 110+ 90+ 5+ 64+ 9/100 11/100 8/100
2/100 4+ 60+ 2+ 1+ 3+ 2+ 1+ 45+ 2+ 4+ 3+ 70+ 1/100 1/100
3/100 2+ 40+ 12/92+ 55+ 9/100+ 80+ 30/90+ 60+ 2/100 2/100
50+ 8/88+ 35+ 3+ 2+ 2+ 3+ 90+ 14/93+ 28+ 6/100 7/100
3+ 24+ 10/90+ 30+ 22+ 15/88+ 26+ 3/100 3/100
4 1/100 6/100 3 9/100 12/95 2 5 10/100 3 2/100 4 2
2/80 3/75 12/85 4/60 20/85 3/70 2/80 15/75
5/50 9/60 4/70 3/55 14/70 11/80 2/50 8/60 3
1/100 40+ 7/45 6/80 9/75 12/60
30+
3+ 28+
22+ 2/100 3/100
1/100 2/100 75+
2/100 4+ 33+ 1/100
4 3 5
"""

BREAKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
UNSEEN = frozenset("button canvas datalist head iframe noscript object option script select style svg template textarea title".split())
ASIDE = frozenset("aside dialog footer form nav".split())
ARTICLE = frozenset("article main".split())
#: Whole class, id and role names of parts that are not the article. Longer names, such as has-sidebar, often stand on what holds all of a page.
ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|top|bottom|global|mobile|cookie|social|user|reader|visitor|guest|facebook)[-_]{0,2}|(?:main|post|article|blog|entry)[-_]{1,2}(?=nav|menu|comment|repl|share|foot))?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|copyright|consent|cookies?|disqus|footer|login|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[-_]{0,2}(?:area|articles|banner|bar|block|body|box|buttons|container|feed|form|icons|inner|items?|links|list|menu|notice|popup|posts|section|stories|text|threads?|wrap|wrapper))?"
)
#: Marks of parts that are not the article: none, an article inside a named part, a part marked by its name, and one marked by its element.
FREE, INSIDE, NAMED, APART = range(4)
#: Elements that may stand in a head; anything else ends it.
HEAD_PARTS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: How the line with the rights starts that ends many pages, also outside of a footer element.
RIGHTS = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved\b)", re.I)
SHORT = 6  # words up to which an unlinked block says little about the blocks beside it
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What a start tag ends besides an open paragraph, within the innermost list or table.
ENDED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"caption", "td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot", "thead"), {"caption", "td", "th", "tr", "tbody", "tfoot", "thead"}),
}
ENCLOSING = frozenset("dl ol table ul".split()) | UNSEEN
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


@dataclass
class Block:
    """A run of text without a block break; ``linked`` counts its words inside links."""

    text: str
    words: int
    linked: float
    aside: bool
    article: bool


class _Blocks(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, int, bool]] = []  # tag; unseen, mark and article, each with what is around it
        self.inside: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = 0

    def _state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, FREE, False)

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            _, mark, article = self._state()
            text = " ".join(words)
            aside = mark != FREE or (not article and len(words) <= 30 and RIGHTS.match(text) is not None)
            self.blocks.append(Block(text, len(words), min(self.linked, len(words)), aside, article))
            if mark == INSIDE:
                self.inside.append(self.blocks[-1])
        self.parts, self.linked = [], 0

    def end_head(self) -> None:
        """End a head whose end tag was left out."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def end_open(self, tag: str) -> None:
        """End the elements that cannot go on when a block ``tag`` starts: their end tags may be left out."""
        if tag == "body":
            self.handle_endtag("head")
        if self.open and (self.open[-1][0] == "p" or (tag in HEADINGS and self.open[-1][0] in HEADINGS)):
            self.open.pop()
        ended, first = ENDED_BY.get(tag, ()), len(self.open)
        for i in range(len(self.open) - 1, -1, -1) if ended else ():
            if self.open[i][0] in ENCLOSING:
                break
            if self.open[i][0] in ended:
                first = i
        del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self.end_head()
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BREAKS or tag in UNSEEN:
            if tag in BREAKS:
                self.end_block()
                self.end_open(tag)
            if tag == "hr":
                return
            unseen, mark, article = self._state()
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower().split()
            hidden = any(name == "hidden" for name, _ in attrs)
            if tag == "main":
                mark = FREE
            elif tag == "article" and mark == NAMED:
                mark = INSIDE
            if tag in ASIDE or (tag == "header" and not article):
                mark = APART
            elif tag not in ("html", "body", "main") and any(map(ASIDE_NAMES.fullmatch, names)):
                mark = max(mark, NAMED)
            self.open.append((tag, unseen or hidden or tag in UNSEEN, mark, article or tag in ARTICLE))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in ("a", "br"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BREAKS or tag in UNSEEN:
            if tag in BREAKS:
                self.end_block()
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if at is not None:
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self._state()[0]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; a tag cut off at the end of the page is dropped.

    A part named like a sidebar may hold the whole page: articles inside it are
    not aside if the page has no other article.
    """
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html))
    parser.close()
    parser.end_block()
    if not any(block.article and not block.aside for block in parser.blocks):
        for block in parser.inside:
            block.aside = False
    return parser.blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """The values of ``FEATURES`` for every block.

    Neighbours are the nearest blocks that are long or linked; missing ones have no words.
    """
    sizes = [(b.words, 100 * b.linked / b.words) for b in blocks]

    def neighbours(order: Iterable[int]) -> dict[int, tuple[int, float]]:
        found, near = {}, (0, 0.0)
        for i in order:
            found[i] = near
            if sizes[i][0] > SHORT or sizes[i][1]:
                near = sizes[i]
        return found

    before, after = neighbours(range(len(blocks))), neighbours(reversed(range(len(blocks))))
    return [(b.aside, b.article, *sizes[i], *before[i], *after[i]) for i, b in enumerate(blocks)]


def labelled_page(line: str) -> tuple[list[tuple[float, ...]], list[int]]:
    """Features and labels of the blocks of one of ``LABELLED_PAGES``.

    The page counts as it is, as an article, where all is content, and as
    something else, with or without an article around it, where nothing is.
    """
    sizes = [tuple(map(int, f"{block.rstrip('+')}/0".split("/")[:2])) for block in line.split()]
    labels = [int(block.endswith("+")) for block in line.split()]
    rows, found = [], []
    for aside, article in ((False, False), (False, True), (True, False), (True, True)):
        blocks = [Block("", words, words * links / 100, aside, article) for words, links in sizes]
        rows += block_features(blocks)
        found += [int(article and not aside)] * len(labels) if aside or article else labels
    return rows, found


def grow_tree(rows: list[tuple[float, ...]], labels: list[int], least: int = 2) -> tuple | int:
    """A decision tree by Gini impurity: (feature, bound, tree up to the bound, tree above) or a label."""
    ones = sum(labels)
    if ones in (0, len(labels)) or len(labels) < 2 * least:
        return int(2 * ones >= len(labels))
    best = None
    for feature in range(len(rows[0])):
        ordered = sorted(zip((row[feature] for row in rows), labels))
        left = 0
        for i in range(1, len(ordered)):
            left += ordered[i - 1][1]
            if ordered[i][0] > ordered[i - 1][0] and least <= i <= len(ordered) - least:
                rest, right = len(ordered) - i, ones - left
                impurity = left * (i - left) / i + right * (rest - right) / rest
                if best is None or impurity < best[0] - 1e-12:
                    best = (impurity, feature, (ordered[i][0] + ordered[i - 1][0]) / 2)
    if best is None:
        return int(2 * ones >= len(labels))
    _, feature, bound = best
    sides = [[(r, y) for r, y in zip(rows, labels) if (r[feature] > bound) == above] for above in (False, True)]
    return (feature, bound, *(grow_tree([r for r, _ in side], [y for _, y in side], least) for side in sides))


def trained_tree() -> tuple | int:
    """The tree that ``LABELLED_BLOCKS`` and ``LABELLED_PAGES`` give."""
    values = list(map(int, LABELLED_BLOCKS.split()))
    width = len(FEATURES) + 1
    table = [values[i : i + width] for i in range(0, len(values), width)]
    rows, labels = [tuple(row[:-1]) for row in table], [row[-1] for row in table]
    for line in LABELLED_PAGES.strip().splitlines():
        more, found = labelled_page(line)
        rows, labels = rows + more, labels + found
    return grow_tree(rows, labels)


def is_content(tree: tuple | int, features: tuple[float, ...]) -> bool:
    """Follow the tree to the label of one block."""
    while not isinstance(tree, int):
        feature, bound, low, high = tree
        tree = high if features[feature] > bound else low
    return bool(tree)


def extract_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """Add the main text of every page: its content blocks in page order, one per line.

    Character references are decoded and white space inside a block is one
    space. Null, empty and text-free pages give an empty text.
    """
    tree = trained_tree()

    def extract(page: bytes) -> dict:
        blocks = text_blocks(page.decode())
        kept = (b.text for b, features in zip(blocks, block_features(blocks)) if is_content(tree, features))
        return {"text": "\n".join(kept)}

    return pages.withColumn(column, per_text(extract, "text string")(F.col(html).cast("string"))["text"])
