"""Main text of web pages by block features and a small decision tree.

A page is flattened to text blocks. Each block has its number of words and the share
of them inside links, the same of its two neighbours, and whether it stands in a part
that is marked as page furniture or in an article. A decision tree, trained on
the labelled blocks below, tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.tables import corpus_table
from vitrina.session import ship_package

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")

#: Hand-labelled blocks: the features in the order above, then 1 for main text.
#: ``links`` are shares of words inside links. ``article`` is 1 inside the page's
#: article, -1 outside of it, and 0 on pages that mark none.
LABELLED_BLOCKS = """
 12 0.0   0 0.0  80 0.0  0  1  1
 80 0.0  12 0.0   3 0.0  0  1  1
  3 0.0  80 0.0  40 0.0  0  1  1
  2 0.0   3 0.0   2 0.0  0  1  1
  1 0.0  95 0.0   0 0.0  0  1  1
  6 1.0  40 0.0  60 0.0  0  1  1
 25 0.4  60 0.1  30 0.0  0  1  1
  4 1.0   4 1.0   4 1.0  0  1  1
140 0.0   1 1.0   9 0.0  0  1  1
  1 1.0   0 0.0   1 1.0  1 -1  0
  1 1.0   1 1.0   1 1.0  1 -1  0
  9 0.0   1 1.0  12 0.0  1 -1  0
 60 0.0   1 1.0  12 0.0  1 -1  0
 14 0.1  90 0.0   0 0.0  1 -1  0
 30 0.0  90 0.0  25 0.0  1  1  0
  3 1.0  50 0.0   3 1.0  1  1  0
 45 0.0  30 0.0   0 0.0  1  1  0
  8 0.0   1 1.0  15 0.0  0 -1  0
 35 0.0  80 0.0   0 0.0  0 -1  0
  2 1.0   2 1.0   2 1.0  0 -1  0
120 0.0  20 0.0   2 1.0  0 -1  0
  1 1.0   0 0.0   1 1.0  1  0  0
 40 0.0  70 0.0  30 0.0  1  0  0
 90 0.0   5 0.0  60 0.0  1  0  0
 10 0.2   1 1.0   0 0.0  1  0  0
 70 0.0   8 0.0  55 0.0  0  0  1
 55 0.1  70 0.0  90 0.0  0  0  1
 30 0.0  55 0.0   4 1.0  0  0  1
  7 0.0   2 1.0  70 0.0  0  0  1
  4 0.0  60 0.0  45 0.0  0  0  1
  3 0.0  75 0.0  50 0.0  0  0  1
 20 0.0   0 0.0  40 0.0  0  0  1
  1 1.0   0 0.0   1 1.0  0  0  0
  2 1.0   1 1.0   2 1.0  0  0  0
  3 1.0   2 1.0  60 0.0  0  0  0
 12 0.9   3 1.0   8 1.0  0  0  0
 30 0.8  10 0.9  25 0.9  0  0  0
  5 1.0  90 0.0   5 1.0  0  0  0
  4 0.0   0 0.0   0 0.0  0  0  1
 60 0.0   0 0.0   0 0.0  0  0  1
 25 0.0   2 1.0   2 1.0  0  0  1
 40 0.0   1 1.0   7 0.0  0  0  1
  8 0.0  40 0.0  30 0.0  0  0  1
  6 0.0  50 0.0   2 1.0  0  0  1
  5 0.0   1 1.0  40 0.0  0  0  1
  7 0.0   1 1.0   1 1.0  0  0  0
  9 0.0   2 1.0   0 0.0  0  0  0
  8 0.0   1 1.0   3 1.0  0  0  0
 10 0.0   4 1.0   2 1.0  0  0  0
  6 0.0   3 1.0   0 0.0  0  0  0
  3 0.0   2 1.0   1 1.0  0  0  0
"""

#: Elements that never hold text to read. A head needs no entry: all that may stand in it is silent or empty, and anything else ends it.
SILENT = {"script", "style", "title", "noscript", "template", "svg", "select", "textarea", "button", "iframe", "object", "canvas", "audio", "video"}
#: Elements that stand inside a line of text; all others end a block. ``br`` counts as a blank.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "math", "mi", "mn", "mo", "mrow", "ms", "mtext", "msup", "msub", "msubsup", "mfrac", "msqrt", "mroot", "mover", "munder", "munderover", "mspace", "semantics",
          "mark", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Words in class, id or role that mark page furniture.
NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|sidebar|side|footer|foot|masthead|topbar|toolbar|breadcrumbs?|"
                   r"comments?|replies|respond|disqus|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscri\w*|signup|login|share|sharing|"
                   r"social|related|recommend\w*|widget|pagination|pager|search|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
#: Words that mark an advert inside a line of text.
ADVERTS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*)(?:$|[\s_-])", re.I)
#: Names that tell what a page has or allows, not what the element is: ``has-sidebar``, ``comments-open``.
STATES = re.compile(r"(?<!\S)(?:(?:\S*[_-])?(?:has|with|without|no)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled))(?!\S)", re.I)
#: Words outside links from which an article that stands free of furniture is taken for the page's own.
ENOUGH = 25


class _Blocks(HTMLParser):
    """Collects ``(text, words, linked words, marked elements around it, articles around it)`` for each text block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self.open: list[tuple[str, bool]] = []  # open block elements, and whether each is marked as furniture
        self.marked: list[str] = []  # tag and name of every element marked as furniture
        self.furniture: tuple[int, ...] = ()  # the open ones, as places in ``marked``
        self.articles: tuple[tuple[int, int], ...] = ()  # open articles: number, and how many marked elements are around each
        self.headed: set[int] = set()  # marked elements that hold a first-level heading
        self.silent, self.links, self.n_articles = 0, 0, 0
        self.silent_tag = ""
        self.advert, self.advert_tag = 0, ""  # open elements of an advert's kind within a line
        self.paragraph: tuple[int, ...] = ()  # the open paragraph's place in ``marked``, if it is marked
        self.text: list[str] = []
        self.linked: list[str] = []

    def end_block(self):
        words = "".join(self.text).split()
        if words:
            linked = len("".join(self.linked).split())
            self.blocks.append((" ".join(words), len(words), linked, self.furniture + self.paragraph, self.articles))
        self.text, self.linked, self.advert, self.paragraph = [], [], 0, ()

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.silent = 0
        if tag in ("head", "body"):
            return
        if self.silent:
            self.silent += tag == self.silent_tag
            return
        if tag in SILENT:
            self.silent, self.silent_tag = 1, tag
            return
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.text.append(" ")
        names = [v for k, v in attrs if k in ("class", "id", "role") and v]
        named = STATES.sub("", " ".join(names)) if names else ""
        if tag in INLINE:
            if self.advert:
                self.advert += tag == self.advert_tag
            elif named and tag not in VOID and ADVERTS.search(named):
                self.advert, self.advert_tag = 1, tag
            return
        self.end_block()
        if tag == "p" and named and NAMES.search(named):
            self.paragraph = (len(self.marked),)
            self.marked.append(" ".join([tag, *names]))
        if tag in VOID or tag == "p":
            return
        if tag == "h1":
            self.headed.update(self.furniture)
        hidden = any(k == "hidden" for k, _ in attrs)
        marked = tag in FURNITURE or tag == "header" and not self.articles or hidden or bool(
            tag not in ("article", "main", "html") and named and NAMES.search(named))
        self.open.append((tag, marked))
        if marked:
            self.furniture += (len(self.marked),)
            self.marked.append(" ".join([tag, *names]))
        if tag in ("article", "main"):
            self.n_articles += 1
            self.articles += ((self.n_articles, len(self.furniture)),)

    def handle_endtag(self, tag):
        if tag == "head":
            self.silent = 0
            return
        if self.silent:
            self.silent -= tag == self.silent_tag
            return
        if tag == "a":
            self.links = 0
        if tag in INLINE:
            self.advert -= self.advert > 0 and tag == self.advert_tag
            return
        self.end_block()
        if any(t == tag for t, _ in self.open):
            while True:
                closed, marked = self.open.pop()
                if marked:
                    self.furniture = self.furniture[:-1]
                if closed in ("article", "main"):
                    self.articles = self.articles[:-1]
                if closed == tag:
                    break

    def handle_data(self, data):
        if not self.silent and not self.advert:
            self.text.append(data)
            if self.links:
                self.linked.append(data + " ")

    def wrappers(self) -> tuple[set[int], bool]:
        """Marked elements that merely stand around the page's text, and whether an article marks that text.

        With articles, these are the elements around the page's own one: the longest that stands
        free of furniture, or else the longest of all. Comments and teasers may be articles too.
        Without, they are forms and headed elements that hold more than half of the page.
        """
        own, around, held, free = Counter(), {}, Counter(), 0
        for _, words, linked, furniture, articles in self.blocks:
            held.update(dict.fromkeys(furniture, words))
            if articles:
                number, outside = articles[-1]
                around[number] = furniture[:outside]
                own[number] += (words - linked) * (len(furniture) == outside)
            elif not furniture:
                free += words - linked
        if own:
            best = max(own, key=lambda a: (not around[a] and own[a] >= ENOUGH, own[a], -a))
            if not around[best] or own[best] >= free:
                alike = {self.marked[i] for i in around[best]}
                return {i for i, name in enumerate(self.marked) if name in alike}, True
        half = sum(b[1] for b in self.blocks) / 2
        return {i for i, n in held.items() if n > half and (i in self.headed or self.marked[i].split()[0] == "form")}, False


def text_blocks(html: str) -> list[tuple[str, tuple[float, ...]]]:
    """The page's text blocks in order, each with its ``FEATURES``."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    found = parser.blocks
    wrappers, marks = parser.wrappers()
    own = [(b[1], min(1.0, b[2] / b[1])) for b in found]
    around = [(0, 0.0), *own, (0, 0.0)]
    return [(b[0], (*own[i], *around[i], *around[i + 2], float(not wrappers.issuperset(b[3])), (1.0 if b[4] else -1.0) if marks else 0.0)) for i, b in enumerate(found)]


def train_tree(spark: SparkSession, labelled: str = LABELLED_BLOCKS):
    """The decision tree as nested ``(feature, threshold, at most, above)``, with 0.0 or 1.0 as leaves."""
    rows = [[float(v) for v in line.split()] for line in labelled.strip().splitlines()]
    # Pages that mark their article are the common case: their blocks weigh more, so the tree asks for the mark first.
    data = spark.createDataFrame([(Vectors.dense(r[:-1]), r[-1], 10.0 if r[-2] else 1.0) for r in rows], ["features", "label", "weight"])
    model = DecisionTreeClassifier(maxDepth=8, maxBins=64, seed=1, weightCol="weight").fit(data.coalesce(1))

    def read(node):
        if node.getClass().getSimpleName() == "LeafNode":
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._java_obj.rootNode())


def is_main_text(tree, features: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree > 0.5


def main_text(html: str | None, tree) -> str:
    """Main-text blocks joined by an empty line; NULL and pages without any give an empty text."""
    return "\n\n".join(text for text, features in text_blocks(html or "") if is_main_text(tree, features))


def extract_text(spark: SparkSession, pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in column ``into`` (replaced if present)."""
    ship_package(spark)
    tree = train_tree(spark)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield pd.Series([main_text(h, tree) for h in htmls], dtype=object)

    return pages.withColumn(into, extract(F.col(html_col)))


def run_page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored web page and its length."""
    pages = corpus_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_text(spark, pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
