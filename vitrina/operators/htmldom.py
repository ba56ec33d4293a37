"""A small HTML tree for the per-page extraction pass.

Built on the standard library's tolerant ``html.parser``. It handles what
stored result pages contain: unclosed ``<p>`` and ``<li>``, void elements,
``</p>`` inside scripts, entities in text and attributes. Text is
``textContent``: every descendant text node, scripts included.

A card profile names an element by its tag, one class and one attribute, each
optional: ``a``, ``.precio``, ``li.resultado``, ``a[href]``, ``a[rel=next]``. Names
separated by spaces ask for an element inside another: ``main p``.
"""

from __future__ import annotations

import re
from functools import cache
from html.parser import HTMLParser

NAME = re.compile(r"(?P<tag>[a-z][a-z0-9]*)?(?:\.(?P<cls>[-\w]+))?(?:\[(?P<attr>[-\w]+)(?:=(?P<value>[-\w]+))?\])?")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open <p>, as an HTML parser does.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li".split())
# Elements an implicit </p> or </li> does not reach past.
SCOPE = frozenset("table td th caption button object template html".split())


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "inner_start", "inner_end")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None", inner_start: int = 0):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list = []
        self.inner_start, self.inner_end = inner_start, inner_start

    @property
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def named(self, tag: str | None, cls: str | None, attr: str | None, value: str | None) -> bool:
        return ((tag is None or tag == self.tag) and (cls is None or cls in self.classes)
                and (attr is None or attr in self.attrs) and (value is None or value == self.attrs[attr]))

    def elements(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            n = stack.pop()
            yield n
            stack.extend(c for c in reversed(n.children) if isinstance(c, Node))

    def text(self) -> str:
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                out.append(c)
            else:
                stack.extend(reversed(c.children))
        return "".join(out)

    def find(self, path: str):
        """Descendants that ``path`` names, in document order."""
        *outer, last = names(path)
        return (e for e in self.elements() if e.named(*last) and e.inside(outer))

    def inside(self, outer: list[tuple]) -> bool:
        """Whether ancestors bear the names, the last name the nearest."""
        left, n = list(outer), self.parent
        while left and n is not None:
            if n.named(*left[-1]):
                left.pop()
            n = n.parent
        return not left

    def select(self, path: str) -> list["Node"]:
        return list(self.find(path))

    def select_first(self, path: str) -> "Node | None":
        return next(self.find(path), None)


@cache
def names(path: str) -> tuple[tuple[str | None, ...], ...]:
    """The element names of a path as (tag, class, attribute, value), outermost first."""
    found = [NAME.fullmatch(part) for part in path.split()]
    if not found or not all(found):
        raise ValueError(f"not a path of element names: {path!r}")
    return tuple(m.groups() for m in found)


class _Builder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0]
        for m in re.finditer("\n", source):
            self.line_starts.append(m.end())
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _close_to(self, tag: str, end: int) -> None:
        while len(self.stack) > 1:
            n = self.stack.pop()
            n.inner_end = end
            if n.tag == tag:
                return

    def _open_in_scope(self, tag: str, stop: frozenset = SCOPE) -> bool:
        for n in reversed(self.stack):
            if n.tag == tag:
                return True
            if n.tag in stop:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        if tag in CLOSES_P and self._open_in_scope("p"):
            self._close_to("p", start)
        if tag == "li" and self._open_in_scope("li", SCOPE | {"ul", "ol"}):
            self._close_to("li", start)
        inner = start + len(self.get_starttag_text() or "")
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1], inner)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        start = self._offset()
        if tag in CLOSES_P and self._open_in_scope("p"):
            self._close_to("p", start)
        inner = start + len(self.get_starttag_text() or "")
        self.stack[-1].children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1], inner))

    def handle_endtag(self, tag):
        if any(n.tag == tag for n in self.stack[1:]):
            self._close_to(tag, self._offset())

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(source: str) -> Node:
    """Parse an HTML document into a tree rooted at a ``#document`` node."""
    b = _Builder(source)
    b.feed(source)
    b.close()
    end = len(source)
    for n in b.stack[1:]:
        n.inner_end = end
    return b.root


def inner_html(node: Node, source: str) -> str:
    """The element's inner markup exactly as it appears in the source."""
    return source[node.inner_start:node.inner_end]
