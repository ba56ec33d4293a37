"""Extraction of stored pages into rows: one parse per page, everything else native.

``extract_cards`` runs a profile (container plus field rules) over a
table of pages with a Python function. Each page is parsed once for all fields;
the Python side only returns raw strings, and defaults, fallbacks, parsing and
validation stay in Spark expressions. Filter and prune the page table before
calling, so that block pages and unused columns never reach Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.operators.htmldom import Node, inner_html, parse
from vitrina.session import ship_package


@dataclass(frozen=True)
class Field:
    """How to read one field of a card.

    ``alts`` are ``(selector, take)`` pairs tried in order: the first matching
    descendant of the container (``""`` is the container itself) gives the
    value. ``take`` is ``text`` (decoded, stripped text), ``inner`` (markup as
    in the source), ``@name`` (attribute) or ``last_text`` (the last direct
    text child, stripped). ``many`` returns every match as a list. With
    ``skip_empty`` an empty value falls through to the next alternative. ``within``
    narrows the search to the container's first match of that selector.
    """

    alts: tuple[tuple[str, str], ...]
    many: bool = False
    skip_empty: bool = False
    within: str = ""


def text_of(selector: str, **kw) -> Field:
    return Field(((selector, "text"),), **kw)


def attr_of(selector: str, name: str, **kw) -> Field:
    return Field(((selector, "@" + name),), **kw)


@dataclass(frozen=True)
class CardProfile:
    container: str
    fields: dict[str, Field] = field(default_factory=dict)


def _take(node: Node, how: str, source: str) -> str | None:
    if how == "text":
        return node.text().strip()
    if how == "inner":
        return inner_html(node, source)
    if how == "last_text":
        texts = [c for c in node.children if isinstance(c, str)]
        return texts[-1].strip() if texts else None
    if how.startswith("@"):
        return node.attrs.get(how[1:])
    raise ValueError(f"unknown field rule {how!r}")


def read_field(container: Node, spec: Field, source: str):
    if spec.within:
        container = container.select_first(spec.within)
        if container is None:
            return [] if spec.many else None
    if spec.many:
        out = []
        for sel, how in spec.alts:
            nodes = [container] if sel == "" else container.select(sel)
            out = [v for v in (_take(n, how, source) for n in nodes) if v is not None]
            if out:
                break
        return out
    for sel, how in spec.alts:
        n = container if sel == "" else container.select_first(sel)
        if n is None:
            continue
        v = _take(n, how, source)
        if v is None or (spec.skip_empty and v == ""):
            continue
        return v
    return None


def card_fields(profile: CardProfile) -> list[T.StructField]:
    fields = [T.StructField("card_pos", T.IntegerType(), False)]
    for name, spec in profile.fields.items():
        dtype = T.ArrayType(T.StringType()) if spec.many else T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return fields


PAGE_PARTITIONS_CONF = "spark.vitrina.page.partitions"


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages to the number of partitions that ``spark.vitrina.page.partitions`` names.

    Parsing is heavy on the CPU, and a table stored as one large file arrives in a
    single partition. Without the setting, pages keep the partitions of their scan
    and are not shuffled.
    """
    wanted = pages.sparkSession.conf.get(PAGE_PARTITIONS_CONF, None)
    return pages.repartition(int(wanted)) if wanted else pages


def map_pages(pages: DataFrame, fn: Callable[..., list[tuple]], keys: Sequence[str], inputs: Sequence[str], fields: list[T.StructField]) -> DataFrame:
    """The rows that ``fn`` finds in each page's ``inputs``, next to the page's ``keys``.

    A plain function gets pages from Spark a hundred at a time. Arrow batches hold thousands,
    and every worker would keep all their markup and cards in memory at once.
    """
    ship_package(pages.sparkSession)
    found = F.udf(fn, T.ArrayType(T.StructType(fields), False), useArrow=False)
    return spread(pages.select(*keys, *inputs)).select(*keys, F.inline(found(*inputs)))


def extract_cards(pages: DataFrame, profile: CardProfile, keys: Sequence[str] = ("page_id",), html: str = "html") -> DataFrame:
    """One row per container element of every page, numbered ``card_pos`` from 0 in document order."""
    specs = list(profile.fields.values())

    def one(src: str | None) -> list[tuple]:
        if src is None:
            return []
        return [(pos, *[read_field(c, spec, src) for spec in specs]) for pos, c in enumerate(parse(src).select(profile.container))]

    return map_pages(pages, one, keys, [html], card_fields(profile))


def extract_blocks(pages: DataFrame, selector_col: str, keys: Sequence[str], html: str = "html") -> DataFrame:
    """Text of every element matching the row's own selector, with its position ``pos``."""
    def one(src: str | None, sel: str | None) -> list[tuple]:
        if src is None or sel is None:
            return []
        return [(i, n.text().strip()) for i, n in enumerate(parse(src).select(sel))]

    fields = [T.StructField("pos", T.IntegerType(), False), T.StructField("texto", T.StringType(), True)]
    return map_pages(pages, one, keys, [html, selector_col], fields)


def extract_link(pages: DataFrame, selector_col: str, keys: Sequence[str], disabled_class: str | None = None,
                 html: str = "html", url: str = "url", name: str = "next_url") -> DataFrame:
    """The href of the first element matching the row's selector, resolved against the page URL.

    A match carrying ``disabled_class`` or no href gives NULL, as does no match.
    """
    def one(src: str | None, sel: str | None, base: str | None) -> list[tuple]:
        if src is None or sel is None:
            return [(None,)]
        n = parse(src).select_first(sel)
        if n is None or "href" not in n.attrs or (disabled_class and disabled_class in n.classes):
            return [(None,)]
        return [(urljoin(base or "", n.attrs["href"]),)]

    return map_pages(pages, one, keys, [html, selector_col, url], [T.StructField(name, T.StringType(), True)])


def first_available(*cols, default=None):
    """The first value that is neither NULL nor empty, else ``default``."""
    parts = [F.nullif(c if not isinstance(c, str) else F.col(c), F.lit("")) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)
