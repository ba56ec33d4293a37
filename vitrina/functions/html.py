"""HTML text helpers: entity decoding, tag stripping and the page title."""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.text import as_col
from vitrina.session import ship_package

TITLE = r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>"
HAS_TITLE = r"(?is)<title(?:\s[^>]*)?>"


@F.pandas_udf(T.StringType())
def _unescape_strip(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else _html.unescape(v).strip())


@F.pandas_udf(T.ArrayType(T.StringType()))
def _unescape_strip_items(s: pd.Series) -> pd.Series:
    def one(items):
        if items is None:
            return None
        return [None if v is None else _html.unescape(v).strip() for v in items]
    return s.map(one)


def _ship() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def decoded_text(c) -> Column:
    """HTML entities decoded (named and numeric) and Unicode white space stripped."""
    _ship()
    return _unescape_strip(as_col(c))


def strip_tags(c) -> Column:
    """The markup with every ``<...>`` tag removed."""
    return F.regexp_replace(as_col(c), "<[^>]*>", "")


def item_texts(c) -> Column:
    """For an array of HTML fragments: tags removed, entities decoded, white space stripped."""
    _ship()
    return _unescape_strip_items(F.transform(as_col(c), lambda x: F.regexp_replace(x, "<[^>]*>", "")))


def page_title(html_col) -> Column:
    """Content of the first ``<title>`` element, decoded and stripped; NULL without one."""
    h = as_col(html_col)
    return F.when(h.rlike(HAS_TITLE), decoded_text(F.regexp_extract(h, TITLE, 1)))


def contains_any_lower(html_col, terms) -> Column:
    """True when the lower-cased text contains any of the terms."""
    low = F.lower(as_col(html_col))
    cond = F.lit(False)
    for t in terms:
        cond = cond | low.contains(t)
    return cond
