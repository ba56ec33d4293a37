"""Projections, filters and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.text import as_col, has_text

# Key spellings that mean "no product id".
MISSING_KEYS = ("", "Sin ID", "Sin nombre")


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, order, rename and cast to ``schema``; a bad value becomes NULL; absent columns are NULL."""
    renames = renames or {}
    inverse = {v: k for k, v in renames.items()}
    cols = []
    for f in schema.fields:
        src = inverse.get(f.name, f.name)
        if src in df.columns:
            c = F.col(src)
            cols.append((c if df.schema[src].dataType == f.dataType else c.try_cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def valid_key(c, sentinels: Iterable[str] = MISSING_KEYS) -> Column:
    """True when the key is not NULL and not one of the sentinels (exact, case-sensitive)."""
    c = as_col(c)
    return c.isNotNull() & ~c.isin(*sentinels)


def drop_invalid_keys(df: DataFrame, col: str = "sku_id", sentinels: Iterable[str] = MISSING_KEYS) -> DataFrame:
    """Drop rows whose key is NULL, empty or a 'no id' sentinel."""
    return df.filter(valid_key(col, sentinels))


def require_fields(df: DataFrame, cols: Sequence[str] = ("titulo", "precio_crudo")) -> DataFrame:
    """Keep rows where every column has a character that is not Unicode white space."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & has_text(c)
    return df.filter(cond)


def priced(c) -> Column:
    """The raw price is present and not the exact string ``0.0`` (``0`` survives)."""
    c = as_col(c)
    return c.isNotNull() & (c != "0.0")


def drop_unpriced(df: DataFrame, col: str = "precio_raw") -> DataFrame:
    return df.filter(priced(col))


def price_floor(df: DataFrame, col: str, floor: float, category: tuple[str, str] | None = None) -> DataFrame:
    """Strictly above ``floor`` (NULL dropped), optionally within one category value."""
    cond = F.col(col) > F.lit(floor)
    if category is not None:
        cond = cond & (F.col(category[0]) == F.lit(category[1]))
    return df.filter(cond)


def price_band(df: DataFrame, col: str, lo: float = 150000, hi: float = 1500000) -> DataFrame:
    """``lo <= price <= hi``, both ends kept."""
    return df.filter(F.col(col).between(lo, hi))


def list_outliers(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows outside ``[lo, hi]`` for review; NULL is not listed and nothing is removed."""
    return df.filter((F.col(col) < lo) | (F.col(col) > hi))


def keep_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    return df.filter(F.col(col).isin(*list(values)))


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    return df.na.fill(defaults)


def repair_key(df: DataFrame, key: str = "sku_id", source: str = "formato_raw", keep_as: str | None = "sku_original") -> DataFrame:
    """Overwrite the key with another column, keeping the original under ``keep_as``."""
    if keep_as:
        df = df.withColumn(keep_as, F.col(key))
    return df.withColumn(key, F.col(source))


@dataclass(frozen=True)
class By:
    """One term of a row preference: column, direction and where NULLs go."""

    col: str
    descending: bool = False
    nulls_last: bool = True


def _reverse_string(c: Column) -> Column:
    # Bytes of UTF-8 order like code points; complementing every hex digit and
    # ending with a character above all hex digits reverses that order.
    return F.concat(F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def _preference(df: DataFrame, term: By) -> list[Column]:
    """Struct fields that compare greater for the preferred row."""
    c = F.col(term.col)
    dtype = df.schema[term.col].dataType
    present = c.isNotNull() if term.nulls_last else c.isNull()
    if term.descending:
        value = c
    elif isinstance(dtype, T.StringType):
        value = _reverse_string(c)
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.BooleanType):
        value = ~c
    elif isinstance(dtype, T.NumericType):
        value = -c.cast("double") if isinstance(dtype, (T.FloatType, T.DoubleType)) else -c.cast("decimal(38,0)")
    else:
        value = _reverse_string(c.cast("string"))
    return [present, value]


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """One row per key: the first in ``order``, remaining ties broken by the whole row.

    Runs as a partial-then-final ``max`` over a struct of preference fields, so
    a key holding a large share of the rows is reduced on the map side instead
    of being sorted in a single task, and the choice does not depend on
    partitioning. NULL keys form one group.
    """
    fields = []
    for i, term in enumerate(order):
        p, v = _preference(df, term)
        fields += [p.alias(f"p{i}"), v.alias(f"v{i}")]
    row = F.struct(*[F.col(c) for c in df.columns]).alias("row")
    best = F.max(F.struct(*fields, row)).alias("best")
    return df.groupBy(*keys).agg(best).select("best.row.*")


def stamp_provenance(df: DataFrame, captured_at=None, **tags) -> DataFrame:
    """Add the capture time and constant provenance columns (shop, group, owner, currency...).

    The capture time is an argument, not the clock, so a rerun stamps the same rows alike.
    """
    cols = {name: F.lit(value) for name, value in tags.items()}
    if captured_at is not None:
        cols["fecha_captura"] = F.lit(captured_at).cast("string")
    return df.withColumns(cols)
