"""Repeatable row choice: keyed hash buckets that do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import as_col, reusable

TWO_32 = 4294967296.0


@reusable
def keyed_hash32(seed: int | str, cols: Sequence) -> Column:
    """First 8 hex digits of md5(seed | key parts) as an unsigned integer (NULL parts as '')."""
    parts = [F.lit(str(seed))]
    for c in cols:
        parts.append(F.lit("|"))
        parts.append(F.coalesce(as_col(c), F.lit("")))
    h = F.substring(F.md5(F.concat(*parts)), 1, 8)
    return F.conv(h, 16, 10).cast("bigint")


@reusable
def keyed_fraction(seed: int | str, cols: Sequence, fraction: float) -> Column:
    """True for rows whose keyed hash falls below ``fraction`` of the 32-bit range."""
    return keyed_hash32(seed, cols) < F.lit(fraction * TWO_32)
