"""Joins and set operations: unions of sources and card-to-detail enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.clean import By, pick_one

MISSING_MODES = ("drop", "keep", "zero_price", "default_text")


def enrich_with_details(cards: DataFrame, details: DataFrame, on: str = "enlace", on_missing: str = "drop",
                        latest_by: str | None = "capturado_en", price: str = "precio", flags: Sequence[str] = (),
                        text: str | None = None, default_text: str = "Sin descripción") -> DataFrame:
    """Look up each card's detail row by link.

    ``details`` is first reduced to one row per link, the latest by
    ``latest_by``; with None it must have one row per link already. A card
    without a detail row is, by ``on_missing``: ``drop`` removed; ``keep``
    kept with its detail flags set to 0; ``zero_price`` kept with price 0.0;
    ``default_text`` kept with ``text`` set to ``default_text``. Flags and texts
    that are NULL in the detail row get the same values.
    """
    if on_missing not in MISSING_MODES:
        raise ValueError(f"on_missing must be one of {MISSING_MODES}")
    one = pick_one(details, [on], [By(latest_by, descending=True)]) if latest_by else details
    if on_missing == "drop":
        return cards.join(one, on, "inner")
    found = one.withColumn("_found", F.lit(True))
    out = cards.join(found, on, "left")
    hit = F.coalesce(F.col("_found"), F.lit(False))
    if on_missing == "keep":
        out = out.withColumns({f: F.coalesce(F.col(f), F.lit(0)) for f in flags})
    elif on_missing == "zero_price":
        out = out.withColumn(price, F.when(hit, F.col(price)).otherwise(F.lit(0.0)))
    elif on_missing == "default_text" and text:
        out = out.withColumn(text, F.coalesce(F.col(text), F.lit(default_text)))
    return out.drop("_found")
