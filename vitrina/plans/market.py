"""Stored search pages of the marketplace: priced offers, brand spellings, and the whole pet-food job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions import prices as P
from vitrina.functions.text import brand_from_title, has_text
from vitrina.operators.extract import CardProfile, Field, extract_cards, first_available, text_of
from vitrina.plans.pages import append_run, blocked, listing_pages, pet_products
from vitrina.plans.products import publish_clean_products
from vitrina.session import work_dir
from vitrina.sources.tables import read_table

# An offer may show a second price, for used goods; only the first counts.
OFERTA = CardProfile("div.oferta", {
    "titulo": text_of(".oferta__titulo"),
    "entero": Field(((".precio__entero", "text"),), within=".precio"),
    "fraccion": Field(((".precio__fraccion", "text"),), within=".precio"),
    "estrellas": text_of(".estrellas__texto"),
    "resenas": text_of(".oferta__resenas"),
})
PET_FOOD, MARKET = "comida perros", "mercadodemo"


def _digits(c: str) -> Column:
    return F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "")


def market_offers(pages: DataFrame) -> DataFrame:
    """Every priced offer on unblocked pages, with its price as text (``1.204.56``) and as a number (1204.56).

    Sponsored blocks and offers without a title or price keep their position but give no row.
    """
    cards = extract_cards(pages.filter(~blocked()), OFERTA, keys=("page_id", "busqueda", "capturado_en"))
    priced = cards.filter(has_text("titulo") & (_digits("entero") != ""))
    amount = P.price_from_parts("entero", "fraccion", thousands=True)
    rating = F.translate(F.substring_index(first_available("estrellas", default="0"), " ", 1), ",", ".")
    return priced.select("page_id", "card_pos", "busqueda", "titulo", P.price_from_parts("entero", "fraccion").alias("precio_raw"),
                         amount.try_cast("double").alias("valor"), rating.alias("rating"),
                         first_available(_digits("resenas"), default="0").alias("opiniones"),
                         F.date_format("capturado_en", "yyyy-MM-dd HH:mm:ss").alias("fecha_captura"))


def offers_from(spark, base_dir) -> DataFrame:
    return market_offers(read_table(spark, base_dir, "market_pages"))


def run_capture_market_offers(spark, base_dir):
    """The marketplace's capture job: its offers, appended to the raw collection."""
    return append_run(offers_from(spark, base_dir), work_dir(spark, "raw_market_offers"))


def run_capture_and_clean_products(spark, base_dir):
    """The pet-food job: save the raw captures of every shop and of the marketplace, clean them, publish one table."""
    shops = pet_products(listing_pages(spark, base_dir), read_table(spark, base_dir, "portals")).drop("page_id", "card_pos")
    market = offers_from(spark, base_dir).filter(F.col("busqueda") == PET_FOOD)
    market = market.select(F.col("titulo").alias("sku_id"), F.lit(MARKET).alias("marca"), "precio_raw", F.col("titulo").alias("formato_raw"), "rating",
                           "opiniones", F.lit(MARKET).alias("tienda"), F.lit(None).cast("string").alias("moneda"), "fecha_captura")
    raw = append_run(shops.unionByName(market), work_dir(spark, "raw_pet_products"))
    out, _ = publish_clean_products(raw, work_dir(spark, "clean_captured_products"))
    return out


# ---------------------------------------------------------------- brand spellings

def close_spellings(counts: DataFrame, word: str, n: str, into: str) -> DataFrame:
    """``counts`` (one row per word, with its number of uses) with the most used close spelling of each word.

    Two words are close if one insertion, deletion or replacement of a character, or one swap of
    neighbours, turns one into the other. The word itself is a candidate too; of equally used ones the smallest wins.

    No pairs of words are formed. Every word leaves its rank at meeting points: itself, itself without one
    character, and itself with one character open. A meeting point keeps only its best word, and each word
    then looks at those that its close spellings have. So work grows with the letters, also where
    very many words are alike.
    """
    w, size = F.col(word), F.char_length(word)
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    cut = lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, size))
    swap = lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.lit(1)), F.substring(w, i, F.lit(1)), F.substring(w, i + 2, size))
    # Digests keep the points of a very long word small.
    whole, shorter, opened = [lambda c, k=k: F.md5(F.concat(F.lit(k), c)) for k in "=-?"]
    shortened = F.transform(places, lambda i: shorter(cut(i)))
    with_gap = F.transform(places, lambda i: opened(F.concat(i.cast("string"), F.lit(" "), cut(i))))
    left = F.concat(F.array(whole(w)), shortened, with_gap)
    seen = F.concat(F.array(whole(w), shorter(w)), with_gap, F.transform(places, lambda i: whole(cut(i))),
                    F.transform(F.slice(places, F.lit(1), F.greatest(size - 1, F.lit(0))), lambda i: whole(swap(i))))
    rank = F.struct((-F.col(n)).alias("uses"), w.alias("word"))
    best = counts.select(F.explode(left).alias("point"), rank.alias("rank")).groupBy("point").agg(F.min("rank").alias("rank"))
    chosen = counts.select(word, F.explode(F.array_distinct(seen)).alias("point")).join(best, "point").groupBy(word).agg(F.min("rank").alias("rank"))
    return counts.join(chosen, word).select(*counts.columns, F.col("rank.word").alias(into))


def brand_spellings(offers: DataFrame) -> DataFrame:
    """Every brand (first word of a title, in lower case) with its offers and its most common close spelling."""
    counts = offers.groupBy(brand_from_title(F.lower("titulo")).alias("marca")).agg(F.count(F.lit(1)).alias("ofertas"))
    return close_spellings(counts, "marca", "ofertas", "marca_corregida")


def run_correct_brand_spellings(spark, base_dir):
    return brand_spellings(offers_from(spark, base_dir))
