"""Stored search pages: raw rental cards of the three search profiles and the book shop's items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.links import canonical_link
from vitrina.operators.clean import require_fields
from vitrina.operators.extract import CardProfile, Field, attr_of, extract_cards, text_of
from vitrina.plans.catalog import publish_items
from vitrina.plans.pages import PORTAL_TEAMS, blocked
from vitrina.session import materialize, work_dir
from vitrina.sources.tables import read_table

RESULTADO = CardProfile("li.resultado", {
    "titulo": text_of(".resultado__titulo"),
    "precio_crudo": Field(((".resultado__precio-actual", "text"), (".resultado__precio", "text"))),
    "ubicacion": text_of(".resultado__lugar"),
    "atributos": text_of(".resultado__atributos"),
    "enlace": attr_of("a[href]", "href"),
})

# The link's text is cut short; its title attribute holds the whole book title.
LIBRO = CardProfile("article.libro", {
    "identificador": attr_of("h3 a", "title"),
    "precio_texto": text_of(".libro__precio"),
})
BOOK_PORTAL = 13
BOOK_COLUMNS = ["page_id", "card_pos", "identificador", "valor", "fecha_captura"]


def search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_pages")


def _captured() -> F.Column:
    return F.date_format("capturado_en", "yyyy-MM-dd HH:mm:ss").alias("fecha_captura")


def portal_cards(pages: DataFrame) -> DataFrame:
    """Raw rental cards of portals 3 to 5. Adverts keep their position but are dropped for lacking a title or price."""
    src = pages.filter(F.col("portal_id").isin(*PORTAL_TEAMS) & ~blocked())
    cards = require_fields(extract_cards(src, RESULTADO, keys=("page_id", "portal_id", "capturado_en")), ["titulo", "precio_crudo"])
    return cards.select("page_id", "card_pos", "portal_id", "titulo", "precio_crudo",
                        F.coalesce("ubicacion", F.lit("Dirección no especificada")).alias("ubicacion"),
                        F.coalesce("atributos", F.lit("Sin datos")).alias("atributos"),
                        canonical_link("enlace").alias("enlace"), _captured())


def run_extract_portal_cards(spark, base_dir):
    return portal_cards(search_pages(spark, base_dir))


def book_items(pages: DataFrame) -> DataFrame:
    """Every book on the shop's unblocked pages with its raw price text."""
    src = pages.filter((F.col("portal_id") == BOOK_PORTAL) & ~blocked())
    items = extract_cards(src, LIBRO, keys=("page_id", "capturado_en"))
    return items.select("page_id", "card_pos", "identificador", "precio_texto", _captured())


def run_load_book_pages(spark, base_dir):
    """Priced books; those with an unreadable price are set aside in their own table."""
    items = materialize(book_items(search_pages(spark, base_dir)))
    out, _ = publish_items(items, work_dir(spark, "book_items"), work_dir(spark, "book_items_rejected"), BOOK_COLUMNS)
    return out
