"""Rental listings from capture to publication, and how their rents compare and change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions import prices as P
from vitrina.functions import text as X
from vitrina.operators.clean import price_band, price_floor, require_fields
from vitrina.operators.profile import exact_quantiles
from vitrina.plans.cards import ATTRIBUTE_LINE_PATTERNS
from vitrina.plans.pages import (PORTAL_TEAMS, detail_pages, detail_texts, latest_fetch, run_build_ficha_records,
                                 run_build_portal_records, run_build_rental_records)
from vitrina.plans.rentals import PRICE_FLOOR, consolidate_listings, consolidated_from, records
from vitrina.schemas import RENTAL_RECORD
from vitrina.session import materialize, work_dir
from vitrina.sources.tables import from_records, read_table


def run_capture_and_consolidate(spark, base_dir):
    """The main job: build and save every team's records from stored cards and pages, then publish one table."""
    teams = (run_build_rental_records, run_build_ficha_records, run_build_portal_records)
    captured = from_records(spark, [build(spark, base_dir) for build in teams], RENTAL_RECORD)
    out, _ = consolidate_listings([captured], work_dir(spark, "consolidated_captures"))
    return out


def attribute_rent_report(cards: DataFrame, floor: float = 10000) -> DataFrame:
    """Cards and mean rent by bedrooms and by bathrooms of the attribute line; rooms not stated count as 0."""
    valid = require_fields(cards.filter(F.col("portal_id").isin(*PORTAL_TEAMS)), ["titulo", "precio_crudo"])
    price = X.strip_unicode(X.remove_all(F.col("precio_crudo"), ["$", ".", ",", "\n"]))
    rooms = ["dormitorios", "banos"]
    rows = valid.select(P.price_strict(price, []).alias("valor"),
                        *[P.first_int("atributos", ATTRIBUTE_LINE_PATTERNS[r]).alias(r) for r in rooms])
    long = price_floor(rows, "valor", floor).unpivot(["valor"], rooms, "reporte", "numero")
    agg = long.groupBy("reporte", "numero").agg(F.count(F.lit(1)).alias("cantidad_propiedades"), F.avg("valor").alias("precio_prom"))
    return agg.withColumn("precio_promedio", P.format_money("precio_prom"))


def run_attribute_rent_report(spark, base_dir):
    return attribute_rent_report(read_table(spark, base_dir, "rental_cards"))


DESCRIBED_AMENITIES = {
    "piscina": ["piscina"],
    "quincho": ["quincho", "asador"],
    "terraza": ["terraza", "balcon", "balcón"],
    "gimnasio": ["gimnasio", "gym"],
    "lavanderia": ["lavanderia", "lavandería", "logia"],
    "mascotas": ["mascota", "pet friendly"],
    "areas_verdes": ["areas verdes", "áreas verdes", "jardin"],
}


def described_amenity_rents(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Listings with and without each amenity that their title or full description names, and their mean rents.

    The description is that of the latest successful fetch. Always one row per amenity.
    """
    blocks = detail_texts(details).join(latest_fetch(details, only_ok=True), ["enlace", "capturado_en"])
    # Copies of one fetch repeat its blocks; the set holds the blocks of a single page.
    texts = blocks.groupBy("enlace").agg(F.array_sort(F.collect_set(F.struct("pos", "texto"))).alias("_b"))
    texts = texts.select("enlace", F.concat_ws(" ", F.col("_b.texto")).alias("_d"))
    s = F.lower(F.concat_ws(" ", "titulo", "_d"))
    rows = listings.select("enlace", "titulo", "precio").join(texts, "enlace", "left").select("precio", s.alias("_s"))
    rows = rows.select("precio", *[(X.keyword_flag("_s", words, whole_word=True) == 1).alias(a) for a, words in DESCRIBED_AMENITIES.items()])
    stats = [F.struct(F.lit(a).alias("amenidad"), F.count_if(F.col(a)).alias("con"), F.count_if(~F.col(a)).alias("sin"),
                      F.avg(F.when(F.col(a), F.col("precio"))).alias("precio_con"),
                      F.avg(F.when(~F.col(a), F.col("precio"))).alias("precio_sin")) for a in DESCRIBED_AMENITIES]
    return rows.agg(F.array(*stats).alias("_a")).select(F.inline("_a"))


def run_described_amenity_rents(spark, base_dir):
    return described_amenity_rents(consolidated_from(spark, base_dir), detail_pages(spark, base_dir))


def listing_price_changes(recs: DataFrame) -> DataFrame:
    """Every capture whose rent differs from the listing's previous priced capture.

    Records of one moment are one capture with the highest rent, combined
    before the shuffle, so repeats of a popular link do not reach the window.
    """
    captures = price_floor(recs, "precio", PRICE_FLOOR).groupBy("enlace", "fecha_extraccion").agg(F.max("precio").alias("precio"))
    before = F.lag("precio").over(Window.partitionBy("enlace").orderBy("fecha_extraccion"))
    changed = captures.withColumn("precio_anterior", before).filter(F.col("precio") != F.col("precio_anterior"))
    return changed.select("enlace", "fecha_extraccion", "precio_anterior", "precio",
                          (F.col("precio") / F.col("precio_anterior") - 1).alias("cambio"))


def run_listing_price_changes(spark, base_dir):
    return listing_price_changes(records(spark, base_dir))


def listing_value_check(listings: DataFrame) -> DataFrame:
    """Each listing's rent against the exact median of those in the same city with as many bedrooms."""
    group = ["ciudad", "dormitorios"]
    city = X.classify_contains("ubicacion", X.LOWER_CITY_RULES, X.OTHER_ZONES)
    rows = price_band(listings, "precio").filter("dormitorios > 0").select("enlace", city.alias("ciudad"), "dormitorios", "precio")
    rows = materialize(rows)
    medians = exact_quantiles(rows, "precio", [0.5], ["mediana"], by=group).withColumnRenamed("n", "comparables")
    return rows.join(medians, group).select("enlace", *group, "precio", "comparables", "mediana",
                                            (F.col("precio") / F.col("mediana") - 1).alias("desvio"))


def run_listing_value_check(spark, base_dir):
    return listing_value_check(consolidated_from(spark, base_dir))
