"""Rental cards as read off result pages: validation, parsing, links, quotas and spec rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import prices as P
from vitrina.functions.html import contains_any_lower, decoded_text, item_texts, strip_tags
from vitrina.functions.links import canonical_link, decode_token, page_url
from vitrina.operators.clean import By, pick_one, require_fields
from vitrina.operators.rank import top_n_per_group
from vitrina.sources.tables import read_table

# Host the second portal's click tokens are relative to.
FICHA_HOST = "https://buscacasa.example"


def cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rental_cards")


def canonical_links(df: DataFrame) -> DataFrame:
    """The listing dedupe key of every card that has a link."""
    out = df.filter(F.col("enlace").isNotNull())
    return out.select("card_id", "enlace", canonical_link("enlace").alias("enlace_canonico"))


def run_canonical_links(spark, base_dir):
    return canonical_links(cards(spark, base_dir))


def run_require_fields(spark, base_dir):
    return require_fields(cards(spark, base_dir), ["titulo", "precio_crudo"])


def rental_price_parsing(df: DataFrame) -> DataFrame:
    """Strict and digits-only readings of the card price, side by side."""
    return df.select("card_id", "precio_crudo",
                     P.price_strict("precio_crudo", ["$", ".", ",", "\n", "/mes"]).alias("precio_estricto"),
                     P.price_digits("precio_crudo").alias("precio_digitos"))


def run_rental_price_parsing(spark, base_dir):
    return rental_price_parsing(cards(spark, base_dir))


def misread_card_prices(df: DataFrame) -> DataFrame:
    """Cards whose rent one of the two capture readings gets wrong, with the rent that the text states.

    A badge after the price makes the strict reading 0 and adds its digits to the
    other one. Texts without a peso amount, such as amounts in UF, state 0.
    """
    strip = ["$", ".", ",", "\n", "/mes"]
    rows = df.select("card_id", "portal_id", "precio_crudo", P.price_strict("precio_crudo", strip).alias("precio_estricto"),
                     P.price_digits("precio_crudo").alias("precio_digitos"),
                     P.price_strict("precio_crudo", strip, first_amount=True).alias("precio"))
    return rows.filter("precio_estricto <> precio OR precio_digitos <> precio")


def run_misread_card_prices(spark, base_dir):
    return misread_card_prices(cards(spark, base_dir))


# First-match attribute patterns of the portal 3-5 attribute line (case-sensitive).
ATTRIBUTE_LINE_PATTERNS = {"dormitorios": r"(\d+)\s*dorm", "banos": r"(\d+)\s*baño", "m2": r"(\d+)\s*m²"}


def card_attributes(df: DataFrame, patterns: dict[str, str] = ATTRIBUTE_LINE_PATTERNS) -> DataFrame:
    """Bedrooms, bathrooms and area from the attribute line; 0 when absent."""
    return df.select("card_id", *[P.first_int("atributos", p).alias(n) for n, p in patterns.items()])


def run_card_attributes(spark, base_dir):
    return card_attributes(cards(spark, base_dir).filter(F.col("portal_id").isin(3, 4, 5)))


def details_by_position(df: DataFrame, names=("dormitorios", "estacionamientos", "banos")) -> DataFrame:
    """Detail items read by position (older rule): item i is field i, '0' when absent.

    Items are not checked for their icon, so an area item in front shifts every
    field; that shift is what the older capture produced.
    """
    texts = item_texts("detalles")
    return df.select("card_id", *[F.coalesce(F.get(texts, i), F.lit("0")).alias(n) for i, n in enumerate(names)])


# Icons that mark a detail item, tested in this order; the last item of a kind wins.
DETAIL_MARKERS = [("dormitorios", "#bed"), ("banos", "#bath"), ("estacionamiento", "#parking")]


def details_by_marker(df: DataFrame, items: str = "detalles", markers=DETAIL_MARKERS) -> DataFrame:
    """Detail items assigned by the icon in their markup (first matching icon claims an item).

    Each field is the tag-stripped text of the last item it claims, '0' when none.
    """
    def claims(marker, earlier):
        def keep(x):
            cond = x.contains(marker)
            for e in earlier:
                cond = cond & ~x.contains(e)
            return cond
        return keep

    out = {}
    for i, (name, marker) in enumerate(markers):
        keep = claims(marker, [m for _, m in markers[:i]])
        last = F.try_element_at(F.filter(F.col(items), keep), F.lit(-1))
        out[name] = F.coalesce(F.regexp_replace(last, "<[^>]*>", ""), F.lit("0"))
    return df.withColumns(out)


def run_details_by_position(spark, base_dir):
    c = cards(spark, base_dir).filter((F.col("portal_id") == 1) & F.col("detalles").isNotNull())
    return details_by_position(c)


def encoded_link(host: str = FICHA_HOST) -> Column:
    """A second-portal card's link: host + decoded click token, or the id path without a token.

    NULL without an id, for a token that is not strict base64, and for script links.
    """
    tok = F.col("data_clickdestination")
    path = F.when(tok.isNotNull() & (tok != ""), decode_token(tok)).otherwise(F.concat(F.lit("/propiedad_id_"), F.col("data_listingid")))
    link = F.concat(F.lit(host), path)
    return F.when(F.col("data_listingid").isNotNull() & (F.col("data_listingid") != "") & ~link.contains("javascript"), link)


def with_encoded_links(df: DataFrame, host: str = FICHA_HOST) -> DataFrame:
    """Cards of the second portal that have a link, as ``enlace``."""
    return df.withColumn("enlace", encoded_link(host)).filter(F.col("enlace").isNotNull())


def resolve_encoded_links(df: DataFrame, host: str = FICHA_HOST) -> DataFrame:
    """The listing link of each card of the second portal that has one."""
    return with_encoded_links(df, host).select("card_id", "data_listingid", "enlace")


def run_resolve_encoded_links(spark, base_dir):
    return resolve_encoded_links(cards(spark, base_dir).filter(F.col("portal_id") == 2))


def take_quota(df: DataFrame, n: int = 500) -> DataFrame:
    """First ``n`` valid cards of each portal in page order (the per-source capture quota)."""
    valid = require_fields(df, ["titulo", "precio_crudo"])
    ranked = top_n_per_group(valid, ["portal_id"], [F.col("pagina"), F.col("card_pos"), F.col("card_id")], n)
    return ranked.select("card_id", "portal_id", "pagina", "card_pos", F.col("rango").cast("int"))


def run_take_quota(spark, base_dir):
    return take_quota(cards(spark, base_dir))


def take_tail(df: DataFrame, n: int = 20) -> DataFrame:
    """Last ``n`` cards of each page, reversed (rank 1 is the page's last card), before validation."""
    ranked = top_n_per_group(df, ["portal_id", "pagina"], [F.col("card_pos").desc(), F.col("card_id").desc()], n)
    return ranked.select("card_id", "pagina", "card_pos", F.col("rango").cast("int"))


def run_take_tail(spark, base_dir):
    return take_tail(cards(spark, base_dir).filter(F.col("portal_id") == 5))


# ---------------------------------------------------------------- attribute rows of detail pages

SPEC_FIELDS = ["m2", "dormitorios", "banos", "estacionamiento", "piscina", "quincho", "terraza", "gimnasio", "lavanderia"]
# Label each rule looks for, in claim order; the flag rules also need a 'sí' in the row.
SPEC_RULES = [("m2", "superficie total"), ("dormitorios", "dormitorios"), ("banos", "baños"),
              ("estacionamiento", "estacionamiento"), ("piscina", "piscina"), ("quincho", "quincho"),
              ("terraza", "terraza"), ("gimnasio", "gimnasio"), ("lavanderia", "lavander")]
FLAG_FIELDS = {"piscina", "quincho", "terraza", "gimnasio", "lavanderia"}


def pivot_spec_rows(spec: DataFrame, yes_tokens=("sí", "si")) -> DataFrame:
    """One row per link: area, rooms, parking and amenity flags from its attribute rows.

    The first rule whose label the lower-cased row contains claims the row; a
    later row that sets a value overwrites an earlier one; unset values are 0.
    The last-setter choice is a ``max_by`` over the row position, which Spark
    aggregates partially before the shuffle.
    """
    t = F.lower(F.col("texto"))
    digits = F.regexp_extract(t, "([0-9]+)", 1)
    num = F.when(digits != "", digits.try_cast("bigint"))
    has_si = t.contains("sí")
    yes = F.lit(False)
    for y in yes_tokens:
        yes = yes | t.contains(y)
    claim = F.lit(None).cast("string")
    for field, label in reversed(SPEC_RULES):
        cond = t.contains(label) & has_si if field in FLAG_FIELDS else t.contains(label)
        claim = F.when(cond, F.lit(field)).otherwise(claim)
    parking = F.when(num > 0, num).when(yes, F.lit(1).cast("bigint"))
    value = {f: (F.lit(1).cast("bigint") if f in FLAG_FIELDS else num) for f in SPEC_FIELDS}
    value["estacionamiento"] = parking
    rows = spec.select("enlace", "pos", *[F.when(claim == f, value[f]).alias(f"v_{f}") for f in SPEC_FIELDS])
    aggs = [F.coalesce(F.max_by(f"v_{f}", F.when(F.col(f"v_{f}").isNotNull(), F.col("pos"))), F.lit(0))
            .cast("bigint").alias(f) for f in SPEC_FIELDS]
    return rows.groupBy("enlace").agg(*aggs)


def run_pivot_spec_rows(spark, base_dir):
    return pivot_spec_rows(read_table(spark, base_dir, "spec_rows"))


# ---------------------------------------------------------------- detail pages and sources

INACTIVE_MARKERS = ("publicación pausada", "publicación finaliz")


def latest_detail(details: DataFrame) -> DataFrame:
    """The latest fetch of each link (ties broken by the whole row)."""
    return pick_one(details, ["enlace"], [By("capturado_en", descending=True)])


def says_inactive(html_col: str = "html", status_col: str = "estado_http") -> Column:
    """Whether a fetched page's text (no tags, entities decoded) says the listing is paused or finished.

    Error pages say nothing about a listing.
    """
    page = F.when(F.col(status_col) == 200, strip_tags(html_col))
    return F.coalesce(contains_any_lower(decoded_text(page), INACTIVE_MARKERS), F.lit(False))


def void_inactive_listings(details: DataFrame, portal_id: int = 3) -> DataFrame:
    """Latest detail fetch per link of one portal, flagged when it says the listing is paused or finished.

    A flagged listing has its price voided (0.0) by the capture job, so it
    drops out at consolidation.
    """
    # The flag is computed per fetch, so the page body never takes part in the shuffle.
    flagged = details.filter(F.col("portal_id") == portal_id).select("enlace", "capturado_en", "estado_http",
                                                                   says_inactive().alias("inactivo"))
    return latest_detail(flagged)


def run_void_inactive_listings(spark, base_dir):
    return void_inactive_listings(read_table(spark, base_dir, "detail_pages"))


def plan_page_urls(portals: DataFrame) -> DataFrame:
    """Every result-page URL to fetch, by each source's paging style."""
    pages = F.when(F.col("pagina_hasta") >= F.col("pagina_desde"),
                   F.sequence(F.col("pagina_desde"), F.col("pagina_hasta"))).otherwise(F.array().cast("array<int>"))
    out = portals.select("portal_id", "base_url", "estilo_pagina", F.explode(pages).alias("pagina"))
    return out.select("portal_id", F.col("pagina").cast("int"),
                      page_url("base_url", "pagina", "estilo_pagina").alias("url"))


def run_plan_page_urls(spark, base_dir):
    return plan_page_urls(read_table(spark, base_dir, "portals"))


def run_details_by_marker(spark, base_dir):
    """Bedrooms, bathrooms and parking text of each first-portal card, read by item icon."""
    c = cards(spark, base_dir).filter((F.col("portal_id") == 1) & F.col("detalles").isNotNull())
    return details_by_marker(c).select("card_id", "dormitorios", "banos", "estacionamiento")
