"""Stored pages: block detection, titles, next links, card extraction and typed listing records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import prices as P
from vitrina.functions import text as X
from vitrina.functions.html import contains_any_lower, page_title
from vitrina.functions.links import canonical_link
from vitrina.operators.clean import By, fill_missing, keep_values, pick_one, price_band, require_fields, stamp_provenance
from vitrina.operators.combine import enrich_with_details
from vitrina.operators.extract import CardProfile, Field, attr_of, extract_blocks, extract_cards, extract_link, first_available, text_of
from vitrina.plans.cards import SPEC_FIELDS, details_by_marker, pivot_spec_rows, says_inactive, with_encoded_links
from vitrina.session import run_id, work_dir
from vitrina.sources.tables import read_table

# Terms that mark a block or bot-check page (lower-cased HTML), and the wider second rule set.
BLOCK_TERMS = ("captcha", "robot")
BLOCK_TERMS_WIDE = ("captcha", "unusual activity")

AVISO = CardProfile(".aviso", {
    "titulo": text_of(".aviso__titulo"),
    "precio_crudo": text_of(".aviso__precio"),
    "ubicacion": text_of(".aviso__ubicacion"),
    "enlace": attr_of("a.aviso__enlace", "href"),
    "detalles": Field(((".aviso__detalle", "inner"),), many=True),
    "descripcion": text_of(".aviso__descripcion"),
})

FICHA = CardProfile("article.ficha", {
    "data_listingid": attr_of("", "data-listingid"),
    "data_clickdestination": attr_of("", "data-clickdestination"),
    "precio_crudo": text_of(".ficha__precio"),
    "texto": text_of(""),
})

PRODUCTO = CardProfile("div.producto", {
    "card_json": attr_of("", "data-product-card-data"),
    "item_id": attr_of("", "data-itemid"),
    "href": attr_of("a", "href"),
    "marca": text_of(".producto__marca", skip_empty=True),
    "nombre": Field(((".producto__titulo", "last_text"),), skip_empty=True),
    "precio": Field(((".producto__precio", "@data-min-price"), (".precio-valor", "text")), skip_empty=True),
    "pum": text_of(".producto__pum"),
    "rating": Field((("[data-rating]", "@data-rating"),), skip_empty=True),
    "resenas": text_of(".producto__resenas"),
})

# Next-page link by portal layout, and the class that marks it disabled.
NEXT_LINK = [((1,), "a.paginacion__siguiente"), ((2,), "a[rel=next]"), (tuple(range(6, 13)), "li.siguiente a")]
NEXT_DISABLED = "paginacion--deshabilitado"
# Description blocks of detail pages by portal.
DETAIL_TEXT = [((1,), "div.acerca__texto"), ((2,), "main p"), ((3,), "section.descripcion p")]
PET_PORTALS = tuple(range(6, 13))
PORTAL_TEAMS = {3: "equipo_portal_1", 4: "equipo_portal_2", 5: "equipo_portal_3"}


def listing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_pages")


def blocked(html: str | Column = "html") -> Column:
    return contains_any_lower(html, BLOCK_TERMS)


def by_portal(rules) -> Column:
    out = F.lit(None).cast("string")
    for portals, sel in reversed(rules):
        out = F.when(F.col("portal_id").isin(*portals), F.lit(sel)).otherwise(out)
    return out


def flag_blocked_pages(pages: DataFrame) -> DataFrame:
    """Both block-page rules on the raw HTML, scripts and tags included."""
    return pages.select("page_id", "portal_id", blocked().alias("bloqueada"),
                        contains_any_lower("html", BLOCK_TERMS_WIDE).alias("bloqueada_amplia"))


def run_flag_blocked_pages(spark, base_dir):
    return flag_blocked_pages(listing_pages(spark, base_dir))


def run_page_titles(spark, base_dir):
    return listing_pages(spark, base_dir).select("page_id", page_title("html").alias("titulo"))


def next_page_links(pages: DataFrame, extra=()) -> DataFrame:
    """Each page's next-result link by its portal's layout; NULL when absent, disabled or blocked."""
    sel = F.when(~blocked(), by_portal(NEXT_LINK))
    prepared = pages.select("page_id", *extra, "url", "html", sel.alias("_sel"))
    return extract_link(prepared, "_sel", ["page_id", *extra], disabled_class=NEXT_DISABLED)


def run_next_page_links(spark, base_dir):
    return next_page_links(listing_pages(spark, base_dir))


def capture_health(pages: DataFrame) -> DataFrame:
    """Per portal and capture day: pages stored, block pages, pages without a next link, distinct URLs."""
    flagged = pages.withColumn("bloqueada", blocked()).withColumn("url_key", F.col("url"))
    links = next_page_links(flagged, extra=("portal_id", "capturado_en", "bloqueada", "url_key"))
    return links.groupBy("portal_id", F.to_date("capturado_en").alias("dia")).agg(
        F.count(F.lit(1)).alias("paginas"), F.count_if("bloqueada").cast("bigint").alias("bloqueadas"),
        F.count_if(F.col("next_url").isNull()).cast("bigint").alias("sin_siguiente"),
        F.count_distinct("url_key").alias("urls"))


def run_capture_health_by_portal(spark, base_dir):
    return capture_health(listing_pages(spark, base_dir))


# ---------------------------------------------------------------- cards off result pages

def rental_tiles(pages: DataFrame) -> DataFrame:
    """Rental tiles of the first portal: position, title, price, location, link, detail items, description.

    Block pages are skipped before parsing; adverts keep their position but
    are dropped for lacking a title or price.
    """
    src = pages.filter((F.col("portal_id") == 1) & ~blocked())
    cards = extract_cards(src, AVISO)
    cards = fill_missing(require_fields(cards, ["titulo", "precio_crudo"]), {"ubicacion": "Sin ubicación"})
    return cards.select("page_id", "card_pos", "titulo", "precio_crudo", "ubicacion", "enlace", "detalles", "descripcion")


def run_extract_rental_cards(spark, base_dir):
    return rental_tiles(listing_pages(spark, base_dir))


def ficha_cards(pages: DataFrame) -> DataFrame:
    """Listing cards of the second portal, unvalidated: id, click token, price text, whole card text."""
    src = pages.filter((F.col("portal_id") == 2) & ~blocked())
    return extract_cards(src, FICHA).select("page_id", "card_pos", "data_listingid", "data_clickdestination",
                                            "precio_crudo", "texto")


def run_extract_ficha_cards(spark, base_dir):
    return ficha_cards(listing_pages(spark, base_dir))


def product_cards(pages: DataFrame) -> DataFrame:
    """Raw fields of every pet-shop product card on unblocked pages."""
    src = pages.filter(F.col("portal_id").isin(*PET_PORTALS) & ~blocked())
    return extract_cards(src, PRODUCTO, keys=("page_id", "portal_id", "capturado_en"))


def resolve_sku() -> Column:
    """JSON ``id``, else item id, else the link's last '-' piece without '.html', else ``Sin ID``."""
    from_link = F.nullif(F.replace(F.substring_index("href", "-", -1), F.lit(".html"), F.lit("")), F.lit(""))
    return first_available(F.get_json_object("card_json", "$.id"), "item_id", from_link, default="Sin ID")


def run_resolve_product_skus(spark, base_dir):
    return product_cards(listing_pages(spark, base_dir)).select("page_id", "card_pos", resolve_sku().alias("sku_id"))


def pet_products(pages: DataFrame, portals: DataFrame) -> DataFrame:
    """The shops' capture job: raw product capture rows off stored catalogue pages."""
    cards = product_cards(pages)
    nombre = F.coalesce("nombre", F.lit("Sin nombre"))
    rows = cards.select(
        "page_id", "card_pos", "portal_id", resolve_sku().alias("sku_id"),
        F.coalesce("marca", F.lit("S/M")).alias("marca"),
        F.coalesce("precio", F.lit("0.0")).alias("precio_raw"),
        F.concat(nombre, F.lit(" "), F.coalesce("pum", F.lit(""))).alias("formato_raw"),
        F.coalesce("rating", F.lit("0")).alias("rating"),
        F.coalesce(F.trim(X.remove_all(F.col("resenas"), ["(", ")"])), F.lit("0")).alias("opiniones"),
        F.date_format("capturado_en", "yyyy-MM-dd HH:mm:ss").alias("fecha_captura"))
    rows = rows.filter((F.col("precio_raw") != "0.0") & (F.col("sku_id") != "Sin ID"))
    # The source list is a fixed handful of rows.
    shops = F.broadcast(portals.select("portal_id", F.col("nombre").alias("tienda"), "moneda"))
    out = rows.join(shops, "portal_id", "left")
    return out.select("page_id", "card_pos", "sku_id", "marca", "precio_raw", "formato_raw", "rating",
                      "opiniones", "tienda", "moneda", "fecha_captura")


def append_run(df: DataFrame, collection: str) -> DataFrame:
    """Append this run's rows to a collection as its own ``run=`` folder and return them.

    The rows are computed once, by the write; the result is read back from
    the written folder. When the run produced no rows, the folder this run
    just created is removed again, so nothing is left for empty input.
    """
    spark = df.sparkSession
    path = f"{collection.rstrip('/')}/run={run_id()}"
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    if out.isEmpty():
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
        return spark.createDataFrame([], df.schema)
    return out


def run_extract_pet_products(spark, base_dir):
    rows = pet_products(listing_pages(spark, base_dir), read_table(spark, base_dir, "portals"))
    return append_run(rows, work_dir(spark, "raw_products"))


# ---------------------------------------------------------------- detail pages

def detail_pages(spark, base_dir):
    return read_table(spark, base_dir, "detail_pages")


def detail_texts(details: DataFrame) -> DataFrame:
    """Description blocks of successfully fetched detail pages, one row per element, every fetch."""
    ok = details.filter(F.col("estado_http") == 200).withColumn("_sel", by_portal(DETAIL_TEXT))
    return extract_blocks(ok, "_sel", ["enlace", "capturado_en"])


def run_detail_description_text(spark, base_dir):
    return detail_texts(detail_pages(spark, base_dir))


def latest_fetch(details: DataFrame, only_ok: bool = False, extra=()) -> DataFrame:
    """Latest fetch per link (optionally among successful fetches only), without the page body.

    Only the link, fetch time, status and any ``extra`` per-fetch columns take
    part, so the shuffle moves a few small columns instead of whole pages.
    """
    d = details.filter(F.col("estado_http") == 200) if only_ok else details
    meta = d.select("enlace", "capturado_en", "estado_http", *extra)
    return pick_one(meta, ["enlace"], [By("capturado_en", descending=True)])


def first_block_text(pages: DataFrame, selector: str, keys=("enlace",)) -> DataFrame:
    """``(keys..., texto)``: text of the first element matching ``selector``; pages without one are absent."""
    keys = list(keys)
    blocks = extract_blocks(pages.withColumn("_sel", F.lit(selector)), "_sel", keys)
    return blocks.filter(F.col("pos") == 0).select(*keys, "texto")


def latest_detail_text(details: DataFrame, selector: str, only_ok: bool = False, parse_failed: bool = False,
                       marker: str = "", derived: dict[str, Column] | None = None) -> DataFrame:
    """``(enlace, estado_http, texto)`` of each link's latest fetch.

    Fetches are parsed where they sit (a narrow stage); the latest fetch is
    chosen over small columns; the two meet in an equi-join. ``texto`` is NULL
    when the latest fetch has no matching element, or failed and
    ``parse_failed`` is off. Pages whose markup lacks ``marker`` cannot match and
    are not parsed. Columns ``derived`` from ``texto`` replace it before any
    shuffle, so that long texts stay where they were parsed.
    """
    latest = latest_fetch(details, only_ok)
    ok = details if parse_failed else details.filter(F.col("estado_http") == 200)
    ok = ok.filter(F.col("html").contains(marker)).select("enlace", "capturado_en", "html")
    # Copies of one fetch are identical, so any one of them will do.
    found = derived or {"texto": F.col("texto")}
    texts = first_block_text(ok, selector, ("enlace", "capturado_en")).select("enlace", "capturado_en", *[c.alias(n) for n, c in found.items()])
    texts = texts.dropDuplicates(["enlace", "capturado_en"])
    return latest.join(texts, ["enlace", "capturado_en"], "left").select("enlace", "estado_http", *found)


def aviso_records(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Typed 15-column records of the first portal's tiles joined to their latest detail page.

    Cards whose latest detail fetch is missing, failed, or lacks the
    description block yield no record.
    """
    valid = require_fields(cards.filter(F.col("portal_id") == 1), ["titulo", "precio_crudo"])
    desc = latest_detail_text(details, "div.acerca__texto", marker="acerca__texto")
    desc = desc.filter((F.col("estado_http") == 200) & F.col("texto").isNotNull()).select("enlace", F.col("texto").alias("_d"))
    joined = details_by_marker(enrich_with_details(valid, desc, latest_by=None))
    s = X.search_text("titulo", "_d")
    flags = {k: X.keyword_flag(s, words).cast("bigint").alias(k) for k, words in X.AVISO_AMENITIES.items()}
    return joined.select(
        "card_id", F.lit("equipo_avisos").alias("responsable"), F.col("fecha_captura").alias("fecha_extraccion"),
        "titulo", "ubicacion", P.price_digits("precio_crudo").alias("precio"),
        P.first_int(s, r"(\d+)\s*(?:m2|mts|metros)").alias("m2"),
        P.digits_count("dormitorios").alias("dormitorios"), P.digits_count("banos").alias("banos"),
        P.presence_flag(P.digits_count("estacionamiento")).alias("estacionamiento"),
        *flags.values(), "enlace")


def run_build_rental_records(spark, base_dir):
    recs = aviso_records(read_table(spark, base_dir, "rental_cards"), detail_pages(spark, base_dir))
    return append_run(recs, work_dir(spark, "records_equipo_avisos"))


# Attribute patterns of the second portal's lower-cased card text.
FICHA_PATTERNS = {"m2": r"(\d+)\s*(m2|m²|mts)", "dormitorios": r"(\d+)\s*dormitorio", "banos": r"(\d+)\s*baño"}
FICHA_HOST = "https://buscacasa.example"


def ficha_records(cards: DataFrame, details: DataFrame, host: str = FICHA_HOST) -> DataFrame:
    """Typed records of the second portal: decoded links, city, price, card attributes, body amenity flags."""
    c = with_encoded_links(cards.filter(F.col("portal_id") == 2), host)
    t = F.lower(F.col("descripcion"))
    c = c.withColumn("ubicacion", X.classify_contains(t, X.CAPTURE_CITY_RULES)).filter(F.col("ubicacion").isNotNull())
    c = c.withColumn("precio", P.price_strict("precio_crudo", ["$", "/mes", ".", ","])).filter(F.col("precio") != 0.0)
    named = {k: X.keyword_flag(F.lower("texto"), words).cast("bigint") for k, words in X.FICHA_AMENITIES.items()}
    # Every link of this portal starts with its host, so pages of other sites need no parsing.
    own = details.filter(F.col("enlace").startswith(host))
    body = latest_detail_text(own, "body", parse_failed=True, derived=named).drop("estado_http")
    j = enrich_with_details(c, body, on_missing="keep", latest_by=None, flags=list(named))
    j = stamp_provenance(j, responsable="equipo_fichas", titulo="Propiedad en arriendo")
    out = j.select("card_id", "responsable", F.col("fecha_captura").alias("fecha_extraccion"), "titulo", "ubicacion", "precio",
                   *[P.first_int(t, p).alias(n) for n, p in FICHA_PATTERNS.items()], *named, "enlace")
    return out.select("card_id", "responsable", "fecha_extraccion", "titulo", "ubicacion", "precio", "m2",
                      "dormitorios", "banos", "estacionamiento", "piscina", "quincho", "terraza", "gimnasio",
                      "lavanderia", "enlace")


def run_build_ficha_records(spark, base_dir):
    recs = ficha_records(read_table(spark, base_dir, "rental_cards"), detail_pages(spark, base_dir))
    return append_run(recs, work_dir(spark, "records_equipo_fichas"))


def portal_records(cards: DataFrame, details: DataFrame, spec: DataFrame) -> DataFrame:
    """Typed records of portals 3-5; a missing, failed, paused or finished detail page voids price and attributes."""
    c = cards.filter(F.col("portal_id").isin(*PORTAL_TEAMS) & F.col("titulo").isNotNull() & F.col("ubicacion").isNotNull()
                     & F.col("enlace").isNotNull() & F.col("precio_crudo").isNotNull())
    c = c.withColumn("enlace", canonical_link("enlace"))
    c = c.withColumn("ubicacion", X.classify_contains(F.lower(F.trim("ubicacion")), X.CAPTURE_CITY_RULES))
    c = c.filter(F.col("ubicacion").isNotNull())
    c = c.withColumn("precio", P.price_strict("precio_crudo", ["$", ".", ",", "\n"])).filter(F.col("precio") != 0.0)
    latest = latest_fetch(details, extra=(says_inactive().alias("_inactiva"),))
    state = latest.select("enlace", ((F.col("estado_http") == 200) & ~F.col("_inactiva")).alias("_activa"))
    specs = pivot_spec_rows(spec)
    j = c.join(state, "enlace", "left").join(specs, "enlace", "left")
    live = F.coalesce(F.col("_activa"), F.lit(False))
    team = F.lit(None).cast("string")
    for pid, name in PORTAL_TEAMS.items():
        team = F.when(F.col("portal_id") == pid, F.lit(name)).otherwise(team)
    attrs = [F.when(live, F.coalesce(F.col(f), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(f) for f in SPEC_FIELDS]
    return j.select("card_id", team.alias("responsable"), F.col("fecha_captura").alias("fecha_extraccion"),
                    F.trim("titulo").alias("titulo"), "ubicacion",
                    F.when(live, F.col("precio")).otherwise(F.lit(0.0)).alias("precio"), *attrs, "enlace")


def run_build_portal_records(spark, base_dir):
    recs = portal_records(read_table(spark, base_dir, "rental_cards"), detail_pages(spark, base_dir),
                          read_table(spark, base_dir, "spec_rows"))
    return append_run(recs, work_dir(spark, "records_equipos_portal"))


def rental_amenity_report(cards: DataFrame, details: DataFrame, lo: float = 150000, hi: float = 1500000) -> DataFrame:
    """Per amenity and main city: listings with and without it and their average rent.

    Every valid card of the first portal counts, repeats included; the
    description comes from the latest successful detail fetch.
    """
    valid = require_fields(cards.filter(F.col("portal_id") == 1), ["titulo", "precio_crudo"])
    desc = latest_detail_text(details, "div.acerca__texto", only_ok=True, marker="acerca__texto").select("enlace", F.col("texto").alias("_d"))
    j = enrich_with_details(valid, desc, on_missing="default_text", latest_by=None, text="_d")
    direccion = F.coalesce(F.trim("ubicacion"), F.lit("Dirección no especificada"))
    rows = j.select(P.price_digits("precio_crudo").alias("valor"),
                    X.classify_contains(direccion, X.REPORT_CITY_RULES, X.OTHER_ZONES).alias("ciudad"),
                    X.search_text("titulo", "_d").alias("_s"))
    rows = keep_values(price_band(rows, "valor", lo, hi), "ciudad", ["La Serena", "Coquimbo"])
    flags = rows.select("valor", "ciudad", *[X.keyword_flag("_s", w).alias(k) for k, w in X.REPORT_AMENITIES.items()])
    long = flags.unpivot(["valor", "ciudad"], list(X.REPORT_AMENITIES), "amenidad", "tiene")
    agg = long.groupBy("amenidad", "ciudad", "tiene").agg(F.count(F.lit(1)).alias("cantidad_propiedades"),
                                                         F.avg("valor").alias("precio_prom"))
    return agg.select("amenidad", "ciudad", F.col("tiene").cast("int"), "cantidad_propiedades", "precio_prom",
                      P.format_money("precio_prom").alias("precio_promedio"))


def run_rental_amenity_report(spark, base_dir):
    return rental_amenity_report(read_table(spark, base_dir, "rental_cards"), detail_pages(spark, base_dir))
