"""Declared schemas of the capture tables and of the records the jobs publish.

Captures land as loosely typed documents; every job reads them through these
schemas instead of inferring one, so a drifting source fails loudly or casts
to NULL rather than silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PORTALS = _schema(
    ("portal_id", L), ("nombre", S), ("tipo", S), ("base_url", S), ("estilo_pagina", S),
    ("pagina_desde", I), ("pagina_hasta", I), ("moneda", S), ("perfil", S), ("esperado", B),
)

LISTING_PAGES = _schema(
    ("page_id", L), ("portal_id", L), ("url", S), ("pagina", I), ("capturado_en", TS), ("html", S),
)

SEARCH_PAGES = LISTING_PAGES

MARKET_PAGES = _schema(
    ("page_id", L), ("portal_id", L), ("busqueda", S), ("url", S), ("pagina", I), ("capturado_en", TS), ("html", S),
)

RENTAL_CARDS = _schema(
    ("card_id", L), ("portal_id", L), ("pagina", I), ("card_pos", I), ("titulo", S),
    ("precio_crudo", S), ("ubicacion", S), ("atributos", S), ("detalles", T.ArrayType(S)),
    ("descripcion", S), ("vendedor", S), ("enlace", S), ("data_listingid", S),
    ("data_clickdestination", S), ("fecha_captura", S),
)

DETAIL_PAGES = _schema(
    ("enlace", S), ("portal_id", L), ("capturado_en", TS), ("estado_http", I), ("html", S),
)

SPEC_ROWS = _schema(("enlace", S), ("pos", I), ("texto", S))

# The 15-column typed rental listing record every capture team delivers.
RENTAL_RECORD = _schema(
    ("responsable", S), ("fecha_extraccion", S), ("titulo", S), ("ubicacion", S), ("precio", D),
    ("m2", L), ("dormitorios", L), ("banos", L), ("estacionamiento", L), ("piscina", L),
    ("quincho", L), ("terraza", L), ("gimnasio", L), ("lavanderia", L), ("enlace", S),
)
RENTAL_RECORDS = RENTAL_RECORD
AMENITIES = ["piscina", "quincho", "terraza", "gimnasio", "lavanderia"]

PRODUCT_CAPTURES = _schema(
    ("sku_id", S), ("marca", S), ("precio_raw", S), ("formato_raw", S), ("rating", S),
    ("opiniones", S), ("tienda", S), ("fecha_captura", S), ("moneda", S), ("grupo", S),
    ("cargado_en", TS),
)

CLEAN_PRODUCT = _schema(
    ("sku_id", S), ("tienda", S), ("marca", S), ("formato_raw", S), ("precio_raw", D),
    ("rating", D), ("opiniones", I), ("precio_kg", D), ("especialidad", S),
    ("id_registro_unico", S),
)

CATALOG_ITEMS = _schema(
    ("identificador", S), ("precio_texto", S), ("categoria", S), ("fuente", S), ("grupo", S),
    ("fecha_captura", S),
)

TABLES: dict[str, T.StructType] = {
    "portals": PORTALS,
    "listing_pages": LISTING_PAGES,
    "search_pages": SEARCH_PAGES,
    "market_pages": MARKET_PAGES,
    "rental_cards": RENTAL_CARDS,
    "detail_pages": DETAIL_PAGES,
    "spec_rows": SPEC_ROWS,
    "rental_records": RENTAL_RECORDS,
    "product_captures": PRODUCT_CAPTURES,
    "catalog_items": CATALOG_ITEMS,
}
