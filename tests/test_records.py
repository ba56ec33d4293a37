"""Typed listing records from cards and detail pages, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import types as T

from vitrina.operators.clean import conform, stamp_provenance
from vitrina.operators.combine import enrich_with_details
from vitrina.plans.pages import aviso_records, ficha_records, portal_records, rental_amenity_report
from vitrina.schemas import DETAIL_PAGES, RENTAL_CARDS, SPEC_ROWS


def _cards(spark, rows):
    full = []
    for r in rows:
        d = dict(card_id=None, portal_id=None, pagina=1, card_pos=0, titulo=None, precio_crudo=None, ubicacion=None,
                 atributos=None, detalles=None, descripcion=None, vendedor=None, enlace=None, data_listingid=None,
                 data_clickdestination=None, fecha_captura="2024-05-01 10:00:00")
        d.update(r)
        full.append(tuple(d[f.name] for f in RENTAL_CARDS.fields))
    return spark.createDataFrame(full, RENTAL_CARDS)


def _details(spark, rows):
    return spark.createDataFrame(rows, DETAIL_PAGES)


T1, T2 = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
BED, BATH, PARK = ('<svg><use href="#bed"></use></svg>', '<svg><use href="#bath"></use></svg>',
                   '<svg><use href="#parking"></use></svg>')


def test_aviso_records(spark):
    cards = _cards(spark, [
        dict(card_id=1, portal_id=1, titulo="Depto con quincho", precio_crudo="$410.000\n-6%", enlace="u1",
             detalles=[BED + "2 dorm.", BATH + "1 baño", BED + "3 dorm.", PARK + "0"], ubicacion="La Serena"),
        dict(card_id=2, portal_id=1, titulo="Casa", precio_crudo="$500.000", enlace="u2", detalles=[]),
        dict(card_id=3, portal_id=1, titulo="Casa", precio_crudo="$500.000", enlace="u3", detalles=None),
        dict(card_id=4, portal_id=1, titulo=" ", precio_crudo="$1", enlace="u1"),
        dict(card_id=5, portal_id=1, titulo="Casa", precio_crudo="$500.000", enlace="nada"),
    ])
    details = _details(spark, [
        ("u1", 1, T1, 200, "<div class='acerca__texto'> Con gimnasio y logia. 120 m2 </div>"),
        ("u2", 1, T1, 200, "<div class='acerca__texto'>ok</div>"),
        ("u2", 1, T2, 404, "<p>No encontrado</p>"),
        ("u3", 1, T2, 200, "<p>sin bloque</p>"),
    ])
    out = {r.card_id: r for r in aviso_records(cards, details).collect()}
    assert set(out) == {1}
    r = out[1]
    assert (r.precio, r.dormitorios, r.banos, r.estacionamiento, r.m2) == (4100006.0, 3, 1, 0, 120)
    assert (r.quincho, r.gimnasio, r.lavanderia, r.piscina, r.terraza) == (1, 1, 1, 0, 0)
    assert (r.responsable, r.fecha_extraccion, r.ubicacion) == ("equipo_avisos", "2024-05-01 10:00:00", "La Serena")


def test_ficha_records(spark):
    cards = _cards(spark, [
        # Tokens made up for the test: base64 of '/propiedad_id_8', of a script link, and a bad token.
        dict(card_id=1, portal_id=2, data_listingid="8", data_clickdestination="L3Byb3BpZWRhZF9pZF84", precio_crudo="$700.000",
             descripcion="Depto La Serena, Coquimbo · 2 dormitorios 1 baño 50 m2"),
        dict(card_id=2, portal_id=2, data_listingid="9", precio_crudo="$ 800.000 /mes", descripcion="La Serena · 3 dormitorios"),
        dict(card_id=3, portal_id=2, data_listingid="10", data_clickdestination="amF2YXNjcmlwdDp2b2lkKDAp", precio_crudo="$1",
             descripcion="coquimbo"),
        dict(card_id=4, portal_id=2, data_listingid="11", data_clickdestination="%%%", precio_crudo="$1", descripcion="coquimbo"),
        dict(card_id=5, portal_id=2, data_listingid="12", precio_crudo="$600.000\n-5%", descripcion="coquimbo"),
        dict(card_id=6, portal_id=2, data_listingid="13", precio_crudo="$600.000", descripcion="Ovalle"),
    ])
    details = _details(spark, [
        ("https://buscacasa.example/propiedad_id_8", 2, T1, 200, "<body><main><p>Piscina y estacionamiento</p></main></body>"),
        ("https://buscacasa.example/propiedad_id_8", 2, T2, 200, "<body><main><p>Solo terraza</p></main></body>"),
    ])
    out = {r.card_id: r for r in ficha_records(cards, details).collect()}
    assert set(out) == {1, 2}
    a, b = out[1], out[2]
    assert (a.ubicacion, a.precio, a.dormitorios, a.banos, a.m2) == ("Coquimbo", 700000.0, 2, 1, 50)
    assert (a.terraza, a.piscina, a.estacionamiento) == (1, 0, 0)
    assert a.enlace == "https://buscacasa.example/propiedad_id_8"
    assert (b.ubicacion, b.precio, b.enlace, b.terraza) == ("La Serena", 800000.0, "https://buscacasa.example/propiedad_id_9", 0)


def test_portal_records(spark):
    cards = _cards(spark, [
        dict(card_id=1, portal_id=3, titulo=" Casa ", ubicacion=" La Serena ", precio_crudo="$900.000", enlace="https://c.example/a#p=1"),
        dict(card_id=2, portal_id=4, titulo="Casa", ubicacion="Coquimbo", precio_crudo="$900.000", enlace="https://c.example/b?t=1"),
        dict(card_id=3, portal_id=5, titulo="Casa", ubicacion="coquimbo", precio_crudo="$900.000", enlace="https://c.example/c"),
        dict(card_id=4, portal_id=5, titulo="Casa", ubicacion="Ovalle", precio_crudo="$900.000", enlace="https://c.example/a"),
        dict(card_id=5, portal_id=3, titulo="Casa", ubicacion="Coquimbo", precio_crudo="UF 14", enlace="https://c.example/a"),
    ])
    details = _details(spark, [
        ("https://c.example/a", 3, T1, 200, "<p>ok</p>"),
        ("https://c.example/b", 3, T1, 200, "<p>ok</p>"),
        ("https://c.example/b", 3, T2, 200, "<div>Publicación pausada</div>"),
    ])
    spec = spark.createDataFrame([("https://c.example/a", 0, "Dormitorios 3"), ("https://c.example/a", 1, "Piscina Sí"),
                                  ("https://c.example/b", 0, "Dormitorios 2")], SPEC_ROWS)
    out = {r.card_id: r for r in portal_records(cards, details, spec).collect()}
    assert set(out) == {1, 2, 3}
    assert (out[1].titulo, out[1].ubicacion, out[1].precio, out[1].dormitorios, out[1].piscina, out[1].responsable) == (
        "Casa", "La Serena", 900000.0, 3, 1, "equipo_portal_1")
    assert (out[2].precio, out[2].dormitorios, out[2].enlace) == (0.0, 0, "https://c.example/b")
    assert (out[3].precio, out[3].responsable) == (0.0, "equipo_portal_3")


def test_amenity_report_uses_latest_successful_fetch(spark):
    cards = _cards(spark, [
        dict(card_id=i, portal_id=1, titulo="Depto", precio_crudo="$500.000", enlace="u1", ubicacion="La Serena") for i in (1, 2)
    ] + [dict(card_id=3, portal_id=1, titulo="Depto gym", precio_crudo="$600.000", enlace="u9", ubicacion=None),
         dict(card_id=4, portal_id=1, titulo="Depto", precio_crudo="$700.000", enlace="u2", ubicacion="Coquimbo")])
    details = _details(spark, [("u1", 1, T1, 200, "<div class='acerca__texto'>Pet friendly</div>"),
                               ("u1", 1, T2, 503, "<p>error con gimnasio</p>"),
                               ("u2", 1, T1, 200, "<div class='acerca__texto'>Con asador</div>")])
    out = {(r.amenidad, r.ciudad, r.tiene): (r.cantidad_propiedades, r.precio_promedio)
           for r in rental_amenity_report(cards, details).collect()}
    assert out[("mascotas", "La Serena", 1)] == (2, "$500,000")
    assert out[("gimnasio", "La Serena", 0)] == (2, "$500,000")
    assert out[("quinchos", "Coquimbo", 1)] == (1, "$700,000")
    assert not any(k[1] == "Otras zonas" for k in out)


def test_cards_without_a_detail_page(spark):
    cards = spark.createDataFrame([(1, "a", 9.0), (2, "b", 8.0), (3, "c", 7.0)], "id int, enlace string, precio double")
    details = spark.createDataFrame([("a", 1, 0, "old"), ("a", 2, 1, "new"), ("b", 1, None, None)], "enlace string, capturado_en int, gym int, texto string")
    rows = lambda col, **how: [r[col] for r in enrich_with_details(cards, details, **how).orderBy("id").collect()]
    assert rows("texto") == ["new", None]
    assert rows("gym", on_missing="keep", flags=["gym"]) == [1, 0, 0]
    assert rows("precio", on_missing="zero_price") == [9.0, 8.0, 0.0]
    assert rows("texto", on_missing="default_text", text="texto", default_text="?") == ["new", "?", "?"]


def test_conform_casts_renames_and_completes(spark):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("name", T.StringType()), T.StructField("absent", T.DoubleType())])
    df = spark.createDataFrame([("12", "x", 1), ("twelve", None, 2)], "n string, title string, extra int")
    out = conform(df, schema, {"title": "name"})
    assert out.dtypes == [("n", "bigint"), ("name", "string"), ("absent", "double")]
    assert [tuple(r) for r in out.collect()] == [(12, "x", None), (None, None, None)]


def test_provenance_columns_do_not_depend_on_the_clock(spark):
    out = stamp_provenance(spark.range(1), "2024-05-01 10:00:00", tienda="Norte", moneda="CLP").first()
    assert (out.fecha_captura, out.tienda, out.moneda) == ("2024-05-01 10:00:00", "Norte", "CLP")
