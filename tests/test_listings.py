"""Listing jobs: the way from capture to publication, reports on rents, search pages and the listing stream."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from vitrina.functions import prices as P
from vitrina.functions import text as X
from vitrina.plans import catalog, listings, rentals, search
from vitrina.sources.tables import read_table
from vitrina.streaming import listings as stream


def same_rows(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_listing_stream_with_restart_equals_consolidation(spark, odd_dir, tmp_path):
    landing, versions, progress = (str(tmp_path / n) for n in ("landing", "versions", "progress"))
    recs = rentals.records(spark, odd_dir)
    late = F.substring("fecha_extraccion", 1, 7) >= "2024-05"
    for part in (recs.filter(~late), recs.filter(late)):  # the second start goes on where the first ended
        part.repartition(3).write.mode("append").parquet(landing)
        stream.upsert_listings(spark, landing, versions, progress, files_per_batch=1).awaitTermination()
    full = rentals.consolidated_from(spark, odd_dir)
    assert same_rows(stream.current_listings(spark, versions), full)
    # The same files once more from the start: every batch replaces its earlier attempt.
    stream.upsert_listings(spark, landing, versions, str(tmp_path / "again"), files_per_batch=1).awaitTermination()
    assert same_rows(stream.current_listings(spark, versions), full)


def test_unlisted_team_is_published(spark, odd_dir, tmp_path):
    recs = rentals.records(spark, odd_dir)
    new = recs.filter("precio > 1000").limit(1).withColumns({"responsable": F.lit("equipo_nuevo"), "enlace": F.lit("https://nuevo.example/1")})
    out, n = rentals.consolidate_listings([recs, new], str(tmp_path / "t"))
    assert out.filter("responsable = 'equipo_nuevo'").count() == 1 and out.count() == n


def test_captured_cards_reach_the_published_table(spark, odd_dir):
    out = listings.run_capture_and_consolidate(spark, odd_dir)
    built = [b(spark, odd_dir).drop("card_id") for b in (
        listings.run_build_rental_records, listings.run_build_ficha_records, listings.run_build_portal_records)]
    assert out.count() > 0 and same_rows(out, rentals.consolidate(rentals.union_sources(built)))


@pytest.mark.parametrize("text,amenity,expected", [
    ("con piscinas y quincho", "piscina", True), ("alta tecnologia", "lavanderia", False), ("una logia.", "lavanderia", True),
    ("sin  quinchos", "quincho", False), ("sin quinchos, pero con asador", "quincho", True), ("casino piscina", "piscina", True),
    ("no pet friendly", "mascotas", False), ("áreas verdes", "areas_verdes", True), ("jardines", "areas_verdes", False), (None, "piscina", False)])
def test_offered_amenities(spark, text, amenity, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(X.keyword_flag("t", listings.DESCRIBED_AMENITIES[amenity], whole_word=True)).first()[0] == expected


def test_described_amenities_count_every_listing(spark, odd_dir):
    n = rentals.consolidated_from(spark, odd_dir).count()
    rows = listings.run_described_amenity_rents(spark, odd_dir).collect()
    assert len(rows) == 7 and all(r["con"] + r["sin"] == n for r in rows)


# A made-up result page: an old price, an advert, a card without place and one without price.
PAGE = """<ol><li class="resultado"><a href="https://x.example/1?t=1#p"><h3 class="resultado__titulo"> Casa &amp;amp; patio </h3></a>
<div class="resultado__precio"><s>$2</s> <span class="resultado__precio-actual">$1</span></div><span class="resultado__lugar">Norte</span></li>
<li class="resultado x"><a href="/p">Aviso</a></li>
<li class="resultado"><h3 class="resultado__titulo">Depto</h3><div class="resultado__precio">$3</div></li>
<li class="resultado"><h3 class="resultado__titulo">Pieza</h3><div class="resultado__precio"> </div></li></ol>"""


def page_table(spark, *rows):
    return spark.createDataFrame([(i, p, None, 1, dt.datetime(2024, 5, 1, 8), h) for i, (p, h) in enumerate(rows)],
                                 "page_id long, portal_id long, url string, pagina int, capturado_en timestamp_ntz, html string")


def test_portal_cards(spark):
    rows = search.portal_cards(page_table(spark, (3, PAGE), (13, PAGE), (4, PAGE + "Captcha"))).collect()
    assert [tuple(r) for r in rows] == [
        (0, 0, 3, "Casa &amp; patio", "$1", "Norte", "Sin datos", "https://x.example/1", "2024-05-01 08:00:00"),
        (0, 2, 3, "Depto", "$3", "Dirección no especificada", "Sin datos", None, "2024-05-01 08:00:00")]


def test_books_accepted_and_rejected(spark, sf001, tmp_path):
    pages = search.search_pages(spark, sf001)
    items = search.book_items(pages)
    good, counts = catalog.publish_items(items, str(tmp_path / "good"), str(tmp_path / "bad"), search.BOOK_COLUMNS)
    html = [r.html for r in pages.filter("portal_id = 13").collect() if not re.search("captcha|robot", r.html.lower())]
    assert counts["cargados"] + counts["fallidos"] == sum(h.count('<article class="libro"') for h in html)
    assert spark.read.parquet(str(tmp_path / "good")).count() == good.count() == counts["cargados"]
    assert spark.read.parquet(str(tmp_path / "bad")).count() == counts["fallidos"] > 0


@pytest.mark.parametrize("text,number", [("1.234,56 €", 1234.56), ("1.390.39", 1390.39), ("19600", 19600.0), ("18,5", 18.5),
                                         ("$ 1.200", 1200.0), ("Consultar", None), (None, None)])
def test_written_numbers(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(P.price_decimal_comma("t", thousands=True)).first()[0] == number


@pytest.mark.parametrize("text,kilos", [("6 x 85 g", 0.51), ("saco 12 Kg 5,40 €/kg", 12.0), ("1,5kg", 1.5), ("400 gramos", None),
                                        ("lata 400gr", 0.4), ("5,40 €/kg", None), (None, None)])
def test_pack_weights(spark, text, kilos):
    got = spark.createDataFrame([(text,)], "t string").select(P.weight_kg("t", unit="matched")).first()[0]
    assert got == (kilos if kilos is None else pytest.approx(kilos))
