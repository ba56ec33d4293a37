"""Marketplace offers, brand spellings, shop and amenity reports, document collections and flats on several portals."""

import datetime as dt
import itertools
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.plans import amenities, market, products, rentals, same_flat, shops
from vitrina.schemas import RENTAL_RECORD
from vitrina.sources.documents import read_documents, write_documents
from vitrina.sources.tables import read_table
from vitrina.streaming.products import clean_stream_rows

# A made-up result page: a used price after the first, a first price without decimals, a sponsored block, an offer without a price.
PAGE = """<div class="ofertas"><div class="oferta"><h2 class="oferta__titulo"> <a>Kelmor A&amp;B</a></h2><span class="estrellas__texto">4,5 de 5 estrellas</span>
<span class="oferta__resenas">(1.204)</span><span class="precio"><span class="precio__entero">1.204<span>,</span></span><span class="precio__fraccion">56</span></span></div>
<div class="oferta oferta--patrocinada"><p>Descubre</div>
<div class="oferta"><h2 class="oferta__titulo">Solnu 5 kg</h2><span class="precio"><span class="precio__entero">7,</span></span><p>Usado: <span class="precio"><span class="precio__entero">3,</span>
<span class="precio__fraccion">99</span></span></div><div class="oferta"><h2 class="oferta__titulo">Nada</h2><span class="precio"><span class="precio__entero"></span></span></div></div>"""


def test_market_offers(spark):
    rows = [(1, "ropa", dt.datetime(2024, 5, 1, 8), PAGE), (2, "ropa", dt.datetime(2024, 5, 1, 8), PAGE + "Robot")]
    got = market.market_offers(spark.createDataFrame(rows, "page_id long, busqueda string, capturado_en timestamp_ntz, html string")).collect()
    assert [tuple(r) for r in got] == [(1, 0, "ropa", "Kelmor A&B", "1.204.56", 1204.56, "4.5", "1204", "2024-05-01 08:00:00"),
                                       (1, 2, "ropa", "Solnu 5 kg", "7.0", 7.0, "0", "0", "2024-05-01 08:00:00")]


def test_every_priced_offer_of_the_given_pages(spark, sf001):
    pages = [r.html for r in read_table(spark, sf001, "market_pages").collect() if not re.search("captcha|robot", r.html.lower())]
    first = re.compile(r'<div class="oferta">.*?</h2>(?:(?!<div class="oferta).)*?<span class="precio"><span class="precio__entero">\d', re.S)
    assert market.offers_from(spark, sf001).count() == sum(len(first.findall(h)) for h in pages) > 0


def close(a, b):
    """Whether one edit or one swap of neighbours leads from ``a`` to ``b``."""
    if len(a) == len(b):
        i = [k for k in range(len(a)) if a[k] != b[k]]
        return len(i) == 1 or len(i) == 2 and i[1] == i[0] + 1 and (a[i[0]], a[i[1]]) == (b[i[1]], b[i[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def corrected(counts):
    return {w: min([w, *(v for v in counts if close(w, v))], key=lambda v: (-counts[v], v)) for w in counts}


def test_spellings_equal_brute_force(spark, sf001):
    rng = np.random.default_rng(6)
    made = {"".join(rng.choice(list("abñ"), rng.integers(0, 6))): int(rng.integers(1, 9)) for _ in range(300)} | {"𝒳b": 3, "b": 9, "x" * 400: 1, "x" * 399: 2}
    table = spark.createDataFrame(list(made.items()), "w string, n long")
    assert {r.w: r.c for r in market.close_spellings(table, "w", "n", "c").collect()} == corrected(made)
    got = market.run_correct_brand_spellings(spark, sf001).collect()
    counts = Counter(r.titulo.lower().split(" ")[0] for r in market.offers_from(spark, sf001).collect())
    assert {r.marca: (r.ofertas, r.marca_corregida) for r in got} == {w: (counts[w], v) for w, v in corrected(counts).items()}
    assert any(r.marca != r.marca_corregida for r in got)


def test_pet_food_job_publishes_shops_and_marketplace(spark, sf001):
    got = market.run_capture_and_clean_products(spark, sf001)
    by_shop = {r.tienda: r["count"] for r in got.groupBy("tienda").count().collect()}
    offers = market.offers_from(spark, sf001).filter("busqueda = 'comida perros'")
    assert by_shop["mercadodemo"] == offers.count() > 0 and len(by_shop) > 3
    assert got.filter("tienda = 'mercadodemo' AND (marca <> 'mercadodemo' OR sku_id <> formato_raw)").count() == 0


def test_frequent_sets_equal_a_count_of_all_subsets(spark, odd_dir):
    rows = [r.asDict() for r in rentals.consolidated_from(spark, odd_dir).collect()]
    names, expected = amenities.ALL_AMENITIES, {}
    share = {n: sum(r[n] > 0 for r in rows) / len(rows) for n in names}
    for size in range(1, 7):
        for items in itertools.combinations(names, size):
            own = [r["precio"] for r in rows if all(r[i] > 0 for i in items)]
            if len(own) >= 0.01 * len(rows):
                expected["+".join(items)] = (len(own), len(own) / len(rows), sum(own) / len(own), len(own) / len(rows) / math.prod(share[i] for i in items))
    got = {r.amenidades: tuple(r)[1:] for r in amenities.run_amenity_combinations(spark, odd_dir).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_amenity_effects_are_least_squares(spark, odd_dir):
    cons = rentals.consolidated_from(spark, odd_dir)
    rows = cons.filter("precio BETWEEN 150000 AND 1500000 AND m2 > 0 AND dormitorios > 0 AND banos > 0").toPandas()
    names = amenities.ALL_AMENITIES
    place = rows["ubicacion"].fillna("")
    serena = place.str.contains("la serena")
    x = np.column_stack([np.ones(len(rows)), rows[["m2", "dormitorios", "banos"]], serena, ~serena & place.str.contains("coquimbo"), rows[names] > 0]).astype(float)
    effects = dict(zip(names, np.linalg.lstsq(x, rows["precio"], rcond=None)[0][-6:]))
    got = {r.amenidad: r for r in amenities.adjusted_amenity_rents(cons).collect()}
    assert len(got) == 6
    for n in names:
        has = rows[n] > 0
        assert (got[n].con, got[n]["sin"]) == (has.sum(), (~has).sum())
        assert got[n].efecto == pytest.approx(effects[n], rel=1e-6)
        assert got[n].diferencia == pytest.approx(rows["precio"][has].mean() - rows["precio"][~has].mean())
    twice = {r.amenidad: r.efecto for r in amenities.adjusted_amenity_rents(cons.unionByName(cons)).collect()}
    assert all(twice[n] == pytest.approx(got[n].efecto) for n in names)
    none = amenities.adjusted_amenity_rents(cons.withColumn("piscina", F.lit(1).cast("long"))).filter("amenidad = 'piscina'").first()
    assert none["sin"] == 0 and none.efecto is None and none.diferencia is None
    assert [r.con for r in amenities.adjusted_amenity_rents(cons.limit(0)).collect()] == [0] * 6


def test_price_index_is_consistent(spark, sf001):
    got = {(r.tienda, r.base): r for r in shops.run_shop_price_index(spark, sf001).collect()}
    names = {a for a, _ in got}
    assert len(got) == len(names) * (len(names) - 1) > 0
    for a, b, c in itertools.permutations(names, 3):
        assert got[a, b].indice * got[b, a].indice == pytest.approx(1) and got[a, c].indice == pytest.approx(got[a, b].indice * got[b, c].indice)
    kinds = defaultdict(lambda: defaultdict(list))
    for r in products.comparable_products(products.captures(spark, sf001)).collect():
        kinds[r.tienda][r.especialidad, r.formato_raw.split()[0].lower()].append(r.por_kilo)
    level = {s: np.log(got[s, min(names)].indice) if s != min(names) else 0.0 for s in names}
    pull = defaultdict(float)  # at the least sum of squares the misfits of a shop cancel out
    for a, b in itertools.permutations(names, 2):
        both = kinds[a].keys() & kinds[b].keys()
        assert got[a, b].comunes == len(both)
        if both:
            pull[a] += level[a] - level[b] - np.mean([np.log(np.mean(kinds[a][k]) / np.mean(kinds[b][k])) for k in both])
    assert all(abs(p) < 1e-9 for p in pull.values())


def test_shops_without_common_kinds():
    levels = shops.shop_levels([("a", "b", 0.5), ("b", "c", 0.1), ("x", "y", 1.0)])
    assert {s for s, (g, _) in levels.items() if g == levels["a"][0]} == {"a", "b", "c"}
    assert levels["a"][1] - levels["c"][1] == pytest.approx(0.6) and levels["x"][1] - levels["y"][1] == pytest.approx(1.0)
    assert shops.shop_levels([]) == {}


def test_rolling_assortment_within_its_error(spark, sf001):
    rows = clean_stream_rows(products.captures(spark, sf001)).filter("capturado IS NOT NULL").select("tienda", "sku_id", "precio_raw", F.to_date("capturado").alias("dia")).toPandas()
    got = shops.run_rolling_shop_assortment(spark, sf001).collect()
    assert {(r.tienda, r.dia) for r in got} == set(zip(rows["tienda"], rows["dia"]))
    for r in got[::7]:
        own = rows[(rows["tienda"] == r.tienda) & (rows["dia"] <= r.dia) & (rows["dia"] > r.dia - dt.timedelta(days=28))]
        prices = np.sort(own["precio_raw"].dropna().to_numpy())
        assert r.filas == len(own) and abs(r.skus_aprox - own["sku_id"].nunique()) <= max(2, 0.08 * own["sku_id"].nunique())
        if len(prices):
            low, high = np.searchsorted(prices, r.precio_mediano), np.searchsorted(prices, r.precio_mediano, "right")
            assert high > low and low + 1 - len(prices) / 2 <= 0.03 * len(prices) + 1 and len(prices) / 2 - high <= 0.03 * len(prices) + 1
        else:
            assert r.precio_mediano is None


def test_documents_keep_rows_and_types(spark, odd_dir, tmp_path):
    recs = rentals.records(spark, odd_dir)
    text = 'dos\nlíneas, "comillas" \\ y\t ' + "largo " * 9000
    recs = recs.unionByName(spark.createDataFrame([("", "x", text, None, 2.0, *[2**62] * 9, "é")], RENTAL_RECORD))
    write_documents(recs, str(tmp_path / "c"))
    back = read_documents(spark, str(tmp_path / "c"))
    assert dict(back.dtypes) == dict(recs.dtypes)
    assert Counter(map(tuple, back.select(*recs.columns).collect())) == Counter(map(tuple, recs.collect()))


def test_loose_documents(spark, tmp_path):
    # Made-up documents: a field with both kinds of numbers, a nested one, a rare one.
    docs = [{"a": {"$numberLong": "1"}, "n": {"x": {"$numberInt": "3"}}}, {"a": {"$numberDouble": "1.5"}, "l": [{"$numberLong": "7"}]}, {"t": "x"}]
    (tmp_path / "d.json").write_text("\n".join(map(json.dumps, docs)))
    got = read_documents(spark, str(tmp_path))
    assert dict(got.dtypes) == {"a": "double", "l": "array<bigint>", "n": "struct<x:int>", "t": "string"}
    assert [r.a for r in got.collect()] == [1.0, 1.5, None]


def test_flats_on_two_hosts_are_grouped(spark, sf001):
    listings = rentals.consolidated_from(spark, sf001)
    # Made-up second adverts: other host, title in upper case, no place, a fee on the rent, rounded area.
    copies = listings.filter(F.crc32("enlace") % 3 == 0).withColumns({
        "enlace": F.concat(F.lit("http://nuevo.example/"), "enlace"), "titulo": F.upper("titulo"), "ubicacion": F.lit(None).cast("string"),
        "precio": F.col("precio") * 0.98, "m2": F.greatest(F.col("m2") - 1, F.lit(0))})
    got = {r.enlace: r.grupo for r in same_flat.same_flat_groups(listings.unionByName(copies)).collect()}
    expected = {r.enlace.removeprefix("http://nuevo.example/"): r.enlace for r in copies.select("enlace").collect()}
    assert len(got) == listings.count() + len(expected)
    groups = defaultdict(set)
    for link, group in got.items():
        groups[group].add(link)
    assert all(group == min(links) and len({x.split("/")[2] for x in links}) == len(links) for group, links in groups.items())
    assert sum(got[a] == got[b] for a, b in expected.items()) >= 0.95 * len(expected)
    several = [links for links in groups.values() if len(links) > 1]
    assert sum(links == {a, b} for a, b in expected.items() for links in [groups[got[a]]]) >= 0.95 * len(several)
    alone = same_flat.same_flat_groups(listings.limit(1)).collect()
    assert len(alone) == 1 and alone[0].enlace == alone[0].grupo
