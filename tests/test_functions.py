"""Literal edge cases of the column functions, on small rows built here."""

import pytest
from pyspark.sql import functions as F
from vitrina.functions import prices as P
from vitrina.functions import text as X
from vitrina.functions.hashing import keyed_hash32
from vitrina.operators.clean import price_band, price_floor, priced
from vitrina.operators.profile import category_codes
from vitrina.plans.cards import pivot_spec_rows
from vitrina.plans.pages import resolve_sku


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strict_price(spark):
    strip = ["$", ".", ",", "\n", "/mes"]
    got = one_col(spark, ["$615.000", "$410.000\n-6%", "UF 14", "", None, "$ 1.200.000 /mes"],
                  lambda c: P.price_strict(c, strip))
    assert got == [615000.0, 0.0, 0.0, 0.0, 0.0, 1200000.0]


def test_digits_price(spark):
    got = one_col(spark, ["$615.000", "$410.000\n-6%", "UF 14,5", "Consultar", None], P.price_digits)
    assert got == [615000.0, 4100006.0, 145.0, 0.0, 0.0]


def test_pound_price(spark):
    got = one_col(spark, ["£21.40", "£1,204.50", "n/a", "£21.40 (oferta)", "", None, " 7 "], P.price_decimal_point)
    assert got == [21.4, 1204.5, None, None, None, None, 7.0]


def test_comma_decimal_price(spark):
    got = one_col(spark, ["18,75 €", "1.234,56 €", "", "33,04€", "19600", None], P.price_decimal_comma)
    assert got == [18.75, None, None, 33.04, 19600.0, None]


def test_price_from_parts(spark):
    df = spark.createDataFrame([("24,", "90"), (None, None), ("1.100", "00")], "w string, f string")
    assert [r[0] for r in df.select(P.price_from_parts("w", "f")).collect()] == ["24.90", "0.0", "1.100.00"]
    assert [r[0] for r in df.select(P.price_from_parts("w", "f", thousands=True)).collect()] == ["24.90", "0.0", "1100.00"]


def test_first_amount_leaves_badges_out(spark):
    texts = ["$410.000\n-6%", "$ 1.250.000/mes", "UF 12,5", "Consultar", "", None]
    assert one_col(spark, texts, lambda c: P.price_strict(c, first_amount=True)) == [410000.0, 1250000.0, 0.0, 0.0, 0.0, 0.0]
    assert one_col(spark, texts, lambda c: P.price_digits(c, first_amount=True)) == [410000.0, 1250000.0, 125.0, 0.0, 0.0, 0.0]


def test_counts(spark):
    assert one_col(spark, ["3", "(1.204)", "45 m\n2", "", None], P.digits_count) == [3, 1204, 452, 0, 0]


def test_rating_modes(spark):
    vals = ["4,5 de 5 estrellas", "4.5", "", None, "abc", "0"]
    assert one_col(spark, vals, P.rating_token) == [4.5, 4.5, 0.0, 0.0, None, 0.0]
    assert one_col(spark, vals, P.rating_number_text) == ["4,5", "4.5", "0", "0", "", "0"]


def test_attribute_patterns(spark):
    text = ["2 dormitorios 1 baño 48 m²", "Sin datos", None]
    assert one_col(spark, text, lambda c: P.first_int(c, r"(\d+)\s*dorm")) == [2, 0, 0]
    assert one_col(spark, text, lambda c: P.first_int(c, r"(\d+)\s*baño")) == [1, 0, 0]
    assert one_col(spark, text, lambda c: P.first_int(c, r"(\d+)\s*m²")) == [48, 0, 0]
    desc = ["54,5 m2", "a 200 metros del mar", "60 m²"]
    assert one_col(spark, desc, lambda c: P.first_int(c, r"(\d+)\s*(?:m2|mts|metros)")) == [5, 200, 0]


def test_currency(spark):
    df = spark.createDataFrame([(19600.0, "CLP"), (20.0, "EUR"), (20.0, None)], "p double, m string")
    assert [r[0] for r in df.select(P.convert_currency("p", "m")).collect()] == [20.0, 20.0, 20.0]


def test_weight(spark):
    vals = ["2,5 kg", "400 g", "12 Kg", "400 g 9,50 €/kg", "6 x 85 g", "lata", None, "saco 3 gr"]
    assert one_col(spark, vals, P.weight_kg) == [2.5, 0.4, 0.012, 400.0, 0.085, None, None, 0.003]


def test_first_decimal(spark):
    vals = ["saco 12 kg 5,40 €/kg", "saco 2,5 kg 8,10 €/kg", "saco 12 kg", None]
    assert one_col(spark, vals, P.first_decimal) == [5.4, 2.5, None, None]


def test_brand_from_title(spark):
    assert one_col(spark, ["Acme Book 14", " Acme Book 14", "Solo", None], X.brand_from_title) == ["Acme", "", "Solo", None]


def test_city_rules(spark):
    vals = ["La Serena, Coquimbo", "la serena", None, "Coquimbo"]
    got = one_col(spark, vals, lambda c: X.classify_contains(c, X.REPORT_CITY_RULES, X.OTHER_ZONES))
    assert got == ["La Serena", "Otras zonas", "Otras zonas", "Coquimbo"]
    # Capture rules test Coquimbo first.
    assert one_col(spark, ["la serena, coquimbo"], lambda c: X.classify_contains(c, X.CAPTURE_CITY_RULES)) == ["Coquimbo"]


def test_specialty(spark):
    got = one_col(spark, ["urinary + METABOLIC", "j/d", None, "Biome x", "plain"],
                  lambda c: X.classify_regex(c, X.SPECIALTY_RULES, X.DEFAULT_SPECIALTY))
    assert got == ["Weight management", "Joint Care", "General Care", "Digestive", "General Care"]


def test_keyword_flags(spark):
    words = X.REPORT_AMENITIES
    vals = ["con balcón", "alta tecnologia", "no mascotas", None]
    assert one_col(spark, vals, lambda c: X.keyword_flag(c, words["terraza"])) == [1, 0, 0, 0]
    assert one_col(spark, vals, lambda c: X.keyword_flag(c, words["lavanderia"])) == [0, 1, 0, 0]
    assert one_col(spark, vals, lambda c: X.keyword_flag(c, words["mascotas"])) == [0, 0, 1, 0]


def test_composite_key_and_money(spark):
    df = spark.createDataFrame([("A", "B", "1"), (None, "B", "1")], "m string, e string, s string")
    assert [r[0] for r in df.select(X.composite_key(["m", "e", "s"])).collect()] == ["A_B_1", None]
    assert one_col(spark, [1234566.5, 0.4, 999.5], P.format_money, "double") == ["$1,234,567", "$0", "$1,000"]


def test_price_filters(spark):
    df = spark.createDataFrame([("0.0",), ("0",), (None,), ("12",)], "p string")
    assert [r.p for r in df.filter(priced("p")).collect()] == ["0", "12"]
    nums = spark.createDataFrame([(1000.0,), (1000.01,), (None,)], "v double")
    assert [r.v for r in price_floor(nums, "v", 1000).collect()] == [1000.01]
    band = spark.createDataFrame([(v,) for v in (149999.0, 150000.0, 1500000.0, 1500001.0)], "v double")
    assert [r.v for r in price_band(band, "v").collect()] == [150000.0, 1500000.0]


def test_sku_fallbacks(spark):
    # Card attributes made up for the test.
    rows = [('{"id": "MT-1"}', "9", "/a-1.html"), (None, "", "/pienso-adulto-771.html"), ("{}", None, None),
            ("not json", "55", None)]
    df = spark.createDataFrame(rows, "card_json string, item_id string, href string")
    assert [r[0] for r in df.select(resolve_sku()).collect()] == ["MT-1", "771", "Sin ID", "55"]


def test_spec_rows_rules(spark):
    rows = [("a", 0, "Gimnasio no"), ("b", 0, "Gimnasio Sí"), ("c", 0, "Estacionamientos 2"), ("d", 0, "Estacionamientos 0"),
            ("e", 0, "Dormitorios 3"), ("e", 1, "Dormitorios: 4"), ("e", 2, "Dormitorios"), ("f", 0, "Estacionamiento Si"),
            ("g", 0, "Piscina\nSÍ"), ("g", 1, "Superficie total 84 m²"), ("h", 0, "Lavandería\nSí"), ("i", 0, "Terraza No aplica")]
    out = {r.enlace: r for r in pivot_spec_rows(spark.createDataFrame(rows, "enlace string, pos int, texto string")).collect()}
    assert out["a"].gimnasio == 0 and out["b"].gimnasio == 1
    assert out["c"].estacionamiento == 2 and out["d"].estacionamiento == 0
    assert out["e"].dormitorios == 4
    assert out["f"].estacionamiento == 1
    assert out["g"].piscina == 1 and out["g"].m2 == 84
    assert out["h"].lavanderia == 1 and out["i"].terraza == 0


def test_category_codes_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "marca string")
    codes = {r.etiqueta: r.codigo for r in category_codes(df, ["marca"]).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2, None: 3}


def test_keyed_hash_matches_md5(spark):
    import hashlib
    df = spark.createDataFrame([("x", "y"), (None, "z")], "a string, b string")
    got = [r[0] for r in df.select(keyed_hash32(42, ["a", "b"])).collect()]
    exp = [int(hashlib.md5(s.encode()).hexdigest()[:8], 16) for s in ("42|x|y", "42||z")]
    assert got == exp


@pytest.mark.parametrize("text,expected", [("  AB  ", "ab"), ("\u00a0AB\u00a0", "\u00a0ab\u00a0"), (" \tAB ", "\tab"), (None, None)])
def test_location_trims_spaces_only(spark, text, expected):
    assert one_col(spark, [text], X.normalize_location) == [expected]


def test_details_by_marker(spark):
    from vitrina.plans.cards import details_by_marker
    bed, bath, park = ('<svg><use href="#bed"></use></svg>', '<svg><use href="#bath"></use></svg>',
                       '<svg><use href="#parking"></use></svg>')
    df = spark.createDataFrame([([bed + "2 dorm.", park + "1", bath + "1 baño", bed + "3 dorm."],), ([],)], "detalles array<string>")
    got = [(r.dormitorios, r.banos, r.estacionamiento) for r in details_by_marker(df).collect()]
    assert got == [("3 dorm.", "1 baño", "1"), ("0", "0", "0")]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    from vitrina.operators.profile import exact_quantiles
    rnd = np.random.default_rng(1)
    rows = [("hot" if i % 3 else f"g{i % 5}", float(np.round(rnd.normal(10, 3), 2))) for i in range(2500)] + [("one", 7.0), ("nan", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in exact_quantiles(df, "v", [0.01, 0.25, 0.5, 0.99], ["a", "b", "c", "d"], by=["g"]).collect()}
    assert "nan" not in got
    for g in {r[0] for r in rows} - {"nan"}:
        v = np.array([r[1] for r in rows if r[0] == g])
        exp = np.quantile(v, [0.01, 0.25, 0.5, 0.99])
        assert got[g].n == len(v)
        assert [got[g].a, got[g].b, got[g].c, got[g].d] == pytest.approx(list(exp), rel=1e-12)
