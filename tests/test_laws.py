"""Laws the jobs promise, checked on the small tables with nulls, repeats and repeated keys."""

from pyspark.sql import functions as F

from vitrina.plans import cards, catalog, products, rentals
from vitrina.sources.tables import read_table


def test_consolidation_laws(spark, odd_dir):
    out = rentals.consolidated_from(spark, odd_dir)
    assert out.groupBy("enlace").count().filter("count > 1").count() == 0
    assert out.filter(~(F.col("precio") > 1000)).count() == 0
    again = rentals.consolidate(out)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_canonical_links_laws(spark, odd_dir):
    out = cards.run_canonical_links(spark, odd_dir)
    assert out.filter(F.col("enlace_canonico").contains("#") | F.col("enlace_canonico").contains("?")).count() == 0
    again = cards.canonical_links(out.select("card_id", F.col("enlace_canonico").alias("enlace")))
    assert again.filter(F.col("enlace") != F.col("enlace_canonico")).count() == 0


def test_require_fields_is_an_idempotent_subset(spark, odd_dir):
    c = cards.cards(spark, odd_dir)
    once = cards.require_fields(c, ["titulo", "precio_crudo"])
    twice = cards.require_fields(once, ["titulo", "precio_crudo"])
    assert once.exceptAll(c).count() == 0 and twice.count() == once.count()


def test_loaded_plus_rejected_is_everything(spark, odd_dir):
    raw = catalog.catalog(spark, odd_dir)
    good, bad = catalog.load_with_rejects(catalog.parse_items(raw))
    assert good.count() + bad.count() == raw.count()


def test_csv_round_trip(spark, odd_dir, tmp_path):
    cons = rentals.consolidated_from(spark, odd_dir)
    # Text with commas, quotes, newlines and accents made up for the test.
    tricky = cons.limit(3).withColumn("titulo", F.lit('Casa "grande", vista\nal mar; ñandú')).withColumn("enlace", F.concat(F.lit("x"), F.col("enlace")))
    both = cons.unionByName(tricky)
    back = rentals.export_csv(both, str(tmp_path / "csv"))
    norm = both.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in both.dtypes])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, norm.collect()), key=str)


def test_publish_clean_products_reports_counts(spark, odd_dir, tmp_path):
    raw = read_table(spark, odd_dir, "product_captures")
    out, counts = products.publish_clean_products(raw, str(tmp_path / "clean"))
    assert counts["antes"] == raw.count() and counts["despues"] == out.count()


def test_source_coverage_flags_missing_teams(spark, odd_dir):
    recs = rentals.records(spark, odd_dir)
    out = {r.responsable: (r.filas, r.vacio) for r in rentals.source_coverage(recs, ["equipo_avisos", "nadie"]).collect()}
    assert out["nadie"] == (0, True) and out["equipo_avisos"][1] is False
    assert rentals.source_coverage(recs, []).count() == 0


def test_rates_change_only_prices_in_their_currency(spark, odd_dir):
    raw = products.captures(spark, odd_dir)
    kept = raw.filter("moneda = 'CLP'")
    plain, euros = [r.asDict() for r in products.clean_products(kept).collect()], [r.asDict() for r in products.clean_products(kept, {"CLP": 980.0}).collect()]
    assert any(r["precio_raw"] for r in plain)
    assert euros == [r | {"precio_raw": None if r["precio_raw"] is None else r["precio_raw"] / 980.0} for r in plain]
    others = raw.filter("moneda IS DISTINCT FROM 'CLP'")
    assert products.clean_products(others, {"CLP": 980.0}).collect() == products.clean_products(others).collect()
