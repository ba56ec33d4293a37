"""Pet-food products: cleaning, normalisation and the profiles and reports over them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import prices as P
from vitrina.functions import text as X
from vitrina.operators import profile
from vitrina.operators.clean import By, drop_invalid_keys, drop_unpriced, list_outliers, pick_one, priced, repair_key, valid_key
from vitrina.operators.rank import sample_rows, train_test_split
from vitrina.schemas import CLEAN_PRODUCT
from vitrina.session import work_dir
from vitrina.sources.sinks import replace_collection
from vitrina.sources.tables import read_table

log = logging.getLogger(__name__)

CLEAN_COLUMNS = [f.name for f in CLEAN_PRODUCT.fields]
NUMERIC_FEATURES = ["precio_raw", "rating", "opiniones", "precio_kg"]


def captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_captures")


# ---------------------------------------------------------------- cleaning

def clean_products(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Typed product rows: parsed price, rating and reviews, unit price, specialty and composite id.

    Rows without a usable SKU are dropped; repeats stay. The unit price is the
    first decimal number of the product text (often the shop's per-kilo
    price, sometimes a pack size). Prices stay in the shop's currency unless
    ``rates`` gives the divisor of a currency, such as ``{"CLP": 980.0}`` for euros.
    """
    return clean_columns(drop_invalid_keys(raw, "sku_id"), rates=rates)


def clean_columns(kept: DataFrame, *extra, rates: dict[str, float] | None = None) -> DataFrame:
    """The clean product columns of rows that already passed the key filter, plus ``extra``."""
    especialidad = X.classify_regex("formato_raw", X.SPECIALTY_RULES, X.DEFAULT_SPECIALTY)
    price = P.price_decimal_comma("precio_raw")
    return kept.select(
        "sku_id", "tienda", "marca", "formato_raw",
        (P.convert_currency(price, "moneda", rates) if rates else price).alias("precio_raw"),
        P.plain_number("rating").alias("rating"),
        F.when(F.col("opiniones").rlike("^[0-9]+$"), F.col("opiniones").try_cast("int")).alias("opiniones"),
        P.first_decimal("formato_raw").alias("precio_kg"),
        especialidad.alias("especialidad"),
        *extra,
    ).withColumn("id_registro_unico", X.composite_key(["marca", "especialidad", "sku_id"]))


def clean_products_from(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean rows as a lazy plan over the captures (what the reports read)."""
    return clean_products(captures(spark, base_dir))


def publish_clean_products(raw: DataFrame, target: str, rates: dict[str, float] | None = None) -> tuple[DataFrame, dict]:
    """Clean, overwrite the clean table and report row counts before and after the key filter.

    The counts are collected by observations during the single write pass.
    """
    before, after = Observation("before"), Observation("after")
    observed = raw.observe(before, F.count(F.lit(1)).alias("filas"))
    clean = clean_products(observed, rates).observe(after, F.count(F.lit(1)).alias("filas"))
    replace_collection(clean, target)
    counts = {"antes": before.get["filas"], "despues": after.get["filas"]}
    log.info("clean products: %(antes)d rows read, %(despues)d rows kept", counts)
    return raw.sparkSession.read.schema(CLEAN_PRODUCT).parquet(target), counts


def run_clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    out, _ = publish_clean_products(captures(spark, base_dir), work_dir(spark, "clean_products"))
    return out


def row_funnel(raw: DataFrame) -> DataFrame:
    """Rows before and after the key filter and the price filter; ``vacia`` flags empty input."""
    return profile.row_funnel(raw, [("con_sku", valid_key("sku_id")), ("con_precio", priced("precio_raw"))])


def run_row_funnel(spark, base_dir):
    return row_funnel(captures(spark, base_dir))


def run_count_by_shop(spark, base_dir):
    return profile.count_by(captures(spark, base_dir), "tienda")


def parse_rating(raw: DataFrame) -> DataFrame:
    """The two rating parsers side by side, one row per distinct rating text."""
    counts = raw.groupBy("rating").agg(F.count(F.lit(1)).alias("filas"))
    return counts.select("rating", P.rating_token("rating").alias("rating_token"),
                         P.rating_number_text("rating").alias("rating_numero"), "filas")


def run_parse_rating(spark, base_dir):
    return parse_rating(captures(spark, base_dir))


def run_list_price_outliers(spark, base_dir):
    return list_outliers(clean_products_from(spark, base_dir), "precio_kg", 1.0, 50.0)


def run_missing_profile(spark, base_dir):
    return profile.missing_profile(clean_products_from(spark, base_dir), CLEAN_COLUMNS)


def run_describe_numeric(spark, base_dir):
    return profile.describe_numeric(clean_products_from(spark, base_dir), NUMERIC_FEATURES)


def brand_profile(clean: DataFrame) -> DataFrame:
    """Per brand: rows, average and spread of unit price, average rating."""
    return clean.groupBy("marca").agg(
        F.count(F.lit(1)).alias("n_productos"),
        F.round(F.avg("precio_kg"), 2).alias("avg_precio_kg"),
        F.round(F.stddev_samp("precio_kg"), 2).alias("desviacion_precio"),
        F.round(F.avg("rating"), 1).alias("avg_rating"),
    )


def run_brand_profile(spark, base_dir):
    return brand_profile(clean_products_from(spark, base_dir))


# Reports written in SQL over the clean table registered as the view ``productos``.
BRAND_AVERAGE_SQL = """
SELECT marca, ROUND(AVG(precio_kg), 2) AS avg_precio_kg
FROM productos
GROUP BY marca
ORDER BY avg_precio_kg DESC
"""

BRAND_SPECIALTY_SQL = """
SELECT marca, especialidad, ROUND(AVG(precio_kg), 2) AS avg_kg, COUNT(*) AS cantidad_productos
FROM productos
GROUP BY marca, especialidad
ORDER BY marca ASC, avg_kg DESC
"""


def run_sql(df: DataFrame, view: str, text: str) -> DataFrame:
    """Register ``df`` as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(text)


def run_brand_average_sql(spark, base_dir):
    return run_sql(clean_products_from(spark, base_dir), "productos", BRAND_AVERAGE_SQL)


def run_brand_specialty_sql(spark, base_dir):
    return run_sql(clean_products_from(spark, base_dir), "productos", BRAND_SPECIALTY_SQL)


def run_duplicate_summary(spark, base_dir):
    return profile.duplicate_summary(clean_products_from(spark, base_dir))


def run_category_codes(spark, base_dir):
    return profile.category_codes(clean_products_from(spark, base_dir), ["marca", "especialidad"])


def run_feature_histograms(spark, base_dir):
    return profile.histogram(clean_products_from(spark, base_dir), ["precio_kg", "rating", "opiniones"], bins=30)


def run_density_curve(spark, base_dir):
    return profile.density_curve(clean_products_from(spark, base_dir), "precio_kg", points=200, bins=30)


def run_approx_price_quantiles(spark, base_dir):
    clean = clean_products_from(spark, base_dir)
    return profile.approx_quantiles(clean, "tienda", "precio_kg", [0.01, 0.25, 0.5, 0.75, 0.99],
                                    ["p01", "p25", "p50", "p75", "p99"], accuracy=10000)


def approx_distinct_skus(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct SKUs (HyperLogLog++) per shop and capture month."""
    kept = drop_invalid_keys(raw, "sku_id").withColumn("mes", F.substring("fecha_captura", 1, 7))
    return kept.groupBy("tienda", "mes").agg(
        F.count(F.lit(1)).alias("filas"),
        F.approx_count_distinct("sku_id", rsd).cast("bigint").alias("skus_aprox"))


def run_approx_distinct_skus(spark, base_dir):
    return approx_distinct_skus(captures(spark, base_dir))


# ---------------------------------------------------------------- normalisation

def normalize_products(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Latest capture per (SKU, shop), priced rows only, key repaired, EUR price, pack weight, price per kilo.

    The dedupe keeps the greatest ``cargado_en``, then the greatest
    ``fecha_captura``, then the smallest raw price, before the price filter.
    """
    latest = pick_one(raw.filter(F.col("sku_id").isNotNull()), ["sku_id", "tienda"],
                      [By("cargado_en", descending=True), By("fecha_captura", descending=True),
                       By("precio_raw", descending=False, nulls_last=True)])
    out = repair_key(drop_unpriced(latest)).select(
        "sku_original", "tienda", "sku_id", "marca",
        "formato_raw", "precio_raw", "moneda", P.plain_number("precio_raw").alias("precio_num"))
    out = out.withColumn("precio_eur", P.convert_currency("precio_num", "moneda", rates))
    out = out.withColumn("peso_kg", P.weight_kg("formato_raw"))
    per_kilo = F.when(F.col("peso_kg") != 0, F.try_divide("precio_eur", "peso_kg"))
    return out.withColumn("precio_por_kilo", per_kilo)


def comparable_products(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """``tienda, especialidad, formato_raw, por_kilo``: each product's latest capture with its true price per kilo in euros.

    A text without a weight gives its stated price per kilo instead. Products without either are left out.
    """
    latest = normalize_products(drop_invalid_keys(raw, "sku_id"), rates)
    price = P.convert_currency(P.price_decimal_comma("precio_raw", thousands=True), F.col("moneda"), rates)
    stated = P.price_decimal_comma(F.regexp_extract("formato_raw", r"([0-9][0-9.,]*)\s*€/kg", 1), thousands=True)
    rows = latest.select("tienda", X.classify_regex("formato_raw", X.SPECIALTY_RULES, X.DEFAULT_SPECIALTY).alias("especialidad"), "formato_raw",
                         price.alias("precio"), P.weight_kg("formato_raw", unit="matched").alias("kilos"), stated.alias("por_kilo"))
    rows = rows.withColumn("por_kilo", F.when(F.col("kilos").isNull(), F.col("por_kilo")).otherwise(F.try_divide("precio", "kilos")))
    return rows.filter("precio > 0 AND por_kilo > 0").select("tienda", "especialidad", "formato_raw", "por_kilo")


def shop_price_comparison(raw: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Mean price per kilo in euros of each diet type and shop, and the shop's place among all."""
    means = comparable_products(raw, rates).groupBy("especialidad", "tienda").agg(
        F.count(F.lit(1)).alias("productos"), F.avg("por_kilo").alias("precio_kg"))
    return means.withColumn("puesto", F.rank().over(Window.partitionBy("especialidad").orderBy("precio_kg")))


def run_shop_price_comparison(spark, base_dir):
    return shop_price_comparison(captures(spark, base_dir))


def normalized_from(spark, base_dir):
    return normalize_products(captures(spark, base_dir))


def run_normalize_products(spark, base_dir):
    return normalized_from(spark, base_dir)


def unit_price_by_brand(norm: DataFrame) -> DataFrame:
    """Mean of per-row price per kilo by brand (not total price over total weight)."""
    return norm.groupBy("marca").agg(F.count(F.lit(1)).alias("filas"),
                                     F.avg("precio_por_kilo").alias("avg_precio_por_kilo"))


def run_unit_price_by_brand(spark, base_dir):
    return unit_price_by_brand(normalized_from(spark, base_dir))


def sample_products(norm: DataFrame, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Repeatable sample: a keyed hash of (seed, SKU, shop) decides, independent of partitioning."""
    return sample_rows(norm, fraction, ["sku_original", "tienda"], seed).select("sku_original", "tienda", "precio_eur")


def run_sample_products(spark, base_dir):
    return sample_products(normalized_from(spark, base_dir))


def split_products(norm: DataFrame, train: float = 0.7, seed: int = 42) -> DataFrame:
    """Keyed 70/30 split with the size of each side on every row.

    The side sizes are a two-row aggregate joined back, so no window puts a
    whole side into one task.
    """
    key = ["sku_original", "tienda"]
    sided = train_test_split(norm.select(*key), key, train, seed)
    sizes = sided.groupBy("lado").agg(F.count(F.lit(1)).alias("n_lado"))
    # At most two rows: safe to broadcast.
    return sided.join(F.broadcast(sizes), "lado").select("sku_original", "tienda", "lado", "n_lado")


def run_split_products(spark, base_dir):
    return split_products(normalized_from(spark, base_dir))


def run_shop_price_box_stats(spark, base_dir):
    return profile.box_stats(normalized_from(spark, base_dir), "tienda", "precio_eur")
