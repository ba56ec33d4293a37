"""Books, laptops and clothes: pound-price loading and the price rankings over it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import prices as P
from vitrina.functions import text as X
from vitrina.operators.rank import top_n
from vitrina.session import work_dir
from vitrina.sources.sinks import append_collection
from vitrina.sources.tables import read_table

log = logging.getLogger(__name__)

ITEM_COLUMNS = ["identificador", "valor", "categoria", "fuente", "grupo", "fecha_captura"]


def parse_items(raw: DataFrame) -> DataFrame:
    """Every catalogue row with ``valor`` parsed from the pound price (NULL when rejected)."""
    return raw.withColumn("valor", P.price_decimal_point("precio_texto"))


def loaded_items(raw: DataFrame, columns: Sequence[str] = ITEM_COLUMNS) -> DataFrame:
    """Accepted rows: a plain decimal pound price once '£' and ',' are removed."""
    return load_with_rejects(parse_items(raw), columns)[0]


def load_with_rejects(parsed: DataFrame, columns: Sequence[str] = ITEM_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into accepted items and rejects that keep their raw text."""
    return parsed.filter(F.col("valor").isNotNull()).select(*columns), parsed.filter(F.col("valor").isNull()).drop("valor")


def publish_items(raw: DataFrame, items_path: str, rejects_path: str,
                  columns: Sequence[str] = ITEM_COLUMNS) -> tuple[DataFrame, dict]:
    """Append accepted rows to the item table and rejects to their own table; count both.

    Both sides are counted and written from one cached parse, so the captures
    are read once.
    """
    parsed = parse_items(raw).persist()
    try:
        counts = parsed.agg(F.count("valor").alias("cargados"), F.count_if(F.col("valor").isNull()).alias("fallidos")).first().asDict()
        good, bad = load_with_rejects(parsed, columns)
        append_collection(good, items_path)
        append_collection(bad, rejects_path)
    finally:
        parsed.unpersist()
    log.info("catalogue items: %(cargados)d loaded, %(fallidos)d rejected", counts)
    return loaded_items(raw, columns), counts


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_items")


def run_load_catalog_items(spark, base_dir):
    out, _ = publish_items(catalog(spark, base_dir), work_dir(spark, "catalog_items_loaded"),
                           work_dir(spark, "catalog_items_rejected"))
    return out


def category_summary(items: DataFrame) -> DataFrame:
    """Items and average, minimum and maximum price per category, over every loaded row."""
    return items.groupBy("categoria").agg(
        F.count("identificador").alias("cantidad"), F.avg("valor").alias("precio_promedio"),
        F.min("valor").alias("precio_minimo"), F.max("valor").alias("precio_maximo"))


def run_category_summary(spark, base_dir):
    return category_summary(loaded_items(catalog(spark, base_dir)))


def brand_price_ranking(items: DataFrame, floor: float, category: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows kept and average price per brand (the title's first word) over items priced above ``floor``."""
    kept = items.filter(F.col("valor") > F.lit(floor))
    if category is not None:
        kept = kept.filter(F.col("categoria") == F.lit(category))
    kept = kept.withColumn("marca", X.brand_from_title("identificador"))
    return kept, kept.groupBy("marca").agg(F.avg("valor").alias("precio_promedio"),
                                           F.count(F.lit(1)).alias("productos"))


def run_laptop_brand_ranking(spark, base_dir):
    _, ranking = brand_price_ranking(loaded_items(catalog(spark, base_dir)), 100, "Laptops")
    return ranking


def run_clothes_brand_ranking(spark, base_dir):
    kept, ranking = brand_price_ranking(loaded_items(catalog(spark, base_dir)), 5, "Ropa")
    total = kept.select(F.count(F.lit(1))).scalar()
    return ranking.withColumn("total_procesados", total)


def top_priced_items(items: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("valor").desc_nulls_last(), F.col("identificador").asc_nulls_last(),
             F.col("fecha_captura").asc_nulls_last(), F.col("fuente").asc_nulls_last()]
    out = top_n(items, order, n, rank="rango")
    return out.select(F.col("rango").cast("int"), "identificador", "valor", "categoria", "fuente", "fecha_captura")


def run_top_priced_items(spark, base_dir):
    return top_priced_items(loaded_items(catalog(spark, base_dir)))
