"""Shops set against each other: a price index of like products, and the range that each offered lately."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.plans.products import captures, comparable_products
from vitrina.session import run_id, work_dir
from vitrina.streaming.products import clean_stream_rows


def shop_ratios(products: DataFrame) -> DataFrame:
    """``a, b, ratio, comunes`` for shops a < b with kinds in common: the mean logarithm of their price ratios, and the number of kinds.

    A kind is a diet type of one maker, the first word of the product text. Each kind is reduced to one mean price
    a shop before shops meet, so there are as many pairs as shops allow, whatever the number of products.
    """
    maker = F.lower(F.regexp_extract("formato_raw", r"(?U)^\s*(\S*)", 1))
    means = products.groupBy("especialidad", maker.alias("marca"), "tienda").agg(F.avg("por_kilo").alias("m"))
    left, right = means.select("especialidad", "marca", F.col("tienda").alias("a"), F.log("m").alias("la")), means.select("especialidad", "marca", F.col("tienda").alias("b"), F.log("m").alias("lb"))
    pairs = left.join(right, ["especialidad", "marca"]).filter("a < b")
    return pairs.groupBy("a", "b").agg(F.avg(F.col("la") - F.col("lb")).alias("ratio"), F.count(F.lit(1)).alias("comunes"))


def shop_levels(ratios: list[tuple[str, str, float]]) -> dict[str, tuple[int, float]]:
    """Each shop's group of connected shops, and its level there: the differences of levels are nearest to the given ratios."""
    group = {s: s for a, b, _ in ratios for s in (a, b)}
    for _ in group:
        for a, b, _ in ratios:
            group[a] = group[b] = min(group[a], group[b])
    shops = sorted(group)
    place = {s: i for i, s in enumerate(shops)}
    equations = np.zeros((len(ratios), len(shops)))
    for row, (a, b, _) in zip(equations, ratios):
        row[place[a]], row[place[b]] = 1.0, -1.0
    level = np.linalg.lstsq(equations, np.array([r for _, _, r in ratios]), rcond=None)[0] if ratios else []
    return {s: (place[group[s]], float(level[place[s]])) for s in shops}


def shop_price_index(raw: DataFrame) -> DataFrame:
    """How much dearer each shop is than each other one for like products: 1.1 means 10 %.

    All pairs of shops are fitted at once, so the indices agree with each other and also
    compare shops that have no kind in common. Only the table of shop pairs reaches Spark's driver.
    """
    spark = raw.sparkSession
    pairs = shop_ratios(comparable_products(raw)).collect()
    common = {frozenset((r["a"], r["b"])): r["comunes"] for r in pairs}
    levels = shop_levels([(r["a"], r["b"], r["ratio"]) for r in pairs])
    rows = [(a, b, float(np.exp(va - vb)), common.get(frozenset((a, b)), 0)) for a, (ga, va) in levels.items() for b, (gb, vb) in levels.items() if a != b and ga == gb]
    return spark.createDataFrame(rows, "tienda string, base string, indice double, comunes bigint")


def run_shop_price_index(spark, base_dir):
    return shop_price_index(captures(spark, base_dir))


# ---------------------------------------------------------------- daily summaries that can be merged

#: Sizes of the sketches: a distinct count is off by about 1.6 %, a median's rank by about 0.7 %.
DISTINCT_BITS, QUANTILE_SIZE = 12, 400


def daily_summaries(rows: DataFrame) -> DataFrame:
    """One small summary per shop and capture day: rows, and sketches of the products and prices."""
    return rows.groupBy("tienda", F.to_date("capturado").alias("dia")).agg(
        F.count(F.lit(1)).alias("filas"), F.count("precio_raw").alias("con_precio"), F.hll_sketch_agg("sku_id", F.lit(DISTINCT_BITS)).alias("productos"),
        F.kll_sketch_agg_double("precio_raw", F.lit(QUANTILE_SIZE)).alias("precios"))


def rolling_assortment(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Rows, distinct products and median price of each shop and day over the last ``days`` days, from the summaries alone.

    Each summary is passed on to the days that look back on it, and merged there.
    """
    looks_back = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    passed = summaries.select("*", looks_back.alias("_k")).withColumn("dia", F.date_add("dia", F.col("_k")))
    wanted = summaries.select("tienda", "dia")
    merged = passed.join(wanted, ["tienda", "dia"], "left_semi").groupBy("tienda", "dia").agg(
        F.sum("filas").alias("filas"), F.sum("con_precio").alias("n"), F.hll_union_agg("productos").alias("productos"), F.kll_merge_agg_double("precios").alias("precios"))
    median = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("precios", F.lit(0.5)))
    return merged.select("tienda", "dia", "filas", F.hll_sketch_estimate("productos").alias("skus_aprox"), median.alias("precio_mediano"))


def run_rolling_shop_assortment(spark, base_dir):
    """Stores one summary per shop and day and answers every range of 28 days from the stored table."""
    path = work_dir(spark, "daily_assortment", run_id())
    daily_summaries(clean_stream_rows(captures(spark, base_dir)).filter("capturado IS NOT NULL")).write.parquet(path)
    return rolling_assortment(spark.read.parquet(path))
