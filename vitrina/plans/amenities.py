"""What amenities go with: the rent they add to an otherwise equal flat, and which are offered together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import text as X
from vitrina.operators.clean import price_band
from vitrina.plans.rentals import consolidated_from
from vitrina.schemas import AMENITIES

ALL_AMENITIES = sorted([*AMENITIES, "estacionamiento"])


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> dict[str, float]:
    """Coefficients of the linear model of ``target`` with a constant, over all rows.

    The rows are read twice: for the means, and for the sums of products around them, which keeps the sums
    exact enough for large values. Only those sums, one for each pair of features, reach Spark's driver.
    Features that are constant get no coefficient; of features that determine each other, the
    smallest coefficients are given.
    """
    names = [target, *features]
    means = df.agg(*[F.avg(n).alias(n) for n in names]).first()
    if means[target] is None:
        return {}
    around = df.select(*[(F.col(n) - F.lit(float(means[n]))).alias(n) for n in names])
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    row = around.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a} {b}") for a, b in pairs]).first()
    sums = {frozenset(p): row[f"{p[0]} {p[1]}"] for p in pairs}
    varied = [f for f in features if sums[frozenset([f])] > 1e-9 * max(1.0, abs(means[f]))]
    scale = np.array([np.sqrt(sums[frozenset([f])]) for f in varied])
    if not varied:
        return {}
    products = np.array([[sums[frozenset((a, b))] for b in varied] for a in varied]) / np.outer(scale, scale)
    with_target = np.array([sums[frozenset((f, target))] for f in varied]) / scale
    found = np.linalg.lstsq(products, with_target, rcond=1e-10)[0] / scale
    return dict(zip(varied, found.tolist()))


def adjusted_amenity_rents(listings: DataFrame, amenities: Sequence[str] = ALL_AMENITIES) -> DataFrame:
    """Per amenity: listings with and without it, what it adds to the rent of an equal flat, and the plain difference of mean rents.

    Equal means: same area, rooms, city and other amenities. Listings with unknown area or rooms, or a rent out of
    the usual band, don't count. An amenity that all or none have gets no effect.
    """
    known = price_band(listings, "precio").filter("m2 > 0 AND dormitorios > 0 AND banos > 0")
    city = X.classify_contains("ubicacion", X.LOWER_CITY_RULES, X.OTHER_ZONES)
    cities = {f"_ciudad{i}": name for i, (_, name) in enumerate(X.LOWER_CITY_RULES)}
    rows = known.select("precio", *[F.col(c).cast("double").alias(c) for c in ("m2", "dormitorios", "banos")],
                        *[(city == name).cast("double").alias(c) for c, name in cities.items()],
                        *[F.coalesce((F.col(a) > 0).cast("double"), F.lit(0.0)).alias(a) for a in amenities])
    effects = least_squares(rows, "precio", ["m2", "dormitorios", "banos", *cities, *amenities])
    stats = []
    for a in amenities:
        has, price = F.col(a) > 0, F.col("precio")
        stats.append(F.struct(F.lit(a).alias("amenidad"), F.count_if(has).alias("con"), F.count_if(~has).alias("sin"), F.lit(effects.get(a)).cast("double").alias("efecto"),
                              (F.avg(F.when(has, price)) - F.avg(F.when(~has, price))).alias("diferencia")))
    return rows.agg(F.array(*stats).alias("_a")).select(F.inline("_a"))


def run_adjusted_amenity_rents(spark, base_dir):
    return adjusted_amenity_rents(consolidated_from(spark, base_dir))


def frequent_sets(df: DataFrame, items: Sequence[str], value: str, least: float = 0.01) -> DataFrame:
    """Every set of items that at least a share ``least`` of all rows have in full.

    Returns ``items`` (sorted array), ``n``, ``support``, ``mean`` (of ``value``) and ``lift``: support against that of independent
    items. Rows are first counted by their exact combination, so the sets are made from a table
    of at most 2^k rows, for k items, and not from each row.
    """
    has = F.array_compact(F.array(*[F.when(F.col(i) > 0, F.lit(i)) for i in sorted(items)]))
    exact = df.select(has.alias("items"), F.col(value).alias("_v")).groupBy("items").agg(F.count(F.lit(1)).alias("n"), F.count("_v").alias("k"), F.sum("_v").alias("total"))
    subsets = F.aggregate("items", F.array(F.array().cast("array<string>")), lambda sets, i: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, i))))
    sets = exact.select(F.explode(subsets).alias("items"), "n", "k", "total").groupBy("items").agg(*[F.sum(c).alias(c) for c in ("n", "k", "total")])
    # The empty set stands for all rows; together with the single items it gives at most k + 1 rows.
    base = sets.filter(F.size("items") <= 1).agg(F.map_from_entries(F.collect_list(F.struct(F.array_join("items", "").alias("i"), "n"))).alias("_own"))
    rows = sets.filter(F.size("items") > 0).crossJoin(F.broadcast(base)).withColumn("support", F.col("n") / F.col("_own")[""])
    chance = F.aggregate("items", F.lit(1.0), lambda p, i: p * (F.col("_own")[i] / F.col("_own")[""]))
    lift = F.when(F.size("items") == 1, F.lit(1.0)).otherwise(F.col("support") / chance)
    return rows.filter(F.col("support") >= least).select("items", "n", "support", (F.col("total") / F.nullif("k", F.lit(0))).alias("mean"), lift.alias("lift"))


def amenity_combinations(listings: DataFrame, least: float = 0.01) -> DataFrame:
    """Amenities that listings offer together, with the mean rent of each combination."""
    found = frequent_sets(listings, ALL_AMENITIES, "precio", least)
    return found.select(F.array_join("items", "+").alias("amenidades"), F.col("n").alias("cantidad"), F.col("support").alias("soporte"),
                        F.col("mean").alias("precio_prom"), F.col("lift").alias("realce"))


def run_amenity_combinations(spark, base_dir):
    return amenity_combinations(consolidated_from(spark, base_dir))
