"""Listings of one flat on several portals, found by how telling their agreements are.

Links differ from portal to portal, and each portal rewrites titles, rounds areas and adds its fee.
So pairs of listings are weighed as evidence:

1. Candidate pairs agree on one of three sets of details, prices and areas being near, not equal.
2. Each pair is reduced to a pattern of agreement levels. How often each level occurs by chance is
   counted on random pairs. How often it occurs among pairs of one flat is estimated from the candidates
   by expectation-maximisation. Nothing is labelled.
3. A pair's weight is the logarithm of these odds. Agreement on a rare title weighs more than on a common one.
4. Two listings are linked if the odds favour it and neither has a better partner on the other's portal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.dbscan import connected_components
from vitrina.operators.rank import global_rank
from vitrina.schemas import AMENITIES
from vitrina.session import materialize

#: Relative price difference, and area in square metres, within which candidates are sure to meet.
PRICE_STEP, AREA_STEP = 0.06, 3
LEVELS = ["titulo", "precio", "m2", "dormitorios", "banos", "estacionamiento", "servicios", "ubicacion"]
ODDS = 3.0


def _details(listings: DataFrame) -> DataFrame:
    """What takes part in comparisons: long texts become hashes, and titles get their number of uses."""
    title = F.xxhash64(F.regexp_replace(F.trim(F.lower("titulo")), r"(?U)\s+", " "))
    rows = listings.select("enlace", F.substring_index(F.regexp_replace("enlace", "^[a-z]+://", ""), "/", 1).alias("host"), title.alias("titulo"),
                           F.xxhash64(F.nullif(F.trim(F.lower("ubicacion")), F.lit("sin ubicación"))).alias("lugar"), F.col("ubicacion").isNotNull().alias("situada"),
                           F.log("precio").alias("precio"), "m2", "dormitorios", "banos", "estacionamiento", F.concat(*[(F.col(a) > 0).cast("int").cast("string") for a in AMENITIES]).alias("servicios"))
    uses = rows.groupBy("titulo").agg(F.count(F.lit(1)).alias("usos"))
    return rows.join(uses, "titulo")


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of listings on different hosts that share the details of one of three sets."""
    near = lambda cell: F.array(cell, cell + 1)
    price, area = near(F.floor(F.col("precio") / PRICE_STEP)), near(F.floor(F.col("m2") / AREA_STEP))
    rooms = ["dormitorios", "banos", "estacionamiento"]
    known = lambda keys: F.when(F.col("m2") > 0, keys).otherwise(F.array().cast("array<bigint>"))
    keys = F.concat(F.transform(price, lambda p: F.xxhash64(F.lit(1), "titulo", *rooms, "servicios", p)),
                    known(F.transform(area, lambda m: F.xxhash64(F.lit(2), "titulo", *rooms, m))),
                    known(F.flatten(F.transform(price, lambda p: F.transform(area, lambda m: F.xxhash64(F.lit(3), *rooms, "servicios", p, m))))))
    posted = rows.select(F.explode(keys).alias("clave"), F.struct(*rows.columns).alias("l"))
    a, b = posted.withColumnRenamed("l", "a"), posted.withColumnRenamed("l", "b")
    return a.join(b, "clave").filter("a.enlace < b.enlace AND a.host <> b.host").drop("clave").dropDuplicates(["a", "b"])


def chance_pairs(rows: DataFrame, n: int) -> DataFrame:
    """About ``n`` random pairs ``a, b`` of listings on different hosts: two hashes deal each listing to two of ``n`` places."""
    place = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "enlace"), F.lit(max(n, 1))).alias("_p")
    a, b = [rows.select(place(seed), F.struct(*rows.columns).alias(name)) for seed, name in ((1, "a"), (2, "b"))]
    return a.join(b, "_p").filter("a.host <> b.host").drop("_p")


def with_levels(pairs: DataFrame) -> DataFrame:
    """``pairs`` with one agreement level for each of ``LEVELS``, 0 being the closest."""
    def steps(value, *limits):
        out = F.lit(len(limits))
        for i, limit in reversed(list(enumerate(limits))):
            out = F.when(value <= limit, F.lit(i)).otherwise(out)
        return out

    unlike = lambda c: (F.col(f"a.{c}") != F.col(f"b.{c}")).cast("int")
    area = F.when((F.col("a.m2") > 0) & (F.col("b.m2") > 0), steps(F.abs(F.col("a.m2") - F.col("b.m2")), 0, 1, 4)).when((F.col("a.m2") > 0) | (F.col("b.m2") > 0), 5).otherwise(4)
    place = F.when(F.col("a.situada") & F.col("b.situada"), unlike("lugar")).otherwise(2)
    levels = {"titulo": unlike("titulo"), "precio": steps(F.abs(F.col("a.precio") - F.col("b.precio")), 0.001, 0.01, 0.035, 0.08), "m2": area, "ubicacion": place,
              "dormitorios": unlike("dormitorios"), "banos": unlike("banos"), "estacionamiento": unlike("estacionamiento"), "servicios": unlike("servicios")}
    return pairs.select("a", "b", *[levels[n].cast("int").alias(n) for n in LEVELS])


def agreement_weights(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """For each pattern, the logarithm of the odds of its levels (their sum over the details), and the belief that such a pair is of one flat.

    ``counts`` are the candidate pairs of each pattern and ``chance`` the random ones, which give the levels' frequencies
    among pairs of different flats. Details are taken to agree independently of each other within pairs of one flat.
    """
    width = int(patterns.max()) + 1
    hot = patterns[:, :, None] == np.arange(width)
    used = hot.any(axis=0)

    def frequencies(n):
        seen = (hot * n[:, None, None]).sum(axis=0) + 0.5 * used
        return np.where(used, seen / seen.sum(axis=1, keepdims=True), 1.0)

    other, belief = frequencies(chance), np.ones(len(patterns))
    for _ in range(rounds):
        same = frequencies(counts * belief)
        share = np.clip((counts * belief).sum() / max(counts.sum(), 1.0), 1e-6, 0.99)
        weight = (hot * (np.log(same) - np.log(other))).sum(axis=(1, 2))
        # Other candidates agree on much as well, or they wouldn't be candidates: half the usual weight is no evidence yet.
        typical = (counts * belief * weight).sum() / max((counts * belief).sum(), 1e-9)
        belief = share / (share + (1 - share) * np.exp(np.clip(typical / 2 - weight, -50, 50)))
    return weight, belief


def same_flat_groups(listings: DataFrame, odds: float = ODDS) -> DataFrame:
    """``enlace, grupo`` of every listing: the smallest link among the listings of its flat.

    ``listings`` has one row per link. A group holds one listing of each host at most. Without any likely partner a listing is its own group.
    """
    spark = listings.sparkSession
    rows = materialize(_details(listings))
    n = rows.count()
    pairs = materialize(with_levels(candidate_pairs(rows)))
    # One row for each pattern of levels: a few thousand at most.
    counted = pairs.select(*LEVELS, F.lit(1).alias("c"), F.lit(0).alias("r")).unionByName(with_levels(chance_pairs(rows, n)).select(*LEVELS, F.lit(0).alias("c"), F.lit(1).alias("r")))
    patterns = counted.groupBy(*LEVELS).agg(F.sum("c").alias("c"), F.sum("r").alias("r")).toPandas()
    if not len(patterns):
        return listings.select("enlace", F.col("enlace").alias("grupo"))
    levels, chance = patterns[LEVELS].to_numpy(np.int64), patterns["r"].to_numpy(np.float64)
    weight, belief = agreement_weights(levels, patterns["c"].to_numpy(np.float64), chance)
    patterns["peso"] = weight + np.log(max((patterns["c"] * belief).sum(), 1.0) / (n * n / 2))
    weights = spark.createDataFrame(patterns[[*LEVELS, "peso"]], ", ".join(f"{c} int" for c in LEVELS) + ", peso double")
    usual = max(chance[levels[:, 0] == 0].sum(), 1.0) / max(chance.sum(), 1.0)
    rarity = F.when(F.col("titulo") == 0, F.log(F.lit(usual * n) / F.col("a.usos"))).otherwise(0.0)
    rated = pairs.join(F.broadcast(weights), LEVELS).select(F.col("a.enlace").alias("a"), F.col("b.enlace").alias("b"), F.col("a.host").alias("ha"), F.col("b.host").alias("hb"),
                                                            (F.col("peso") + rarity).alias("peso"), F.abs(F.col("a.precio") - F.col("b.precio")).alias("lejos"))
    links = mutual_best(rated.filter(F.col("peso") > float(np.log(odds))))
    return _one_per_host(listings.select("enlace"), materialize(links))


def mutual_best(rated: DataFrame) -> DataFrame:
    """Pairs of which neither side has a better partner on the other's host; ``only`` marks those with no better partner anywhere."""
    swapped = rated.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("hb").alias("ha"), F.col("ha").alias("hb"), "peso", "lejos")
    order = [F.desc("peso"), "lejos", F.least("a", "b"), F.greatest("a", "b")]
    first = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order)) == 1
    both = rated.unionByName(swapped).withColumns({"there": first("a", "hb"), "anywhere": first("a")}).filter("there")
    ends = both.groupBy(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).agg(
        F.count(F.lit(1)).alias("k"), F.min("anywhere").alias("only"), F.min_by("ha", "a").alias("ha"), F.min_by("hb", "a").alias("hb"))
    return ends.filter("k = 2").select(F.col("x").alias("a"), F.col("y").alias("b"), "ha", "hb", "only")


def _one_per_host(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of linked listings; where one would hold a host twice, only mutual best pairs stay together."""
    ends = F.array(F.struct(F.col("a").alias("enlace"), F.col("ha").alias("host")), F.struct(F.col("b").alias("enlace"), F.col("hb").alias("host")))
    # Numbered in the order of their links, so the smallest number is the smallest link.
    linked = global_rank(links.select(F.explode(ends).alias("n")).select("n.*").distinct(), [F.col("enlace")], "node")
    number = linked.select("enlace", "node")
    edges = links.join(number.toDF("a", "src"), "a").join(number.toDF("b", "dst"), "b").select("src", "dst")
    groups = linked.join(connected_components(number.select("node"), edges), "node")
    mixed = groups.groupBy("label", "host").agg(F.count(F.lit(1)).alias("k")).filter("k > 1").select("label", F.lit(True).alias("mixed")).distinct()
    pairs = links.filter("only").select(F.explode(F.array("a", "b")).alias("enlace"), F.least("a", "b").alias("pair"))
    named = groups.join(number.toDF("first", "label"), "label").join(mixed, "label", "left").join(pairs, "enlace", "left")
    named = named.select("enlace", F.when(F.col("mixed"), F.col("pair")).otherwise(F.col("first")).alias("grupo"))
    return nodes.join(named, "enlace", "left").select("enlace", F.coalesce("grupo", "enlace").alias("grupo"))
