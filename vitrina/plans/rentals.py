"""Rental listings: consolidation of the capture teams' records and the rent reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import prices as P
from vitrina.functions import text as X
from vitrina.operators.clean import By, pick_one
from vitrina.schemas import AMENITIES, RENTAL_RECORD
from vitrina.session import work_dir
from vitrina.sources.sinks import read_csv, replace_collection, write_csv
from vitrina.sources.tables import read_table

log = logging.getLogger(__name__)

RECORD_COLUMNS = [f.name for f in RENTAL_RECORD.fields]
EXPECTED_TEAMS = ["equipo_avisos", "equipo_fichas", "equipo_portal_1", "equipo_portal_2", "equipo_portal_3"]
# Preference among copies of one link: latest capture, then highest price, then team name.
LATEST_COPY = [By("fecha_extraccion", descending=True), By("precio", descending=True), By("responsable")]
PRICE_FLOOR = 1000.0


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rental_records")


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; absent columns become NULL."""
    if not frames:
        raise ValueError("no sources given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def source_coverage(recs: DataFrame, expected: Sequence[str] = EXPECTED_TEAMS) -> DataFrame:
    """Rows per expected team, also for teams that delivered nothing (``vacio``)."""
    spark = recs.sparkSession
    teams = spark.createDataFrame([(t,) for t in expected], "responsable string")
    counts = recs.groupBy("responsable").agg(F.count(F.lit(1)).alias("filas"))
    # The expected list is a parameter: small by construction.
    out = F.broadcast(teams).join(counts, "responsable", "left")
    out = out.select("responsable", F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas"))
    return out.withColumn("vacio", F.col("filas") == 0)


def run_source_coverage(spark, base_dir):
    return source_coverage(records(spark, base_dir))


def latest_copies(recs: DataFrame) -> DataFrame:
    """One record per link, priced or not: latest copy, then highest price, then team."""
    return pick_one(recs.select(*RECORD_COLUMNS), ["enlace"], LATEST_COPY)


def consolidate(recs: DataFrame) -> DataFrame:
    """One record per link: latest copy, then highest price, then team; then drop unpriced links.

    The price filter runs after the choice, so a voided latest copy removes the
    listing instead of letting an older priced copy through.
    """
    kept = latest_copies(recs).filter(F.col("precio") > PRICE_FLOOR)
    return kept.withColumn("ubicacion", X.normalize_location("ubicacion")).select(*RECORD_COLUMNS)


def consolidate_listings(frames: Sequence[DataFrame], target: str, expected: Sequence[str] = EXPECTED_TEAMS) -> tuple[DataFrame, int]:
    """The consolidation job: coverage warning, union, dedupe, filter, normalise, overwrite.

    ``expected`` only serves the report of rows per team and the warning; rows of
    other teams are published too. Fails only when every source is empty. Returns
    the published table and its row count (observed during the write).
    """
    recs = union_sources(frames)
    coverage = source_coverage(recs, expected).collect()
    log.info("rental records: %s", ", ".join(f"{r.responsable} {r.filas}" for r in coverage))
    missing = [r.responsable for r in coverage if r.vacio]
    if missing:
        log.warning("no rental records from: %s", ", ".join(missing))
    if recs.isEmpty():
        raise ValueError("every capture team is empty; nothing to consolidate")
    obs = Observation("consolidated")
    replace_collection(consolidate(recs).observe(obs, F.count(F.lit(1)).alias("filas")), target)
    n = obs.get["filas"]
    log.info("consolidated listings: %d rows", n)
    return recs.sparkSession.read.schema(RENTAL_RECORD).parquet(target), n


def run_consolidate_listings(spark, base_dir):
    out, _ = consolidate_listings([records(spark, base_dir)], work_dir(spark, "consolidated_listings"))
    return out


def consolidated_from(spark, base_dir):
    return consolidate(records(spark, base_dir))


def duplicate_listing_conflicts(recs: DataFrame) -> DataFrame:
    """Links seen more than once whose copies disagree in any column.

    Exact copies are collapsed first, so the per-link step sees one row per
    distinct version.
    """
    versions = recs.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_link = versions.groupBy("enlace").agg(
        F.sum("_n").alias("copias"), F.count_distinct("responsable").alias("equipos"),
        F.min("precio").alias("precio_min"), F.max("precio").alias("precio_max"),
        F.max(F.col("precio") == 0.0).alias("con_cero"), F.count(F.lit(1)).alias("versiones"))
    out = per_link.filter((F.col("copias") >= 2) & (F.col("versiones") > 1))
    return out.select("enlace", F.col("copias").cast("bigint"), F.col("equipos").cast("bigint"), "precio_min",
                      "precio_max", "con_cero", F.col("versiones").cast("bigint"))


def run_duplicate_listing_conflicts(spark, base_dir):
    return duplicate_listing_conflicts(records(spark, base_dir))


def amenity_impact(listings: DataFrame, city: F.Column, flags: Sequence[str] = AMENITIES, all_label: str = "Todas") -> DataFrame:
    """Count and mean price per amenity value, per city and over every row, in one pass."""
    long = listings.select(city.alias("ciudad"), "precio", *flags).unpivot(
        ["ciudad", "precio"], list(flags), "amenidad", "valor")
    agg = long.groupingSets([["ciudad", "amenidad", "valor"], ["amenidad", "valor"]], "ciudad", "amenidad", "valor").agg(
        F.grouping("ciudad").alias("_g"), F.count(F.lit(1)).alias("cantidad"), F.avg("precio").alias("precio_prom"))
    return agg.select(F.when(F.col("_g") == 1, F.lit(all_label)).otherwise(F.col("ciudad")).alias("ciudad"),
                      "amenidad", F.col("valor").cast("bigint"), "cantidad", "precio_prom")


def run_amenity_impact_consolidated(spark, base_dir):
    cons = consolidated_from(spark, base_dir)
    city = X.classify_contains("ubicacion", X.LOWER_CITY_RULES, X.OTHER_ZONES)
    return amenity_impact(cons, city)


REPORTS = [
    ("dormitorios", ["dormitorios"]),
    ("banos", ["banos"]),
    ("estacionamiento", ["estacionamiento"]),
    ("ciudad", ["ciudad"]),
    ("ciudad+dormitorios", ["ciudad", "dormitorios"]),
    ("ciudad+banos", ["ciudad", "banos"]),
    ("ciudad+estacionamiento", ["ciudad", "estacionamiento"]),
]


def price_report(df: DataFrame, price: str = "precio", reports=REPORTS) -> DataFrame:
    """Several count-and-average reports over one scan, as grouping sets.

    Each output row names its report; columns outside that report's grouping
    are NULL.
    """
    dims = ["ciudad", "dormitorios", "banos", "estacionamiento"]
    sets = [cols for _, cols in reports]
    agg = df.groupingSets(sets, *dims).agg(
        F.grouping_id(*dims).alias("_gid"), F.count(F.lit(1)).alias("cantidad"), F.avg(price).alias("precio_prom"))
    name = F.lit(None).cast("string")
    for rname, cols in reports:
        gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in cols)
        name = F.when(F.col("_gid") == gid, F.lit(rname)).otherwise(name)
    return agg.select(name.alias("reporte"), *dims, "cantidad", "precio_prom",
                      P.format_money("precio_prom").alias("precio_promedio"))


def rental_price_report(recs: DataFrame, lo: float = 150000, hi: float = 1500000) -> DataFrame:
    band = recs.filter(F.col("precio").between(lo, hi))
    band = band.withColumn("ciudad", X.classify_contains("ubicacion", X.REPORT_CITY_RULES, X.OTHER_ZONES))
    return price_report(band)


def run_rental_price_report(spark, base_dir):
    return rental_price_report(records(spark, base_dir))


def export_csv(listings: DataFrame, path: str) -> DataFrame:
    """Write listings as a CSV folder with header and read them back with the declared schema.

    Empty strings come back as NULL, the one change a CSV round trip makes.
    """
    write_csv(listings.select(*RECORD_COLUMNS), path)
    back = read_csv(listings.sparkSession, path, RENTAL_RECORD)
    return back.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.typeName() == "string"
                         else F.col(f.name) for f in RENTAL_RECORD.fields])


def run_export_rentals_csv(spark, base_dir):
    return export_csv(consolidated_from(spark, base_dir), work_dir(spark, "rentals_csv"))
