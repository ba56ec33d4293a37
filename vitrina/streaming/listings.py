"""Streams of captured rental records: the consolidated table kept current, and alerts on listings.

The records may land in any number of files. Folders named in the arguments belong to one checkpoint: start
with new ones when you start from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.prices import CAPTURE_FORMAT, captured_at
from vitrina.plans.rentals import PRICE_FLOOR, consolidate, latest_copies
from vitrina.schemas import RENTAL_RECORD
from vitrina.streaming.versions import VersionedTable, landed, start


def upsert_listings(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream that merges landed records into the consolidated table; returns the started query.

    After every batch the stored table equals a consolidation of all records so far: links whose latest copy is
    unpriced are deleted from it. The latest copies themselves, unpriced ones included, are kept beside it, so an older
    priced copy that lands late can't bring a listing back. Merging a record twice changes nothing.
    """
    copies, published = _copies(spark, table), _published(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        number = (copies.latest() or 0) + 1
        copies.write(latest_copies(copies.read().unionByName(batch)), number)
        published.write(consolidate(copies.read()), number)

    return start(landed(spark, landing, RENTAL_RECORD, files_per_batch), write, checkpoint, available_now)


def _copies(spark: SparkSession, table: str) -> VersionedTable:
    return VersionedTable(spark, f"{table.rstrip('/')}/copias", RENTAL_RECORD)


def _published(spark: SparkSession, table: str) -> VersionedTable:
    return VersionedTable(spark, f"{table.rstrip('/')}/vigentes", RENTAL_RECORD)


def current_listings(spark: SparkSession, table: str) -> DataFrame:
    """The consolidated table as the last batch stored it."""
    return _published(spark, table).read()


# ---------------------------------------------------------------- alerts

ALERT = T.StructType([T.StructField("enlace", T.StringType()), T.StructField("tipo", T.StringType()), T.StructField("fecha", T.StringType()),
                      T.StructField("precio_anterior", T.DoubleType()), T.StructField("precio", T.DoubleType())])
#: What is remembered of a listing: its last judged capture, its last priced one, and captures that are not judged yet.
MEMORY = T.StructType([T.StructField("enlace", T.StringType()), T.StructField("fecha", T.StringType()), T.StructField("precio", T.DoubleType()),
                       T.StructField("juzgada", T.BooleanType()), T.StructField("cerrada", T.BooleanType())])


def judge_captures(memory: DataFrame, batch: DataFrame, days: int = 30, closing: bool = False) -> tuple[DataFrame, DataFrame]:
    """Alerts that a batch of records raises, and what to remember for the next batch.

    ``baja``: a capture is priced below the listing's previous priced capture. This is judged once a later capture of any
    listing has landed, as records of one moment may be spread over batches; with ``closing``, at once. ``sin_ver``: the
    listing was not captured again within ``days`` days, although later captures have landed.
    """
    priced = F.max(F.when(F.col("precio") > PRICE_FLOOR, F.col("precio")))
    fresh = batch.groupBy("enlace", "fecha_extraccion").agg(priced.alias("precio")).withColumnRenamed("fecha_extraccion", "fecha")
    rows = memory.unionByName(fresh, allowMissingColumns=True)
    rows = rows.groupBy("enlace", "fecha").agg(F.max("precio").alias("precio"), *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("juzgada", "cerrada")])
    # The latest moment seen so far, as text and among readable times. Every listing's last capture is remembered, so it is among the rows.
    latest = rows.agg(F.max("fecha").alias("_ahora"), F.max(captured_at("fecha")).alias("_hora"))
    final = F.lit(True) if closing else F.col("juzgada") | (F.col("fecha") < F.col("_ahora"))
    rows = rows.crossJoin(F.broadcast(latest)).withColumn("_t", captured_at("fecha")).withColumn("_final", final)
    own = Window.partitionBy("enlace").orderBy("fecha")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    by_time = Window.partitionBy("enlace", F.col("_t").isNull()).orderBy("_t")
    gone = F.col("_t") + F.expr(f"INTERVAL {days} DAYS")
    rows = rows.withColumns({"_antes": F.last("precio", ignorenulls=True).over(before), "_luego": F.lead("_t").over(by_time), "_gone": gone})
    cut = F.col("_final") & ~F.col("juzgada") & (F.col("precio") < F.col("_antes"))
    unseen = F.coalesce(~F.col("cerrada") & (F.col("_gone") < F.col("_hora")) & (F.col("_luego").isNull() | (F.col("_luego") > F.col("_gone"))), F.lit(False))
    alerts = rows.select("enlace", F.array_compact(F.array(
        F.when(cut, F.struct(F.lit("baja").alias("tipo"), F.col("fecha").alias("fecha"), F.col("_antes").alias("precio_anterior"), F.col("precio").alias("precio"))),
        F.when(unseen, F.struct(F.lit("sin_ver").alias("tipo"), F.date_format("_gone", CAPTURE_FORMAT).alias("fecha"), F.lit(None).cast("double").alias("precio_anterior"), F.lit(None).cast("double").alias("precio"))))).alias("_a"))
    alerts = alerts.select("enlace", F.inline("_a")).select(*ALERT.fieldNames())
    last_priced = F.max(F.when(F.col("_final") & F.col("precio").isNotNull(), F.col("fecha"))).over(Window.partitionBy("enlace"))
    last_seen = F.max("_t").over(Window.partitionBy("enlace"))
    kept = rows.withColumns({"_p": last_priced, "_s": last_seen}).filter(~F.col("_final") | (F.col("fecha") == F.col("_p")) | (F.col("_t") == F.col("_s")))
    kept = kept.select("enlace", "fecha", "precio", F.col("_final").alias("juzgada"), (F.col("cerrada") | unseen | F.col("_luego").isNotNull()).alias("cerrada"))
    return alerts, kept


def watch_listings(spark: SparkSession, landing: str, alerts: str, memory: str, checkpoint: str, days: int = 30,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream that appends rent cuts and vanished listings to the alert table; returns the started query.

    Records must land in the order of their ``fecha_extraccion``, in any number of files and with records of one moment in several
    of them. Each batch writes its alerts to a folder of its own, and a replayed batch starts from the same memory and
    replaces that folder, so every alert is in the table once.
    """
    remembered = VersionedTable(spark, memory, MEMORY)

    def write(batch: DataFrame, batch_id: int) -> None:
        raised, kept = judge_captures(remembered.read(before=batch_id), batch, days)
        raised.write.mode("overwrite").parquet(f"{alerts.rstrip('/')}/lote={batch_id:010d}")
        remembered.write(kept, batch_id)

    return start(landed(spark, landing, RENTAL_RECORD, files_per_batch), write, checkpoint, available_now)


def current_alerts(spark: SparkSession, alerts: str, memory: str) -> DataFrame:
    """The alert table, and the rent cuts of the latest moment, which the stream has not judged for good yet."""
    latest, _ = judge_captures(VersionedTable(spark, memory, MEMORY).read(), spark.createDataFrame([], RENTAL_RECORD), closing=True)
    return spark.read.schema(ALERT).parquet(alerts).select(*ALERT.fieldNames()).unionByName(latest.filter("tipo = 'baja'"))
