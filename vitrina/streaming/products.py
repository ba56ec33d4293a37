"""Continuous ingestion of landed product captures and a running daily price summary.

Both jobs read the landing folder as a file stream with the declared capture
schema, keep their progress in a checkpoint folder and write with per-batch
idempotence, so a restart resumes where it stopped and replays nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.prices import captured_at
from vitrina.operators.clean import By, pick_one, valid_key
from vitrina.plans.products import CLEAN_COLUMNS, clean_columns
from vitrina.schemas import PRODUCT_CAPTURES
from vitrina.streaming.versions import VersionedTable, landed, start

STREAM_COLUMNS = CLEAN_COLUMNS + ["capturado", "cargado_en"]
LATENESS = "30 days"


def capture_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed capture files as a stream, oldest files first, with the declared schema enforced."""
    return landed(spark, landing, PRODUCT_CAPTURES, files_per_batch)


def clean_stream_rows(raw: DataFrame) -> DataFrame:
    """Clean product columns plus capture and landing times, for rows with a valid key."""
    kept = raw.filter(valid_key("sku_id"))
    return clean_columns(kept, captured_at().alias("capturado"), "cargado_en").select(*STREAM_COLUMNS)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows whose key is missing or a sentinel, kept as landed."""
    return raw.filter(~valid_key("sku_id"))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/lote={batch_id:010d}"


def ingest(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
           files_per_batch: int | None = None, available_now: bool = True):
    """Start the ingestion stream: clean rows to ``table``, rejected rows to ``quarantine``.

    Each micro-batch overwrites its own ``lote=<batch id>`` folder in both
    tables, so a batch replayed after a failure replaces its earlier attempt
    instead of adding to it. Returns the started query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean_stream_rows(batch).write.mode("overwrite").parquet(_batch_path(table, batch_id))
            quarantine_rows(batch).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        finally:
            batch.unpersist()

    return start(capture_stream(spark, landing, files_per_batch), write, checkpoint, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The clean product table written by ``ingest`` (all batches)."""
    return spark.read.parquet(table).select(*STREAM_COLUMNS)


def daily_prices(rows: DataFrame, lateness: str = LATENESS, disorder: str = "0 seconds") -> DataFrame:
    """Per shop and capture day: rows, priced rows, mean, minimum and maximum raw price.

    A row counts only when its capture time is known and at most ``lateness``
    before its landing time. The watermark on capture time bounds the state to
    the same limit, plus ``disorder``: how much earlier than rows of files already
    read a new file's rows may have landed. So no counted row is ever behind it.
    """
    counted = rows.filter(F.col("capturado").isNotNull() &
                          (F.col("capturado") >= F.col("cargado_en") - F.expr(f"INTERVAL {lateness}")))
    # Watermarks need a zoned timestamp; in a UTC session the cast keeps the wall-clock day.
    counted = counted.withColumn("_evento", F.col("capturado").cast("timestamp")).withWatermark("_evento", f"{lateness} {disorder}")
    agg = counted.groupBy("tienda", F.window("_evento", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("filas"), F.count("precio_raw").alias("con_precio"),
        F.avg("precio_raw").alias("precio_medio"), F.min("precio_raw").alias("precio_min"),
        F.max("precio_raw").alias("precio_max"))
    return agg.select("tienda", F.to_date(F.col("w.start").cast("timestamp_ntz")).alias("dia"), "filas", "con_precio",
                      "precio_medio", "precio_min", "precio_max")


DAILY = T.StructType([T.StructField("tienda", T.StringType()), T.StructField("dia", T.DateType()), T.StructField("filas", T.LongType()), T.StructField("con_precio", T.LongType()),
                      *(T.StructField(n, T.DoubleType()) for n in ("precio_medio", "precio_min", "precio_max")), T.StructField("lote", T.LongType())])


def run_daily_prices(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True, disorder: str = "0 seconds"):
    """Start the daily summary stream; every batch puts the days that it updated into ``table``."""
    stored = VersionedTable(spark, table, DAILY)

    def write(batch: DataFrame, batch_id: int) -> None:
        days = stored.read().unionByName(batch.withColumn("lote", F.lit(batch_id).cast("long")))
        stored.write(pick_one(days, ["tienda", "dia"], [By("lote", descending=True)]), (stored.latest() or 0) + 1)

    rows = clean_stream_rows(capture_stream(spark, landing, files_per_batch))
    return start(daily_prices(rows, disorder=disorder), write, checkpoint, available_now, mode="update")


def current_daily_prices(spark: SparkSession, table: str) -> DataFrame:
    """The daily table as the last batch stored it."""
    return VersionedTable(spark, table, DAILY).read().drop("lote")
