"""Sinks: replace or append a collection, CSV export and Parquet hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_collection(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                       partition_by: list[str] | None = None) -> None:
    """Replace the whole target with the fresh snapshot."""
    w = df.write.format(fmt).mode("overwrite").options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_collection(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> bool:
    """Append rows without dedupe; nothing is written when ``df`` is empty.

    Returns whether anything was written. The emptiness probe reads at most
    one row.
    """
    if df.isEmpty():
        return False
    df.write.format(fmt).mode("append").options(**(options or {})).save(path)
    return True


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header; fields holding commas, quotes or newlines are quoted."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with its declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table (the hand-off between jobs)."""
    df.write.mode("overwrite").parquet(path)
