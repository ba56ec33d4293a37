"""Readers for the capture tables and for document collections."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrina.operators.clean import conform
from vitrina.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one capture table from ``base_dir`` with its declared schema."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_collection(
    spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
    schema: T.StructType | None = None, path: str | None = None,
) -> DataFrame:
    """Scan a document collection through any Spark data source.

    ``fmt`` is ``json``, ``parquet`` or a connector name such as ``mongodb``; the
    connection or the collection is named in ``options``. A declared ``schema``
    is applied when given, otherwise the source infers one.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def from_records(spark: SparkSession, batches: Iterable[Sequence | DataFrame], schema: T.StructType) -> DataFrame:
    """One frame in ``schema`` from the batches that capture calls hand over.

    A batch is a DataFrame, or a list of rows for a call that captured a few by
    hand. Empty lists are skipped. Raises ``ValueError`` when nothing is left, the
    one case a capture run must not hand on silently.
    """
    frames = [conform(b, schema) if isinstance(b, DataFrame) else spark.createDataFrame(list(b), schema)
              for b in batches if isinstance(b, DataFrame) or len(b) > 0]
    if not frames:
        raise ValueError("every record batch is empty")
    return reduce(DataFrame.unionByName, frames)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reload a table written by ``write_parquet`` (vector columns included)."""
    return spark.read.parquet(path)
