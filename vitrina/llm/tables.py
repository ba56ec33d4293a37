"""Corpus tables, and intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import run_id, work_dir
from vitrina.sources.tables import table_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, labels, pages, embeddings, conversations)."""
    return spark.read.parquet(table_path(base_dir, name))


def text_bytes(col: str) -> Column:
    """A text column as UTF-8 bytes, NULL as empty."""
    return F.coalesce(F.col(col).cast("string"), F.lit("")).cast("binary")


class Workspace:
    """Intermediate tables of one run, written once to shared storage and removed at its end.

    Writing a table cuts its lineage: a lost executor costs a re-read, not a
    recomputation. ``close`` removes only the folder this object made.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = work_dir(spark, "llm", f"{name}-{run_id()}")
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Keep ``df``, then remove the table kept before it (which ``df`` may read)."""
        kept = self.keep(df)
        if self.count > 1:
            self._remove(f"{self.path}/{self.count - 1}")
        return kept

    def close(self) -> None:
        self._remove(self.path)

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
