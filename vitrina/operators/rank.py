"""Sorts, limits, quotas and repeatable sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.hashing import keyed_fraction
from vitrina.session import materialize


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str | None = "rango") -> DataFrame:
    """The first ``n`` rows in a total order (a top-k, planned as ``TakeOrderedAndProject``)."""
    out = df.orderBy(*order).limit(n)
    if rank:
        # The limited result has at most n rows, so this window is bounded.
        out = out.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return out


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank: str = "rango") -> DataFrame:
    """Ranks ``1..n`` per group in a total order.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per group and a hot
    group cannot overload one task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def sample_rows(df: DataFrame, fraction: float, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Rows whose keyed hash falls in ``fraction`` of its range: the same rows on every run and partitioning."""
    return df.filter(keyed_fraction(seed, key, fraction))


def train_test_split(df: DataFrame, key: Sequence[str], train: float = 0.7, seed: int = 42, side: str = "lado") -> DataFrame:
    """Label each row ``train`` or ``test`` by its keyed hash, independent of partitioning."""
    return df.withColumn(side, F.when(keyed_fraction(seed, key, train), F.lit("train")).otherwise(F.lit("test")))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rango", start: int = 1) -> DataFrame:
    """Number every row ``start, start+1, ...`` in a total order, without a single-partition window.

    The rows are sorted with a range-partitioned ``orderBy``; each row's place
    inside its sorted partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits, position in the lower 33), and each
    partition's offset from a table of one count per partition. The order
    must be total for the numbering to be repeatable.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data.
    offsets = counts.withColumn("_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = sorted_df.join(offsets, "_pid").withColumn(name, (F.col("_off") + local + F.lit(start)).cast("bigint"))
    return out.drop("_pid", "_mid", "_off")
