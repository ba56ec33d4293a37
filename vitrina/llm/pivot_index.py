"""Near-duplicate vectors, found by the order of their nearest reference points.

Every vector is described by its ``NEAREST`` closest pivots, in order. Inverted lists hold
the vectors of each label and pivot. Two vectors of a list are candidates when their
descriptions share at least ``SHARED`` pivots; the cosine of a candidate pair
is then computed in double precision.

The number of pivots grows with the square root of the number of vectors, so
the lists stay short and the broadcast pivots small (25 MB for ten billion
vectors of 64 numbers).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.linking import deal_blocks, name_classes, smallest_linked
from vitrina.llm.tables import Workspace, corpus_table
from vitrina.session import ship_package

COSINE = 0.93
NEAREST, SHARED = 8, 2
#: Pivots are chosen from at most so many vectors for each pivot, and differ by more than this cosine.
SAMPLED, APART = 4, 0.7

_FOUND = T.StructType([T.StructField("item", T.LongType()), T.StructField("links", T.LongType()), T.StructField("root", T.LongType())])


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Rows of unit length in double precision; a row that has no direction is all NaN."""
    width = max((len(v) for v in vectors if v is not None), default=1)
    x = np.full((len(vectors), max(width, 1)), np.nan)
    for i, v in enumerate(vectors):
        if v is not None and len(v):
            x[i, :len(v)], x[i, len(v):] = np.asarray(v, np.float64), 0.0
    with np.errstate(all="ignore"):
        x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    x[~np.isfinite(x).all(axis=1)] = np.nan
    return x


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` sampled vectors that lie apart, filled up with random directions."""
    chosen = np.zeros((0, sample.shape[1]))
    for v in sample:
        if len(chosen) < count and (chosen @ v < APART).all():
            chosen = np.vstack([chosen, v])
    more = np.random.default_rng(5).normal(size=(count - len(chosen), sample.shape[1]))
    return np.vstack([chosen, more / np.linalg.norm(more, axis=1, keepdims=True)])


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one pair of blocks of an inverted list; a pair counts in its first shared list."""
    _, pivot, left, right = key
    ids, copies = rows["item"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64)
    described = np.stack(rows["pivots"].to_numpy())
    names, at = np.unique(described, return_inverse=True)
    has = np.zeros((len(rows), len(names)), np.float32)
    has[np.arange(len(rows))[:, None], at.reshape(described.shape)] = 1
    x = unit_vectors(rows["vector"])
    a = np.flatnonzero(rows["own"] == left)
    b = a if left == right else np.flatnonzero(rows["own"] == right)
    earlier = has[:, names < pivot]
    linked = (has[a] @ has[b].T >= SHARED) & (earlier[a] @ earlier[b].T == 0) & (x[a] @ x[b].T >= COSINE)
    if left == right:
        linked = np.triu(linked, 1)
    i, j = np.nonzero(linked)
    i, j = a[i], b[j]
    links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    out = pd.DataFrame({"item": ids, "links": links.astype(np.int64), "root": smallest_linked(ids, i, j)})
    return out[out["links"] > 0]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every row: how many vectors of its label are within the cosine, and its component.

    Returns ``vec_id, n_links, component_id, kept``. ``component_id`` is the
    smallest id reachable over links and ``kept`` marks it. Rows without a label or id
    and vectors that are NULL, empty, zero or hold NULL, NaN or infinite
    components link with nothing. Vectors of unequal length are
    compared as if filled up with zeros. Repeated rows link with each other.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    space = Workspace(spark, "near-vectors")
    single = dict(vectors.dtypes)[vector_col] == "array<float>"  # others are compared in their full precision
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    whole = F.coalesce(~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists("vector", lambda v: v != 0), F.lit(False))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    items = space.keep(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("item"), F.count(F.lit(1)).alias("copies")))
    count = 64 + math.isqrt(items.count())
    sample = items.orderBy(F.xxhash64("item"), "item").limit(SAMPLED * count).toPandas()
    pivots = spark.sparkContext.broadcast(choose_pivots(unit_vectors(sample["vector"]), count).astype(np.float32))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def describe(batch: pd.Series) -> pd.Series:
        points = pivots.value
        x = unit_vectors(batch).astype(np.float32)
        width = min(x.shape[1], points.shape[1])
        near = x[:, :width] @ points[:, :width].T
        first = np.argpartition(-near, NEAREST - 1, axis=1)[:, :NEAREST]
        order = np.argsort(-np.take_along_axis(near, first, axis=1), axis=1, kind="stable")
        return pd.Series(list(np.take_along_axis(first, order, axis=1).astype(np.int32)))

    described = items.withColumn("pivots", describe("vector"))
    lists = deal_blocks(described.withColumn("pivot", F.explode("pivots")), ["label", "pivot"], "item")
    found = space.keep(lists.groupBy("label", "pivot", "left", "right").applyInPandas(_compare, _FOUND))
    classes = name_classes(space, found)
    named = items.join(classes, "item", "left").select(
        "label", "vector", F.coalesce("component", "item").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    result = rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    result = result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    kept = Workspace(spark, "near-vectors-result").keep(result)
    space.close()
    return kept


def run_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(corpus_table(spark, base_dir, "embeddings"))
