"""Compressed vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on integers, so the codes depend on neither the partitions nor the machine.
Nearest entries are searched in the Walsh-Hadamard domain: parts and entries are filled up with
zeros to a power of two and transformed without scaling, which multiplies every
squared distance by that power. The squared differences are added up in sequency
order, where most of a smooth part's distance comes first; an entry is dropped as soon as its
sum so far exceeds the whole distance of the best entry known.

Codebooks are refined by rounds over the whole table. A task returns one row of sums for each
part and entry, so a round brings a few hundred rows to Spark's driver however long the table is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.tables import Workspace, corpus_table
from vitrina.session import materialize, ship_package

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
#: Coefficients after which entries are first dropped, and rows that are compared at a time.
FIRST, ROWS = 2, 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """The unscaled integer Walsh-Hadamard transform of each row (a power of two long), in sequency order."""
    n, width = x.shape
    out, half = x.copy(), 1
    while half < width:
        pairs = out.reshape(n, width // (2 * half), 2, half)
        out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        half *= 2
    bits = max(width.bit_length() - 1, 0)
    order = [int(f"{k ^ (k >> 1):0{bits}b}"[::-1], 2) if bits else 0 for k in range(width)]  # by the number of sign changes
    return out[:, order]


def filled_up(x: np.ndarray) -> np.ndarray:
    """Rows with zeros added up to the next power of two."""
    width = 1 << max(x.shape[1] - 1, 0).bit_length()
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the lower one of equals) and the squared distance."""
    x, e = hadamard(filled_up(parts)), hadamard(filled_up(entries))
    width = x.shape[1]
    sums = np.zeros((len(x), len(e)), np.int64)
    for k in range(min(FIRST, width)):
        sums += (x[:, k, None] - e[None, :, k]) ** 2
    guess = sums.argmin(axis=1)
    best = ((x - e[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= best[:, None])
    so_far = sums[row, entry]
    for k in range(FIRST, width):
        so_far = so_far + (x[row, k] - e[entry, k]) ** 2
        keep = so_far <= best[row]
        row, entry, so_far = row[keep], entry[keep], so_far[keep]
    order = np.lexsort((entry, so_far, row))
    first = order[np.searchsorted(row[order], np.arange(len(x)))]
    return entry[first], so_far[first] // width


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id, label, vector`` with integer components, without vectors that are NULL or hold NULL or non-finite ones."""
    v = F.col(vector_col)
    usable = v.isNotNull() & ~F.coalesce(F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True))
    scaled = F.transform(v, lambda x: F.floor(x.cast("double") * F.lit(float(SCALE))))
    return vectors.filter(usable).select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), scaled.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def train_codebooks(rows: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of parts, entries and positions; they start as the vectors with the smallest ids."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("entry", T.IntegerType()), T.StructField("place", T.IntegerType()), T.StructField("total", T.LongType())])
    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            # The last place counts the parts of an entry.
            totals = np.zeros((parts, books.shape[1], width // parts + 1), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS):
                    x = _matrix(batch.column(0).slice(at, ROWS), width).reshape(-1, parts, width // parts)
                    for p in range(parts):
                        chosen = (nearest(x[:, p], books[p])[0][:, None] == np.arange(books.shape[1])).astype(np.int64)
                        totals[p, :, :-1] += chosen.T @ x[:, p]
                        totals[p, :, -1] += chosen.sum(axis=0)
            places = np.indices(totals.shape, np.int32).reshape(3, -1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*places, totals.ravel())], names=schema.names)

        sums = rows.select("vector").mapInArrow(add_up, schema).groupBy("part", "entry", "place").agg(F.sum("total").alias("total"))
        totals = np.zeros((parts, books.shape[1], width // parts + 1), np.int64)
        for r in sums.collect():
            totals[r["part"], r["entry"], r["place"]] = r["total"]
        size = totals[:, :, -1:]
        books = np.where(size > 0, totals[:, :, :-1] // np.maximum(size, 1), books)
    return books


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS) -> DataFrame:
    """Codes of all usable vectors, with their errors and the digest of the codebooks.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``. ``code`` has two hex digits for each
    part, ``error`` is the squared distance between the integer vector and its code's entries, and
    ``label_error`` its sum over all vectors of that label (those without one together).
    Vectors that are NULL or hold NULL, NaN or infinite components are left out. Shorter vectors,
    and lengths that ``parts`` does not divide, are filled up with zeros. Repeated rows each get
    their code; an empty table gives an empty result, and other columns are ignored. Sums are 64-bit
    integers: components too large for them raise ``ValueError``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    space = Workspace(spark, "vector-codes")
    rows = space.keep(whole_numbers(vectors, id_col, vector_col, label_col))
    seen = rows.agg(F.max(F.size("vector")).alias("width"), F.max(F.array_max(F.transform("vector", F.abs))).alias("largest"), F.count(F.lit(1)).alias("n")).first()
    width = -(-max(seen["width"] or 0, 1) // parts) * parts
    power = 1 << (width // parts - 1).bit_length()
    if power * width * (2 * (seen["largest"] or 0)) ** 2 >= 2**63:
        raise ValueError(f"components up to {seen['largest'] / SCALE} are too large for exact sums")
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    rows = rows.withColumn("vector", filled)
    books = train_codebooks(rows, width, parts)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    result = T.StructType([rows.schema["vec_id"], rows.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = _matrix(part.column(2), width).reshape(-1, parts, width // parts)
                found = [nearest(x[:, p], books[p]) for p in range(parts)]
                codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                errors = np.sum([f[1] for f in found], axis=0)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors, pa.int64())], names=result.names)

    coded = materialize(rows.mapInArrow(encode, result))
    space.close()
    return with_label_errors(coded, seen["n"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def with_label_errors(coded: DataFrame, n: int, share: int = 64) -> DataFrame:
    """Adds the sum of ``error`` over equal labels. Labels with more than one ``share``-th of the ``n`` rows, fewer than ``share``, are joined by broadcast."""
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows")).withColumnRenamed("label", "_label")
    same = F.col("label").eqNullSafe(F.col("_label"))
    hot = F.broadcast(totals.filter(F.col("rows") * share > n))
    rest = coded.join(hot, same, "left_anti").join(totals.filter(F.col("rows") * share <= n), same)
    return coded.join(hot, same).unionByName(rest).drop("_label", "rows")


def run_vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress(corpus_table(spark, base_dir, "embeddings"))
