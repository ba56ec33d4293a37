"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning.

1. Every text becomes the set of its five-word shingles and ``HASHES`` MinHash
   values. Texts with equal sets become one item.
2. Items that agree on one of the bands of four MinHash values are candidates.
   Each such bucket is named by its smallest item, so items that meet in many
   buckets still form few groups.
3. Within a group, MinHash values are compared a few at a time. A pair is dropped
   as soon as the posterior probability that its similarity reaches the
   threshold falls below ``TOLERANCE``.
4. The similarity of each remaining pair is computed exactly on the shingle sets.

A pair exactly at the threshold of 0.8 misses every band with a probability of 3 in a million.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.linking import deal_blocks, name_classes, probably_listed, smallest_linked
from vitrina.llm.tables import Workspace, corpus_table, text_bytes
from vitrina.session import materialize, ship_package

WORDS, SIMILARITY = 5, 0.8
BANDS, BAND = 24, 4
HASHES = BANDS * BAND
STEP, TOLERANCE = 16, 1e-6

_random = np.random.default_rng(11)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)
_ORDER = _random.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_FACTORS = _random.integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _random.integers(1, 2**63, HASHES, dtype=np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(data: bytes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run, an empty one has none."""
    codes = np.frombuffer(data, np.uint8)
    blank = _BLANK[codes]
    begins = ~blank & np.concatenate(([True], blank[:-1]))
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(codes)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    values = _BYTES[codes] * _PLACES[place & 1023]
    values[blank] = 0
    words = _mixed(np.add.reduceat(values, starts))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    runs = sum(words[k:k + count] * _ORDER[k] for k in range(width))
    return np.unique(_mixed(runs))


def minhash(grams: np.ndarray) -> np.ndarray:
    """The smallest of each of ``HASHES`` hash functions over a shingle set."""
    low = np.full(HASHES, 2**32 - 1, np.uint64)
    for at in range(0, len(grams), 2048):
        low = np.minimum(low, ((grams[at:at + 2048, None] * _FACTORS + _OFFSETS) >> np.uint64(32)).min(axis=0))
    return low.astype(np.uint32)


def band_keys(signature: np.ndarray) -> np.ndarray:
    bands = signature.astype(np.uint64).reshape(BANDS, BAND)
    return _mixed((bands * _ORDER[:BAND]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def fewest_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """Matches below which a pair is dropped after so many comparisons.

    With a uniform prior, the posterior probability of reaching ``similarity``
    after m matches among n values is that of at most m successes in n + 1 trials.
    """
    n, total = compared + 1, 0.0
    for m in range(n + 1):
        total += math.comb(n, m) * similarity**m * (1 - similarity)**(n - m)
        if total >= tolerance:
            return m
    return n


_FEWEST = [(at, at + STEP, fewest_matches(at + STEP)) for at in range(0, HASHES, STEP)]


def likely_pairs(a: np.ndarray, b: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two signature tables that no comparison step drops."""
    first, last, fewest = _FEWEST[0]
    matches = np.zeros((len(a), len(b)), np.uint8)
    for k in range(first, last):
        matches += a[:, k, None] == b[None, :, k]
    keep = matches >= fewest
    if within:
        keep = np.triu(keep, 1)
    i, j = np.nonzero(keep)
    seen = matches[i, j].astype(np.int32)
    for first, last, fewest in _FEWEST[1:]:
        seen += (a[i, first:last] == b[j, first:last]).sum(axis=1, dtype=np.int32)
        keep = seen >= fewest
        i, j, seen = i[keep], j[keep], seen[keep]
    return i, j


def similar(grams: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Whether the exact Jaccard similarity of a set with each other set reaches the threshold."""
    sizes = np.array([len(o) for o in others])
    flat = np.concatenate(others)
    at = np.minimum(np.searchsorted(grams, flat), len(grams) - 1)
    common = np.add.reduceat(grams[at] == flat, np.concatenate(([0], np.cumsum(sizes)[:-1])), dtype=np.int64)
    # Compared as whole numbers, so that a ratio of exactly 4/5 counts.
    return common * 10 >= (len(grams) + sizes - common) * round(10 * SIMILARITY)


_FOUND = T.StructType([T.StructField("item", T.LongType()), T.StructField("links", T.LongType()), T.StructField("root", T.LongType())])


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the texts of one pair of blocks; a pair counts in the smallest group that has both."""
    leader, left, right = key
    rows = rows.assign(grams=[shingles(t) for t in rows["data"]])
    same = [g.tobytes() for g in rows["grams"]]
    rows = rows[[_digest(s) == d for s, d in zip(same, rows["digest"])]].drop_duplicates("item").reset_index(drop=True)
    if len(rows) < 2:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in _FOUND.names})
    ids, copies, grams = rows["item"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64), rows["grams"].tolist()
    signatures = np.stack([minhash(g) for g in grams])
    mine = np.flatnonzero(rows["own"] == left)
    others = mine if left == right else np.flatnonzero(rows["own"] == right)
    i, j = likely_pairs(signatures[mine], signatures[others], left == right)
    i, j = mine[i], others[j]
    smaller = [frozenset(x for x in leaders if x < leader) for leaders in rows["leaders"]]
    here = np.fromiter((smaller[x].isdisjoint(smaller[y]) for x, y in zip(i.tolist(), j.tolist())), bool, len(i))
    i, j = i[here], j[here]
    bounds = np.searchsorted(i, np.arange(len(rows) + 1))
    linked = np.zeros(len(i), bool)
    for x in np.unique(i):
        a, b = bounds[x], bounds[x + 1]
        linked[a:b] = similar(grams[x], [grams[y] for y in j[a:b]])
    i, j = i[linked], j[linked]
    links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    out = pd.DataFrame({"item": ids, "links": links.astype(np.int64), "root": smallest_linked(ids, i, j)})
    return out[out["links"] > 0]


def _digest(data: bytes) -> bytes:
    from hashlib import blake2b

    return blake2b(data, digest_size=16).digest()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its class of near-duplicates and the number of its links.

    Returns ``doc_id, class_id, n_links, kept``. ``class_id`` is the smallest id
    reachable over links (Jaccard similarity of 0.8 or more), ``n_links`` the number
    of other rows linked directly, and ``kept`` marks the smallest id of a
    class. Words are what white space separates. Texts without a word and rows
    without an id link with nothing and are kept, with their own id as class.
    """
    spark = docs.sparkSession
    ship_package(spark)
    space = Workspace(spark, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("data"))

    @F.pandas_udf(T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))]))
    def describe(data: pd.Series) -> pd.DataFrame:
        sets = [shingles(t) for t in data]
        return pd.DataFrame({"digest": [_digest(s.tobytes()) if len(s) else None for s in sets],
                             "keys": [band_keys(minhash(s)) if len(s) else None for s in sets]})

    described = space.keep(texts.select("doc_id", describe("data").alias("d")).select("doc_id", "d.digest", "d.keys"))
    usable = described.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
    items = usable.groupBy("digest").agg(F.min("doc_id").alias("item"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"))
    items = space.keep(items)  # equal shingle sets have equal keys, so any row's will do
    postings, items = items.select("item", F.explode("keys").alias("key")), items.drop("keys")
    buckets = postings.groupBy("key").agg(F.min("item").alias("leader"), F.max("item").alias("last")).filter("leader < last")
    groups = postings.join(buckets.select("key", "leader"), "key").groupBy("item").agg(F.array_sort(F.collect_set("leader")).alias("leaders"))
    groups = space.keep(groups.join(items, "item"))
    members = deal_blocks(groups.withColumn("leader", F.explode("leaders")), ["leader"], "item")
    texts = texts.withColumnRenamed("doc_id", "item")
    # Most texts have no candidates; they take no part in the shuffle.
    texts = probably_listed(texts, "item", groups.select("item")).filter("_listed").drop("_listed")
    rows = members.join(texts, "item")
    found = space.keep(rows.groupBy("leader", "left", "right").applyInPandas(_compare, _FOUND))
    classes = name_classes(space, found)

    result = described.select("doc_id", "digest").join(items, "digest", "left").join(classes, "item", "left").select(
        "doc_id", F.coalesce("component", "item", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    result = result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = materialize(result)
    space.close()
    return kept


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id."""
    dropped = near_duplicates(docs, id_col, text_col).filter(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    marked = probably_listed(docs, id_col, dropped)
    # Only documents that may be among the dropped ones are shuffled, to make sure.
    unsure = marked.filter("_listed").join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
    return marked.filter("NOT _listed").unionByName(unsure).drop("_listed")


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))
