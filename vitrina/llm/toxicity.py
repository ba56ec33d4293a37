"""Toxic documents, found by a support vector machine on a subsequence string kernel.

The kernel compares two pieces of text by the letter sequences they share, also with gaps
between the letters, so an insult with a changed ending, a dropped letter or
inserted characters stays close to the known one. The pieces are all windows of one to
three words, so a threat made of ordinary words is learnt as a phrase. Nyström landmarks
turn the kernel into short vectors on which a linear machine is trained.

Training uses a bounded sample of labelled documents. A toxic document is toxic through
some window: its witness, the one most typical of toxic documents, however rare; where
several are equally typical, they share the document's weight. Windows of clean documents
are negative; after each round of training the highest-scoring ones join the training set,
unless they hold a witness: a few clean-labelled documents with an insult do not clear it.
A document's score is that of its worst window, calibrated on the sampled documents.

Because the machine is linear in the kernel and the kernel in the subsequences, scoring
is a sum of table entries. Running sums over the text give the value of every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.quality import held_out, labelled_sample, training_labels
from vitrina.llm.tables import Workspace, corpus_table
from vitrina.session import ship_package

LETTERS, REACH, DECAY = 4, 6, 0.6
BITS = 17
BUCKETS = 1 << BITS
LANDMARKS = 512
#: Words in the longest window.
SPAN = 3
#: Labelled documents in the sample at most, distinct windows of the clean ones (for each number of words) that
#: training starts from, and witnesses of one toxic document, where very many windows are equally typical.
SAMPLE, CLEAN_WINDOWS, WITNESSES = 4000, 4000, 16
ROUNDS = 3
FLAG_FROM = 0.7
#: Longer strings without a blank are scored in overlapping parts of this length, and in all pieces of so many letters.
PART, PIECES = 24, (4, 6)
#: Stands before a piece from within a string, which has no blanks around it.
INSIDE = "~"

_SHAPES = [(0, *rest) for rest in combinations(range(1, REACH), LETTERS - 1)]
_PRIME = np.uint32(2654435761)
#: 0 for marks, which are left out, 1 for letters and digits, 2 for blanks.
_KINDS = np.array([2 if chr(c).isspace() else int(chr(c).isalnum()) for c in range(0xFFFF)] + [1], np.uint8)


def plain_letters(text: str) -> np.ndarray:
    """Lower-case letters and digits, with one blank around each word; letters spelled one by one are added as a word."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(codes, 0xFFFF)]
    codes = np.concatenate(([32], np.where(kinds == 2, 32, codes)[kinds > 0], [32])).astype(np.uint32)
    blank = codes == 32
    codes = codes[~(blank & np.concatenate(([False], blank[:-1])))]
    single = np.diff(np.flatnonzero(codes == 32)) == 2
    if (single[:-2] & single[1:-1] & single[2:]).any():
        words = _as_text(codes).split()
        spelled = ["".join(run) for one, run in groupby(words, lambda w: len(w) == 1) if one]
        codes = np.concatenate([codes, *(np.array([*map(ord, w), 32], np.uint32) for w in spelled if len(w) > 2)])
    return codes


def _as_text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def windows_of(text: str) -> list[str]:
    """Distinct windows of one to ``SPAN`` words; of strings too long for a word, as in scripts without blanks, all pieces."""
    words = _as_text(plain_letters(text)).split()
    found = {" ".join(words[i:i + n]) for n in range(1, SPAN + 1) for i in range(len(words) - n + 1) if max(map(len, words[i:i + n])) <= PART}
    return list(found | {INSIDE + w[i:i + n] for w in words if len(w) > PART for n in PIECES for i in range(len(w) - n + 1)})


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of the letter sequences (with gaps) of each piece of text; rows have unit length."""
    letters = np.array(words, dtype=np.str_)
    letters = letters.view(np.uint32).reshape(len(words), -1)
    width = letters.shape[1]
    codes = np.zeros((len(words), width + REACH), np.uint32)
    codes[:, :width] = letters
    buckets, weights = [], []
    for shape in _SHAPES:
        key = np.zeros((len(words), width), np.uint32)
        for place in shape:
            key = (key ^ codes[:, place:place + width]) * np.uint32(2654435761)
        buckets.append(key >> np.uint32(32 - BITS))
        weights.append((codes[:, shape[-1]:shape[-1] + width] > 0) * np.float32(DECAY ** (shape[-1] + 1 - LETTERS)))
    bucket, weight = np.concatenate(buckets, axis=1), np.concatenate(weights, axis=1)
    return bucket, weight / np.maximum(np.sqrt((weight**2).sum(axis=1, keepdims=True)), np.float32(1e-9))


@dataclass
class ToxicityModel:
    table: np.ndarray                     # decision value of every subsequence bucket
    bias: float
    slope: float = 1.0
    centre: float = 0.0

    def worst(self, text: str | None) -> tuple[float, str]:
        """The highest decision value of a window, above 0 if toxic, and the window (-2 for a text without words)."""
        codes = plain_letters(text or "")
        edges = np.flatnonzero(codes == 32)
        if len(edges) < 2:
            return -2.0, ""
        starts, ends = [edges[:-n] for n in range(1, SPAN + 1)], [edges[n:] + 1 for n in range(1, SPAN + 1)]
        for i in np.flatnonzero(np.diff(edges) > PART):
            starts.append(np.arange(edges[i], edges[i + 1] - PART // 2, PART // 2))
            ends.append(np.minimum(starts[-1] + PART, edges[i + 1] + 1))
            for size in PIECES:
                starts.append(np.arange(edges[i] + 1, edges[i + 1] - size + 1))
                ends.append(starts[-1] + size)
        start, end = np.concatenate(starts), np.concatenate(ends)
        padded = np.concatenate((codes, np.zeros(REACH, np.uint32)))
        keys = {(): np.zeros(len(codes), np.uint32)}
        sums = {}
        for shape in _SHAPES:
            for n in range(1, LETTERS + 1):
                if shape[:n] not in keys:
                    keys[shape[:n]] = (keys[shape[:n - 1]] ^ padded[shape[n - 1]:shape[n - 1] + len(codes)]) * _PRIME
            found = self.table[keys.pop(shape) >> np.uint32(32 - BITS)]
            sums[shape[-1]] = sums[shape[-1]] + found if shape[-1] in sums else found
        value, square = np.zeros(len(start)), np.zeros(len(start))
        for last, found in sums.items():
            weight = DECAY ** (last + 1 - LETTERS)
            total = np.concatenate(([0.0], np.cumsum(found, dtype=np.float64)))
            stop = np.maximum(end - last, start)
            value += weight * (total[stop] - total[start])
            square += weight**2 * sum(s[-1] == last for s in _SHAPES) * (stop - start)
        value /= np.sqrt(np.maximum(square, 1e-9))
        at = int(value.argmax())
        inside = "" if codes[start[at]] == 32 else INSIDE
        return float(value[at]) + self.bias, inside + _as_text(codes[start[at]:end[at]]).strip()

    def score(self, texts: list[str]) -> np.ndarray:
        value = np.array([self.worst(t)[0] for t in texts])
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * (value - self.centre), -30, 30)))


def _train(toxic: dict[str, float], clean: list[str], cost: float = 100.0) -> ToxicityModel:
    """A squared-hinge machine on Nyström features of the subsequence kernel; ``toxic`` maps windows to weights."""
    words = [w[1:] if w[0] == INSIDE else f" {w} " for w in [*toxic, *clean]]
    y = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    share = np.array([w / sum(toxic.values()) for w in toxic.values()] + [1 / len(clean)] * len(clean)) * len(y) / 2
    half = LANDMARKS // 2
    pick = [*range(min(half, len(toxic))), *range(len(toxic), len(toxic) + min(half, len(clean)))]
    own, share_of = subsequences([words[i] for i in pick])
    used, at = np.unique(own, return_inverse=True)
    marks = np.zeros((len(used) + 1, len(pick)), np.float32)  # the last row stands for all buckets that no landmark has
    np.add.at(marks, (at.reshape(own.shape), np.arange(len(pick))[:, None]), share_of)
    row = np.full(BUCKETS, len(used), np.int32)
    row[used] = np.arange(len(used))
    kernel = np.concatenate([np.einsum("nk,nkm->nm", w, marks[row[b]]) for b, w in
                             (subsequences(words[at:at + 32]) for at in range(0, len(words), 32))]).astype(np.float64)
    values, axes = np.linalg.eigh(kernel[pick] + kernel[pick].T)
    keep = values > 1e-4 * values.max()
    project = axes[:, keep] / np.sqrt(values[keep] / 2)
    x = np.hstack([kernel @ project, np.ones((len(words), 1))])
    beta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps: each solves for the rows now inside the margin
        inside = y * (x @ beta) < 1
        a = x[inside] * share[inside, None]
        ridge = np.eye(len(beta)) / cost
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, beta, atol=1e-8):
            break
        beta = new
    table = np.zeros(BUCKETS, np.float32)
    table[used] = marks[:-1] @ (project @ beta[:-1]).astype(np.float32)
    return ToxicityModel(table, float(beta[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample: int = SAMPLE,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """The machine trained on word windows of at most ``sample`` labelled documents."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def windows(texts: pd.Series) -> pd.Series:
        return texts.map(windows_of)

    ship_package(docs.sparkSession)
    space = Workspace(docs.sparkSession, "toxicity")
    chosen = F.broadcast(labelled_sample(labels, label_col, sample, id_col))
    rows = space.keep(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(chosen, "doc_id"))
    rows = rows.repartition(32, "doc_id")  # few small files, but much work on each row
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        space.close()
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, 3.0 if not sizes.get(1) else -3.0)
    found = rows.select("doc_id", "label", F.explode(windows("text")).alias("window")).filter(F.length("window") > 1)
    seen = space.keep(found.groupBy("window").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
                      .withColumn("words", F.size(F.split("window", " "))))
    typical = F.col("toxic") / F.lit(sizes[1]) > 20 * F.col("clean") / F.lit(sizes[0])
    lift = F.col("toxic") / (F.col("clean") + 1) / F.col("words") ** 2  # there are many more phrases than words, so more are typical by chance
    rated = seen.filter(typical).select("window", lift.alias("lift"))
    each = Window.partitionBy("doc_id")
    best = found.filter("label = 1").join(rated, "window").withColumn("top", F.max("lift").over(each)).filter("lift = top")
    best = best.withColumn("place", F.row_number().over(each.orderBy(F.xxhash64("doc_id", "window"), "window"))).filter(F.col("place") <= WITNESSES)
    best = best.withColumn("weight", 1 / F.count("*").over(each)).groupBy("window").agg(F.sum("weight").alias("weight"))
    toxic = {r["window"]: r["weight"] for r in best.orderBy(F.desc("weight"), "window").collect()}
    clean = [r["window"] for n in range(1, SPAN + 1)
             for r in seen.filter(~typical & (F.col("words") == n)).orderBy(F.xxhash64("window")).limit(CLEAN_WINDOWS // n).collect()]
    if not toxic or not clean:
        space.close()
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, 3.0)
    for _ in range(ROUNDS):
        model = _train(toxic, clean)
        worst = rows.select("label", _worst_window(model)("text").alias("w")).select("label", "w.*").toPandas()
        mislabelled = worst["window"].map(lambda w: not toxic.keys().isdisjoint([w, *windows_of(w)]))
        innocent = worst[(worst["label"] == 0) & ~mislabelled]
        clean = list(dict.fromkeys([*(w for w in innocent[innocent["value"] > -1]["window"] if w), *clean]))
    space.close()
    high, low = worst["value"][worst["label"] == 1].median(), innocent["value"].quantile(0.99) if len(innocent) else -1.0
    model.centre, model.slope = (high + low) / 2, 8.0 / max(high - low, 1e-3)
    return model


def _worst_window(model: ToxicityModel):
    @F.pandas_udf(T.StructType([T.StructField("value", T.DoubleType()), T.StructField("window", T.StringType())]))
    def worst(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.worst(t) for t in texts], columns=["value", "window"])

    return worst


def toxicity_score(spark: SparkSession, model: ToxicityModel, text_col: str = "text") -> Column:
    """Score of a text column, from 0 (clean) to 1 (toxic); NULL counts as empty."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return score(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ids is kept out of training."""
    docs = corpus_table(spark, base_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, base_dir, 3, 1))
    return docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), toxicity_score(spark, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= FLAG_FROM).cast("int"))
