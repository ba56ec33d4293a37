"""Document quality by the votes of similar labelled documents.

Every text becomes a vector of hashed terms: all its words, and beside them its style,
which is triples of character classes (lower case, capital, digit, each mark of
punctuation) and repeated words. Both halves have the same say. A
truncated singular value decomposition of the labelled sample gives a latent
space; a document is compared with all labelled vectors there, and its nearest
ones vote with their cosine as weight.

The labelled sample has at most ``sample`` rows, whatever the corpus size, so
the broadcast model is bounded: ``sample * rank`` floats and the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.tables import corpus_table, text_bytes
from vitrina.session import ship_package

TERMS = 1024
WORD_TERMS = 2048
RANK = 48
NEIGHBOURS = 25
SAMPLE = 3000
KEEP_FROM = 0.3


def _character_classes() -> np.ndarray:
    """Class of every UTF-8 byte: letters, digits and blanks share classes, each mark has its own."""
    table = np.zeros(256, np.uint32)
    for b in range(128):
        ch = chr(b)
        table[b] = 1 if ch.islower() else 2 if ch.isupper() else 3 if ch.isdigit() else 4 if ch == " " else 5 + b
    table[128:] = 1
    return table


_CLASSES = _character_classes()
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def style_terms(data: bytes) -> np.ndarray:
    """Square roots of the relative frequencies of the text's style terms (all 0 for an empty text)."""
    out = np.zeros(TERMS, np.float32)
    if not data:
        return out
    classes = _CLASSES[np.frombuffer(data, np.uint8)]
    runs = classes[np.flatnonzero(np.diff(classes, prepend=0))]
    padded = np.concatenate(([0], runs, [0])).astype(np.uint32)
    triples = (padded[:-2] * np.uint32(40503) ^ padded[1:-1] * np.uint32(9973)) * np.uint32(2654435761) + padded[2:] * np.uint32(40499)
    terms = 2 + (triples * np.uint32(2246822519) >> np.uint32(16)) % np.uint32(TERMS - 2)
    out += np.bincount(terms, minlength=TERMS)
    words = data.split()
    again = sum(map(eq, words, words[1:]))
    out[0], out[1] = again, len(words) - again
    return np.sqrt(out / out.sum())


def text_terms(data: bytes) -> np.ndarray:
    """The style terms, then square roots of the relative frequencies of the text's hashed words."""
    hashes = np.fromiter(map(crc32, data.lower().translate(None, _MARKS).split()), np.uint32)
    words = np.bincount(hashes % np.uint32(WORD_TERMS), minlength=WORD_TERMS)
    return np.concatenate((style_terms(data), np.sqrt(words / max(len(hashes), 1)))).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray     # terms x rank: term weights times the projection
    vectors: np.ndarray     # labelled latent vectors, unit length
    labels: np.ndarray
    prior: float            # score of a text without any term

    def latent(self, terms: np.ndarray) -> np.ndarray:
        z = terms @ self.weights
        return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[bytes], block: int = 256) -> np.ndarray:
        out = np.full(len(texts), self.prior)
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts) if k else 0, block):
            terms = np.stack([text_terms(t) for t in texts[at:at + block]])
            cosines = self.latent(terms) @ self.vectors.T
            nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64)
            total = votes.sum(axis=1)
            given = (votes * self.labels[nearest]).sum(axis=1)
            out[at:at + block] = np.where(total > 0, given / np.maximum(total, 1e-12), self.prior)
        return np.clip(out, 0.0, 1.0)


def labelled_sample(labels: DataFrame, label_col: str, size: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``size`` labelled ids, half of each class, chosen by a hash of the id."""
    rows = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    rows = rows.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.max("label").alias("label"))
    order = [F.xxhash64(F.lit("sample"), "doc_id"), F.col("doc_id")]
    halves = [rows.filter(F.col("label") == y).orderBy(*order).limit(size // 2) for y in (0, 1)]
    return halves[0].unionByName(halves[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = SAMPLE,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Latent vectors of a labelled sample of at most ``sample`` documents."""

    @F.pandas_udf(T.BinaryType())
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_terms(t).tobytes())

    chosen = F.broadcast(labelled_sample(labels, label_col, sample, id_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("data")).join(chosen, "doc_id")
    found = rows.select("doc_id", "label", terms("data").alias("terms")).orderBy("doc_id", "terms").collect()
    if not found:
        return QualityModel(np.zeros((TERMS + WORD_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    x = np.stack([np.frombuffer(r["terms"], np.float32) for r in found])
    y = np.array([r["label"] for r in found], np.float64)
    idf = np.log((1.0 + len(x)) / (1.0 + (x > 0).sum(axis=0))) + 1.0
    squares = np.einsum("nt,nt->t", x, x) * idf**2
    idf[TERMS:] *= np.sqrt(squares[:TERMS].sum() / max(squares[TERMS:].sum(), 1e-9))
    idf = idf.astype(np.float32)[:, None]
    axes = np.random.default_rng(1).normal(size=(x.shape[1], 2 * RANK)).astype(np.float32)
    for _ in range(12):  # orthogonal iteration: no matrix of terms by terms, nor a copy of x
        axes = np.linalg.qr(idf * (x.T @ (x @ (idf * axes))))[0]
    axes = axes @ np.linalg.svd(x @ (idf * axes), full_matrices=False)[2][:RANK].T
    model = QualityModel((idf * axes).astype(np.float32), np.zeros((0, RANK), np.float32), y, float(y.mean()))
    model.vectors = model.latent(x).astype(np.float32)
    return model


def quality_score(spark: SparkSession, model: QualityModel, text_col: str = "text") -> Column:
    """Score of a text column, from 0 (poor) to 1 (good); NULL counts as empty."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return score(text_bytes(text_col))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of training (by the CRC-32 of its id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(spark: SparkSession, base_dir: str, folds: int, fold: int) -> DataFrame:
    return corpus_table(spark, base_dir, "labels").filter(~held_out("doc_id", folds, fold))


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled ids is kept out of training."""
    docs = corpus_table(spark, base_dir, "documents")
    model = fit_quality(docs, training_labels(spark, base_dir, 5, 0))
    return docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), quality_score(spark, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without the documents whose quality score is below the keeping threshold."""
    model = fit_quality(docs, training_labels(spark, base_dir, 5, 0))
    return docs.filter(quality_score(spark, model) >= KEEP_FROM)
