"""From raw documents to training tokens, in stages that each write and reread a table.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")

Every stage takes the session, what its predecessor kept, and the folder of the
corpus tables (the quality stage learns from ``labels`` there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.llm import bpe, exact_dedup, mixing, near_dedup, quality
from vitrina.llm.tables import Workspace, corpus_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.keep_good(spark, docs, base_dir)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.keep_one_copy(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document at least once, small sources up to twice, so that the sources near their target weights."""
    return mixing.mix_sources(docs, details=False)


def document_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document with its token ids."""
    return bpe.encode_and_decode(spark, docs, decoded="_decoded").drop("_decoded")


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", unlike_documents),
    ("source mix", mixed_documents),
    ("tokens", document_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written once to the shared folder, in place of the one before."""
    docs = corpus_table(spark, base_dir, "documents")
    space = Workspace(spark, "corpus")
    for _, stage in STAGES:
        docs = space.replace(stage(spark, docs, base_dir))
    return docs
