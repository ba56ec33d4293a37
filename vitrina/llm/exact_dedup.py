"""Exact duplicate removal that no single popular text can slow down.

Equal texts are combined in three steps, and every step compares whole texts,
not only their digests:

1. each task combines the equal texts it has read (the partial aggregate);
2. tasks exchange the survivors by digest, *salt* and text, so the copies of
   one text are combined by up to ``salts`` tasks;
3. the salt winners, at most ``salts`` rows for each text, are combined
   by digest and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.tables import corpus_table

SALTS = 16


def _combine(rows: DataFrame, first: dict[str, Column], again: dict[str, Column], salt: Column, salts: int) -> DataFrame:
    """One row per distinct ``text`` (with its ``digest``), aggregated in the three steps."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(salt), F.lit(salts)))
    winners = salted.groupBy("digest", "salt", "text").agg(*[c.alias(n) for n, c in first.items()])
    return winners.groupBy("digest", "text").agg(*[c.alias(n) for n, c in again.items()])


def _texts(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """For every row of ``docs``: the id that stays for its text and the size of its group.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when identical; NULL counts as empty. The largest id of a group stays. Rows
    without an id never stay unless their whole group has none (``keep_id`` is
    then NULL). A row repeated whole is the same document, so each repeat
    carries the same answer. An empty table gives an empty result, and other
    columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), _texts(text_col).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    groups = _combine(rows, {"best": F.max("doc_id"), "n": F.count(F.lit(1))},
                      {"keep_id": F.max("best"), "group_size": F.sum("n")}, F.col("doc_id"), salts)
    # The members carry digests only; the second hash and the length tell apart texts
    # whose digests collide.
    proof = [F.xxhash64("text").alias("check"), F.octet_length("text").alias("bytes")]
    members = rows.select("doc_id", "digest", *proof)
    groups = groups.select("digest", *proof, "keep_id", "group_size")
    return members.join(groups, ["digest", "check", "bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest id.

    All columns stay. NULL and empty texts are one text; the row that stays
    keeps its own value. Rows that tie on the id are told apart by their other
    columns' hash.
    """
    names = docs.columns
    whole = F.struct(*[F.col(f"`{c}`") for c in names if c != text_col], F.col(text_col).isNull().alias("_no_text"))
    rows = docs.select(F.struct(F.col(id_col), F.xxhash64(whole)).alias("rank"), whole.alias("row"),
                       _texts(text_col).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    one = _combine(rows, {"row": F.max_by("row", "rank"), "rank": F.max("rank")},
                   {"row": F.max_by("row", "rank")}, F.col("rank"), salts)
    text = F.when(~F.col("row._no_text"), F.col("text")).cast(docs.schema[text_col].dataType)
    return one.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in names])


def run_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return duplicate_report(corpus_table(spark, base_dir, "documents"))
