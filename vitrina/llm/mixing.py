"""Mixing corpus sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, then normalised: 0 makes
all sources alike, 1 leaves them as found, and more favours the large ones. The exponent is
bisected to the flattest mix that keeps the weights' entropy and the repetition of
sources within their limits.

The weights are then realised in whole blocks. A hash deals every source's
documents to ``BLOCKS`` blocks; each pass over a source uses its blocks in
another order, and the last pass stops where the source's token budget ends. All
decisions are made on the table of blocks, whose size does not grow with the
documents, so a source that holds most of the corpus is no hot spot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.tables import corpus_table
from vitrina.session import materialize

BLOCKS = 1024
MAX_REPEATS = 2.0
#: The largest exponent tried; it leaves almost nothing but the largest source.
STEEPEST = 32.0
#: Block tables up to this many rows (about 60 bytes each) are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def _unit(*parts) -> Column:
    """A hash of the arguments as a number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def temperature(totals: DataFrame, budget: float | None = None, max_repeats: float = MAX_REPEATS,
                max_entropy: float | None = None) -> tuple[float, float, float]:
    """The smallest exponent whose weights stay within the limits, with its normaliser and token budget.

    ``totals`` has ``source`` and ``tokens``. Without a ``budget`` the mix is as
    large as it must be for every source to be used whole at least once.
    Repetition is the number of passes over a source. Each query evaluates 15
    exponents, so it does four halvings of the interval at once. Limits that no exponent
    meets together raise ``ValueError``.
    """
    whole = totals.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(float(whole or 1))

    def measures(exponents: list[float]) -> list[dict]:
        columns = []
        for i, a in enumerate(exponents):
            passes = F.pow(share, F.lit(a - 1.0))
            columns += [F.sum(F.pow(share, F.lit(a))).alias(f"z{i}"), F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"h{i}"),
                        F.max(passes).alias(f"most{i}"), F.min(passes).alias(f"least{i}")]
        row = totals.agg(*columns).first()
        out = []
        for i, a in enumerate(exponents):
            z, h, most, least = (row[f"{k}{i}"] for k in ("z", "h", "most", "least"))
            size = whole * z / least if budget is None else budget
            out.append({"z": z, "size": size, "repeats": most * size / (whole * z) <= max_repeats * (1 + 1e-9),
                        "entropy": max_entropy is None or math.log(z) - a * h / z <= max_entropy + 1e-9})
        return out

    def smallest(limit: str, high: float, rounds: int) -> float:
        """The smallest exponent up to ``high`` that keeps a limit, which larger ones up to there keep too."""
        low = 0.0
        for _ in range(rounds):
            step = (high - low) / 16
            tried = [low + step * k for k in range(1, 16)]
            first = next((a for a, m in zip(tried, measures(tried)) if m[limit]), high)
            low, high = first - step, first
        return high

    if not whole:
        return 1.0, 1.0, 0.0
    flat, natural, steep = measures([0.0, 1.0, STEEPEST])
    if not natural["repeats"]:
        raise ValueError("the budget needs more passes over the corpus than max_repeats allows")
    if not steep["entropy"]:
        raise ValueError("the largest sources are too much alike for so little entropy")
    for_repeats = 0.0 if flat["repeats"] else smallest("repeats", 1.0, 6)
    for_entropy = 0.0 if flat["entropy"] else smallest("entropy", STEEPEST, 8)
    exponent = max(for_repeats, for_entropy)
    chosen = measures([exponent])[0]
    if not chosen["repeats"]:  # beyond 1, large sources are repeated
        raise ValueError("no mix keeps both the entropy and the repetition within their limits")
    return exponent, chosen["z"], chosen["size"]


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                budget: float | None = None, max_repeats: float = MAX_REPEATS, max_entropy: float | None = None,
                seed: int = 7, details: bool = True) -> DataFrame:
    """``docs`` as often as the mix uses them, with ``mix_pass``, ``mix_position`` and ``mix_weight``.

    ``mix_position`` (0 to 1) orders the mixed stream: any stretch of it holds
    the sources near their weights. Tokens are words; a document counts as one
    at least, so NULL and empty texts take part. Rows without a source form a
    source of their own. Realised and target tokens of a source differ by no
    more than half a block. Input columns named like the added ones are replaced; without ``details``
    nothing is added, and all input columns stay.
    """
    added = ("mix_pass", "mix_position", "mix_weight") if details else ()
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(BLOCKS))
    tokens = F.greatest(F.size(F.split(F.trim(F.coalesce(F.col(text_col), F.lit(""))), r"\s+")), F.lit(1))
    blocks = materialize(docs.select(source.alias("source"), block.alias("block"), tokens.alias("tokens"))
                        .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent, z, size = temperature(totals, budget, max_repeats, max_entropy)

    by_source = Window.partitionBy("source")
    whole = totals.agg(F.sum("tokens").alias("whole"))
    plan = blocks.crossJoin(F.broadcast(whole)).withColumn("own", F.sum("tokens").over(by_source))
    plan = plan.withColumn("weight", F.pow(F.col("own") / F.col("whole"), F.lit(exponent)) / F.lit(z))
    plan = plan.withColumn("passes", F.col("weight") * F.lit(float(size)) / F.col("own")).withColumn("full", F.floor("passes"))
    so_far = F.sum("tokens").over(by_source.orderBy(_unit(F.lit(seed), "source", "full", "block"), "block"))
    last = so_far - F.col("tokens") / 2 <= (F.col("passes") - F.col("full")) * F.col("own")
    plan = plan.withColumn("copies", F.col("full") + last.cast("int")).filter("copies > 0")
    plan = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in ("source", "block", "weight", "passes", "copies")])
    if blocks.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    used = docs.withColumns({"_mix_source": source, "_mix_block": block}).join(plan, ["_mix_source", "_mix_block"])
    used = used.select("*", F.explode(F.sequence(F.lit(0), F.col("_mix_copies").cast("int") - 1)).alias("_mix_pass"))
    if not details:
        return used.select(*kept)
    position = (F.col("_mix_pass") + _unit(F.lit(seed), "_mix_source", F.col("_mix_pass").cast("long"), "_mix_block")) / F.col("_mix_passes")
    return used.select(*kept, F.col("_mix_pass").alias("mix_pass"), F.least(position, F.lit(1.0)).alias("mix_position"),
                       F.col("_mix_weight").alias("mix_weight"))


def run_mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, small sources repeated at most twice, in an order that mixes the sources evenly."""
    return mix_sources(corpus_table(spark, base_dir, "documents"))
