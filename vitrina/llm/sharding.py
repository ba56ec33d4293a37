"""Documents dealt to shards of equal size that all hold the sources in the corpus's own proportions.

The rows of each source are shuffled by a seeded hash. The row at place r of n gets the fractional
rank (2r + 1) / 2n, and all rows are sorted by it: every stretch of that order holds the
sources in proportion, so cutting it into equal stretches gives the shards.

Neither sort gathers a source or the corpus in one task. Places are counted in cells: the rows
of a source that fall into one range of hashes, or all rows within one range of fractional
ranks. A cell's rows are ranked by themselves, and the cells before it are added from a table
with one row for each cell. There is one for every ``CELL`` rows and a few more, so they stay small at every size. Texts are
read once, for their size and checksum, and take no part in any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.tables import corpus_table
from vitrina.session import materialize

SHARDS = 40
#: Cells in a small table, and rows for each further one.
CELLS, CELL = 64, 100_000
#: Bytes that a row takes beside its text.
OVERHEAD = 16


def _before(cells: DataFrame, by: list[str], order: str, n: str) -> Column:
    """Sum of ``n`` over the cells before this one."""
    window = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(window), F.lit(0))


def deal_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 13, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                cell: int = CELL) -> DataFrame:
    """For every row of ``docs``: its shard and its place in it.

    Returns ``doc_id, source, size, text_crc32, shard, slot``. ``size`` is the text's UTF-8 bytes and ``OVERHEAD``.
    Shards differ by one row at most, and so nearly do the rows of any source in them. ``slot`` counts
    from 0 without gaps, in an order that mixes the sources evenly. Rows without a source
    form one of their own; NULL texts count as empty. Repeated rows each get a place. With fewer rows
    than shards, some shards stay empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.col(source_col).isNull().alias("unnamed"),
                       (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = materialize(rows.withColumn("mixed", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size", "text_crc32"), 1)))
    n = rows.count()
    cells = n // cell + CELLS
    # The upper 31 bits of the hash, cut into equal ranges.
    rows = rows.withColumn("part", F.shiftright(F.shiftright("mixed", 32) * F.lit(cells), 31))
    own = ["source", "unnamed"]
    counts = rows.groupBy(*own, "part").agg(F.count(F.lit(1)).alias("k"))
    counts = counts.withColumns({"earlier": _before(counts, own, "part", "k"), "whole": F.sum("k").over(Window.partitionBy(*own))})
    within = F.row_number().over(Window.partitionBy(*own, "part").orderBy("mixed", "doc_id", "text_crc32", "size")) - 1
    ranked = rows.join(counts, [*own, "part"]).withColumn("odd", 2 * (F.col("earlier") + within) + 1)
    ranked = ranked.withColumns({"rank": F.col("odd") / (2 * F.col("whole")), "cell": F.expr(f"odd * {cells} div (2 * whole)")})
    ranked = materialize(ranked.select("doc_id", *own, "size", "text_crc32", "mixed", "rank", "cell"))

    cell_sizes = ranked.groupBy("cell").agg(F.count(F.lit(1)).alias("k"))
    cell_sizes = cell_sizes.select("cell", _before(cell_sizes, [], "cell", "k").alias("earlier"))
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("cell").orderBy("rank", "source", "unnamed", "mixed", "doc_id", "text_crc32", "size")) - 1
    placed = ranked.join(cell_sizes, "cell").withColumn("place", place).withColumn("shard", F.expr(f"place * {shards} div {max(n, 1)}").cast("int"))
    first = F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")
    return placed.select("doc_id", F.when(~F.col("unnamed"), F.col("source")).alias("source"), "size", "text_crc32", "shard", (F.col("place") - first).alias("slot"))


def run_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards with equal numbers of rows."""
    dealt = deal_shards(corpus_table(spark, base_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
