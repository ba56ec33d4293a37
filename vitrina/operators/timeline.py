"""Tables set against each other in time: the row in force at a moment, and runs of close events.

Both cut time into cells first. Inside a cell rows are handled by themselves, and from cell to cell
only one small row is passed on, so a key that holds a large share of a table is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cell(time: str, hours: int) -> Column:
    return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(hours * 3_600_000_000))


def in_force(moments: DataFrame, versions: DataFrame, key: str, moment: str, since: str, order: Sequence[str], values: Sequence[str], hours: int = 24) -> DataFrame:
    """``moments`` with the ``values`` of the latest row of ``versions`` that has the same key and is not later.

    ``moment`` and ``since`` name the time columns of the two tables; of versions of one time the greatest by ``order``
    counts. The output has the rows of ``moments``, with NULL values where no version was in force. Rows without
    a key or time match nothing. Both tables are merged in time order; no pairs are formed.
    """
    named = versions.select(F.col(key).alias("_key"), F.col(since).alias("_at"), F.struct(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(order)], *values).alias("_v")).filter("_key IS NOT NULL AND _at IS NOT NULL")
    one = named.groupBy("_key", "_at").agg(F.max("_v").alias("_v"))
    rows = moments.select(F.struct(*[F.col(f"`{c}`") for c in moments.columns]).alias("_row"), F.col(key).alias("_key"), F.col(moment).alias("_at"))
    both = rows.unionByName(one, allowMissingColumns=True).withColumn("_cell", _cell("_at", hours))
    cells = one.withColumn("_cell", _cell("_at", hours)).groupBy("_key", "_cell").agg(F.max_by("_v", "_at").alias("_v"))
    cells = cells.unionByName(rows.select("_key", _cell("_at", hours).alias("_cell")).distinct(), allowMissingColumns=True)
    cells = cells.groupBy("_key", "_cell").agg(F.first("_v", ignorenulls=True).alias("_v"))
    earlier = F.last("_v", ignorenulls=True).over(Window.partitionBy("_key").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    carried = cells.select("_key", "_cell", earlier.alias("_carried"))
    # At equal times versions come first, as they have no row.
    within = Window.partitionBy("_key", "_cell").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_v", F.last("_v", ignorenulls=True).over(within)).filter("_row IS NOT NULL")
    found = found.join(carried, ["_key", "_cell"], "left").withColumn("_v", F.coalesce("_v", "_carried"))
    usable = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    return found.select("_row.*", *[F.when(usable, F.col(f"_v.{v}")).alias(v) for v in values])


def event_runs(events: DataFrame, by: str, time: str, sums: dict[str, Column], distinct: dict[str, str], gap_hours: int = 12) -> DataFrame:
    """Runs of events of each ``by`` value: a new one begins after more than ``gap_hours`` without any.

    Returns ``by, inicio, fin``, the sums and the distinct counts of each run. Events of one cell of half
    the gap always belong together, so only the cells are put in order.
    """
    rows = events.select(by, F.col(time).alias("_t"), _cell(time, gap_hours // 2).alias("_cell"),
                         *[c.alias(n) for n, c in sums.items()], *[F.col(c).alias(n) for n, c in distinct.items()])
    parts = rows.groupBy(by, "_cell", *distinct).agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), *[F.sum(n).alias(n) for n in sums])
    cells = parts.groupBy(by, "_cell").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    order = Window.partitionBy(by).orderBy("_cell")
    begins = F.coalesce(F.lag("_last").over(order) + F.expr(f"INTERVAL {gap_hours} HOURS") < F.col("_first"), F.lit(True))
    numbered = cells.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order)).select(F.col(by).alias("_by"), F.col("_cell").alias("_of"), "_run")
    joined = parts.join(numbered, parts[by].eqNullSafe(numbered["_by"]) & (parts["_cell"] == numbered["_of"]))
    return joined.groupBy(by, "_run").agg(F.min("_first").alias("inicio"), F.max("_last").alias("fin"), *[F.sum(n).alias(n) for n in sums],
                                          *[F.count_distinct(n).alias(n) for n in distinct]).drop("_run")
