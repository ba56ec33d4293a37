"""Comparing the members of candidate groups in blocks, and naming the linked classes.

A group of similar items may hold a third of a table. It is cut into blocks of
bounded size, and every pair of blocks is one small task. A task returns
one row for each of its items that has links (how many, and the smallest item it is
connected with there), never a row for each pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import Workspace
from vitrina.operators.dbscan import connected_components

BLOCK = 512


def deal_blocks(members: DataFrame, group: list[str], item: str, block: int = BLOCK) -> DataFrame:
    """``members`` dealt to pairs of blocks: adds ``own``, ``left`` and ``right``.

    Groups of one item are dropped, as nothing in them can be compared. A group
    of up to ``block`` items is the single pair (0, 0).
    """
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    dealt = members.join(sizes, group).withColumn("_k", F.ceil(F.col("_n") / F.lit(block)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(item), F.col("_k")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_k").cast("int") - 1)))
    return dealt.withColumns({"left": F.least("own", "_other"), "right": F.greatest("own", "_other")}).drop("_n", "_k", "_other")


def probably_listed(rows: DataFrame, item: str, ids: DataFrame, bits: int = 26) -> DataFrame:
    """``rows`` with ``_listed``: false for those whose ``item`` is surely not in the single column of ``ids``.

    A filter of 2^``bits`` bits is broadcast, as at most a 64th as many words, however many ids there are. More ids make
    it less selective, never wrong, so an exact join of the rest must follow.
    """
    place = lambda c: F.pmod(F.xxhash64(c.cast("long")), F.lit(1 << bits))
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))
    listed = place(F.col(ids.columns[0]))
    words = ids.select(F.shiftright(listed, 6).alias("_word"), bit(listed).alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    own = place(F.col(item))
    found = rows.withColumn("_word", F.shiftright(own, 6)).join(F.broadcast(words), "_word", "left")
    hit = F.coalesce(F.col("_bits").bitwiseAND(bit(own)) != 0, F.lit(False))
    return found.withColumn("_listed", hit).drop("_word", "_bits")


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position, the smallest id connected with it by the links ``a[i] - b[i]``."""
    label = ids.copy()
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == label).all():
            break
        label = new
    return label


def name_classes(space: Workspace, found: DataFrame) -> DataFrame:
    """``item, links, component`` for every item with links, from the tasks' rows ``item, links, root``."""
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    edges = found.filter("item != root").select(F.col("item").alias("src"), F.col("root").alias("dst")).distinct()
    labels = connected_components(links.select(F.col("item").alias("node")), edges)
    return space.keep(links.join(labels.withColumnRenamed("node", "item"), "item").select("item", "links", F.col("label").alias("component")))
