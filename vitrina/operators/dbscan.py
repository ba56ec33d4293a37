"""Distributed DBSCAN on two coordinates, built from joins and aggregations.

Semantics: neighbours of p are the points at Euclidean distance <= eps, p
included; a core point has at least ``min_samples`` neighbours; clusters are
the connected groups of core points (two cores linked when within eps); a
non-core point within eps of a core joins the adjacent cluster with the
smallest number, otherwise it is noise (-1). Clusters are numbered 0, 1, ...
by their smallest core point in (x, y) order.

Plan (grid DBSCAN, after Gan and Tao, SIGMOD 2015):

1. Repeated points collapse to weighted locations.
2. Locations fall in square cells of side just under eps/sqrt(2), so any two
   points of one cell are within eps. A cell holding at least ``min_samples``
   points is all core, with no distance computed.
3. Locations of the other ("sparse") cells count their neighbours by an
   equi-join on the sub-cells within reach (each cell is split into R x R of
   them). A sparse cell holds fewer than ``min_samples`` points, so this join
   emits at most about ``25 * min_samples`` rows per location: linear in the input.
4. Core cells are linked when two of their cores are within eps. A pair of
   non-empty sub-cells whose farthest corners are within eps links the cells
   outright.
5. Connected components over those certain links. Sub-cell pairs that
   straddle the eps boundary *and* whose cells are still in different
   components are refined (each level splits a sub-cell R x R and links, drops
   or keeps child pairs by the same distance bounds) until comparing the points
   left takes no more than ``pairs_per_point`` comparisons for each location, so this
   step is linear too. Inside a dense region every cell is already connected, and
   components that a level links are not compared again. The components are then
   merged over the links found.
6. Components are found by min-label propagation with pointer jumping;
   every round is checkpointed to the session's checkpoint folder, and the
   job fails if it does not converge in ``max_rounds``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.rank import global_rank
from vitrina.session import materialize


def _dist2(ax, ay, bx, by):
    return (F.col(ax) - F.col(bx)) ** 2 + (F.col(ay) - F.col(by)) ** 2


def _offsets(reach: int, skip_origin: bool = False):
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
                     if not (skip_origin and dx == 0 and dy == 0)])


def _reach_offsets(sub: int):
    """Offsets to all sub-cells that may hold a point within eps: a cell's diagonal is eps, and it is ``sub`` sub-cells wide."""
    reach = math.ceil(sub * math.sqrt(2.0)) + 1
    near = lambda d: max(abs(d) - 1, 0) ** 2
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
                     if near(dx) + near(dy) <= 2 * sub * sub + 1])


def _cell_id(cx, cy):
    # Injective for |cy| < 2^31; larger grids overflow and fail under ANSI mode.
    return F.col(cx) * F.lit(4294967296) + F.col(cy)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest reachable node id per node, for an undirected graph of long ids.

    ``nodes`` has ``node``; ``edges`` has ``src`` and ``dst``. Each round
    propagates the minimum label over edges and then jumps labels to their
    label's label; labels only decrease, so the total falls until it is fixed.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.distinct())
    labels = materialize(nodes.select("node", F.col("node").alias("label")).distinct())
    total = labels.select(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    for _ in range(max_rounds):
        sent = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        merged = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        a, b = merged.alias("a"), merged.alias("b")
        jumped = a.join(b, F.col("a.label") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.least(F.col("a.label"), F.col("b.label")).alias("label"))
        labels = materialize(jumped)
        new_total = labels.select(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new_total == total:
            return labels
        total = new_total
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def dbscan(df: DataFrame, x: str = "pc1", y: str = "pc2", eps: float = 0.5, min_samples: int = 5,
           sub: int = 4, pairs_per_point: int = 16, max_levels: int = 20, max_rounds: int = 200) -> DataFrame:
    """Every input row's ``(x, y)`` with ``cluster`` (-1 for noise) and ``es_nucleo``.

    ``max_levels`` ends the refinement where sub-cells reach the precision of doubles.
    Rows with a NULL or NaN coordinate are not points and are left out.
    """
    side = eps / math.sqrt(2.0) * (1.0 - 1e-9)
    ss = side / sub
    eps2 = eps * eps
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    pts = pts.filter(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))

    loc = pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
    loc = loc.withColumn("sx", F.floor(F.col("x") / ss)).withColumn("sy", F.floor(F.col("y") / ss))
    loc = loc.withColumn("cx", F.floor(F.col("sx") / sub)).withColumn("cy", F.floor(F.col("sy") / sub))
    cells = loc.groupBy("cx", "cy").agg(F.sum("w").alias("cw"))
    loc = materialize(loc.join(cells, ["cx", "cy"]).withColumn("nid", _cell_id("cx", "cy")))

    # Neighbour weights of locations in sparse cells: join on the nearby sub-cells.
    probe = loc.filter(F.col("cw") < min_samples).select(
        F.col("x").alias("px"), F.col("y").alias("py"), "sx", "sy", F.explode(_reach_offsets(sub)).alias("o"))
    probe = probe.select("px", "py", (F.col("sx") + F.col("o.dx")).alias("sx"), (F.col("sy") + F.col("o.dy")).alias("sy"))
    targets = loc.select("sx", "sy", F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("w").alias("qw"),
                         F.col("nid").alias("qnid"))
    pairs = probe.join(targets, ["sx", "sy"]).filter(_dist2("px", "py", "qx", "qy") <= eps2)
    pairs = materialize(pairs.select("px", "py", "qx", "qy", "qw", "qnid"))
    nbr = pairs.groupBy("px", "py").agg(F.sum("qw").alias("nw"))

    loc = loc.join(nbr, (loc["x"] == nbr["px"]) & (loc["y"] == nbr["py"]), "left")
    loc = loc.withColumn("core", (F.col("cw") >= min_samples) | (F.coalesce(F.col("nw"), F.lit(0)) >= min_samples))
    loc = materialize(loc.select("x", "y", "w", "sx", "sy", "cx", "cy", "nid", "core"))
    cores = loc.filter("core")

    # Links between core cells through sub-cells.
    csub = cores.groupBy("nid", "cx", "cy", "sx", "sy").agg(F.count(F.lit(1)).alias("n"))
    left = csub.select("nid", "sx", "sy", "n", F.explode(_offsets(2, skip_origin=True)).alias("o"), "cx", "cy")
    left = left.select("nid", "sx", "sy", "n", (F.col("cx") + F.col("o.dx")).alias("bcx"), (F.col("cy") + F.col("o.dy")).alias("bcy"))
    right = csub.select(F.col("nid").alias("bnid"), F.col("cx").alias("bcx"), F.col("cy").alias("bcy"),
                        F.col("sx").alias("bsx"), F.col("sy").alias("bsy"), F.col("n").alias("bn"))
    sp = left.join(right, ["bcx", "bcy"]).filter(F.col("nid") < F.col("bnid"))
    di, dj = F.abs(F.col("sx") - F.col("bsx")), F.abs(F.col("sy") - F.col("bsy"))
    far2 = ((di + 1) * ss) ** 2 + ((dj + 1) * ss) ** 2
    near2 = (F.greatest(di - 1, F.lit(0)) * ss) ** 2 + (F.greatest(dj - 1, F.lit(0)) * ss) ** 2
    sp = sp.select("nid", "bnid", "sx", "sy", "bsx", "bsy", (F.col("n") * F.col("bn")).alias("work"), far2.alias("far2"), near2.alias("near2"))
    sure = sp.filter(F.col("far2") <= eps2).select(F.col("nid").alias("src"), F.col("bnid").alias("dst")).distinct()
    nodes = cores.select(F.col("nid").alias("node")).distinct()
    first = connected_components(nodes, sure, max_rounds)

    # Boundary pairs whose cells are still in different components: refine, then compare points.
    la, lb = first.select(F.col("node").alias("nid"), F.col("label").alias("la")), \
        first.select(F.col("node").alias("bnid"), F.col("label").alias("lb"))
    unsure = sp.filter((F.col("far2") > eps2) & (F.col("near2") <= eps2)).join(la, "nid").join(lb, "bnid")
    unsure = materialize(unsure.filter(F.col("la") != F.col("lb")).select("nid", "bnid", "la", "lb", "sx", "sy", "bsx", "bsy", "work"))
    found = []
    size, most = ss, pairs_per_point * loc.count()
    for _ in range(max_levels):
        if (unsure.agg(F.sum("work")).first()[0] or 0) <= most:
            break
        size = size / sub
        child = cores.select("nid", F.floor(F.col("x") / size).alias("cx_"), F.floor(F.col("y") / size).alias("cy_"))
        child = child.groupBy("nid", "cx_", "cy_").agg(F.count(F.lit(1)).alias("n")).withColumn("px", F.floor(F.col("cx_") / sub)).withColumn("py", F.floor(F.col("cy_") / sub))
        a = child.select("nid", F.col("px").alias("sx"), F.col("py").alias("sy"), F.col("cx_").alias("ax"), F.col("cy_").alias("ay"), "n")
        b = child.select(F.col("nid").alias("bnid"), F.col("px").alias("bsx"), F.col("py").alias("bsy"),
                         F.col("cx_").alias("bx"), F.col("cy_").alias("by"), F.col("n").alias("bn"))
        pairs2 = unsure.join(a, ["nid", "sx", "sy"]).join(b, ["bnid", "bsx", "bsy"])
        di2, dj2 = F.abs(F.col("ax") - F.col("bx")), F.abs(F.col("ay") - F.col("by"))
        far = ((di2 + 1) * size) ** 2 + ((dj2 + 1) * size) ** 2
        near = (F.greatest(di2 - 1, F.lit(0)) * size) ** 2 + (F.greatest(dj2 - 1, F.lit(0)) * size) ** 2
        pairs2 = materialize(pairs2.select("nid", "bnid", "la", "lb", "ax", "ay", "bx", "by", (F.col("n") * F.col("bn")).alias("work"),
                                           far.alias("far2"), near.alias("near2")))
        found.append(pairs2.filter(F.col("far2") <= eps2).select("la", "lb").distinct())
        unsure = pairs2.filter((F.col("far2") > eps2) & (F.col("near2") <= eps2)).join(found[-1], ["la", "lb"], "left_anti").select(
            "nid", "bnid", "la", "lb", F.col("ax").alias("sx"), F.col("ay").alias("sy"),
            F.col("bx").alias("bsx"), F.col("by").alias("bsy"), "work")
    pa = cores.select("nid", F.floor(F.col("x") / size).alias("sx"), F.floor(F.col("y") / size).alias("sy"),
                      F.col("x").alias("ax"), F.col("y").alias("ay"))
    pb = cores.select(F.col("nid").alias("bnid"), F.floor(F.col("x") / size).alias("bsx"),
                      F.floor(F.col("y") / size).alias("bsy"), F.col("x").alias("bx"), F.col("y").alias("by"))
    checked = unsure.join(pa, ["nid", "sx", "sy"]).join(pb, ["bnid", "bsx", "bsy"])
    checked = checked.filter(_dist2("ax", "ay", "bx", "by") <= eps2).select("la", "lb")
    for f in found:
        checked = checked.unionByName(f)
    comp_edges = checked.select(F.col("la").alias("src"), F.col("lb").alias("dst")).distinct()
    merged = connected_components(first.select(F.col("label").alias("node")).distinct(), comp_edges, max_rounds)
    labels = first.join(merged.select(F.col("node").alias("label"), F.col("label").alias("final")), "label")
    labels = labels.select("node", F.col("final").alias("label"))

    # Number the clusters by their smallest core point, with a distributed rank.
    first = cores.join(labels, cores["nid"] == labels["node"]).groupBy("label").agg(F.min(F.struct("x", "y")).alias("first"))
    numbered = global_rank(first, [F.col("first")], "cluster", start=0).withColumn("cluster", F.col("cluster").cast("int"))
    cell_cluster = labels.join(numbered, "label").select(F.col("node").alias("nid"), "cluster")

    core_q = loc.filter("core").select(F.col("x").alias("qx"), F.col("y").alias("qy"))
    border = pairs.join(core_q, ["qx", "qy"]).join(cell_cluster.withColumnRenamed("nid", "qnid"), "qnid")
    border = border.groupBy("px", "py").agg(F.min("cluster").alias("bc"))

    out = loc.join(cell_cluster, "nid", "left").join(border, (loc["x"] == border["px"]) & (loc["y"] == border["py"]), "left")
    out = out.select("x", "y", F.when(F.col("core"), F.col("cluster")).otherwise(F.coalesce("bc", F.lit(-1))).cast("int").alias("cluster"),
                     F.col("core").alias("es_nucleo"))
    return pts.join(out, ["x", "y"]).select(F.col("x").alias(x), F.col("y").alias(y), "cluster", "es_nucleo")
