"""Data-quality profiles and distribution summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_funnel(df: DataFrame, steps: Sequence[tuple[str, object]]) -> DataFrame:
    """One row: ``total`` plus a count per named cumulative predicate, and ``vacia``."""
    cond = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, pred in steps:
        cond = cond & pred
        aggs.append(F.count_if(cond).alias(name))
    out = df.agg(*aggs)
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out.columns],
                      (F.col("total") == 0).alias("vacia"))


def count_by(df: DataFrame, key: str, name: str = "filas") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: per column the number of NULLs, or NaNs for floating columns."""
    cols = list(cols or df.columns)
    aggs = []
    for c in cols:
        dt = df.schema[c].dataType
        miss = F.col(c).isNull()
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).cast("bigint").alias(c))
    return df.agg(*aggs)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n, mean, sample stddev, min and max, all typed numbers, in one scan."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("media"),
                 F.col(f"s{i}").alias("desviacion"), F.col(f"lo{i}").alias("minimo"), F.col(f"hi{i}").alias("maximo"))
        for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows (NULLs and NaNs equal) and the difference."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = groups.agg(F.sum("_n").alias("total"), F.count(F.lit(1)).alias("unicos"))
    out = out.select(F.coalesce("total", F.lit(0)).cast("bigint").alias("total"), F.col("unicos").cast("bigint"))
    return out.withColumn("duplicados", F.col("total") - F.col("unicos"))


def category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Integer codes per label: most frequent first, ties by label; NULL gets the extra last code.

    Labels of all columns are counted in one partial aggregation and numbered by
    one distributed global rank, so no step holds every label in one task.
    """
    from vitrina.operators.rank import global_rank
    long = df.select(*cols).unpivot([], list(cols), "columna", "etiqueta")
    counts = long.groupBy("columna", "etiqueta").agg(F.count(F.lit(1)).alias("filas"))
    order = [F.col("columna"), F.col("etiqueta").isNull(), F.col("filas").desc(), F.encode("etiqueta", "UTF-8").asc()]
    ranked = global_rank(counts, order, "_r", start=0)
    # One row per column asked for.
    firsts = F.broadcast(ranked.groupBy("columna").agg(F.min("_r").alias("_first")))
    return ranked.join(firsts, "columna").select(
        "columna", "etiqueta", (F.col("_r") - F.col("_first")).cast("int").alias("codigo"), F.col("filas").cast("bigint"))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], list(cols), "columna", "valor")
            .filter(F.col("valor").isNotNull() & ~F.isnan("valor")))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column; bin b covers [lo + b*w, lo + (b+1)*w), the last also holds hi.

    Empty bins are reported with 0. A column with no values gives no rows;
    a constant column has all its values in bin 0.
    """
    vals = _long_values(df, cols)
    stats = vals.groupBy("columna").agg(F.min("valor").alias("lo"), F.max("valor").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One row per column: bounded by the number of columns asked for.
    located = vals.join(F.broadcast(stats), "columna")
    raw = F.floor((F.col("valor") - F.col("lo")) / F.col("w")).cast("int")
    b = (F.when(F.col("w") == 0, F.lit(0))
         .when(F.col("valor") < F.col("lo") + raw * F.col("w"), raw - 1)
         .when(F.col("valor") >= F.col("lo") + (raw + 1) * F.col("w"), raw + 1).otherwise(raw))
    b = F.greatest(F.lit(0), F.least(F.lit(bins - 1), b))
    counts = located.withColumn("bin", b).groupBy("columna", "bin").agg(F.count(F.lit(1)).alias("filas"))
    grid = stats.select("columna", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["columna", "bin"], "left")
    return out.select(
        "columna", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("desde"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("hasta"),
        F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas"),
    )


def density_curve(df: DataFrame, col: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid, also scaled to histogram counts.

    Bandwidth is ``s * n^(-1/5)`` (Scott's rule, sample stddev); the grid runs
    from ``lo - 3h`` to ``hi + 3h``. Equal values are collapsed to weights
    first, so the work is ``points`` times the number of distinct values, and
    every partition sums its own contributions before the shuffle. The
    statistics are one scalar subquery, evaluated once.
    """
    v = F.col(col).cast("double")
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    st = vals.select(F.struct(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                              F.min("v").alias("lo"), F.max("v").alias("hi")).alias("st")).scalar()
    n, lo, hi = st["n"], st["lo"], st["hi"]
    h = st["s"] * F.pow(n, F.lit(-0.2))
    x0 = lo - 3 * h
    dx = ((hi + 3 * h) - x0) / F.lit(points - 1)
    weights = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    grid = weights.select("v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    z = (x0 + F.col("j") * dx - F.col("v")) / h
    dens = grid.groupBy("j").agg(F.sum(F.col("w") * F.exp(-(z * z) / 2)).alias("k"))
    dens = dens.filter(n >= 2).withColumn("densidad", F.col("k") / (n * h * F.lit(math.sqrt(2 * math.pi))))
    return dens.select(F.col("j").cast("int").alias("j"), (x0 + F.col("j") * dx).alias("x"), "densidad",
                       (F.col("densidad") * n * (hi - lo) / F.lit(bins)).alias("conteo"))


def box_stats(df: DataFrame, key: str, col: str) -> DataFrame:
    """Per group: exact quartiles (linear interpolation, see ``exact_quantiles``), whiskers at
    the last value within 1.5 IQR and the number of values outside them.

    A value lies outside the whiskers exactly when it lies outside the fences,
    so whiskers and outliers come from one pass over the rows joined to the
    per-group quartiles.
    """
    vals = df.select(key, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = exact_quantiles(vals, "v", [0.25, 0.5, 0.75], ["q1", "mediana", "q3"], by=[key])
    q = q.withColumn("lo_f", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi_f", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # One row per group; adaptive execution broadcasts it when it is small.
    j = vals.join(q.select(key, "lo_f", "hi_f"), key)
    wh = j.groupBy(key).agg(
        F.min(F.when(F.col("v") >= F.col("lo_f"), F.col("v"))).alias("bigote_inf"),
        F.max(F.when(F.col("v") <= F.col("hi_f"), F.col("v"))).alias("bigote_sup"),
        F.count_if((F.col("v") < F.col("lo_f")) | (F.col("v") > F.col("hi_f"))).cast("bigint").alias("atipicos"))
    return q.join(wh, key).select(key, F.col("n").cast("bigint"), "q1", "mediana", "q3",
                                  "bigote_inf", "bigote_sup", "atipicos")


def approx_quantiles(df: DataFrame, key: str, col: str, probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact count and approximate quantiles (rank error about n/accuracy)."""
    vals = df.select(key, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    agg = vals.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("q"))
    return agg.select(key, F.col("n").cast("bigint"), *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def percentile_bounds(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99, pad: float = 1.0) -> DataFrame:
    """Exact lower and upper percentiles per column (linear interpolation), padded by ``pad``, for plot limits."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "componente", "v")
    out = exact_quantiles(long, "v", [lo, hi], ["p01", "p99"], by=["componente"]).select("componente", "p01", "p99")
    return out.withColumn("limite_inf", F.col("p01") - pad).withColumn("limite_sup", F.col("p99") + pad)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles per group by linear interpolation at 0-based position (n-1)p.

    No group's values are gathered in one place: the values are sorted across
    the cluster (a range-partitioned sort splits even a hot group), every
    value gets its global position, and the two values around each target
    position are picked with an equi-join on that position. Returns one row
    per group with ``n`` and one column per name.
    """
    from vitrina.operators.rank import global_rank

    by = list(by)
    vals = df.select(*by, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    ranked = global_rank(vals, [*[F.col(b).asc_nulls_first() for b in by], F.col("_v")], "_pos", start=0)
    groups = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("_start"))
    wanted = [F.struct(F.lit(i).alias("q"), ((F.col("n") - 1) * F.lit(float(p))).alias("pos")) for i, p in enumerate(probs)]
    targets = groups.select(*by, "n", "_start", F.explode(F.array(*wanted)).alias("t"))
    targets = targets.select(*by, "n", "_start", F.col("t.q").alias("q"), F.col("t.pos").alias("pos"))
    ends = targets.select(*by, "n", "q", "pos", F.explode(F.array(
        F.struct(F.lit(0).alias("lado"), (F.col("_start") + F.floor("pos")).cast("bigint").alias("_pos")),
        F.struct(F.lit(1).alias("lado"), (F.col("_start") + F.ceil("pos")).cast("bigint").alias("_pos")))).alias("e"))
    ends = ends.select(*by, "n", "q", "pos", "e.lado", "e._pos")
    picked = ends.join(ranked.select("_pos", "_v"), "_pos")
    per_q = picked.groupBy(*by, "n", "q", "pos").agg(
        F.max(F.when(F.col("lado") == 0, F.col("_v"))).alias("v0"), F.max(F.when(F.col("lado") == 1, F.col("_v"))).alias("v1"))
    lower, higher = F.floor("pos"), F.ceil("pos")
    value = F.when(lower == higher, F.col("v0")).otherwise(
        (higher - F.col("pos")) * F.col("v0") + (F.col("pos") - lower) * F.col("v1"))
    per_q = per_q.withColumn("valor", value)
    aggs = [F.max(F.when(F.col("q") == i, F.col("valor"))).alias(nm) for i, nm in enumerate(names)]
    return per_q.groupBy(*by, "n").agg(*aggs)
