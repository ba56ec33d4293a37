"""Distributed DBSCAN against a brute-force implementation on small point sets."""

import random

from vitrina.operators.dbscan import dbscan


def brute(points, eps, m):
    n, e2 = len(points), eps * eps
    nb = [[j for j in range(n) if (points[i][0] - points[j][0]) ** 2 + (points[i][1] - points[j][1]) ** 2 <= e2]
          for i in range(n)]
    core = [len(nb[i]) >= m for i in range(n)]
    comp, c = [-1] * n, 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], c
            while stack:
                u = stack.pop()
                for v in nb[u]:
                    if core[v] and comp[v] < 0:
                        comp[v] = c
                        stack.append(v)
            c += 1
    first = {}
    for i in range(n):
        if core[i]:
            first[comp[i]] = min(first.get(comp[i], (float("inf"), float("inf"))), points[i])
    rename = {k: r for r, k in enumerate(sorted(first, key=first.get))}
    out = []
    for i in range(n):
        if core[i]:
            cl = rename[comp[i]]
        else:
            cs = [rename[comp[j]] for j in nb[i] if core[j]]
            cl = min(cs) if cs else -1
        out.append((points[i][0], points[i][1], cl, core[i]))
    return sorted(out)


def _blobs(seed):
    rnd = random.Random(seed)
    pts = []
    for cx, cy, n, s in [(0, 0, 120, 0.4), (2.6, 2.4, 90, 0.45), (3.4, 2.6, 50, 0.3), (-3, 2, 25, 0.5), (5, -4, 6, 0.2)]:
        pts += [(round(cx + rnd.gauss(0, s), 3), round(cy + rnd.gauss(0, s), 3)) for _ in range(n)]
    pts += [(round(rnd.uniform(-7, 7), 3), round(rnd.uniform(-7, 7), 3)) for _ in range(60)]
    pts += pts[:25]  # repeated rows are separate points at the same place
    return pts


def test_matches_brute_force(spark):
    for seed in (1, 2):
        pts = _blobs(seed)
        df = spark.createDataFrame(pts, "pc1 double, pc2 double")
        got = sorted(tuple(r) for r in dbscan(df, eps=0.5, min_samples=5).collect())
        assert got == brute(pts, 0.5, 5)


def test_chain_of_sparse_cells_and_border_points(spark):
    # Points spaced 0.3 apart on a line: every cell is sparse, cores link through neighbours.
    pts = [(round(0.3 * i, 3), 0.0) for i in range(30)] + [(0.0, 0.45), (9.0, 0.49), (20.0, 20.0)]
    df = spark.createDataFrame(pts, "pc1 double, pc2 double")
    got = sorted(tuple(r) for r in dbscan(df, eps=0.5, min_samples=4).collect())
    assert got == brute(pts, 0.5, 4)


def test_null_coordinates_are_not_points(spark):
    df = spark.createDataFrame([(0.0, 0.0), (None, 1.0), (0.1, 0.1)], "pc1 double, pc2 double")
    assert dbscan(df, eps=0.5, min_samples=2).count() == 2


def test_dense_region_and_near_gap(spark):
    import numpy as np
    rnd = np.random.default_rng(4)
    a = rnd.uniform(0, 3, size=(900, 2))
    b = rnd.uniform(0, 1.5, size=(300, 2)) + np.array([3.55, 0.0])  # a gap just over eps
    c = rnd.uniform(-6, 9, size=(120, 2))
    pts = [tuple(map(float, np.round(p, 4))) for p in np.vstack([a, b, c])]
    df = spark.createDataFrame(pts, "pc1 double, pc2 double")
    got = sorted(tuple(r) for r in dbscan(df, eps=0.5, min_samples=5).collect())
    assert got == brute(pts, 0.5, 5)
    refined = dbscan(df, eps=0.5, min_samples=5, pairs_per_point=0, max_levels=3)
    assert sorted(tuple(r) for r in refined.collect()) == got
