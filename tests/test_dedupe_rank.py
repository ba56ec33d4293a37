"""Row preference, per-group limits and keyed sampling: brute force and partitioning invariance."""

import random

from pyspark.sql import functions as F

from vitrina.operators.clean import By, pick_one
from vitrina.operators.rank import top_n_per_group, train_test_split


def _rows():
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = rnd.choice(["k1", "k2", "k3", None]) if i % 7 else "hot"
        rows.append((key, rnd.choice(["2024-01-01", "2024-01-02", None]), rnd.choice([None, 1.0, 2.0, 2.0]),
                     rnd.choice(["b", "a", "ab", "", "ñ", None]), i))
    return rows


SCHEMA = "k string, fecha string, precio double, equipo string, id int"
ORDER = [By("fecha", descending=True), By("precio", descending=True), By("equipo")]


def _brute(rows):
    best = {}
    for r in rows:
        key = r[0]
        rank = ((r[1] is not None, r[1] or ""), (r[2] is not None, r[2] or 0.0),
                (r[3] is not None, tuple(-b for b in (r[3] or "").encode()) + (1,)))
        cur = best.get(key)
        if cur is None or rank > cur[0] or (rank == cur[0] and r[4] > cur[1][4]):
            best[key] = (rank, r)
    return sorted((v[1] for v in best.values()), key=lambda r: str(r[0]))


def test_pick_one_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in pick_one(df, ["k"], ORDER).collect()), key=lambda r: str(r[0]))
    exp = _brute(rows)
    # Preference terms decide except on exact ties; ties go to the greatest whole row.
    assert [r[:4] for r in got] == [r[:4] for r in exp]


def test_pick_one_shorter_string_first_when_ascending(spark):
    df = spark.createDataFrame([("k", "ab"), ("k", "a"), ("k", "b"), ("k", None)], "k string, s string")
    assert pick_one(df, ["k"], [By("s")]).collect()[0].s == "a"


def test_pick_one_independent_of_partitioning_and_idempotent(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    a = pick_one(df, ["k"], ORDER)
    b = pick_one(df.repartition(7, "id"), ["k"], ORDER)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    again = pick_one(a, ["k"], ORDER)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, a.collect()), key=str)


def test_top_n_per_group_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([1, 2, 3]) if i % 3 else 9, rnd.randint(1, 5), rnd.randint(0, 40), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, pagina int, pos int, id int").repartition(5)
    got = {(r.id, r.rango) for r in top_n_per_group(df, ["g"], [F.col("pagina"), F.col("pos"), F.col("id")], 25).collect()}
    exp = set()
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2], r[3]))
        exp |= {(r[3], i + 1) for i, r in enumerate(ordered[:25])}
    assert got == exp


def test_keyed_split_is_repeatable(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = train_test_split(df, key=["k"]).filter("lado = 'train'").count()
    b = train_test_split(df.repartition(9), key=["k"]).filter("lado = 'train'").count()
    assert a == b and 1200 < a < 1600


def test_global_rank_is_a_dense_numbering(spark):
    from vitrina.operators.rank import global_rank
    rnd = random.Random(9)
    rows = [(rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, id int").repartition(6)
    got = {r.id: r.rango for r in global_rank(df, [F.col("v").desc(), F.col("id")]).collect()}
    exp = {r[1]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
    assert got == exp
