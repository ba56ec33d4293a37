"""Tables set against each other in time, and the listing streams, against plain versions."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.operators.timeline import event_runs, in_force
from vitrina.plans import listings, rentals
from vitrina.schemas import  RENTAL_RECORD
from vitrina.sources.tables import read_table
from vitrina.streaming import listings as stream

START = dt.datetime(2024, 5, 1)


def minutes(n):
    return START + dt.timedelta(minutes=int(n))


@pytest.mark.parametrize("hours", [1, 24])
def test_version_in_force_equals_brute_force(spark, hours):
    rng = np.random.default_rng(hours)
    keys = ["hot"] * 6 + ["a", "b", None]
    moments = [(i, keys[rng.integers(9)], minutes(rng.integers(0, 9000)) if i % 40 else None) for i in range(500)] + [(1, "hot", minutes(50))] * 2
    versions = [(i, keys[rng.integers(8)], minutes(rng.integers(0, 9000))) for i in range(300)] + [(900, "hot", minutes(50)), (901, "hot", minutes(50)), (902, None, minutes(1)), (903, "a", None)]
    left = spark.createDataFrame(moments, "n int, k string, t timestamp_ntz")
    right = spark.createDataFrame(versions, "v int, k string, t timestamp_ntz").repartition(3)
    got = in_force(left, right, "k", "t", "t", ["v"], ["v"], hours=hours).collect()
    def current(k, t):
        found = [(vt, v) for v, vk, vt in versions if k is not None and t is not None and vk == k and vt is not None and vt <= t]
        return max(found)[1] if found else None
    assert sorted(map(tuple, got), key=str) == sorted(((n, k, t, current(k, t)) for n, k, t in moments), key=str)


def test_event_runs_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    times = {p: np.cumsum(rng.choice([1, 30, 700, 719, 720, 721, 2000], 200)) for p in (1, 2)}
    rows = [(p, minutes(t), f"u{rng.integers(5)}") for p, ts in times.items() for t in ts] + [(3, START, "u")]
    got = event_runs(spark.createDataFrame(rows, "p int, t timestamp_ntz, u string").repartition(4), "p", "t", {"n": F.lit(1)}, {"urls": "u"}).collect()
    expected = []
    for p in (1, 2, 3):
        run = []
        for _, t, u in sorted(r for r in rows if r[0] == p):
            if run and t - run[-1][0] > dt.timedelta(hours=12):
                expected.append((p, run[0][0], run[-1][0], len(run), len({u for _, u in run})))
                run = []
            run.append((t, u))
        expected.append((p, run[0][0], run[-1][0], len(run), len({u for _, u in run})))
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 50


def record(link, day, price, hour=0):
    when = (START + dt.timedelta(days=day, hours=hour)).strftime("%Y-%m-%d %H:%M:%S")
    return ("equipo", when, "t", None, price, *[0] * 9, link)


def run_alerts(spark, tmp_path, batches, replay=False):
    where = {n: str(tmp_path / n) for n in ("landing", "alerts", "memory", "checkpoint")}
    for rows in batches:  # every start goes on where the one before ended
        spark.createDataFrame(rows, RENTAL_RECORD).coalesce(1).write.mode("append").parquet(where["landing"])
        stream.watch_listings(spark, *where.values(), files_per_batch=1).awaitTermination()
        if replay:  # a crash after the batch wrote its results, before it was committed
            commits = sorted((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
            commits[-1].unlink()
            commits[-1].with_name(f".{commits[-1].name}.crc").unlink(missing_ok=True)
            stream.watch_listings(spark, *where.values(), files_per_batch=1).awaitTermination()
    return sorted((r.enlace, r.tipo, r.fecha[:10], r.precio_anterior, r.precio) for r in stream.current_alerts(spark, where["alerts"], where["memory"]).collect())


@pytest.mark.parametrize("replay", [False, True])
def test_alerts_are_raised_once(spark, tmp_path, replay):
    batches = [[record("a", 0, 500000.0), record("b", 0, 400000.0), record("c", 0, 0.0)],
               [record("b", 5, 400000.0)] * 2 + [record("a", 10, 450000.0)],
               [record("a", 10, 480000.0), record("b", 20, 0.0)],          # the same moment in two batches: the higher rent counts
               [record("b", 40, 300000.0), record("d", 45, 1.0)],
               [record("a", 100, 700000.0), record("d", 101, 900000.0)], [record("d", 101, 800000.0)], [record("d", 102, 700000.0)]]
    expected = [("a", "baja", "2024-05-11", 500000.0, 480000.0), ("a", "sin_ver", "2024-06-10", None, None), ("b", "baja", "2024-06-10", 400000.0, 300000.0),
                ("b", "sin_ver", "2024-07-10", None, None), ("c", "sin_ver", "2024-05-31", None, None), ("d", "baja", "2024-08-11", 900000.0, 700000.0),
                ("d", "sin_ver", "2024-07-15", None, None)]
    assert run_alerts(spark, tmp_path, batches, replay) == sorted(expected)


def test_alerts_equal_price_changes(spark, odd_dir, tmp_path):
    recs = rentals.records(spark, odd_dir)
    late = F.substring("fecha_extraccion", 1, 7)
    got = run_alerts(spark, tmp_path, [recs.filter(late < "2024-05").collect(), recs.filter(late == "2024-05").collect(), recs.filter(late > "2024-05").collect()])
    cuts = listings.listing_price_changes(recs).filter("precio < precio_anterior").collect()
    assert [a for a in got if a[1] == "baja"] == sorted((r.enlace, "baja", r.fecha_extraccion[:10], r.precio_anterior, r.precio) for r in cuts)
