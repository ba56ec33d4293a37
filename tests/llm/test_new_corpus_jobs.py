"""Periodic passages, vector codes and shards against plain versions, on small tables made up for these tests."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import periodic_runs, sharding, vector_codes


def plain_runs(words):
    """Every maximal run by comparing the words at every distance."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - p + 1):
            equal = i + p < len(words) and words[i] == words[i + p]
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i + p - start >= max(12, 2 * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted((s, e - s, p) for (s, e), p in found.items())


def periodic_texts():
    """Made-up texts whose runs have short and long periods, also runs between two periodic regions."""
    rng = np.random.default_rng(4)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    long = [f"w{k}" for k in rng.integers(0, 900, 130)]
    return [" ".join(t) for t in (
        "a" * 300, "ab" * 40 + "a" + "ab" * 40 + "a", ("x" * 60 + "y") * 3, fibonacci[-1], "abc" * 3, "abcdef" * 2, "abcdef" * 2 + "a",
        rng.choice(list("ab"), 400), rng.choice(list("abc"), 400), (("aab" * 30)[:70] + "c") * 4, long * 3 + long[:20], long + ["z"] + long)]


def test_runs_equal_brute_force(spark):
    texts = [*periodic_texts(), None, "", " \n\t", "one", "a a " * 12, " b" * 12]
    rows = [(i, t, -1) for i, t in enumerate(texts)] + [(0, texts[0], -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = periodic_runs.periodic_runs(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert sum(len(r.runs) for r in got) > 100
    for r in got:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        expected = plain_runs(words)
        assert [tuple(x) for x in r.runs] == expected
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 14), (2, None)], "doc_id long, text string")
    one, none = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one) == (1, 2, 12, 14, 1, 14000, sha256(b"0,12,2\n12,14,1\n").hexdigest(), sha256(b"a b c").hexdigest())
    assert tuple(none) == (2, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def plain_codes(rows, parts):
    """Product codes by the full distance of every part to every entry."""
    kept = sorted((i, [int(np.floor(4096.0 * np.float64(x))) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    cut = [[np.array(v[p * len(v) // parts:(p + 1) * len(v) // parts], dtype=object) for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:16]] for p in range(parts)]

    def assign():
        return [[min(range(len(books[p])), key=lambda e: (((c[p] - books[p][e]) ** 2).sum(), e)) for p in range(parts)] for c in cut]

    for _ in range(6):
        codes = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [c[p] for c, code in zip(cut, codes) if code[p] == e]
                if own:
                    books[p][e] = sum(own) // len(own)
    codes = assign()
    errors = [sum(int(((c[p] - books[p][code[p]]) ** 2).sum()) for p in range(parts)) for c, code in zip(cut, codes)]
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, errors):
        by_label[label] += e
    digest = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{e:02x}" for e in code), err, by_label[label], digest) for (i, _, label), code, err in zip(kept, codes, errors)]


@pytest.mark.parametrize("dtype,length", [("float", 24), ("double", 16), ("float", 8)])
def test_vector_codes_equal_brute_force(spark, dtype, length):
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(20, length))
    rows = [(i, np.asarray(centres[i % 20] + rng.normal(size=length) * 0.2, np.float32).tolist(), None if i % 7 == 0 else i % 3) for i in range(300)]
    rows += [(500, None, 1), (501, [None] + [0.5] * (length - 1), 1), (502, [float("nan")] * length, 1), (503, [float("-inf")] * length, 1), (504, [0.0] * length, 9), (505, rows[3][1], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], f"vec_id long, embedding array<{dtype}>, label int, code string").repartition(3)
    got = sorted(map(tuple, vector_codes.compress(table).collect()))
    assert got == sorted(plain_codes(rows, 8))


def test_vector_codes_of_few_uneven_or_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0, 3.0], 1), (1, [1.0], 1), (3, [], None)], "vec_id long, embedding array<float>, label int")
    rows = {r.vec_id: r for r in vector_codes.compress(table).collect()}
    assert len(rows) == 3 and all(r.error == 0 for r in rows.values()) and len(rows[1].code) == 16
    assert vector_codes.compress(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(table.withColumn("embedding", F.array(F.lit(1e9).cast("float"))))


def test_hadamard_keeps_distances_and_orders_by_sign_changes():
    rows = vector_codes.hadamard(np.eye(16, dtype=np.int64)).T
    assert (rows @ rows.T == 16 * np.eye(16)).all()
    assert [(np.diff(r) != 0).sum() for r in rows] == list(range(16))


@pytest.mark.parametrize("cell", [7, 100_000])
def test_shards_are_equal_and_match_the_mixture(spark, cell):
    rows = [(i, "same text" if i % 3 else f"text ñ {i}" * (i % 5), "big" if i % 3 else f"s{i % 9}", 5) for i in range(2000)]
    rows += [(3000, None, None, 5), (3001, "", None, 5), (3002, "x", "", 5), (3002, "x", "", 5), (None, "y", "big", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int").repartition(5)
    got = sharding.deal_shards(docs, shards=16, cell=cell).collect()
    assert Counter((r.doc_id, r.source, r.size, r.text_crc32) for r in got) == Counter(
        (i, s, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, s, _ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source, n in Counter(r[2] for r in rows).items():
        held = Counter(r.shard for r in got if r.source == source)
        assert all(abs(held[s] - n / 16) <= 2 for s in range(16)), source
    again = sharding.deal_shards(docs.repartition(2), shards=16, cell=cell).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_shards_of_small_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, "b", "s")], "doc_id long, text string, source string")
    assert sorted(r.slot for r in sharding.deal_shards(docs).collect()) == [0, 0]
    assert sharding.deal_shards(docs.limit(0)).count() == 0
