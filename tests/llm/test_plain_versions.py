"""Archives, toxicity and quality scores against plain Python versions of their definitions."""

import os
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1
from itertools import combinations

import numpy as np
import pytest

from vitrina.llm import quality, toxicity, warc


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_index_equals_a_plain_version(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.exists(f"{base}/pages.parquet"):
        pytest.skip(f"no pages in {folder}")
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{base}/pages.parquet").select("page_id", "html").collect()]
    same = defaultdict(list)
    for page_id, payload in pages:
        same[payload].append(page_id)
    expected = []
    for page_id, payload in pages:
        response = max(same[payload])
        kind, refers_to = ("response", None) if page_id == response else ("revisit", response)
        expected.append((page_id, len(payload), b32encode(sha1(payload).digest()).decode(), kind, refers_to))
    got = warc.run_archive_round_trip(spark, base).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def _kernel_value(table: np.ndarray, piece: str) -> float:
    """The decision value of one piece, letter sequence by letter sequence."""
    total = square = 0.0
    for at in range(len(piece)):
        for rest in combinations(range(1, toxicity.REACH), toxicity.LETTERS - 1):
            if at + rest[-1] < len(piece):
                key = 0
                for place in (0, *rest):
                    key = (key ^ ord(piece[at + place])) * 2654435761 % 2**32
                weight = toxicity.DECAY ** (rest[-1] + 1 - toxicity.LETTERS)
                total += weight * float(table[key >> (32 - toxicity.BITS)])
                square += weight**2
    return total / max(square, 1e-9) ** 0.5


def test_running_sums_equal_the_kernel_of_every_window():
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel(rng.normal(size=toxicity.BUCKETS).astype(np.float32), 0.25)
    for _ in range(60):
        words = ["".join(rng.choice(list("abcdeñ7"), rng.integers(2, 10))) for _ in range(rng.integers(1, 12))]
        windows = [" ".join(words[i:i + n]) for n in range(1, toxicity.SPAN + 1) for i in range(len(words) - n + 1)]
        values = {w: _kernel_value(model.table, f" {w} ") for w in windows}
        value, window = model.worst("  ".join(words).upper() + " !")
        assert value == pytest.approx(max(values.values()) + 0.25, abs=1e-5)
        assert values[window] == pytest.approx(max(values.values()), abs=1e-5)


def test_votes_equal_a_search_through_all_labelled_vectors():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(200, 12))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    weights = rng.normal(size=(quality.TERMS + quality.WORD_TERMS, 12)).astype(np.float32)
    model = quality.QualityModel(weights, vectors, rng.integers(0, 2, 200).astype(float), 0.4)
    texts = [b"", *(" ".join(rng.choice(["Uno", "dos,", "tres", "4", "cinco."], rng.integers(1, 30))).encode() for _ in range(299))]
    expected = []
    for text in texts:
        place = quality.text_terms(text).astype(float) @ weights.astype(float)
        cosines = [float(place @ v) / max(float(np.linalg.norm(place)), 1e-12) for v in vectors.astype(float)]
        nearest = sorted(zip(cosines, model.labels), reverse=True)[:quality.NEIGHBOURS]
        total = sum(max(c, 0) for c, _ in nearest)
        expected.append(sum(max(c, 0) * y for c, y in nearest) / total if total else 0.4)
    assert np.allclose(model.score(texts), expected, atol=1e-4)
