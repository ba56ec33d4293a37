"""Periodic passages: every stretch of words that repeats itself at least twice in a row.

A run is a maximal stretch of words with a smallest period p: words p apart are equal. All
runs of at least ``SHORTEST`` words and two periods are found, whatever their period:

1. Periods up to ``DIRECT`` words are looked for directly, at a few places for each
   possible run. This also gives the highly periodic regions that step 2 leaves out.
2. For longer periods, a synchronising set is chosen at each scale t = 16, 32, 64, ...: the
   places where the hash of the next t words is smallest among its neighbours. The choice
   depends on the next 2t words alone, so a run with a period of 3t to 6t words has chosen
   places one period apart with equal words after them. Such pairs propose periods.
3. A run may lie wholly in two highly periodic regions that touch, where nothing is
   chosen. Its period follows from the phases of the two regions.

Every proposed period is checked on the words themselves, so hashes never decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.llm.tables import text_bytes
from vitrina.session import ship_package

SHORTEST, DIRECT, FIRST_SCALE = 12, 48, 16
#: Words of several texts that are searched together, unless a single text has more.
TOGETHER = 1 << 18

_NEVER = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _twice(marks: np.ndarray, width: int) -> np.ndarray:
    """Hashes of stretches twice as long, from the hashes of all stretches of ``width`` words."""
    return _mixed(marks[:-width] * np.uint64(0xD6E8FEB86659FD93) + marks[width:])


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First and end of the places around ``at`` whose words equal those one period later."""
    end, size = at, 64
    while True:
        later = words[end + period:end + period + size]
        other = words[end:end + len(later)] != later
        if other.any():
            end += int(other.argmax())
            break
        end += len(later)
        if len(later) < size:
            break
        size *= 2
    first, size = at, 64
    while first:
        low = max(first - size, 0)
        other = np.flatnonzero(words[low:first] != words[low + period:first + period])
        if len(other):
            first = low + int(other[-1]) + 1
            break
        first, size = low, size * 2
    return first, end


def _add(runs: dict, start: int, end: int, period: int) -> None:
    if end - start >= max(SHORTEST, 2 * period):
        runs[start, end] = min(period, runs.get((start, end), period))


def _check(words: np.ndarray, places: np.ndarray, period: int, runs: dict) -> None:
    """Adds the runs of this period that hold any of the sorted places."""
    i = 0
    while i < len(places):
        first, end = _stretch(words, int(places[i]), period)
        _add(runs, first, end + period, period)
        i = max(i + 1, int(np.searchsorted(places, end)))


def _chosen_pairs(marks: np.ndarray, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the synchronising set whose next ``2 * scale`` words recur 3 to 6 scales later, and the distances."""
    rank = np.where(periodic, _NEVER, marks)
    low, width = rank, 1
    while width < scale:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:-1], rank[scale:])
    places = np.flatnonzero((low < _NEVER) & ((low == rank[:-scale]) | (low == rank[scale:])))
    context = _twice(marks, scale)[places]
    order = np.argsort(context, kind="stable")
    context, places = context[order], places[order]
    found = [(places[:0], places[:0])]
    for ahead in count(1):  # equal contexts that are not highly periodic lie more than a third of the scale apart
        distance = places[ahead:] - places[:-ahead]
        near = (context[ahead:] == context[:-ahead]) & (distance <= 6 * scale)
        if not near.any():
            break
        near &= distance > 3 * scale
        found.append((places[:-ahead][near], distance[near]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _between_regions(words: np.ndarray, regions: np.ndarray, scale: int, runs: dict) -> None:
    """Adds runs with a period of 3 to 6 scales that lie in two touching regions of one shorter period."""
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    touching = (regions[1:, 2] == regions[:-1, 2]) & (regions[1:, 0] <= regions[:-1, 1])
    for i in np.flatnonzero(touching).tolist():
        (start, end, short), (next_start, next_end, _) = regions[i].tolist(), regions[i + 1].tolist()
        last = words[next_start - short:next_start].tobytes()
        following = words[next_start:next_start + 2 * short - 1].tobytes()
        at = following.find(last)
        while at % words.itemsize:
            at = following.find(last, at + 1)
            if at < 0:
                break
        if at < 0:
            continue
        phase = at // words.itemsize
        for period in range(phase + -(-(3 * scale + 1 - phase) // short) * short, min(6 * scale, end - start, next_end - next_start) + 1, short):
            first, stop = max(next_start - period, start), min(end + period, next_end)
            # One that goes on outside both regions is found by step 2.
            if (first == 0 or words[first - 1] != words[first - 1 + period]) and words[stop] != words[stop - period]:
                _add(runs, first, stop, period)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given as word numbers, its runs as rows of start, length and smallest period."""
    order = sorted((i for i in range(len(texts)) if len(texts[i]) >= SHORTEST), key=lambda i: -len(texts[i]))
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    if not order:
        return out
    # A number of its own after each text keeps runs within it; long texts come first, so large scales see a prefix.
    words = np.concatenate([np.append(texts[i], -1 - k) for k, i in enumerate(order)]).astype(np.int64)
    sizes = np.array([len(texts[i]) for i in order])
    ends = np.cumsum(sizes + 1)
    runs: dict[tuple[int, int], int] = {}
    marks = _mixed(words.view(np.uint64))
    marks = _twice(_twice(marks, 1), 2)
    for period in range(1, min(DIRECT, int(sizes[0]) // 2) + 1):
        step = max(period, SHORTEST - period) - 3  # so four equal words in a row start at one of the places looked at
        earlier, later = marks[:-period:step], marks[period::step]
        _check(words, np.flatnonzero(earlier == later) * step, period, runs)
    width, scale = 4, FIRST_SCALE
    while 6 * scale < sizes[0]:
        total = int(ends[np.searchsorted(-sizes, -6 * scale) - 1])  # texts of more than six scales
        marks = marks[:total]
        while width < scale:
            marks, width = _twice(marks, width), 2 * width
        known = np.array([(s, e, p) for (s, e), p in runs.items()], np.int64).reshape(-1, 3)
        known = known[(known[:, 2] <= scale // 3) & (known[:, 1] - known[:, 0] >= scale) & (known[:, 1] <= total)]
        change = np.zeros(len(marks) + 1, np.int64)
        np.add.at(change, known[:, 0], 1)
        np.add.at(change, known[:, 1] - scale + 1, -1)
        places, periods = _chosen_pairs(marks, scale, np.cumsum(change[:-1]) > 0)
        by_period = np.lexsort((places, periods))
        places, periods = places[by_period], periods[by_period]
        for period, own in zip(np.unique(periods).tolist(), np.split(places, np.flatnonzero(np.diff(periods)) + 1)):
            _check(words, own, period, runs)
        _between_regions(words, known[known[:, 1] - known[:, 0] > 3 * scale], scale, runs)
        scale *= 2
    if runs:
        found = np.array(sorted((s, e - s, p) for (s, e), p in runs.items()), np.int64)
        text = np.searchsorted(ends, found[:, 0], "right")
        found[:, 0] -= (ends - sizes - 1)[text]
        for k in np.unique(text):
            out[order[k]] = found[text == k]
    return out


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one blank, without those that follow the first period of a run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


_RUN = ("start", "length", "period")


def _describe(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    runs, collapsed, group, held = [], [], [], 0

    def finish():
        known: dict[bytes, int] = {}
        numbers = [np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) for words in group]
        for words, found in zip(group, find_runs(numbers)):
            runs.append(found)
            collapsed.append(_without_repeats(words, found))

    for text in texts:
        words = text.split()  # of bytes, so at the six ASCII blanks only
        if group and held + len(words) > TOGETHER:
            finish()
            group, held = [], 0
        group.append(words)
        held += len(words)
    finish()
    rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    found = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=_RUN)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), found), pa.array(collapsed, pa.binary())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its id, the ``runs`` of its text and the text without their repeats.

    Returns ``id_col``, ``runs`` (array of start, length and period, in words, by start and then
    period) and ``collapsed`` (the remaining words joined by one blank). Words are what
    ASCII white space separates. NULL and empty texts have no runs and an empty ``collapsed``.
    Rows are independent of each other, so repeated rows and ids give repeated results, an
    empty table an empty one, and other columns are ignored. Memory grows with the longest text.
    """
    ship_package(docs.sparkSession)
    given = docs.select(F.col(id_col), text_bytes(text_col).alias("_text"))
    runs = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in _RUN]))
    result = T.StructType([given.schema[0], T.StructField("runs", runs), T.StructField("collapsed", T.BinaryType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_describe(batch.column(1).to_pylist())], names=result.names)

    return given.mapInArrow(search, result).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_l"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("_l.s"), F.col("_l.length"), -F.col("_l.p")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(length * 1000 / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
