"""Periodic runs in texts: stretches of words that repeat themselves at a fixed distance.

A run is a stretch of consecutive words with smallest period q (words q apart are equal),
at least ``SHORTEST`` words and ``MIN_PERIODS`` periods long, that cannot be extended.

Short periods are found by comparing every word with the one q places on. For the rest,
one scale serves the periods from Q/2 to Q, Q being a power of two: of every Q/2 successive
groups of Q words, the one with the smallest hash is marked. A group of Q words tells where
in its period it lies, so within a run the marks repeat at exactly the distance q, with no
equal group marked between. Pairs of successive equal marks are the seeds; each is extended
to both sides by comparing words, so a hash never decides alone.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_texts, utf8
from patronage.llm.words import BatchWords, scattered

SHORTEST, MIN_PERIODS = 6, 4
#: Longest period whose runs are looked for at every word.
SCANNED_PERIODS = 8
FACTOR = np.uint64(0xD6E8FEB86659FD93)
PART_BYTES = 2 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash, the first of equal ones, in every window of ``width`` (a power of two)."""
    smallest, place, reach = hashes, np.arange(len(hashes)), 1
    while reach < width:
        left, right = smallest[:-reach], smallest[reach:]
        place = np.where(left <= right, place[:-reach], place[reach:])
        smallest = np.minimum(left, right)
        reach *= 2
    return np.unique(place)


def _seeds(words: np.ndarray) -> list[tuple[int, int]]:
    """(period, place) of successive equal marks at every scale, in order."""
    found = []
    hashes, scale = scattered(words), 1
    while MIN_PERIODS * (scale + 1) <= len(words):  # the next scale begins with period scale + 1
        hashes = hashes[:-scale] * FACTOR ^ hashes[scale:] + (hashes[:-scale] >> np.uint64(29))
        scale *= 2
        if scale <= SCANNED_PERIODS:
            continue
        marks = _window_minima(hashes, scale // 2)
        marks = marks[np.argsort(hashes[marks], kind="stable")]
        distance = np.diff(marks)
        near = (hashes[marks[1:]] == hashes[marks[:-1]]) & (distance > scale // 2) & (distance <= scale)
        found.append(np.stack([distance[near], marks[:-1][near]]))
    if not found:
        return []
    period, place = np.concatenate(found, axis=1)
    order = np.lexsort((place, period))
    return list(zip(period[order].tolist(), place[order].tolist()))


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal; looks no further than twice as far as needed."""
    n = min(len(a), len(b))
    a, b, done, step = a[:n], b[:n], 0, 64
    while done < n:
        differ = a[done : done + step] != b[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return n


def _extended(words: np.ndarray, seeds: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, period) of the longest stretches with the seeds' periods around their places."""
    found, last, end = [], 0, 0
    for period, place in seeds:
        if period == last and place + period < end:
            continue  # inside the stretch just found
        ahead = _matching(words[place:], words[place + period :])
        back = _matching(words[:place][::-1], words[: place + period][::-1])
        last, end = period, place + period + ahead
        found.append((place - back, end, period))
    return found


def _scanned(words: np.ndarray, text_of: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of all long enough stretches of a batch with the short periods."""
    found = []
    for period in range(1, SCANNED_PERIODS + 1):
        same = (words[:-period] == words[period:]) & (text_of[:-period] == text_of[period:])
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(SHORTEST, MIN_PERIODS * period)
        found += zip(starts[long].tolist(), ends[long].tolist(), [period] * int(long.sum()))
    return found


def periodic_runs(words: BatchWords) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), by start, then period. Starts count words from 0."""
    numbers = words.numbers()
    stretches: list[dict[tuple[int, int], int]] = [{} for _ in words.text_starts]
    bounds = words.first.tolist()
    text_of = words.texts()
    for start, end, period in _scanned(numbers, text_of):  # smaller periods first: the smallest one counts
        text = int(text_of[start])
        stretches[text].setdefault((start - bounds[text], end - bounds[text]), period)
    for text, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        if end - begin < MIN_PERIODS * (SCANNED_PERIODS + 1):
            continue
        own = numbers[begin:end]
        for at, stop, period in _extended(own, _seeds(own)):
            if stop - at >= MIN_PERIODS * period:
                stretches[text].setdefault((at, stop), period)
    return [sorted((a, b - a, q) for (a, b), q in found.items()) for found in stretches]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that any run holds after its first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist())


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; ties go to the smaller start, then the smaller period."""
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, strongest, collapsed) for every row of ``docs``.

    ``runs`` lists all runs by start, then period; ``strongest`` is null without one;
    ``collapsed`` is the text with each run cut to its first period and its words joined by
    single spaces. Null texts have no words and an empty ``collapsed``. Rows with null or
    repeated ids keep a row each.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    named = lambda r: None if r is None else dict(zip(("start", "length", "period"), r))

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            texts = utf8(batch.column(1))
            found = periodic_runs(BatchWords.of(texts))
            return {
                "id": batch.column(0),
                "runs": pa.array([list(map(named, runs)) for runs in found], pa.list_(run)),
                "strongest": pa.array([named(strongest(runs)) for runs in found], run),
                "collapsed": pa.array([collapsed(t.split(), runs) for t, runs in zip(texts, found)], pa.binary()).cast(pa.string()),
            }

        return work

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, make, f"id long, runs {RUNS}, strongest {RUNS[6:-1]}, collapsed string", limit=PART_BYTES)
