"""Periodic runs: stretches of text that repeat the same words over and over.

Every word of a run with three or more periods occurs in it three times or
more.  Words that occur less often within a segment thus belong to no run
there and split it; the parts are split again by their own counts until
nothing changes.  What is left is compared with itself, shifted by every lag.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
RUNS = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
# Lags from here on are tried at sampled places, by stretches of so many words.
_SAMPLED_FROM = LEAST_WORDS // LEAST_PERIODS
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) ** 5 % (1 << 64) | 1 for k in range(_SAMPLED_FROM)], np.uint64)
# Splitting only saves work, so a text that keeps shrinking slowly goes to the scan as it is.
_SPLITS = 200


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of the segments that can hold runs; ``words`` are small numbers."""
    done, todo = [], [(0, len(words))]
    for _ in range(_SPLITS):
        parts = []
        for start, end in todo:
            own = words[start:end]
            if len(words) <= 4 * len(own):
                often = np.bincount(own)[own]
            else:
                _, place, n = np.unique(own, return_inverse=True, return_counts=True)
                often = n[place]
            rare = np.flatnonzero(often < LEAST_PERIODS)
            if not len(rare):
                done.append((start, end))
                continue
            edges = np.concatenate([[-1], rare, [len(own)]])
            long = np.flatnonzero(np.diff(edges) > LEAST_WORDS)
            parts += [(start + int(edges[i]) + 1, start + int(edges[i + 1])) for i in long]
        todo = parts
        if not todo:
            break
    return sorted(done + todo)


def _reach(same_from: np.ndarray, same_to: np.ndarray) -> int:
    """How many leading elements of two arrays agree, looked at in growing pieces."""
    at, step, n = 0, 64, min(len(same_from), len(same_to))
    while at < n:
        differ = same_from[at : min(at + step, n)] != same_to[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a segment.

    A run with period q agrees with itself q words on over two periods or more,
    so it also does at some multiple of q: long lags are tried only there.
    """
    n, found = len(words), {}

    def add(start: int, end: int, lag: int) -> None:
        # A stretch found before has a shorter period that divides this one.
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag) and (start, end) not in found:
            found[start, end] = lag
            wider = reach[start:end] < end
            reach[start:end][wider] = end
            period[start:end][wider] = lag

    # The run that covers a place and reaches farthest: its end and its period.
    reach, period = np.zeros(n, np.int64), np.ones(n, np.int64)
    for lag in range(1, min(_SAMPLED_FROM, n // LEAST_PERIODS + 1)):
        same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            add(start, end + lag, lag)
    last = n - _SAMPLED_FROM + 1
    stretches = np.zeros(last, np.uint64)
    for k, factor in enumerate(_FACTORS):
        stretches += (words[k : k + last].astype(np.uint64) + np.uint64(1)) * factor
    for lag in range(_SAMPLED_FROM, n // LEAST_PERIODS + 1):
        sampled = stretches[::lag]
        hits = np.flatnonzero(sampled[1:] == sampled[:-1])
        if not len(hits):
            continue
        hits *= lag
        # Inside a run whose period divides the lag there is nothing new.
        known = (reach[hits] >= hits + lag + _SAMPLED_FROM) & (lag % period[hits] == 0)
        seen = 0
        for at in hits[~known].tolist():
            if at >= seen:
                start = at - _reach(words[:at][::-1], words[lag : at + lag][::-1])
                seen = at + _reach(words[at:-lag], words[at + lag :])
                add(start, seen + lag, lag)
    return [(start, end - start, lag) for (start, end), lag in found.items()]


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Every run of a text as (start, length, period), by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers, following = {}, count()
    codes = np.fromiter((numbers[w] if w in numbers else numbers.setdefault(w, next(following)) for w in words), np.int64, len(words))
    runs = [
        (start + at, length, lag)
        for start, end in surviving_segments(codes)
        for at, length, lag in scan_lags(codes[start:end])
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, lag in runs:
        kept[start + lag : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _runs(texts: pa.Array) -> pa.Array:
    sizes, found, collapsed = [], [], []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        runs = find_runs(words)
        sizes.append(len(words))
        found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
        collapsed.append(b" ".join(collapse(words, runs)).decode())
    columns = pa.array(sizes, pa.int64()), pa.array(found, pa.list_(_ARROW_RUN)), pa.array(collapsed, pa.string())
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """``struct<n_words, runs, collapsed>`` of a text.

    Words lie between ASCII white space.  A run has 24 words and three periods
    at least, and no neighbouring word continues it.  ``collapsed`` is the text
    with every run cut to its first period, words joined by one blank.  A null
    or empty text has no words and no runs, and collapses to an empty text.
    """
    return F.arrow_udf(_runs, RUNS)(text.cast("string"))


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equal ones the first; null without runs."""

    def stronger(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), stronger)
