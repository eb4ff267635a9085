import random

import numpy as np
from pyspark.sql import functions as F

from stocksync.llm.periodic_runs import find_runs, periodic_runs, scan_lags, strongest_run, surviving_segments


def plain_runs(words):
    """Runs by their definition: every maximal stretch for every period, smallest period first."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(24, 3 * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda run: (run[0], run[2]))


def examples():
    rng = random.Random(8)
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = [b"%d" % rng.randrange(rng.choice([2, 3, 50, 2000])) for _ in range(rng.randint(1, 40))]
            words += (part * rng.randint(1, 9))[: rng.randint(1, 300)]
        yield words
    yield [b"a"] * 500
    yield [b"a"] * 23
    yield ([b"a"] * 30 + [b"b"]) * 40
    yield ([b"a", b"b"] * 15 + [b"a"]) * 20
    fib, last = [b"a", b"b"], [b"a"]
    while len(fib) < 900:
        fib, last = fib + last, fib
    yield fib


def test_runs_equal_brute_force():
    some = 0
    for words in examples():
        want = plain_runs(words)
        assert find_runs(words) == want
        some += len(want)
    assert some > 500


def test_splitting_loses_no_run():
    for words in examples():
        _, codes = np.unique(words, return_inverse=True)
        whole = sorted(scan_lags(codes)) if len(codes) >= 24 else []
        parts = [(a + s, n, q) for a, b in surviving_segments(codes) for s, n, q in scan_lags(codes[a:b])]
        assert sorted(parts) == whole


def test_long_text_of_few_words_is_quick():
    rng = np.random.default_rng(2)
    words = [b"%d" % x for x in rng.integers(0, 3, 60_000)] + [b"x", b"y", b"x"] * 40_000
    assert (60_000, 120_000, 3) in [(s, n, q) for s, n, q in find_runs(words) if q == 3 and n > 1000]


def test_column(spark):
    loop = " ".join(["one two three four five"] * 10)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "plain text"), (5, f"start {loop} end"), (5, f"start {loop} end"), (6, "a " * 30 + "x " + "b " * 30)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r")).select(
        "doc_id", "r.n_words", F.size("r.runs").alias("n"), strongest_run(F.col("r.runs")).alias("top"), "r.collapsed"
    ).orderBy("doc_id").collect()
    assert [(r.n_words, r.n, r.top and tuple(r.top), r.collapsed) for r in found] == [
        (0, 0, None, ""), (0, 0, None, ""), (0, 0, None, ""), (2, 0, None, "plain text"),
        (42, 1, (1, 40, 4), "start one two three four five end"), (42, 1, (1, 40, 4), "start one two three four five end"),
        (61, 2, (0, 30, 1), "a x b"),
    ]
    assert docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0
