import math
import random
import re
from collections import Counter

import pytest

from stocksync.llm.quality import MIN_SCORE, judge_quality


def plain_counts(text):
    """The counts by their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines, seen, dup = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    n = len(words)
    failed = n < 10 or 100 * len(repeated) > 20 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated), failed


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [f"wörd{i}" for i in range(40)]
    good = [" ".join(rng.choices(words, k=rng.randint(12, 80))) for _ in range(150)]
    bad = [" ".join(w + rng.choice(["###", "$$$"]) for w in rng.choices(words, k=40)) for _ in range(60)]
    odd = [None, "", " \n\t", "one", "a b c d e f\n" * 30, "same line here\nother\n\n\nsame line here\n" + good[0], "x " * 200, "\U0001f600 # | <b>\x0b" * 3]
    return good, bad, odd


def test_counts_and_verdicts(spark, texts):
    good, bad, odd = texts
    every = good + bad + odd
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(every)] + [(0, every[0], 1)], "doc_id long, text string, n_words int")
    trusted = spark.createDataFrame([(i,) for i in range(0, 100)], "doc_id long")
    rows = judge_quality(docs, trusted).orderBy("doc_id").collect()
    assert len(rows) == len(every) + 1 and rows[0] == rows[1]
    for row in rows:
        got = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed
        assert got == plain_counts(every[row.doc_id])
        assert row.kept == (not row.base_failed and row.score >= MIN_SCORE)
    verdict = {row.doc_id: row.score >= MIN_SCORE for row in rows}
    assert all(verdict[i] for i in range(len(good)))
    assert not any(verdict[i] for i in range(len(good), len(good) + len(bad)))


def test_score_is_the_mean_ratio(spark):
    docs = spark.createDataFrame([(1, "a a"), (2, "b")], "doc_id long, text string")
    rows = {r.doc_id: r.score for r in judge_quality(docs, docs.where("doc_id = 1").select("doc_id")).collect()}
    # Document 1 has "a" twice and the pair once, document 2 has "b"; 2^14 buckets, each counted once more.
    size = 1 << 14
    ratio = {n: math.log((good + 1) / (3 + size)) - math.log((n_all + 1) / (4 + size)) for n, good, n_all in (("a", 2, 2), ("aa", 1, 1), ("b", 0, 1))}
    assert rows[1] == pytest.approx((2 * ratio["a"] + ratio["aa"]) / 3, abs=1e-5)
    assert rows[2] == pytest.approx(ratio["b"], abs=1e-5)


def test_without_trusted_documents(spark):
    docs = spark.createDataFrame([(1, "some words " * 3 + "that are long enough to be judged by it")], "doc_id long, text string")
    row = judge_quality(docs, docs.limit(0).select("doc_id")).first()
    assert row.score == 0 and row.kept
    assert judge_quality(docs.limit(0), docs.select("doc_id")).count() == 0
