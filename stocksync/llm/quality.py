"""Quality rules: does a text read like trusted documents or like the raw corpus?

The n-grams of a text are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted, one from trusted documents and one
from all documents; a text's score is the mean log-likelihood ratio of its
n-grams.  Texts below a fixed score are refused, as are those that plain counts
already speak against: too short, or mostly repeating themselves.

Only Spark's own functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Mean log-likelihood ratio that a text needs, in nats an n-gram.
MIN_SCORE = -0.15
_WORD = r"[^\x20\x09-\x0D]"
# Words and single signs, so that signs glued to a word don't make it a new one.
_TOKEN = r"[0-9A-Za-z\x80-\x{10FFFF}]++|[!-~]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _codes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def repeated_words(codes: Column) -> Column:
    """Words within stretches of five that a text holds twice or more, by the hashes of all its words.

    Stretches are compared by 64-bit hashes.
    """

    def windows(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - WINDOW_WORDS)
        return F.transform(starts, lambda at: F.xxhash64(*[F.get(codes, at + i) for i in range(WINDOW_WORDS)]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(ordered: Column) -> Column:
        found = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        # Most texts repeat nothing and need no sorting.
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(_let(ordered, places), covered)).otherwise(0)

    return F.when(F.size(codes) > WINDOW_WORDS, _let(_let(codes, windows), repeats)).otherwise(0)


def _ngrams(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of every token's hash and of every pair of neighbouring tokens' combined one, as one array."""

    def both(codes: Column) -> Column:
        # The last token has no pair: a null.
        pairs = F.transform(codes, lambda h, at: use(F.shiftright(h, 20).bitwiseXOR(F.get(codes, at + 1))))
        return F.concat(F.transform(codes, use), pairs)

    return _let(_codes(_all(text, _TOKEN)), both)


def train_quality_model(docs: DataFrame, trusted: DataFrame, trusted_docs: int = 20_000, buckets: int = BUCKETS) -> list[float]:
    """Log-likelihood ratio of every bucket, trusted documents against all.

    ``trusted`` names documents (doc_id); at most ``trusted_docs`` of them are
    used, drawn by a hash of their id; ``buckets`` is a power of two.  All rows of ``docs`` count for the raw
    corpus.  Without a trusted document every ratio is 0.
    """
    drawn = trusted.select(F.col("doc_id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(trusted_docs)
    counts = (
        docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"), "left")
        .select(F.col("_id").isNotNull().cast("bigint").alias("good"), F.explode_outer(_ngrams(F.col("text"), lambda h: h.bitwiseAND(F.lit(buckets - 1)))).alias("bucket"))
        .where("bucket IS NOT NULL").groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"))
    )
    seen = {row.bucket: (row.good, row.n) for row in counts.collect()}
    good, raw = (sum(pair[i] for pair in seen.values()) for i in (0, 1))
    if not good:
        return [0.0] * buckets
    pairs = (seen.get(bucket, (0, 0)) for bucket in range(buckets))
    return [math.log((g + 1) / (good + buckets)) - math.log((n + 1) / (raw + buckets)) for g, n in pairs]


def quality_score(text: Column, ratios: list[float]) -> Column:
    """Mean ratio of a text's n-grams; 0 for a text without any."""
    # One constant array, whatever the number of buckets.
    table = F.split(F.lit(",".join(f"{ratio:.6f}" for ratio in ratios)), ",").cast("array<double>")

    def mean(found: Column) -> Column:
        total = F.aggregate(found, F.lit(0.0), lambda total, ratio: total + F.coalesce(ratio, F.lit(0.0)))
        return total / F.greatest(F.size(found) - 1, F.lit(1))

    return _let(_ngrams(text, lambda h: F.get(table, h.bitwiseAND(F.lit(len(ratios) - 1)).cast("int"))), mean)


def judge_quality(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Counts and score of every document (doc_id, text), and whether it is ``kept``.

    ``n_words`` words lie between ASCII white space and have ``word_chars`` code
    points; ``n_symbols`` counts signs that prose seldom has, ``n_dup_lines``
    lines with words that repeat an earlier one, ``n_repeat_words`` words as
    :func:`repeated_words`.  ``base_failed`` tells whether a text is too short or
    mostly repeats itself, which refuses it whatever its score.

    A null text counts as an empty one, and both are refused; repeated rows are
    judged alike; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ratios = train_quality_model(texts, trusted)
    words = texts.withColumn("_words", _all(F.col("text"), _WORD + "++")).withColumn("_codes", _codes(F.col("_words")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    counted = words.select(
        "doc_id",
        F.size("_codes").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("_codes")).cast("bigint").alias("n_repeat_words"),
        quality_score(F.col("text"), ratios).alias("score"),
    )
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    judged = counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
