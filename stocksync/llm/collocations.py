"""Phrase collocations: words that stand together more often than apart.

Phrases are counted level by level, words first.  The most frequent phrases of
a level get numbers by frequency, so a phrase one word longer is a pair of
small numbers: a cell of a matrix.  Pairs are counted by tiles of it, a dense
tile with one addressed count, the cells of all sparse ones by sorting.
Frequent pairs are numbered again and paired with the word that follows.

The tables of numbers are bounded.  Where a level has more frequent phrases
than its table holds, the phrases built on the others are counted by their text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocksync.llm.language import UNDETERMINED
from stocksync.session import new_run_dir

LONGEST = 4
# Phrases of a level that get a number (16 bytes each in every worker), and words (about 120 bytes).
NUMBERED_PHRASES = 1 << 22
_PHRASES_PER_WORD = 8
_RANK_BITS = 24
_BREAKS = re.compile(rb"[.,;:!?\n-\r]")
_BREAK = b"."
COUNTS_SCHEMA = "lang string, cell bigint, phrase string, n bigint"
_ARROW_COUNTS = pa.schema([("lang", pa.string()), ("cell", pa.int64()), ("phrase", pa.string()), ("n", pa.int64())])
# Numbers other than a rank: a phrase that isn't frequent, one that may be but has no number.
_RARE, _UNNUMBERED = -1, -2


class _Level(NamedTuple):
    """Numbers of the frequent phrases of one length, by language."""

    complete: bool  # whether every frequent phrase has a number
    words: dict[str, dict[bytes, int]]  # single words by themselves
    cells: dict[str, tuple[np.ndarray, np.ndarray]]  # longer ones: cells they were counted in, ascending, and numbers


def count_pairs(left: np.ndarray, right: np.ndarray, tile_bits: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of numbers, as ``left << 24 | right``, and how often each occurs."""
    side = 1 << tile_bits
    tiles = ((left >> tile_bits) << _RANK_BITS) | (right >> tile_bits)
    names, tile, sizes = np.unique(tiles, return_inverse=True, return_counts=True)
    dense = np.flatnonzero(sizes >= side * side // 8)
    codes, counts = [], []
    for number in dense:
        own = tile == number
        total = np.bincount(((left[own] & (side - 1)) << tile_bits) | (right[own] & (side - 1)), minlength=side * side)
        cells = np.flatnonzero(total)
        corner_left, corner_right = (names[number] >> _RANK_BITS) << tile_bits, (names[number] & ((1 << _RANK_BITS) - 1)) << tile_bits
        codes.append(((corner_left + (cells >> tile_bits)) << _RANK_BITS) | (corner_right + (cells & (side - 1))))
        counts.append(total[cells])
    sparse = ~np.isin(tile, dense)
    rest, n = np.unique((left[sparse] << _RANK_BITS) | right[sparse], return_counts=True)
    return np.concatenate([*codes, rest]), np.concatenate([*counts, n])


def _words(texts: list[str | None]) -> list[bytes]:
    """All texts' words in order, with a full stop wherever a piece ends."""
    return _BREAKS.sub(b" . ", b"\n".join((text or "").encode().lower() for text in texts)).split()


def _phrase_numbers(words: list[bytes], lang: str, levels: list[_Level]) -> tuple[np.ndarray, np.ndarray]:
    """For every place, the numbers of the phrase of ``len(levels)`` words there and of the single word."""
    missing = [_RARE if level.complete else _UNNUMBERED for level in levels]
    table = {_BREAK: _RARE} | levels[0].words.get(lang, {})
    single = phrase = np.fromiter((table.get(word, missing[0]) for word in words), np.int64, len(words))
    for longer, level in enumerate(levels[1:], 1):
        left, right = phrase[:-1], single[longer:]
        phrase = np.where((left == _RARE) | (phrase[1:] == _RARE), _RARE, missing[longer])
        cells, numbers = level.cells.get(lang, (np.zeros(0, np.int64),) * 2)
        if len(cells):
            at = np.flatnonzero((left >= 0) & (right >= 0))
            own = (left[at] << _RANK_BITS) | right[at]
            found = np.minimum(np.searchsorted(cells, own), len(cells) - 1)
            phrase[at] = np.where(cells[found] == own, numbers[found], phrase[at])
    return phrase, single


def _rows(lang: str, n: list | np.ndarray, cells: np.ndarray | None = None, phrases: list[bytes] | None = None) -> pa.RecordBatch:
    columns = [
        pa.array([lang] * len(n), pa.string()),
        pa.nulls(len(n), pa.int64()) if cells is None else pa.array(cells, pa.int64()),
        pa.nulls(len(n), pa.string()) if phrases is None else pa.array([phrase.decode() for phrase in phrases], pa.string()),
        pa.array(n, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=_ARROW_COUNTS)


def _count_next(words: list[bytes], lang: str, levels: list[_Level]) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases one word longer than the last level's, if both their ends can be frequent."""
    if not levels:
        found = Counter(words)
        found.pop(_BREAK, None)
        yield _rows(lang, list(found.values()), phrases=list(found))
    elif len(words) > len(levels):
        phrase, single = _phrase_numbers(words, lang, levels)
        left, right = phrase[:-1], single[len(levels) :]
        possible = (left != _RARE) & (phrase[1:] != _RARE)
        numbered = possible & (left >= 0) & (right >= 0)
        cells, n = count_pairs(left[numbered], right[numbered])
        yield _rows(lang, n, cells=cells)
        others = np.flatnonzero(possible & ~numbered).tolist()
        if others:
            found = Counter(b" ".join(words[at : at + len(levels) + 1]) for at in others)
            yield _rows(lang, list(found.values()), phrases=list(found))


def _counts(docs: DataFrame, levels: list[_Level], batch_chars: int) -> DataFrame:
    """Counts of the next level's phrases in all texts, combined in batches of ``batch_chars`` before the shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str | None]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                waiting.setdefault(lang, []).append(text.as_py())
                size += len(waiting[lang][-1] or "")
                if size >= batch_chars:
                    for name, texts in waiting.items():
                        yield from _count_next(_words(texts), name, shared.value)
                    waiting, size = {}, 0
        for name, texts in waiting.items():
            yield from _count_next(_words(texts), name, shared.value)

    return docs.mapInArrow(count, COUNTS_SCHEMA).groupBy("lang", "cell", "phrase").agg(F.sum("n").alias("n"))


def _number(frequent: DataFrame, numbered: int, folder: str) -> tuple[_Level, DataFrame]:
    """Number the most frequent phrases of a level, at most ``numbered`` in all; also as a table."""
    spark, single, total = frequent.sparkSession, "cell" not in frequent.columns, frequent.count()
    # Phrases counted by their text have no cell to be found by.
    known = frequent if single else frequent.where("cell IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "phrase")
    if total > numbered:
        known = known.orderBy(F.desc("n"), "lang", "phrase").limit(numbered)
    known.withColumn("number", F.row_number().over(order) - 1).write.parquet(folder)
    table, words, cells, held = spark.read.parquet(folder), {}, {}, 0
    for (lang,) in table.select("lang").distinct().collect():
        # All languages together have at most ``numbered`` rows.
        own = table.where(F.col("lang") == lang).select("phrase" if single else "cell", "number").toArrow()
        held += own.num_rows
        if single:
            words[lang] = {word.encode(): number for word, number in zip(*(c.to_pylist() for c in own.columns), strict=True)}
        else:
            found, numbers = (column.to_numpy() for column in own.columns)
            ascending = np.argsort(found)
            cells[lang] = found[ascending], numbers[ascending].astype(np.int32)
    return _Level(held == total, words, cells), table.select("lang", "number", "phrase")


def count_phrases(
    docs: DataFrame, min_count: int = 30, longest: int = LONGEST, numbered: int = NUMBERED_PHRASES, batch_chars: int = 4 << 20
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found ``min_count`` times (lang, phrase, words, n), and each language's words (lang, n).

    ``docs`` has lang and text.  A phrase lies within a piece of text between
    the signs ``.,;:!?`` and line breaks; overlapping finds all count.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "collocations")
    _counts(docs, [], batch_chars).drop("cell").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    found = [words.where(F.col("n") >= min_count)]
    levels, tables = [], []
    for length in range(2, longest + 1):
        level, table = _number(found[-1], numbered if length > 2 else numbered // _PHRASES_PER_WORD, f"{folder}/numbers={length - 1}")
        levels.append(level)
        tables.append(table)
        counted = _counts(docs, levels, batch_chars).where(F.col("n") >= min_count)
        left = tables[-1].select("lang", F.col("number").alias("left"), F.col("phrase").alias("first"))
        right = tables[0].select("lang", F.col("number").alias("right"), F.col("phrase").alias("last"))
        (
            counted.withColumns({"left": F.shiftright("cell", _RANK_BITS), "right": F.col("cell").bitwiseAND(F.lit((1 << _RANK_BITS) - 1))})
            .join(left, ["lang", "left"], "left").join(right, ["lang", "right"], "left")
            .select("lang", "cell", F.coalesce("phrase", F.concat_ws(" ", "first", "last")).alias("phrase"), "n")
            .write.parquet(f"{folder}/phrases={length}")
        )
        found.append(spark.read.parquet(f"{folder}/phrases={length}"))
    phrases = [own.select("lang", "phrase", F.lit(length).alias("words"), "n") for length, own in enumerate(found, 1)]
    return reduce(DataFrame.union, phrases), totals


def _part(words: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def mine_collocations(docs: DataFrame, min_count: int = 30, best: int = 2_000, cover_percent: int = 80, **counting) -> DataFrame:
    """The ``best`` phrases of two to four words of every language.

    A phrase found ``a`` times is cut in two where its parts, found ``l`` and
    ``r`` times, speak least for it; its score is ``2,000,000 a / (l + r)``,
    rounded down.  A phrase is left out if a longer one around it is found
    ``cover_percent`` as often.  Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score.  A null language is ``und``; null and
    empty texts have no words; repeated rows count each; an empty table gives
    no rows; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col("text").cast("string"))
    phrases, totals = count_phrases(texts, min_count, **counting)
    candidates = phrases.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", F.split("phrase", " ").alias("parts"))

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), _part(F.col("parts"), F.lit(1), k).alias("first"), _part(F.col("parts"), k + 1, F.col("words") - k).alias("rest")
    ))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    scored = (
        candidates.select("lang", "phrase", "a", F.inline(cuts))
        .join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda first: _part(F.col("parts"), first, length)
    )))
    around = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= cover_percent * F.col("a"), F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(around, ["lang", "phrase"], "left").where(~covered)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
