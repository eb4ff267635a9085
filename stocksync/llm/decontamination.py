"""Benchmark decontamination with suffix arrays over the training text.

The documents of each Arrow batch form a shard.  Its word positions are sorted
by the words that follow, as deep as one window, and every suffix of the
benchmark's texts is looked up there by binary search.  Neighbouring finds are
joined into the longest verbatim matches, each with its place in the document
and in the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHES = (
    "struct<n_words:bigint,n_hit:bigint,"
    "matches:array<struct<item_id:string,start:bigint,item_start:bigint,n_words:bigint>>>"
)
# Words are runs of digits, a-z and everything beyond ASCII; A-Z count as a-z.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_SHARD_WORDS = 1_000_000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


@dataclass(frozen=True)
class BenchmarkSuffixes:
    """Every window of the benchmark: ``low``/``high`` bound its place in a suffix array.

    ``places[starts[w]:starts[w + 1]]`` are the (item, word) places of window ``w``.
    """

    window: int
    vocabulary: dict[bytes, int]
    item_ids: list[str | None]
    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    places: np.ndarray


def index_benchmark(benchmark: DataFrame, window: int = 10, part_words: int = 1_000_000) -> Iterator[BenchmarkSuffixes]:
    """Prepare ``item_id`` and ``text`` of a benchmark for lookup, in parts.

    A part is closed once its items have ``part_words`` words, so what is held
    here and sent to the executors at a time stays small, however large the
    benchmark.  An item shorter than the window is one window of its own length;
    items without words are left out.  There is always at least one part.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    vocabulary, item_ids, texts, waiting, parts = {}, [], [], 0, 0
    for item_id, text in items.toLocalIterator():
        codes = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in _words(text)]
        if not codes:
            continue
        item_ids.append(item_id)
        texts.append(np.array(codes, ">u4"))
        waiting += len(codes)
        if waiting >= part_words:
            yield _index_part(vocabulary, item_ids, texts, window)
            vocabulary, item_ids, texts, waiting, parts = {}, [], [], 0, parts + 1
    if texts or not parts:
        yield _index_part(vocabulary, item_ids, texts, window)


def _index_part(vocabulary: dict[bytes, int], item_ids: list[str | None], texts: list[np.ndarray], window: int) -> BenchmarkSuffixes:
    """Sort the windows of some items, equal ones together."""
    counts = np.array([max(1, len(codes) - window + 1) for codes in texts], int)
    word, item = _ranges(np.zeros(len(counts), int), counts)
    low = np.zeros((len(word), window), ">u4")
    first = np.cumsum(counts) - counts
    for codes, at, count in zip(texts, first, counts, strict=True):
        for ahead in range(min(window, len(codes))):
            low[at : at + count, ahead] = codes[ahead : ahead + count]
    order = np.argsort(_keys(low), kind="stable")
    low, places = low[order], np.stack([item, word], axis=1)[order]
    starts = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]).any(axis=1)])) if len(low) else np.zeros(0, int)
    low = low[starts]
    # Code 0 fills up short items: whatever follows them, they are found.
    high = np.where(low == 0, 0xFFFFFFFF, low).astype(">u4")
    return BenchmarkSuffixes(
        window, vocabulary, item_ids, _keys(low), _keys(high), (low > 0).sum(axis=1), np.append(starts, len(places)), places
    )


def _keys(codes: np.ndarray) -> np.ndarray:
    """Rows of big-endian word codes as byte strings, which sort alike."""
    return np.ascontiguousarray(codes).view(f"S{4 * codes.shape[1]}").reshape(-1) if len(codes) else np.zeros(0, f"S{4 * codes.shape[1]}")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of each range, and the number of the range each belongs to."""
    lengths = ends - starts
    owner = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - starts, lengths), owner


def _match_shard(codes: np.ndarray, index: BenchmarkSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard are hit, and its matches (position, item, word, length).

    Code 0 stands between documents and for words no item has; no match crosses one.
    """
    n, depth = len(codes), index.window
    hit, none = np.zeros(n, bool), np.zeros((0, 4), int)
    if not len(index.low):
        return hit, none
    position = np.arange(n)
    run = np.minimum.accumulate(np.where(codes == 0, position, n)[::-1])[::-1] - position
    suffixes = np.flatnonzero(run >= index.lengths.min())
    if not len(suffixes):
        return hit, none
    ahead = np.concatenate([codes, np.zeros(depth, codes.dtype)])[suffixes[:, None] + np.arange(depth)]
    ahead[np.arange(depth) >= run[suffixes][:, None]] = 0
    keys = _keys(ahead.astype(">u4"))
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    first, last = np.searchsorted(keys, index.low, "left"), np.searchsorted(keys, index.high, "right")
    at, window = _ranges(first, last)
    at = suffixes[at]

    edges = np.bincount(at, minlength=n + 1) - np.bincount(at + index.lengths[window], minlength=n + 1) if len(at) else np.zeros(n + 1, int)
    # Windows of one length may start while others end: count the open ones.
    hit = np.cumsum(edges)[:n] > 0

    place, owner = _ranges(index.starts[window], index.starts[window + 1])
    at, length = at[owner], index.lengths[window][owner]
    item, word = index.places[place].T
    order = np.lexsort((at, at - word, item))
    at, length, item, word = at[order], length[order], item[order], word[order]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (at[1:] != at[:-1] + 1) | (word[1:] != word[:-1] + 1)
    begin = np.flatnonzero(new)
    joined = np.diff(np.append(begin, len(at))) - 1 + length[begin]
    return hit, np.stack([at[begin], item[begin], word[begin], joined], axis=1)


def benchmark_matches(text: Column, index: BenchmarkSuffixes, spark) -> Column:
    """What a document shares with the benchmark: words, hit words and the longest matches.

    A word is hit if it lies in any occurrence of a window.  A null or empty
    text has no words and no matches; copies get equal results.
    """
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(MATCHES)
    def match(texts: pa.Array) -> pa.Array:
        index, n_words, n_hit, offsets, matches = shared.value, [], [], [0], []
        get, parts, waiting = index.vocabulary.get, [], 0

        def close_shard() -> None:
            nonlocal parts, waiting
            starts = np.cumsum([0, *map(len, parts)])
            hit, found = _match_shard(np.concatenate(parts), index)
            hits = np.concatenate([[0], np.cumsum(hit)])
            found = found[np.argsort(found[:, 0], kind="stable")]
            n_hit.extend((hits[starts[1:]] - hits[starts[:-1]]).tolist())
            ends = np.searchsorted(found[:, 0], starts[1:])
            found[:, 0] -= np.repeat(starts[:-1], np.diff(np.concatenate([[0], ends])))
            offsets.extend((offsets[-1] + ends).tolist())
            matches.append(found)
            parts, waiting = [], 0

        for text in texts:
            words = _words(text.as_py())
            n_words.append(len(words))
            parts.append(np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)))
            parts[-1] = np.append(parts[-1], np.uint32(0))
            waiting += len(words) + 1
            if waiting > _SHARD_WORDS:
                close_shard()
        if parts:
            close_shard()
        found = np.concatenate(matches) if matches else np.zeros((0, 4), int)
        fields = [pa.array([index.item_ids[i] for i in found[:, 1]], pa.string()), *(pa.array(found[:, k]) for k in (0, 2, 3))]
        rows = pa.StructArray.from_arrays(fields, ["item_id", "start", "item_start", "n_words"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), lists], ["n_words", "n_hit", "matches"])

    return match(text.cast("string"))


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_words: int = 1_000_000) -> DataFrame:
    """Every document (``doc``, a struct of its columns) with ``found``, its :func:`benchmark_matches`.

    A benchmark of one part is looked up in a single pass.  Each further part is
    looked up in a pass of its own, whose finds are joined to the documents by
    the text's checksum; texts without any aren't shuffled for it.
    """
    spark, text = docs.sparkSession, F.col("text").cast("string")
    first, *others = (benchmark_matches(text, part, spark) for part in index_benchmark(benchmark, window, part_words))
    looked_up = docs.select(F.struct("*").alias("doc"), first.alias("found"))
    if not others:
        return looked_up
    passes = [docs.select(F.sha2(text, 256).alias("key"), F.explode(other["matches"]).alias("match")) for other in others]
    # Copies of a text have the same finds, kept once.
    more = reduce(DataFrame.unionAll, passes).groupBy("key").agg(F.collect_set("match").alias("more"))
    matches = F.array_sort(F.concat("found.matches", "more"), lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))
    found = F.struct(F.col("found.n_words").alias("n_words"), _covered(matches).alias("n_hit"), matches.alias("matches"))
    return looked_up.join(more, F.sha2(F.col("doc.text").cast("string"), 256) == F.col("key"), "left").select(
        "doc", F.when(F.col("more").isNull(), F.col("found")).otherwise(found).alias("found")
    )


def _covered(matches: Column) -> Column:
    """How many words lie in any of the matches, which are in order of their start."""
    none = F.lit(0).cast("bigint")

    def add(done: Column, match: Column) -> Column:
        end = match["start"] + match["n_words"]
        new = F.greatest(none, end - F.greatest(done["end"], match["start"]))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["words"] + new).alias("words"))

    return F.aggregate(matches, F.struct(none.alias("end"), none.alias("words")), add)["words"]


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_words: int = 1_000_000) -> DataFrame:
    """The documents that share no window with the benchmark, all columns kept."""
    return with_benchmark_matches(docs, benchmark, window, part_words).where("found.n_hit = 0").select("doc.*")
