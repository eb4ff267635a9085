"""Jaccard join on word shingles by blocked sparse matrix products.

Documents are the rows of an incidence matrix, shingles its columns.  The
overlaps of rows are products of blocks of it, and two sizes alone bound what
overlap a pair can need.

1. Documents with equal sets are one row.
2. Columns are counted, in blocks of columns, to put common ones last.
3. Similar rows share columns among their first quarter: overlaps there are
   counted, and pairs below the bound their sizes set are discarded.  Others
   fall into one group, as do rows that meet in a very common column.
4. Each group's full rows are multiplied, and pairs over the threshold linked.
   Very large groups are cut into parts, and every two parts are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksync.llm.components import connected_components
from stocksync.llm.shingles import shingle_sets
from stocksync.session import new_run_dir

PROFILE_SCHEMA = "doc_id bigint, n_shingles bigint, key bigint"
# A column counts as common from this many rows on; at most so many are told apart.
COMMON_ROWS = 32
MAX_COMMON_COLUMNS = 1 << 20
_CELL_BITS = 16
_PRODUCT_ROWS = 64
# Columns with more rows than this tie them together without counting pairs.
_PAIRED_ROWS = 32


def _set_key(shingles: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _batches(batches: Iterator[pa.RecordBatch], column: int = 1, chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut so that their texts stay near ``chars`` bytes."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * chars / max(1, batch.column(column).nbytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _profiles(docs: DataFrame) -> DataFrame:
    """Size and key of every document's set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            sets = shingle_sets(batch.column(1).to_pylist())
            sizes, keys = pa.array(map(len, sets), pa.int64()), pa.array(map(_set_key, sets), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, keys], ["doc_id", "n_shingles", "key"])

    return docs.mapInArrow(profile, PROFILE_SCHEMA)


def _by_block(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Order of ``values`` by their top ``bits``, the blocks present, and each one's share of the order."""
    blocks = (values >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(values), np.int32)
    order = np.argsort(blocks, kind="stable")
    present, first = np.unique(blocks[order], return_index=True)
    return order, present, np.split(order, first[1:])[: len(present)]


def _common_columns(docs: DataFrame, bits: int, tasks: int) -> np.ndarray:
    """Cells of the hash range held by the most rows, with how common they are: ``cell * 64 + log2``.

    Every shingle of every document is counted, in 2^(bits + 16) cells.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(1).to_pylist())])
            _, present, shares = _by_block(shingles, bits)
            cells = (shingles >> np.uint64(64 - bits - _CELL_BITS)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), pa.array([cells[s].tobytes() for s in shares], pa.binary())], ["block", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
        for block, own in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(1 << _CELL_BITS, np.int64)
            for _, cells in own:
                total += np.bincount(np.frombuffer(cells.as_py(), np.uint16), minlength=len(total))
            common = np.flatnonzero(total >= COMMON_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array((block << _CELL_BITS) + common), pa.array(total[common])], ["cell", "n"])

    counted = (
        docs.mapInArrow(scatter, "block int, cells binary")
        .repartition(tasks, "block").sortWithinPartitions("block").mapInArrow(count, "cell bigint, n bigint")
    )
    rows = counted.orderBy(F.desc("n"), "cell").limit(MAX_COMMON_COLUMNS).collect()
    return np.sort(np.array([(row.cell << 6) + row.n.bit_length() for row in rows], np.int64))


def _least_shared(sizes: np.ndarray) -> np.ndarray:
    """Columns that similar rows share among their first ones, by the smaller row's size.

    Rows that overlap in m columns of n share at least k of their first
    n - m + k, whatever the order of the columns.
    """
    return 1 + sizes // 20


def _candidate_links(docs: DataFrame, bits: int, tasks: int, percent: int) -> DataFrame:
    """Edges between rows (by key) that share enough of their first columns and may be alike by size."""
    shared = docs.sparkSession.sparkContext.broadcast(_common_columns(docs, bits, tasks))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in _batches(batches):
            sets = {_set_key(s): s for s in shingle_sets(batch.column(1).to_pylist()) if len(s)}
            if not sets:
                continue
            sizes = np.fromiter(map(len, sets.values()), np.int64, len(sets))
            columns, rows = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets)), sizes)
            rank = np.zeros(len(columns), np.int64)
            if len(common):
                cells = (columns >> np.uint64(64 - bits - _CELL_BITS)).astype(np.int64)
                at = np.minimum(np.searchsorted(common, cells << 6), len(common) - 1)
                rank = np.where(common[at] >> 6 == cells, common[at] & 63, 0)
            # Rarest first; the sets ascend already.
            order = np.argsort(rows * 64 + rank, kind="stable")
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            needed = -(-sizes * percent // 100)
            first = order[place < np.repeat(sizes - needed + _least_shared(sizes), sizes)]
            columns, rows = columns[first], rows[first]
            keys = np.fromiter(sets, np.int64, len(sets))[rows]
            _, present, shares = _by_block(columns, bits)
            # Within a block, 32 further bits tell columns apart; a clash only adds a candidate.
            parts = [(columns >> np.uint64(32 - bits)).astype(np.uint32), keys, sizes[rows].astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(present, pa.int32()), *(pa.array([x[s].tobytes() for s in shares], pa.binary()) for x in parts)],
                ["block", "columns", "keys", "sizes"],
            )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), *batch.columns[1:], strict=True))
        for _, own in groupby(rows, key=lambda row: row[0]):
            raw = [b"".join(x.as_py() for x in part) for part in list(zip(*own, strict=True))[1:]]
            columns, keys, sizes = (np.frombuffer(x, t) for x, t in zip(raw, (np.uint32, np.int64, np.int32), strict=True))
            order = np.lexsort((keys, sizes, columns))
            columns, keys, sizes = columns[order], keys[order], sizes[order].astype(np.int64)
            # Rows of one column in order of size: a gap in size parts them.
            new = np.ones(len(keys), bool)
            new[1:] = (columns[1:] != columns[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
            begin = np.flatnonzero(new)
            together = np.diff(np.append(begin, len(keys)))
            run, length = np.cumsum(new) - 1, np.repeat(together, together)
            one, other = [], []
            for apart in range(1, _PAIRED_ROWS):
                at = np.flatnonzero((run[apart:] == run[:-apart]) & (length[apart:] <= _PAIRED_ROWS))
                one.append(at)
                other.append(at + apart)
            one, other = np.concatenate(one), np.concatenate(other)
            names, number = np.unique(keys, return_inverse=True)
            pair = np.minimum(number[one], number[other]) * len(names) + np.maximum(number[one], number[other])
            pair, first, shared_columns = np.unique(pair, return_index=True, return_counts=True)
            least = _least_shared(np.minimum(sizes[one], sizes[other]))[first]
            many = np.flatnonzero((length > _PAIRED_ROWS) & ~new)
            tied = np.unique(number[begin[run[many]]] * len(names) + number[many])
            pair = np.concatenate([pair, tied])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names[pair // len(names)]), pa.array(names[pair % len(names)]),
                    pa.array(np.concatenate([shared_columns, np.ones(len(tied), int)])),
                    pa.array(np.concatenate([least, np.ones(len(tied), int)])),
                ],
                ["a", "b", "shared", "least"],
            )

    return (
        docs.mapInArrow(scatter, "block int, columns binary, keys binary, sizes binary")
        .repartition(tasks, "block").sortWithinPartitions("block")
        .mapInArrow(meet, "a bigint, b bigint, shared bigint, least bigint")
        .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("least").alias("least"))
        .where("shared >= least").select("a", "b")
    )


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set it is linked with directly or through others.

    Rows found are multiplied, a block at a time, with all rows not yet
    reached; reached ones leave the matrix, so a large group of near copies
    costs little more than one pass.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    root, starts = np.arange(n), np.concatenate([[0], np.cumsum(sizes)])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(n), sizes)[np.argsort(column, kind="stable")]
    columns = np.concatenate([[0], np.cumsum(np.bincount(column))])
    waiting = np.ones(n, bool)
    left = n
    for seed in range(n):
        if not waiting[seed]:
            continue
        waiting[seed], queue = False, [seed]
        while queue:
            block, queue = np.array(queue[:_PRODUCT_ROWS]), queue[_PRODUCT_ROWS:]
            if waiting.sum() < left / 2:
                left = int(waiting.sum())
                kept = np.concatenate([[0], np.cumsum(waiting[rows])])
                rows, columns = rows[waiting[rows]], kept[columns]
            own = np.concatenate([column[starts[row] : starts[row + 1]] for row in block])
            lengths = columns[own + 1] - columns[own]
            entries = np.arange(lengths.sum()) + np.repeat(columns[own] - np.cumsum(lengths) + lengths, lengths)
            line = np.repeat(np.repeat(np.arange(len(block)), sizes[block]), lengths)
            overlap = np.bincount(line * n + rows[entries], minlength=len(block) * n).reshape(len(block), n)
            union = sizes[block][:, None] + sizes - overlap
            found = np.flatnonzero((100 * overlap >= percent * union).any(axis=0) & waiting)
            waiting[found], root[found] = False, seed
            queue.extend(found.tolist())
    return root


def near_duplicate_components(docs: DataFrame, percent: int = 80, group_shingles: int = 2_000_000) -> DataFrame:
    """Group documents whose five-word shingles overlap by ``percent`` of their union or more.

    Returns doc_id, n_shingles and component_id: the smallest ``doc_id`` that
    links reach.  A null or empty text has no shingles and stays alone; rows
    that share a ``doc_id`` each have a row of their own; an empty table gives
    none; other columns are ignored.  Sets are told apart by 64-bit keys.
    """
    spark = docs.sparkSession
    tasks, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), new_run_dir(spark, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    _profiles(docs).write.parquet(f"{folder}/profiles")
    profiles = spark.read.schema(PROFILE_SCHEMA).parquet(f"{folder}/profiles")
    shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    # Blocks of 65,536 cells, more cells than shingles in all.
    bits = max(0, int(shingles).bit_length() - _CELL_BITS + 1)

    groups = connected_components(_candidate_links(docs, bits, tasks, percent))
    rows = profiles.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    grouped = groups.union(groups.select(F.col("root").alias("node"), "root").distinct())
    members = rows.join(grouped, rows["key"] == grouped["node"]).select("doc_id", "n", F.col("root").alias("group"))
    parts = members.groupBy("group").agg(F.ceil(F.sum("n") / group_shingles).cast("int").alias("parts"))
    members.join(parts, "group").select("doc_id", "group", "parts").write.parquet(f"{folder}/members")
    members = spark.read.schema("doc_id bigint, group bigint, parts int").parquet(f"{folder}/members")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, column=3):
            own = pa.array([s.tobytes() for s in shingle_sets(batch.column(3).to_pylist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], own], ["doc_id", "group", "parts", "shingles"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, own in groupby(rows, key=lambda row: row[:3]):
            ids, raw = zip(*sorted({row[3]: row[4] for row in own}.items()), strict=True)
            root = linked_rows([np.frombuffer(x, np.uint64) for x in raw], percent)
            ids, moved = np.array(ids), root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("x"), F.greatest(part, other).alias("y"))
    )
    links = (
        docs.join(members.hint("shuffle_hash"), "doc_id").select("doc_id", "group", "parts", "text")
        .mapInArrow(sets, "doc_id bigint, group bigint, parts int, shingles binary")
        .select("group", F.explode(pairs).alias("pair"), "doc_id", "shingles")
        .select("group", "pair.x", "pair.y", "doc_id", "shingles")
        .repartition(tasks, "group", "x", "y").sortWithinPartitions("group", "x", "y")
        .mapInArrow(link, "a bigint, b bigint")
    )
    found = connected_components(links)
    same = rows.select("key", F.col("doc_id").alias("kept"))
    return (
        profiles.join(same, "key", "left").join(found, F.col("kept") == found["node"], "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "kept", "doc_id").alias("component_id"))
    )
