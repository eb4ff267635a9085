"""Token ids in binary files: frequency ranks in bytes of variable number.

A file is a row of blocks.  Each block numbers its ids by frequency, so common
ones take one byte, and keeps the byte counts apart from the bytes:

    uint32 ids in the block, uint32 distinct ids
    uint32 id of each rank, most frequent first
    control bytes: two bits per id, its number of bytes less one
    data bytes: the ranks, low byte first, without leading zero bytes

The files hold the documents in ascending ``doc_id``; an index, kept as
Parquet, says where each block lies and which documents it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksync.llm.files import new_file, open_new, open_ranges
from stocksync.llm.tokenizing import cached_tokenizer

# For each control byte, which of the 4 x 4 bytes of its four ranks are stored.
STORED = np.array([[[byte <= (control >> 2 * k & 3) for byte in range(4)] for k in range(4)] for control in range(256)])

# Ids below this are counted in a table, others by sorting.
_TABLE_IDS = 1 << 22

INDEX_SCHEMA = (
    "part int, block int, path string, offset bigint, bytes bigint, first bigint, "
    "doc_ids array<bigint>, n_tokens array<bigint>"
)
DOCUMENTS_SCHEMA = "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids binary"


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, ascending, and how often each occurs."""
    if int(ids.max()) < _TABLE_IDS:
        counts = np.bincount(ids)
        distinct = np.flatnonzero(counts)
        return distinct, counts[distinct]
    return np.unique(ids, return_counts=True)


def encode_block(ids: np.ndarray) -> bytes:
    """One block of the file format from unsigned 32-bit ids."""
    distinct, counts = _counted(ids)
    order = np.argsort(-counts, kind="stable")
    if int(ids.max()) < _TABLE_IDS:
        rank = np.empty(int(ids.max()) + 1, "<u4")
        rank[distinct[order]] = np.arange(len(order), dtype="<u4")
        ranks = rank[ids]
    else:
        rank = np.empty(len(order), "<u4")
        rank[order] = np.arange(len(order), dtype="<u4")
        ranks = rank[np.searchsorted(distinct, ids)]
    size = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    fours[: len(ids)] = size
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= size[:, None]]
    head = np.array([len(ids), len(distinct)], "<u4")
    return b"".join(x.tobytes() for x in (head, distinct[order].astype("<u4"), control, data))


def decode_block(raw: bytes) -> np.ndarray:
    """The ids of a block, by looking up each control byte in ``STORED``."""
    n, distinct = np.frombuffer(raw, "<u4", 2)
    at = 8 + 4 * int(distinct)
    ids = np.frombuffer(raw, "<u4", int(distinct), 8)
    control = np.frombuffer(raw, np.uint8, -(-int(n) // 4), at)
    stored = STORED[control].reshape(-1, 4)[: int(n)]
    ranks = np.zeros((int(n), 4), np.uint8)
    ranks[stored] = np.frombuffer(raw, np.uint8, -1, at + len(control))
    return ids[ranks.reshape(-1).view("<u4")]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    drops_white_space: bool = True,
    end_id: int = 1,
    block_ids: int = 1_000_000,
) -> DataFrame:
    """Write ``text`` of all documents below ``folder``; returns the index, read back.

    Documents are dealt out by ranges of ``doc_id``, one file per task.  A null
    or empty text is its ``end_id`` alone.  Rows that share a ``doc_id`` lie
    next to each other, ordered by text.  A block ends with the document that
    fills it, so a very long document makes a block of its own.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = cached_tokenizer(tokenizer_path, drops_white_space)
        part, path, out = TaskContext.get().partitionId(), new_file(folder, ".ids"), None
        held: list[tuple[int, bytes]] = []
        rows: list[dict] = []
        waiting = offset = first = 0

        def close_block() -> None:
            nonlocal held, waiting, offset, first
            raw = encode_block(np.frombuffer(b"".join(ids for _, ids in held), "<u4"))
            out.write(raw)
            lengths = [len(ids) // 4 for _, ids in held]
            rows.append(
                {"part": part, "block": len(rows), "path": path, "offset": offset, "bytes": len(raw), "first": first}
                | {"doc_ids": [doc_id for doc_id, _ in held], "n_tokens": lengths}
            )
            offset, first, held, waiting = offset + len(raw), first + sum(lengths), [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                out = out or open_new(path)
                held.append((doc_id, tokenizer.encode(text.as_py() or "") + end))
                waiting += len(held[-1][1]) // 4
                if waiting >= block_ids:
                    close_block()
        if held:
            close_block()
        if out:
            out.close()
        yield pa.RecordBatch.from_pylist(rows, schema=_arrow(INDEX_SCHEMA))

    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _arrow(schema: str) -> pa.Schema:
    kinds = {
        "int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(),
        "array<bigint>": pa.list_(pa.int64()),
    }
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def read_token_files(index: DataFrame) -> DataFrame:
    """One row per document: its ids, and ``start``, the number of ids before it in all files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_ranges(row["path"]) as file:
                    ids = decode_block(file.read_at(row["bytes"], row["offset"]))
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["first"] + starts),
                        pa.array(row["n_tokens"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    schema=_arrow(DOCUMENTS_SCHEMA),
                )

    # One row per file: as many as there were tasks.
    files = index.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("own"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"))
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.repartition(tasks, "path", "offset")
        .mapInArrow(read, DOCUMENTS_SCHEMA)
        .join(F.broadcast(files), "part")
        .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
    )
