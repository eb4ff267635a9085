"""Packing of documents into training sequences with bounded memory.

Each task keeps a fixed number of open windows.  What a document leaves after
its full windows goes to the open window it fits best; when it fits none, the
fullest one is topped up with the start of it and emitted.  At the end of the
task the open windows are merged into full ones, and what is left is cut at
powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksync.llm.tokenizing import CACHE_ENTRIES, cached_tokenizer

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint"
)
_ARROW = pa.schema([(name.split()[0], pa.int64()) for name in PIECES_SCHEMA.split(", ")])


class _Windows:
    """The open windows of one task; ``rows`` receives the pieces of emitted ones.

    A piece is (doc_id, start, ids as bytes, tokens of its document).
    """

    def __init__(self, window: int, open_windows: int, first_id: int):
        self.window, self.limit, self.next_id = window, open_windows, first_id
        self.free: list[tuple[int, int]] = []  # (free tokens, key), ascending
        self.pieces: dict[int, list] = {}
        self.keys = 0
        self.rows: list[tuple] = []

    def emit(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, zlib.crc32(ids), doc_tokens, self.next_id, offset))
            offset += n
        self.next_id += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        total, size = len(ids) // 4, 4 * self.window
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            self.emit([(doc_id, at // 4, ids[at : at + size], total)])
        at = whole
        while at < len(ids):
            need = (len(ids) - at) // 4
            best = bisect_left(self.free, (need, -1))
            if best == len(self.free):
                if len(self.free) < self.limit:
                    self.keys += 1
                    self.pieces[self.keys] = []
                    self.free.append((self.window, self.keys))
                else:
                    best = 0  # the fullest: top it up
            room, key = self.free.pop(best)
            taken = min(room, need)
            self.pieces[key].append((doc_id, at // 4, ids[at : at + 4 * taken], total))
            at += 4 * taken
            if taken == room:
                self.emit(self.pieces.pop(key))
            else:
                insort(self.free, (room - taken, key))

    def close(self) -> None:
        """Merge what the open windows hold, fullest first."""
        left = [piece for _, key in self.free for piece in self.pieces[key]]
        tokens = sum(len(piece[2]) for piece in left) // 4
        while tokens:
            size = self.window if tokens >= self.window else 1 << (tokens.bit_length() - 1)
            taken, room = [], size
            while room:
                doc_id, start, ids, total = left.pop(0)
                n = min(room, len(ids) // 4)
                taken.append((doc_id, start, ids[: 4 * n], total))
                if 4 * n < len(ids):
                    left.insert(0, (doc_id, start + n, ids[4 * n :], total))
                room -= n
            self.emit(taken)
            tokens -= size


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    drops_white_space: bool = False,
    end_id: int = 0,
    window: int = 1024,
    open_windows: int = 64,
    cached_words: int = CACHE_ENTRIES,
) -> DataFrame:
    """Sequences of at most ``window`` tokens from ``doc_id`` and ``text``.

    One row per piece of a document: where it starts in the document, its
    length and checksum, its sequence and its offset there.  Every document
    ends with ``end_id``, so a null or empty text is one token.  Equal rows are
    packed each for itself; other columns are ignored; an empty table gives no
    rows.  All sequences are full except, per task, at most one for each power
    of two below the window.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = cached_tokenizer(tokenizer_path, drops_white_space, cached_words)
        windows = _Windows(window, open_windows, TaskContext.get().partitionId() << 36)

        def filled() -> pa.RecordBatch:
            rows, windows.rows = windows.rows, []
            columns = zip(*rows, strict=True) if rows else [[]] * len(_ARROW)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                windows.add(doc_id, tokenizer.encode(text.as_py() or "") + end)
            yield filled()
        windows.close()
        yield filled()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECES_SCHEMA)
