"""Web archives: WARC records packaged in ZIP files, read back by byte ranges.

An archive is a ZIP file whose members are stored, not compressed:
``archive/data.warc.gz`` holds one gzip stream per record, ``indexes/index.cdxj``
says where each record starts.  A reader therefore needs only the ZIP
directory at the end of the file and the index to fetch any record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksync.llm.files import new_file, open_new, open_ranges

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
RECORD_URN = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES_SCHEMA = "path string, records bigint, bytes bigint"
RANGES_SCHEMA = "path string, offset bigint, lengths array<bigint>"
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


# --- ZIP directories -------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """A file within a ZIP archive; ``header`` is where its local header starts."""

    name: str
    method: int
    size: int
    header: int


def read_directory(file) -> dict[str, Member]:
    """The members listed in the central directory, ZIP64 ones included."""
    length = file.size()
    tail_at = max(0, length - 65_557)  # the end record with its longest comment
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    size, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := file.read_at(20, locator))[:4] == b"PK\x06\x07":
        (record,) = struct.unpack_from("<Q", found, 8)
        size, start = struct.unpack_from("<QQ", file.read_at(56, record), 40)
    raw, at, members = file.read_at(size, start), 0, {}
    while at < size:
        flags, method = struct.unpack_from("<HH", raw, at + 8)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", raw, at + 20)
        (header,) = struct.unpack_from("<I", raw, at + 42)
        name = raw[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, at = raw[at + 46 + n_name : at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that overflowed, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        members[name] = Member(name, method, packed, header)
    return members


def data_start(file, member: Member) -> int:
    """Where a stored member's bytes begin in the archive."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed; ranges of it can't be read")
    n_name, n_extra = struct.unpack_from("<HH", file.read_at(30, member.header), 26)
    return member.header + 30 + n_name + n_extra


# --- records ---------------------------------------------------------------


def _record(page_id, url: str | None, payload: bytes, refers_to: int | None, digest: str, date: str) -> bytes:
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_URN.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": RECORD_URN.format(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _number(urn: str | None) -> int | None:
    digits = (urn or "").rpartition(":")[2].rstrip(">")
    return int(digits) if digits else None


def parse_record(raw: bytes) -> dict:
    """A record's fields; a response's digest and size are those of the payload read."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    stated = next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    return {
        "page_id": _number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _number(fields.get("WARC-Refers-To")),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else payload_digest(payload),
        "payload_bytes": int(stated[16:]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- writing and reading with Spark ----------------------------------------


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    captured_at: dt.datetime | None = None,
) -> DataFrame:
    """Write every page (page_id, url, html) as a record; returns the list of archives, read back.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest ``page_id`` keeps the payload and the others refer to
    it.  A null html is an empty payload; repeated rows that tie for the
    largest id each keep theirs.  An empty table gives no archives.
    """
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    shared = F.when(F.octet_length(html) >= min_revisit_bytes, F.sha1(html.cast("binary")))
    records = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"), shared.alias("key"))
    kept = (
        pages.select(F.col("page_id").cast("bigint").alias("id"), shared.alias("key"))
        .groupBy("key").agg(F.max("id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1 AND key IS NOT NULL").select("key", "kept")
    )
    # Copies carry no payload from here on.
    copy = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, index = io.BytesIO(), []
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, text, refers_to = (column[i].as_py() for column in batch.columns)
                payload = text.encode()
                digest, at = payload_digest(payload), data.tell()
                record = _record(page_id, url, payload, refers_to, digest, date)
                data.write(gzip.compress(record, 1, mtime=0))
                place = {"offset": at, "length": data.tell() - at, "digest": f"sha1:{digest}"}
                index.append(f"{page_id} {json.dumps(place)}\n")
                if data.tell() >= archive_bytes:
                    yield _package(folder, data, index)
                    data, index = io.BytesIO(), []
        if index:
            yield _package(folder, data, index)

    refers_to = F.when(copy, F.col("kept"))
    joined = records.join(kept.hint("shuffle_hash"), "key", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    joined.mapInArrow(write, ARCHIVES_SCHEMA).write.parquet(f"{folder}/list")
    return pages.sparkSession.read.schema(ARCHIVES_SCHEMA).parquet(f"{folder}/list")


def _package(folder: str, data: io.BytesIO, index: list[str]) -> pa.RecordBatch:
    path = new_file(folder, ".wacz")
    with open_new(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(DATA_MEMBER, data.getbuffer())
        archive.writestr(INDEX_MEMBER, "".join(index))
    return pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)], "bytes": [data.tell()]})


def read_archives(archives: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """All records of the archives at ``path``, fetched by ranges of about ``range_bytes``."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with open_ranges(path) as file:
                members = read_directory(file)
                index = members[INDEX_MEMBER]
                lines = file.read_at(index.size, data_start(file, index)).decode().splitlines()
                start = data_start(file, members[DATA_MEMBER])
            places = [json.loads(line.partition(" ")[2]) for line in lines]
            rows: list[dict] = []
            for place in sorted(places, key=lambda p: p["offset"]):
                if not rows or sum(rows[-1]["lengths"][-1:]) + place["offset"] + start - rows[-1]["offset"] > range_bytes:
                    rows.append({"path": path, "offset": start + place["offset"], "lengths": []})
                rows[-1]["lengths"].append(place["length"])
            yield pa.RecordBatch.from_pydict({name: [row[name] for row in rows] for name in ("path", "offset", "lengths")})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_ranges(row["path"]) as file:
                raw, at, records = file.read_at(sum(row["lengths"]), row["offset"]), 0, []
            for length in row["lengths"]:
                records.append(parse_record(gzip.decompress(raw[at : at + length])))
                at += length
            yield pa.RecordBatch.from_pylist(records, schema=_RECORDS)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        archives.select("path").repartition(tasks, "path").mapInArrow(locate, RANGES_SCHEMA)
        .repartition(tasks, "path", "offset").mapInArrow(fetch, RECORDS_SCHEMA)
    )
