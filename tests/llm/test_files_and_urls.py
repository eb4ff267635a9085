import base64
import hashlib
import io
import os
import zipfile

import numpy as np
from tokenizers import Tokenizer

from stocksync.llm import warc
from stocksync.llm.token_files import decode_block, encode_block, read_token_files, write_token_files
from stocksync.llm.url_filter import judge_urls

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 4, 5, 1000, 70_001):
        ids = rng.integers(0, 2 ** (8 * rng.integers(1, 5)) - 1, n, dtype=np.uint32)
        assert decode_block(encode_block(ids)).tolist() == ids.tolist()
    common = np.repeat(np.arange(200, dtype="<u4"), 100)
    assert len(encode_block(common)) < 1.3 * len(common) + 900  # a byte each, a quarter for control


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    rows = [(i * 37 % 101, f"Some words of text {i} " * (i % 9), i) for i in range(101)] + [(-5, None, 0), (500, "", 0), (7, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    got = read_token_files(write_token_files(docs, str(tmp_path), WORDS, block_ids=50)).collect()
    plain, at = Tokenizer.from_file(WORDS), 0
    for (doc_id, text, _), row in zip(sorted(rows, key=lambda r: (r[0], r[1] or "")), sorted(got, key=lambda r: r.start), strict=True):
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)


def test_token_files_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, str(tmp_path), WORDS)).count() == 0


class _Bytes(io.BytesIO):
    def size(self):
        return len(self.getbuffer())

    def read_at(self, n, at):
        self.seek(at)
        return self.read(n)


def test_zip_directories_with_64_bit_fields(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", min(limit, 65_535) if limit > 10 else 1)
        file = _Bytes()
        with zipfile.ZipFile(file, "w", allowZip64=True) as archive:
            archive.writestr("añ/first", b"x" * 100)
            archive.writestr("second", b"hello there, second")
            archive.comment = b"a comment"
        members = warc.read_directory(file)
        assert list(members) == ["añ/first", "second"]
        second = members["second"]
        assert file.read_at(second.size, warc.data_start(file, second)) == b"hello there, second"


def test_archives_keep_one_of_equal_payloads(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", f"<p>page {i}</p>\r\n\r\nWARC/1.1", "x") for i in range(40)]
    rows += [(100 + i, "http://b.example/ü\r\nx: y", "<b>same ü</b>", "x") for i in range(30)]
    rows += [(200, None, None, "x"), (201, "", "", "x"), (201, "", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, key string").repartition(4)
    archives = warc.write_archives(pages, str(tmp_path), archive_bytes=700)
    assert archives.count() > 3
    got = {(r.page_id, r.record_type): r for r in warc.read_archives(archives, range_bytes=300).collect()}
    largest = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(page_id, largest.get(html or "", -1))
    for page_id, url, html, _ in rows:
        payload, kept = (html or "").encode(), largest[html or ""]
        row = got[page_id, "response" if kept == page_id else "revisit"]
        assert row.refers_to == (None if kept == page_id else kept)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload == (bytearray(payload) if kept == page_id else None)
        assert row.url == (url and url.replace("\r\n", "%0D%0A"))
    assert warc.write_archives(pages.limit(0), f"{tmp_path}/none").count() == 0


def test_urls(spark):
    cases = {
        "https://Blog.Example.NET/en/x?q#f": ("blog.example.net", "/en/x", "example.net/en/", "allow"),
        "http://other.net/a": ("other.net", "/a", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://my-casino.com/": ("my-casino.com", "/", None, "block"),
        "http://casinos.com/": ("casinos.com", "/", None, "allow"),
        "http://free.com/free/free": ("free.com", "/free/free", None, "allow"),
        "http://free.com/cheap": ("free.com", "/cheap", None, "block"),
        "free-cheap.com": ("", "", None, "block"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"),
        "ÄB://ÄB.com?x/y": ("Äb.com", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))


def test_urls_of_unwanted_sites(spark):
    # Addresses made up for the test.
    cases = {
        "http://spam-hub.com/a": "block", "http://blog.com/how-to-stop-spam": "allow", "http://blog.com/spam?free": "block",
        "https://m.adult-films.com:80/": "block", "http://school.com/adult-education": "allow", "http://spamalot.com/": "allow",
        "http://my.poker.com": "block", "http://kamagra.com/": "block", "http://a.com/sportsbook/1": "block", "spam.com": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages).collect()} == dict(enumerate(cases.values()))
