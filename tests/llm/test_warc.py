"""Archives: round trips, and ranges that cut records anywhere."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest

from ledgerline.llm import warc


def pages() -> list[tuple[int | None, str | None, str | None]]:
    """Pages made up for the test: copies, empty ones, odd addresses and the first bytes of gzip members."""
    rng = random.Random(2)
    body = lambda n: "".join(rng.choice("añb<p> \n\x1f\x8b\x08") for _ in range(n))
    copy = body(500)
    rows = [(i, f"http://a.example/{i}", body(rng.randrange(4000))) for i in range(60)]
    rows += [(100, "http://b.example/\r\nx: y", copy), (101, None, copy), (99, "http://c.example/é", copy), (102, "x", None), (103, "y", ""), (104, "z", body(300_000))]
    return rows


@pytest.mark.parametrize("range_bytes", [1000, 1 << 27])
def test_round_trip(spark, tmp_path, range_bytes):
    rows = spark.createDataFrame([(*row, "x") for row in pages()], "page_id long, url string, html string, payload_bytes string").repartition(3)
    files = warc.write_archives(warc.mark_revisits(rows, "page_id", "html"), f"file://{tmp_path}/out", "page_id", "url", "html", file_bytes=100_000)
    found = warc.read_archives(files, range_bytes).collect()
    texts = {key: (html or "").encode() for key, _, html in pages()}
    assert sorted(int(row.record_id) for row in found) == sorted(texts)
    for row in found:
        own = texts[int(row.record_id)]
        first = min(key for key, other in texts.items() if other == own)
        assert (row.payload_bytes, row.payload_digest) == (len(own), base64.b32encode(hashlib.sha1(own).digest()).decode())
        revisit = first != int(row.record_id)
        assert (row.record_type, row.refers_to) == (("revisit", str(first)) if revisit else ("response", None))
        assert row.payload == (None if revisit else own)


def test_small_payloads_are_never_revisits(spark):
    rows = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc"), (4, "abc"), (None, "abc")], "k long, p string")
    marked = sorted((row.k or 0, row.refers_to) for row in warc.mark_revisits(rows, "k", "p", least_bytes=3).collect())
    assert marked == [(0, None), (1, None), (2, None), (3, None), (4, 3), (4, 3)]
    assert warc.mark_revisits(rows.limit(0), "k", "p").count() == 0


def test_ranges_pass_over_what_is_no_record():
    """The archive is made up for the test: text, a gzip member without a record, a damaged record, a sound one."""
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    damaged = bytearray(gzip.compress(record))
    damaged[15] ^= 255
    data = b"\x1f\x8b\x08 text" + gzip.compress(b"no record") + bytes(damaged) + gzip.compress(record) + b"\x1f\x8b"
    for cut in range(len(data)):
        found = [content for part in ((0, cut), (cut, len(data))) for _, content in warc.records_in_range(io.BufferedReader(io.BytesIO(data)), *part)]
        assert found == [record]
    assert warc.parse_record(record)[0] == "metadata" and warc.parse_record(record)[-1] == b"abc"
