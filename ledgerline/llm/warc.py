"""WARC archives: written record by record, read in parts by many tasks.

Archives are gzip files with one member a record, as crawlers write them. Repeated
payloads are stored once: later records only refer to the first ("revisit").

An archive has no index, and a record can begin at any byte. Each task of the reader
therefore gets a range of bytes, looks for the first bytes of a gzip member, and
takes a place for a record if its member unpacks to a WARC header. A task reads all
records that begin in its range, the last one beyond its end, so each record has
exactly one reader, whatever the ranges.

Files are opened through Arrow, which knows local and shared folders, HDFS and the
object stores of the large clouds.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import cut_lineage

MAGIC = b"\x1f\x8b\x08"
FILE_BYTES = 1 << 30
RANGE_BYTES = 128 << 20
_PIECE = 1 << 16
_END = b"\r\n\r\n"
_ID = "<urn:record:{}>"


def mark_revisits(records: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``payload_bytes``, ``payload_sha1`` and ``refers_to``.

    Of records with equal payloads the one with the smallest key is the original. The others
    get its key as ``refers_to`` and lose their payload. Payloads of under ``least_bytes`` are
    all originals, as are all records with the smallest key itself, and those without a key.
    A NULL payload is empty.
    """
    filled = F.coalesce(F.col(payload), F.lit(""))
    records = records.withColumns({payload: filled, "payload_bytes": F.octet_length(filled).cast("long"), "payload_sha1": F.sha1(filled.cast("binary"))})
    same = F.sha2(F.col(payload).cast("binary"), 256)
    first = (records.where(F.col("payload_bytes") >= least_bytes).groupBy(same.alias("_same"))
             .agg(F.min(key).alias("_first"), F.count("*").alias("_times")).where("_times > 1").drop("_times"))
    joined = records.withColumn("_same", same).join(first, "_same", "left")
    revisit = F.col("_first") < F.col(key)
    return joined.withColumns({"refers_to": F.when(revisit, F.col("_first")), payload: F.when(revisit, None).otherwise(F.col(payload))}) \
        .drop("_same", "_first")


def _record(key: object, url: str | None, payload: str | None, size: int, sha1: str, refers_to: object, date: str) -> bytes:
    """A gzip member with the record. The HTTP header has the size of the full payload, stored or not."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}{_END.decode()}".encode()
    block += (payload or "").encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID.format("" if key is None else key),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Refers-To": None if refers_to is None else _ID.format(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + _END) + packer.flush()


def write_archives(records: DataFrame, folder: str, key: str, url: str, payload: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write records of :func:`mark_revisits` as archives into ``folder``; returns the ``path`` and ``bytes`` of each.

    Every task writes files of its own, of about ``file_bytes``. If a task is repeated, the files of
    the failed attempt stay behind, but only those of the successful one are returned. Rows without a
    key or URL are written without it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = fs.FileSystem.from_uri(folder)
        system.create_dir(place, recursive=True)
        name = out = None
        written = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{place}/{name}", compression=None)
                member = _record(*row, date)
                out.write(member)
                written += len(member)
                if written >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [written]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [written]})

    rows = records.select(key, url, payload, "payload_bytes", "payload_sha1", "refers_to")
    return cut_lineage(rows.mapInArrow(write, "path string, bytes long"))


def _unpack(file: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at byte ``at``, and where the next may begin; None if there is none."""
    file.seek(at)
    unpacker, parts, size = zlib.decompressobj(wbits=31), [], 0
    while not unpacker.eof:
        piece = file.read(_PIECE)
        try:
            part = unpacker.decompress(piece)
        except zlib.error:
            return None
        at += len(piece)
        parts.append(part)
        size += len(part)
        if not piece or size >= 5 and not b"".join(parts[:5]).startswith(b"WARC/"):
            return None
    whole = b"".join(parts)
    return (whole, at - len(unpacker.unused_data)) if whole.startswith(b"WARC/") and _END in whole else None


def _find_magic(file: io.BufferedReader, at: int, end: int) -> int | None:
    """Where the next gzip member may begin, from ``at`` to before ``end``."""
    while at < end:
        file.seek(at)
        piece = file.read(_PIECE)
        found = piece.find(MAGIC)
        if found >= 0:
            return at + found if at + found < end else None
        if len(piece) < len(MAGIC):
            return None
        at += len(piece) - len(MAGIC) + 1
    return None


def records_in_range(file: io.BufferedReader, begin: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Place and content of each record that begins from byte ``begin`` to before ``end``."""
    at: int | None = begin
    while (at := _find_magic(file, at, end)) is not None:
        if (found := _unpack(file, at)) is None:
            at += 1
        else:
            yield at, found[0]
            at = found[1]


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(record: bytes) -> tuple:
    """Type, id, id referred to, URL, digest and size of the full payload, and the payload that is stored."""
    head, _, rest = record.partition(_END)
    fields = _fields(head)
    block = rest[:int(fields.get("content-length") or len(rest))]
    kind, size, payload = fields.get("warc-type"), None, block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        size = _fields(http).get("content-length")
    if kind == "revisit":
        digest, payload = fields.get("warc-payload-digest", "").rpartition(":")[2] or None, None
        size = int(size) if size else None
    else:
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    return kind, _bare(fields.get("warc-record-id")), _bare(fields.get("warc-refers-to")), fields.get("warc-target-uri"), digest, size, payload


def _bare(record_id: str | None) -> str | None:
    """An id without its brackets, and without the prefix that :func:`write_archives` gives it."""
    return None if record_id is None else record_id.strip("<>").removeprefix(_ID.strip("<>").format("")) or None


_COLUMNS = {"path": pa.string(), "offset": pa.int64(), "record_type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(),
            "url": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, begin, end in zip(*(column.to_pylist() for column in batch.columns)):
            system, place = fs.FileSystem.from_uri(path)
            rows: list[tuple] = []
            held = 0
            with io.BufferedReader(system.open_input_file(place), 1 << 20) as file:
                for at, record in records_in_range(file, begin, end):
                    rows.append((path, at, *parse_record(record)))
                    held += len(record)
                    if held > 4 << 20:
                        yield _as_batch(rows)
                        rows, held = [], 0
            if rows:
                yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), _COLUMNS.values())], list(_COLUMNS))


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives in ``files`` (``path, bytes``), read in ranges of ``range_bytes``.

    Columns: ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``payload_digest`` (SHA-1 in base 32) and ``payload_bytes`` of the full payload, and ``payload``, NULL for
    revisits. Digests of stored payloads are computed from what was read. Damaged members are passed over. A
    record that itself contains a gzip archive of WARC records, stored uncompressed, may yield those too where a
    range begins inside it.
    """
    ranges = files.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("begin"))
    ranges = ranges.select("path", "begin", F.least(F.col("begin") + range_bytes, "bytes").alias("end"))
    kinds = "path string, offset long, record_type string, record_id string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"
    return ranges.repartition(max(1, ranges.count())).mapInArrow(_read, kinds)
