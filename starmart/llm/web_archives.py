"""Web archives in ZIP packages: writing pages, and range-reading their records.

A package holds ``archive/data.warc.gz``, one gzip member per WARC record, and
``indexes/index.jsonl``, which gives each record's place in it.  Both are stored
without further compression, so a record can be read from the package by its
offset.  The reader takes the directory from the end of the file (with its
64-bit form for large packages), locates the members, reads the index and then
fetches ranges; nothing is ever extracted.

Pages with equal contents are written once: of each group the page with the
smallest id is a ``response``, the others are ``revisit`` records that refer to
it and carry only its digest and length.

Files are opened through ``pyarrow.fs``: plain paths and ``file:``, ``s3:``, ``gs:``
and ``hdfs:`` addresses work on every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.tables import read_table
from starmart.session import scratch_path, stage

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
BYTES_PER_READ = 8 << 20
"""Stored bytes that are read back next to each other, and about what one task reads."""
PACKAGE_BYTES = 1 << 30
"""A writer starts a new package beyond this many bytes."""
_EPOCH = "1970-01-01T00:00:00Z"
_WIDE, _NARROW = 0xFFFFFFFFFFFFFFFF, 0xFFFFFFFF


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or not path.startswith("file:") else "file://" + path[5:])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit when ``refers_to`` is given."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    url = "".join(c for c in url or "" if c >= " ")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {_EPOCH}",
              f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """Page, type, reference, digest and payload of a WARC record; digest and length are of the full payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        found = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(found) if found else None

    whole = fields["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": len(payload) if whole else int(told["Content-Length"]),
            "payload_digest": payload_digest(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": fields["WARC-Target-URI"], "payload": payload if whole else None}


class _Package:
    """A package being written: records go straight to the file, the index follows at the end."""

    def __init__(self, folder: str):
        self.path = f"{folder}/pages-{uuid.uuid4().hex}.zip"
        system, path = _open(self.path)
        self._file = system.open_output_stream(path)
        self._zip = zipfile.ZipFile(self._file, "w", zipfile.ZIP_STORED)
        self._member = self._zip.open(ARCHIVE, "w", force_zip64=True)
        self._index, self.bytes = io.BytesIO(), 0

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, compresslevel=5, mtime=0)
        self._member.write(packed)
        self._index.write(json.dumps({"offset": self.bytes, "length": len(packed)}).encode() + b"\n")
        self.bytes += len(packed)

    def close(self) -> str:
        self._member.close()
        self._zip.writestr(INDEX, self._index.getvalue())
        self._zip.close()
        self._file.close()
        return self.path


def _with_digests(batches):
    for batch in batches:
        digests = [payload_digest(p or b"") for p in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())],
                                         ["page_id", "url", "payload", "digest"])


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` to new packages in ``folder``; returns their ``path``s.

    Only the listed files count: a task that was lost may leave others behind,
    and what it had written is written anew.  Null contents count as empty.
    Rows without ``page_id`` are written like any other, but nothing refers to
    them; rows that repeat the smallest ``page_id`` of a group are all responses.
    """
    rows = (pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.col("html").cast("binary")
                         .alias("payload"))
            .mapInArrow(_with_digests, "page_id bigint, url string, payload binary, digest string"))
    groups = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
    repeated = stage(groups.where("pages > 1 and first_id is not null").select("digest", "first_id"), "repeated-pages")
    linked = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))
    system, path = _open(folder)
    system.create_dir(path, recursive=True)

    def write(batches):
        package = None
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, payload, digest, refers_to = (batch.column(k)[i].as_py() for k in range(5))
                package = package or _Package(folder)
                package.add(warc_record(page_id, url, payload or b"", digest, refers_to))
                if package.bytes >= package_bytes:
                    yield pa.RecordBatch.from_pydict({"path": [package.close()]})
                    package = None
        if package:
            yield pa.RecordBatch.from_pydict({"path": [package.close()]})

    return stage(linked.mapInArrow(write, "path string"), "packages")


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member of the ZIP file open in ``file``."""
    def at(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    tail_at = max(0, size - 65_557)
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or _NARROW in (length, start):
        signature, _, wide_at = struct.unpack_from("<IIQ", at(tail_at + end - 20, 20))
        if signature != 0x07064B50:
            raise ValueError("the 64-bit directory of the ZIP file is missing")
        count, length, start = struct.unpack_from("<QQQ", at(wide_at, 56), 32)
    directory, place, found = at(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, place + 20)
        offset, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46: place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size: place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that don't fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == _NARROW else full
                packed = next(wide) if packed == _NARROW else packed
                offset = next(wide) if offset == _NARROW else offset
            extra = extra[4 + n:]
        if method == 0:
            local = struct.unpack_from("<HH", at(offset, 30), 26)
            found[name] = (offset + 30 + sum(local), packed)
        place += 46 + name_size + extra_size + comment_size
    return found


def _locate(batches):
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, name = _open(path)
            with system.open_input_file(name) as file:
                found = members(file, file.size())
                start, length = found[INDEX]
                file.seek(start)
                places = [json.loads(line) for line in file.read(length).splitlines()]
            yield pa.RecordBatch.from_pydict({
                "path": [path] * len(places), "offset": [found[ARCHIVE][0] + p["offset"] for p in places],
                "length": [p["length"] for p in places]}, schema=_PLACES)


_PLACES = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                      ("payload", pa.binary())])


def _fetch(batches):
    opened, file = None, None
    for batch in batches:
        out, size = [], 0
        for path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if path != opened:
                system, name = _open(path)
                opened, file = path, system.open_input_file(name)
            file.seek(offset)
            out.append(read_record(gzip.decompress(file.read(length))))
            size += out[-1]["payload_bytes"]
            if size > 16_000_000:
                yield pa.RecordBatch.from_pylist(out, _RECORDS)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, _RECORDS)


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of the packages at ``path``: one row each, with the payload of responses.

    Records are spread over tasks by their place, so one large package is read
    by many tasks at once.
    """
    places = stage(packages.select("path").mapInArrow(_locate, "path string, offset bigint, length bigint"), "record-places")
    near = (F.col("offset") / F.lit(BYTES_PER_READ)).cast("bigint")
    # The rows are small, but each stands for a record to read, so their bytes decide on the number of tasks.
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_READ + 1
    return (places.repartition(tasks, "path", near).sortWithinPartitions("path", "offset")
            .mapInArrow(_fetch, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
                                "refers_to bigint, url string, payload binary"))


def run_web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to packages in the shared folder and returns what the records say."""
    packages = write_packages(read_table(spark, root, "pages"), scratch_path(spark, "web-archives"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
