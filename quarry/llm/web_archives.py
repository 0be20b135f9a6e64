"""Web pages as WARC records in ZIP packages, read back by byte range.

A package is a ZIP file with two stored (uncompressed) members: the archive, whose records
are each a gzip member of their own, and an index of the records' places.  Nothing needs to
be unpacked: the reader parses the central directory, with its ZIP64 fields, finds where the
members' bytes begin, and reads single records from there.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import new_folder, open_filesystem, stored
from quarry.sources.tables import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# Payloads below this size are always stored, as a reference would not be shorter.
MIN_SHARED_BYTES = 100
_PAGE_URN = "urn:page:"


def warc_record(page_id: int | None, url: str | None, payload: bytes | None, size: int,
                digest: str, refers_to: int | None) -> bytes:
    """A response record, or without ``payload`` a revisit of page ``refers_to``."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    block = http + (payload or b"")
    address = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "")
    headers = {"WARC-Type": "response" if payload is not None else "revisit",
               "WARC-Record-ID": f"<{_PAGE_URN}{'' if page_id is None else page_id}>",
               "WARC-Target-URI": address or "about:blank",
               "WARC-Payload-Digest": f"sha256:{digest}",
               "Content-Type": "application/http; msgtype=response",
               "Content-Length": len(block)}
    if payload is None:
        headers["WARC-Refers-To"] = f"<{_PAGE_URN}{refers_to}>"
        headers["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                   "identical-payload-digest")
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


class ZipRangeReader:
    """Places of the stored members of an open ZIP file of ``size`` bytes."""

    def __init__(self, stream, size: int):
        self.stream = stream
        self.members: dict[str, tuple[int, int]] = {}
        offset, length, count = self._directory(size)
        directory, at = self.read(offset, length), 0
        for _ in range(count):
            (sign, _, _, _, method, _, _, _, packed, full, n_name, n_extra, n_comment, _, _, _,
             local) = struct.unpack_from("<4s6H3I5H2I", directory, at)
            if sign != b"PK\x01\x02":
                raise ValueError("broken central directory")
            name = directory[at + 46:at + 46 + n_name].decode()
            extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
            full, packed, local = self._wide(extra, [full, packed, local])
            if method == 0:
                self.members[name] = (local, packed)
            at += 46 + n_name + n_extra + n_comment

    def read(self, offset: int, length: int) -> bytes:
        self.stream.seek(offset)
        return self.stream.read(length)

    def _directory(self, size: int) -> tuple[int, int, int]:
        """Offset, length and entries of the central directory."""
        tail_start = max(0, size - 65_557 - 20)  # the longest comment, and the ZIP64 locator
        tail = self.read(tail_start, size - tail_start)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("not a ZIP file")
        count, length, offset = struct.unpack_from("<H2I", tail, at + 10)
        if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
            record = self.read(struct.unpack_from("<Q", tail, at - 12)[0], 56)
            count, length, offset = struct.unpack_from("<3Q", record, 32)
        return offset, length, count

    @staticmethod
    def _wide(extra: bytes, values: list[int]) -> list[int]:
        """``values`` with those that overflow 32 bits taken from the ZIP64 extra field."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<2H", extra, at)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
                return [next(wide) if v == 0xFFFFFFFF else v for v in values]
            at += 4 + length
        return values

    def place(self, name: str) -> tuple[int, int]:
        """Where the bytes of a stored member begin, and how many there are."""
        local, length = self.members[name]
        n_name, n_extra = struct.unpack("<2H", self.read(local + 26, 4))
        return local + 30 + n_name + n_extra, length


class PackageReader:
    """Single records of an open package, by their place in its index."""

    def __init__(self, stream, size: int):
        self.zip = ZipRangeReader(stream, size)
        self.start, _ = self.zip.place(ARCHIVE)
        index = self.zip.read(*self.zip.place(INDEX)).decode()
        self.index = [json.loads(line) for line in index.splitlines()]

    def record(self, entry: dict) -> tuple[dict[str, str], dict[str, str], bytes]:
        raw = self.zip.read(self.start + entry["offset"], entry["length"])
        return parse_record(gzip.decompress(raw))


def write_package(stream, records: Iterator[tuple[int | None, bytes]]) -> int:
    """Write ``(page_id, record)`` to a package; returns the number of records."""
    index, offset = [], 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for page_id, record in records:
                packed = gzip.compress(record, 4, mtime=0)
                archive.write(packed)
                index.append(json.dumps({"page_id": page_id, "offset": offset, "length": len(packed)}))
                offset += len(packed)
        package.writestr(INDEX, "\n".join(index))
    return len(index)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` as a record; returns ``path`` and ``size`` of the packages.

    Of pages with equal payloads of at least 100 bytes the smallest ``page_id`` is stored and
    the others revisit it.  A null ``html`` is an empty payload.  A task that runs again
    writes a package of another name, and only the listed ones count.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    shared = stored(hashed.filter(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").select("digest", "first"), "shared-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records(batch):
            while batch is not None:
                for page_id, url, body, digest, first in zip(*batch.columns):
                    body, page_id, first = body.as_py(), page_id.as_py(), first.as_py()
                    revisit = first is not None and first != page_id
                    yield page_id, warc_record(page_id, url.as_py(), None if revisit else body,
                                               len(body), digest.as_py(), first)
                batch = next(batches, None)

        first_batch = next((b for b in batches if b.num_rows), None)
        if first_batch is not None:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            fs, inner = open_filesystem(path)
            fs.create_dir(inner.rpartition("/")[0], recursive=True)
            with fs.open_output_stream(inner) as stream:
                write_package(stream, records(first_batch))
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [fs.get_file_info(inner).size]})

    placed = hashed.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "first")
    return stored(placed.mapInArrow(write, "path string, size long"), "package-list")


def read_archives(packages: DataFrame) -> DataFrame:
    """Per record of the listed packages what it says of its page's payload."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64())])

    def page(urn: str) -> int | None:
        number = urn.strip("<>").removeprefix(_PAGE_URN)
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.to_pylist():
                fs, inner = open_filesystem(package["path"])
                rows = []
                with fs.open_input_file(inner) as stream:
                    reader = PackageReader(stream, package["size"])
                    for entry in reader.index:
                        warc, http, payload = reader.record(entry)
                        revisit = warc["WARC-Type"] == "revisit"
                        rows.append((
                            page(warc["WARC-Record-ID"]),
                            int(http["Content-Length"]) if revisit else len(payload),
                            warc["WARC-Payload-Digest"].removeprefix("sha256:") if revisit
                            else hashlib.sha256(payload).hexdigest(),
                            warc["WARC-Type"], page(warc["WARC-Refers-To"]) if revisit else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    count = max(1, packages.count())
    return packages.repartition(count, "path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all web pages in packages and report what the packages hold."""
    return read_archives(write_archives(read_table(spark, base_dir, "pages"),
                                        new_folder(spark, "web-archives")))
