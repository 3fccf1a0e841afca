"""Web archives packaged as ZIP files: WARC records, stored uncompressed in the package, with an index.

A package holds ``archive/data.warc.gz`` (each record a gzip member of its own)
and ``indexes/index.cdx`` (page, offset and length of each record). The reader
parses the central directory, also in its ZIP64 form, finds both members, and
fetches single records by byte range; nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import zipfile
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panecraft.session import join_path, new_run_dir
from panecraft.sources.tables import read_table

from .storage import new_file, open_store
from .workers import ship_package

#: Payloads from this size on are stored once; later copies refer to the first.
MIN_SHARED_BYTES = 100
#: A package is closed once its records take this many bytes.
PACKAGE_BYTES = 64 << 20
READ_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
        payload = b""
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n", 1, mtime=0)


def parse_record(packed: bytes) -> dict:
    """A record's headers, the payload's size and digest, and the payload itself where the record has it."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"fields": fields, "payload": payload, "payload_bytes": size, "payload_digest": digest}


class ZipPackage:
    """Stored members of a ZIP file, read by range."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.stream = store.open_input_file(path)
        size = self.stream.size()
        tail_at = max(0, size - 65557)  # the end record and the longest comment
        tail = self.stream.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError(f"{uri} is not a ZIP file")
        length, offset = struct.unpack_from("<II", tail, end + 12)
        if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
            at, = struct.unpack_from("<Q", tail, end - 12)
            length, offset = struct.unpack("<QQ", self.stream.read_at(56, at)[40:56])
        directory, at = self.stream.read_at(length, offset), 0
        self.members: dict[str, tuple[int, int, int]] = {}
        while directory[at:at + 4] == b"PK\1\2":
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, plain, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + names].decode()
            extra = directory[at + 46 + names:at + 46 + names + extras]
            while len(extra) >= 4:
                kind, held = struct.unpack_from("<HH", extra)
                if kind == 1:  # ZIP64: only the fields that didn't fit, in this order
                    wide = iter(struct.unpack(f"<{held // 8}Q", extra[4:4 + held // 8 * 8]))
                    plain = next(wide) if plain == 0xFFFFFFFF else plain
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    header = next(wide) if header == 0xFFFFFFFF else header
                extra = extra[4 + held:]
            self.members[name] = (method, header, packed)
            at += 46 + names + extras + comment

    def start(self, name: str) -> int:
        """Where a stored member's bytes begin."""
        method, header, _ = self.members[name]
        if method != 0:
            raise ValueError(f"{name} is compressed, so it can't be read by range")
        return header + 30 + sum(struct.unpack("<HH", self.stream.read_at(4, header + 26)))

    def read(self, name: str) -> bytes:
        return self.stream.read_at(self.members[name][2], self.start(name))

    def records(self) -> Iterator[dict]:
        """All records in order, fetching neighbours together."""
        base = self.start(RECORDS)
        spans = [tuple(map(int, line.split()[-2:])) for line in self.read(INDEX).decode().splitlines()]
        at = 0
        while at < len(spans):
            upto = at + 1
            while upto < len(spans) and spans[upto][0] + spans[upto][1] - spans[at][0] <= READ_BYTES:
                upto += 1
            first = spans[at][0]
            block = self.stream.read_at(spans[upto - 1][0] + spans[upto - 1][1] - first, base + first)
            for offset, length in spans[at:upto]:
                yield parse_record(block[offset - first:offset - first + length])
            at = upto


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write a WARC record for each page; returns the packages: ``path`` and ``n_records``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id holds it and the others refer to that one. A missing page is an
    empty payload; rows without an id are written without one; repeated rows
    have a record each. Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    digests = F.sha2("payload", 256).alias("digest")
    first = (rows.where(F.length("payload") >= MIN_SHARED_BYTES).select("page_id", digests)
             .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.select("*", digests).join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    data = join_path(folder, "data")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package = None

        def close() -> pa.RecordBatch:
            member.close()
            package.writestr(INDEX, "".join(index))
            package.close()
            stream.close()
            return pa.record_batch({"path": [uri], "n_records": [len(index)]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                page_id, url, payload, digest, refers_to = (v.as_py() for v in row)
                if package is None:
                    store, path, uri = new_file(data, ".wacz")
                    stream = store.open_output_stream(path, compression=None)
                    package, index, at = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED), [], 0
                    member = package.open(RECORDS, "w", force_zip64=True)
                record = warc_record(page_id, url, payload, digest, refers_to)
                member.write(record)
                index.append(f"{'-' if page_id is None else page_id} {at} {len(record)}\n")
                at += len(record)
                if at >= PACKAGE_BYTES:
                    yield close()
                    package = None
        if package is not None:
            yield close()

    files = join_path(folder, "files")
    rows.mapInArrow(write, "path string, n_records long").write.parquet(files)
    return spark.read.parquet(files)


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the listed packages: page, URL, type, payload and what it refers to."""
    ship_package(packages.sparkSession)

    def page(field: str | None) -> int | None:
        found = (field or "").removeprefix("<urn:page:").rstrip(">")
        return int(found) if found else None

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], [
                "page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"])

        for batch in batches:
            for uri in batch.column("path").to_pylist():
                found, size = [], 0
                for r in ZipPackage(uri).records():
                    f = r["fields"]
                    found.append((page(f["WARC-Record-ID"]), f["WARC-Target-URI"], f["WARC-Type"], r["payload"],
                                  r["payload_bytes"], r["payload_digest"], page(f.get("WARC-Refers-To"))))
                    size += len(r["payload"]) + 200
                    if size > READ_BYTES:
                        yield rows(found)
                        found, size = [], 0
                if found:
                    yield rows(found)

    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(
        read, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
              "payload_digest string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what they hold for each page."""
    packages = write_archives(read_table(spark, data_dir, "pages"), new_run_dir(spark, "archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
