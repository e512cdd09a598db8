"""Web archives packaged as ZIP files: writing, and range reads without extraction.

An archive holds a member ``archive/data.warc.gz`` with one gzip stream per
WARC record, stored uncompressed so that a record is a byte range of the file,
and a member ``indexes/index.cdxj`` that lists these ranges.  A reader fetches
the ZIP directory and the indexes, and then only the ranges it wants.  It reads
packages of other writers too: every stored member of ``archive/``, located by
the indexes or, if none lists it, by a pass over its records.

Payloads that occur more than once are written once; the other records revisit
that one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.config import scratch_path
from candlewick.llm.staging import stage
from candlewick.sources.tables import read_table

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
SCAN_BYTES = 1 << 16
PAGE_RECORDS = ("response", "revisit", "resource")
WARC_DATE = "2024-03-04T00:00:00Z"
_NAMESPACE = 0x63616E646C657769 << 64
_ID_BITS = (1 << 64) - 1

_MANIFEST = "path string, records long, bytes long"
_RANGE = "path string, starts array<long>, lengths array<long>"
_RECORD = ("page_id long, record_id string, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
_HOST = re.compile(r"https?://(?:www\d*\.)?([^/?#:]+)(?::\d+)?(.*)", re.IGNORECASE)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI or an absolute local path."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def record_id(page_id: int) -> str:
    """A record's URN, which holds the page's number."""
    return f"<urn:uuid:{uuid.UUID(int=_NAMESPACE | page_id & _ID_BITS)}>"


def page_of(urn: str | None) -> int | None:
    """The page number in a record's URN; None for records of other writers."""
    try:
        whole = uuid.UUID((urn or "").strip("<>").removeprefix("urn:uuid:")).int
    except ValueError:
        return None
    if whole & ~_ID_BITS != _NAMESPACE:
        return None
    number = whole & _ID_BITS
    return number - (1 << 64) if number >> 63 else number


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(page_id: int, url: str | None) -> str:
    return "".join((url or "").split()) or f"urn:page:{page_id}"


def url_key(url: str) -> str:
    """An address as indexes sort it: the host's parts from the last to the first, then the path."""
    found = _HOST.fullmatch(url)
    return f"{','.join(reversed(found[1].lower().split('.')))}){found[2].lower() or '/'}" if found else url


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP headers, with the full payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {WARC_DATE}", f"WARC-Target-URI: {target_uri(page_id, url)}",
               f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {record_id(refers_to)}"]
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes one archive under a name no other attempt uses."""

    def __init__(self, folder: str) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, path = open_store(self.path)
        store.create_dir(path.rpartition("/")[0])
        self.file = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> None:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        data = packer.compress(warc_record(page_id, url, payload, refers_to)) + packer.flush()
        self.records.write(data)
        target = target_uri(page_id, url)
        place = {"url": target, "length": str(len(data)), "offset": str(self.size), "filename": RECORDS.rpartition("/")[2]}
        self.index.append(f"{url_key(target)} {re.sub('[^0-9]', '', WARC_DATE)} {json.dumps(place)}")
        self.size += len(data)

    def close(self) -> tuple[str, int, int]:
        self.records.close()
        self.zip.writestr(INDEX, "\n".join(sorted(self.index)))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index), self.size


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    writer = None
    done = []
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            writer = writer or ArchiveWriter(folder)
            writer.add(page_id, url, html or b"", refers_to)
            if writer.size >= ARCHIVE_BYTES:
                done.append(writer.close())
                writer = None
    if writer:
        done.append(writer.close())
    yield pa.RecordBatch.from_pylist([{"path": p, "records": n, "bytes": b} for p, n, b in done], schema=pa.schema(
        [("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, *, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write pages as archives under ``folder``; returns the finished files (path, records, bytes).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is a response and the others revisit it.  A null page is an
    empty payload; rows without an id are left out; rows that repeat an id and
    payload are written each time.  Only files in the returned list belong to
    the result: a task that was lost may leave others behind.
    """
    html = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), html.alias("html"),
        F.sha1(html).alias("hash"))
    heads = (rows.where(F.length("html") >= least_bytes).groupBy("hash")
             .agg(F.max("id").alias("head"), F.min("id").alias("least")).where("least < head").select("hash", "head"))
    written = rows.join(heads, "hash", "left").select(
        "id", "url", "html", F.when(F.col("head") != F.col("id"), F.col("head")).alias("refers_to"))
    return stage(written.mapInArrow(partial(_write, folder=folder), _MANIFEST), "archives")


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member, from the ZIP directory or its 64-bit form."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 42)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        wide = file.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", wide, 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, stop = at + 46 + n_name, at + 46 + n_name + n_extra
        while extra + 4 <= stop:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # 64-bit sizes and offset, each only if its short field is full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + n
        if method == zipfile.ZIP_STORED:
            local = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = header + 30 + sum(local), packed
        at = stop + n_comment
    return members


def index_entries(index: bytes) -> Iterator[tuple[str, int, int]]:
    """File name, offset and length of the records that an index lists (key, time and JSON on each line)."""
    if index[:2] == b"\x1f\x8b":
        index = gzip.decompress(index)
    for line in index.decode().splitlines():
        if "{" in line and not line.startswith("!"):
            entry = json.loads(line[line.index("{"):])
            yield entry["filename"].rpartition("/")[2], int(entry["offset"]), int(entry["length"])


def scan_records(file: pa.NativeFile, start: int, length: int) -> Iterator[tuple[int, int]]:
    """Offset and length of every record of an archive member without an index, read piece by piece."""
    at, end = start, start + length
    packed = file.read_at(min(2, length), start) == b"\x1f\x8b"
    place, left = start, b""
    while at < end:
        if packed:
            stream = zlib.decompressobj(31)
            while not stream.eof:
                if not left:
                    left = file.read_at(min(SCAN_BYTES, end - place), place)
                    place += len(left)
                    if not left:
                        raise ValueError("archive ends inside a record")
                stream.decompress(left)
                left = stream.unused_data
            size = place - len(left) - at
        else:
            head, _, _ = file.read_at(min(SCAN_BYTES, end - at), at).partition(b"\r\n\r\n")
            size = len(head) + 4 + int(_headers(head)["content-length"]) + 4
        yield at - start, size
        at += size


def record_places(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Start and length of every record in a package, in the order of the file."""
    members = zip_members(file)
    archives = {name.rpartition("/")[2]: place for name, place in members.items()
                if name.startswith("archive/") and place[1]}
    listed = {name: set() for name in archives}
    for name, (start, length) in members.items():
        if name.startswith("indexes/") and name.removesuffix(".gz").endswith((".cdxj", ".cdx")):
            for archive, offset, size in index_entries(file.read_at(length, start)):
                if archive not in listed:
                    raise ValueError(f"the index names {archive}, which is not a stored member")
                listed[archive].add((offset, size))
    for name, (start, length) in sorted(archives.items(), key=lambda x: x[1]):
        for offset, size in sorted(listed[name]) or scan_records(file, start, length):
            yield start + offset, size


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of whole records, a few megabytes each."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = open_store(path)
            ranges = []
            with store.open_input_file(name) as file:
                for start, length in record_places(file):
                    if not ranges or start + length - ranges[-1]["starts"][0] > RANGE_BYTES:
                        ranges.append({"path": path, "starts": [], "lengths": []})
                    ranges[-1]["starts"].append(start)
                    ranges[-1]["lengths"].append(length)
            if ranges:
                yield pa.RecordBatch.from_pylist(ranges)


def _headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes) -> dict | None:
    """One record, packed or not; None for those that hold no page, such as requests."""
    record = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    kind = headers["warc-type"]
    if kind not in PAGE_RECORDS:
        return None
    payload, http = rest[:int(headers["content-length"])], {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(head)
    stated = headers.get("warc-payload-digest", "")
    size = len(payload)
    if kind == "revisit":
        size = int(http["content-length"]) if "content-length" in http else None
    elif "transfer-encoding" not in http and "warc-truncated" not in headers:
        if stated.startswith("sha1:") and digest(payload) != stated[5:] or int(http.get("content-length", size)) != size:
            raise ValueError(f"payload of {headers['warc-record-id']} does not match its headers")
    return {"page_id": page_of(headers["warc-record-id"]), "record_id": headers["warc-record-id"],
            "url": headers.get("warc-target-uri"), "record_type": kind, "refers_to": page_of(headers.get("warc-refers-to")),
            "payload_digest": stated.removeprefix("sha1:") or None, "payload_bytes": size,
            "payload": None if kind == "revisit" else payload}


def _read(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for path, starts, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                data = file.read_at(starts[-1] + lengths[-1] - starts[0], starts[0])
            records = [parse_record(data[at - starts[0]:at - starts[0] + n]) for at, n in zip(starts, lengths, strict=True)]
            records = [r for r in records if r]
            for r in records if not with_payload else ():
                r["payload"] = None
            yield pa.RecordBatch.from_pylist(records, schema=schema)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All pages in the archives listed in column ``path``: their response, revisit and resource records.

    Columns page_id (null in archives of other writers), record_id, url,
    record_type, refers_to, payload_digest, payload_bytes (both of the full
    payload, also for revisits) and payload (null for revisits).  Payloads are
    checked against their digests and lengths, unless they are marked as cut off
    or sent in chunks; a mismatch is an error.  An empty list gives no records.
    """
    ranges = archives.select("path").mapInArrow(_locate, _RANGE)
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks).mapInArrow(partial(_read, with_payload=with_payload), _RECORD)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ``pages`` table as archives, and list what reading them back gives."""
    archives = write_archives(read_table(spark, tables, "pages"), scratch_path(spark, "web-archives"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
