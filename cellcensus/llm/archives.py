"""Web archives packed in ZIP files: writing from a table, and reading by range.

An archive holds ``archive/pages.warc.gz`` (WARC records, each compressed by itself)
and ``indexes/pages.cdxj`` (where each record lies), both stored without further
compression. A reader therefore needs only the central directory, the index and the
byte range of a record; nothing is unpacked. Archives of more than 4 GB are read by
their ZIP64 directory.

Spark writes and reads the files, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.llm.tables import only_column, written

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ReadAt = Callable[[int, int], bytes]


# Writing


def _record(page: dict, date: str) -> bytes:
    kind = "revisit" if page["refers_to"] is not None else "response"
    url = quote(page["url"] or f"urn:page:{page['page_id']}", safe="".join(map(chr, range(0x21, 0x7F))))
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Target-URI: {url}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http; msgtype=response",
    ]
    if kind == "revisit":
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    if kind == "response":
        block += (page["html"] or "").encode()
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archive(records: list[bytes], index: list[str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(RECORDS, b"".join(records))
        archive.writestr(INDEX, "".join(sorted(index)))
        archive.comment = b"\n"
    # Spark's text writer ends each file with this line break, the archive's comment.
    return out.getvalue()[:-1]


def _packed(archive_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records: list[bytes] = []
        index: list[str] = []
        at = 0
        for batch in batches:
            for row in range(len(batch)):
                page = batch.slice(row, 1).to_pylist()[0]
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = packer.compress(_record(page, date)) + packer.flush()
                place = {"url": page["url"], "digest": f"sha256:{page['digest']}", "offset": at, "length": len(data), "filename": RECORDS}
                index.append(f"{page['page_id']} {re.sub('[^0-9]', '', date)} {json.dumps(place)}\n")
                records.append(data)
                at += len(data)
                if at >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([_archive(records, index)], pa.binary())], ["content"])
                    records, index, at = [], [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([_archive(records, index)], pa.binary())], ["content"])

    return run


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 100, archive_bytes: int = 16 << 20) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as one WARC record into archives under ``path``.

    Of the pages with the same payload of at least ``revisit_bytes``, the one with the
    smallest id is a response, and the others are revisits that refer to it. Shorter
    payloads are always responses. A null ``html`` is an empty payload; a null ``url``
    becomes a name made from the id. Pages that repeat both id and payload are written
    as often as they come. Each archive takes about ``archive_bytes`` of records.
    """
    for name in ("page_id", "url", "html"):
        only_column(pages, name)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    repeated = pages.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = written(repeated.where("n > 1").select(F.col("digest").alias("same"), "first"), "payloads")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    pages = pages.join(repeated, F.col("digest") == F.col("same"), "left").select("page_id", "url", "html", "size", "digest", refers_to)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    packed = pages.mapInArrow(_packed(archive_bytes, date), "content binary")
    packed.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


# Reading


@dataclass(frozen=True)
class Member:
    """A file inside an archive: its compression method (0: stored), size, and where its local header starts."""

    name: str
    method: int
    size: int
    header: int


def _zip64(extra: bytes, values: list[int]) -> list[int]:
    """Values of 0xFFFFFFFF stand in the ZIP64 field, in this order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def directory(read_at: ReadAt, size: int) -> dict[str, Member]:
    """Members by name, from the central directory or, where the archive has one, the ZIP64 directory."""
    tail_at = max(0, size - 65_557)
    tail = read_at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP archive: it has no central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        locator = read_at(tail_at + end - 20, 20)
        if locator[:4] != b"PK\6\7":
            raise ValueError("the ZIP64 directory is missing")
        wide = read_at(struct.unpack_from("<Q", locator, 8)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", wide, 32)
    entries, at, members = read_at(start, length), 0, {}
    for _ in range(count):
        method, packed, plain, name, extra, comment, header = struct.unpack_from("<10xH8xIIHHH8xI", entries, at)
        text = entries[at + 46 : at + 46 + name].decode("utf-8", "replace")
        plain, packed, header = _zip64(entries[at + 46 + name : at + 46 + name + extra], [plain, packed, header])
        members[text] = Member(text, method, packed, header)
        at += 46 + name + extra + comment
    return members


def member_range(read_at: ReadAt, member: Member) -> tuple[int, int]:
    """Where the bytes of a stored member lie."""
    if member.method:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    name, extra = struct.unpack_from("<HH", read_at(member.header, 30), 26)
    return member.header + 30 + name + extra, member.size


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    answer = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in http.decode("latin-1").split("\r\n")[1:])}
    return fields, answer, payload


def records(read_at: ReadAt, size: int) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """All indexed records of an archive, each read by its own range."""
    members = directory(read_at, size)
    for index in (m for name, m in members.items() if name.startswith("indexes/") and name.endswith(".cdxj")):
        for line in read_at(*member_range(read_at, index)).decode().splitlines():
            place = json.loads(line.split(" ", 2)[2])
            start, _ = member_range(read_at, members[place["filename"]])
            yield parse_record(zlib.decompress(read_at(start + place["offset"], place["length"]), 31))


def _page_number(urn: str | None) -> str | None:
    return urn.removeprefix("<urn:page:").removesuffix(">") if urn else None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            data = memoryview(content.as_buffer())
            rows: list[tuple] = []
            held = 0
            for fields, answer, payload in records(lambda at, n, data=data: bytes(data[at : at + n]), len(data)):
                kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
                length = len(payload) if kind == "response" else int(answer["content-length"])
                page, refers_to = (_page_number(fields.get(k)) for k in ("warc-record-id", "warc-refers-to"))
                rows.append((page, fields["warc-target-uri"], kind, refers_to, length, digest, payload if kind == "response" else None))
                held += len(payload)
                if held > 8 << 20:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)


_RECORD = pa.schema(
    [("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORD, strict=True)], schema=_RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record: ids, url, type, size and digest of the full payload, and the payload (null for revisits).

    A response whose payload does not match its digest stops the job.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return files.mapInArrow(_rows, schema)
