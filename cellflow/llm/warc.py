"""Web archives packed in ZIP files: writing them from a table of pages, reading records by range.

Each write task packs its pages into one file that holds `archive/data.warc.gz` (a WARC record per page,
each compressed on its own) and `indexes/index.cdxj` (a line per record with its offset and length); both
members are stored, not compressed again. The reader parses the end record, the ZIP64 records and the
central directory, finds both members' places, reads the index, and fetches each record by its byte range;
nothing is unpacked to disk.

Of pages with equal payloads of at least `least_bytes` bytes, the one with the smallest id is a
`response` record; the others `revisit` it and hold the HTTP header only. Defined results: a null
payload is empty, a null address is left out of the record, and a table without pages gives no files.

Files are opened through pyarrow's file systems, so the folder may be any address that these reach from
all executors. A stopped or repeated task leaves at most a file that the manifest doesn't list.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
TAIL_BYTES = 22 + 0xFFFF + 20  # end record with the longest comment, and the ZIP64 locator before it
DATE = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record: a response, or a revisit of page `refers_to`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> dict[str, object]:
    """Fields of one compressed record: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(field["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    number = lambda name: int(field[name][len("<urn:page:"):-1]) if name in field else None
    return {"page_id": number("WARC-Record-ID"), "url": field.get("WARC-Target-URI"), "payload_bytes": int(sizes[0]),
            "payload_digest": field["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": field["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": payload if field["WARC-Type"] == "response" else None}


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, root = fs.FileSystem.from_uri(folder)
    name, packed, index, offset = f"{uuid.uuid4().hex}.wacz", None, [], 0
    for batch in batches:
        for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
            if packed is None:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}")
                archive = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True)
                packed = archive.open(ARCHIVE, "w", force_zip64=True)
            payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
            data = record_bytes(page_id.as_py(), url.as_py(), payload, refers_to.as_py())
            packed.write(data)
            index.append(f"page:{page_id} 20240101000000 {json.dumps({'offset': offset, 'length': len(data)})}\n")
            offset += len(data)
    if packed is not None:
        packed.close()
        archive.writestr(INDEX, "".join(index))
        archive.close()
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Pack the pages (page_id, url, html) into files under `folder`; returns their manifest (path, records)."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), (F.octet_length(payload) >= least_bytes).alias("shared"))
    firsts = (pages.where("shared").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first", F.lit(True).alias("shared")))
    planned = (pages.join(firsts, ["digest", "shared"], "left")
               .select("page_id", "url", "html", F.expr("if(first <> page_id, first, null)").alias("refers_to")))
    manifest = f"{folder}/manifest"
    planned.mapInArrow(lambda batches: _write(batches, f"{folder}/files"), "path string, records long").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


@dataclass(frozen=True)
class Member:
    """A member's place in its file: where its header starts, its size, and its method (0: stored)."""

    header: int
    size: int
    method: int


def directory(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file by name, from its central directory."""
    length = file.size()
    tail = file.read_at(min(length, TAIL_BYTES), max(0, length - TAIL_BYTES))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end record: this is not a ZIP file, or it is cut short")
    size, start = struct.unpack("<LL", tail[end + 12:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        place = struct.unpack("<Q", tail[end - 12:end - 4])[0]
        size, start = struct.unpack("<QQ", file.read_at(56, place)[40:56])
    listed, at, members = file.read_at(size, start), 0, {}
    while at < size:
        if listed[at:at + 4] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        method = struct.unpack("<H", listed[at + 10:at + 12])[0]
        packed, full, n_name, n_extra, n_comment = struct.unpack("<LLHHH", listed[at + 20:at + 34])
        header = struct.unpack("<L", listed[at + 42:at + 46])[0]
        name = listed[at + 46:at + 46 + n_name].decode()
        extra = listed[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, of those fields only that are full
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        members[name] = Member(header, packed, method)
        at += 46 + n_name + n_extra + n_comment
    return members


def data_start(file: pa.NativeFile, member: Member) -> int:
    """Offset of a stored member's first byte."""
    if member.method:
        raise ValueError("only stored members can be read by range")
    n_name, n_extra = struct.unpack("<HH", file.read_at(30, member.header)[26:30])
    return member.header + 30 + n_name + n_extra


def read_records(path: str) -> Iterator[dict[str, object]]:
    """All records of one packed archive, each fetched by the range that the index gives."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        members = directory(file)
        start = data_start(file, members[ARCHIVE])
        for line in file.read_at(members[INDEX].size, data_start(file, members[INDEX])).decode().splitlines():
            place = json.loads(line.split(" ", 2)[2])
            yield parse_record(file.read_at(place["length"], start + place["offset"]))


def read(spark: SparkSession, manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the listed files."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            rows, size = [], 0
            for record in read_records(path):
                rows.append(record if with_payload else record | {"payload": None})
                size += len(record["payload"] or b"") if with_payload else 100
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return manifest.select("path").repartition(max(1, min(manifest.count(), 10_000))).mapInArrow(run, schema)
