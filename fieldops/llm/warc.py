"""WARC archives: writing pages with revisit records, and reading archives by byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.session import ship_package

MAGIC = b"\x1f\x8b\x08"  # first bytes of a gzip member
CHUNK = 1 << 16
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
FILE_SCHEMA = "path string, bytes bigint, records bigint"


def write_pages(
    pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0
) -> DataFrame:
    """Archive `pages(page_id, url, html)` in `folder`; returns its files (`path`, `bytes`, `records`).

    Of pages with equal content of at least `min_revisit_bytes` bytes, the one with the smallest id is a response
    record and the others revisit it, without their content. Rows that repeat that id are responses too,
    and so are equal pages that all lack an id. A null html is an empty payload, a null url is left out.

    Each task writes one file under a name of its own. The list of files is stored with them when all tasks
    are done, so files left by lost executors are never read.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    firsts = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    firsts = firsts.agg(F.count("*").alias("n"), F.min("page_id").alias("first_id"), F.min_by("url", "page_id").alias("first_url"))
    pages = pages.join(firsts.where("n > 1 and first_id is not null").drop("n"), "sha1", "left")
    first = F.col("first_id").isNull() | F.col("page_id").eqNullSafe(F.col("first_id"))
    pages = pages.select("page_id", "url", "payload", F.when(~first, F.col("first_id")).alias("first_id"), "first_url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        path, size, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
        with target.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    member = gzip.compress(encode_record(*row, captured_at), 6, mtime=0)
                    out.write(member)
                    size, records = size + len(member), records + 1
        yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size], "records": [records]})

    pages.mapInArrow(write, FILE_SCHEMA).write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema(FILE_SCHEMA).parquet(f"{folder}/files")


def encode_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, first_url: str | None, date: str) -> bytes:
    """One WARC record with the HTTP headers of the page, and the payload unless it revisits another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    headers = [
        ("WARC-Type", "response" if first_id is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", header_url(url)),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if first_id is not None:
        headers += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:page:{first_id}>"),
            ("WARC-Refers-To-Target-URI", header_url(first_url)),
        ]
    lines = [f"{name}: {value}" for name, value in headers if value]
    return "\r\n".join(["WARC/1.1", *lines, "\r\n"]).encode() + block + b"\r\n\r\n"


def header_url(url: str | None) -> str:
    """The URL with control characters and spaces escaped, so that it stays on its header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archives(spark: SparkSession, files: DataFrame, range_bytes: int = 64 << 20) -> DataFrame:
    """All records of gzip-compressed WARC `files(path, bytes)`, read in parallel ranges of `range_bytes`.

    A range owns the records that start inside it. A task looks for gzip magic from the start of its range,
    accepts a member if it decompresses to a WARC header, and reads its last record past the end if
    need be. Bytes that are no such member are skipped, a record cut off at the end of a file too.
    `payload` is null for revisit records; digest and size then come from their headers.
    """
    ship_package(spark)
    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path, size, start in zip(*(column.to_pylist() for column in batch.columns)):
                rows, held = [], 0
                for record in records_in(path, start, min(start + range_bytes, size)):
                    rows.append(record)
                    held += len(record[-1] or b"") + 500
                    if held > 16 << 20:
                        yield _batch(rows, names)
                        rows, held = [], 0
                yield _batch(rows, names)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORD_SCHEMA)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def records_in(path: str, start: int, end: int) -> Iterator[tuple]:
    """Parsed records of the members that start in `[start, end)` of a file."""
    source, root = fs.FileSystem.from_uri(path)
    with source.open_input_file(root) as file:
        at = find_magic(file, start, end)
        while at is not None:
            member = read_member(file, at)
            if member:
                yield decode_record(member[0])
            at = find_magic(file, member[1] if member else at + 1, end)


def find_magic(file, start: int, end: int) -> int | None:
    """Where the next gzip magic starts in `[start, end)`."""
    while start < end:
        file.seek(start)
        chunk = file.read(min(CHUNK, end - start + len(MAGIC) - 1))
        found = chunk.find(MAGIC)
        if 0 <= found < end - start:
            return start + found
        if len(chunk) < len(MAGIC):
            return None
        start += len(chunk) - len(MAGIC) + 1
    return None


def read_member(file, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at `at` and where it ends, or None if it is no whole WARC record."""
    unzip, parts, position = zlib.decompressobj(31), [], at
    file.seek(at)
    try:
        while not unzip.eof:
            chunk = file.read(CHUNK)
            if not chunk:
                return None
            position += len(chunk)
            parts.append(unzip.decompress(chunk))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), position - len(unzip.unused_data)


def decode_record(record: bytes) -> tuple:
    """The columns of `RECORD_SCHEMA` from one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    block = rest[: int(headers.get("content-length", 0))]
    kind = headers.get("warc-type")
    http, split, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    if kind == "revisit":
        size, sha, payload = int(_headers(http).get("content-length", 0)), headers.get("warc-payload-digest", ""), None
    else:
        size, sha = len(payload), digest(payload)
    ids = [headers.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to")]
    return ids[0], kind, headers.get("warc-target-uri"), ids[1], sha.removeprefix("sha1:"), size, payload


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}
