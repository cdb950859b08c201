"""Web pages in WARC archives, and archives as tables of payload chunks.

Archives are gzip files with one member for each record, as the format asks. A
page whose payload equals that of another page becomes a revisit record, which
refers to the page with the lowest id and carries no payload.

The reader streams an archive and yields payloads as rows of (record, chunk
number, bytes), so no record is ever held whole, however large. Each row
carries the length and the digest of the payload up to and including its chunk;
the last row of a record therefore has those of the whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.llm.storage import filesystem, new_file, stored
from slotlens.sources.workspace import output_folder

ARCHIVE_BYTES = 1 << 30
CHUNK_BYTES = 1 << 20
ROWS_PER_BATCH = 64
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("archive string, record long, record_id string, record_type string, page_id long, refers_to long, "
          "chunk long, is_last boolean, payload_bytes long, payload_digest string, data binary")


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def find_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """`pages` with `payload` (the html in UTF-8, null: empty), `is_revisit` and `refers_to`.

    Equal payloads of `least_bytes` or more are one group, and its lowest
    page_id is the page that all others revisit. Rows that repeat this id are
    responses as well. Groups are found on digests only. The page table is then
    joined with the stored list of repeated payloads, so that Spark can split a
    payload that very many pages share.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", payload.alias("payload")).select(
        "page_id", F.sha2("payload", 256).alias("content"), F.octet_length("payload").alias("size"))
    firsts = (digests.where(F.col("size") >= least_bytes).groupBy("content")
              .agg(F.min("page_id").alias("first_page"), F.max("page_id").alias("last_page"),
                   F.count_if(F.col("page_id").isNull()).alias("without_id"))
              .where("first_page < last_page or (first_page is not null and without_id > 0)"))
    repeated = stored(firsts.select("content", "first_page"), "repeated-payloads")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("content", F.sha2("payload", 256))
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    return own.join(repeated, "content", "left").select(
        "page_id", "url", "payload", revisit.alias("is_revisit"), F.when(revisit, F.col("first_page")).alias("refers_to"))


def write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: bytes, is_revisit: bool,
                 refers_to: int | None, date: str) -> None:
    digest = base32_digest(hashlib.sha1(payload).digest())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    address = (url or f"urn:page:{page_id}").split()
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", record_id(page_id, digest)),
              ("WARC-Date", date), ("WARC-Target-URI", "%20".join(address) or "urn:page:unknown"),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(http) + (0 if is_revisit else len(payload)))]
    if page_id is not None:
        fields.append(("Page-ID", page_id))
    if is_revisit:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", record_id(refers_to, digest)),
                   ("Refers-To-Page-ID", refers_to)]
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
        member.write(b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + http)
        if not is_revisit:
            for start in range(0, len(payload), CHUNK_BYTES):
                member.write(memoryview(payload)[start:start + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for every row of `pages` (page_id, url, html) and returns the list of archives."""
    where, base = filesystem(folder)
    where.create_dir(base, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        row = next(rows, None)
        while row:
            path, records = new_file(folder, "pages", ".warc.gz"), 0
            where, inner = filesystem(path)
            with where.open_output_stream(inner, compression=None) as out:
                while row and out.tell() < archive_bytes:
                    write_record(out, *[x.as_py() for x in row], date)
                    records += 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], ["archive", "records"])

    return stored(find_revisits(pages, least_bytes).mapInArrow(write, "archive string, records long"), "archives")


def read_fields(source: BinaryIO) -> dict[str, str]:
    fields = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(source: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """The values of CHUNKS, without the archive, for an uncompressed stream of records."""
    record = 0
    while first := source.readline():
        if not first.startswith(b"WARC/"):
            continue  # the blank lines after a record
        fields = read_fields(source)
        left, payload = int(fields["content-length"]), hashlib.sha1()
        http_size = 0
        if fields.get("content-type", "").startswith("application/http"):
            http = b""
            while left and not http.endswith(b"\r\n\r\n"):
                line = source.readline(left)
                if not line:  # the archive is cut off
                    left = 0
                http, left = http + line, left - len(line)
            http_size = int(next((x.partition(b":")[2] for x in http.split(b"\r\n")
                                  if x.lower().startswith(b"content-length:")), 0))
        kind = fields["warc-type"]
        known = (record, fields.get("warc-record-id"), kind,
                 int(fields["page-id"]) if "page-id" in fields else None,
                 int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None)
        if kind == "revisit":  # length and digest are those of the payload referred to
            source.read(left)
            digest = fields.get("warc-payload-digest")
            yield *known, 0, True, http_size, digest and digest.removeprefix("sha1:"), b""
        else:
            size, chunk = 0, 0
            while True:
                data = source.read(min(left, chunk_bytes))
                payload.update(data)
                left, size = left - len(data), size + len(data)
                last = not left or not data
                yield *known, chunk, last, size, base32_digest(payload.digest()), data
                if last:
                    break
                chunk += 1
        record += 1


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The payloads in `archives` (a column `archive` with paths), a row per chunk, as in CHUNKS.

    An empty payload and a revisit have one empty chunk. A revisit gives the
    length and digest of the payload that it refers to; the digest is null if
    the archive does not state it. Of a record that is cut off, the part that
    exists is returned. Without data, the
    column `data` is null and the bytes stay in the task that reads them.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("record", pa.int64()), ("record_id", pa.string()),
                            ("record_type", pa.string()), ("page_id", pa.int64()), ("refers_to", pa.int64()),
                            ("chunk", pa.int64()), ("is_last", pa.bool_()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("data", pa.binary())])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                where, inner = filesystem(path)
                rows = []
                with where.open_input_stream(inner, compression=None) as file, gzip.GzipFile(fileobj=file) as source:
                    for row in read_records(source, chunk_bytes):
                        rows.append((path, *row[:-1], row[-1] if with_data else None))
                        if len(rows) == ROWS_PER_BATCH:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    listed = archives.select("archive")
    return listed.repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Writes all pages to archives, reads them back and returns a row per page."""
    folder = output_folder(pages.sparkSession, "llm/archives", fresh=True)
    archives = write_archives(pages.select("page_id", "url", "html"), folder)
    return read_chunks(archives, with_data=False).where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
