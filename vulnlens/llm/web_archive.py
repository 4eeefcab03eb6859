"""Write pages as WARC archives in which repeated payloads are revisit records, and read them back.

Only the headers, a page's id, payload digest and size, are shuffled by digest.
The least page id of a digest keeps its payload as a response; the others refer
to it. Each record is a gzip member of its own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.files import locate, new_file
from vulnlens.llm.tables import saved
from vulnlens.session import run_folder

# Smaller payloads cost less than a revisit record's headers.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 256 << 20
# The rest of what was read is copied for each record, so this is small.
READ_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

_RECORDS = "page_id long, record_id string, record_type string, payload_digest string, payload_bytes long, refers_to_record string"


def record_id(page_id: int | None, payload_digest: str) -> str:
    """The record id of a page's payload; pages without an id get a new one each time."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id} {payload_digest}')}>"


def warc_record(page: dict, date: str) -> bytes:
    """One uncompressed record of a page with ``page_id, url, html, payload_digest, refers_to``."""
    payload, revisit = page["html"].encode(), page["refers_to"] is not None
    url = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in page["url"])
    block = HTTP_HEAD + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page["page_id"], page["payload_digest"]), "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank", "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(page["refers_to"], page["payload_digest"])}
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a gzip-per-record archive, one record in memory at a time."""
    data, member, parts = b"", zlib.decompressobj(31), []
    while data or (data := source.read(READ_BYTES)):
        parts.append(member.decompress(data))
        data = member.unused_data
        if member.eof:
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]
            member, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id, payload_digest, refers_to`` of the pages whose payload an earlier page has."""
    heads = saved(pages.where("page_id IS NOT NULL").select("page_id", "payload_digest").where(
        F.octet_length("html") >= MIN_REVISIT_BYTES), "heads")
    first = heads.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    return heads.join(first.drop("last"), "payload_digest").where("page_id > refers_to").select(
        "page_id", "payload_digest", "refers_to").distinct()


def _archive(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size, count = None, None, 0, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    path, size, count = new_file(folder, ".warc.gz"), 0, 0
                    system, name = locate(path)
                    out = system.open_output_stream(name, compression=None)
                squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = squeeze.compress(warc_record(batch.slice(i, 1).to_pylist()[0], date)) + squeeze.flush()
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return write


def write_archives(pages: DataFrame, date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives; returns their ``path`` and number of ``records``.

    A null html is an empty payload. Rows without ``page_id`` are responses. Rows that
    share an id keep their own payloads.
    """
    date = f"{(date or dt.datetime.now(dt.UTC)):%Y-%m-%dT%H:%M:%SZ}"
    html = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha2(html, 256).alias("payload_digest"))
    planned = full.join(revisits(full), ["page_id", "payload_digest"], "left")
    return saved(planned.mapInArrow(_archive(run_folder(pages.sparkSession, "archives"), date), "path string, records long"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _RECORDS.split(", ")]
    kinds = [pa.int64() if part.endswith("long") else pa.string() for part in _RECORDS.split(", ")]
    schema = pa.schema(list(zip(names, kinds)))
    for batch in batches:
        for path in batch["path"].to_pylist():
            system, name = locate(path)
            rows = []
            with system.open_input_stream(name, compression=None) as source:
                for headers, block in read_records(source):
                    page, kind = headers.get("Page-ID"), headers["WARC-Type"]
                    payload = block.partition(b"\r\n\r\n")[2]
                    whole = kind == "response"
                    rows.append((page and int(page), headers["WARC-Record-ID"], kind,
                                 hashlib.sha256(payload).hexdigest() if whole else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                                 len(payload) if whole else None, headers.get("WARC-Refers-To")))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows = []
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record, revisits joined to their responses.

    Columns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    records = saved(archives.repartition(max(1, archives.count())).mapInArrow(_read, _RECORDS), "records")
    wanted = records.where("refers_to_record IS NOT NULL").select(F.col("refers_to_record").alias("record_id")).distinct()
    originals = records.where("record_type = 'response'").join(wanted, "record_id", "left_semi").dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return records.join(originals, "refers_to_record", "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
