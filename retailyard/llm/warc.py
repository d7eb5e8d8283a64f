"""Web pages in WARC archives, written and read through an index.

Writing appends each record to an archive and notes its place: archive, offset,
length, URL and payload digest.  Reading starts from index rows.  The selected
records are sorted by place, neighbouring ones are fetched in one byte-range
read, and nothing else of an archive is touched.  Each record is compressed by
itself, so that it can be read without the others.

A payload that occurs more than once is stored once, in the record of the
largest page_id; the other records are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailyard.llm.tables import stored, table
from retailyard.session import fresh_dir

REVISIT_FROM_BYTES = 0
COMPRESSION = 4
GAP_BYTES = 64 * 1024
RANGE_BYTES = 8 * 1024 * 1024

INDEX = ("archive string, offset long, length long, url string, digest string, page_id long, "
         "record_type string")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, stamp: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head, with the payload's length, but no payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {stamp}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, the length that the HTTP head states, and the stored payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b"Content-Length: ")[2]), payload


def write_archives(pages: DataFrame, revisit_from: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of every row; return the index of the records.

    A null html is an empty payload and a null url is left out.  Payloads of
    at least ``revisit_from`` bytes are stored once.  Rows without a page_id
    never stand for others; repeated rows become repeated records.  Every task
    writes one archive under a name of its own, and only archives of finished
    tasks are in the index, so a repeated task does no harm.  Other columns
    are ignored.
    """
    folder = fresh_dir(pages.sparkSession, "archives")
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    digest = _digest(row["payload"])
                    data = gzip.compress(_record(row["page_id"], row["url"], row["payload"], digest, row["refers_to"], stamp),
                                         COMPRESSION, mtime=0)
                    out.write(data)
                    rows.append((f"{folder}/{name}", offset, len(data), row["url"], digest, row["page_id"],
                                 "response" if row["refers_to"] is None else "revisit"))
                    offset += len(data)
                yield _batch(rows, INDEX)

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload")
                        ).withColumn("sha", F.sha1("payload"))
    repeated = (rows.where(F.length("payload") >= revisit_from).groupBy("sha")
                .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    placed = rows.join(repeated, "sha", "left").select(
        "page_id", "url", "payload", F.expr("if(page_id <=> first, null, first)").alias("refers_to"))
    return stored(placed.mapInArrow(work, INDEX), "archive-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      [n for n, _ in fields])


def _ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (archive, offset, length) into reads: archive, start, end and the records in it."""
    start = end = 0
    archive, inside = None, []
    for name, offset, length in places:
        if inside and (name != archive or offset - end > GAP_BYTES or offset + length - start > RANGE_BYTES):
            yield archive, start, end, inside
            inside = []
        if not inside:
            archive, start = name, offset
        end = offset + length
        inside.append((offset, length))
    if inside:
        yield archive, start, end, inside


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records that ``index`` rows point at, with ``payload`` if asked for.

    Size and digest are those of the full payload: measured for a response,
    and as its record states for a revisit, whose payload column is null.
    A stored payload that does not match its digest is an error.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = sorted(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            for archive, start, end, inside in _ranges(places):
                files, path = FileSystem.from_uri(archive)
                with files.open_input_file(path) as source:
                    data = source.read_at(end - start, start)
                rows = []
                for offset, length in inside:
                    fields, size, body = _parse(gzip.decompress(data[offset - start:offset - start + length]))
                    number = {k: int(v) if (v := fields.get(k, "").rpartition(":")[2].rstrip(">")) else None
                              for k in ("WARC-Record-ID", "WARC-Refers-To")}
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    whole = fields["WARC-Type"] == "response"
                    if whole and (len(body) != size or _digest(body) != digest):
                        raise ValueError(f"{archive}: the record at {offset} is damaged")
                    rows.append((number["WARC-Record-ID"], fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                 number["WARC-Refers-To"], size, digest, body if whole and payload else None))
                yield _batch(rows, RECORD)

    return (index.select("archive", "offset", "length").repartitionByRange("archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(work, RECORD))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``pages`` table to archives, read it back and describe every record."""
    index = write_archives(table(spark, folder, "pages"))
    return read_records(index, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
