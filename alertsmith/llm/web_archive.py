"""Web pages as WARC archives that are read back through an index.

Each page is one record in its own gzip member. Writers also return an index row
per record: file, offset, length, URL and payload digest. Readers sort the
chosen index rows by place, merge neighbouring byte ranges into few large reads,
and never scan an archive. A file counts only through its index rows, so what a
failed or repeated task left behind is never read.

Pages with equal payloads are stored once. The others are revisit records, which
hold the HTTP headers only and name the record with the payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertsmith.plans.staging import stored
from alertsmith.session import shared_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, file string, offset long, length long, url string, digest string"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_ID_BITS = 1 << 64


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % _ID_BITS)}>"


def _page_id(record_id: str) -> int:
    number = uuid.UUID(record_id[len("<urn:uuid:"):-1]).int
    return number - _ID_BITS if number >= _ID_BITS >> 1 else number


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str, payload: bytes, refers_to: int | None, written_at: str) -> bytes:
    """One gzip member with the record of a page."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", written_at), ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def read_record(member: bytes) -> tuple:
    """Page id, URL, payload size and digest, record type, page referred to, and payload of one record."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    refers_to = fields.get("WARC-Refers-To")
    return (_page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
            _page_id(refers_to) if refers_to else None, None if refers_to else payload)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 128 << 20, least_bytes: int = 0,
                   written_at: datetime.datetime | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder`` and return the index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id keeps the payload. A null html is an empty payload, a
    null URL becomes ``about:blank``, and characters that a header can't hold are
    percent-encoded. Rows without a page_id are left out; of rows that share
    one, each gets a record. An empty table gives an empty index. ``folder`` is any file system that pyarrow opens.
    """
    moment = (written_at or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).where("page_id is not null")
    digests = rows.where(F.octet_length("html") >= least_bytes).select("page_id", F.unhex(F.sha1("html")).alias("digest"))
    holders = digests.groupBy("digest").agg(F.max("page_id").alias("holder"), F.min("page_id").alias("least"))
    revisits = (digests.join(holders.where("least < holder"), "digest").where("page_id < holder")
                .select("page_id", "digest", "holder").distinct())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.itertuples(index=False):
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                payload = row.html.encode("utf-8", "surrogatepass")
                url = quote(row.url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")
                refers_to = None if pd.isna(row.holder) else int(row.holder)
                data = record_bytes(row.page_id, url, payload, refers_to, moment)
                out.write(data)
                index.append((row.page_id, name, offset, len(data), url, payload_digest(payload)))
                offset += len(data)
                if offset >= file_bytes:
                    out.close()
                    out = None
            yield pd.DataFrame(index, columns=["page_id", "file", "offset", "length", "url", "digest"], dtype=object)
        if out is not None:
            out.close()

    keyed = rows.withColumn("digest", F.unhex(F.sha1("html")))
    roles = keyed.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", F.col("holder").cast("string").alias("holder"))
    return stored(roles.mapInPandas(write, _INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str, gap: int = 64 << 10, read_bytes: int = 16 << 20) -> DataFrame:
    """The records that the rows of ``index`` point at, as a table.

    Ranges that lie at most ``gap`` bytes apart are read at once, up to
    ``read_bytes``, and the chosen records are dealt to tasks by about as many bytes.
    Revisit records have a null payload, but the size and digest of the full one. An
    empty index gives an empty table.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // read_bytes))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            ranges, at = batch[["file", "offset", "length"]].to_numpy(), 0
            while at < len(ranges):
                file, start, length = ranges[at]
                end, stop = start + length, at + 1
                while (stop < len(ranges) and ranges[stop][0] == file and ranges[stop][1] <= end + gap
                       and ranges[stop][1] + ranges[stop][2] - start <= read_bytes):
                    end, stop = max(end, ranges[stop][1] + ranges[stop][2]), stop + 1
                if file != name:
                    name, source = file, system.open_input_file(f"{root}/{file}")
                data = source.read_at(end - start, start)
                yield pd.DataFrame([read_record(data[o - start:o - start + n]) for _, o, n in ranges[at:stop]],
                                   columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                            "refers_to", "payload"], dtype=object)
                at = stop

    places = index.select("file", "offset", "length")
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, _RECORD)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archive all pages and read every record back through the index."""
    folder = f"{shared_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
