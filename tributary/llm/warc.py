"""Web archives (WARC 1.1) with an index, written and read by Spark tasks.

Each record is a gzip member of its own.  Its file, offset, length, URL and
digest go to an index table, and records are fetched through that table: the
chosen ones are sorted by place, and neighbouring byte ranges are read at
once.  A file whose task failed or was repeated is in no index row, so it is
never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import slices, written
from tributary.session import new_run_dir

#: Smaller payloads are stored each time: a reference would take as much room.
LEAST_SHARED = 100
#: Ranges of one file that are no further apart are read at once, up to so much in total.
GAP, READ = 64 << 10, 8 << 20
INDEX = "page_id long, url string, digest string, record_type string, refers_to long, file string, offset long, length long"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, given with or without a scheme."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def record(page_id: int, url: str, html: str | None, payload_bytes: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its page, or a revisit that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % payload_bytes
    block = http if refers_to is not None else http + (html or "").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's fields, the HTTP fields and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: datetime | None = None) -> DataFrame:
    """Archive every page and return the index, one row per record.

    Of pages with equal payloads of at least LEAST_SHARED bytes, the one with
    the smallest id is stored, and the others refer to it.  A null page is an
    empty payload and a null URL an empty one.  Ids should be unique: equal
    rows give equal records.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(pages[html_col], F.lit(""))
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), F.regexp_replace(F.coalesce(pages[url_col], F.lit("")), r"\s", "%20").alias("url"),
                        html.alias("html"), F.octet_length(html).cast("long").alias("bytes"), F.sha2(html, 256).alias("digest"))
    small = rows.select("page_id", "digest").where(F.col("bytes") >= LEAST_SHARED)
    first = small.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = small.join(first, "digest").where("page_id > first").select("page_id", F.col("first").alias("refers_to")).distinct()
    # Pages that only refer to another one leave their payload behind before the join moves it.
    rows = rows.join(copies, "page_id", "left").withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for part in slices(batches, "html"):
                index = []
                for r in part.to_pylist():
                    pack = zlib.compressobj(1, wbits=31)
                    data = pack.compress(record(r["page_id"], r["url"], r["html"], r["bytes"], r["digest"], r["refers_to"], stamp)) + pack.flush()
                    out.write(data)
                    index.append({"page_id": r["page_id"], "url": r["url"], "digest": r["digest"], "refers_to": r["refers_to"], "file": name,
                                  "record_type": "response" if r["refers_to"] is None else "revisit", "offset": at, "length": len(data)})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(index, SCHEMA)

    index = written(rows.mapInArrow(run, INDEX), "archive-index")
    return index.withColumn("folder", F.lit(folder))


SCHEMA = pa.schema([(c, {"long": pa.int64(), "string": pa.string()}[t]) for c, t in (x.split() for x in INDEX.split(", "))])


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of chosen index rows: page_id, url, record_type, refers_to, digest, payload_bytes, html.

    ``payload_bytes`` and ``digest`` tell of the full payload also where a
    revisit does not hold it and ``html`` is null.  A payload that does not
    match its digest stops the job.
    """
    places = index.select("folder", "file", "offset", "length").repartitionByRange("folder", "file", "offset").sortWithinPartitions("folder", "file", "offset")
    schema = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, html string"
    number = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn and "None" not in urn else None

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
        path, start, end, parts = "", 0, 0, []
        for batch in batches:
            for r in batch.to_pylist():
                here = f"{r['folder']}/{r['file']}"
                if here != path or r["offset"] > end + GAP or r["offset"] + r["length"] > start + READ:
                    if parts:
                        yield path, start, end, parts
                    path, start, parts = here, r["offset"], []
                end = r["offset"] + r["length"]
                parts.append((r["offset"] - start, r["length"]))
        if parts:
            yield path, start, end, parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for path, start, end, parts in ranges(batches):
            store, name = open_store(path)
            with store.open_input_file(name) as f:
                data = f.read_at(end - start, start)
            out = []
            for at, length in parts:
                fields, http, payload = parse(zlib.decompress(data[at:at + length], wbits=31))
                digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
                if kind == "response" and sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{path} at {start + at}: the payload does not match its digest")
                out.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, number(fields.get("WARC-Refers-To")), digest,
                            int(http["Content-Length"]), payload.decode() if kind == "response" else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()))],
                                             ["page_id", "url", "record_type", "refers_to", "digest", "payload_bytes", "html"])

    return places.mapInArrow(run, schema)
