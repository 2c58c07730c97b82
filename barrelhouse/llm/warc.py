"""Web archives: WARC files, their index, and range reads of selected records.

Writing gives the index at the same time: each task writes compressed records
one after the other and reports where each one lies. The index is the list of
what exists, so files of a task that failed are never read. Reading takes any
selection of index rows, sorts them by file and position and fetches
neighbouring records in one request.

Paths may be local or any URI that pyarrow opens (s3, gs, abfs, hdfs).
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelhouse.llm.storage import read_table, stored
from barrelhouse.session import new_work_dir

INDEX_SCHEMA = ("id bigint, url string, file string, offset bigint, length bigint, record_type string, "
                "refers_to bigint, payload_digest string, payload_bytes bigint")
#: A file is closed once it holds this many bytes.
FILE_BYTES = 1 << 30
#: Records this far apart are still fetched together, up to so many bytes at once.
GAP_BYTES, RANGE_BYTES = 64 << 10, 8 << 20
#: Compressed bytes that one reading task handles.
TASK_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "file:///" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}')}>"


def make_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record, compressed on its own. A revisit has the response's headers but no payload."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page, digest)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        head.append(f"WARC-Target-URI: {''.join(url.split())}")
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(refers_to, digest)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of one compressed record."""
    def headers(text: bytes) -> dict[str, str]:
        pairs = (line.partition(": ") for line in text.decode().split("\r\n")[1:])
        return {name.lower(): value for name, _, value in pairs}

    plain = zlib.decompress(data, wbits=31)
    head, _, rest = plain.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` below ``folder`` and return the stored index.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, those
    with the largest id are responses and the others revisit them. A null
    payload is empty; rows without an id revisit like any other, and are all
    responses if no equal row has one. Other columns are ignored.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).alias("url"),
                         F.encode(F.coalesce(payload_column, F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("sum", F.sha1("payload"))
    large = F.length("payload") >= least_revisit_bytes
    # Only payloads that occur twice need a look-up; the rest stay where they are.
    first = pages.where(large).groupBy("sum").agg(F.max("id").alias("keeper"), F.count("*").alias("n")) \
        .where("n > 1 and keeper is not null").select("sum", "keeper")
    rows = pages.join(first, "sum", "left").select("id", "url", "payload", F.when(
        ~F.col("id").eqNullSafe(F.col("keeper")) & large, F.col("keeper")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            found = []
            for row in zip(*batch.columns):
                page, url, payload, refers_to = (x.as_py() for x in row)
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                record = make_record(page, url, payload, refers_to, refers_to is not None, date)
                out.write(record)
                found.append((page, url, name, at, len(record), "response" if refers_to is None else "revisit",
                              refers_to, payload_digest(payload), len(payload)))
                at += len(record)
                if at >= FILE_BYTES:
                    out.close()
                    out = None
            yield _index_batch(found)
        if out is not None:
            out.close()

    return stored(rows.mapInArrow(run, INDEX_SCHEMA), "warc-index")


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in INDEX_SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Split sorted index rows into runs that one request fetches."""
    run: list[dict] = []
    for row in rows:
        if run and (row["file"] != run[0]["file"] or row["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP_BYTES
                    or row["offset"] + row["length"] > run[0]["offset"] + RANGE_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of all rows of ``index``, which may be any selection of a written index.

    Returns id, url, record_type, refers_to, payload (null for a revisit),
    payload_digest and payload_bytes, the last two as read from the archives. A
    payload that does not match its digest is an error.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, -(-total // TASK_BYTES))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        for batch in batches:
            for wanted in _ranges(batch.to_pylist()):
                first, last = wanted[0], wanted[-1]
                with store.open_input_file(f"{base}/{first['file']}") as file:
                    data = file.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
                out = []
                for row in wanted:
                    start = row["offset"] - first["offset"]
                    warc, http, payload = parse_record(data[start:start + row["length"]])
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    revisit = warc["warc-type"] == "revisit"
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record in {row['file']} at {row['offset']}")
                    out.append((row["id"], warc.get("warc-target-uri"), warc["warc-type"], row["refers_to"],
                                None if revisit else payload, digest, int(http["content-length"])))
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)],
                    names=["id", "url", "record_type", "refers_to", "payload", "payload_digest", "payload_bytes"])

    return index.select("id", "file", "offset", "length", "refers_to") \
        .repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset") \
        .mapInArrow(run, "id bigint, url string, record_type string, refers_to bigint, payload binary, "
                         "payload_digest string, payload_bytes bigint")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages as WARC records and list what the archives hold."""
    folder = new_work_dir(spark, "warc")
    records = read_records(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
