"""Web archives: write pages as WARC files with an index, and read records back by byte range.

Each task writes one archive of gzipped records, one member per record, and
returns an index row per record: file, offset, length, URL and digest. The index
is a Parquet table that Spark commits, so files of lost or repeated tasks are
never read. Reading starts from the index: selected records are sorted by file
and offset, neighbours are fetched in one request, and each record is unpacked by
itself.

Of pages with equal payloads of at least ``MIN_SHARED_BYTES`` bytes, the one with
the largest id is stored in full; the others become revisit records that name it.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.archive_files import new_folder, open_store
from ballotlens.llm.inputs import corpus_table

MIN_SHARED_BYTES = 1000
MAX_REQUEST_BYTES = 8 << 20
MAX_GAP_BYTES = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "record_id bigint, url string, payload_digest string, file string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, "
    "refers_to bigint, payload binary"
)


def plan_records(pages: DataFrame, id_column: str, url_column: str, payload_column: str) -> DataFrame:
    """Each page with the digest of its payload and, for a revisit, the id of the page that keeps the payload.

    Only ids and digests are compared; payloads move once, spread by page id.
    A null payload is empty. Repeats of the page that is kept are kept in full too,
    and so are pages without an id.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("record_id"), F.col(url_column).alias("url"), payload.alias("payload")
    ).withColumn("payload_digest", F.sha1("payload"))
    keys = rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).select("record_id", "payload_digest")
    keepers = keys.groupBy("payload_digest").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = (
        keys.join(keepers.where("n > 1").drop("n"), "payload_digest")
        .where("record_id < refers_to")
        .distinct()
    )
    return rows.join(revisits, ["record_id", "payload_digest"], "left")


def _record(row: dict, date: str) -> bytes:
    """One WARC record. The HTTP header keeps the payload's length, in revisits too."""
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['record_id'] is None else row['record_id']}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, captured_at: str | None = None, level: int = 3) -> DataFrame:
    """Write planned records as WARC files in ``folder`` (a URI all executors reach); return the index, as stored.

    An empty input gives an empty index. Null URLs are archived as ``about:blank``.
    """
    date = captured_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, at, stream = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                places = []
                for i in range(batch.num_rows):
                    row = {n: batch.column(k)[i].as_py() for k, n in enumerate(batch.schema.names)}
                    packer = zlib.compressobj(level, wbits=31)
                    member = packer.compress(_record(row, date)) + packer.flush()
                    stream = stream or store.open_output_stream(f"{path}/{name}", compression=None)
                    stream.write(member)
                    places.append((at, len(member)))
                    at += len(member)
                columns = [batch.column(batch.schema.get_field_index(n)) for n in ("record_id", "url", "payload_digest")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([name] * len(places), pa.string())]
                    + [pa.array([p[k] for p in places], pa.int64()) for k in (0, 1)],
                    names=["record_id", "url", "payload_digest", "file", "offset", "length"],
                )
        finally:
            if stream:
                stream.close()

    spark = records.sparkSession
    index = records.select("record_id", "url", "payload_digest", "refers_to", "payload").mapInArrow(write, INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _parse(member: bytes) -> tuple:
    """Fields of one packed record, as in RECORD_SCHEMA but for the URL, which the index has."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda name: int(n) if (n := fields.get(name, "<urn:page:>")[len("<urn:page:") : -1]) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return number("WARC-Record-ID"), fields["WARC-Type"], digest, length, number("WARC-Refers-To"), payload


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The archived records of the selected index rows.

    Rows are sorted by file and offset over the whole cluster. Each task joins
    records that lie at most MAX_GAP_BYTES apart into requests of up to
    MAX_REQUEST_BYTES (or one record, if that is longer).
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        schema = pa.schema(
            [("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string())]
            + [("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())]
        )
        name, source = None, None
        for batch in batches:
            rows = list(zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True))
            first = 0
            while first < len(rows):
                file, start, size, _ = rows[first]
                end, last = start + size, first + 1
                while last < len(rows) and rows[last][0] == file and rows[last][1] <= end + MAX_GAP_BYTES:
                    if (new_end := max(end, rows[last][1] + rows[last][2])) - start > MAX_REQUEST_BYTES:
                        break
                    end, last = new_end, last + 1
                if file != name:
                    if source:
                        source.close()
                    name, source = file, store.open_input_file(f"{path}/{file}")
                data = source.read_at(end - start, start)
                out = []
                for _, offset, length, url in rows[first:last]:
                    record_id, *rest = _parse(data[offset - start : offset - start + length])
                    out.append((record_id, url, *rest))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema
                )
                first = last
        if source:
            source.close()

    ordered = selected.select("file", "offset", "length", "url").repartitionByRange("file", "offset")
    return ordered.sortWithinPartitions("file", "offset").mapInArrow(fetch, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page's HTML, then read all records back from the archives."""
    folder = new_folder(spark, "warc")
    records = plan_records(corpus_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    stored = read_records(write_archives(records, folder), folder)
    return stored.select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
