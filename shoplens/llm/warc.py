"""WARC archives: writing pages, and making monolithic gzip archives seekable.

Some writers compress a whole WARC file as one gzip stream, so no record can be read
without inflating all before it. ``normalise`` inflates such a file once, from start to
end, and writes every record as a gzip member of its own, together with a sidecar index
of the members' offsets. Records can then be read one by one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import slices

CHUNK = 1 << 20
SMALLEST_REVISIT = 1000  # payloads with fewer bytes are stored each time


def _opened(path: str):
    return fs.FileSystem.from_uri(path)


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record. A revisit has the HTTP headers of the full payload and no body."""
    revisit = refers_to is not None
    clean = "".join(c for c in url or "" if c > " ")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", clean), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Payload, digest and the page each revisit refers to.

    Among pages with equal payloads of at least 1000 bytes the largest id is the response.
    Digests are reduced to one row before they are joined, and joins split large groups,
    so a payload that a third of all pages share is no burden. Pages without an id are
    responses each time.
    """
    page = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    page = page.withColumn("digest", F.sha1("payload"))
    large = page.where(F.length("payload") >= SMALLEST_REVISIT)
    keep = (large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
            .where("copies > 1").select("digest", "first"))
    return (page.join(keep, "digest", "left")
            .withColumn("refers_to", F.when((F.length("payload") >= SMALLEST_REVISIT) & (F.col("page_id") != F.col("first")),
                                            F.col("first")))
            .select("page_id", "url", "payload", "digest", "refers_to"))


def write_monolithic(pages: DataFrame, folder: str, file_bytes: int = 256 << 20) -> list[str]:
    """Write the rows of ``with_revisits`` as WARC files, each one gzip stream.

    A file is closed after ``file_bytes`` bytes of records. Files have unique names and
    only those of finished tasks are returned, so repeated tasks do no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = None
        written = 0
        for batch in batches:
            for part in slices(batch, 64):
                ids, urls, payloads, digests, refers = (c.to_pylist() for c in part.columns)
                for row in zip(ids, urls, payloads, digests, refers, strict=True):
                    if out is None:
                        path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                        store, name = _opened(path)
                        raw = store.open_output_stream(name, compression=None)
                        out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=3, mtime=0)
                    page_id, url, payload, digest, refers_to = row
                    written += out.write(record(page_id, url, payload, len(payload), digest, refers_to))
                    if written >= file_bytes:
                        out.close()
                        raw.close()
                        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
                        out, written = None, 0
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    store, name = _opened(folder)
    store.create_dir(name, recursive=True)
    return [r.path for r in pages.mapInArrow(write, "path string").collect()]


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, raw header and block of each record of an inflated WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        head, fields = [line], {}
        while (line := stream.readline()).strip():
            head.append(line)
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield fields, b"".join(head) + b"\r\n", block


def normalise_file(path: str, target: str) -> int:
    """Rewrite one archive with a gzip member for each record; the index is ``target`` + ``.idx``.

    Each line of the index is a JSON list: offset and length of the member, record id,
    record type. Returns the number of records.
    """
    (source, name), (store, to) = _opened(path), _opened(target)
    at = n = 0
    with source.open_input_stream(name, compression=None) as raw, store.open_output_stream(to, compression=None) as out, \
            store.open_output_stream(f"{to}.idx", compression=None) as index:
        for fields, head, block in records(io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK)):
            packer = zlib.compressobj(3, zlib.DEFLATED, 31)
            member = packer.compress(head + block + b"\r\n\r\n") + packer.flush()
            out.write(member)
            index.write(json.dumps([at, len(member), fields["warc-record-id"], fields["warc-type"]]).encode() + b"\n")
            at, n = at + len(member), n + 1
    return n


def normalise(spark: SparkSession, paths: list[str], folder: str) -> list[str]:
    """Make archives seekable, one task for each; returns the new files' paths."""
    if not paths:
        return []

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                normalise_file(path, target)
                yield pa.RecordBatch.from_arrays([pa.array([target])], ["path"])

    store, name = _opened(folder)
    store.create_dir(name, recursive=True)
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(len(paths), "path")
    return [r.path for r in files.mapInArrow(rewrite, "path string").collect()]


def page_number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Pages of normalised archives, each read at its offset in the index.

    Columns: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits). A stored payload is checked
    against its digest.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _opened(path)
                with store.open_input_stream(f"{name}.idx", compression=None) as f:
                    index = [json.loads(line) for line in f.read().splitlines()]
                with store.open_input_file(name) as f:
                    for first in range(0, len(index), 64):
                        rows = []
                        for at, size, _, _ in index[first:first + 64]:
                            f.seek(at)
                            rows.append(_page(gzip.decompress(f.read(size))))
                        yield pa.RecordBatch.from_pylist(rows, schema=PAGE)

    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, payload binary")
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)), "path")
    return files.mapInArrow(read, schema)


PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("payload", pa.binary())])


def _page(member: bytes) -> dict:
    fields, _, block = next(records(io.BytesIO(member)))
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    return {"page_id": page_number(fields["warc-record-id"]), "url": fields["warc-target-uri"], "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": page_number(fields.get("warc-refers-to")),
            "payload": payload if kind == "response" else None}
