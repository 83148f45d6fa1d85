"""WARC archives: write records, one gzip member each, and read them back sequentially."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .words import slices

CHUNK = 1 << 20
ARCHIVE_BYTES = 256 << 20
LEAST_REVISIT_BYTES = 1000


def _base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def record_bytes(record_id: int, uri: str | None, payload: bytes, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit (headers only) of another record."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = quote(uri or f"urn:record:{record_id}", safe="%/:?#[]@!$&'()*+,;=~")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{_base32(digest)}",
             f"WARC-Block-Digest: sha1:{_base32(hashlib.sha1(block).hexdigest())}",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:record:{refers_to}>", "WARC-Profile: "
                  "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") \
        + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write rows (record_id, uri, payload, digest, refers_to) as archives under ``folder``.

    Returns the manifest (path, records), itself written beside the archives. Every attempt of a
    task writes files of its own, and the manifest names those of the attempts that ended well,
    so retries leave no record out or in twice.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        store.create_dir(root, recursive=True)
        out, done = None, []
        for batch in slices(batches, "payload"):
            for row in batch.to_pylist():
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    done.append([name, 0])
                out.write(record_bytes(row["record_id"], row["uri"], row["payload"],
                                       row["digest"], row["refers_to"], date))
                done[-1][1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{name}" for name, _ in done]),
                 pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    records.select("record_id", "uri", "payload", "digest", "refers_to") \
        .mapInArrow(run, "path string, records long").write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.parquet(f"{folder}/manifest")


class _Member:
    """The decompressed bytes of one gzip member, read as asked for."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.input = stream, rest
        self.unpacker, self.ready = zlib.decompressobj(31), b""

    def _more(self) -> bool:
        if self.unpacker.eof:
            return False
        if not self.input:
            self.input = self.stream.read(CHUNK)
            if not self.input:
                raise ValueError("archive ends within a record")
        self.ready += self.unpacker.decompress(self.input, CHUNK)
        self.input = self.unpacker.unused_data if self.unpacker.eof \
            else self.unpacker.unconsumed_tail
        return True

    def head(self) -> dict[str, str]:
        """Header fields up to the empty line, by lower-case name."""
        while b"\r\n\r\n" not in self.ready:
            if not self._more():
                raise ValueError("record without an end of its header")
        head, _, self.ready = self.ready.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self._more():
                raise ValueError("record shorter than its content length")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            if part:
                yield part

    def end(self) -> bytes:
        """Check that only the closing line breaks are left; return what follows the member."""
        while self._more():
            pass
        if self.ready != b"\r\n\r\n":
            raise ValueError("record longer than its content length")
        return self.input


def read_records(stream) -> Iterator[dict]:
    """Records of one archive in order, each framed by its content length and digest-checked."""
    rest = stream.read(CHUNK)
    while rest:
        member = _Member(stream, rest)
        head = member.head()
        digest = hashlib.sha1()
        block = bytearray()
        for part in member.body(int(head["content-length"])):
            digest.update(part)
            block += part
        if f"sha1:{_base32(digest.hexdigest())}" != head["warc-block-digest"]:
            raise ValueError(f"damaged block in {head['warc-record-id']}")
        http, _, payload = bytes(block).partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        expected = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        if head["warc-type"] == "response" and (
                len(payload) != size or hashlib.sha1(payload).hexdigest() != expected):
            raise ValueError(f"damaged payload in {head['warc-record-id']}")
        number = head.get("warc-refers-to", "").removeprefix("<urn:record:").rstrip(">")
        yield {"record_id": int(head["warc-record-id"].removeprefix("<urn:record:").rstrip(">")),
               "record_type": head["warc-type"], "uri": head["warc-target-uri"],
               "payload": payload if head["warc-type"] == "response" else None,
               "payload_bytes": size, "payload_digest": expected,
               "refers_to": int(number) if number else None}
        rest = member.end() or stream.read(CHUNK)


RECORD = ("record_id long, record_type string, uri string, payload binary, payload_bytes long, "
          "payload_digest string, refers_to long")


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the archives listed in ``path``; damaged ones stop the job with an error.

    A revisit has no payload of its own, only the size and digest of the one it refers to.
    """
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()),
                        ("uri", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64())])

    def run(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if size > 4 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    paths = manifest.select("path").repartition(manifest.sparkSession.sparkContext
                                                .defaultParallelism * 4, "path")
    return paths.mapInArrow(run, RECORD)


def with_revisits(pages: DataFrame, least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Records of (page_id, url, html): pages with an equal payload revisit the newest of them.

    NULL html is an empty payload. Payloads under ``least`` bytes are all stored in full. Where
    rows repeat a page_id, all rows of the newest id are responses.
    """
    records = pages.select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    shared = records.filter(F.octet_length("payload") >= least).groupBy("digest").agg(
        F.max("record_id").alias("newest"), F.count("*").alias("n")) \
        .filter("n > 1").select("digest", "newest")
    older = F.when(F.col("newest") != F.col("record_id"), F.col("newest"))
    return records.join(shared, "digest", "left").withColumn("refers_to", older)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each record found."""
    records = with_revisits(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    manifest = write_archives(records, work_dir(spark, "warc"))
    return read_archives(manifest).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to")
