"""WARC archives: a deterministic sharded writer and a verifying reader.

Records are sorted by key into ranges, one shard each. A shard is written as a
series of files; a new file begins once the current one has reached its
compressed size. Every record is compressed on its own, so a reader can start
at any record. Headers, lengths and digests are made anew from the payload.
Files appear under their final names only when complete, and a manifest lists
the files of the finished run; files that it does not list are leftovers of
tasks that were run again and are never read.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.llm.ranges import key_ranges
from viewlytics.llm.tables import batch_of, columns, stored
from viewlytics.session import new_work_dir

FILE_BYTES = 32_000_000
#: Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 100
#: Pages in a shard.
SHARD_ROWS = 5_000
#: Payload bytes handed from a worker to Spark at once.
BATCH_BYTES = 16_000_000
RECORDS = columns("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, payload binary")
MANIFEST = columns("file string, shard int, records long, bytes long")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str = DATE) -> bytes:
    """One WARC record. A revisit holds the HTTP headers alone, with the full payload's length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if key is None else key}>", f"WARC-Target-URI: {address}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[4:4] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member without a time stamp, the same in every run."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class _Shard:
    """Files of one shard: written under a temporary name, renamed when complete."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.base = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.number, self.out = shard, limit, 0, None

    def write(self, member: bytes) -> tuple | None:
        if self.out is None:
            self.temporary = f"{self.base}/.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records = self.store.open_output_stream(self.temporary), 0, 0
        self.out.write(member)
        self.size += len(member)
        self.records += 1
        return self.close() if self.size >= self.limit else None

    def close(self) -> tuple | None:
        if self.out is None:
            return None
        self.out.close()
        name = f"shard-{self.shard:06d}-{self.number:05d}.warc.gz"
        self.store.move(self.temporary, f"{self.base}/{name}")
        self.out, self.number = None, self.number + 1
        return name, self.shard, self.records, self.size


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
               file_bytes: int = FILE_BYTES, rows_per_shard: int = SHARD_ROWS, date: str = DATE) -> DataFrame:
    """Write ``pages`` as WARC archives into ``folder`` (a URI that all workers see); return the manifest.

    Of records with equal payloads of at least 100 bytes, the one with the
    smallest key is a response and the others are revisits of it. A null
    payload is empty. Records with a null key are responses. Rows equal in key
    and payload are stored once as a response and again as its revisits.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256))
    digests = rows.where(F.col("key").isNotNull() & (F.length("body") >= REVISIT_BYTES)).select("key", "digest")
    firsts = (digests.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    revisits = digests.join(firsts, "digest").where("key <> first").distinct()

    ranges = key_ranges(rows, "key", rows_per_shard)
    both = rows.withColumn("first", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    both = both.withColumn("shard", ranges.number(F.col("key")))
    # A page's reference, if it has one, comes right before the page.
    ordered = both.repartitionById(ranges.count, "shard").sortWithinPartitions(
        "shard", "key", "digest", F.col("first").isNull(), "url")
    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, known, seen, done = None, None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["first"] is not None:
                    known = row["key"], row["digest"], row["first"]
                    continue
                if out is None or out.shard != row["shard"]:
                    done += [out.close()] if out else []
                    out = _Shard(folder, row["shard"], file_bytes)
                same = row["key"], row["digest"]
                first = known[2] if known and known[:2] == same else None
                if first is None and same == seen and len(row["body"]) >= REVISIT_BYTES and row["key"] is not None:
                    first = row["key"]
                seen = same
                done.append(out.write(gzip_member(record(row["key"], row["url"], row["body"], row["digest"],
                                                         first, date))))
        done = [d for d in [*done, out.close() if out else None] if d]
        if done:
            yield batch_of(done, MANIFEST)

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    written = ordered.select("shard", "key", "digest", "first", "url", "body").mapInArrow(
        save, MANIFEST)
    return stored(written, "warc-manifest")


def parse_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed WARC stream."""
    while source.readline():
        headers = {}
        while line := source.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            headers[name.lower()] = value
        size = int(headers["content-length"])
        block = source.read(size)
        if len(block) < size or source.read(4) != b"\r\n\r\n":
            raise ValueError(f"{headers.get('warc-record-id')} is cut short")
        yield headers, block


def read_warc(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Records of the archives that ``manifest`` lists, with every digest checked.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload`` (null for a revisit).
    A file that is missing, or a payload that its digest does not fit, fails
    the read.
    """
    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                out, held = [], 0
                # The stream is decompressed as the file's extension tells.
                source = io.BufferedReader(store.open_input_stream(f"{base}/{name}"))
                for head, block in parse_records(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = head["warc-type"], head["warc-payload-digest"].removeprefix("sha256:")
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: payload of {head['warc-record-id']} does not fit its digest")
                    out.append((number(head["warc-record-id"]), head["warc-target-uri"], kind,
                                number(head.get("warc-refers-to")),
                                int(re.search(rb"Content-Length: (\d+)", http)[1]), digest,
                                payload if kind == "response" else None))
                    held += len(block)
                    if held > BATCH_BYTES:
                        yield batch_of(out, RECORDS)
                        out, held = [], 0
                if out:
                    yield batch_of(out, RECORDS)

    files = manifest.select("file").repartition(max(1, manifest.count()))
    return files.mapInArrow(load, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the shared folder, read the archives back and describe every record."""
    folder = new_work_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    manifest = write_warc(pages, folder)
    return read_warc(pages.sparkSession, folder, manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
