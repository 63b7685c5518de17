"""Write web pages as WARC archives and read archives back in chunks.

Archives are gzip files with one member per record, written by the executors to
storage they share. Reading gives a table of chunks, one row per record and
chunk number, each with the digest of the payload so far, so that no record is
ever held whole. Payloads that occur again are written once; the other records
revisit them.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import fresh_dir

CHUNK_BYTES = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("chunk", pa.int64()), ("is_last", pa.bool_()), ("data", pa.binary()),
                    ("payload_bytes", pa.int64()), ("digest_so_far", pa.string()), ("declared_digest", pa.string())])


def record_head(record_id: str, url: str | None, digest: str, refers_to: str | None, length: int) -> bytes:
    """WARC header lines of one record. Control characters in values are dropped."""
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(length),
    }
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', '', v)}\r\n" for k, v in fields.items() if v is not None]
    return ("WARC/1.1\r\n" + "".join(lines) + "\r\n").encode()


def _write(folder: str):
    """One archive per task attempt. Only archives whose name the attempt
    returned count, so a lost or repeated attempt leaves nothing that is read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    record_id, url, payload, digest, refers_to = row
                    payload = pa.py_buffer(b"") if refers_to.is_valid else payload.as_buffer()
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
                        member.write(record_head(record_id.as_py(), url.as_py(), digest.as_py(), refers_to.as_py(),
                                                 len(HTTP_HEAD) + len(payload)))
                        member.write(HTTP_HEAD)
                        member.write(memoryview(payload))
                        member.write(b"\r\n\r\n")
                    records += 1
        if records:
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([records])], ["path", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 1000) -> DataFrame:
    """Write one record per page below ``folder``, a URI that all executors
    reach, and return the archives written: ``path, records``.

    Of pages with the same payload of at least ``min_revisit_bytes``, the one
    with the largest id is stored and the others revisit it. A NULL payload
    counts as empty. Ids must be unique; other columns are ignored."""
    html = F.coalesce(html_col, F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("payload"),
                        F.sha1(html).alias("digest"))
    large = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("id", "digest")
    stored = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(stored, "digest").where("id <> refers_to").select("id", "refers_to")
    records = rows.join(revisits, "id", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    return records.mapInArrow(_write(folder), "path string, records bigint").checkpoint()


def read_head(stream: BufferedReader) -> dict[str, str]:
    """Header fields up to the blank line, with lower-case names."""
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def sha1_hex(label: str | None) -> str | None:
    """The SHA-1 in a digest field, written in base 32 or as hexadecimal digits,
    in hexadecimal; None without one or for other algorithms."""
    algorithm, _, value = (label or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else b32decode(value.upper()).hex()


def read_records(stream: BufferedReader, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunks of every record of one uncompressed WARC stream."""
    name = lambda value: value and value.removeprefix("<urn:page:").removesuffix(">")
    while (version := stream.readline()):
        if not version.startswith(b"WARC/"):
            if version.strip():
                raise ValueError(f"no WARC record starts with {version[:40]!r}")
            continue
        head = read_head(stream)
        left = int(head["content-length"])
        if head.get("content-type", "").startswith("application/http"):
            while left > 0:
                line = stream.readline(left)
                left -= len(line)
                if not line.strip():
                    break
        declared = sha1_hex(head.get("warc-payload-digest"))
        digest, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError("a WARC record is cut short")
            left -= len(data)
            size += len(data)
            digest.update(data)
            yield {"record_id": name(head["warc-record-id"]), "record_type": head["warc-type"],
                   "refers_to": name(head.get("warc-refers-to")), "chunk": chunk, "is_last": not left, "data": data,
                   "payload_bytes": size, "digest_so_far": digest.hexdigest(),
                   "declared_digest": declared}
            chunk += 1
            if not left:
                break


def _read(chunk_bytes: int, with_data: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as unzipped:
                    for row in read_records(BufferedReader(unzipped, 1 << 16), chunk_bytes):
                        size += len(row["data"])
                        rows.append(row if with_data else row | {"data": None})
                        if size >= 4 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    return run


def read_archives(archives: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Chunks of all records in the archives named in ``path``: record id and
    type, chunk number, data, and the payload's size and SHA-1 so far. Empty
    payloads and revisits have one empty chunk. ``with_data=False`` leaves the
    data out once it is digested. ``declared_digest`` is the SHA-1 that the record
    itself names for its payload, NULL if it names none, as information records
    do. A damaged archive is an error."""
    # A set number of partitions: adaptive execution would join the few bytes of
    # all names into one, and one task would read every archive.
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(
        _read(chunk_bytes, with_data),
        "record_id string, record_type string, refers_to string, chunk bigint, is_last boolean, data binary, "
        "payload_bytes bigint, digest_so_far string, declared_digest string")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ``pages`` to WARC archives and list what the archives hold."""
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), fresh_dir(spark, "warc"))
    records = read_archives(archives, with_data=False).where("is_last").drop("data", "chunk", "is_last").checkpoint()
    stored = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"),
        F.col("digest_so_far").alias("stored_digest"))
    revisit = F.col("record_type") == "revisit"
    return records.join(stored, "refers_to", "left").select(
        F.col("record_id").cast("bigint").alias("page_id"),
        F.when(revisit, F.col("stored_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stored_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))
