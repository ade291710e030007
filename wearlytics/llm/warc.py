"""Web archives (WARC): a distributed writer and a splittable reader.

Archives are ``.warc.gz`` files with one gzip member a record, which is what
makes them splittable: a task that gets a byte range looks for gzip's magic
bytes, checks a candidate by decoding the start of its record, and reads the
records that start inside its range, the last one beyond its end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.llm.store import dealt, written
from wearlytics.session import fresh_dir

MAGIC = b"\x1f\x8b\x08"
MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 16 << 20

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, payload binary, path string, position long")


def _store(uri: str):
    """The file system of an address, and the path in it."""
    from pyarrow import fs
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _record(row: dict) -> bytes:
    """One record as a gzip member; a revisit has no payload of its own."""
    payload = row["payload"] or b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in row["target_uri"] or "")
    head = {"WARC-Type": "revisit" if row["refers_to"] else "response",
            "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
            "WARC-Target-URI": uri or row["record_id"], "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Payload-Length": len(payload), "Content-Type": "application/http;msgtype=response"}
    if row["refers_to"]:
        head["WARC-Refers-To"] = f"<{row['refers_to']}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if row["refers_to"] else payload
    head["Content-Length"] = len(block)
    top = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(top.encode() + block + b"\r\n\r\n") + packer.flush()


def _write_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        out, name, size, done = None, "", 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                member = _record({k: batch.column(k)[i].as_py() for k in batch.schema.names})
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(f"{base}/{name}", compression=None), 0
                out.write(member)
                size += len(member)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    done.append((name, size))
        if out is not None:
            out.close()
            done.append((name, size))
        yield pa.record_batch([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
                               pa.array([s for _, s in done], pa.int64())], ["path", "size"])
    return run


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive pages as WARC records; return the files: ``path`` and ``size``.

    ``pages`` has ``record_id`` (a URI without blanks; ids order records),
    ``order`` (a number), ``target_uri``, ``date`` (ISO text) and ``payload``
    (binary; null is empty).  Of the records with equal payloads of at least
    MIN_REVISIT_BYTES, the one with the largest ``order`` is written as a
    response and the others as revisits that refer to it.

    Every task writes files under names of its own and reports them when they
    are complete, so the returned list never names what a lost or repeated
    task left behind.  ``folder`` defaults to a new one in the shared folder.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("_sha", F.sha1("payload"))
    large = F.length("payload") >= MIN_REVISIT_BYTES
    kept = (pages.where(large).groupBy("_sha")
            .agg(F.max(F.struct("order", "record_id")).alias("k"), F.count("*").alias("n"))
            .where("n > 1").select("_sha", F.col("k.order").alias("_top"), F.col("k.record_id").alias("_first")))
    rows = (pages.join(dealt(kept), "_sha", "left")
            .select("record_id", "target_uri", "date", "payload",
                    F.when(large & (F.col("order") < F.col("_top")), F.col("_first")).alias("refers_to")))
    return written(rows.mapInArrow(_write_files(folder), "path string, size long"), "archive-list")


class _Range:
    """Bytes of a file from a position on, read in blocks as they are needed."""

    def __init__(self, file, position: int):
        self.file, self.position, self.data = file, position, b""
        file.seek(position)

    def more(self) -> bool:
        block = self.file.read(READ_BYTES)
        self.data += block
        return bool(block)

    def skip(self, n: int) -> None:
        self.data = self.data[n:]
        self.position += n


def _member(source: _Range) -> tuple[bytes, int] | None:
    """Decode the gzip member at the source's position, if it holds a record."""
    decoder, out, used, checked = zlib.decompressobj(31), [], 0, False
    while not decoder.eof:
        if used == len(source.data) and not source.more():
            return None
        try:
            part = decoder.decompress(source.data[used:] if checked else source.data[used:used + 4096])
        except zlib.error:
            return None
        used += (len(source.data) - used if checked else min(4096, len(source.data) - used)) - len(decoder.unused_data)
        out.append(part)
        if not checked:
            start = b"".join(out)
            if len(start) >= 5 or decoder.eof:
                if not start.startswith(b"WARC/"):
                    return None
                checked = True
    return b"".join(out), used


def _hex_digest(text: str) -> str | None:
    """A record's SHA-1 in lower-case hex, from base 32 or hex."""
    value = text.removeprefix("sha1:")
    try:
        return base64.b32decode(value).hex() if len(value) == 32 else bytes.fromhex(value).hex() or None
    except ValueError:
        return None


def _parse(record: bytes) -> dict:
    top, _, rest = record.partition(b"\r\n\r\n")
    head = {}
    for line in top.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        head[name.strip().lower()] = value.strip()
    block = rest[:int(head.get("content-length") or 0)]
    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "")
    known = head.get("warc-payload-length")
    return {"record_id": head.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "target_uri": head.get("warc-target-uri"),
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "payload_digest": _hex_digest(digest),
            "payload_length": len(payload) if kind != "revisit" else int(known) if known else None,
            "payload": payload if kind != "revisit" else None}


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_length", pa.int64()),
                        ("payload", pa.binary()), ("path", pa.string()), ("position", pa.int64())])
    rows, held = [], 0
    for batch in batches:
        for part in batch.to_pylist():
            store, path = _store(part["path"])
            with store.open_input_file(path) as file:
                source = _Range(file, part["first"])
                while source.position < part["last"]:
                    at = source.data.find(MAGIC)
                    if at < 0:
                        source.skip(max(0, len(source.data) - 2))
                        if not source.more():
                            break
                        continue
                    source.skip(at)
                    if source.position >= part["last"]:
                        break
                    found = _member(source)
                    if found is None:
                        source.skip(1)
                        continue
                    rows.append(_parse(found[0]) | {"path": part["path"], "position": source.position})
                    held += len(found[0])
                    source.skip(found[1])
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records of ``.warc.gz`` files, given as ``path`` and ``size``.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest`` (SHA-1 in hex, as the record states it), ``payload_length``, ``payload`` (null for
    a revisit), ``path`` and ``position`` (of the record's first byte).

    Files are cut into ranges of ``split_bytes``, one task each.  Bytes that
    are no record, such as a damaged member, are passed over.  A record's
    member must not hold another archive's records uncompressed.
    """
    last = F.least(F.col("first") + split_bytes, "size")
    ranges = (files.where("path is not null and size > 0")
              .select("path", "size", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)")).alias("first"))
              .select("path", "first", last.alias("last")))
    n = max(1, ranges.count())
    return (ranges.repartitionByRange(n, "path", "first").sortWithinPartitions("path", "first")
            .mapInArrow(_read_ranges, RECORD))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive web pages, read the archives back and report on each page.

    ``pages`` has page_id, url and html; a null html is an empty payload and
    rows without a page_id are left out.  Returns page_id, ``payload_bytes``,
    ``payload_digest`` (lower-case hex SHA-1), ``record_type`` and
    ``refers_to``: for a page whose payload an archived page with a larger id
    also has, that page's id.  Responses are measured on the payload that was
    read; a revisit's figures come from its header.
    """
    records = read_archives(write_archives(pages.where("page_id is not null").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), F.col("page_id").alias("order"),
        F.col("url").alias("target_uri"), F.lit("2024-01-01T00:00:00Z").alias("date"),
        F.encode("html", "UTF-8").alias("payload"))))
    return records.select(
        F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long").alias("page_id"),
        F.coalesce(F.length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", F.regexp_extract("refers_to", r"(-?\d+)$", 1).cast("long").alias("refers_to"))

