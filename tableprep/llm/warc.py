"""Web archives in the WARC format: written, normalised for random access, and read back.

Archives often arrive as one gzip stream over the whole file, which can only be read from its start.
The normaliser inflates such a stream once and rewrites every record as a gzip member of its own,
with an index beside the file that tells where each record lies. A reader then fetches single records.

Folders are URIs of any file system that ``pyarrow`` opens. Tasks write files under new names and
return them; only the files of finished tasks enter a table, so a task that is run again does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.sources.tables import write_table

ARCHIVE_BYTES = 512_000_000
READ_BYTES = 1 << 20
END = b"\r\n\r\n"
INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def open_uri(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str):
    """(its URI, an open stream) of a file that no other task has."""
    fs, path = open_uri(folder)
    fs.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    return f"{folder}/{name}", fs.open_output_stream(f"{path}/{name}", compression=None)


def record(kind: str, record_id: str, url: str, refers_to: str, payload: bytes, digest: bytes, date: str) -> bytes:
    """One record with its HTTP header; a revisit keeps the header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}",
             "WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"), "Content-Type: application/http; msgtype=response",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(digest).decode()]
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:record:{refers_to}>"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + END + block + END


def fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, in pieces."""
    gz, data = zlib.decompressobj(31), stream.read(READ_BYTES)
    while data:
        if piece := gz.decompress(data, 16 * READ_BYTES):
            yield piece
        if gz.eof:
            data, gz = gz.unused_data, zlib.decompressobj(31)
        else:
            data = gz.unconsumed_tail
        data = data or stream.read(READ_BYTES)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, whole record) of each record in a stream; one record at a time is in memory."""
    held = bytearray()
    for piece in pieces:
        held += piece
        at = 0
        while (end := held.find(END, at)) >= 0:
            head = fields(bytes(held[at:end]))
            to = end + len(END) + int(head["content-length"]) + len(END)
            if to > len(held):
                break
            yield head, bytes(held[at:to])
            at = to
        del held[:at]
    if held:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", least: int = 1000) -> DataFrame:
    """Write one record per page into gzip archives and return their table (``archive``, ``n_records``).

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest id is a response
    and the others are revisits that refer to it; all other pages are responses. A null text is an
    empty payload, a null url an empty one, and repeated rows have a record each. A page without an id
    has a record without one, which nothing refers to.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    rows = rows.join(shared, "digest", "left").select("id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("key")), F.col("first")).cast("string").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n, size, name = None, 0, 0, ""
        for b in batches:
            for r in b.to_pylist():
                if out is None:
                    name, out = new_file(folder, ".warc.gz")
                    gz, n, size = zlib.compressobj(wbits=31), 0, 0
                whole = record("revisit" if r["refers_to"] is not None else "response", r["id"] or "", r["url"], r["refers_to"] or "", r["payload"], bytes.fromhex(r["digest"]), date)
                out.write(gz.compress(whole))
                n, size = n + 1, size + len(whole)
                if size >= ARCHIVE_BYTES:
                    out.write(gz.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name], "n_records": [n]})
        if out is not None:
            out.write(gz.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "n_records": [n]})

    return write_table(rows.mapInArrow(run, "archive string, n_records long"), f"{folder}/archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and return the index of all records.

    The same index lies beside each new archive as JSON lines, under its name and ``.index``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for archive in b.column("archive").to_pylist():
                fs, path = open_uri(archive)
                name, out = new_file(folder, ".warc.gz")
                fs_out, path_out = open_uri(name)
                at, rows = 0, []
                with out, fs_out.open_output_stream(f"{path_out}.index", compression=None) as index, fs.open_input_stream(path, compression=None) as source:
                    for head, whole in records(inflated(source)):
                        gz = zlib.compressobj(wbits=31)
                        member = gz.compress(whole) + gz.flush()
                        out.write(member)
                        rows.append({"archive": name, "offset": at, "length": len(member), "record_id": head["warc-record-id"][len("<urn:record:"):-1] or None, "record_type": head["warc-type"]})
                        index.write(json.dumps(rows[-1]).encode() + b"\n")
                        at += len(member)
                        if len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    # A stated number of partitions: adaptive execution would put these short rows in one task.
    spread = archives.select("archive").repartition(max(archives.count(), 1))
    return write_table(spread.mapInArrow(run, INDEX), f"{folder}/index")


def read_records(index: DataFrame, payload: bool = False) -> DataFrame:
    """Fetch the indexed records: id, url, type, what a revisit refers to, and the size and SHA-1 of the
    full payload; with ``payload`` also its bytes, which a revisit lacks (null)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for b in batches:
            rows, held = [], 0
            for r in b.to_pylist():
                if r["archive"] != name:
                    name = r["archive"]
                    fs, path = open_uri(name)
                    source = fs.open_input_file(path)
                source.seek(r["offset"])
                head, _, block = zlib.decompress(source.read(r["length"]), 31)[:-len(END)].partition(END)
                head, (http, _, body) = fields(head), block.partition(END)
                revisit = head["warc-type"] == "revisit"
                digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(body).hexdigest()
                rows.append({"record_id": r["record_id"], "url": head["warc-target-uri"], "record_type": head["warc-type"],
                             "refers_to": head["warc-refers-to"][len("<urn:record:"):-1] if revisit else None,
                             "payload_bytes": int(fields(http)["content-length"]) if revisit else len(body), "payload_digest": digest}
                            | ({"payload": None if revisit else body} if payload else {}))
                held += len(body) * payload
                if held > 16_000_000:
                    yield pa.RecordBatch.from_pylist(rows, shape)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, shape)

    shape = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in
                       ("record_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest")] + [("payload", pa.binary())] * payload)
    return index.select("archive", "offset", "length", "record_id").mapInArrow(run, RECORD + ", payload binary" * payload)
