"""WARC archives of web pages: a writer, and a reader that splits large files.

Every record is a gzip member of its own.  The reader gives each task a byte
range: it looks for the gzip magic number, decodes the first bytes to see that a
record really starts there, and reads every record that starts inside the range,
even where it ends beyond it.

Null html and empty html are records with an empty payload.  Null addresses have
no target header.  Repeated rows are records of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.storage import written
from goalline.session import run_folder

# Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100
SPLIT_BYTES = 8 << 20
READ_BYTES = 1 << 20

_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2000-01-01T00:00:00Z"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; ``file:/x`` counts as ``file:///x``."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri)


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``first_id``: the smallest id among pages of the same long payload."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copies = (
        rows.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id")
    )
    return rows.join(copies, "digest", "left")


def _record(row: dict) -> bytes:
    revisit = row["first_id"] is not None and row["first_id"] != row["page_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row["payload"])
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + row["url"].replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['first_id']}>", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task into ``folder``; returns ``path`` and ``length`` of each.

    A repeated task writes a file of its own; only the files in the result count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder.rstrip('/')}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        store, path = _open(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        length = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    length += out.write(_record(row))
        yield pa.RecordBatch.from_pydict({"path": [name], "length": pa.array([length], pa.int64())})

    marked = with_first_copies(pages).select("page_id", "url", "payload", "digest", "first_id")
    return written(marked.mapInArrow(run, "path string, length long").where("length > 0"), "warc-files")


class _Source:
    """Bytes of a file from ``start`` on, read as they are needed."""

    def __init__(self, file, start: int, size: int):
        self.file, self.start, self.size, self.data = file, start, size, b""

    def until(self, end: int) -> bool:
        """Have the bytes before ``end`` (or of the whole file); False if there are none beyond."""
        have = self.start + len(self.data)
        if have < min(end, self.size):
            self.file.seek(have)
            self.data += self.file.read(min(end, self.size) - have)
        return self.start + len(self.data) >= end


def _member(source: _Source, at: int, only_head: bool) -> tuple[bytes, int] | None:
    """Decode the gzip member at ``at``; returns its content and end, None if it is none."""
    decoder, out, step = zlib.decompressobj(wbits=31), [], 512 if only_head else 8192
    try:
        while not decoder.eof:
            source.until(at + step)
            chunk = source.data[at - source.start : at - source.start + step]
            if not chunk:
                return None
            out.append(decoder.decompress(chunk))
            at += len(chunk)
            step = min(2 * step, READ_BYTES)
            if only_head and sum(map(len, out)) >= 7:
                break
    except zlib.error:
        return None
    return b"".join(out), at - len(decoder.unused_data)


def _records(source: _Source, first: int, last: int) -> Iterator[bytes]:
    """The records that start at ``first <= position < last``."""
    at = first
    source.until(last + len(_MAGIC) - 1)
    while at < last:
        found = source.data.find(_MAGIC, at - source.start, last + len(_MAGIC) - 1 - source.start)
        if found < 0:
            return
        at = found + source.start
        head = _member(source, at, True)
        if head and head[0].startswith(b"WARC/1."):
            whole = _member(source, at, False)
            if whole is None:
                raise ValueError(f"the archive ends inside the record at byte {at}")
            content, at = whole
            yield content
        else:
            at += 1


def parse_record(content: bytes) -> dict:
    """Headers and payload of a record; a revisit has no payload of its own."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    block = block[: int(fields["content-length"])]
    http, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    sizes = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    kind = fields.get("warc-type")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": sizes[0] if sizes else len(payload),
        "payload": None if kind == "revisit" else payload,
    }


RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_FIELDS = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in ``files`` (``path``, ``length``), split into byte ranges.

    ``spark.read.format("binaryFile").load(folder).select("path", "length")``
    lists the archives of a folder.
    """
    ranges = files.select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("first")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["path"])
                with store.open_input_file(path) as file:
                    source, rows, size = _Source(file, row["first"], row["length"]), [], 0
                    for content in _records(source, row["first"], min(row["first"] + split_bytes, row["length"])):
                        rows.append(parse_record(content))
                        size += len(content)
                        if size >= READ_BYTES * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema=_FIELDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_FIELDS)

    # a fixed number: the few bytes of a range would else be gathered into one task
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "first").mapInArrow(run, RECORDS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read the archives back, and describe every page's record.

    Length and digest of responses come from the payload that was read; those of
    revisits from the record's headers.
    """
    files = write_archives(pages, run_folder(pages.sparkSession, "warc"))
    page = r"<urn:page:(-?\d+)>"
    own = F.col("payload").isNotNull()
    return read_archives(files).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        F.when(own, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(~own, F.regexp_extract("refers_to", page, 1).try_cast("long")).alias("refers_to"),
    )
