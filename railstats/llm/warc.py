"""Reading and writing web archives as a Spark data source named ``warc``.

A folder of ``.warc`` and ``.warc.gz`` files is read one file to a task.  In archives
written here, each record is a compressed member of its own, whose header also tells its
length.  The headers of a record are decompressed first, and when its type or another
header is not asked for, or no payload is, the reader goes straight on to the next record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage)

from railstats.session import broadcast_if_small, new_run_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
#: Columns that are headers of a record, with the header's name.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
#: Record dates are fixed, so that equal pages give equal archives.
DATE = "1970-01-01T00:00:00Z"
BATCH = 500


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(record_id: str, record_type: str, target_uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """One record as a gzip member; a revisit keeps the headers of its payload only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if record_type == "response" else b"")
    lines = {"WARC-Type": record_type, "WARC-Record-ID": record_id, "WARC-Date": DATE, "WARC-Target-URI": target_uri,
             "WARC-Refers-To": refers_to, "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
             "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if record_type == "revisit" else None,
             "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    # a line break in a value would end its header
    head = "".join(f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in lines.items() if v is not None)
    data = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    # gzip with one extra field, SL, that holds the length of the compressed body
    extra = b"SL" + struct.pack("<HI", 4, len(body))
    return (b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _until_blank(unpack, compressed: bytes, data: bytes) -> tuple[bytes, bytes, bytes]:
    """(headers, data after them, input not used yet), decompressing no more than needed."""
    while b"\r\n\r\n" not in data and (compressed or unpack.unconsumed_tail):
        more = unpack.decompress(compressed, 1024)
        data, compressed = data + more, unpack.unconsumed_tail
        if not more:
            break
    head, _, rest = data.partition(b"\r\n\r\n")
    return head, rest, compressed


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(file, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` from an open archive whose headers have the ``wanted`` values.

    Archives of this module state the length of each member, so unwanted ones are skipped
    without decompressing them.  Others, plain or compressed, are read as one stream.
    """
    file = io.BufferedReader(file, 1 << 20)
    start = file.peek(14)[:14]
    if start[:4] == b"\x1f\x8b\x08\x04" and start[12:] == b"SL":
        yield from _members(file, wanted, with_payload)
    else:
        plain = io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20) if start[:2] == b"\x1f\x8b" else file
        yield from _streamed(plain, wanted, with_payload)


def _row(found: dict[str, str], wanted: dict[str, set[str]]) -> dict | None:
    """The header columns of a record, or None if it is not wanted."""
    row = {column: found.get(name.lower()) for column, name in HEADERS.items()}
    return None if any(row[column] not in values for column, values in wanted.items()) else row


def _members(file, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[tuple]:
    while len(start := file.read(12)) == 12:
        extra = file.read(struct.unpack("<H", start[10:])[0])
        if start[:4] != b"\x1f\x8b\x08\x04" or extra[:2] != b"SL":
            raise ValueError("only some members of this archive have a length")
        compressed = file.read(struct.unpack("<I", extra[4:8])[0])
        file.read(8)
        unpack = zlib.decompressobj(-15)
        head, rest, compressed = _until_blank(unpack, compressed, b"")
        if (row := _row(_fields(head), wanted)) is None:
            continue
        http, rest, compressed = _until_blank(unpack, compressed, rest)
        size = int(_fields(http).get("content-length", 0))
        payload = None
        if with_payload and row["record_type"] == "response":
            payload = (rest + unpack.decompress(compressed) + unpack.flush())[:size]
        yield (*row.values(), size, payload)


def _head(file, most: int | None = None) -> tuple[bytes, int]:
    """(lines up to a blank one, bytes read), reading no more than ``most`` bytes."""
    lines, size = [], 0
    while most is None or size < most:
        line = file.readline(-1 if most is None else most - size)
        size += len(line)
        if not line.strip():
            break
        lines.append(line.rstrip(b"\r\n"))
    return b"\r\n".join(lines), size


def _streamed(file, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[tuple]:
    """Records one after the other; the payloads of unwanted ones pass in small pieces."""
    while file.peek(1):
        head, _ = _head(file)
        if not head:  # the blank lines after a record
            continue
        if not head.startswith(b"WARC/"):
            raise ValueError("this file is no web archive")
        found = _fields(head)
        left, http, payload = int(found.get("content-length", 0)), b"", None
        row = _row(found, wanted)
        if row and row["record_type"] in ("response", "revisit") and not (row["target_uri"] or "").startswith("dns:"):
            http, size = _head(file, left)
            left -= size
        size = left
        if row and row["record_type"] == "revisit":
            size = int(_fields(http).get("content-length", left))
        if row and with_payload and row["record_type"] == "response":
            payload, left = file.read(left), 0
        while left > 0 and (piece := file.read(min(left, 1 << 20))):
            left -= len(piece)
        if row:
            yield (*row.values(), size, payload)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters):
        """Equality and membership on header columns are tested before anything else is decoded."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self):
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition):
        if partition is None:  # a folder without archives
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_stream(partition.path, compression=None, buffer_size=1 << 20) as file:
            yield from records(file, self.wanted, self.payload)


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file under a name of its own; only those of successful tasks are kept."""

    def __init__(self, options):
        self.path = options["path"]

    def write(self, iterator):
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}.part", compression=None) as file:
            for batch in iterator:
                for first in range(0, batch.num_rows, BATCH):
                    rows = batch.slice(first, BATCH)
                    names = ("record_id", "record_type", "target_uri", "refers_to", "payload")
                    for row in zip(*(rows[n].to_pylist() for n in names)):
                        file.write(member(*row))
        return WrittenFile(path)

    def commit(self, messages):
        system, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                system.move(f"{message.path}.part", message.path)

    def abort(self, messages):
        """Files of failed writes keep their ``.part`` ending, which readers leave out."""


class WarcSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` known, with filters pushed into the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id: str = "page_id",
                  url: str = "url", html: str = "html") -> None:
    """Write one record per page; of equal payloads only one is stored.

    Among equal payloads of at least ``min_revisit_bytes`` bytes, the page of the
    largest id is the response and the others are revisits that refer to it.  Null
    pages have an empty payload.  Rows that repeat the largest id are responses
    too, and a page with a null id is one unless another has its payload.
    """
    payload = F.coalesce(F.encode(pages[html], "UTF-8"), F.lit(b""))
    rows = pages.select(pages[id].alias("id"), pages[url].alias("target_uri"), payload.alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    # only payloads that repeat take part in the join
    repeated = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
    told = rows.join(broadcast_if_small(repeated), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    register(pages.sparkSession)
    told.select(urn("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                "target_uri", F.when(revisit, urn("first")).alias("refers_to"), "payload").write.format("warc").mode("append").save(folder)


def page_records(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The responses and revisits of a folder of archives, with the page ids of their records."""
    register(spark)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    read = spark.read.format("warc").option("payload", str(payload).lower()).load(folder)
    return read.where(F.col("record_type").isin("response", "revisit")).select(
        number("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"), "target_uri", *(["payload"] if payload else []))
