"""Web archives (WARC 1.1, one gzip member per record) as a Spark data source.

``df.write.format("warc").mode("append").save(folder)`` writes records and
``spark.read.format("warc").load(folder)`` reads them back; :func:`use_archives`
makes the format known to a session.  The folder can be in any store that
``pyarrow.fs`` opens, and every executor must reach it.

Each writing task fills archives of bounded size under ``_pending``.  Only those
of successful tasks are moved next to the others once all tasks are done, so a
lost executor or a second attempt leaves no record twice.  A reading task goes
through one archive from start to end: it decompresses a piece at a time, takes
as many bytes as the record's ``Content-Length`` says and checks the digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from postpulse.llm.texts import read, utf8
from postpulse.session import new_workspace

RECORD_SCHEMA = (
    "record_type string, record_id string, target_uri string, date timestamp, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary, intact boolean"
)
ARROW_SCHEMA = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
    ("date", pa.timestamp("us", "UTC")), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_()),
])
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE = b"\r\n"
PIECE = 1 << 20
BATCH_BYTES = 8 << 20
ARCHIVE_BYTES = 256 << 20
SHORTEST_REVISITED = 1000


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _digest(label: str) -> tuple[str, str]:
    """Algorithm and lower-case hex digits of a labelled digest, which can be in base 32 or hex."""
    name, _, value = label.lower().partition(":")
    name = name.replace("-", "")
    if len(value) != 2 * hashlib.new(name).digest_size:
        value = base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
    return name, value


def _head(first: str, fields: dict[str, str | None]) -> bytes:
    """A first line and named fields; control characters in values are percent-encoded."""
    lines = [first] + [f"{k}: {v}" for k, v in fields.items() if v is not None]
    safe = ("".join(f"%{ord(c):02X}" if ord(c) < 32 else c for c in line) for line in lines)
    return "".join(line + "\r\n" for line in safe).encode() + LINE


def record(row: dict) -> bytes:
    """One record as a gzip member.  A revisit keeps its payload's size and digest, but not the payload."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == REVISIT
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if revisit else http + payload
    date = row["date"].astimezone(timezone.utc).replace(tzinfo=None).isoformat() + "Z"
    head = _head("WARC/1.1", {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Payload-Digest": _sha1(payload),
        "WARC-Block-Digest": _sha1(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    })
    return zlib.compress(head + block + LINE + LINE, wbits=31)


class _Member:
    """The bytes of one gzip member, decompressed as they are asked for."""

    def __init__(self, stream, raw: bytes):
        self.stream, self.raw, self.data = stream, raw, bytearray()
        self.inflate = zlib.decompressobj(wbits=31)

    def _grow(self) -> None:
        if self.inflate.eof:
            raise ValueError("a record is longer than its gzip member")
        self.raw = self.raw or self.stream.read(PIECE)
        if not self.raw:
            raise ValueError("the archive ends inside a record")
        self.data += self.inflate.decompress(self.raw, PIECE)
        self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail

    def take(self, size: int) -> bytes:
        while len(self.data) < size:
            self._grow()
        taken = bytes(memoryview(self.data)[:size])
        del self.data[:size]
        return taken

    def take_head(self) -> tuple[str, dict[str, str]]:
        """The first line and the fields up to the blank line."""
        while (end := self.data.find(LINE + LINE)) < 0:
            self._grow()
        return _parsed_head(self.take(end + 4))

    def finish(self) -> bytes:
        """Check that the record ends with the member; returns what was read beyond it."""
        if self.take(4) != LINE + LINE:
            raise ValueError("a record is longer than its Content-Length")
        while not self.inflate.eof:
            self._grow()
        if self.data:
            raise ValueError("a gzip member holds more than one record")
        return self.raw


def _parsed_head(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").rstrip("\r\n").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(stream) -> Iterator[dict]:
    """The records of one archive, in order.

    Raises ValueError where the framing is broken, since nothing after that can
    be trusted.  Content that differs from its digest is marked, not dropped.
    """
    raw = stream.read(PIECE)
    while raw:
        member = _Member(stream, raw)
        version, fields = member.take_head()
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        block = member.take(int(fields["content-length"]))
        raw = member.finish() or stream.read(PIECE)
        payload, size, http = block, len(block), b""
        if fields.get("content-type", "").replace(" ", "").startswith("application/http"):
            http, _, payload = block.partition(LINE + LINE)
            size = len(payload)
        revisit = fields["warc-type"] == REVISIT
        if revisit:
            size, payload = int(_parsed_head(http)[1].get("content-length", 0)) if http else None, None
        labelled = {name: _digest(fields[name]) for name in ("warc-block-digest", "warc-payload-digest") if name in fields}
        held = {"warc-block-digest": block, "warc-payload-digest": payload}
        yield {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"].strip("<>"),
            "target_uri": fields.get("warc-target-uri"),
            "date": datetime.fromisoformat(fields["warc-date"]),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": labelled["warc-payload-digest"][1] if "warc-payload-digest" in labelled else None,
            "payload_bytes": size,
            "payload": payload,
            "intact": all(
                hashlib.new(algorithm, held[name]).hexdigest() == value
                for name, (algorithm, value) in labelled.items() if held[name] is not None
            ),
        }


@dataclass
class _Written(WriterCommitMessage):
    archives: list[str] = field(default_factory=list)


class _ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.folder)
        written, archive, size = _Written(), None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if archive is None:
                    written.archives.append(f"{uuid.uuid4().hex}.warc.gz")
                    store.create_dir(f"{folder}/_pending")
                    archive, size = store.open_output_stream(f"{folder}/_pending/{written.archives[-1]}", compression=None), 0
                member = record(batch.slice(i, 1).to_pylist()[0])
                archive.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
        if archive is not None:
            archive.close()
        return written

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder)
        for message in messages:
            for name in message.archives if message else []:
                store.move(f"{folder}/_pending/{name}", f"{folder}/{name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Nothing to undo: archives under ``_pending`` are never read."""


class _ArchiveReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(folder))
        return [InputPartition(f.path) for f in found if f.is_file and f.path.endswith(".warc.gz")]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        rows, size = [], 0
        with store.open_input_stream(partition.value, compression=None) as stream:
            for row in records(stream):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)


class WarcSource(DataSource):
    """The ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _ArchiveReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added: use mode('append')")
        return _ArchiveWriter(self.options["path"])


def use_archives(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session."""
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, shortest: int = SHORTEST_REVISITED) -> DataFrame:
    """Records to write for ``pages`` (``page_id, url, html``): responses, and revisits of equal payloads.

    Of pages with equal payloads of ``shortest`` bytes or more, the one with the
    largest ``page_id`` is the response and the others refer to it.  Rows that
    repeat that id are responses too.  A null id counts as the smallest.  Null
    html is an empty payload.  An empty table gives no records.
    """
    rows = pages.select("page_id", "url", utf8(F.col("html")).alias("payload")).withColumn("digest", F.sha1("payload"))
    # One row per payload that occurs again: small next to the pages, and a join can split a common payload.
    shared = rows.where(F.octet_length("payload") >= shortest).groupBy("digest").agg(
        F.max("page_id").alias("latest_id"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined = rows.join(shared, "digest", "left")
    revisit = F.col("latest_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest_id"))

    def urn(page_id: str):
        return F.concat(F.lit("urn:x-page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))

    return joined.select(
        F.when(revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        urn("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.current_timestamp().alias("date"),
        F.when(revisit, urn("latest_id")).alias("refers_to"),
        "payload",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold, one row per record."""
    use_archives(spark)
    folder = new_workspace(spark, "archives")
    page_records(read(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    found = spark.read.format("warc").load(folder)

    def page_id(record_id: str):
        return F.substring_index(record_id, ":", -1).try_cast("bigint")

    return found.select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "target_uri", "intact",
    )
