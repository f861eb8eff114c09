"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Archives are plain WARC/1.1 files whose payloads are compressed one by one (HTTP
content encoding), so a reader passes over a payload by seeking and never
decompresses one that it doesn't return. Each file is one partition. Record type
and header conditions are checked on the parsed header, before the payload.

The folder may be in any store that pyarrow's file systems reach from every
executor. A write adds a manifest that lists its files once all tasks are done;
files of failed attempts are in no manifest and are never read.

Archives from elsewhere (``*.warc``, and ``*.warc.gz`` compressed record by record) are read from
the same folder. Their header values are taken as they stand, and a block that is no HTTP message is the payload.
"""

from __future__ import annotations

import gzip
import io
import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

#: Column -> header. ``payload`` comes from the record's block.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "WARC-Payload-Length",
}
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A file is closed at about this size, which bounds what one reading task gets.
FILE_BYTES = 128 << 20
BATCH_ROWS, BATCH_BYTES = 2000, 8 << 20
#: Names of the files that this source writes. They are read only if a manifest lists them.
OWN_FILE = re.compile(r"part-[0-9a-f]{32}\.warc")


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))


def header_text(value: object) -> str:
    """A header value on one line; characters that would break it are percent-encoded."""
    return quote(str(value), safe="".join(map(chr, range(33, 127))).replace("%", ""))


def record_bytes(row: dict) -> bytes:
    """One WARC record. NULL fields have no header."""
    payload = row["payload"]
    block = b""
    if payload is not None:
        packed = gzip.compress(payload, 1, mtime=0)
        block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n"
                 b"Content-Length: %d\r\n\r\n" % len(packed)) + packed
    lines = ["WARC/1.1", f"WARC-Date: {DATE}"]
    lines += [f"{header}: {header_text(row[column])}" for column, header in HEADERS.items() if row.get(column) is not None]
    if row.get("record_type") == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    if block:
        lines.append("Content-Type: application/http; msgtype=response")
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, folder = store_of(self.path)
        store.create_dir(folder, recursive=True)
        written, out = WrittenFiles(), None
        try:
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    for row in batch.slice(first, 256).to_pylist():
                        if out is None:
                            written.names.append(f"part-{uuid.uuid4().hex}.warc")
                            out = store.open_output_stream(f"{folder}/{written.names[-1]}", buffer_size=1 << 20)
                        out.write(record_bytes(row))
                    if out is not None and out.tell() >= FILE_BYTES:
                        out.close()
                        out = None
        finally:
            if out is not None:
                out.close()
        return written

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, folder = store_of(self.path)
        store.create_dir(folder, recursive=True)
        names = [name for message in messages if message for name in message.names]
        with store.open_output_stream(f"{folder}/manifest-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Files of an aborted write stay unlisted, so no reader sees them."""


@dataclass
class ArchiveFile(InputPartition):
    path: str
    ours: bool


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.equal: list[tuple[str, set]] = []
        self.prefixes: list[tuple[str, str]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over conditions on header columns; Spark applies the others."""
        for condition in filters:
            name = condition.attribute[0] if len(getattr(condition, "attribute", ())) == 1 else None
            if name not in HEADERS:
                yield condition
            elif isinstance(condition, EqualTo):
                self.equal.append((name, {condition.value}))
            elif isinstance(condition, In):
                self.equal.append((name, {*condition.value}))
            elif isinstance(condition, StringStartsWith):
                self.prefixes.append((name, condition.value))
            elif isinstance(condition, IsNotNull):
                self.prefixes.append((name, ""))
            else:
                yield condition

    def partitions(self) -> list[ArchiveFile]:
        store, folder = store_of(self.path)
        found = sorted(store.get_file_info(fs.FileSelector(folder)), key=lambda f: f.path)
        ours = [name for f in found if f.base_name.startswith("manifest-") for name in json.loads(store.open_input_stream(f.path).read())]
        others = [f.base_name for f in found if f.base_name.endswith((".warc", ".warc.gz")) and not OWN_FILE.fullmatch(f.base_name)]
        return [ArchiveFile(f"{self.path.rstrip('/')}/{name}", own) for names, own in ((ours, True), (others, False)) for name in names]

    def wanted(self, row: dict) -> bool:
        return all(row[name] in values for name, values in self.equal) and all(
            row[name] is not None and str(row[name]).startswith(prefix) for name, prefix in self.prefixes)

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's stand-in where there are no files
            return
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in self.columns])
        store, path = store_of(partition.path)
        rows, size = [], 0
        with io.BufferedReader(store.open_input_file(path), 1 << 20) as raw:
            for row in self.records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, partition.ours):
                rows.append(row)
                size += len(row.get("payload") or b"")
                if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, file: io.BufferedIOBase, ours: bool) -> Iterator[dict]:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {line[:80]!r}")
            headers = read_headers(file)
            if ours:
                headers = {name: unquote(value) for name, value in headers.items()}
            length = int(headers["content-length"])
            row = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
            if row["payload_bytes"] is not None:
                row["payload_bytes"] = int(row["payload_bytes"])
            if not self.wanted(row):
                file.seek(length, io.SEEK_CUR)
                continue
            if "payload" in self.columns:
                block = file.read(length)
                if headers.get("content-type", "").lower().startswith("application/http"):
                    block = http_body(block)
                row["payload"] = block if length else None
            else:
                file.seek(length, io.SEEK_CUR)
            yield row


def read_headers(file: io.BufferedIOBase) -> dict[str, str]:
    """Headers up to an empty line, by lower-cased name. A line that starts with white space goes on with the last one."""
    headers, name = {}, ""
    while (line := file.readline()).strip():
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        headers[name] = value.strip()
    return headers


def http_body(block: bytes) -> bytes:
    """The body of an HTTP message, joined if it came in chunks and decompressed if it is gzip."""
    message = io.BytesIO(block)
    message.readline()
    headers = read_headers(message)
    if headers.get("transfer-encoding", "").lower() == "chunked":
        chunks, at = [], message.tell()
        while size := re.match(rb"\s*([0-9A-Fa-f]+)[^\n]*\n", block[at:at + 200]):
            start, length = at + size.end(), int(size[1], 16)
            chunks.append(block[start:start + length])
            at = start + length
            if not length:
                break
        body = b"".join(chunks) or block[message.tell():]  # some archives keep the header of chunks they have joined
    else:
        body = message.read()
    return gzip.decompress(body) if headers.get("content-encoding", "").lower() == "gzip" and body[:2] == b"\x1f\x8b" else body


class WarcDataSource(DataSource):
    """Options: ``path``, the archive folder. A schema with fewer columns reads less."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take over conditions on headers."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
