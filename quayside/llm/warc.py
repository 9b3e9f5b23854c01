"""Parse, read and write web archive (WARC, ISO 28500) records and files."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring

from quayside.llm.arrays import PORTION_BYTES

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_LENGTH = re.compile(r"[0-9]{1,18}")
_RECORDS_SCHEMA = pa.schema(
    {"file": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
)


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse ``data`` leniently, joining folded lines and keeping duplicate headers."""
        head, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = head.decode(errors="replace").split("\n")
        headers: list[tuple[str, str]] = []
        for line in lines:
            if line.startswith((" ", "\t")) and headers:
                name, value = headers.pop()
                headers.append((name, f"{value} {line.strip()}"))
            elif ":" in line:
                name, _, value = line.partition(":")
                headers.append((name.strip(), value.strip()))
        return cls(first_line.strip(), headers, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def content_length(headers: dict[str, str]) -> int | None:
    """Return the declared Content-Length, or None if it is missing or invalid."""
    declared = headers.get("content-length", "")
    return int(declared) if _LENGTH.fullmatch(declared) else None


def digest(data: bytes) -> str:
    """Return a labelled digest in the ``sha1:<base32>`` format used by crawlers."""
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def is_digest_mismatch(labelled_digest: str, data: bytes) -> bool:
    """Return whether a base32 or hex digest mismatches ``data``; False for unknown algorithms."""
    algorithm, _, value = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") not in (
        b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to None and adding Content-Length."""
    lines = (f"{name}: {value}" for name, value in headers if value is not None)
    escaped = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    head = "\r\n".join([VERSION, *escaped, f"Content-Length: {len(block)}", "", ""])
    return b"".join([head.encode(), block, RECORD_END.encode()])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``file``, ``record_no`` and ``record`` bytes.

    Each file (limited to 2 GB by Spark) is read by one task and decompressed record by record.
    Corrupt segments are also returned as rows so that downstream steps can report them.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, record_no long, record binary")


def write_text_records(
    records: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write each ``record``, which must be UTF-8, to a new directory with one file per task."""
    unterminated = substring("record", 1, length("record") - len(RECORD_END)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        path, compression=compression, lineSep=RECORD_END
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            rows, buffered_bytes = [], 0
            for record_no, record in enumerate(_iter_records(content.as_buffer())):
                rows.append({"file": path, "record_no": record_no, "record": record})
                if (buffered_bytes := buffered_bytes + len(record)) >= PORTION_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if content[:2].to_pybytes() == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    pending = bytearray()
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/") and pending:
                yield bytes(pending)
                pending.clear()
            pending += line
            if line.startswith(b"WARC/"):
                _read_record_into(pending, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        # The last record may be intact, so emit an empty row to flag the data lost after it.
        yield from (bytes(pending), b"") if pending else (b"",)
    else:
        yield from [bytes(pending)] if pending else []


def _read_record_into(record: bytearray, stream: BinaryIO) -> None:
    """Read the headers and content block, which may contain lines resembling a record start."""
    while (line := stream.readline()).strip():
        record += line
    record += line
    remaining = content_length(Message.parse(bytes(record)).by_name()) or 0
    while remaining and (chunk := stream.read(min(remaining, PORTION_BYTES))):
        record += chunk
        remaining -= len(chunk)
