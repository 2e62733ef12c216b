"""Parse response and revisit records from WARC archives (ISO 28500) into DataFrames."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labellens.llm.exchange import Batches

# The warc_type of the placeholder row emitted for the unreadable remainder of an archive.
DAMAGED = "damaged"

# Maps each output column to its source WARC header.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "url": "warc-target-uri",
    "fetched_at": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_WARC_HEADER_BY_COLUMN, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)

_RECORD_DELIMITER = "\r\n\r\nWARC/1."
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BYTES_PER_BATCH = 4_000_000


def _parse_headers(text: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":") for line in _HEADER_FOLD_PATTERN.sub(" ", text).split("\n")
    )
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in lines if colon
    ]


def _parse_http_message(block: bytes) -> dict[str, Any]:
    if not (status_match := _STATUS_LINE_PATTERN.match(block)):
        return {"headers": [], "payload": block}
    separator = _BLANK_LINE_PATTERN.search(block)
    headers = _parse_headers(
        block[: separator.start()].decode("latin-1").partition("\n")[2]
    )
    return {
        "status": int(status_match[1]),
        "headers": headers,
        "payload": block[separator.end() :],
    }


def _read_record(stream: BinaryIO) -> dict[str, Any]:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    headers = dict(_parse_headers(b"".join(header_lines).decode(errors="replace")))
    content_length = int(headers.get("content-length", ""))
    if (
        not 0 <= content_length < 2**31
        or len(block := stream.read(content_length)) < content_length
    ):
        raise ValueError("The record is not as long as it claims")
    return {
        column: headers.get(name) for column, name in _WARC_HEADER_BY_COLUMN.items()
    } | _parse_http_message(block)


class _ChunkStream(io.RawIOBase):
    """A read-only binary stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._left = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._left or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._left = remaining[:size], remaining[size:]
        return size


def _iter_records(chunks: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    stream: Any = io.BufferedReader(_ChunkStream(chunks))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("No record begins here")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {"warc_type": DAMAGED, "headers": [], "payload": b""}


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Parse ``(archive, content)`` rows, reading consecutive rows of an archive as one stream."""

    def parse_batches(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        keyed_chunks = (
            pair for batch in batches for pair in zip(batch[0].to_pylist(), batch[1])
        )
        for _, archive_chunks in groupby(keyed_chunks, itemgetter(0)):
            for record in _iter_records(
                content.as_py() for _, content in archive_chunks
            ):
                rows.append(record)
                batch_bytes += len(record["payload"]) + 1000
                if batch_bytes > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    records_df = chunks_df.mapInArrow(parse_batches, from_arrow_schema(_RECORD_SCHEMA))
    return records_df.withColumn("fetched_at", col("fetched_at").try_cast("timestamp"))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped archives in the binary ``content`` column into one row per record.

    The columns are ``record_id``, ``warc_type``, ``url``, ``fetched_at``, ``profile`` and
    ``truncated``, plus the HTTP response's ``status``, ``headers`` (lowercased names, original
    order) and raw ``payload``. Missing or unparseable values are null. A null or empty archive
    yields no records, and a truncated or corrupt one ends with a row of type ``damaged``.
    """
    return _parse_chunks(archives.select(monotonically_increasing_id(), "content"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files of any size, with the same output as `parse_archives`.

    Spark's text reader splits the files at apparent record boundaries, and tasks parse the chunks
    using each record's Content-Length. Spark also splits a large uncompressed file across tasks, so
    a body that is itself a WARC file is parsed incorrectly if a split boundary falls inside it.
    Gzipped files are never split across tasks.
    """
    chunks_df = spark.read.text(path, lineSep=_RECORD_DELIMITER)
    content = when(col("value").startswith("WARC/"), col("value"))
    content = content.otherwise(concat(lit(_RECORD_DELIMITER), "value"))
    split_id = expr("xxhash64(_metadata.file_path, _metadata.file_block_start)")
    return _parse_chunks(
        chunks_df.select(split_id, content.cast("binary")).toDF("archive", "content")
    )
