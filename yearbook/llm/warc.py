"""Read and write WARC files (ISO 28500) as rows of ``head`` and ``payload``.

``head`` holds a record's raw bytes up to its payload: the WARC headers and, for an HTTP message,
the status line and HTTP headers. A full record is the head, the payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    nullif,
    regexp_extract,
    sha1,
    substring_index,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.batches import iter_text_slices
from yearbook.llm.documents import SHUFFLE_CLEANUP_SETTINGS, let
from yearbook.session import session_settings
from yearbook.sources import filesystem

RECORD_END = b"\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 << 20
# The base-32 digits produced by Spark's conv(), and the RFC 4648 alphabet they map to.
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\n\r?\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC records, with their ``file`` and uncompressed ``offset``.

    Each task holds one file in memory at a time, in its on-disk form. A corrupt file fails the job
    with an error that includes its path.
    """
    files = spark.read.load(path, format="binaryFile").select("path", "content")
    return files.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write ``.warc.gz`` files, one gzip member per record. ``output_dir`` must not exist yet.

    This uses Spark's text writer, so failed tasks leave no partial output. The writer appends a
    line separator to each row, which is set to the zero byte that ends a gzip member.
    """
    record = concat("head", coalesce("payload", lit(b"")), lit(RECORD_END))
    gzip_members = arrow_udf(_gzip_records_without_last_byte, "binary")(record).cast(
        "string"
    )
    spark = records.sparkSession
    output_df = records.where("head IS NOT NULL").select(gzip_members)
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        output_df.write.option("maxRecordsPerFile", records_per_file).text(
            output_dir, "none", lineSep="\0"
        )
    for name in filesystem.list_matching_names(spark, output_dir, "part-*.txt"):
        stem = f"{output_dir}/{name.removesuffix('.txt')}"
        filesystem.rename(spark, f"{stem}.txt", f"{stem}.warc.gz")


def warc_field(name: str) -> Column:
    """Extract a WARC header value from the ``head`` column, or null if the header is missing."""
    headers = substring_index(col("head").cast("string"), RECORD_END.decode(), 1)
    return nullif(
        regexp_extract(headers, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def base32_sha1(payload: Column) -> Column:
    """Return the conventional WARC payload digest (Base32 SHA-1), without the algorithm prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (hex_digest.substr(pos, 10) for pos in range(1, 40, 10))
        return concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in chunks))

    return translate(
        let(sha1(payload), hex_to_base32), _BASE_32_DIGITS, _BASE_32_ALPHABET
    )


def _gzip_records_without_last_byte(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def compress_record(record: bytes) -> bytes:
        member = gzip.compress(record, compresslevel=6, mtime=0)
        # The last byte is the size's high byte. From 16 MiB up, add an empty member to end in zero.
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    for records in batches:
        for row_slice in iter_text_slices(records):
            yield pa.array(
                list(map(compress_record, records[row_slice].to_pylist())), pa.binary()
            )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            try:
                for offset, head, payload in _parse_records(stream):
                    rows.append(
                        {
                            "file": path,
                            "offset": offset,
                            "head": head,
                            "payload": payload,
                        }
                    )
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, OSError) as error:
                raise ValueError(f"{path} is no valid WARC file: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[int, bytes, bytes]]:
    """Parse records by Content-Length, so a payload may contain anything, even other records."""
    offset = 0
    while headers := stream.readline():
        while headers.startswith(b"WARC/") and not headers.endswith(RECORD_END):
            if not (line := stream.readline()):
                raise ValueError(f"the fields at byte {offset} do not end")
            headers += line
        if not headers.startswith(b"WARC/") or not (
            length := _CONTENT_LENGTH.search(headers)
        ):
            raise ValueError(f"no record starts at byte {offset}")
        block = stream.read(int(length[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"the record at byte {offset} does not have its stated length"
            )
        http_header_end = _HTTP_CONTENT_TYPE.search(headers) and _BLANK_LINE.search(
            block
        )
        payload_start = http_header_end.end() if http_header_end else 0
        yield offset, headers + block[:payload_start], block[payload_start:]
        offset += len(headers) + len(block) + len(RECORD_END)
