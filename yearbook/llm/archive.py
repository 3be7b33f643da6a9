"""A content-addressed web archive that deduplicates payloads across records.

The archive is a directory with two Parquet tables: ``payloads`` stores the bytes keyed by SHA-256,
and ``heads`` stores each record's raw headers with its payload digest. Joining the two reconstructs
the records byte for byte.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from yearbook.llm.documents import SHUFFLE_CLEANUP_SETTINGS, stage, null_to_empty
from yearbook.llm.warc import base32_sha1, warc_field
from yearbook.operators.balance import add_group_aggregate
from yearbook.session import session_settings

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Archives are written once and retained, so a high compression level is worth the cost.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ContentArchive:
    """A write-once archive stored in ``folder``. The ``heads`` table is written last."""

    spark: SparkSession
    folder: str

    def store_records(self, records_df: DataFrame) -> None:
        """Archive records with ``head`` and ``payload`` columns, such as `read_warc` output.

        Null payloads are stored as empty. Duplicate rows and additional columns are preserved.
        """
        payload = coalesce("payload", lit(b""))
        metadata = struct("*").dropFields("payload").alias("record")
        headers_df = records_df.select(_address(payload).alias("digest"), metadata)
        self._store(headers_df, records_df.select(payload.alias("payload")))

    def store_pages(self, pages_df: DataFrame, date: str = UNKNOWN_DATE) -> None:
        """Archive one WARC record per row of ``page_id``, ``url`` and ``html``.

        Among pages with identical payloads, the one with the highest ID becomes the response record
        and the rest become revisit records. Null IDs sort lowest, ties go to the greatest URL, and
        only one of several duplicate rows becomes the response. Null HTML is stored as an empty
        payload, a null URL becomes ``about:blank``, and whitespace in URLs is percent-encoded.
        Other columns are ignored, and empty input produces an empty archive.
        """
        payload = null_to_empty("html").cast("binary")
        # Staging keeps the generated row IDs stable; they distinguish otherwise identical rows.
        page_key = struct("page_id", "url", monotonically_increasing_id().alias("row"))
        metadata_df = stage(
            pages_df.select(
                page_key.alias("page"),
                _address(payload).alias("digest"),
                base32_sha1(payload).alias("sha1"),
                length(payload).alias("size"),
            )
        )
        with_original_df = add_group_aggregate(
            metadata_df, ["digest"], F.max("page").alias("original"), ["page"]
        )
        is_revisit = col("page.row") != col("original.row")
        headers_df = with_original_df.select(
            when(~is_revisit, col("digest")).alias("digest"),
            struct(_build_record_headers(is_revisit, date).alias("head")).alias(
                "record"
            ),
        )
        self._store(headers_df, pages_df.select(payload.alias("payload")))

    def records(self) -> DataFrame:
        """Reconstruct the stored records. A missing or corrupt payload fails the job."""
        headers_df = self.spark.read.parquet(f"{self.folder}/heads")
        payloads_df = self.spark.read.parquet(f"{self.folder}/payloads")
        error_message = concat(lit("missing or damaged payload "), F.hex("digest"))
        verified_payload = when(
            _address(col("payload")) == col("digest"), col("payload")
        )
        with_payload_df = headers_df.filter("digest IS NOT NULL").join(
            payloads_df, "digest", "left"
        )
        header_only_df = headers_df.filter("digest IS NULL").select(
            "record.*", lit(b"").alias("payload")
        )
        payload = verified_payload.otherwise(raise_error(error_message)).alias(
            "payload"
        )
        return with_payload_df.select("record.*", payload).union(header_only_df)

    def _store(self, headers_df: DataFrame, payloads_df: DataFrame) -> None:
        """Write both tables, deduplicating payloads by content so hash collisions are detected."""
        deduplicated_df = payloads_df.distinct().withColumn(
            "digest", _address(col("payload"))
        )
        with session_settings(self.spark, SHUFFLE_CLEANUP_SETTINGS):
            deduplicated_df.write.options(**_COMPRESSION_OPTIONS).parquet(
                f"{self.folder}/payloads"
            )
            digest_counts_df = (
                self.spark.read.parquet(f"{self.folder}/payloads")
                .groupBy("digest")
                .count()
            )
            if not digest_counts_df.filter("count > 1").isEmpty():
                raise ValueError("different payloads have the same digest")
            headers_df.write.options(**_COMPRESSION_OPTIONS).parquet(
                f"{self.folder}/heads"
            )


def build_page_index(records_df: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit, using only the records' contents.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``. Size and digest are computed from the response payload, and are null
    for a revisit whose response is missing.
    """
    record_type = warc_field("WARC-Type")
    is_revisit = record_type == "revisit"
    response_id = when(is_revisit, warc_field("WARC-Refers-To"))
    entries_df = stage(
        records_df.filter(record_type.isin("response", "revisit")).select(
            coalesce(response_id, warc_field("WARC-Record-ID")).alias("response_id"),
            warc_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
            record_type.alias("record_type"),
            lit(None).cast("long").alias("refers_to"),
            warc_field("WARC-Target-URI").alias("url"),
        )
    )
    responses_df = entries_df.filter("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits_df = entries_df.filter("record_type = 'revisit'").drop(
        *originals_df.columns[1:]
    )
    resolved_df = revisits_df.join(originals_df.distinct(), "response_id", "left")
    return responses_df.unionByName(resolved_df).drop("response_id")


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _build_record_headers(is_revisit: Column, date: str) -> Column:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": col("size"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    payload_bytes = when(is_revisit, 0).otherwise(col("size")).cast("long")
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page", date),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_target_uri(col("page.url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", date)),
        "WARC-Refers-To-Target-URI": when(
            is_revisit, _sanitize_target_uri(col("original.url"))
        ),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + payload_bytes,
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def _format_header(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a header block: the start line, one line per non-null field, then a blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _record_id(page_col: str, date: str) -> Column:
    """Derive a version 8 UUID by hashing the page, its payload digest and the date."""
    digest = sha2(
        to_json(struct(col(page_col).alias("page"), "digest", lit(date))), 256
    )
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _sanitize_target_uri(url: Column) -> Column:
    """Percent-encode spaces and C0 control characters in a URL to prevent header injection."""

    def escape_char(char: Column) -> Column:
        encoded_char = concat(lit("%"), F.hex(char))
        return when(char <= " ", encoded_char).otherwise(char)

    escaped_url = array_join(transform(split(url, ""), escape_char), "")
    return (
        when(url.rlike(r"[\x00-\x20]"), escaped_url)
        .when(url != "", url)
        .otherwise("about:blank")
    )
