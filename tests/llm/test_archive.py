"""Test lossless archive round trips using synthetic pages, records and corrupted data."""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.support.compare import as_tuples
from yearbook.llm import archive as archive_module
from yearbook.llm.archive import ContentArchive, build_page_index
from yearbook.llm.warc import read_warc, warc_field, write_warc

WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
# (page id, URL, HTML, expected record type, expected id of the referenced page)
PAGES = [
    (1, "https://atlas.example/a", "<p>same</p>", "revisit", 9),
    (
        9,
        "https://atlas.example/b c\r\nWARC-Type: revisit",
        "<p>same</p>",
        "response",
        None,
    ),
    (None, "https://atlas.example/c", "<p>same</p>", "revisit", 9),
    (2, None, None, "revisit", 3),
    (3, "", "", "response", None),
    (4, "https://atlas.example/d", WARC_LIKE_PAYLOAD, "response", None),
    (4, "https://atlas.example/d", WARC_LIKE_PAYLOAD, "revisit", 4),
    (-5, "https://atlas.example/é", "long " * 3_500_000, "response", None),
]


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


EXTERNAL_WARC_RECORDS = [
    record(b"WARC-Type: warcinfo\r\nX-Folded: a\r\n  b\r\n", b""),
    record(
        b"Content-Type: application/http\r\n",
        b"HTTP/1.0 200 OK\nX: \xe9\n\n\xff\x00\xfe",
    ),
    record(b"WARC-Type:resource\r\n", b"\xff\x00\xfe"),
]


@pytest.fixture
def archive(spark, tmp_path):
    return ContentArchive(spark, str(tmp_path / "archive"))


@pytest.fixture
def pages(spark):
    columns = dict(
        zip(["page_id", "url", "html", "digest", "payload"], map(list, zip(*PAGES)))
    )
    return spark.createDataFrame(pa.table(columns))


def test_pages_round_trip_with_one_response_per_payload(
    spark, archive, pages, tmp_path
):
    archive.store_pages(pages)
    write_warc(archive.records(), str(tmp_path / "warc"), records_per_file=2)
    records = read_warc(spark, str(tmp_path / "warc"))

    def expected_row(page_id, _, html, record_type, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return dict(enumerate([page_id, len(payload), digest, record_type, refers_to]))

    assert as_tuples(build_page_index(records).drop("url")) == as_tuples(
        [expected_row(*p) for p in PAGES]
    )
    assert spark.read.parquet(f"{archive.folder}/payloads").count() == 4
    assert records.select(warc_field("WARC-Record-ID")).distinct().count() == len(PAGES)

    num_members = 0
    for compressed in (path.read_bytes() for path in tmp_path.glob("warc/*.warc.gz")):
        while compressed:
            decompressor = zlib.decompressobj(wbits=31)
            assert decompressor.decompress(compressed)[:10] in (b"WARC/1.1\r\n", b"")
            assert decompressor.eof
            compressed = decompressor.unused_data
            num_members = num_members + 1
    assert num_members == len(PAGES) + 1


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_external_records_round_trip_byte_for_byte(spark, archive, tmp_path, pack):
    (tmp_path / "foreign").write_bytes(b"".join(map(pack, EXTERNAL_WARC_RECORDS * 2)))
    archive.store_records(read_warc(spark, str(tmp_path / "foreign")))
    assert spark.read.parquet(f"{archive.folder}/payloads").count() == 2
    write_warc(
        archive.records().coalesce(1).sortWithinPartitions("offset"),
        str(tmp_path / "warc"),
    )
    (output_file,) = tmp_path.glob("warc/*.warc.gz")
    assert gzip.decompress(output_file.read_bytes()) == b"".join(
        EXTERNAL_WARC_RECORDS * 2
    )


def test_corrupted_payload_raises_on_read(spark, archive, pages, tmp_path):
    archive.store_pages(pages.filter("page_id = 1"))
    corrupt_dir = tmp_path / "damaged"
    corrupt_dir.mkdir()
    (corrupt_dir / "heads").symlink_to(f"{archive.folder}/heads")
    digests = pq.read_table(f"{archive.folder}/payloads", columns=["digest"])
    pq.write_table(
        pa.table({"digest": digests["digest"], "payload": [b"?"]}),
        corrupt_dir / "payloads",
    )
    with pytest.raises(PySparkException, match="damaged payload"):
        ContentArchive(spark, str(corrupt_dir)).records().collect()


def test_digest_collision_raises(archive, pages, monkeypatch):
    monkeypatch.setattr(archive_module, "_address", lambda payload: lit(b"same"))
    with pytest.raises(ValueError, match="same digest"):
        archive.store_pages(pages.filter("page_id > 0"))


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "short.warc").write_bytes(EXTERNAL_WARC_RECORDS[2][:-5])
    with pytest.raises(PySparkException, match="short.warc is no valid WARC file"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, archive, pages, tmp_path):
    archive.store_pages(pages.limit(0))
    write_warc(archive.records(), str(tmp_path / "warc"))
    assert build_page_index(read_warc(spark, str(tmp_path / "warc"))).isEmpty()
