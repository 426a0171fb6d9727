"""Tests for writing and reading WARC archives. All pages are synthetic."""

import base64
import hashlib
import io

import pytest
import zstandard

from roundcast.llm import queries, statements
from roundcast.llm.seekable import SeekableReader, SeekableWriter
from roundcast.llm.warc import Archive
from roundcast.llm.warc_records import format_record, parse_records
from tests.compare import assert_same_rows
from tests.llm import corpus

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"


def test_edge_case_pages_round_trip_and_support_random_access(spark, tmp_path):
    originals = [
        (n, f"http://example.org/{n}", corpus.generate_text(n, 100)) for n in range(40)
    ]
    originals += [
        (40, None, "x" * 3_000_000),
        (41, "", WARC_LIKE_PAYLOAD),
        (41, "", WARC_LIKE_PAYLOAD),
        (43, "u", ""),
    ]
    revisits = [
        (None, "http://example.org/a b\r\nX: y", WARC_LIKE_PAYLOAD),
        (42, "u", None),
    ]
    pages = corpus.with_clashing_columns(
        corpus.table(spark, originals + revisits, PAGES_SCHEMA)
    )
    archive = Archive.write(pages, str(tmp_path), frame_bytes=2000, bundle_bytes=2500)
    records = archive.records().collect()
    page_id_by_record_id = {record.record_id: record.page_id for record in records}
    assert_same_rows(
        [
            (r.page_id, r.url, r.payload, page_id_by_record_id.get(r.refers_to))
            for r in records
        ],
        [(page_id, url, html.encode(), None) for page_id, url, html in originals]
        + [
            (None, "http://example.org/a%20b%0D%0AX:%20y", None, 41),
            (42, "u", None, 43),
        ],
    )

    index = archive.index()
    assert index.filter("frame > 0 AND offset > 0").count() > 0
    expected = [record for record in records if record.page_id in range(0, 50, 3)]
    assert_same_rows(archive.fetch(index.filter("page_id % 3 = 0")), expected)

    bundles = [path.read_bytes() for path in tmp_path.glob("bundles/*.warc.zst")]
    stream_reader = zstandard.ZstdDecompressor().stream_reader
    decompressed = stream_reader(b"".join(bundles), read_across_frames=True)
    assert len(bundles) > 4 and len(list(parse_records(decompressed.read()))) == len(
        records
    )


def test_min_revisit_bytes_exempts_small_payloads(spark, tmp_path):
    pages = corpus.table(
        spark, [(n, "u", "ab"[: n % 2 + 1]) for n in range(4)], PAGES_SCHEMA
    )
    records = Archive.write(pages, str(tmp_path), min_revisit_bytes=2).records()
    assert [
        row.page_id for row in records.filter("record_type = 'revisit'").collect()
    ] == [1]


def test_corrupt_data_raises_value_error():
    page = {
        "record_id": "urn:x",
        "page_id": 1,
        "url": "u",
        "payload": b"body",
        "original": None,
    }
    record = format_record(page, "2025-01-01T00:00:00Z")
    bundle = io.BytesIO()
    writer = SeekableWriter(bundle, 100, 3)
    writer.add(record)
    writer.finish()
    assert SeekableReader(bundle).frame(0) == record
    # Deliberately corrupted copies.
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(bundle.getvalue()[:-1]))
    with pytest.raises(ValueError, match="digest"):
        list(parse_records(record.replace(b"body", b"bogy")))
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records(record[:-6]))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        Archive.write(corpus.table(spark, [], PAGES_SCHEMA), str(tmp_path))
        .records()
        .collect()
        == []
    )


def test_query_matches_reference_sql_and_payload_digests(spark, small_folder):
    actual = queries.archived_pages(spark, small_folder)
    corpus.assert_matches_sql(actual, statements.RECORD_TYPES_SQL, small_folder)
    assert dict(actual.select("page_id", "payload_digest").collect()) == {
        page.page_id: base64.b32encode(
            hashlib.sha1(page.html.encode()).digest()
        ).decode()
        for page in queries.read_table(spark, small_folder, "pages").collect()
    }
