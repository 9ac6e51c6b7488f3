"""Tests for WARC record formatting, indexing and range reads, using synthetic pages."""

import gzip
import re
from hashlib import sha256
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import lit

from fleetwake.llm import warc
from fleetwake.llm.queries import warc_round_trip
from fleetwake.llm.queries_sql import WARC_ROUND_TRIP
from fleetwake.llm.warc import coalesce_ranges, read_index, read_warc, write_warc
from fleetwake.session import create_local_df
from tests.llm.corpus import CLASHING_COLUMNS, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED, SMALL = "é" * 50, "x" * 99
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"

# Each input page is paired with its expected (URL, record type, original page ID).
PAGES = [
    ((5, "http://a.example/5", SHARED), ("http://a.example/5", "revisit", 0)),
    ((0, "http://a.example/0", SHARED), ("http://a.example/0", "response", None)),
    ((0, "http://a.example/0", SHARED), ("http://a.example/0", "response", None)),
    ((0, "http://b.example/0", SHARED), ("http://b.example/0", "revisit", 0)),
    ((None, None, SHARED), (None, "revisit", 0)),
    ((6, "/é\r\nX: 1", SMALL), ("/%C3%A9%0D%0AX:%201", "response", None)),
    ((7, "", SMALL), ("", "response", None)),
    ((8, None, None), (None, "response", None)),
    ((9, None, ""), (None, "response", None)),
    ((10, None, FAKE_WARC_RECORD), (None, "response", None)),
    ((11, None, generate_text("long", 100_000) * 9), (None, "response", None)),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> str:
    pages_df = create_local_df(
        spark, [page for page, _ in PAGES], PAGE_SCHEMA
    ).coalesce(2)
    path = str(tmp_path_factory.mktemp("warc") / "archives")
    write_warc(
        pages_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra"))), path
    )
    return path


def test_round_trip_preserves_all_pages_and_payloads(spark, archives):
    expected = [
        (
            page_id,
            url,
            sha256(payload := (html or "").encode()).hexdigest(),
            record_type,
            original_id,
            payload,
        )
        for (page_id, _, html), (url, record_type, original_id) in PAGES
    ]
    assert_rows_equal(read_warc(read_index(spark, archives), archives), expected)


def test_revisit_resolves_payload_from_filtered_out_response(spark, archives):
    filtered_index_df = read_index(spark, archives).filter("url = 'http://a.example/5'")
    records_df = read_warc(filtered_index_df, archives)
    assert collect_sorted_rows(records_df.select("page_id", "payload")) == [
        (5, SHARED.encode())
    ]


def test_index_covers_archives_with_contiguous_well_formed_records(spark, archives):
    end_offsets = {}
    record_ids = set()
    referenced_ids = set()
    for entry in read_index(spark, archives).orderBy("file", "offset").collect():
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        gzip_member = Path(archives, entry.file).read_bytes()[
            entry.offset : end_offsets[entry.file]
        ]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert (
            block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )
        assert entry.record_type == "response" or SHARED.encode() not in block
        record_ids.update(re.findall(rb"WARC-Record-ID: (\S+)", header))
        referenced_ids.update(re.findall(rb"WARC-Refers-To: (\S+)", header))
    assert end_offsets == {
        file.name: file.stat().st_size for file in Path(archives).glob("*.warc.gz")
    }
    assert len(referenced_ids) == 1 and referenced_ids < record_ids


def test_coalesces_nearby_ranges_up_to_max_read_size(monkeypatch):
    monkeypatch.setattr(warc, "MAX_GAP_BYTES", 5)
    monkeypatch.setattr(warc, "MAX_READ_BYTES", 40)
    groups = coalesce_ranges(
        {"offset": offset, "length": 10} for offset in (0, 15, 25, 35, 51)
    )
    assert [[byte_range["offset"] for byte_range in group] for group in groups] == [
        [0, 15, 25],
        [35],
        [51],
    ]


def test_rejects_payload_with_digest_mismatch():
    page = dict(
        page_id=1, url=None, original=None, payload=b"a", payload_digest="00" * 32
    )
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(warc.format_record(page, "2025-03-03T00:00:00Z"))


def test_warc_round_trip_matches_reference_sql(spark, tmp_path):
    rows = [
        (i, f"u{i}", [SHARED, SMALL, None, generate_text(i, 40)][i % 4])
        for i in range(40, 0, -1)
    ]
    create_local_df(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        expected = connection.sql(WARC_ROUND_TRIP).fetchall()
    assert_rows_equal(warc_round_trip(spark, str(tmp_path)), expected)
