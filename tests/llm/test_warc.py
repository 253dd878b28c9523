import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from plaudit.llm.warc_reader import read_warc
from plaudit.llm.warc_writer import write_warc
from tests.llm.helpers import make_df_with_extra_columns


def make_warc_record(payload, extra_headers=b""):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (extra_headers, len(payload), payload)
    )


# Synthetic payloads with false record boundaries: nested archives, and a record that ends at its enclosing record's boundary.
NESTED_RECORDS = (
    make_warc_record(b"one") + make_warc_record(make_warc_record(b"two")) * 12
)
RECORD_WITHOUT_TERMINATOR = make_warc_record(b"ends where its host does")[:-4]


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    long_page = "é😀" * 100_000
    cases = [
        (1, "http://a.example/", "same page", None),
        (2, "http://b.example/\r\nContent-Length: 1", "same page", 1),
        (2, "http://b.example/\r\nContent-Length: 1", "same page", 1),
        (3, None, None, None),
        (4, "http://c.example/" + "x" * 200_000, "", None),
        (5, "http://d.example/", NESTED_RECORDS.decode(), None),
        (6, "http://e.example/", long_page, None),
        (7, "http://f.example/", long_page, 6),
        (None, "http://g.example/", "same page", None),
    ]
    pages = make_df_with_extra_columns(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    output_dir = str(tmp_path / "crawl of may")
    write_warc(
        pages,
        output_dir,
        min_revisit_bytes=1,
        captured=datetime(2024, 5, 1, tzinfo=UTC),
    )
    rows = sorted(
        read_warc(spark, output_dir, 150_000).collect(),
        key=lambda row: row.headers.get("warc-page-id", "none"),
    )

    assert len(rows) == len(cases)
    record_ids = {
        case[0]: row.headers["warc-record-id"] for case, row in zip(cases, rows)
    }
    for (_, _, html, original_id), row in zip(cases, rows):
        payload = (html or "").encode()
        assert row.headers["warc-type"] == ("revisit" if original_id else "response")
        assert row.headers.get("warc-refers-to") == (
            original_id and record_ids[original_id]
        )
        assert (
            row.headers["warc-payload-digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert row.headers["warc-date"] == "2024-05-01T00:00:00Z"
        assert row.http_head.endswith(f"Content-Length: {len(payload)}")
        assert row.payload == (b"" if original_id else payload)


@pytest.mark.parametrize("range_bytes", [257, 1_000_000])
def test_reads_only_top_level_records(spark, tmp_path, range_bytes):
    payloads = [
        b"",
        NESTED_RECORDS,
        RECORD_WITHOUT_TERMINATOR,
        bytes(range(256)),
        b"WARC/1.1\r\n" * 30,
        *(b"%d" % n for n in range(25)),
    ]
    records = [
        make_warc_record(payload, b"Note: folded\r\n\tvalue\r\nNote: again\r\n")
        for payload in payloads
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(records))
    (tmp_path / "second.warc").write_bytes(records[2])
    (tmp_path / "empty.warc").touch()
    rows = sorted(
        read_warc(spark, str(tmp_path), range_bytes).collect(),
        key=lambda row: (row.file, row.offset),
    )
    assert [row.payload for row in rows] == [*payloads, RECORD_WITHOUT_TERMINATOR]
    assert [row.offset for row in rows] == [
        sum(map(len, records[:n])) for n in range(len(records))
    ] + [0]
    assert {row.headers["note"] for row in rows} == {"folded value, again"}


def test_consecutive_false_headers_are_scanned_once(spark, tmp_path):
    # Synthetic input: each line is a header field of every earlier candidate record and also starts a new candidate.
    false_headers = b"Note: WARC/1.1\r\n" * 100_000
    payloads = [
        false_headers,
        false_headers + b"Content-Length: 0\r\n" + false_headers,
        b"last",
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(
            make_warc_record(payload, b"Note: WARC/1.0\r\n") for payload in payloads
        )
    )
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    ] == payloads


def test_nested_gzip_members_are_not_parsed_as_records(spark, tmp_path):
    payloads = [
        b"first",
        gzip.compress(make_warc_record(b"inner")) * 9,
        bytes(200_000),
        b"last",
    ]
    # Compression level 0 stores the nested gzip members verbatim in the outer file.
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip.compress(make_warc_record(payload), 0) for payload in payloads)
    )
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), 70_000).orderBy("offset").collect()
    ] == payloads


def test_truncated_file_raises_error_with_file_name_and_offset(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(b"cut short")[:-7]
    )
    with pytest.raises(
        PythonException,
        match=f"cut.warc has no whole WARC record at offset {len(make_warc_record(b'whole'))}",
    ):
        read_warc(spark, str(tmp_path)).collect()
