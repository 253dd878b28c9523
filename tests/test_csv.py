import csv
import io
import math
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plaudit.operators import csv_records as records_module
from plaudit.operators.csv_records import parse_csv_records
from plaudit.schema import REVIEW_SCHEMA
from plaudit.sources.dumps import DUMP_ORDER, read_csv, read_lines, read_records
from plaudit.sources.exports import export_csv, read_export
from tests.helpers import HEADER, assert_rows, make_df, line, make_reviews, write_lines

RECORDS_STRATEGY = st.lists(
    st.lists(st.text('ab,"\n\\ é', max_size=8), min_size=2, max_size=4),
    min_size=1,
    max_size=25,
)


def as_csv_lines(records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue().split("\n")[:-1]


def parse_csv_files(spark, files, lines_per_chunk):
    rows = [
        (name, line_id, text)
        for name, lines in files.items()
        for line_id, text in enumerate(lines)
    ]
    lines = make_df(
        spark, rows[::-1], "file_name string, line_id bigint, line_text string"
    )
    return parse_csv_records(lines, lines_per_chunk=lines_per_chunk)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    files=st.lists(RECORDS_STRATEGY, min_size=8, max_size=8),
    lines_per_chunk=st.sampled_from([1, 2, 3, 7]),
)
def test_csv_writer_records_round_trip(spark, files, lines_per_chunk):
    actual = parse_csv_files(
        spark,
        {str(n): as_csv_lines(records) for n, records in enumerate(files)},
        lines_per_chunk,
    )
    expected = [
        (str(n), record) for n, records in enumerate(files) for record in records
    ]
    assert_rows(actual.select("file_name", "fields"), expected)


def test_single_file_is_read_across_multiple_partitions(spark, configure, tmp_path):
    records = [[str(n), 'a "long",\n\nreview\n' * (n % 9), "end"] for n in range(300)]
    path = write_lines(tmp_path / "dump.csv", as_csv_lines(records))
    configure("spark.sql.files.maxPartitionBytes", "1000")
    assert read_lines(spark, path).rdd.getNumPartitions() > 20
    actual = read_records(spark, path).orderBy(*DUMP_ORDER).collect()
    assert [(row.file_name, row.fields) for row in actual] == [
        ("dump.csv", record) for record in records
    ]
    assert len({(row.line_no, row.record_no) for row in actual}) == len(records)


def test_record_can_span_part_files(spark, tmp_path):
    write_lines(tmp_path / "file_name=007" / "piece-1", ['1,"first'])
    write_lines(tmp_path / "file_name=007" / "piece-2", ['second",2'])
    records = read_records(spark, str(tmp_path))
    assert_rows(
        records.select("file_name", "fields"), [("007", ["1", "first\nsecond", "2"])]
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 100])
def test_parser_recovers_records_after_unbalanced_quotes(spark, lines_per_chunk):
    # Synthetic examples of malformed quoting.
    files = {
        "inside a field": ['1,a 5" disk', '2,"two', 'lines"', "3,plain"],
        "never closed": ['1,"open', "2,plain", "3,plain"],
        "closed by another": ['1,"open', '2,"quoted"', '3,"a,b"'],
    }
    assert_rows(
        parse_csv_files(spark, files, lines_per_chunk).select("file_name", "raw_text"),
        [
            *(
                ("inside a field", text)
                for text in ['1,a 5" disk', '2,"two\nlines"', "3,plain"]
            ),
            *(("never closed", text) for text in files["never closed"]),
            *(
                ("closed by another", text)
                for text in ['1,"open\n2,"quoted"', '3,"a,b"']
            ),
        ],
    )


def test_large_record_is_parsed_or_rejected_without_truncation(spark, monkeypatch):
    lines = ['0,"open', *(f"{n},plain" for n in range(1, 20)), '20,closed"']
    assert_rows(
        parse_csv_files(spark, {"f": lines}, 2).select("raw_text"),
        [("\n".join(lines),)],
    )

    monkeypatch.setattr(records_module, "LARGEST_RECORD_BYTES", 30)
    with pytest.raises(
        Exception, match="huge.csv has a record too large to hold, from near byte 0"
    ):
        parse_csv_files(spark, {"huge.csv": lines}, 2).collect()
    unclosed_quote_lines = lines[:-1]
    assert_rows(
        parse_csv_files(spark, {"f": unclosed_quote_lines}, 2).select("raw_text"),
        [(text,) for text in unclosed_quote_lines],
    )


def test_declared_types_are_applied_to_csv_records(spark, tmp_path):
    lines = [
        HEADER,
        line(review='"Good, ""cheap""\nfun"', recommended="yes"),
        "",
        line(review=""),
        line(app_id="x"),
    ]
    typed_df = read_csv(spark, write_lines(tmp_path / "dump.csv", lines))
    assert_rows(
        typed_df,
        [
            (10, "Orbit", 501, review, True, 3, 2, True, 120.0)
            for review in ['Good, "cheap"\nfun', ""]
        ],
    )


def test_export_round_trip_is_lossless(spark, tmp_path):
    texts = [None, "", "null", " a ", "\r", "a\r\nb", "\n\n", "\t", "\0", "𝐠"]
    texts += ['"', '""', ' "a" ', "\\", '\\"', "a,b", "#"]
    playtimes = [math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2, None]
    overrides = [{"review": text, "app_name": text} for text in texts] + [
        {"author_last_played": p} for p in playtimes
    ]
    reviews = make_reviews(spark, overrides)
    export_dir = export_csv(reviews, str(tmp_path / "export"))
    assert {
        file.read_text().partition("\n")[0] for file in Path(export_dir).glob("*.csv")
    } == {HEADER}
    restored = read_export(spark, str(tmp_path / "export"), REVIEW_SCHEMA)
    assert restored.count() == len(overrides)
    assert reviews.exceptAll(restored).isEmpty()


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    path = str(tmp_path / "export")
    export_csv(spark.range(5), f"file://{path}/")
    assert export_csv(spark.range(2), path) == path
    with pytest.raises(Exception, match="disk full"):
        export_csv(spark.range(1).filter(F.raise_error("disk full").isNull()), path)
    assert_rows(spark.read.csv(path, "id bigint", header=True), [(0,), (1,)])


def test_export_does_not_overwrite_unmanaged_files(spark, tmp_path, caplog):
    unmanaged_file = Path(
        write_lines(tmp_path / "export" / "part-00000.csv", ["id", "7"])
    )
    export_dir = export_csv(spark.range(2), str(unmanaged_file.parent))
    assert export_dir == f"{unmanaged_file.parent}.1"
    assert "did not write" in caplog.text
    assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]
    assert_rows(read_export(spark, export_dir, "id bigint"), [(0,), (1,)])
