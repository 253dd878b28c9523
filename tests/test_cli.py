from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plaudit.cli import COMMANDS, UPDATE_JOBS, main, discover_reports
from plaudit.sources.tables import Table
from plaudit.streaming.ingest import DumpIngest
from tests.helpers import HEADER, assert_rows, make_review_updates, line, write_lines

pytestmark = pytest.mark.usefixtures("spark")

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_raw_dump_train_label_export_and_publish_end_to_end(tmp_path, capsys):
    lines = [line(review="Splendid"), line(review="Dreadful", recommended=False)] * 5
    dump_path = write_lines(tmp_path / "dump.txt", lines)
    table_path = str(tmp_path / "table")
    model_path = str(tmp_path / "model")
    main(["approval", dump_path, table_path])
    main(["train", table_path, model_path])
    capsys.readouterr()
    main(
        [
            "label",
            write_lines(tmp_path / "new.txt", [line(review="Dredful")]),
            model_path,
        ]
    )
    assert "negative" in capsys.readouterr().out

    main(["export", table_path, str(tmp_path / "export")])
    assert list(Path(capsys.readouterr().out.strip()).glob("*.csv"))
    main(["publish", table_path, str(tmp_path / "parquet"), str(tmp_path / "export")])
    assert pq.read_table(tmp_path / "parquet").num_rows == len(lines)


def test_reports_and_sql_run_on_converted_dump(spark, tmp_path, capsys):
    lines = [
        HEADER,
        line(),
        line(recommended=False),
        line(row_index=2, author_id="anon"),
        line(row_index="n/a"),
    ]
    table_path, quarantine_path, data_dir, output_path = (
        str(tmp_path / name) for name in ("table", "quarantine", "data", "out")
    )
    main(
        [
            "convert",
            write_lines(tmp_path / "dump.csv", lines),
            table_path,
            quarantine_path,
            "--data_dir",
            data_dir,
        ]
    )
    main(["report", "app_approval_summary", data_dir, "--output", output_path])
    assert_rows(spark.read.parquet(output_path), [(10, 1, 1, 50.0)])
    main(["sql", "SELECT sum(author_id) + 1 FROM reviews", data_dir])
    assert "90000000000000002" in capsys.readouterr().out


def test_consolidate_keeps_records_from_latest_dump(spark, tmp_path):
    for dump_no in (2, 10):
        write_lines(
            tmp_path / f"dump_no={dump_no}" / "a.csv",
            [line(review=f'"dump, {dump_no}"')],
        )
        (tmp_path / f"dump_no={dump_no}" / "_SUCCESS").touch()
    main(["consolidate", str(tmp_path), str(tmp_path / "data")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "data" / "reviews.parquet")).select("review"),
        [("dump, 10",)],
    )


def test_report_writes_parquet_output(spark, awkward_dir, tmp_path):
    main(
        [
            "report",
            "app_approval_summary",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "percentage_liked" in spark.read.parquet(str(tmp_path / "out")).columns


def test_raw_files_are_ingested_as_a_stream(spark, tmp_path):
    write_lines(tmp_path / "inbox" / "monday.txt", [HEADER, line()])
    main(["stream-ingest", str(tmp_path / "inbox"), str(tmp_path / "job")])
    assert_rows(
        DumpIngest(spark, str(tmp_path / "job")).read().select("file_name", "app_id"),
        [("monday.txt", 10)],
    )


@pytest.mark.parametrize("job", UPDATE_JOBS)
def test_review_updates_are_processed_as_a_stream(spark, awkward_dir, tmp_path, job):
    make_review_updates(spark, [{"row_index": 1000}]).write.parquet(
        str(tmp_path / "inbox" / "monday")
    )
    main(
        [
            "stream-deliveries",
            job,
            awkward_dir,
            str(tmp_path / "inbox"),
            str(tmp_path / "job"),
        ]
    )
    output_table = {
        "upsert": "reviews",
        "approval": "rows",
        "flips": "verdicts",
        "enrichment": "enriched",
    }[job]
    assert (
        Table(spark, str(tmp_path / "job" / output_table), ["row_index"])
        .read()
        .filter("row_index = 1000")
        .count()
        == 1
    )


def test_unknown_report_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "anywhere"])
    assert "app_approval_summary" in capsys.readouterr().err


def test_readme_lists_every_command_and_report():
    assert not [
        name for name in [*COMMANDS, *discover_reports()] if f"`{name}" not in README
    ]


def test_readme_python_example_runs(spark, model_dir, tmp_path, capsys):
    example = README.partition("```python\n")[2].partition("```")[0]
    dump_path = write_lines(tmp_path / "monday", [line(review="Boring")])
    exec(
        example.replace("dumps/monday", dump_path).replace("models/english", model_dir),
        {"spark": spark},
    )
    assert "negative" in capsys.readouterr().out
