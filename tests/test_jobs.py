from pathlib import Path
from unittest import mock

import pytest

from plaudit.jobs.approval import open_review_table, run_approval_job
from plaudit.jobs.backlog import load_pending_dumps
from plaudit.jobs.convert import convert_dump
from plaudit.jobs.incremental import open_incremental_approval
from plaudit.jobs.publish import publish_table
from plaudit.jobs.sentiment import label_dump, run_sentiment_job
from plaudit.jobs.sync import SyncAction
from plaudit.jobs.upkeep import relabel_changed, recompute_approval, store_labels
from plaudit.sources.exports import read_export, read_parquet_export
from plaudit.sources.tables import Table
from tests.helpers import (
    HEADER,
    Crash,
    assert_rows,
    crash_before_publishing,
    make_review_updates,
    line,
    plan_of,
    make_reviews,
    rows_scanned_by,
    write_lines,
)

# Synthetic dumps. The first has duplicate rows for key 2; in the second, b.txt holds the latest record for that key.
FIRST_DUMP = [
    HEADER,
    line(row_index=1, review="Great fun"),
    line(row_index=2, review="Boring", recommended=False),
    line(row_index=2, app_id="010", review="", recommended=False, lang="french"),
    line(row_index=3, review='"Good, cheap"'),
]
SECOND_DUMP = {
    "a.txt": [
        line(row_index=2, review="lost"),
        line(row_index=4, app_id=20, review="Mess", lang="german"),
    ],
    "b.txt": [
        line(row_index=2, review="lost too"),
        line(row_index=2, review="Great now", lang="polish"),
        "",
    ],
}


@pytest.fixture
def inbox(tmp_path):
    write_lines(tmp_path / "inbox" / "dump_no=0" / "a.txt", FIRST_DUMP)
    for name, lines in SECOND_DUMP.items():
        write_lines(tmp_path / "inbox" / "dump_no=1" / name, lines)
    for dump_dir in (tmp_path / "inbox").iterdir():
        (dump_dir / "_SUCCESS").touch()
    return str(tmp_path / "inbox")


@pytest.fixture
def table(spark, tmp_path):
    return open_review_table(spark, str(tmp_path / "table"))


def test_approval_job_creates_merges_and_supports_recompute(
    spark, inbox, table, capsys
):
    def read_stored():
        return table.read().select("row_index", "lang", "review", "percentage_liked")

    assert (
        run_approval_job(spark, f"{inbox}/dump_no=0", table.path) == SyncAction.CREATE
    )
    assert "percentage_liked" in capsys.readouterr().out
    unchanged = (1, "english", "Great fun", 100 / 3)
    assert_rows(
        read_stored(),
        [unchanged, (2, "english", "Boring", 100 / 3), (2, "french", "", 100 / 3)],
    )

    upserted = [
        (2, "english", "Great now", 100.0),
        (2, "french", "Great now", 100.0),
        (4, "german", "Mess", 100.0),
    ]
    for _ in range(2):
        assert (
            run_approval_job(spark, f"{inbox}/dump_no=1", table.path)
            == SyncAction.MERGE
        )
        assert_rows(read_stored(), [unchanged, *upserted])

    recompute_approval(table)
    assert_rows(read_stored(), [(1, "english", "Great fun", 100.0), *upserted])


def test_corrupt_table_raises_instead_of_triggering_initial_load(spark, inbox, table):
    run_approval_job(spark, f"{inbox}/dump_no=0", table.path)
    for file in Path(table.path).rglob("*.parquet"):
        file.write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="(?i)parquet"):
        run_approval_job(spark, f"{inbox}/dump_no=1", table.path)
    assert table.loads() == [-1]


def test_sentiment_job_preserves_stored_labels_and_exports_latest_dump(
    spark, inbox, table, model_dir, tmp_path
):
    export_dir = str(tmp_path / "export")
    actions = [
        run_sentiment_job(
            spark, f"{inbox}/dump_no={n}", model_dir, table.path, export_dir
        )
        for n in (0, 1)
    ]
    assert actions == [SyncAction.CREATE, SyncAction.MERGE]

    columns = ["row_index", "review", "predicted_sentiment"]
    assert_rows(
        table.read().select(columns),
        [
            (1, "Great fun", "positive"),
            (2, "Great now", "negative"),
            (2, "Great now", None),
            (4, "Mess", "negative"),
        ],
    )
    assert_rows(
        read_export(spark, export_dir, table.read().schema).select(columns),
        [
            (2, "lost", "neutral"),
            (2, "lost too", "neutral"),
            (2, "Great now", "positive"),
            (4, "Mess", "negative"),
        ],
    )


@pytest.mark.parametrize("quoted", [False, True])
def test_labelling_preserves_duplicate_lines_and_ignores_key(
    spark, model_dir, tmp_path, quoted
):
    for name in ("a.txt", "b.txt"):
        write_lines(
            tmp_path / name, [line(row_index="n/a", review="Boring")] * 30 + [HEADER]
        )
    labelled_df = label_dump(spark, str(tmp_path), model_dir, quoted)
    assert_rows(labelled_df.select("predicted_sentiment"), [("negative",)] * 60)


@pytest.mark.parametrize("stop_before", ["table", "ledger"])
def test_backlog_resumes_after_crash(spark, inbox, table, tmp_path, stop_before):
    ledger = Table(spark, str(tmp_path / "ledger"))
    with crash_before_publishing(stop_before, load=1), pytest.raises(Crash):
        load_pending_dumps(spark, inbox, table, ledger)
    assert table.read().count() == {"table": 3, "ledger": 4}[stop_before]

    assert load_pending_dumps(spark, inbox, table, ledger) == [1]
    assert load_pending_dumps(spark, inbox, table, ledger) == []
    assert_rows(
        ledger.read(), [(0, "create", 5, 3, 3, 0, 3), (1, "merge", 5, 4, 1, 2, 4)]
    )
    assert table.read().count() == 4


def test_backlog_waits_for_incomplete_upload_and_tolerates_manual_loads(
    spark, inbox, table, tmp_path
):
    ledger = Table(spark, str(tmp_path / "ledger"))
    incomplete_dump = Path(inbox, "dump_no=2")
    next_dump = Path(inbox, "dump_no=3")
    write_lines(incomplete_dump / "a.txt", [line(row_index=5)])
    write_lines(next_dump / "a.txt", [line(row_index=7)])
    (next_dump / "_SUCCESS").touch()
    assert load_pending_dumps(spark, inbox, table, ledger) == [0, 1]

    run_approval_job(
        spark, write_lines(tmp_path / "by hand.txt", [line(row_index=9)]), table.path
    )
    write_lines(incomplete_dump / "b.txt", [line(row_index=6)])
    (incomplete_dump / "_SUCCESS").touch()
    assert load_pending_dumps(spark, inbox, table, ledger) == [2, 3]
    assert sorted(row.row_index for row in table.read().collect()) == [
        1,
        2,
        2,
        4,
        5,
        6,
        7,
        9,
    ]
    assert_rows(
        ledger.read().filter("dump_no > 1").select("rows_inserted", "table_rows"),
        [(2, 7), (1, 8)],
    )


def test_quote_aware_parsing_preserves_reviews_with_commas(spark, inbox, table):
    for dump_no in (0, 1):
        run_approval_job(spark, f"{inbox}/dump_no={dump_no}", table.path, quoted=True)
    assert_rows(
        table.read().filter("row_index IN (2, 3)").select("review", "percentage_liked"),
        [("Good, cheap", 50.0), ("Great now", 100.0), ("Great now", 100.0)],
    )


def test_conversion_stores_quarantines_or_skips_each_record(spark, table, tmp_path):
    lines = [
        HEADER,
        line(review='"two\n\nparts"', votes_helpful="many"),
        "",
        HEADER,
        '9,"cut\nshort"',
        line() + ",",
    ]
    quarantine = str(tmp_path / "quarantine")
    stored_df = convert_dump(
        spark, write_lines(tmp_path / "dump.csv", lines), table.path, quarantine
    )
    assert_rows(
        stored_df.select("file_name", "review", "votes_helpful"),
        [("dump.csv", "two\n\nparts", None)],
    )
    assert_rows(
        Table(spark, quarantine).read(),
        [("dump.csv", '9,"cut\nshort"', 2), ("dump.csv", line() + ",", 24)],
    )


def test_incremental_counts_recover_from_crash_and_are_idempotent(spark, tmp_path):
    approval = open_incremental_approval(spark, str(tmp_path))
    approval.start(make_reviews(spark, [{}, {"app_id": 20}]))
    batch = make_review_updates(
        spark,
        [{"row_index": 1, "recommended": False}, {"row_index": 9, "recommended": None}],
    )
    with crash_before_publishing("totals", load=1), pytest.raises(Crash):
        approval.apply_batches(batch)
    with pytest.raises(RuntimeError, match="load 1 was interrupted"):
        approval.apply(batch, load=2)
    for _ in range(2):
        approval.apply_batches(batch)
        assert_rows(approval.read(), [(10, 3, 1, 1, 50.0)])


def test_relabelling_writes_only_changed_texts(spark, table, model):
    store_labels(
        table,
        make_reviews(spark, [{"review": "Great"}, {"review": None}, {"review": None}]),
        model,
    )
    texts = [(0, "Boring"), (0, "Great"), (1, None), (2, ""), (3, "Mess")]
    updates = make_review_updates(
        spark, [{"row_index": key, "review": text} for key, text in texts]
    )
    assert_rows(
        relabel_changed(table, updates, model),
        [(2, "edited", None, None), (3, "new", None, "negative")],
    )
    assert spark.read.parquet(table.live_paths()[-1]).count() == 2
    assert_rows(
        table.read().drop("text_digest"),
        [(0, "positive"), (1, None), (2, None), (3, "negative")],
    )
    assert relabel_changed(table, updates, model).isEmpty()


@pytest.mark.parametrize(
    "parquet, csv",
    [("out", "out/"), ("out", "out/csv"), ("table/out", "csv"), ("out/..", "csv")],
)
def test_publish_rejects_output_paths_overlapping_each_other_or_table(
    spark, table, tmp_path, parquet, csv
):
    table.create(make_reviews(spark, [{}]))
    with pytest.raises(ValueError, match="overlaps"):
        publish_table(table, "published", f"{tmp_path}/{parquet}", f"{tmp_path}/{csv}")
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_publish_allows_sibling_paths_of_table(spark, table):
    table.create(make_reviews(spark, [{}, {}]))
    published = publish_table(
        table, "published", f"{table.path}-parquet", f"{table.path}-csv"
    )
    assert (
        spark.read.parquet(published.parquet).count()
        == spark.table("published").count()
        == 2
    )


def test_publish_computes_table_snapshot_once(spark, table, tmp_path):
    table.create(make_reviews(spark, [{}] * 10))
    table.put(make_reviews(spark, [{"review": "Edited"}] * 4), load=1)
    with mock.patch("plaudit.jobs.publish.export_csv") as mock_export:
        publish_table(table, "published", f"{tmp_path}/parquet", f"{tmp_path}/csv")
    exported_df = mock_export.call_args.args[0]
    assert rows_scanned_by(exported_df) == 10
    assert "Join" not in plan_of(exported_df)


@pytest.mark.parametrize("folder", ["parquet", "_out [1]{a,b}*?\\x"])
def test_publish_round_trips_null_and_duplicate_keys_special_text_and_empty_table(
    spark, table, tmp_path, folder
):
    def assert_published(overrides):
        published = publish_table(
            table, "published", f"{tmp_path}/{folder}", f"{tmp_path}/csv"
        )
        expected = make_reviews(spark, overrides)
        assert_rows(spark.table("published"), expected.collect())
        assert_rows(
            read_parquet_export(spark, published.parquet, expected.schema),
            expected.collect(),
        )
        assert_rows(
            read_export(spark, published.csv, expected.schema), expected.collect()
        )

    table.create(make_reviews(spark, []))
    assert_published([])
    edge_cases = [
        {"row_index": key, "review": text}
        for key in (None, 1)
        for text in (None, "", "", ' "a",\r\nb')
    ]
    table.put(make_reviews(spark, [{"row_index": 1}]), load=1)
    table.put(make_reviews(spark, edge_cases), load=2)
    assert_published(edge_cases)


def test_export_path_inside_dump_is_rejected_before_any_write(
    spark, inbox, table, model_dir
):
    dump_dir = f"{inbox}/dump_no=0"
    with pytest.raises(ValueError, match="overlaps"):
        run_sentiment_job(
            spark, dump_dir, model_dir, table.path, f"{dump_dir}/labelled"
        )
    assert not table.exists() and not Path(dump_dir, "labelled").exists()
