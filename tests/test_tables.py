from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from plaudit.operators.lookup import Lookup
from plaudit.sources.files import Folder
from plaudit.sources.tables import Table
from plaudit.sources.versions import UnreadableTableError
from tests.helpers import assert_rows, make_df, rows_scanned_by


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "k bigint, v string")


def test_later_loads_replace_all_rows_with_matching_keys(spark, path, rows):
    table = Table(spark, path, ["k"])
    assert not table.exists()
    table.put(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")), load=0)
    table.put(rows((1, "e"), (3, "f"), (None, "g")), load=4)
    table.put(rows((3, "h"), (3, "i")).select("v", "k"), load=2)

    reopened = Table(spark, path, ["k"])
    assert reopened.loads() == [0, 4, 2]
    assert_rows(
        reopened.read(),
        [(1, "e"), (2, "c"), (3, "h"), (3, "i"), (None, "d"), (None, "g")],
    )
    assert_rows(
        reopened.read(before=2),
        [(1, "e"), (2, "c"), (3, "f"), (None, "d"), (None, "g")],
    )


def test_unkeyed_table_appends_each_load_once(spark, path, rows):
    table = Table(spark, path)
    for load_id in (1, 2, 2, 1):
        table.put(rows((1, "a")), load_id)
    table.put(rows(), 3)
    assert_rows(table.read(), [(1, "a"), (1, "a")])


def test_create_fails_if_table_exists(spark, path, rows):
    Table(spark, path).create(rows((1, "a")))
    with pytest.raises(FileExistsError):
        Table(spark, path).create(rows((2, "b")))


@pytest.mark.parametrize("earlier", [[], [(1, "a")]], ids=["first load", "later load"])
def test_failed_load_is_not_committed_and_can_be_retried(spark, path, rows, earlier):
    table = Table(spark, path, ["k"])
    if earlier:
        table.create(rows(*earlier))

    def fail_audit(written_df):
        raise ValueError(f"vetoed {written_df.count()} row")

    with pytest.raises(ValueError, match="vetoed 1 row"):
        Table(spark, path, ["k"], audit=fail_audit).put(rows((1, "lost")), load=1)
    assert 1 not in table.loads()
    table.put(rows((2, "b")), load=1)
    assert_rows(table.read(), [*earlier, (2, "b")])


def test_small_loads_are_compacted_without_rewriting_full_snapshot(spark, path, rows):
    table = Table(spark, path, ["k"], max_changes=3)
    table.create(rows((-1, "untouched"), (0, "first")))
    for load_id in range(1, 11):
        table.put(rows((load_id % 4 or None, str(load_id))), load_id)
    expected = [
        (-1, "untouched"),
        (0, "first"),
        (1, "9"),
        (2, "10"),
        (3, "7"),
        (None, "4"),
        (None, "8"),
    ]

    reopened = Table(spark, path, ["k"])
    assert len(list(Path(path).glob("*/*-full"))) == 1
    assert len(reopened.live_paths()) == 3
    assert reopened.loads() == list(range(11))
    assert_rows(reopened.read(), expected)
    assert_rows(
        reopened.read(before=3), [(-1, "untouched"), (0, "first"), (1, "1"), (2, "2")]
    )

    table.compact()
    (snapshot_path,) = reopened.live_paths()
    assert_rows(spark.read.parquet(snapshot_path), expected)


def test_sole_writer_caches_version_listing(spark, path, rows, monkeypatch):
    table = Table(spark, path, ["k"], max_changes=2, sole_writer=True)
    table.create(rows((1, "a")))
    monkeypatch.delattr(Folder, "_paths")
    for load_id in (1, 2):
        table.put(rows((load_id, "b")), load_id)
    assert_rows(table.read(), [(1, "b"), (2, "b")])


def test_appended_loads_are_compacted(spark, path, rows):
    table = Table(spark, path, max_changes=2)
    for load_id in range(3):
        table.put(rows((1, "a")), load_id)
    assert len(table.live_paths()) == 2
    assert_rows(table.read(), [(1, "a")] * 3)


def test_load_with_mismatched_schema_is_rejected(spark, path, rows):
    table = Table(spark, path, ["k"])
    table.create(rows((1, "a")))
    with pytest.raises(ValueError, match="expected"):
        table.put(rows((1, "a")).selectExpr("int(k) AS k", "v"), load=1)


def test_keyed_table_cannot_be_read_without_key(spark, path, rows):
    for load_id in range(2):
        Table(spark, path, ["k"]).put(rows((1, "a")), load_id)
    with pytest.raises(UnreadableTableError, match="key"):
        Table(spark, path).read()


def test_exists_raises_for_non_table_directory(spark, path):
    Path(path).mkdir()
    with pytest.raises(UnreadableTableError):
        Table(spark, path).exists()


def test_parquet_read_of_table_root_fails_instead_of_mixing_versions(spark, path, rows):
    Table(spark, path).create(rows((1, "a")))
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)


@pytest.mark.parametrize(
    "keys, files", [([1000, 1999], 1), ([5000, 6000], 0), ([None], 0), ([0, 3999], 4)]
)
def test_matching_skips_files_outside_key_range(spark, path, rows, keys, files):
    table = Table(spark, path, ["k"])
    table.create(spark.range(4000, numPartitions=4).selectExpr("id AS k", "'old' AS v"))
    table.put(rows((1999, "new")), load=1)
    matched_df = table.matching(
        Lookup(make_df(spark, [(key,) for key in keys], "k int"), "k")
    )
    assert rows_scanned_by(matched_df) // 1000 == files
    assert_rows(
        matched_df,
        [(key, "new" if key == 1999 else "old") for key in keys if key in range(4000)],
    )
