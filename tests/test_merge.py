import re
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.jobs.sync import SyncAction, sync_table
from plaudit.operators.lookup import BROADCAST_LIMIT_KEY
from plaudit.operators.merge import AmbiguousMergeError, MergeSpec
from plaudit.sources.tables import Table
from tests.helpers import (
    assert_rows,
    make_df,
    plan_of,
    rows_scanned_by,
    count_shuffled_rows,
)

TARGET = [(1, "en", "a"), (2, "en", "b")]
SOURCE = [(2, "fr", "B"), (3, "de", "C")]
MERGED = [(1, "en", "a"), (2, "fr", "B"), (3, "de", "C")]

LOAD_STRATEGY = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3, 4]), st.sampled_from([None, "en", "fr"])),
    max_size=7,
)


@pytest.fixture
def rows(spark):
    return lambda values: make_df(spark, values, "k bigint, lang string, review string")


def test_merging_all_columns_is_idempotent(rows):
    spec = MergeSpec(["k"])
    merged = spec.apply(rows(TARGET), rows(SOURCE))
    assert_rows(merged, MERGED)
    assert_rows(spec.apply(merged, rows(SOURCE)), MERGED)


def test_unlisted_columns_are_preserved_on_update_and_null_on_insert(rows):
    spec = MergeSpec(["k"], update_columns=["review"], insert_columns=["review"])
    assert_rows(
        spec.apply(rows(TARGET), rows(SOURCE)),
        [(1, "en", "a"), (2, "en", "B"), (None, None, "C")],
    )


@pytest.mark.parametrize(
    ("target", "source", "expected"),
    [
        pytest.param(TARGET, [], TARGET, id="empty source"),
        pytest.param([], SOURCE, SOURCE, id="empty target"),
        pytest.param(
            [(1, "en", "a")], [(1, None, None)], [(1, None, None)], id="update to null"
        ),
        pytest.param(
            [(1, "en", "a"), (1, "de", "b")],
            [(1, "fr", "c")],
            [(1, "fr", "c")] * 2,
            id="repeated target",
        ),
        pytest.param(
            [(None, "en", "a")],
            [(None, "en", "a")] * 2,
            [(None, "en", "a")] * 3,
            id="null keys",
        ),
    ],
)
def test_edge_cases(rows, target, source, expected):
    assert_rows(MergeSpec(["k"]).apply(rows(target), rows(source)), expected)


def test_composite_key_matches_only_when_all_columns_are_non_null(rows):
    merged = MergeSpec(["k", "lang"]).apply(
        rows([*TARGET, (5, None, "x")]), rows([(2, "en", "B"), (5, None, "y")])
    )
    assert_rows(
        merged, [(1, "en", "a"), (2, "en", "B"), (5, None, "x"), (5, None, "y")]
    )


def test_duplicate_source_keys_require_order_columns(rows):
    source = rows([(2, "fr", "x"), (2, "de", "y")])
    with pytest.raises(AmbiguousMergeError):
        MergeSpec(["k"]).apply(rows(TARGET), source)
    assert_rows(
        MergeSpec(["k"], order=["review"]).apply(rows(TARGET), source),
        [(1, "en", "a"), (2, "de", "y")],
    )


def test_null_key_rows_are_deduplicated_only_by_delivery_id(rows):
    source = [(None, "en", "x"), (None, "en", "y"), (None, "en", "y")]
    assert_rows(MergeSpec(["k"], order=["lang"]).apply(rows([]), rows(source)), source)
    assert_rows(
        MergeSpec(["k"], order=["lang"], delivery_id=["review"]).apply(
            rows([]), rows(source)
        ),
        source[:2],
    )


def test_unknown_columns_are_rejected(rows):
    with pytest.raises(ValueError, match="stars"):
        MergeSpec(["k"], update_columns=["stars"]).apply(rows(TARGET), rows(SOURCE))


def test_small_source_does_not_shuffle_target(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), ["k"])
    table.create(rows(TARGET))
    plan = plan_of(table.matching(MergeSpec(["k"]).incoming(rows(SOURCE))))
    assert "SortMergeJoin" not in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_merge_gives_same_result_when_source_exceeds_broadcast_limit(rows):
    assert_rows(MergeSpec(["k"]).apply(rows(TARGET), rows(SOURCE)), MERGED)


@pytest.mark.parametrize(
    "limit", [10**6, 1000], ids=["the source fits a broadcast", "only its keys fit"]
)
def test_merge_shuffle_size_does_not_grow_with_table_or_deltas(
    spark, tmp_path, rows, configure, limit
):
    configure(BROADCAST_LIMIT_KEY, str(limit))
    table = Table(spark, str(tmp_path / "table"), ["k"])
    for load_id in range(2):
        table.put(rows([(key, f"load {load_id}", "a") for key in range(5000)]), load_id)
    matched, unmatched = table.compare(
        MergeSpec(["k"]).incoming(rows([(7, "fr", "x" * 2000), (-1, "fr", "y")]))
    )
    assert_rows(matched.select("k", "lang"), [(7, "load 1")])
    assert_rows(unmatched.select("k"), [(-1,)])
    assert 0 < count_shuffled_rows(matched) < 50


@pytest.mark.parametrize(
    "limit", [10**6, 1000], ids=["the source fits a broadcast", "only its keys fit"]
)
def test_merge_scans_table_once_and_prunes_overwritten_columns(
    spark, tmp_path, rows, configure, limit
):
    configure(BROADCAST_LIMIT_KEY, str(limit))
    table = Table(spark, str(tmp_path / "table"), ["k"])
    table.create(rows([(key, "en", "a") for key in range(500)]))
    source = rows([(0, "fr", "x" * 2000), (500, "fr", "y")])
    df_class = type(source)
    with (
        mock.patch.object(
            df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
        ) as mock_checkpoint,
        mock.patch.object(table, "put") as mock_put,
    ):
        sync_table(table, source, update_columns=["review"])
    materialized = [
        call.args[0].select("*")
        for call in mock_checkpoint.call_args_list + mock_put.call_args_list
    ]
    assert sum(map(rows_scanned_by, materialized)) == 500
    assert re.findall(r"ReadSchema: (\S+)", "".join(map(plan_of, materialized))) == [
        "struct<k:bigint,lang:string>"
    ]


@pytest.mark.parametrize(
    "update_columns, langs", [(["review"], ["en", "de"]), (None, ["fr", "fr"])]
)
def test_merge_preserves_duplicate_and_null_keys_and_accepts_empty_loads(
    spark, tmp_path, rows, update_columns, langs
):
    table = Table(spark, str(tmp_path / "table"), ["k"])
    table.create(
        rows([(1, "en", "a"), (1, "de", "b"), (2, None, ""), (None, "en", "c")])
    )
    for load in ([(1, "fr", None), (3, "fr", "")], [], [(None, "fr", "d")]):
        sync_table(table, rows(load), update_columns=update_columns)
    other_rows = [(2, None, ""), (3, "fr", ""), (None, "en", "c"), (None, "fr", "d")]
    assert_rows(table.read(), [*((1, lang, None) for lang in langs), *other_rows])


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_sync_gives_same_result_when_keys_exceed_broadcast_limit(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "table"), ["k"])
    for load in (
        TARGET,
        SOURCE,
        [(2, "es", "again"), (None, "es", "keyless"), (4, "es", "new")],
    ):
        sync_table(table, rows(load), update_columns=["review"])
    expected = [
        (1, "en", "a"),
        (2, "en", "again"),
        (3, "de", "C"),
        (None, "es", "keyless"),
        (4, "es", "new"),
    ]
    assert_rows(table.read(), expected)


def test_sync_creates_then_merges_then_skips_already_applied_load(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path / "table"), ["k"])
    assert sync_table(table, rows(TARGET)) == SyncAction.CREATE
    assert sync_table(table, rows(SOURCE), load=1) == SyncAction.MERGE
    assert sync_table(table, rows(TARGET), load=1) == SyncAction.SKIP
    assert_rows(table.read(), MERGED)


def reference_upsert(target, source):
    latest = {row[0]: row for row in source if row[0] is not None}
    target_keys = {key for key, _, _ in target}
    updated = [
        (key, lang, latest[key][2] if key in latest else review)
        for key, lang, review in target
    ]
    return updated + [
        row
        for row in source
        if row[0] is None or (row[0] not in target_keys and row is latest[row[0]])
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(loads=st.lists(LOAD_STRATEGY, min_size=4, max_size=4))
def test_sequential_loads_match_reference_upsert(spark, tmp_path_factory, loads):
    table = Table(
        spark, str(tmp_path_factory.mktemp("loads") / "table"), ["k"], max_changes=2
    )
    expected = []
    for load_index, load in enumerate(loads):
        load = [
            (key, lang, f"text {load_index}.{position}")
            for position, (key, lang) in enumerate(load)
        ]
        source = make_df(
            spark, load, "k bigint, lang string, review string"
        ).selectExpr("*", "review AS place")
        sync_table(table, source, order=["place"], update_columns=["review"])
        expected = reference_upsert(expected, load) if load_index else load
    assert_rows(table.read(), expected)
