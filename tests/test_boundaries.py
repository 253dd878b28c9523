"""Test report boundary conditions on small inputs against manually calculated results."""

from datetime import date
from math import log

import pyarrow.parquet as pq
import pytest

from plaudit.cli import discover_reports
from plaudit.operators import approval
from plaudit.schema import REVIEW_UPDATE_SCHEMA, REVIEW_SCHEMA
from plaudit.sources.inputs import INPUT_SCHEMAS
from tests.helpers import HEADER, DEFAULT_REVIEW, make_arrow_table, assert_rows, line

DAY = 86_400
WEEK = 7 * DAY
NAN = float("nan")


def changes(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report on default reviews and updates with field overrides."""

    def run_report(name, reviews, updates=()):
        rows = [
            DEFAULT_REVIEW | {"row_index": index} | overrides
            for index, overrides in enumerate(reviews)
        ]
        pq.write_table(
            make_arrow_table(rows, REVIEW_SCHEMA), tmp_path / "reviews.parquet"
        )
        rows = [
            DEFAULT_REVIEW | {"update_id": index} | overrides
            for index, overrides in enumerate(updates)
        ]
        pq.write_table(
            make_arrow_table(rows, REVIEW_UPDATE_SCHEMA),
            tmp_path / "review_updates.parquet",
        )
        return discover_reports()[name](spark, str(tmp_path))

    return run_report


def test_ranking_ties_on_equal_lower_bounds_and_penalizes_small_samples(run):
    reviews = changes(
        "app_id recommended",
        (1, True),
        (2, True),
        (3, False),
        *[(4, True)] * 9,
        (4, False),
        (5, None),
    )
    ranking = run("app_approval_ranking", reviews)
    assert_rows(
        ranking.select("app_id", "approval_rank"), [(4, 1), (1, 2), (2, 2), (3, 4)]
    )
    assert_rows(
        ranking.filter("app_id IN (1, 3)").select("lower_bound"),
        [(100 / (1 + 1.96**2),), (0.0,)],
    )


def test_equal_playtimes_share_a_quartile_and_may_leave_one_empty(run):
    reviews = changes(
        "author_playtime_at_review", *zip([0.0, 0.0, 5.0, 9.0, -1.0, NAN, None])
    )
    expected = [
        (10, 1, 2, 0.0, 0.0, 100.0),
        (10, 3, 1, 5.0, 5.0, 100.0),
        (10, 4, 1, 9.0, 9.0, 100.0),
    ]
    assert_rows(run("approval_by_playtime", reviews), expected)


def test_month_boundary_is_midnight_utc(run):
    reviews = changes(
        "timestamp_created recommended",
        (0, True),
        (31 * DAY - 1, True),
        (31 * DAY, False),
    )
    expected = [
        (10, date(1970, 1, 1), 1, 0, 100.0, 1, 100.0),
        (10, date(1970, 2, 1), 0, 1, 0.0, 2, 50.0),
    ]
    assert_rows(run("approval_monthly_trend", reviews), expected)


def test_spike_detection_uses_28_day_baseline(run):
    negative_counts = [(1, 1, 17), (1, 29, 3), (2, 1, 17), (2, 30, 3), (3, 1, 2)]
    rows = [
        (app, day * DAY, False)
        for app, day, count in negative_counts
        for _ in range(count)
    ]
    reviews = changes(
        "app_id timestamp_created recommended", *rows, (1, 29 * DAY, True)
    )
    assert_rows(
        run("negative_review_spikes", reviews),
        [
            (1, date(1970, 1, 2), 0, 17, 0),
            (2, date(1970, 1, 2), 0, 17, 0),
            (2, date(1970, 1, 31), 0, 3, 0),
        ],
    )
    assert_rows(
        run("approval_without_spikes", reviews),
        [
            (1, 21, 100 / 21, 1, 4, 25.0),
            (2, 20, 0.0, 2, 0, None),
            (3, 2, 0.0, 0, 2, 0.0),
        ],
    )


def test_change_point_ties_resolve_to_earliest_date(run):
    rows = (
        (1, DAY, True),
        (1, 2 * DAY, False),
        (1, 3 * DAY, True),
        (2, DAY, True),
        (2, 2 * DAY, True),
    )
    actual = run(
        "approval_turning_points",
        changes("app_id timestamp_created recommended", *rows),
    )
    assert_rows(actual, [(1, date(1970, 1, 3), 1, 2, 100.0, 50.0, -(0.75**0.5))])


def test_retention_curve_censors_active_players(run):
    rows = (
        (9, 1.0, 0.0),
        (9, WEEK + 8.0, 5.0),
        (9, WEEK + 9.0, 0.0),
        (9, 3.0 * WEEK, 1.0),
        (9, 9.0, NAN),
        (9, NAN, 0.0),
    )
    reviews = changes(
        "timestamp_created author_last_played author_playtime_last_two_weeks", *rows
    )
    assert_rows(
        run("player_retention_after_review", reviews).drop("app_id", "recommended"),
        [(0, 4, 1, 1, 0.75), (1, 2, 1, 0, 0.375), (2, 1, 0, 1, 0.375)],
    )


def test_helpful_ranking_deduplicates_reviews_and_sorts_null_votes_last(run):
    reviews = changes(
        "review_id votes_helpful", (7, None), (8, 5), (8, 9), (None, -1), (None, -1)
    )
    assert_rows(
        run("top_helpful_reviews", reviews).select("helpful_rank", "row_index"),
        [(1, 2), (2, 3), (3, 4)],
    )


def test_flag_lists_are_sorted_and_may_be_empty(run):
    reviews = changes(
        "app_id recommended", (1, True), (1, False), (1, None), (1, True), (None, None)
    )
    assert_rows(run("app_flag_lists", reviews), [(1, [False, True, True]), (None, [])])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_flag_list_exceeding_max_array_size_raises_error(
    spark, configure, monkeypatch, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    counts = spark.range(1).selectExpr(
        "7 AS app_id",
        "id + 3000000000 AS recommended_count",
        "id AS not_recommended_count",
    )
    monkeypatch.setattr(approval, "summarize", lambda reviews: counts)
    with pytest.raises(Exception, match="app 7 has 3000000000 flags"):
        approval.collect_flags_per_app(counts).collect()


def test_current_title_comes_from_latest_valid_date(run):
    rows = (
        ("Old", DAY),
        ("Old", DAY),
        ("New", 2 * DAY),
        (" ", 3 * DAY),
        ("Future", 10**12),
    )
    titles = run("app_current_titles", changes("app_name timestamp_created", *rows))
    assert_rows(titles, [(10, "New", date(1970, 1, 3), 3)])


def test_approval_is_aggregated_per_dump(spark, tmp_path):
    initial_dump = [
        (0, "a", HEADER),
        (1, "a", line()),
        (2, "a", line(recommended="no")),
        (3, "a", line(review='"x, y"')),
    ]
    for name, rows in {
        "dump_lines": initial_dump,
        "refresh_lines": [(4, "b", line(app_id="010"), 3)],
    }.items():
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )
    assert_rows(
        discover_reports()["dump_approval_summary"](spark, str(tmp_path)),
        [(0, 10, 1, 1, 50.0), (3, 10, 1, 0, 100.0)],
    )


def test_change_feed_key_conflicts_and_version_history_for_same_updates(run):
    reviews = changes("review weighted_vote_score", ("a", NAN))
    updates = changes(
        "update_id batch_no row_index review weighted_vote_score",
        (1, 1, 0, "lost", NAN),
        (2, 1, 0, "a", NAN),
        (3, 2, 0, None, 0.5),
        (4, 3, 0, "a", 0.5),
        *[(5, 3, 8, "new", 0.5)] * 2,
        (6, 3, None, "keyless", 0.5),
    )
    assert_rows(
        run("merge_change_feed", reviews, updates).drop("new_recommended"),
        [
            (1, 0, "unchanged", [], True),
            (2, 0, "update", ["review", "weighted_vote_score"], True),
            (3, 0, "update", ["review"], True),
            (3, 8, "insert", [], None),
        ],
    )
    assert_rows(
        run("merge_key_conflicts", reviews, updates),
        [
            (1, 0, "conflicting", 2, 2, 2, True),
            (3, 8, "repeated", 2, 1, 1, False),
            (3, None, "null_key", 1, 1, 1, False),
        ],
    )
    assert_rows(
        run("review_version_history", reviews, updates).drop("recommended"),
        [
            (0, 1, "a", 0, 2),
            (0, 2, None, 2, 3),
            (0, 3, "a", 3, None),
            (8, 1, "new", 3, None),
        ],
    )


def test_model_update_removes_counts_from_replaced_reviews(run):
    final_reviews = changes(
        "review recommended", ("Fun. FUN!", True), ("", True), ("not fun", False)
    )
    expected_model = [
        ("fun", 2, 0, log(3)),
        ("not", 0, 1, -log(2)),
        ("not_fun", 0, 1, -log(2)),
        ("<prior>", 2, 1, log(2)),
    ]
    assert_rows(
        run(
            "sentiment_model_train",
            [*final_reviews, {"lang": "french"}, {"recommended": None}],
        ),
        expected_model,
    )
    replacement = final_reviews[2] | {"row_index": 2, "batch_no": 1}
    assert_rows(
        run(
            "sentiment_model_update",
            [*final_reviews[:2], {"review": "forgotten"}],
            [replacement],
        ),
        expected_model,
    )


def test_cross_validation_skips_fold_when_training_set_lacks_a_class(run):
    reviews = changes(
        "review recommended", ("good", True), ("good", True), ("bad", False)
    )
    assert_rows(
        run("sentiment_cross_validation", reviews),
        [(fold, 1, 0, 0, 0, 1.0, 1.0) for fold in (0, 1)],
    )
