"""Test each streaming job on two micro-batches, with a crash and restart during each.

The first crash occurs after the write but before Spark commits the batch; the second occurs mid-write.
"""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from plaudit.streaming.approval import AppApproval, DailyApproval
from plaudit.streaming.base import stream_parquet
from plaudit.streaming.enrichment import ReviewEnrichment
from plaudit.streaming.flips import VerdictFlips
from plaudit.streaming.ingest import DumpIngest
from plaudit.streaming.upsert import ReviewUpsert
from tests.helpers import (
    HEADER,
    Crash,
    assert_rows,
    crash_before_publishing,
    make_review_updates,
    make_df,
    line,
    make_reviews,
)


def inject_crash_after_write(job):
    original_apply = job.apply

    def write_and_crash(batch, load):
        original_apply(batch, load)
        raise Crash

    job.apply = write_and_crash
    return job


@pytest.fixture
def play(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")

    def run(job_factory, first_df, second_df, crash_at):
        def run_to_completion(job):
            job.start(
                stream_parquet(spark, input_dir, first_df.schema.toDDL())
            ).awaitTermination()

        first_df.write.parquet(f"{input_dir}/first")
        with pytest.raises(StreamingQueryException, match="Crash"):
            run_to_completion(inject_crash_after_write(job_factory(job_dir)))
        run_to_completion(job_factory(job_dir))
        second_df.write.parquet(f"{input_dir}/second")
        with crash_before_publishing(crash_at, load=2), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            run_to_completion(job_factory(job_dir))
        run_to_completion(job_factory(job_dir))
        return job_factory(job_dir)

    return run


@pytest.fixture
def versions(spark):
    def build(*rows):
        columns = (
            "update_id",
            "row_index",
            "timestamp_updated",
            "recommended",
            "app_id",
        )
        return make_review_updates(spark, [dict(zip(columns, row)) for row in rows])

    return build


@pytest.fixture
def reviews(spark):
    return make_reviews(
        spark, [{"timestamp_updated": 5}, {"timestamp_updated": None, "app_id": 20}]
    )


@pytest.fixture
def out_of_order(versions):
    first_df = versions(
        (9, 0, 5, False, 10), (8, 1, None, None, 10), (7, None, 1, True, 10)
    )
    second_df = versions(
        (3, 0, 5, True, 10),
        (10, 0, 4, True, 10),
        (9, 0, 5, False, 10),
        (4, 2, 1, True, 30),
    )
    return first_df, second_df


def test_each_line_is_ingested_or_quarantined_exactly_once(spark, play):
    first_df = make_df(
        spark, [(0, HEADER), (1, line())], "line_id bigint, line_text string"
    )
    second_df = make_df(
        spark, [(2, line()), (3, "")], "line_id bigint, line_text string"
    )
    job = play(partial(DumpIngest, spark), first_df, second_df, crash_at="quarantine")
    assert_rows(
        job.read().select("line_id", "review"), [(1, "Great game"), (2, "Great game")]
    )
    assert_rows(
        job.quarantine.read().select("line_id", "bad_field"),
        [(0, "row_index"), (3, "row_index")],
    )


def test_upsert_ignores_late_arriving_older_versions(play, reviews, out_of_order):
    job = play(partial(ReviewUpsert, reviews), *out_of_order, crash_at="reviews")
    assert_rows(
        job.read().select("row_index", "recommended", "app_id"),
        [(0, False, 10), (1, None, 10), (2, True, 30)],
    )
    assert_rows(job.quarantine.read().select("update_id"), [(7,)])


def test_app_approval_excludes_superseded_versions(play, reviews, out_of_order):
    job = play(partial(AppApproval, reviews), *out_of_order, crash_at="totals")
    assert_rows(job.read(), [(10, 2, 0, 1, 0.0), (30, 1, 1, 0, 100.0)])


def test_daily_approval_includes_late_arriving_reviews(spark, play):
    first_df = make_reviews(
        spark, [{"timestamp_created": 86_399}, {"timestamp_created": 1_600_000_000}]
    )
    second_df = make_reviews(
        spark,
        [{"timestamp_created": 1, "recommended": False}, {"timestamp_created": 0}],
    )
    job = play(partial(DailyApproval, spark), first_df, second_df, crash_at="days")
    assert_rows(
        job.read(),
        [(10, date(1970, 1, 1), 1, 1, 50.0), (10, date(2020, 9, 13), 1, 0, 100.0)],
    )


def test_each_update_is_enriched_exactly_once(play, reviews, model, out_of_order):
    job = play(
        partial(ReviewEnrichment, reviews, model), *out_of_order, crash_at="enriched"
    )
    assert_rows(
        job.read().select("update_id", "predicted_sentiment", "percentage_liked"),
        [
            (4, "positive", None),
            *((update_id, "positive", 100.0) for update_id in (3, 7, 8, 9, 10)),
        ],
    )


def test_recommendation_changes_are_numbered_across_restarts_and_ignore_duplicates(
    play, reviews, versions
):
    first_df = versions(
        (1, 0, 5, False),
        (1, 0, 5, False),
        (2, 0, 4, True),
        (3, 0, 5, True),
        (4, 1, 1, False),
    )
    second_df = versions(
        (1, 0, 5, False),
        (5, 0, 6, True),
        (6, 0, 7, None),
        (7, 0, 6, False),
        (8, 1, 1, True),
    )
    job = play(partial(VerdictFlips, reviews), first_df, second_df, crash_at="verdicts")
    assert_rows(
        job.read().select("update_id", "row_index", "new_recommended", "flip_no"),
        [(1, 0, False, 1), (3, 0, True, 2), (7, 0, False, 3), (8, 1, True, 1)],
    )
