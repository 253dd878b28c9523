"""Reports on app approval rates."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import approval, trends
from plaudit.operators.highlights import current_titles, most_helpful
from plaudit.operators.parsing import parse_lines
from plaudit.schema import SLIM_PROFILE
from plaudit.sources.inputs import read_all_dumps, read_reviews

REVIEW_VIEW = "app_reviews"


def app_approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation counts and approval per app. Registers the reviews as the ``app_reviews`` view."""
    return approval.summarize_view(read_reviews(spark, data_dir), REVIEW_VIEW)


def app_review_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count, author count and approval per app. Registers the reviews as the ``app_reviews`` view."""
    return approval.overview_of_view(read_reviews(spark, data_dir), REVIEW_VIEW)


def dump_approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval per raw dump and app, matching the metrics the sentiment job would write."""
    reviews = parse_lines(
        read_all_dumps(spark, data_dir), SLIM_PROFILE, keep=["dump_no"]
    )
    return approval.summarize(reviews, ["dump_no", "app_id"])


def app_flag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each app's ``recommended`` flags into an array."""
    return approval.collect_flags_per_app(read_reviews(spark, data_dir))


def reviews_with_app_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each review with its app's recommendation counts and approval."""
    return approval.with_app_approval(read_reviews(spark, data_dir))


def app_approval_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apps by the Wilson lower bound of their approval, which penalizes small samples."""
    return approval.rank_apps(read_reviews(spark, data_dir))


def approval_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval per app and review language."""
    return approval.summarize_by_language(read_reviews(spark, data_dir))


def approval_by_purchase_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's approval inside and outside the purchased, free and early-access segments."""
    return approval.summarize_by_segment(read_reviews(spark, data_dir))


def approval_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval per app and playtime quartile."""
    return approval.summarize_by_playtime(read_reviews(spark, data_dir))


def helpful_weighted_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's approval, weighted by helpful votes."""
    return approval.helpfulness_weighted_approval(read_reviews(spark, data_dir))


def approval_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative approval per app."""
    return trends.monthly_trend(read_reviews(spark, data_dir))


def approval_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date and magnitude of the most significant change point in each app's approval."""
    return trends.find_change_points(read_reviews(spark, data_dir))


def negative_review_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in negative reviews for each app."""
    return trends.negative_spikes(read_reviews(spark, data_dir))


def approval_without_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's approval, excluding days with a spike in negative reviews."""
    return trends.approval_excluding_spikes(read_reviews(spark, data_dir))


def app_current_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each app's latest title as its display name, since titles change over time."""
    return current_titles(read_reviews(spark, data_dir))


def top_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each app's top three positive and top three negative reviews by helpful votes."""
    return most_helpful(read_reviews(spark, data_dir))
