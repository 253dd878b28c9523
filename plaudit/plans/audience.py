"""Reports on review authors and app audiences."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.review import is_held_out
from plaudit.models.leniency import adjusted_approval
from plaudit.models.suggestions import suggest_apps
from plaudit.operators.audience import (
    audience_clusters,
    distinct_author_app_pairs,
    similar_apps,
)
from plaudit.operators.authors import author_profiles
from plaudit.operators.retention import retention_curves
from plaudit.sources.inputs import read_reviews


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leniency by comparing each author's approval rate with that of the apps they reviewed."""
    return author_profiles(read_reviews(spark, data_dir))


def reviewer_adjusted_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each app's approval for its reviewers' leniency on other apps."""
    return adjusted_approval(read_reviews(spark, data_dir))


def player_retention_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-review player retention curves per app and ``recommended`` flag."""
    return retention_curves(read_reviews(spark, data_dir))


def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each app's five most similar apps by Jaccard similarity of their reviewers."""
    return similar_apps(distinct_author_app_pairs(read_reviews(spark, data_dir)))


def app_audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster apps by audience overlap to form peer groups for comparing approval."""
    return audience_clusters(read_reviews(spark, data_dir))


def app_suggestions_for_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five new apps to each author. Held-out reviews are reserved for evaluation."""
    return suggest_apps(read_reviews(spark, data_dir).filter(~is_held_out()))
