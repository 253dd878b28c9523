"""Data quality reports for raw dumps and typed reviews."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import validation
from plaudit.operators.history import get_latest_versions
from plaudit.operators.parsing import drop_rows_with_nulls
from plaudit.schema import REVIEW_SCHEMA
from plaudit.sources.exports import export_csv, read_export
from plaudit.sources.inputs import read_all_dumps, read_first_dump, read_reviews
from plaudit.sources.tables import store
from plaudit.workspace import scratch_path


def rejected_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines the approval job rejects, each with its first validation error, so they can be fixed."""
    return store(
        validation.rejected_lines(read_first_dump(spark, data_dir)),
        scratch_path(spark, "quarantine"),
    )


def field_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty, malformed and valid values per dump and field."""
    return validation.field_report(read_all_dumps(spark, data_dir))


def profile_acceptance_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by the validation profiles they pass, to reconcile the three dump jobs' row counts."""
    return validation.profile_overlap(read_first_dump(spark, data_dir))


def comma_split_approval_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many reviews naive comma splitting drops per app, and the resulting approval bias."""
    return validation.comma_split_bias(read_first_dump(spark, data_dir))


def complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with no null values."""
    return drop_rows_with_nulls(read_reviews(spark, data_dir))


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the latest version of each."""
    return get_latest_versions(read_reviews(spark, data_dir))


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as CSV and read them back."""
    path = scratch_path(spark, "export")
    export_csv(read_reviews(spark, data_dir), path)
    return read_export(spark, path, REVIEW_SCHEMA)
