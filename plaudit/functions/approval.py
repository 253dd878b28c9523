"""Aggregate and column expressions for approval metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_COLUMNS = ("recommended_count", "not_recommended_count")
APPROVAL_METRIC_COLUMNS = (*COUNT_COLUMNS, "percentage_liked")


def flag_counts(flag_column: str = "recommended") -> list[Column]:
    """Return aggregates that count true and false flags, ignoring nulls."""
    return [
        F.count_if(flag_column).alias("recommended_count"),
        F.count_if(~F.col(flag_column)).alias("not_recommended_count"),
    ]


def non_null_flag_count() -> Column:
    """Return the number of reviews with a non-null flag by adding the two count columns."""
    return F.col("recommended_count") + F.col("not_recommended_count")


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100`` without rounding, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def percentage_liked() -> Column:
    """Compute the percentage of positive recommendations from the two count columns."""
    return percentage("recommended_count", non_null_flag_count()).alias(
        "percentage_liked"
    )


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval as a percentage."""
    p_hat = successes / trials
    margin = z * F.sqrt(p_hat * (1 - p_hat) / trials + z * z / (4.0 * trials * trials))
    lower_bound = 100 * (p_hat + z * z / (2.0 * trials) - margin) / (1 + z * z / trials)
    return F.when(successes == 0, 0.0).otherwise(lower_bound)
