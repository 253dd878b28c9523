"""Player retention: how long authors keep playing after their review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.review import (
    MAX_VALID_EPOCH_SECONDS,
    SECONDS_PER_DAY,
    is_finite_non_negative,
)
from plaudit.operators.approval import verdicts

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def retention_curves(reviews: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier author retention by week since the review, per app and recommendation.

    Authors with no playtime in the last two weeks count as churned in the week they last played. The
    rest are still active (right-censored) and count as ``at_risk`` only for the weeks observed. The
    windows run over weekly aggregates, so their size is bounded by the number of weeks.
    """
    created_at = F.col("timestamp_created")
    last_played = F.col("author_last_played")
    has_valid_times = created_at.between(
        1, MAX_VALID_EPOCH_SECONDS
    ) & last_played.between(1, MAX_VALID_EPOCH_SECONDS)
    week_no = (
        F.greatest(F.floor((last_played - created_at) / SECONDS_PER_WEEK), F.lit(0))
        .cast("int")
        .alias("week_no")
    )
    is_churned = F.col("author_playtime_last_two_weeks") == 0
    survival_rate = F.expr("(at_risk - stopped_count) / at_risk")
    window = Window.partitionBy("app_id", "recommended")
    return (
        verdicts(reviews)
        .filter(
            has_valid_times & is_finite_non_negative("author_playtime_last_two_weeks")
        )
        .groupBy("app_id", "recommended", week_no)
        .agg(
            F.count_if(is_churned).alias("stopped_count"),
            F.count_if(~is_churned).alias("active_count"),
        )
        .withColumn(
            "at_risk",
            F.expr("sum(stopped_count + active_count)").over(
                window.orderBy(F.desc("week_no"))
            ),
        )
        .withColumn(
            "retention", F.product(survival_rate).over(window.orderBy("week_no"))
        )
        .select(
            "app_id",
            "recommended",
            "week_no",
            "at_risk",
            "stopped_count",
            "active_count",
            "retention",
        )
    )
