"""Approval trends over time.

The windows in this module run over daily or monthly aggregates, so their size is bounded by the date
range rather than an app's review volume.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.approval import COUNT_COLUMNS, non_null_flag_count, percentage
from plaudit.functions.review import all_not_null, review_date
from plaudit.operators.approval import RANK_DECIMALS, summarize, verdicts
from plaudit.operators.ordering import top_per_group

APP_DATE_KEY = ("app_id", "review_date")


def dated_recommendations(reviews: DataFrame) -> DataFrame:
    """Return the recommendations with a valid creation timestamp, adding its UTC date as ``review_date``."""
    return (
        verdicts(reviews)
        .withColumn("review_date", review_date())
        .filter(all_not_null("review_date"))
    )


def daily_approval(reviews: DataFrame) -> DataFrame:
    """Summarize approval per app and review date. Also supports streaming DataFrames."""
    return summarize(dated_recommendations(reviews), APP_DATE_KEY)


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Summarize approval per app and month, with the cumulative count and percentage through that month."""
    dated_df = dated_recommendations(reviews).withColumn(
        "month_start", F.trunc("review_date", "month")
    )
    cumulative_window = Window.partitionBy("app_id").orderBy("month_start")
    running_count = F.sum(non_null_flag_count()).over(cumulative_window)
    return summarize(dated_df, ["app_id", "month_start"]).select(
        "*",
        running_count.alias("running_count"),
        percentage(
            F.sum("recommended_count").over(cumulative_window), running_count
        ).alias("running_percentage"),
    )


@dataclass(frozen=True)
class SpikeRule:
    """Thresholds for detecting a spike in an app's daily negative reviews.

    The negative count must be at least ``min_negatives``, exceed the positive count, and exceed ``factor``
    times the mean daily negative count over the preceding ``baseline_days``.
    """

    baseline_days: int = 28
    factor: int = 5
    min_negatives: int = 3

    def mark_days(self, reviews: DataFrame) -> DataFrame:
        """Return review counts per app and day, with ``prior_negatives`` and an ``is_spike`` flag."""
        window = Window.partitionBy("app_id").orderBy(F.unix_date("review_date"))
        negative_count = F.col("not_recommended_count")
        prior_count = F.coalesce(
            F.sum(negative_count).over(window.rangeBetween(-self.baseline_days, -1)),
            F.lit(0),
        )
        is_spike = (
            (negative_count >= self.min_negatives)
            & (negative_count > F.col("recommended_count"))
            & (
                self.baseline_days * negative_count
                > self.factor * F.col("prior_negatives")
            )
        )
        daily_df = daily_approval(reviews).select(
            *APP_DATE_KEY, *COUNT_COLUMNS, prior_count.alias("prior_negatives")
        )
        return daily_df.withColumn("is_spike", is_spike)


def negative_spikes(reviews: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return the days on which each app had a spike in negative reviews."""
    return rule.mark_days(reviews).filter("is_spike").drop("is_spike")


def approval_excluding_spikes(
    reviews: DataFrame, rule: SpikeRule = SpikeRule()
) -> DataFrame:
    """Compute each app's approval over its dated reviews, both including and excluding spike days."""

    def sum_non_spike_days(count: Column) -> Column:
        return F.sum(F.when(~F.col("is_spike"), count).otherwise(0))

    positive_count = F.col("recommended_count")
    total_count = non_null_flag_count()
    return (
        rule.mark_days(reviews)
        .groupBy("app_id")
        .agg(
            F.sum(total_count).alias("review_count"),
            percentage(F.sum(positive_count), F.sum(total_count)).alias(
                "percentage_liked"
            ),
            F.count_if("is_spike").alias("spike_days"),
            sum_non_spike_days(total_count).alias("calm_count"),
            percentage(
                sum_non_spike_days(positive_count), sum_non_spike_days(total_count)
            ).alias("calm_percentage"),
        )
    )


def find_change_points(reviews: DataFrame) -> DataFrame:
    """Find the date of the most significant change in approval for each app.

    The change point maximizes the absolute two-sample ``z_score`` between the reviews before that date and the
    rest, with ties going to the earliest date. A negative score means approval dropped. Apps are omitted unless
    they have at least two review dates and both positive and negative reviews.
    """
    window = Window.partitionBy("app_id")
    preceding = window.orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    positives = F.sum("recommended_count")
    total = F.sum(non_null_flag_count())
    candidate_splits = daily_approval(reviews).select(
        "app_id",
        F.col("review_date").alias("turning_date"),
        total.over(preceding).alias("before_count"),
        (total.over(window) - total.over(preceding)).alias("after_count"),
        (positives.over(preceding) / total.over(preceding)).alias("before"),
        (
            (positives.over(window) - positives.over(preceding))
            / (total.over(window) - total.over(preceding))
        ).alias("after"),
        (positives.over(window) / total.over(window)).alias("overall"),
    )
    scored_df = candidate_splits.filter(
        "before_count > 0 AND overall > 0 AND overall < 1"
    ).selectExpr(
        *candidate_splits.columns[:4],
        "before * 100 AS before_percentage",
        "after * 100 AS after_percentage",
        "(after - before) / sqrt(overall * (1 - overall) * (1 / before_count + 1 / after_count)) AS z_score",
    )
    rank_order = [F.round(F.abs("z_score"), RANK_DECIMALS).desc(), "turning_date"]
    return top_per_group(scored_df, ["app_id"], rank_order, 1, "place").drop("place")
