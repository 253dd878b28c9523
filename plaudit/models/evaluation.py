"""Binary classification metrics, computed overall or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.review import all_not_null
from plaudit.operators.ordering import with_preceding_sum


def classification_report(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts, ``accuracy`` and ``weighted_f1`` over rows with a non-null label.

    ``weighted_f1`` averages the per-class F1 scores, weighted by support. An undefined F1 is treated as 0.
    """
    label = F.col(actual)
    prediction = F.col(predicted)
    tp = F.count_if(label & prediction)
    fn = F.count_if(label & ~prediction)
    tn = F.count_if(~label & ~prediction)
    fp = F.count_if(~label & prediction)

    def f1(correct_count: Column) -> Column:
        return F.coalesce(
            F.try_divide(2 * correct_count, 2 * correct_count + fp + fn), F.lit(0.0)
        )

    weighted_f1_sum = f1(tp) * (tp + fn) + f1(tn) * (tn + fp)
    return (
        df.filter(all_not_null(actual))
        .groupBy(*by)
        .agg(
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            tn.alias("true_negatives"),
            fn.alias("false_negatives"),
            F.try_divide(tp + tn, F.count("*")).alias("accuracy"),
            F.try_divide(weighted_f1_sum, F.count("*")).alias("weighted_f1"),
        )
    )


def area_under_roc(
    df: DataFrame, actual: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``review_count`` and the exact ``auc``, which is null unless both classes are present.

    AUC is the probability that a positive example scores higher than a negative one, with ties counted as 0.5.
    """
    counts_by_score = (
        df.filter(all_not_null(actual))
        .groupBy(*by, score)
        .agg(
            F.count_if(actual).alias("trues"),
            F.count_if(~F.col(actual)).alias("falses"),
        )
    )
    u_statistic = F.sum(F.col("trues") * (F.col("falses_below") + F.col("falses") / 2))
    return (
        with_preceding_sum(counts_by_score, by, [score], "falses", "falses_below")
        .groupBy(*by)
        .agg(
            (F.sum("trues") + F.sum("falses")).alias("review_count"),
            F.try_divide(
                u_statistic, F.sum("trues").cast("double") * F.sum("falses")
            ).alias("auc"),
        )
    )
