"""DuckDB reference queries for the Naive Bayes reports."""

from plaudit.plans.shared_sql import (
    LATEST_REVIEW_STATES,
    NO,
    YES,
    token_features_sql,
    sentiment_label_sql,
    tokens_sql,
)


def _features_sql(source: str) -> str:
    return token_features_sql(
        tokens_sql(f"(SELECT row_index, recommended, review FROM {source})"),
        "row_index",
    )


def _model(source: str) -> str:
    return f"""(
        WITH training AS (
            FROM {source} WHERE recommended IS NOT NULL AND lower(lang) = 'english'
        ), counts AS (
            SELECT feature, {YES} AS positive_count, {NO} AS negative_count
            FROM {_features_sql("training")} GROUP BY feature
        )
        FROM (
            SELECT *, ln((positive_count + 1) / (sum(positive_count) OVER () + count(*) OVER ()))
                    - ln((negative_count + 1) / (sum(negative_count) OVER () + count(*) OVER ())) AS weight
            FROM counts
            UNION ALL
            SELECT '<prior>', {YES}, {NO}, ln(nullif({YES}, 0) / nullif({NO}, 0)) FROM training
        )
        WHERE (SELECT count(DISTINCT recommended) FROM training) = 2
    )"""


def _fold_sql(number: int, comparison_op: str = "=") -> str:
    return f"(FROM reviews WHERE (row_index % 5 + 5) % 5 {comparison_op} {number})"


def _fold_predictions_sql(number: int) -> str:
    return f"""(
        WITH model AS MATERIALIZED {_model(_fold_sql(number, "<>"))},
        tested AS (FROM {_fold_sql(number)} WHERE recommended IS NOT NULL AND lower(lang) = 'english')
        SELECT {number} AS fold, recommended,
               coalesce(evidence, 0) + (SELECT weight FROM model WHERE feature = '<prior>') > 0 AS predicted
        FROM tested LEFT JOIN (
            SELECT row_index, sum(weight) AS evidence FROM {_features_sql("tested")} JOIN model USING (feature) GROUP BY ALL
        ) USING (row_index)
    )"""


SENTIMENT_MODEL_TRAIN = f"FROM {_model('reviews')}"

SENTIMENT_MODEL_UPDATE = f"FROM {_model(LATEST_REVIEW_STATES)}"

TRAINED_SENTIMENT_LABELS = f"""
WITH model AS MATERIALIZED {_model(_fold_sql(0, "<>"))},
scores AS (
    SELECT row_index, count(weight) AS known,
           coalesce(sum(weight), 0) + (SELECT weight FROM model WHERE feature = '<prior>') AS score
    FROM {_features_sql(_fold_sql(0))} LEFT JOIN model USING (feature) WHERE sentence_no = 0
    GROUP BY row_index
)
SELECT row_index, recommended, score, {sentiment_label_sql("score * sign(known)")} AS predicted_sentiment
FROM {_fold_sql(0)} LEFT JOIN scores USING (row_index)
"""

SENTIMENT_CROSS_VALIDATION = f"""
SELECT fold, tp AS true_positives, fp AS false_positives, tn AS true_negatives, fn AS false_negatives,
       (tp + tn) / n AS accuracy,
       (IF(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) * (tp + fn)
           + IF(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)) * (tn + fp)) / n AS weighted_f1
FROM (
    SELECT fold, count(*) AS n,
           count(*) FILTER (predicted AND recommended) AS tp,
           count(*) FILTER (predicted AND NOT recommended) AS fp,
           count(*) FILTER (NOT predicted AND NOT recommended) AS tn,
           count(*) FILTER (NOT predicted AND recommended) AS fn
    FROM ({" UNION ALL ".join(map(_fold_predictions_sql, range(5)))})
    WHERE predicted IS NOT NULL GROUP BY fold
)
"""
