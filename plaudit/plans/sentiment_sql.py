"""DuckDB reference queries for the sentiment reports."""

from plaudit.plans.shared_sql import (
    LATEST_REVIEW_STATES,
    PERCENTAGE_LIKED,
    NO,
    YES,
    sentiment_label_sql,
    labelled,
    sentence_scores_sql,
)

_SCORED_SENTENCES = (
    f"(FROM reviews JOIN {sentence_scores_sql('reviews')} USING (review))"
)

SENTENCE_SENTIMENT = f"SELECT row_index, sentence_no, word_count, score, sentiment FROM {_SCORED_SENTENCES}"

REVIEW_SENTIMENT = f"""
SELECT row_index, review, coalesce(labels, []) AS sentence_labels, labels[1] AS predicted_sentiment
FROM reviews
LEFT JOIN (SELECT row_index, list(sentiment ORDER BY sentence_no) AS labels FROM {_SCORED_SENTENCES} GROUP BY row_index)
USING (row_index)
"""

APP_SENTIMENT_VS_APPROVAL = f"""
SELECT app_id,
       count(*) FILTER (predicted_sentiment = 'positive') AS positive_count,
       count(*) FILTER (predicted_sentiment = 'negative') AS negative_count,
       count(*) FILTER (predicted_sentiment = 'neutral') AS neutral_count,
       count(*) FILTER (predicted_sentiment IS NULL) AS unlabelled_count,
       positive_count / nullif(positive_count + negative_count, 0) * 100 AS percentage_positive,
       {PERCENTAGE_LIKED} AS percentage_liked,
       avg(((predicted_sentiment = 'positive') = recommended)::INT) FILTER (predicted_sentiment <> 'neutral') * 100
           AS agreement_percentage
FROM {labelled("reviews")} WHERE app_id IS NOT NULL
GROUP BY app_id
"""

SENTIMENT_CONFUSION_BY_LANGUAGE = f"""
SELECT lang, recommended, predicted_sentiment, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY lang, recommended) AS share
FROM (
    SELECT coalesce(lower(lang), 'unknown') AS lang, recommended,
           coalesce(predicted_sentiment, 'none') AS predicted_sentiment
    FROM {labelled("reviews")} WHERE recommended IS NOT NULL
)
GROUP BY lang, recommended, predicted_sentiment
"""

FIRST_SENTENCE_VS_WHOLE_REVIEW = f"""
SELECT first_label, whole_label, count(*) AS review_count, {YES} AS recommended_count, {NO} AS not_recommended_count
FROM (
    SELECT recommended, arg_min(sentiment, sentence_no) AS first_label, {sentiment_label_sql("sum(score)")} AS whole_label
    FROM {_SCORED_SENTENCES} GROUP BY row_index, recommended HAVING count(*) >= 2
)
GROUP BY first_label, whole_label
"""

CONTRADICTING_REVIEWS = f"""
SELECT row_index, app_id, recommended, review, count(*)::INT AS sentence_count, sum(score)::BIGINT AS total_score
FROM {_SCORED_SENTENCES} WHERE recommended IS NOT NULL
GROUP BY row_index, app_id, recommended, review
HAVING bool_or(sentiment = 'negative') = recommended AND bool_or(sentiment = 'positive') <> recommended
"""

SENTIMENT_RELABEL_CHANGED = f"""
SELECT row_index, IF(stored.row_index IS NULL, 'new', 'edited') AS reason,
       stored.predicted_sentiment AS old_sentiment, delivered.predicted_sentiment AS new_sentiment
FROM {labelled(LATEST_REVIEW_STATES)} AS delivered LEFT JOIN {labelled("reviews")} AS stored USING (row_index)
WHERE stored.row_index IS NULL OR delivered.review IS DISTINCT FROM stored.review
"""
