"""DuckDB SQL equivalents of the text analysis reports."""

from plaudit.plans.shared_sql import (
    ENGLISH_REVIEWS,
    NO,
    YES,
    corrections_sql,
    sentences_sql,
    tokens_sql,
    words_sql,
)

_REVIEW_TEXTS = "(SELECT row_index, review FROM reviews)"

REVIEW_SENTENCES = (
    f"SELECT row_index, sentence_no, sentence FROM {sentences_sql(_REVIEW_TEXTS)}"
)

REVIEW_TOKENS = (
    f"SELECT row_index, sentence_no, token_no, token FROM {tokens_sql(_REVIEW_TEXTS)}"
)

SPELLING_VOCABULARY_BUILD = f"""
SELECT word, count(*) AS freq, count(DISTINCT row_index) AS review_count
FROM (SELECT row_index, unnest({words_sql("review")}) AS word FROM {ENGLISH_REVIEWS})
GROUP BY word
"""

SPELLING_CORRECTIONS = f"""
WITH unlisted AS (
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest({words_sql("review")}) AS word FROM reviews) ANTI JOIN spelling_words USING (word)
    GROUP BY word
)
SELECT word, occurrences, coalesce(candidate_count, 0)::INT AS candidate_count, coalesce(corrected, word) AS corrected
FROM unlisted LEFT JOIN {corrections_sql("unlisted")} USING (word)
"""

APP_DISTINCTIVE_TERMS = f"""
WITH counts AS (
    SELECT app_id, word, count(*) AS term_count, count(*) OVER (PARTITION BY word) AS app_count
    FROM (SELECT app_id, unnest({words_sql("review")}) AS word FROM {ENGLISH_REVIEWS} WHERE app_id IS NOT NULL)
    GROUP BY app_id, word
), scored AS (
    SELECT *, term_count * ln(((SELECT count(DISTINCT app_id) FROM counts) + 1) / (app_count + 1)) AS score FROM counts
)
SELECT app_id, (row_number() OVER (PARTITION BY app_id ORDER BY round(score, 9) DESC, word))::INT AS term_rank,
       word, term_count, app_count, score
FROM scored QUALIFY term_rank <= 10
"""

APP_COMPLAINT_TERMS = f"""
WITH used AS (
    FROM {ENGLISH_REVIEWS} WHERE app_id IS NOT NULL AND recommended IS NOT NULL
), counts AS (
    SELECT app_id, word, {NO} AS negative_reviews, {YES} AS positive_reviews
    FROM (SELECT app_id, recommended, unnest(list_distinct({words_sql("review")})) AS word FROM used)
    GROUP BY app_id, word HAVING negative_reviews >= 2
)
SELECT app_id,
       (row_number() OVER best_first)::INT AS term_rank,
       word, negative_reviews, positive_reviews,
       ((negative_reviews + 1) / (negatives + 2)) / ((positive_reviews + 1) / (positives + 2)) AS lift
FROM counts JOIN (SELECT app_id, {NO} AS negatives, {YES} AS positives FROM used GROUP BY app_id) USING (app_id)
WINDOW best_first AS (PARTITION BY app_id ORDER BY (negative_reviews + 1) / (positive_reviews + 1) DESC, word)
QUALIFY term_rank <= 10
"""
