"""DuckDB reference queries for the approval reports."""

from plaudit.plans.shared_sql import (
    ALL_LINES,
    APPROVAL_AGGREGATES,
    DATED_RATED_REVIEWS,
    PERCENTAGE_LIKED,
    REVIEW_DATE,
    SLIM_POSITIONS,
    RATED_REVIEWS,
    YES,
    fields_valid_sql,
    split_lines_sql,
    typed_columns_sql,
)

APP_APPROVAL_SUMMARY = (
    f"SELECT app_id, {APPROVAL_AGGREGATES} FROM reviews GROUP BY app_id"
)

DUMP_APPROVAL_SUMMARY = f"""
SELECT dump_no, app_id, {APPROVAL_AGGREGATES}
FROM (SELECT dump_no, {typed_columns_sql(SLIM_POSITIONS)} FROM {split_lines_sql(ALL_LINES)} WHERE {fields_valid_sql(SLIM_POSITIONS)})
GROUP BY dump_no, app_id
"""

APP_FLAG_LISTS = """
SELECT app_id,
       coalesce(list(recommended ORDER BY recommended) FILTER (recommended IS NOT NULL), []) AS recommended_values
FROM reviews GROUP BY app_id
"""

REVIEWS_WITH_APP_APPROVAL = f"""
SELECT app_id, * EXCLUDE (app_id) FROM reviews LEFT JOIN ({APP_APPROVAL_SUMMARY}) USING (app_id)
"""

APP_APPROVAL_RANKING = f"""
WITH apps AS (
    SELECT app_id, count(*) AS n, {YES} / count(*) AS p, 1.96::DOUBLE AS z FROM {RATED_REVIEWS} GROUP BY app_id
), bounds AS (
    SELECT app_id, n AS review_count, p * 100 AS percentage_liked,
           IF(p = 0, 0, 100 * (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n))
               AS lower_bound
    FROM apps
)
SELECT *, (rank() OVER (ORDER BY round(lower_bound, 9) DESC))::INT AS approval_rank FROM bounds
"""

APPROVAL_BY_LANGUAGE = f"""
SELECT app_id, lang, {APPROVAL_AGGREGATES},
       count(*) / sum(count(*)) OVER app AS share_of_app,
       sum({YES}) OVER app / sum(count(*)) OVER app * 100 AS app_percentage
FROM (SELECT app_id, coalesce(lower(lang), 'unknown') AS lang, recommended FROM {RATED_REVIEWS})
GROUP BY app_id, lang
WINDOW app AS (PARTITION BY app_id)
"""

APPROVAL_BY_PURCHASE_SEGMENT = f"""
SELECT app_id, segment, count(*) FILTER (inside) AS inside_count, count(*) FILTER (NOT inside) AS outside_count,
       avg(recommended::INT) FILTER (inside) * 100 AS inside_percentage,
       avg(recommended::INT) FILTER (NOT inside) * 100 AS outside_percentage
FROM (
    SELECT app_id, recommended,
           unnest(['store_purchase', 'received_for_free', 'written_during_early_access']) AS segment,
           unnest([store_purchase, received_for_free, written_during_early_access]) AS inside
    FROM {RATED_REVIEWS}
)
GROUP BY app_id, segment
"""

APPROVAL_BY_PLAYTIME = f"""
SELECT app_id, quartile, count(*) AS review_count, min(playtime) AS min_playtime, max(playtime) AS max_playtime,
       {PERCENTAGE_LIKED} AS percentage_liked
FROM (
    SELECT app_id, recommended, author_playtime_at_review AS playtime,
           (1 + 4 * (rank() OVER (app ORDER BY author_playtime_at_review) - 1) // count(*) OVER app)::INT AS quartile
    FROM {RATED_REVIEWS} WHERE isfinite(author_playtime_at_review) AND author_playtime_at_review >= 0
    WINDOW app AS (PARTITION BY app_id)
)
GROUP BY app_id, quartile
"""

HELPFUL_WEIGHTED_APPROVAL = f"""
SELECT app_id, count(*) AS review_count, sum(weight)::BIGINT AS total_weight, {PERCENTAGE_LIKED} AS percentage_liked,
       sum(IF(recommended, weight, 0)) / sum(weight) * 100 AS weighted_percentage
FROM (SELECT *, 1 + IF(votes_helpful > 0, votes_helpful::BIGINT, 0) AS weight FROM {RATED_REVIEWS})
GROUP BY app_id
"""

APPROVAL_MONTHLY_TREND = f"""
SELECT app_id, month_start, {APPROVAL_AGGREGATES},
       (sum(count(*)) OVER so_far)::BIGINT AS running_count,
       sum({YES}) OVER so_far / sum(count(*)) OVER so_far * 100 AS running_percentage
FROM (SELECT *, date_trunc('month', review_date)::DATE AS month_start FROM {DATED_RATED_REVIEWS})
GROUP BY app_id, month_start
WINDOW so_far AS (PARTITION BY app_id ORDER BY month_start)
"""

NEGATIVE_REVIEW_SPIKES = f"""
WITH days AS (SELECT app_id, review_date, {APPROVAL_AGGREGATES} FROM {DATED_RATED_REVIEWS} GROUP BY app_id, review_date)
FROM (
    SELECT * EXCLUDE (percentage_liked), (
        SELECT coalesce(sum(earlier.not_recommended_count), 0)::BIGINT FROM days AS earlier
        WHERE earlier.app_id = days.app_id AND days.review_date - earlier.review_date BETWEEN 1 AND 28
    ) AS prior_negatives
    FROM days WHERE not_recommended_count >= 3 AND not_recommended_count > recommended_count
)
WHERE 28 * not_recommended_count > 5 * prior_negatives
"""

APPROVAL_WITHOUT_SPIKES = f"""
SELECT app_id, count(*) AS review_count, {PERCENTAGE_LIKED} AS percentage_liked,
       count(DISTINCT review_date) FILTER (spike) AS spike_days, count(*) FILTER (spike IS NULL) AS calm_count,
       avg(recommended::INT) FILTER (spike IS NULL) * 100 AS calm_percentage
FROM {DATED_RATED_REVIEWS}
LEFT JOIN (SELECT app_id, review_date, true AS spike FROM ({NEGATIVE_REVIEW_SPIKES})) USING (app_id, review_date)
GROUP BY app_id
"""

APP_CURRENT_TITLES = f"""
SELECT app_id, app_name, max({REVIEW_DATE}) AS last_used, count(*) OVER (PARTITION BY app_id) AS title_count
FROM reviews WHERE app_id IS NOT NULL AND trim(app_name, ' ') <> ''
GROUP BY app_id, app_name
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY last_used DESC NULLS LAST, count(*) DESC, app_name DESC) = 1
"""

TOP_HELPFUL_REVIEWS = f"""
WITH competing AS (
    FROM {RATED_REVIEWS}
    QUALIFY review_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY app_id, recommended, review_id ORDER BY votes_helpful DESC NULLS LAST, row_index
    )
)
SELECT app_id, recommended,
       (row_number() OVER (PARTITION BY app_id, recommended ORDER BY votes_helpful DESC NULLS LAST, row_index))::INT
           AS helpful_rank,
       row_index, review_id, votes_helpful, review
FROM competing QUALIFY helpful_rank <= 3
"""

APPROVAL_TURNING_POINTS = f"""
WITH divisions AS (
    SELECT app_id, turning_date, avg(recommended::INT) AS p,
           count(*) FILTER (review_date < turning_date) AS n1, count(*) - n1 AS n2,
           avg(recommended::INT) FILTER (review_date < turning_date) AS p1,
           avg(recommended::INT) FILTER (review_date >= turning_date) AS p2
    FROM {DATED_RATED_REVIEWS}
    JOIN (SELECT DISTINCT app_id, review_date AS turning_date FROM {DATED_RATED_REVIEWS}) USING (app_id)
    GROUP BY app_id, turning_date
)
SELECT app_id, turning_date, n1 AS before_count, n2 AS after_count, p1 * 100 AS before_percentage,
       p2 * 100 AS after_percentage, (p2 - p1) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) AS z_score
FROM divisions WHERE n1 > 0 AND p > 0 AND p < 1
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY round(abs(z_score), 9) DESC, turning_date) = 1
"""

APP_REVIEW_OVERVIEW = f"""
SELECT app_id, count(*) AS review_count, count(DISTINCT author_id) AS reviewer_count, {APPROVAL_AGGREGATES}
FROM reviews GROUP BY app_id
"""
