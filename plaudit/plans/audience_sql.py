"""Brute-force DuckDB reference queries for the audience reports."""

from plaudit.plans.shared_sql import APPROVAL_AGGREGATES, RATED_REVIEWS

REVIEWER_PROFILES = f"""
SELECT author_id, count(DISTINCT app_id) AS app_count, {APPROVAL_AGGREGATES}, avg(app_approval) AS expected_percentage
FROM (
    SELECT *, avg(recommended::INT) OVER (PARTITION BY app_id) * 100 AS app_approval
    FROM {RATED_REVIEWS} WHERE author_id IS NOT NULL
)
GROUP BY author_id
"""

APP_AUDIENCE_OVERLAP = """
WITH members AS (
    SELECT author_id, app_id, count(*) OVER (PARTITION BY app_id) AS audience
    FROM reviews WHERE author_id IS NOT NULL AND app_id IS NOT NULL GROUP BY author_id, app_id
), pairs AS (
    SELECT one.app_id, other.app_id AS other_app_id, count(*) AS shared_authors,
           count(*) / (one.audience + other.audience - count(*)) AS jaccard
    FROM members AS one JOIN members AS other ON one.author_id = other.author_id AND one.app_id <> other.app_id
    GROUP BY one.app_id, other.app_id, one.audience, other.audience HAVING count(*) >= 2
)
SELECT app_id, (row_number() OVER (PARTITION BY app_id ORDER BY jaccard DESC, other_app_id))::INT AS overlap_rank,
       other_app_id, shared_authors, jaccard
FROM pairs QUALIFY overlap_rank <= 5
"""

APP_AUDIENCE_CLUSTERS = f"""
WITH RECURSIVE closest AS (
    SELECT app_id, other_app_id AS closest_app_id FROM ({APP_AUDIENCE_OVERLAP}) WHERE overlap_rank = 1
), links (one, other) AS (
    SELECT app_id, closest_app_id FROM closest UNION SELECT closest_app_id, app_id FROM closest
), reachable (app_id, member) AS (
    SELECT DISTINCT app_id, app_id FROM reviews WHERE app_id IS NOT NULL
    UNION
    SELECT app_id, other FROM reachable JOIN links ON member = one
)
SELECT app_id, closest_app_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reachable LEFT JOIN closest USING (app_id)
GROUP BY app_id, closest_app_id
"""

PLAYER_RETENTION_AFTER_REVIEW = """
WITH weeks AS (
    SELECT app_id, recommended, greatest(floor((author_last_played - timestamp_created) / 604800), 0)::INT AS week_no,
           count(*) FILTER (author_playtime_last_two_weeks = 0) AS stopped_count,
           count(*) FILTER (author_playtime_last_two_weeks > 0) AS active_count
    FROM reviews
    WHERE app_id IS NOT NULL AND recommended IS NOT NULL
      AND timestamp_created BETWEEN 1 AND 4102444799 AND author_last_played BETWEEN 1 AND 4102444799
      AND isfinite(author_playtime_last_two_weeks) AND author_playtime_last_two_weeks >= 0
    GROUP BY ALL
), observed AS (
    SELECT app_id, recommended, week_no,
           sum(stopped_count + active_count) OVER later::BIGINT AS at_risk, stopped_count, active_count
    FROM weeks WINDOW later AS (PARTITION BY app_id, recommended ORDER BY week_no DESC)
)
SELECT *, product(1 - stopped_count / at_risk) OVER (PARTITION BY app_id, recommended ORDER BY week_no) AS retention
FROM observed
"""
