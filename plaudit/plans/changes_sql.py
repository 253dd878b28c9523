"""DuckDB reference queries for the upserts and change reports."""

from plaudit.plans.shared_sql import (
    APPROVAL_AGGREGATES,
    LATEST_REVIEW_STATES,
    REVIEW_STATES_BY_BATCH,
    PERCENTAGE_LIKED,
    NO,
    REVIEW_COLUMNS_SQL,
    YES,
)
from plaudit.schema import CORE_COLUMNS, REVIEW_COLUMNS

_CORE_COLUMNS_SQL = ", ".join(CORE_COLUMNS)
_NULL_KEY_UPDATES = "(SELECT DISTINCT * FROM review_updates WHERE row_index IS NULL)"
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"IF({name} IS DISTINCT FROM lag({name}) OVER steps, '{name}', NULL)"
    for name in REVIEW_COLUMNS
)

UPSERT_ALL_COLUMNS = f"SELECT {REVIEW_COLUMNS_SQL} FROM {LATEST_REVIEW_STATES} UNION ALL SELECT {REVIEW_COLUMNS_SQL} FROM {_NULL_KEY_UPDATES}"

UPSERT_LISTED_COLUMNS = f"""
SELECT {REVIEW_COLUMNS_SQL} FROM (
    FROM (SELECT * EXCLUDE ({_CORE_COLUMNS_SQL}) FROM reviews)
    JOIN (SELECT row_index, {_CORE_COLUMNS_SQL} FROM {LATEST_REVIEW_STATES}) USING (row_index)
    UNION ALL BY NAME
    SELECT {_CORE_COLUMNS_SQL} FROM {REVIEW_STATES_BY_BATCH} ANTI JOIN reviews USING (row_index)
    UNION ALL BY NAME
    SELECT {_CORE_COLUMNS_SQL} FROM {_NULL_KEY_UPDATES}
)
"""

MERGE_KEY_CONFLICTS = f"""
SELECT batch_no, row_index,
       CASE WHEN row_index IS NULL THEN 'null_key' WHEN version_count > 1 THEN 'conflicting' ELSE 'repeated' END
           AS problem,
       row_count, delivery_count, version_count,
       coalesce(row_index IN (SELECT row_index FROM reviews), false) AS in_table
FROM (
    SELECT batch_no, row_index, count(*) AS row_count, count(DISTINCT update_id) AS delivery_count,
           count(DISTINCT row({REVIEW_COLUMNS_SQL})) AS version_count
    FROM review_updates GROUP BY batch_no, row_index
)
WHERE row_index IS NULL OR row_count > 1
"""

MERGE_CHANGE_FEED = f"""
SELECT batch_no, row_index,
       CASE WHEN is_new THEN 'insert' WHEN len(differing) > 0 THEN 'update' ELSE 'unchanged' END AS change_type,
       IF(is_new, [], differing) AS changed_columns, old_recommended, recommended AS new_recommended
FROM (
    SELECT * REPLACE ([name FOR name IN differing IF name IS NOT NULL] AS differing) FROM (
        SELECT batch_no, row_index, recommended, row_number() OVER steps = 1 AS is_new,
               lag(recommended) OVER steps AS old_recommended, [{_CHANGED_COLUMN_EXPRS}] AS differing
        FROM {REVIEW_STATES_BY_BATCH} WINDOW steps AS (PARTITION BY row_index ORDER BY batch_no)
    )
)
WHERE batch_no > 0
"""

REVIEW_VERSION_HISTORY = f"""
SELECT row_index, (row_number() OVER steps)::INT AS version_no, review, recommended,
       batch_no AS from_batch, lead(batch_no) OVER steps AS to_batch
FROM (
    FROM {REVIEW_STATES_BY_BATCH} WINDOW earlier AS (PARTITION BY row_index ORDER BY batch_no)
    QUALIFY row_number() OVER earlier = 1
         OR review IS DISTINCT FROM lag(review) OVER earlier
         OR recommended IS DISTINCT FROM lag(recommended) OVER earlier
)
WINDOW steps AS (PARTITION BY row_index ORDER BY batch_no)
"""

APPROVAL_INCREMENTAL_REFRESH = f"""
WITH spans AS (
    SELECT app_id, recommended, batch_no AS first_batch,
           lead(batch_no, 1, 2147483647) OVER (PARTITION BY row_index ORDER BY batch_no) AS replaced_in
    FROM {REVIEW_STATES_BY_BATCH}
)
SELECT batch_no, app_id, count(*) AS review_count, {APPROVAL_AGGREGATES}
FROM (SELECT 0 AS batch_no UNION SELECT batch_no FROM review_updates)
JOIN spans ON batch_no >= first_batch AND batch_no < replaced_in
WHERE app_id IS NOT NULL
GROUP BY batch_no, app_id
"""

STALE_APPROVAL_REPAIR = f"""
SELECT row_index, app_id, batch_no, old_percentage, recommended_count, not_recommended_count, percentage_liked
FROM {LATEST_REVIEW_STATES}
LEFT JOIN (SELECT batch_no, app_id, {PERCENTAGE_LIKED} AS old_percentage FROM {REVIEW_STATES_BY_BATCH} GROUP BY ALL) USING (batch_no, app_id)
LEFT JOIN (SELECT app_id, {APPROVAL_AGGREGATES} FROM {LATEST_REVIEW_STATES} GROUP BY app_id) USING (app_id)
"""

REVIEW_TABLE_PUBLISH = f"""
SELECT unnest(['sql', 'parquet', 'csv']) AS outlet, *
FROM (
    SELECT app_id, count(*) AS review_count, {YES} AS recommended_count, {NO} AS not_recommended_count,
           count(review) AS text_count, coalesce(sum(length(review)), 0)::BIGINT AS text_length
    FROM {LATEST_REVIEW_STATES} GROUP BY app_id
)
"""
