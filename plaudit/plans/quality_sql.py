"""DuckDB reference queries for the data quality reports."""

from plaudit.plans.shared_sql import (
    ALL_LINES,
    CSV_RECORDS,
    FULL_PROFILE_PREDICATE,
    PERCENTAGE_LIKED,
    REVIEW_COLUMNS_SQL,
    SLIM_POSITIONS,
    TEXT_POSITIONS,
    fields_valid_sql,
    split_lines_sql,
    typed,
    typed_columns_sql,
)
from plaudit.schema import DUMP_FIELDS

_FIELD_CHECKS = ", ".join(
    f"{{field_position: {field.position}, field_name: '{field.name}', raw: f[{field.position + 1}],"
    f" fit: ({typed(field)}) IS NOT NULL}}"
    for field in DUMP_FIELDS
)

REJECTED_LINES_QUARANTINE = f"""
SELECT line_id, file_name, line_text, len(f)::INT AS field_count, field_name AS bad_field,
       IF(raw IS NULL, 'missing', 'unfit') AS reason, raw AS bad_value
FROM (SELECT *, unnest([{_FIELD_CHECKS}], recursive := true) FROM {split_lines_sql("dump_lines")})
WHERE raw IS NULL OR (NOT fit AND field_name <> 'comment_count')
QUALIFY field_position = min(field_position) OVER (PARTITION BY line_id)
"""

FIELD_VALIDATION_REPORT = f"""
SELECT dump_no, field_position, field_name,
       count(*) FILTER (raw IS NULL) AS missing_count,
       count(*) FILTER (raw = '') AS empty_count,
       count(*) FILTER (raw <> '' AND NOT fit) AS unfit_count,
       count(*) FILTER (raw <> '' AND fit) AS valid_count
FROM (SELECT dump_no, unnest([{_FIELD_CHECKS}], recursive := true) FROM {split_lines_sql(ALL_LINES)})
GROUP BY ALL
"""

PROFILE_ACCEPTANCE_OVERLAP = f"""
SELECT file_name, {FULL_PROFILE_PREDICATE} AS full_ok, {fields_valid_sql(SLIM_POSITIONS)} AS slim_ok, {fields_valid_sql(TEXT_POSITIONS)} AS text_ok,
       count(*) AS line_count
FROM {split_lines_sql("dump_lines")}
GROUP BY ALL
"""

COMMA_SPLIT_APPROVAL_BIAS = f"""
WITH by_line AS (
    SELECT app_id, count(*) AS kept, {PERCENTAGE_LIKED} AS line_percentage
    FROM (SELECT {typed_columns_sql([1, 8])} FROM {split_lines_sql("dump_lines")} WHERE {FULL_PROFILE_PREDICATE}) GROUP BY app_id
), by_record AS (
    SELECT app_id, count(*) AS kept, {PERCENTAGE_LIKED} AS csv_percentage
    FROM (SELECT {typed_columns_sql([1, 8])} FROM {CSV_RECORDS} WHERE {FULL_PROFILE_PREDICATE}) GROUP BY app_id
)
SELECT app_id, coalesce(by_line.kept, 0) AS line_reviews, coalesce(by_record.kept, 0) AS csv_reviews,
       line_percentage, csv_percentage, line_percentage - csv_percentage AS percentage_gap
FROM by_line FULL JOIN by_record USING (app_id)
"""

COMPLETE_REVIEWS = (
    f"SELECT {REVIEW_COLUMNS_SQL} FROM reviews WHERE COLUMNS(*) IS NOT NULL"
)

LATEST_REVIEW_VERSIONS = f"""
SELECT {REVIEW_COLUMNS_SQL}, IF(review_id IS NULL, 1, count(*) OVER (PARTITION BY review_id)) AS copies
FROM reviews
QUALIFY review_id IS NULL
     OR row_number() OVER (PARTITION BY review_id ORDER BY timestamp_updated DESC NULLS LAST, row_index DESC) = 1
"""

CSV_EXPORT_ROUNDTRIP = f"SELECT {REVIEW_COLUMNS_SQL} FROM reviews"
