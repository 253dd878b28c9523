"""Shared DuckDB SQL fragments used to build expected results."""

from collections.abc import Iterable

from plaudit.schema import DUMP_FIELDS, REVIEW_COLUMNS, Field

REVIEW_COLUMNS_SQL = ", ".join(REVIEW_COLUMNS)

FULL_POSITIONS = tuple(range(23))
SLIM_POSITIONS = (0, 1, 2, 3, 4, 5, 8, 9, 12, 13, 19)
TEXT_POSITIONS = SLIM_POSITIONS[1:]

YES = "count(*) FILTER (recommended)"
NO = "count(*) FILTER (NOT recommended)"
PERCENTAGE_LIKED = f"{YES} / nullif(count(recommended), 0) * 100"
APPROVAL_AGGREGATES = f"{YES} AS recommended_count, {NO} AS not_recommended_count, {PERCENTAGE_LIKED} AS percentage_liked"

RATED_REVIEWS = "(FROM reviews WHERE app_id IS NOT NULL AND recommended IS NOT NULL)"
ENGLISH_REVIEWS = "(FROM reviews WHERE lower(lang) = 'english')"

REVIEW_DATE = """CASE WHEN timestamp_created BETWEEN 1 AND 4102444799
                      THEN DATE '1970-01-01' + (timestamp_created // 86400)::INT END"""
DATED_RATED_REVIEWS = f"(SELECT *, {REVIEW_DATE} AS review_date FROM {RATED_REVIEWS} WHERE review_date IS NOT NULL)"

ALL_LINES = (
    "(SELECT *, 0 AS dump_no FROM dump_lines UNION ALL BY NAME FROM refresh_lines)"
)

# The initial row for each key in reviews, plus its latest update in each batch.
REVIEW_STATES_BY_BATCH = f"""(
    SELECT 0 AS batch_no, {REVIEW_COLUMNS_SQL} FROM reviews
    UNION ALL
    SELECT batch_no, {REVIEW_COLUMNS_SQL} FROM review_updates WHERE row_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_no, row_index ORDER BY update_id DESC) = 1
)"""

LATEST_REVIEW_STATES = f"(FROM {REVIEW_STATES_BY_BATCH} QUALIFY batch_no = max(batch_no) OVER (PARTITION BY row_index))"


def csv_records_sql(lines: str) -> str:
    """Build SQL that parses lines into CSV records, with their fields in the list column ``f``.

    Records are identified by ``dump_no`` and their first ``line_id``. Quotes must be balanced.
    """
    return f"""(
        WITH counted AS (
            SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes FROM {lines}
        ), marked AS (
            SELECT *, (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_id) - quotes) % 2 = 0 AS starts
            FROM counted
        ), numbered AS (
            SELECT *, sum(starts::INT) OVER (PARTITION BY file_name ORDER BY line_id) AS record_no FROM marked
        ), joined AS (
            SELECT dump_no, file_name, min(line_id) AS line_id,
                   string_agg(line_text, chr(10) ORDER BY line_id) AS raw_text
            FROM numbered GROUP BY dump_no, file_name, record_no
        )
        SELECT *, [
            IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f
        FROM joined
    )"""


CSV_RECORDS = csv_records_sql("(SELECT *, 0 AS dump_no FROM dump_lines)")


def split_lines_sql(lines: str) -> str:
    """Build SQL that splits each line on commas into the list column ``f``."""
    return f"(SELECT *, string_split(line_text, ',') AS f FROM {lines})"


def typed(field: Field) -> str:
    """Build SQL that casts a field of the list column ``f`` to its declared type, or null if it is invalid."""
    raw = f"f[{field.position + 1}]"
    trimmed = f"trim({raw}, ' ' || chr(9))"
    if field.sql_type == "string":
        return raw
    if field.sql_type == "boolean":
        return f"""CASE WHEN lower({trimmed}) IN ('true', 't', 'yes', 'y', '1') THEN true
                        WHEN lower({trimmed}) IN ('false', 'f', 'no', 'n', '0') THEN false END"""
    double_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity|-Infinity"
    pattern = double_pattern if field.sql_type == "double" else r"[+-]?\d+"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {field.sql_type}) END"


def fields_valid_sql(positions: Iterable[int]) -> str:
    return " AND ".join(
        f"({typed(DUMP_FIELDS[position])}) IS NOT NULL" for position in positions
    )


FULL_PROFILE_PREDICATE = fields_valid_sql(
    position for position in FULL_POSITIONS if position != 12
)


def typed_columns_sql(positions: Iterable[int]) -> str:
    return ", ".join(
        f"{typed(DUMP_FIELDS[position])} AS {DUMP_FIELDS[position].name}"
        for position in positions
    )


def words_sql(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+(?:''\p{{L}}+)?')"


def sentiment_label_sql(score: str) -> str:
    return f"CASE sign({score}) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral' END"


def sentences_sql(relation: str) -> str:
    """Build SQL that explodes reviews into one row per sentence, adding ``sentence_no`` and ``sentence``."""
    return rf"""(
        SELECT * EXCLUDE (pieces), (generate_subscripts(pieces, 1) - 1)::INT AS sentence_no, unnest(pieces) AS sentence
        FROM (
            SELECT *, [
                trim(piece, ' ' || chr(9) || chr(13))
                FOR piece IN regexp_extract_all(review, '[^.!?\n]+') IF regexp_matches(piece, '[\p{{L}}\p{{N}}]')
            ] AS pieces
            FROM {relation}
        )
    )"""


def tokens_sql(relation: str) -> str:
    """Build SQL for one row per token, replacing ``review`` with ``sentence_no``, ``token_no`` and ``token``."""
    return f"""(
        SELECT * EXCLUDE (tokens), (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
        FROM (SELECT * EXCLUDE (review, sentence), {words_sql("sentence")} AS tokens FROM {sentences_sql(relation)})
    )"""


def token_features_sql(tokens: str, key: str) -> str:
    """Build SQL that adds ``feature``: the token, prefixed with ``not_`` if it follows a negation."""
    return f"""(
        SELECT *, IF(previous IN ('not', 'no', 'never') OR previous LIKE '%n''t', 'not_', '') || token AS feature
        FROM (SELECT *, lag(token) OVER (PARTITION BY {key}, sentence_no ORDER BY token_no) AS previous FROM {tokens})
    )"""


def corrections_sql(words: str) -> str:
    """Build SQL that returns ``candidate_count`` and ``corrected`` for out-of-vocabulary words.

    The input words must be distinct. Words with no correction candidates are omitted.
    """
    spelling_keys = "unnest([left(word, i) || substr(word, i + 2) FOR i IN range(length(word) + 1)]) AS spelling_key"
    return f"""(
        SELECT wrong.word, count(DISTINCT listed.word) AS candidate_count,
               first(listed.word ORDER BY listed.freq DESC, listed.word) AS corrected
        FROM (
            SELECT word, {spelling_keys} FROM {words} ANTI JOIN spelling_words USING (word) WHERE length(word) BETWEEN 4 AND 30
        ) AS wrong
        JOIN (SELECT word, freq, {spelling_keys} FROM spelling_words) AS listed USING (spelling_key)
        GROUP BY wrong.word
    )"""


def sentence_scores_sql(relation: str) -> str:
    """Build SQL for ``word_count``, ``score`` and ``sentiment`` per distinct review text and ``sentence_no``."""
    return f"""(
        WITH texts AS MATERIALIZED (
            SELECT row_number() OVER () AS text_id, review FROM (SELECT DISTINCT review FROM {relation})
        ), written AS MATERIALIZED (
            FROM {tokens_sql("texts")}
        ), checked AS (
            SELECT written.* REPLACE (coalesce(corrected, token) AS token)
            FROM written LEFT JOIN {corrections_sql("(SELECT DISTINCT token AS word FROM written)")} ON token = word
        ), scores AS (
            SELECT text_id, sentence_no, count(*)::INT AS word_count, coalesce(sum(weight), 0)::BIGINT AS score
            FROM {token_features_sql("checked", "text_id")} LEFT JOIN sentiment_weights USING (feature)
            GROUP BY ALL
        )
        SELECT review, sentence_no, word_count, score, {sentiment_label_sql("score")} AS sentiment
        FROM scores JOIN texts USING (text_id)
    )"""


def labelled(relation: str) -> str:
    """Build SQL that adds the label of each review's first sentence as ``predicted_sentiment``."""
    labels = f"SELECT review, sentiment AS predicted_sentiment FROM {sentence_scores_sql(relation)} WHERE sentence_no = 0"
    return f"(FROM {relation} LEFT JOIN ({labels}) USING (review))"
