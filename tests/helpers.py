"""Builders for small test inputs and order-independent result assertions."""

import math
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa

from plaudit.schema import REVIEW_UPDATE_SCHEMA, REVIEW_COLUMNS, REVIEW_SCHEMA
from plaudit.sources.files import Folder
from plaudit.sources.inputs import INPUT_SCHEMAS

# Synthetic review that supplies the default field values for tests.
DEFAULT_REVIEW = {
    "row_index": 1,
    "app_id": 10,
    "app_name": "Orbit",
    "review_id": 501,
    "lang": "english",
    "review": "Great game",
    "timestamp_created": 1_600_000_000,
    "timestamp_updated": 1_600_000_060,
    "recommended": True,
    "votes_helpful": 3,
    "votes_funny": 0,
    "weighted_vote_score": 0.5,
    "comment_count": 2,
    "store_purchase": True,
    "received_for_free": False,
    "written_during_early_access": False,
    "author_id": 90_000_000_000_000_001,
    "author_num_games_owned": 12,
    "author_num_reviews": 4,
    "author_playtime_forever": 120.0,
    "author_playtime_last_two_weeks": 0.0,
    "author_playtime_at_review": 60.0,
    "author_last_played": 1_600_000_500.0,
}
HEADER = ",".join(REVIEW_COLUMNS)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}


def line(**overrides):
    """Build an unquoted dump line from the default review with the given field overrides."""
    return ",".join(str(value) for value in (DEFAULT_REVIEW | overrides).values())


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path)


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a flat DDL schema."""
    fields = [
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    records = [
        row if isinstance(row, dict) else dict(zip(dict(fields), row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_reviews(spark, overrides):
    """Build one review per dict of field overrides, with ``row_index`` counting from 0 by default."""
    rows = [
        DEFAULT_REVIEW | {"row_index": index} | override
        for index, override in enumerate(overrides)
    ]
    return make_df(spark, rows, REVIEW_SCHEMA)


def make_review_updates(spark, overrides):
    """Build one update per dict of field overrides, in batch 1 with increasing ``update_id`` by default."""
    rows = [
        DEFAULT_REVIEW | {"update_id": index, "batch_no": 1} | override
        for index, override in enumerate(overrides)
    ]
    return make_df(spark, rows, REVIEW_UPDATE_SCHEMA)


class Crash(Exception):
    """Simulated application failure."""


def crash_before_publishing(table_name, load):
    """Return a patch that makes one load of a table fail after writing its files but before committing them."""
    original_touch = Folder.touch

    def crash_or_publish(folder, marker):
        if Path(folder.path).parent.name == table_name and f"-load{load}-" in marker:
            raise Crash
        original_touch(folder, marker)

    return mock.patch.object(Folder, "touch", crash_or_publish)


def plan_of(frame):
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(frame):
    """Execute the DataFrame and return the number of shuffle records written."""
    return _sum_plan_metric(frame, "Exchange", "shuffleRecordsWritten")


def rows_scanned_by(frame):
    """Execute the DataFrame and return the number of rows read from Parquet files."""
    return _sum_plan_metric(frame, "Scan parquet", "numOutputRows")


def _sum_plan_metric(frame, node_prefix, metric):
    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    frame.collect()
    return sum_subtree(frame._jdf.queryExecution().executedPlan())


def query_tables(sql, data_dir):
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_rows(frame, expected):
    """Assert that the DataFrame's rows equal the expected tuples in any order, comparing floats to nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (frame.collect(), expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"


def assert_matches_sql(frame, sql, data_dir):
    expected = query_tables(sql, data_dir)
    assert frame.columns == expected.column_names
    assert_rows(frame, zip(*(column.to_pylist() for column in expected.columns)))


def _values_equal(one, other):
    if isinstance(one, tuple):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
