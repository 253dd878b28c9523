"""Parse raw dump text into typed reviews. These operators never fail on malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.fields import FIELDS, line_pattern, raw_value, typed_value
from plaudit.functions.review import all_not_null
from plaudit.schema import Profile


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` by splitting ``line_text`` on every comma, treating quotes as literal characters."""
    return lines.withColumn(FIELDS, F.split("line_text", ","))


def convert(
    records: DataFrame, profile: Profile, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, the profile's typed fields (null if invalid) and ``field_count``."""
    return _select_with_pushdown_barrier(
        records, keep, {field.name: typed_value(field) for field in profile.fields}
    )


def matches_profile(profile: Profile) -> Column:
    """Return a predicate that checks whether a converted record is valid for the profile."""
    strict_cols = [field.name for field in profile.strict_fields]
    return all_not_null(*strict_cols) & (
        F.col("field_count") > profile.fields[-1].position
    )


def select_valid_records(
    records: DataFrame, profile: Profile, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and typed fields of the records that are valid for the profile."""
    return (
        convert(records, profile, keep)
        .filter(matches_profile(profile))
        .drop("field_count")
    )


def parse_lines(
    lines: DataFrame, profile: Profile, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``lines`` into typed reviews by splitting on every comma, dropping invalid lines.

    This avoids a shuffle but drops reviews that contain a comma or line break; use
    ``parse_csv_records`` to keep them.
    """
    # One regex match per line is much faster than one per field, and avoids splitting malformed lines.
    well_formed_df = split_fields(
        lines.filter(F.col("line_text").rlike(line_pattern(profile)))
    )
    exprs = {field.name: typed_value(field) for field in profile.fields}
    exprs |= {
        field.name: f"try_cast({raw_value(field)} AS {field.sql_type})"
        for field in profile.strict_fields
    }
    return (
        _select_with_pushdown_barrier(well_formed_df, keep, exprs)
        .filter(matches_profile(profile))
        .drop("field_count")
    )


def drop_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. NaN and empty strings do not count as null."""
    return df.filter(all_not_null(*df.columns))


def _select_with_pushdown_barrier(
    records: DataFrame, keep: Sequence[str], exprs: dict[str, str]
) -> DataFrame:
    """Select the named SQL expressions through a single-row generator to block predicate pushdown.

    Catalyst would push downstream filters below a plain projection, repeating the split and cast
    of each record for every field that is checked.
    """
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())
    return records.selectExpr(
        *keep, f"inline(array(struct({select_list}, size({FIELDS}) AS field_count)))"
    )
